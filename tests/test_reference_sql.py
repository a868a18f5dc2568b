"""Jobs against independent DuckDB formulations of what they return, on the small and the odd tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from zonelens.plans import reference_sql
from zonelens.tables import TABLES


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf):
    return sorted((tuple(repr(_norm(v)) for v in row) for row in pdf.itertuples(index=False)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_deltas_match_reference_sql(spark, data_dir, folder):
    """ASCII domains whose state is not signature-only (the SQL computes no signatures)."""
    from pyspark.sql import functions as F

    from zonelens.plans import changes

    root = os.path.join(data_dir, folder)
    sig_only = spark.read.parquet(f"{root}/domain_state.parquet").filter("sig_only").select("domain")
    got = changes.change_deltas_job(spark, root).filter(~F.col("domain").contains("xn--")) \
        .join(sig_only, "domain", "left_anti").toPandas()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    assert _rows(got) == _rows(con.execute(reference_sql.CHANGE_DELTAS_ASCII_SQL).df())

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from zonelens.session import build_session

    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("zonelens-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.local.dir": str(scratch / "local"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


OBS_DDL = "rtype string, name string, rcode string, answers array<string>, ttl int, observed_at timestamp_ntz, seq bigint"


def obs_rows(spark, rows):
    """Observation rows from (rtype, name, rcode, answers, ttl, 'YYYY-MM-DD HH:MM:SS', seq) tuples."""
    import datetime as dt

    parsed = [(r[0], r[1], r[2], r[3], r[4], dt.datetime.fromisoformat(r[5]), r[6]) for r in rows]
    return spark.createDataFrame(parsed, OBS_DDL)

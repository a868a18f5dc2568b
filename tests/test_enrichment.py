import datetime as dt
import logging

from tests.conftest import OBS_DDL
from zonelens.operators.graph import canonical_entities
from zonelens.plans.corpus import brand_catalogs_job, resolved_threats_job, spot_brand_names_job
from zonelens.sources.dimensions import load_catalogs
from zonelens.tables import table_path

DAY = dt.datetime(2026, 11, 1)
WATCH = "list string, name string, domain string, weight_text string, category string"


def store(spark, root, name, rows, ddl):
    columns = [c.split()[0] for c in ddl.split(", ")]
    spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], ddl).write.parquet(table_path(str(root), name))


def answer(rtype, name, *answers, seq=1, rcode="NOERROR"):
    return {"rtype": rtype, "name": name, "rcode": rcode, "answers": list(answers), "ttl": 60, "observed_at": DAY, "seq": seq}


def test_catalogs_are_replaced_and_counted(spark, tmp_path, caplog):
    store(spark, tmp_path, "watch", [{"list": "brand", "name": " Brand", "domain": "Brand.test"}, {"list": "brand", "name": "#x", "domain": "x.test"}], WATCH)
    store(spark, tmp_path, "brand_answers", [answer("NS", "brand.test.", "NS1.host.test."), answer("MX", "brand.test", "5 a.b.co.uk."), answer("NS", "x.test", "ns.x.test")], OBS_DDL)
    folder = tmp_path / "catalogs"
    with caplog.at_level(logging.INFO, "zonelens.plans.corpus"):
        got = [tuple(r) for r in brand_catalogs_job(spark, str(tmp_path), str(folder)).collect()]
    assert got == [("mx", "brand", "co.uk"), ("ns", "brand", "ns1.host.test")]
    assert "{'ns': 1, 'mx': 1, 'cname': 0}" in caplog.text and sorted(p.name for p in folder.iterdir()) == ["mx", "ns"]


def test_catalog_files(spark, tmp_path):
    (tmp_path / "ns.csv").write_text("brand,ns_root\norvel,orvel.test\n")
    sources = {"ns": str(tmp_path / "ns.csv"), "mx": str(tmp_path / "none.csv")}
    assert load_catalogs(spark, sources, str(tmp_path / "out"), "1") == {"ns": 1, "mx": None, "cname": None, "cidr": None}
    assert spark.read.parquet(str(tmp_path / "out/ns/version=1")).collect() == [("orvel", "orvel.test")]


def test_fingerprints_of_servers(spark):
    rows = spark.createDataFrame([("jarm", "2AD2 ad00"), ("jarm", "2ad2:AD00")], "kind string, value string")
    assert {(r.canonical, r.id) for r in canonical_entities(rows).collect()} == {("2ad2ad00", canonical_entities(rows).first().id)}

import os


from zonelens.sources.dimensions import read_dimension, replace_catalogs, union_drifted
from zonelens.sources.worklists import read_domains, read_seeds


def test_read_domains_formats(spark, tmp_path):
    csv_h = tmp_path / "h.csv"
    csv_h.write_text("url,domain,other\nhttp://x,A.com,1\nhttp://y,,2\n")
    csv_n = tmp_path / "n.csv"
    csv_n.write_text("b.com,zz\n c.com ,yy\n")
    txt = tmp_path / "t.txt"
    txt.write_text("d.com\n\n   \ne.com.\n")
    got_h = [r.domain for r in read_domains(spark, str(csv_h), "csv", header=True).collect()]
    got_n = [r.domain for r in read_domains(spark, str(csv_n), "csv", header=False).collect()]
    got_t = read_domains(spark, str(txt), "text").collect()
    assert sorted(got_h) == ["A.com", "http://y"]
    assert sorted(got_n) == [" c.com ", "b.com"]
    assert sorted(r.domain for r in got_t) == ["d.com", "e.com."]
    assert {(r.ns, r.ip, r.country_dm) for r in got_t} == {("", "", "")}


def test_read_seeds_shapes(spark, tmp_path):
    f = tmp_path / "seeds.txt"
    f.write_text("10.0.0.1\t64512\n10.0.0.2,64513\n10.0.0.3\n\n , 1\n10.0.0.4\t64514,x\n")
    got = sorted(tuple(r) for r in read_seeds(spark, str(f)).collect())
    assert got == [("10.0.0.1", "64512"), ("10.0.0.2", "64513"), ("10.0.0.3", ""), ("10.0.0.4", "64514,x")]


def test_dimension_fallback_and_empty(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("asn", T.LongType()), T.StructField("core_risk", T.DoubleType())])
    path = str(tmp_path / "dim")
    spark.createDataFrame([(1, 0.5, "x")], "asn bigint, core_risk double, extra string").write.parquet(path)
    got = read_dimension(spark, [str(tmp_path / "missing"), path], schema)
    assert got.columns == ["asn", "core_risk"] and got.count() == 1
    empty = read_dimension(spark, [str(tmp_path / "missing")], schema)
    assert empty.count() == 0 and empty.schema == schema


def test_union_drifted_and_catalog_versions(spark, tmp_path):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 5)], "id bigint, b int")
    u = union_drifted(a, b)
    assert dict(u.dtypes)["id"] == "bigint" and u.count() == 2
    cats = spark.createDataFrame([("ns", "acme", "ns1.acme.com"), ("mx", "acme", "acme.com")], "kind string, brand string, value string")
    root = str(tmp_path / "cat")
    assert replace_catalogs(cats, root, "1") == {"ns": 1, "mx": 1, "cname": 0}
    assert sorted(os.listdir(root)) == ["mx", "ns"]

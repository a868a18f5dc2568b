import pytest

from zonelens.operators.joins import join_shared_key
from zonelens.operators.ranking import global_rank, top_k


def test_hot_key_split_equals_plain_join(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)] + [(999, None)], "id int, key string")
    right = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3), ("zz", 4)], "key string, v int")
    for hot_rows in (1, 10**9):
        got = sorted(tuple(r) for r in join_shared_key(left, right, "key", "left", hot_rows=hot_rows).select("id", "key", "v").collect())
        want = sorted(tuple(r) for r in left.join(right, "key", "left").select("id", "key", "v").collect())
        assert got == want


def test_global_rank_matches_sorted_order(spark):
    rows = [(f"d{i:03d}", (i * 7) % 13) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, n int").repartition(7)
    ranked = {r.name: r.rank for r in global_rank(df, ["n", "name"]).collect()}
    expected = {name: i + 1 for i, (name, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert ranked == expected
    top = [(r.rank, r.name) for r in top_k(df, 5, ["n", "name"]).orderBy("rank").collect()]
    assert top == [(i + 1, name) for i, (name, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0]))[:5])]


def test_rows_without_a_key_are_not_shuffled(spark, capsys):
    left = spark.createDataFrame([(i, None if i % 10 else "a") for i in range(1000)], "id int, key string")
    right = spark.createDataFrame([("a", 1)], "key string, v int")
    joined = join_shared_key(left, right, "key")
    assert (joined.count(), joined.filter("v = 1").count()) == (1000, 100)
    joined.explain("simple")
    keyed, without_key = capsys.readouterr().out.split("\n   +- ")
    assert "Join" in keyed and "Exchange" not in without_key and "Join" not in without_key


def test_hot_key_with_several_right_rows_is_refused(spark):
    left = spark.createDataFrame([(i, "a") for i in range(10)], "id int, key string")
    right = spark.createDataFrame([("a", 1), ("a", 2)], "key string, v int")
    with pytest.raises(ValueError, match="several rows"):
        join_shared_key(left, right, "key", hot_rows=5)

import pytest

from zonelens.llm.mixing import mixed, turns, whole_shares


@pytest.mark.parametrize("weights", [[1], [5, 3, 1.5, 0.5], [1] * 7, [1000] + [1] * 30])
def test_every_source_stays_within_one_block_of_its_share(weights):
    shares = whole_shares(weights, 997)
    assert sum(shares) == 997
    taken = [0] * len(shares)
    for n, (source, block, turn) in enumerate(turns(shares), 1):
        assert (block, turn) == (taken[source], n - 1)
        taken[source] += 1
        assert all(abs(t - n * s / 997) < 1 for t, s in zip(taken, shares))
    assert taken == shares


def test_shares_need_fitting_weights():
    for weights in ([], [1, 0], [1] * 11):
        with pytest.raises(ValueError):
            whole_shares(weights, 10)


def test_mix_keeps_all_rows_in_target_shares(spark):
    rows = [(i, "big" if i % 3 else "small", i) for i in range(3000)]
    rows += [(None, None, 1), (5, "big", 5), (5, "big", 5), (7, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position int")
    got = mixed(docs, weights={"big": 1, "small": 1, None: 0.01}, block_rows=4).orderBy("position").collect()
    assert len(got) == len(rows) == len({r.position for r in got})
    for n in range(100, 1900, 50):
        assert abs(sum(r.source == "small" for r in got[:n]) - n / 2) < 14
    assert {r.source for r in got[2100:]} == {"big"}


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    assert mixed(docs).columns == ["doc_id", "source", "position"] and mixed(docs).count() == 0


def test_more_sources_than_turns_of_the_usual_period(spark, monkeypatch):
    monkeypatch.setattr("zonelens.llm.mixing.PERIOD", 10)
    docs = spark.range(300).selectExpr("id as doc_id", "concat('s', id % 60) as source")
    rows = mixed(docs, block_rows=1).orderBy("position").collect()
    assert len({r.position for r in rows}) == 300 and len({r.source for r in rows[:60]}) == 60

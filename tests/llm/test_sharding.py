from collections import Counter

import pytest

from zonelens.llm.sharding import sharded, slot_owners


def test_slots_are_even_and_mostly_stay_when_a_shard_leaves():
    names = [f"s{i}" for i in range(20)]
    before, after = slot_owners(names, 5003), slot_owners(names[:7] + names[8:], 5003)
    assert set(Counter(before).values()) == {250, 251}
    assert set(Counter(after)) == set(names) - {"s7"}
    moved = sum(a != b for a, b in zip(before, after) if a != "s7")
    assert moved < 0.15 * 5003


@pytest.mark.parametrize("names,slots", [([], 11), (["a", "a"], 11), (["a"], 12), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(names, slots):
    with pytest.raises(ValueError):
        slot_owners(names, slots)


def test_rows_are_placed_by_key(spark):
    rows = [(i, "x") for i in range(2000)] + [(5, "y"), (None, None), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    got = sharded(docs, ["a", "b", "c"], slots=503).collect()
    assert len(got) == len(rows)
    places = {(r.doc_id, r.shard) for r in got}
    assert len(places) == 2001
    assert min(Counter(r.shard for r in got).values()) > 550
    assert sharded(docs.limit(0), ["a"]).count() == 0

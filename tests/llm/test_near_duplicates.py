import numpy as np
import pytest
from pyspark.sql import functions as F

from zonelens.llm import near_duplicates as nd
from zonelens.operators.components import connected_components


def components_by_brute_force(values, max_bits):
    roots = list(range(len(values)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)))
                roots[b] = a
    return [root(i) for i in range(len(values))]


def flipped(rng, value, bits):
    for bit in rng.choice(64, bits, replace=False):
        value ^= 1 << int(bit)
    return value


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("limit", [1024, 8])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, max_bits, limit):
    monkeypatch.setattr(nd, "GROUP_LIMIT", limit)
    rng = np.random.default_rng(max_bits)
    values = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    for _ in range(160):
        values.append(flipped(rng, values[rng.integers(len(values))], int(rng.integers(0, 5))))
    values += [0, (1 << 64) - 1, 7, 7 << 61]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    docs = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fp long")
    got = {r.doc_id: r.component_id for r in nd.near_duplicates(docs, max_bits).collect()}
    assert [got[i] for i in range(len(values))] == components_by_brute_force(values, max_bits)


def test_fingerprint_follows_its_definition():
    from xxhash import xxh64_intdigest
    text = b"The cat\tsat on\nthe cat sat ON the mat"
    shingles = ["the cat sat", "cat sat on", "sat on the", "on the cat", "the cat sat", "cat sat on", "sat on the", "on the mat"]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert nd.fingerprint(text, 3) == want
    assert nd.fingerprint(b"One word", 3) == xxh64_intdigest("one word", 42)
    assert nd.fingerprint(b" \n\t", 3) == nd.fingerprint(b"", 3) == 0


def test_odd_rows_form_groups(spark):
    long_text = "word other " * 50_000
    rows = [(5, "", "x"), (3, None, "x"), (None, "a b c d", "x"), (None, "a b c d", "x"), (9, "A b C d", None), (9, "A b C d", None), (7, long_text, "x"), (8, long_text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = nd.near_duplicates(docs.withColumn("fp", nd.fingerprint_column("text", 3)), 3)
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect()) == [(0, 9), (0, 9), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert sorted(r.doc_id for r in got.where("first_of_group").collect()) == [3, 7, 9]
    assert nd.near_duplicates(docs.limit(0).withColumn("fp", F.lit(0).cast("long")), 3).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(10, 40)] + [(3, 3), (None, 4), (50, 51), (51, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x int, y int")).collect()}
    assert got == {i: 50 for i in range(50, 91)} | {i: 7 for i in [7, *range(10, 40)]}

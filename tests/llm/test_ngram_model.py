from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zonelens.llm import ngram_model as ng
from zonelens.llm.elias_fano import Rising


@pytest.mark.parametrize("size,top", [(0, 1), (1, 2**64 - 1), (300, 9), (5000, 10**6), (5000, 2**64 - 1)])
def test_rising_sequences_answer_like_plain_arrays(size, top):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, top, size, np.uint64, endpoint=True))
    packed = Rising.of(values)
    asked = np.concatenate([values, rng.integers(0, top, 500, np.uint64, endpoint=True), np.array([0, top], np.uint64)])
    assert (packed[np.arange(size)] == values).all()
    assert (packed.successor(asked) == np.searchsorted(values, asked)).all()
    assert ((packed.find(asked) >= 0) == np.isin(asked, values)).all()


def scores_by_definition(texts, learned):
    """(tokens, known, base score, score) from plain counts."""
    told = [[b"", *(t or "").encode().lower().split(), b""] for t in texts]
    words = Counter(w for t, use in zip(told, learned) if use for w in t[1:])
    pairs = Counter(p for t, use in zip(told, learned) if use for p in zip(t, t[1:]))
    triples = Counter(p for t, use in zip(told, learned) if use for p in zip(t, t[1:], t[2:]))
    followers, pair_followers, total, d = Counter(a for a, _ in pairs), Counter(p[:2] for p in triples), words.total(), ng.DISCOUNT
    out = []
    for t in told:
        score = 0
        for before, a, b in zip([None, *t], t, t[1:]):
            p = (words[b] - d) / total if words[b] else d * len(words) / total
            if words[a]:
                p = ((pairs[a, b] - d) * (pairs[a, b] > 0) + d * followers[a] * p) / words[a]
            if before is not None and pairs[before, a]:
                p = ((triples[before, a, b] - d) * (triples[before, a, b] > 0) + d * pair_followers[before, a] * p) / pairs[before, a]
            score += log10(p)
        out.append((len(t) - 1, sum(words[w] > 0 for w in t[1:]), sum(log10((words[w] + 1) / (total + len(words) + 1)) for w in t[1:]), score))
    return out


@pytest.mark.parametrize("in_file", [50, 10**6])
def test_scores_equal_those_of_plain_counts(spark, monkeypatch, in_file):
    monkeypatch.setattr(ng, "WORDS_IN_FILE", in_file)
    monkeypatch.setattr(ng, "PAIRS_IN_FILE", in_file)
    monkeypatch.setattr(ng, "CHUNK_BYTES", 2000)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"W{int(x)}" for x in rng.zipf(1.4, 60) % 400) for _ in range(80)]
    texts += [None, "", " \n", "the " * 3000, "never seen words", texts[0]]
    learned = [i % 4 != 3 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, u, "x") for i, (t, u) in enumerate(zip(texts, learned))], "doc_id long, text string, learned boolean, score string")
    model = ng.fit_model(docs.where("learned").select("text"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", ng.score_column("text", model).alias("found")).collect()}
    for i, (n, known, base, score) in enumerate(scores_by_definition(texts, learned)):
        assert (got[i].n_tokens, got[i].n_known) == (n, known)
        assert got[i].base_score == pytest.approx(base)
        assert abs(got[i].score - score) < 0.03 * n  # probabilities are kept in one byte


def test_two_words_of_context_tell_more_than_one(spark):
    docs = spark.createDataFrame([(t,) for t in ["a x b", "c x d"] * 20], "text string")
    model = ng.fit_model(docs)
    (_, _, _, seen), (_, _, _, crossed) = model.scores([b"a x b", b"c x b"])
    assert seen > crossed + 1


def test_nothing_learned(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    model = ng.fit_model(docs.where(F.lit(False)))
    (found,) = docs.select(ng.score_column("text", model).alias("found")).collect()
    assert tuple(found.found) == (3, 0, 0.0, 0.0)


def test_stored_arrays_are_read_in_place(tmp_path):
    numbers = np.arange(10**6, dtype="<u8")
    name = ng.write_file(f"file://{tmp_path}", numbers=numbers, none=numbers[:0])
    before = pa.total_allocated_bytes()
    arrays = ng.read_file(name)
    assert (arrays["numbers"].view("<u8") == numbers).all() and len(arrays["none"]) == 0
    assert not arrays["numbers"].flags.owndata and pa.total_allocated_bytes() - before < 10**5

import numpy as np
from pyspark.sql import functions as F

from zonelens.llm.boosted_trees import fit_trees
from zonelens.llm.quality_classifier import quality_scores
from zonelens.llm.quality_rules import quality_verdicts
from zonelens.llm.text_statistics import NAMES, statistics, statistics_column


def stats(text):
    return dict(zip(NAMES, statistics(text.encode())))


def test_counts_follow_their_definitions():
    got = stats("a b c a b c\nx\n \nx\nx #|é")
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"]) == (10, 12, 2, 1)
    assert got["n_repeat_words"] == 6
    assert stats("a a a a")["n_repeat_words"] == 4
    assert stats("a b c d a b")["n_repeat_words"] == 0
    assert set(stats("").values()) == {0}


def test_trees_learn_and_keep_to_their_signs():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 3))
    labels = (rows[:, 0] - np.abs(rows[:, 1]) + 0.3 * rng.normal(size=4000) > -0.5).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000], signs={0: 1})
    assert ((trees.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    probe = np.repeat(rows[:50], 40, axis=0)
    probe[:, 0] = np.tile(np.linspace(-4, 4, 40), 50)
    assert (np.diff(trees.scores(probe).reshape(50, 40), axis=1) >= -1e-12).all()
    falling = fit_trees(rows[:3000], labels[:3000], signs={0: -1})
    assert (np.diff(falling.scores(probe).reshape(50, 40), axis=1) <= 1e-12).all()


def test_trees_without_lessons():
    assert fit_trees(np.zeros((0, 2)), np.zeros(0)).scores(np.ones((3, 2))).tolist() == [0.5] * 3
    assert (fit_trees(np.zeros((9, 2)), np.ones(9)).scores(np.ones((3, 2))) > 0.9).all()


def made_up_docs(spark):
    """Plain and junk texts made up for the test, and odd rows."""
    rng = np.random.default_rng(3)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 900, n)]
    rows = [(i, " ".join(words(80)) if i % 2 else "### ".join(words(80))) for i in range(400)]
    return spark.createDataFrame(rows + [(400, None), (401, ""), (None, " ".join(words(80))), (1, "w " * 200_000)], "doc_id long, text string")


def test_scores_and_verdicts_on_documents_held_out(spark):
    docs = made_up_docs(spark).withColumn("statistics", statistics_column("text")).withColumn("score", F.lit("clash"))
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    labels = labels.union(spark.createDataFrame([(301, None), (None, 1), (303, 7)], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400))
    got = quality_verdicts(docs, labels).select("doc_id", "n_words", "base_failed", "kept").collect()
    assert len(got) == 404
    assert all(r.kept == bool(r.doc_id % 2) for r in got if r.doc_id and 300 <= r.doc_id < 400)
    assert {(r.doc_id, r.n_words) for r in got if r.base_failed} == {(400, 0), (401, 0), (1, 200_000)}


def test_empty_tables(spark):
    docs = made_up_docs(spark).withColumn("statistics", statistics_column("text"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_scores(docs.limit(0), labels).count() == 0
    assert quality_verdicts(docs.limit(0), labels).count() == 0
    assert quality_verdicts(docs, labels).where("kept").count() == 401

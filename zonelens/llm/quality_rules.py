"""Decides which documents to keep: fixed limits first, then trees that may only lean the expected way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.llm.boosted_trees import fit_trees, sample_rows, score_column
from zonelens.llm.text_statistics import NAMES, statistics_column
from zonelens.session import materialize
from zonelens.tables import load

# Labelled documents that the trees are fitted to, at most. Their statistics (20 numbers each) go to the driver.
TRAINING_ROWS = 30_000

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_SCORE = 0.5

COUNTS = NAMES[:5]

#: More of these never raises a score.
NEVER_BETTER = ("symbols_per_word", "dup_line_share", "repeat_word_share", "capital_share", "exclamations_per_word", "top_word_share")


def quality_verdicts(docs: DataFrame, labels: DataFrame, statistics: str = "statistics", doc_id: str = "doc_id", label: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every row of ``docs``, which holds ``statistics_column`` of its text, with five counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` is true below ``LEAST_WORDS`` words (so for null and empty texts) and if
    over half the words lie in repeated 3-word windows. The trees judge the others: ``kept``
    is true from a ``score`` of ``LEAST_SCORE``. They learn from documents that pass the fixed
    limits and have a 0 or 1 in ``labels``; without any, all these are kept. Columns of the
    added names are replaced.
    """
    rows = materialize(docs.drop(*COUNTS, "base_failed", "score", "kept"), "statistics")
    rows = rows.withColumns({name: F.col(statistics)[i].cast("long") for i, name in enumerate(COUNTS)})
    rows = rows.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    known = labels.select(F.col(doc_id), F.col(label).alias("_label"))
    sample = sample_rows(rows.where("not base_failed").select(doc_id, statistics).join(known, doc_id), statistics, "_label", training_rows)
    trees = fit_trees(*sample, signs={NAMES.index(name): -1 for name in NEVER_BETTER})
    return rows.withColumn("score", score_column(trees, statistics)).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with the counts behind the fixed limits."""
    docs = load(spark, root, "documents").select("doc_id", statistics_column("text").alias("statistics"))
    return quality_verdicts(docs, load(spark, root, "labels")).select("doc_id", *COUNTS, "base_failed", "kept", "score")

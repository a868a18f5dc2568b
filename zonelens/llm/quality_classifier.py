"""Scores how likely a document is of good quality, learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.llm.boosted_trees import fit_trees, sample_rows, score_column
from zonelens.llm.text_statistics import statistics_column
from zonelens.llm.words import id_remainder
from zonelens.session import materialize
from zonelens.tables import load

# Labelled documents that the trees are fitted to, at most. Their statistics (20 numbers each) go to the driver.
TRAINING_ROWS = 30_000


def quality_scores(docs: DataFrame, labels: DataFrame, statistics: str = "statistics", doc_id: str = "doc_id", label: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Adds ``score``, the probability of label 1, to every row of ``docs``, which holds ``statistics_column`` of its text.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other labels, and ids that are null
    or unknown, teach nothing. Null texts count as empty and are scored like others. Without
    any labels each score is one half.
    """
    rows = materialize(docs.drop("score"), "statistics")
    known = labels.select(F.col(doc_id), F.col(label).alias("_label"))
    trees = fit_trees(*sample_rows(rows.select(doc_id, statistics).join(known, doc_id), statistics, "_label", training_rows))
    return rows.withColumn("score", score_column(trees, statistics))


def quality_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a third of them, chosen by id, is held out from learning."""
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    docs = load(spark, root, "documents").select("doc_id", statistics_column("text").alias("statistics"))
    scored = quality_scores(docs, load(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

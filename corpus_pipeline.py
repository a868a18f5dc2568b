"""Turns raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all documents that the stage before
kept. All but the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.llm.byte_pairs import VOCABULARY_FILE, with_tokens
from zonelens.llm.mixing import mixed
from zonelens.llm.near_duplicates import fingerprint_column, near_duplicates
from zonelens.llm.pseudonyms import pseudonym_column, secret_key
from zonelens.llm.quality_rules import quality_verdicts
from zonelens.llm.text_statistics import statistics_column
from zonelens.session import materialize
from zonelens.tables import load

# More than any file has; positions in the mix are numbered by file and row.
ROWS_IN_FILE = 1 << 40


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_verdicts(docs.withColumn("statistics", statistics_column("text")), load(spark, root, "labels"))
    return judged.where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    grouped = near_duplicates(docs.withColumn("fp", fingerprint_column("text", 3)), max_bits=3)
    return grouped.where("first_of_group").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal data in their texts, by the session's secret key."""
    return docs.withColumn("text", pseudonym_column("text", secret_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, sorted so that the files written from them, read in order, mix the sources."""
    return mixed(docs).orderBy("position").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, whether they decode to its exact text, and its ``position`` in the mix, by which the rows are sorted.

    ``docs`` are read from the files of the mix. Readers may take these in any order, so
    positions follow from each row's file and place there; they rise with gaps.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = docs.select("*", (part * ROWS_IN_FILE + F.col("_metadata.row_index")).alias("position")).orderBy("position")
    coded = with_tokens(placed, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("exact"), "position")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies the stages to the ``documents`` of ``root``; each is written before the next reads it."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

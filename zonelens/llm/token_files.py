"""Writes documents as flat files of token ids, which trainers map into memory, and reads them back.

A collection is a folder. For each part, in ascending order of document ids, it holds three
files without any header, all little-endian: ``.ids``, the token ids of all its documents, one after
the other, in 16 bits each if the vocabulary allows and else 32; ``.ends``, for each document the
number of the part's ids up to its end, in 64 bits; and ``.documents``, the document ids, in 64 bits. The
table ``parts`` names these files and gives each part's ``base``: how many ids all parts before
it hold. A document's place in the whole collection is its place in the part plus that base.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonelens.llm.shared_files import open_input, open_output, shared_folder
from zonelens.llm.words import text_bytes
from zonelens.session import materialize
from zonelens.tables import load

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1  # after each document

# Ids of known words that a task keeps, and ids that are read at once, about.
KEPT_IDS, IDS_AT_ONCE = 4_000_000, 1_000_000
TEXTS_AT_ONCE, WORDS_AT_ONCE = 256, 50_000

# A character that stands between words that are encoded in one go, and has a token of its own there.
MARK = b"\x01"
CLOSING = b",.;:!?"


class WordCoder:
    """Encodes texts with a tokenizer that takes lower case for upper and never joins characters across white space.

    Each different word goes through the tokenizer once and is then looked up. Punctuation after a
    letter has tokens of its own, so a word is the same with and without it.
    """

    def __init__(self, path: str, end: int = END_ID):
        # The batches of a task share one core; the tokenizer's own threads would take others'.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        (self.mark,) = self._ids(MARK)
        self.forget()

    def forget(self) -> None:
        # No word is empty, so that entry serves for the end of a text.
        self.number: dict[bytes, int] = {b"": 0}
        self.ids, self.starts = np.array([self.end], self.kind), np.array([0, 1])

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.kind)

    def _add(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def learn(self, words: list[bytes]) -> None:
        """Encodes new words, many in one go, each followed by a mark; words that hold the mark themselves go alone."""
        closed = {}
        for word in words:
            core = word.rstrip(CLOSING)
            if len(core) < len(word) and core.decode()[-1:].isalpha():
                closed[word] = core, word[len(core):]
        parts = dict.fromkeys(part for pair in closed.values() for part in pair) | dict.fromkeys(w for w in words if w not in closed)
        parts = [w for w in parts if w not in self.number]
        plain = [w for w in parts if MARK not in w]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            group = plain[at:at + WORDS_AT_ONCE]
            ids = self._ids(b"".join(w + b" " + MARK + b" " for w in group))
            marks = np.flatnonzero(ids == self.mark)
            self._add(group, np.delete(ids, marks), marks - np.arange(len(marks)))
        for word in parts:
            if MARK in word:
                ids = self._ids(word)
                self._add([word], ids, np.array([len(ids)]))
        if closed:
            ids, sizes = self._told([part for pair in closed.values() for part in pair])
            self._add(list(closed), ids, sizes.reshape(-1, 2).sum(axis=1).cumsum())

    def _told(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, one after the other, and how many each has."""
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        first, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        # Each id's place among the kept ones: its word's first, and on from there.
        return self.ids[np.repeat(first - (size.cumsum() - size), size) + np.arange(size.sum())], size

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, each with its end; and how many each has."""
        if len(self.ids) > KEPT_IDS:
            self.forget()
        words, lengths = [], []
        for text in texts:
            own = text.lower().split()
            words += own
            words.append(b"")
            lengths.append(len(own) + 1)
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            self.learn(new)
        ids, size = self._told(words)
        return ids, np.add.reduceat(size, np.cumsum([0, *lengths[:-1]])) if texts else size


@lru_cache(maxsize=1)
def word_coder(path: str, end: int) -> WordCoder:
    return WordCoder(path, end)


PART = "part int, name string, documents long, ids long, width long"


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", end: int = END_ID) -> str:
    """Encodes all documents with the vocabulary at ``path`` and writes them; returns the new folder.

    Documents lie in ascending order of their ids, which are whole numbers; those with equal ids are
    all kept, ordered by their texts. Rows without an id are left out, as no reader could ask for
    them. A part that is written again after a lost executor gets new files, and ``parts`` names only complete ones.
    """
    folder = shared_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, coder = f"{folder}/{uuid.uuid4().hex}", word_coder(path, end)
        documents = total = 0
        with open_output(f"{name}.ids") as ids, open_output(f"{name}.ends") as ends, open_output(f"{name}.documents") as numbers:
            for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
                coded, sizes = coder.encode(text_bytes(batch.column("text")))
                ids.write(coded.tobytes())
                ends.write((total + sizes.cumsum()).astype("<i8").tobytes())
                numbers.write(batch.column("id").to_numpy().astype("<i8").tobytes())
                documents, total = documents + len(batch), total + len(coded)
        if documents:
            part = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch({"part": part, "name": [name], "documents": [documents], "ids": [total], "width": [coder.kind.itemsize]})

    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    # Borders between parts follow from ids alone, so the driver samples no texts.
    in_order = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    parts = materialize(in_order.mapInArrow(write, PART), "parts")
    # One row for each part.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("*", F.coalesce(before, F.lit(0)).alias("base")).write.parquet(f"{folder}/parts")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the collection: ``doc_id``, ``start`` (the number of ids before it) and ``token_ids``, as little-endian unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            files = [open_input(f"{part['name']}.{kind}") for kind in ("ids", "ends", "documents")]
            ends, numbers = (np.frombuffer(file.read(), kind) for file, kind in zip(files[1:], ("<i8", "<i8")))
            starts = np.append(0, ends[:-1])
            cuts = np.flatnonzero(np.diff(starts // IDS_AT_ONCE, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(ends)]):
                first = int(starts[a])
                ids = np.frombuffer(files[0].read_at((int(ends[b - 1]) - first) * part["width"], first * part["width"]), f"<u{part['width']}").astype("<u4")
                own = [ids[x:y].tobytes() for x, y in zip(starts[a:b] - first, ends[a:b] - first)]
                yield pa.record_batch({"doc_id": numbers[a:b], "start": starts[a:b] + part["base"], "token_ids": pa.array(own, pa.binary())})

    parts = spark.read.parquet(f"{folder}/parts")
    # One task for each part, which is as large as a partition of the sort.
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(read, "doc_id long, start long, token_ids binary")


def token_files_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as token files, each then read back from there; without ``vocabulary``, with the one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    rows = read_token_files(spark, write_token_files(load(spark, root, "documents").select("doc_id", "text"), path))
    return rows.select("doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))

"""Byte-level BPE: texts to token ids by a ranked vocabulary, and back to bytes.

A text is split into pieces by a pattern. A piece that is a token itself is found through
a minimal perfect hash of the vocabulary. Any other piece starts as a chain of linked
bytes, and a heap yields the neighbours to merge next, lowest rank first.
"""

from __future__ import annotations

import os
from base64 import b64decode
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonelens.tables import load

#: How texts are split before merging: contractions, then letters, digits and other characters with one blank before, then blanks.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded pieces that a Python worker keeps; when there are more it starts afresh.
KEPT_PIECES = 500_000


class PerfectHash:
    """Gives each of ``n`` keys a slot of its own among ``n`` slots.

    Keys are dealt to buckets. From the largest bucket on, each gets the first seed that
    sends its keys to free slots; buckets of one key name their slot instead, as -1 - slot.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: list[list[bytes]] = [[] for _ in range(self.size // 4 + 1)]
        for key in keys:
            buckets[xxh64_intdigest(key) % len(buckets)].append(key)
        self.seeds, taken = [0] * len(buckets), bytearray(self.size)
        single = []
        for at in sorted(range(len(buckets)), key=lambda i: -len(buckets[i])):
            if len(buckets[at]) < 2:
                single += [at] * len(buckets[at])
                continue
            seed = 1
            while len(slots := {s for k in buckets[at] if not taken[s := xxh64_intdigest(k, seed) % self.size]}) < len(buckets[at]):
                seed += 1
            self.seeds[at] = seed
            for slot in slots:
                taken[slot] = 1
        for at, slot in zip(single, (s for s in range(self.size) if not taken[s])):
            self.seeds[at] = -1 - slot

    def slot(self, key: bytes) -> int:
        """The slot of a key; for anything else, some slot."""
        seed = self.seeds[xxh64_intdigest(key) % len(self.seeds)]
        return -1 - seed if seed < 0 else xxh64_intdigest(key, seed) % self.size


class Vocabulary:
    """Tokens by rank, as a ``.tiktoken`` file lists them: on each line a token in base 64 and its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.hash = PerfectHash(list(ranks))
        self.slots: list = [None] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.hash.slot(token)] = token, rank
        self.span = max(ranks.values()) + 1
        # What two neighbours become, by left * span + right.
        self.merges = {ranks[t[:i]] * self.span + ranks[t[i:]]: rank
                       for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bytes = [ranks[bytes([b])] for b in range(256)]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        token, rank = self.slots[self.hash.slot(piece)]
        return [rank] if token == piece else self.merged(piece)

    def merged(self, piece: bytes) -> list[int]:
        """Merges the neighbours of lowest rank, the leftmost first, until none form a token."""
        found, span, n = self.merges.get, self.span, len(piece)
        ids = [self.bytes[b] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The heap holds rank * n + place of the left neighbour.
        heap = [rank * n + i for i in range(n - 1) if (rank := found(ids[i] * span + ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), n)
            right = after[left]
            if right == n or found(ids[left] * span + ids[right]) != rank:
                continue  # one of the two has since been merged
            ids[left], ids[right] = rank, -1
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (merged := found(rank * span + ids[right])) is not None:
                    heappush(heap, merged * n + left)
            left = before[left]
            if left >= 0 and (merged := found(ids[left] * span + rank)) is not None:
                heappush(heap, merged * n + left)
        return [i for i in ids if i >= 0]


class PackedPieces(dict):
    """Pieces already met, with their ids packed as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = self.vocabulary.encode(piece.encode())
        packed = self[piece] = pack(f"<{len(ids)}I", *ids)
        return packed


@lru_cache(maxsize=1)
def met_pieces(vocabulary: Vocabulary) -> PackedPieces:
    """The pieces that this Python worker has met, in this task or an earlier one."""
    return PackedPieces(vocabulary)


def encoded(text: str, vocabulary: Vocabulary) -> bytes:
    """The token ids of a whole text, packed as little-endian unsigned 32-bit numbers."""
    known = met_pieces(vocabulary)
    if len(known) > KEPT_PIECES:
        known.clear()
    return b"".join(map(known.__getitem__, regex.findall(PIECES, text)))


def decoded(ids: bytes, vocabulary: Vocabulary) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def coded_column(text: str, vocabulary) -> Column:
    """``token_ids``, packed, of each whole text and the bytes they give back, ``decoded``; a null text is empty.

    ``vocabulary`` is a broadcast ``Vocabulary``.
    """

    @F.arrow_udf("token_ids binary, decoded binary")
    def coded(texts: pa.Array) -> pa.Array:
        ids = [encoded(text.as_py() or "", vocabulary.value) for text in texts]
        back = [decoded(x, vocabulary.value) for x in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.binary())], ["token_ids", "decoded"])

    # Spark would run a deterministic function again for each use of its result.
    return coded.asNondeterministic()(text)


def with_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, ``token_ids`` (packed) and ``decoded``, the bytes they give back.

    Columns of these names are replaced. The vocabulary is read by the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path))
    kept = [c for c in docs.columns if c not in ("n_tokens", "token_ids", "decoded")]
    coded = docs.select(*kept, coded_column(text, vocabulary).alias("_coded")).select(*kept, "_coded.*")
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def byte_pairs_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    coded = with_tokens(load(spark, root, "documents").select("doc_id", "text"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

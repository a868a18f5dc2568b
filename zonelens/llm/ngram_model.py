"""Scores texts with a language model of words, word pairs and word triples learned from a corpus of any size.

The model is a trie of three levels. The first holds the corpus's words, as sorted hashes, and
running totals of their counts. The second holds for each word the words that follow it,
with quantised probabilities. A follower is filed under ``word * all words + follower``, so
the whole level is one rising sequence in which each word has a stretch of its own; a search
for the successor of such a number finds a pair, or the two ends of a word's stretch. The
third holds in the same way what follows each pair, filed under the pair's place in its file
of the second. All levels lie as Elias-Fano sequences in files of bounded size in the shared
checkpoint folder. Tasks map these files into memory and read only the pages that they need.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonelens.llm.elias_fano import Rising
from zonelens.llm.shared_files import is_mounted, open_input, open_output, shared_folder
from zonelens.llm.words import id_remainder, text_bytes
from zonelens.session import materialize
from zonelens.tables import load

END = b""  # the token after a text's last word, and before its first
DISCOUNT = 0.75  # taken from every count and given to what was not seen

# Words in one file, and word pairs with what follows them, about.
WORDS_IN_FILE, PAIRS_IN_FILE = 2_000_000, 2_000_000

CHUNK_BYTES = 4 << 20  # of text that is handled at once
ROWS_AT_ONCE = 128  # of an Arrow batch that are Python objects at a time
SMALLEST = -12.0  # decimal logarithm of the smallest probability that a byte can stand for
TOP_BIT = np.uint64(1 << 63)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that start inside send texts to Python workers about ``CHUNK_BYTES`` at a time.

    Spark's usual batches hold up to 64 MB, which the executor and the worker would both keep room for.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def give_back_memory() -> None:
    """Returns what Arrow and the C library keep of freed memory, as a worker that has built files goes on to score texts."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in groups of about ``CHUNK_BYTES``; only the group at hand is turned into Python objects."""
    give_back_memory()
    part, size = [], 0
    for at in range(0, len(texts), ROWS_AT_ONCE):
        for text in text_bytes(texts.slice(at, ROWS_AT_ONCE)):
            part.append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the different tokens; each token as a place among them, and the token before it; tokens in each text."""
    words, lengths = [], []
    for text in texts:
        own = text.lower().split()
        words += own
        words.append(END)
        lengths.append(len(own) + 1)
    number = dict(zip(dict.fromkeys(words), range(len(words))))
    hashes = np.fromiter(map(xxh64_intdigest, number), np.uint64, len(number))
    order = hashes.argsort()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    told = place[np.fromiter(map(number.__getitem__, words), np.int64, len(words))]
    return hashes[order], told, np.concatenate([told[-1:], told[:-1]]), np.array(lengths)


def write_file(folder: str, **arrays: np.ndarray) -> str:
    """Writes arrays to a new file in ``folder`` and returns its address."""
    name = f"{folder}/{uuid.uuid4().hex}.arrow"
    table = pa.table({k: pa.LargeListArray.from_arrays([0, v.nbytes], np.ascontiguousarray(v).view(np.uint8)) for k, v in arrays.items()})
    with open_output(name) as out, pa.ipc.new_file(out, table.schema) as file:
        file.write_table(table)
    return name


def _arrays(name: str) -> dict[str, np.ndarray]:
    """The arrays of a file as bytes. They lie where the file does: a single list's values are read without a copy."""
    row = pa.ipc.open_file(open_input(name)).get_batch(0)
    return {k: row.column(k).values.to_numpy() for k in row.schema.names}


# A mapped file takes no memory of its own; one that had to be fetched takes about 5 MB.
_mapped, _fetched = lru_cache(maxsize=4096)(_arrays), lru_cache(maxsize=64)(_arrays)


def read_file(name: str) -> dict[str, np.ndarray]:
    """The arrays of a file: mapped into memory if the folder is mounted here, else fetched."""
    return (_mapped if is_mounted(name) else _fetched)(name)


PARTS = {"low": "<u8", "high": "<u8", "ones": "<i8", "zeros": "<i8"}


def stored(name: str, numbers: Rising) -> dict[str, np.ndarray]:
    shape = np.array([numbers.size, numbers.width])
    return {f"{name}_{part}": getattr(numbers, part).astype(kind, copy=False) for part, kind in PARTS.items()} | {f"{name}_shape": shape}


def rising(file: str, name: str) -> Rising:
    """A sequence that a file holds."""
    arrays = read_file(file)
    size, width = arrays[f"{name}_shape"].view("<i8").tolist()
    return Rising(*[arrays[f"{name}_{part}"].view(kind) for part, kind in PARTS.items()], size, width)


class Level:
    """The files of one level in rising order: their addresses, first numbers, sizes and totals."""

    def __init__(self, files: list):
        files = sorted(files, key=lambda f: int.from_bytes(f["first"]))
        self.names = [f["name"] for f in files]
        self.firsts = np.array([int.from_bytes(f["first"]) for f in files], np.uint64)
        self.sizes, self.totals = (np.array([0, *(f[k] for f in files)], np.int64).cumsum() for k in ("size", "total"))

    def parts(self, values: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """For rising values: each file that they fall into, their slice, and their distance from its first number."""
        at = [0, *np.searchsorted(values, self.firsts[1:]).tolist(), len(values)]
        for file, (start, end) in enumerate(zip(at, at[1:])):
            if start < end and self.names:
                own = values[start:end]
                yield file, slice(start, end), np.where(own < self.firsts[file], 0, own - self.firsts[file])


class Words(Level):
    """The first level."""

    @property
    def count(self) -> int:
        return int(self.sizes[-1])

    @property
    def total(self) -> int:
        return int(self.totals[-1])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rising hashes: the word's number (-1 if unknown), its count, and the counts of all words before it."""
        number, times, before = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        for file, own, distance in self.parts(hashes):
            at = rising(self.names[file], "words").find(distance)
            known = (at >= 0) & (hashes[own] >= self.firsts[file])
            totals = rising(self.names[file], "totals")
            start, end = totals[at[known]].astype(np.int64), totals[at[known] + 1].astype(np.int64)
            where = np.flatnonzero(known) + own.start
            number[where], times[where], before[where] = at[known] + self.sizes[file], end - start, start + self.totals[file]
        return number, times, before

    def times(self, numbers: np.ndarray) -> np.ndarray:
        """The counts of rising word numbers."""
        out, at = np.zeros(len(numbers), np.int64), np.searchsorted(numbers, self.sizes)
        for file, (start, end) in enumerate(zip(at, at[1:])):
            if start < end:
                totals, own = rising(self.names[file], "totals"), numbers[start:end] - self.sizes[file]
                out[start:end] = (totals[own + 1] - totals[own]).astype(np.int64)
        return out


def to_bytes(shares: np.ndarray, kind: type = np.uint8) -> np.ndarray:
    """Shares as logarithms in whole steps, as fine as ``kind`` has room for."""
    most = np.iinfo(kind).max
    return np.clip(np.rint(np.log10(shares) * (most / SMALLEST)), 0, most).astype(kind)


def from_bytes(steps: np.ndarray) -> np.ndarray:
    return 10 ** (steps * (SMALLEST / np.iinfo(steps.dtype).max))


class Pairs(Level):
    """The second level and the third below it.

    A very common pair can reach over several files. Each of them has the pair, with what follows
    it there; its whole counts are in ``split``.
    """

    def __init__(self, files: list, words: int):
        files = sorted(files, key=lambda f: f["file"])
        self.names, self.fan = [f["name"] for f in files], words + 1
        # For the first and the last pair of each file: its key, its count and followers there, and its first word's count.
        ends = np.array([np.frombuffer(f["ends"], "<u8") for f in files], np.uint64).reshape(-1, 2, 4)
        self.firsts = ends[:, 0, 0]
        again = np.append(False, ends[1:, 0, 0] == ends[:-1, 1, 0])[:len(files)]
        # Where a file begins within a pair, it holds only third words from this one on.
        self.thirds = np.where(again, np.array([f["third"] for f in files], np.int64), 0)
        sizes = np.array([f["size"] for f in files], np.int64)
        self.sizes = sizes.cumsum() - sizes - again.cumsum()

        parts = np.concatenate([ends[:, 0], ends[sizes > 1, 1]])
        parts = parts[np.isin(parts[:, 0], self.firsts[again])]
        self.split, one, of = np.unique(parts[:, 0], return_index=True, return_inverse=True)
        times, followers = (np.bincount(of, parts[:, i], len(one)) for i in (1, 2))
        self.split_shares, self.split_passed_on = (times - DISCOUNT) / parts[one, 3], DISCOUNT * followers / times
        # Triples of such a pair have their shares of its count in their file; these are for each file the pair and that count's share of the whole.
        self.scales = [[] for _ in files]
        for side, chosen in enumerate((sizes > 0, sizes > 1)):
            for file in np.flatnonzero(chosen & np.isin(ends[:, side, 0], self.split)):
                key, part = ends[file, side, :2]
                self.scales[file].append((key, part / times[np.searchsorted(self.split, key)]))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """How many pairs lie below each of the rising keys."""
        out = np.zeros(len(keys), np.int64)
        for file, own, distance in self.parts(keys):
            out[own] = rising(self.names[file], "pairs").successor(distance) + self.sizes[file]
        return out

    def find(self, keys: np.ndarray, of: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Looks up rising pairs, and rising triples given by the place of their pair in ``keys`` and their third word.

        Every pair needs a triple; its third word may be one too high for a word. Returns the
        discounted share of each pair among those of its first word, what each pair passes on to
        shorter contexts, and the discounted share of each triple among those of its pair. What
        was not seen has no share and passes everything on.
        """
        pair_shares, passed_on, shares = np.zeros(len(keys)), np.ones(len(keys)), np.zeros(len(of))
        if not len(keys) or not self.names:
            return pair_shares, passed_on, shares
        start = np.searchsorted(keys, self.firsts[1:])
        same = keys[np.minimum(start, len(keys) - 1)] == self.firsts[1:]
        cuts = [0, *np.searchsorted(of * self.fan + third, start * self.fan + np.where(same, self.thirds[1:], 0)).tolist(), len(of)]
        for file, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                arrays, low, high = read_file(self.names[file]), of[a], of[b - 1] + 1
                own, first = keys[low:high], self.firsts[file]
                at = np.where(own < first, -1, rising(self.names[file], "pairs").find(np.where(own < first, 0, own - first)))
                known = np.flatnonzero(at >= 0)
                pair_shares[known + low] = from_bytes(arrays["pair_shares"][at[known]])
                passed_on[known + low] = from_bytes(arrays["passed_on"].view("<u2")[at[known]])
                above = at[of[a:b] - low]
                asked = np.flatnonzero((above >= 0) & (third[a:b] < self.fan - 1))
                at = rising(self.names[file], "triples").find(above[asked] * self.fan + third[a:b][asked])
                shares[asked[at >= 0] + a] = from_bytes(arrays["shares"][at[at >= 0]])
                for key, scale in self.scales[file]:
                    shares[a:b][keys[of[a:b]] == key] *= scale
        if len(self.split):
            at = np.minimum(np.searchsorted(self.split, keys), len(self.split) - 1)
            known = self.split[at] == keys
            pair_shares[known], passed_on[known] = self.split_shares[at[known]], self.split_passed_on[at[known]]
        return pair_shares, passed_on, shares


FILE = "name string, first binary, size long, total long"
PAIR_FILE = "name string, file long, ends binary, third long, size long"


def _file_row(name: str, first: int, size: int, total: int) -> pa.Table:
    return pa.table({"name": [name], "first": pa.array([int(first).to_bytes(8)], pa.binary()), "size": [size], "total": [int(total)]})


def word_level(texts: DataFrame, folder: str) -> Words:
    """Counts the tokens of all texts in the one column of ``texts``."""

    def count(batches):
        for batch in batches:
            for part in chunks(batch.column(0)):
                hashes, told, _, _ = tokens(part)
                # With the top bit flipped, signed order is the order of the hashes.
                yield pa.record_batch({"word": (hashes ^ TOP_BIT).view(np.int64), "times": np.bincount(told)})

    def write(batches):
        table = pa.Table.from_batches(batches)
        if len(table):
            hashes, times = table["word"].to_numpy().view(np.uint64) ^ TOP_BIT, table["times"].to_numpy()
            totals = np.concatenate([[0], times.cumsum()])
            name = write_file(folder, **stored("words", Rising.of(hashes - hashes[0])), **stored("totals", Rising.of(totals)))
            yield from _file_row(name, hashes[0], len(hashes), totals[-1]).to_batches()

    counts = materialize(texts.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")), "words")
    files = counts.repartitionByRange(counts.count() // WORDS_IN_FILE + 1, "word").sortWithinPartitions("word")
    return Words(files.mapInArrow(write, FILE).collect())  # one row for each file


def triples(told: np.ndarray, before: np.ndarray, lengths: np.ndarray, different: int) -> tuple[np.ndarray, ...]:
    """The different pairs and triples of neighbouring tokens in the texts that ``tokens`` describes.

    Returns the first and second token of each pair; the pair and third token of each triple, which
    is ``different`` after a text's end; how often each triple occurs; and the triple that starts
    before each token. All are in rising order.
    """
    after = np.append(told[1:], different)
    after[lengths.cumsum() - 1] = different
    pairs, pair = np.unique(before * different + told, return_inverse=True)
    found, of, seen = np.unique(pair * (different + 1) + after, return_inverse=True, return_counts=True)
    return *np.divmod(pairs, different), *np.divmod(found, different + 1), seen, of


def by_byte(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: those that are mostly zero then take hardly any room when compressed."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_by_byte(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pair_level(texts: DataFrame, folder: str, words: Words) -> Pairs:
    """Counts the pairs of neighbouring tokens of all texts, and what follows each pair.

    Triples are dealt to files by the share of all triples that would lie below them if words
    followed each other by chance. So the files are in order and about equally large, and
    what follows a very common word or pair spreads over several.
    """
    files = words.total // PAIRS_IN_FILE + 1

    def count(batches):
        for batch in batches:
            for part in chunks(batch.column(0)):
                hashes, told, before, lengths = tokens(part)
                number, times, below = words.find(hashes)
                first, second, pair, third, seen, _ = triples(told, before, lengths, len(hashes))
                keys = number[first].astype(np.uint64) * np.uint64(words.count) + number[second].astype(np.uint64)
                inner = below[second][pair] + times[second][pair] * (np.append(below, words.total)[third] / words.total)
                file = (below[first][pair] + times[first][pair] * (inner / words.total)) * (files / words.total)
                file = np.minimum(file.astype(np.int64), files - 1)
                cuts = np.flatnonzero(np.diff(file, prepend=-1))
                ends = [*cuts[1:], len(file)]
                binary = lambda x: pa.array([by_byte(x[a:b]) for a, b in zip(cuts, ends)], pa.binary())
                steps = np.diff(keys[pair], prepend=np.uint64(0))
                steps[cuts] = keys[pair[cuts]]
                yield pa.record_batch({
                    "file": file[cuts], "pairs": binary(steps),
                    "thirds": binary(np.append(number, words.count)[third].astype("<u4")), "times": binary(seen.astype("<u4"))})

    def write(table: pa.Table) -> pa.Table:
        give_back_memory()
        # One cell at a time becomes a Python object.
        keys = np.concatenate([from_by_byte(x.as_py(), "<u8").cumsum(dtype=np.uint64) for x in table["pairs"]])
        third, seen = (np.concatenate([from_by_byte(x.as_py(), "<u4") for x in table[c]]) for c in ("thirds", "times"))
        pairs, pair = np.unique(keys, return_inverse=True)
        pair *= words.count + 1
        pair += third
        del keys, third
        order = pair.argsort()
        keys, seen = pair[order], seen[order]
        del pair, order
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, seen = keys[starts], np.add.reduceat(seen, starts, dtype=np.int64)
        pair, third = np.divmod(keys, words.count + 1)
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        times, followers = np.add.reduceat(seen, starts), np.diff(starts, append=len(pair))
        first, of = np.unique(pairs // np.uint64(words.count), return_inverse=True)
        word_times = words.times(first.astype(np.int64))[of]
        name = write_file(
            folder, **stored("pairs", Rising.of(pairs - pairs[0])), **stored("triples", Rising.of(keys)),
            pair_shares=to_bytes((times - DISCOUNT) / word_times), passed_on=to_bytes(DISCOUNT * followers / times, np.uint16),
            shares=to_bytes((seen - DISCOUNT) / times[pair]))
        ends = np.stack([pairs, times, followers, word_times], axis=1, dtype="<u8", casting="unsafe")[[0, -1]].tobytes()
        return pa.table({"name": [name], "file": table["file"][:1], "ends": pa.array([ends], pa.binary()), "third": [int(third[0])], "size": [len(pairs)]})

    counted = texts.mapInArrow(count, "file long, pairs binary, thirds binary, times binary")
    return Pairs(counted.groupBy("file").applyInArrow(write, PAIR_FILE).collect(), words.count)  # one row for each file


class Model:
    """Interpolated absolute discounting: what is taken from the followers of a pair goes to those of its second word, and from there to the words' own shares."""

    def __init__(self, words: Words, pairs: Pairs):
        if words.count >= 1 << 32:
            raise ValueError("more different words than pairs of them can be numbered")
        self.words, self.pairs = words, pairs

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """For each text: its tokens, those known, the logarithm by counts plus one, and the model's."""
        hashes, told, before, lengths = tokens(texts)
        number, times, _ = self.words.find(hashes)
        total, different = max(1, self.words.total), self.words.count
        # Unknown words share the discount of all known ones.
        alone = np.where(times > 0, (times - DISCOUNT) / total, DISCOUNT * different / total if different else 1)
        known = np.flatnonzero(times)
        starts = number[known].astype(np.uint64) * np.uint64(different)
        followers = self.pairs.places(starts + np.uint64(different)) - self.pairs.places(starts)
        word_passed_on = np.ones(len(hashes))
        word_passed_on[known] = DISCOUNT * followers / times[known]

        first, second, pair, third, _, of = triples(told, before, lengths, len(hashes))
        both = (times[first] > 0) & (times[second] > 0)
        keys = number[first[both]].astype(np.uint64) * np.uint64(different) + number[second[both]].astype(np.uint64)
        # A third word that is unknown, or none, gets the number after the last; sorted, as the unknown lie among the others.
        asked = np.flatnonzero(both[pair])
        last = np.append(np.where(times > 0, number, different), different)[third[asked]]
        place = (both.cumsum() - 1)[pair[asked]]
        order = np.lexsort((last, place)) if len(known) < len(hashes) else slice(None)
        pair_shares, pair_passed_on, shares = np.zeros(len(first)), np.ones(len(first)), np.zeros(len(pair))
        pair_shares[both], pair_passed_on[both], shares[asked[order]] = self.pairs.find(keys, place[order], last[order])

        after_word = (pair_shares + word_passed_on[first] * alone[second])[pair[of]]
        starts = lengths.cumsum() - lengths
        # A text's first word has only the text's start before it; all others follow a pair.
        likely = np.append(0, shares[of[:-1]] + pair_passed_on[pair[of[:-1]]] * after_word[1:])
        likely[starts] = after_word[starts]

        plain = np.log10((times + 1) / (self.words.total + different + 1))
        return np.stack([lengths, *(np.add.reduceat(x, starts) for x in ((times > 0)[told].astype(float), plain[told], np.log10(likely)))], axis=1)


def fit_model(texts: DataFrame) -> Model:
    """Learns from all texts in the one column of ``texts``; a null text is empty."""
    folder = shared_folder(texts.sparkSession, "ngrams")
    with small_batches(texts.sparkSession):
        words = word_level(texts, folder)
        return Model(words, pair_level(texts, folder, words))


def score_column(text: str, model: Model) -> Column:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each whole text; a null text is empty and so has one token, its end.

    ``score`` is the model's log10 probability of the text. ``base_score`` takes each word by
    itself, with one added to its count.
    """

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, 4)), *map(model.scores, chunks(texts))])
        columns = [found[:, 0].astype(np.int64), found[:, 1].astype(np.int64), found[:, 2], found[:, 3]]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_tokens", "n_known", "base_score", "score"])

    return scores(text)


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document; a seventh of them, chosen by id, is held out from learning."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    model = fit_model(docs.where(~held_out).select("text"))
    with small_batches(spark):
        scored = materialize(docs.select("doc_id", held_out.alias("held_out"), score_column("text", model).alias("found")), "scores")
    total = F.lit(model.words.total).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", total, "found.base_score", "found.score")

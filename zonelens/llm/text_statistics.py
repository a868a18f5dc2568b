"""Statistics of whole texts on which quality can be judged."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelens.llm.words import text_bytes

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
INNER_BYTES = bytes(range(0x80, 0xC0))  # of a character in UTF-8, all but its first byte
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"

#: The statistics in the order of the array. The first five are counts, the others describe shape.
NAMES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "mean_word_chars", "symbols_per_word", "dup_line_share", "repeat_word_share", "distinct_word_share",
    "capital_share", "digit_share", "exclamations_per_word", "stops_per_word", "commas_per_word",
    "words_per_line", "top_word_share", "long_word_share", "short_word_share", "inner_byte_share",
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs twice or more, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    repeated = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def statistics(text: bytes) -> list[float]:
    """The values of ``NAMES``; shares of an empty text are zero."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
    n, per_word, per_line = len(words), 1 / max(1, len(words)), 1 / max(1, len(lines))
    chars = len(text.translate(None, BLANKS + INNER_BYTES))
    count = lambda kinds: len(text) - len(text.translate(None, kinds))
    symbols, doubled, repeated = count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)
    times, lengths = Counter(words), np.fromiter(map(len, words), np.int64, n)
    return [
        n, chars, symbols, doubled, repeated,
        chars * per_word, symbols * per_word, doubled * per_line, repeated * per_word, len(times) * per_word,
        count(CAPITALS) / max(1, chars), count(DIGITS) / max(1, chars), text.count(b"!") * per_word, text.count(b".") * per_word, text.count(b",") * per_word,
        n * per_line, max(times.values(), default=0) * per_word, float((lengths > 15).sum()) * per_word, float((lengths < 3).sum()) * per_word, count(INNER_BYTES) / max(1, chars),
    ]


def statistics_column(text: str) -> Column:
    """The statistics of each text as an array of doubles; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def values(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x) for x in text_bytes(texts)], pa.list_(pa.float64()))

    return values(text)

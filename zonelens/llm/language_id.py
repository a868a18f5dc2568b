"""Tells a text's language with a small recurrent network that reads its bytes from both sides.

Texts are cut into windows. In each, two gated recurrent layers, one from the left and one
from the right, give every byte a probability for each language; a text's probabilities are
their mean over all its bytes. The network is trained here, in numpy, by backpropagation
through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelens.llm.words import id_remainder
from zonelens.tables import load

WINDOW = 64  # bytes
HIDDEN = 8  # numbers that each layer remembers

# Windows that the network is trained on, at most: one from each sampled text.
TRAINING_WINDOWS = 8_000
STEPS, BATCH, RATE = 160, 256, 0.03

WINDOWS_AT_ONCE = 2_048
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``WINDOW``, padded with zeros, and the number of rows of each text."""
    counts = np.array([-(-max(1, len(x)) // WINDOW) for x in texts], np.int64)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    for text, start in zip(texts, (counts.cumsum() - counts) * WINDOW):
        out[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(-1, WINDOW), counts


@dataclass
class Network:
    """``byte``: what each byte adds to the three gates; ``state``: what the state adds; both for the two directions. ``label``, ``bias``: states to languages."""

    languages: list[str]
    byte: np.ndarray
    state: np.ndarray
    label: np.ndarray
    bias: np.ndarray

    def read(self, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states after each byte, as (direction, byte, window, hidden); ``keep`` collects what training needs."""
        n, length = rows.shape
        both = np.stack([rows, rows[:, ::-1]])
        states = np.zeros((2, length + 1, n, HIDDEN), np.float32)
        side = np.arange(2)[:, None]
        for t in range(length):
            before = states[:, t]
            seen, recalled = self.byte[side, both[:, :, t]], before @ self.state
            gates = 0.5 + 0.5 * np.tanh(0.5 * (seen[..., :2 * HIDDEN] + recalled[..., :2 * HIDDEN]))
            hold, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(seen[..., 2 * HIDDEN:] + reset * recalled[..., 2 * HIDDEN:])
            states[:, t + 1] = new + hold * (before - new)
            if keep is not None:
                keep.append((before, gates, new, recalled[..., 2 * HIDDEN:]))
        return states[:, 1:]

    def probabilities(self, rows: np.ndarray, states: np.ndarray) -> np.ndarray:
        """For each byte and window, the probability of each language."""
        joined = np.concatenate([states[0], states[1, ::-1]], axis=-1)
        scores = joined @ self.label + self.bias
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probability of each language: the mean over its bytes."""
        rows, counts = windows(texts)
        sums = np.empty((len(rows), len(self.languages)))
        for at in range(0, len(rows), WINDOWS_AT_ONCE):
            part = rows[at:at + WINDOWS_AT_ONCE]
            shares = self.probabilities(part, self.read(part))
            sums[at:at + len(part)] = np.einsum("tnl,nt->nl", shares, (part > 0).astype(np.float32))
        total = np.add.reduceat(sums, counts.cumsum() - counts) if len(texts) else sums
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(rows: np.ndarray, labels: list[str]) -> Network:
    """Fits the network to windows and their languages, by Adam on the mean loss of all bytes."""
    rng = np.random.default_rng(0)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(languages, draw(2, 256, 3 * HIDDEN), draw(2, HIDDEN, 3 * HIDDEN), draw(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32))
    names = ("byte", "state", "label", "bias")
    first, second = ({name: np.zeros_like(getattr(net, name)) for name in names} for _ in range(2))
    for step in range(1, STEPS + 1 if len(languages) > 1 else 1):
        chosen = rng.integers(0, len(rows), BATCH)
        for name, slope in zip(names, slopes(net, rows[chosen], target[chosen])):
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope * slope - second[name])
            change = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            setattr(net, name, (getattr(net, name) - RATE * (1 - step / (STEPS + 1)) * change).astype(np.float32))
    return net


def slopes(net: Network, rows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """How the mean loss changes with ``byte``, ``state``, ``label`` and ``bias``."""
    kept: list = []
    states = net.read(rows, kept)
    wrong = net.probabilities(rows, states)
    wrong[:, np.arange(len(rows)), target] -= 1
    wrong *= (rows.T > 0)[..., None] / max(1, int((rows > 0).sum()))
    joined = np.concatenate([states[0], states[1, ::-1]], axis=-1)
    label = np.einsum("tnh,tnl->hl", joined, wrong)
    back = wrong @ net.label.T
    from_labels = np.stack([back[..., :HIDDEN], back[::-1, :, HIDDEN:]])
    byte, state = np.zeros_like(net.byte), np.zeros_like(net.state)
    both, side = np.stack([rows, rows[:, ::-1]]), np.arange(2)[:, None]
    later = np.zeros((2, len(rows), HIDDEN), np.float32)
    for t in range(rows.shape[1] - 1, -1, -1):
        before, gates, new, recalled = kept[t]
        hold, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        now = later + from_labels[:, t]
        d_new = now * (1 - hold) * (1 - new * new)
        d_gates = np.concatenate([now * (before - new), d_new * recalled], axis=-1) * gates * (1 - gates)
        np.add.at(byte, (side, both[:, :, t]), np.concatenate([d_gates, d_new], axis=-1))
        d_recalled = np.concatenate([d_gates, d_new * reset], axis=-1)
        state += before.transpose(0, 2, 1) @ d_recalled
        later = now * hold + d_recalled @ net.state.transpose(0, 2, 1)
    return byte, state, label, wrong.sum(axis=(0, 1))


def language_column(text: str, net: Network) -> Column:
    """``lang_pred`` and ``score`` of each whole text; a null text or one without a letter is ``und`` with score 0."""

    @F.arrow_udf("lang_pred string, score double")
    def languages(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), 256):
            part = texts.slice(at, 256).to_pylist()
            shares = net.predict([(x or "").lower().encode() for x in part])
            for text, best, score in zip(part, shares.argmax(axis=1), shares.max(axis=1)):
                known = bool(text and LETTER.search(text))
                names.append(net.languages[best] if known else UNKNOWN)
                scores.append(float(score) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return languages(text)


def trained_on(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = TRAINING_WINDOWS) -> Network:
    """A network trained on one window from each of at most ``most`` texts with a known language.

    The sample gives each language an equal share, however rare it is, and follows a hash of the
    window, so it is the same on every run. Null and empty texts teach nothing. Without any
    known language every text is ``und``.
    """
    start = F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1) + 1
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    sizes = known.groupBy(F.col(lang).alias("lang")).count().orderBy(F.desc("count"), "lang").limit(most).collect()
    if not sizes:
        return train(np.zeros((1, WINDOW), np.uint8), [UNKNOWN])
    share = most // len(sizes)
    # Hashes up to this let through a little more than the share, where the texts are.
    highest = [(r["lang"], min(2 ** 63 - 1, 2 ** 64 * min(r["count"], share + share // 10 + 20) // r["count"] - 2 ** 63)) for r in sizes]
    limits = F.broadcast(docs.sparkSession.createDataFrame(highest, "lang string, highest long"))
    parts = known.select(F.substring(text, start.cast("int"), F.lit(WINDOW)).alias("part"), F.col(lang).alias("lang"))
    parts = parts.withColumn("hash", F.xxhash64("part", "lang")).join(limits, "lang").where("hash <= highest")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "part"))
    sample = parts.withColumn("place", place).where(F.col("place") <= share).orderBy("hash", "part", "lang").collect()
    rows = [r["part"].lower().encode()[:WINDOW] for r in sample]
    return train(windows(rows)[0], [r["lang"] for r in sample])


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by id, is held out from learning."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    net = trained_on(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_column("text", net).alias("found")).select("doc_id", "held_out", "found.*")

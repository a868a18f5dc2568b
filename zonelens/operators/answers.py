"""The answer store: normalized observations and the answer in force per (type, name).

Every stored DNS lookup is a row ``(rtype, name) -> (rcode, answers, ttl)`` at a
time. The latest row per key is a grouped ``max_by`` on ``(observed_at, seq)``;
its partial aggregation collapses hot names (shared mail and name servers)
before the shuffle.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.answers import (
    NEGATIVE_TTL,
    is_positive,
    normalize_answers,
    normalized_ttl,
    trimmed_answers,
)
from zonelens.functions.hosts import clean_host, strip_space
from zonelens.functions.times import micros, ts
from zonelens.session import work_dir

# The fields of a latest answer. Its `answers` follow from its text.
ROW_FIELDS = ("rcode", "raw_answers", "ttl", "raw_ttl", "observed_at", "seq", "positive")


def normalize_observations(obs: DataFrame, ttl_floors: dict | None = None, negative_ttl: int = NEGATIVE_TTL) -> DataFrame:
    """Type upper-cased, name cleaned, answers normalized per type, TTL made positive or negative.

    Columns: seq, rtype, name, rcode, answers, ttl, observed_at, positive.
    """
    rtype = F.upper(strip_space("rtype"))
    out = obs.select(
        F.col("seq"),
        rtype.alias("rtype"),
        clean_host("name").alias("name"),
        F.col("rcode"),
        normalize_answers(rtype, "answers").alias("answers"),
        F.col("ttl").alias("raw_ttl"),
        F.col("observed_at"),
        trimmed_answers("answers").alias("raw_answers"),
    )
    out = out.withColumn("positive", is_positive("rcode", "raw_answers"))
    return out.withColumn("ttl", normalized_ttl("rtype", "raw_ttl", "positive", ttl_floors, negative_ttl))


def observations_for(obs: DataFrame, types=None, as_of=None, inclusive: bool = True, ttl_floors=None) -> DataFrame:
    """Normalized observations of some types, observed at (or before) ``as_of``."""
    if as_of is not None:
        cond = F.col("observed_at") <= ts(as_of) if inclusive else F.col("observed_at") < ts(as_of)
        obs = obs.filter(cond)
    norm = normalize_observations(obs, ttl_floors)
    if types is not None:
        norm = norm.filter(F.col("rtype").isin(*types))
    return norm


# Stored latest answers per observation table, each with the time it was cut at (None: no cut) and its types (None: all).
_STORES = weakref.WeakKeyDictionary()


def _row_of(kept, rtype, fields, ttl_floors) -> Column:
    """The wanted ``fields`` of a latest row, worked out from its stored columns."""
    made = {"observed_at": kept["observed_at"], "seq": kept["seq"]}
    for field in fields:
        if field == "ttl":
            made[field] = normalized_ttl(rtype, kept["raw_ttl"], kept["positive"], ttl_floors)
        elif field == "raw_answers":
            made[field] = trimmed_answers(kept["stored"])
            made["answers"] = normalize_answers(rtype, kept["stored"])
        else:
            made[field] = kept[field]
    return F.when(kept.isNotNull(), F.struct(*[value.alias(name) for name, value in made.items()]))


def _aggregate_latest(obs: DataFrame, types=None, as_of=None, inclusive: bool = True, ttl_floors=None,
                      fields=None, all_picks: bool = False, only_positive: bool = False) -> DataFrame:
    """The columns of ``latest_answers``, aggregated.

    The aggregation sorts its rows, so it gets them as they are stored, and names, which differ early, come first in its
    key. Answers are trimmed and normalized only for the rows that it picks. With ``all_picks``, for callers that need
    every column, each row goes into just one of the aggregates (failed, expired or valid) and the
    columns are the latest of these, so answer text is carried and normalized once. A single
    type is grouped by name alone, which spares a join by name another shuffle.
    """
    if as_of is not None:
        obs = obs.filter(F.col("observed_at") <= ts(as_of) if inclusive else F.col("observed_at") < ts(as_of))
    fields = fields or ROW_FIELDS
    rows = obs.select(F.upper(strip_space("rtype")).alias("rtype"), clean_host("name").alias("name"), "rcode", "observed_at", "seq",
                      F.col("answers").alias("stored"), F.col("ttl").alias("raw_ttl"), is_positive("rcode", "answers").alias("positive"))
    if types is not None:
        rows = rows.filter(F.col("rtype").isin(*types))
    if only_positive:
        rows = rows.filter("positive")
    sources = {"raw_answers": ("stored",), "ttl": ("raw_ttl", "positive")}
    carried = dict.fromkeys(["observed_at", "seq", *[c for f in fields for c in sources.get(f, (f,))]])
    order = F.struct("observed_at", "seq")
    positive = F.coalesce("positive", F.lit(False))
    kinds = {"_failed": ~positive} if all_picks else {"last": F.lit(True)}
    if as_of is None:
        kinds["pos"] = positive
    else:
        age = micros(ts(as_of)) - micros("observed_at")
        ttl = normalized_ttl("rtype", "raw_ttl", "positive", ttl_floors)
        valid = positive & (age < ttl.cast("bigint") * 1_000_000)
        kinds |= {"_expired": positive & ~valid} if all_picks else {"pos": positive}
        kinds["fresh"] = valid
    one_type = types is not None and len(types) == 1
    best = rows.groupBy(*(["name"] if one_type else ["name", "rtype"])).agg(
        *[F.max_by(F.struct(*carried), F.when(kind, order)).alias(name) for name, kind in kinds.items()])
    if one_type:
        best = best.withColumn("rtype", F.lit(types[0]))
    best = best.select("rtype", "name", *[_row_of(F.col(name), F.col("rtype"), fields, ttl_floors).alias(name) for name in kinds])
    if all_picks:
        best = best.withColumn("last", F.greatest(*kinds))
        if as_of is not None:
            best = best.withColumn("pos", F.greatest("_expired", "fresh"))
    return best.select("rtype", "name", "last", "pos", *([] if as_of is None else ["fresh"]))


def latest_answers(obs: DataFrame, types=None, as_of=None, inclusive: bool = True, ttl_floors=None,
                   fields=None, only_positive: bool = False) -> DataFrame:
    """Per (rtype, name): ``last``, the latest row, and ``pos``, the latest positive row.

    Latest means greatest ``(observed_at, seq)``; replayed rows share ``seq`` and
    are equal, so either copy serves. With ``as_of`` there is also ``fresh``, the
    latest positive row that has not expired by then. ``fields`` names the few
    row fields that a caller needs, which keeps answer text out of the shuffle.
    ``only_positive`` is for callers that read just ``pos`` or ``fresh``: failed rows may then be left out early.

    When ``share_answer_store`` has stored the answers of ``obs``, lookups
    without a time, or at the time of the store, read that store's partitions of
    the wanted types instead of aggregating again.
    """
    store, cut, kept = _STORES.get(obs, (None, None, None))
    held = kept is None or types is not None and set(types) <= set(kept)
    if store is not None and held and ttl_floors is None and (as_of is None or as_of == cut):
        return store if types is None else store.filter(F.col("rtype").isin(*types))
    return _aggregate_latest(obs, types, as_of, inclusive, ttl_floors, fields, only_positive=only_positive)


def share_answer_store(obs: DataFrame, cut=None, types=None) -> DataFrame:
    """Aggregate the latest answers of every key of ``obs`` once and serve later lookups from them.

    The store is written as Parquet partitioned by record type under the
    shared checkpoint folder, so each lookup scans one type's partition.
    Jobs that resolve many types (profiles, change tracking) call this first.
    ``cut`` is for observations that all lie before that time. ``types`` names the
    record types that a job looks up, if not all; lookups of others aggregate on their own.
    """
    if obs in _STORES:
        return _STORES[obs][0]
    path = work_dir(obs.sparkSession, "answers")
    _aggregate_latest(obs, types, cut, all_picks=True).write.mode("overwrite").partitionBy("rtype").parquet(path)
    store = obs.sparkSession.read.parquet(path)
    _STORES[obs] = (store, cut, types)
    return store


def observations_before(obs: DataFrame, as_of) -> DataFrame:
    """The observations made before ``as_of``, with their latest answers stored for every later lookup.

    Passing the result on gives all parts of a job the same point in time.
    """
    if obs in _STORES and _STORES[obs][1] == as_of:
        return obs
    before = obs.filter(F.col("observed_at") < ts(as_of))
    share_answer_store(before, as_of)
    return before


def current_answers(obs: DataFrame, as_of="2026-12-15 00:00:00", only_positive: bool = False,
                    include_expired: bool = False, ttl_floors: dict | None = None) -> DataFrame:
    """The answer in force per (rtype, name) at ``as_of``, optionally dropping expired or negative ones."""
    idx = latest_answers(obs, as_of=as_of, ttl_floors=ttl_floors)
    out = idx.select("rtype", "name", "last.*")
    if not include_expired:
        age = micros(ts(as_of)) - micros("observed_at")
        out = out.filter(age < F.col("ttl").cast("bigint") * 1_000_000)
    if only_positive:
        out = out.filter("positive")
    return out.select("rtype", "name", "rcode", "answers", "ttl", "observed_at", "seq")


def pending_lookups(wanted: DataFrame, obs: DataFrame, as_of="2026-12-15 00:00:00",
                    bypass_negative=("A", "AAAA"), ttl_floors: dict | None = None) -> DataFrame:
    """Distinct wanted (rtype, name) keys with no unexpired stored answer.

    A negative answer counts as an answer unless its type is bypassed. The result
    is the collector's next worklist.
    """
    keys = wanted.select("rtype", "name").distinct()
    idx = latest_answers(obs, as_of=as_of, ttl_floors=ttl_floors)
    age = micros(ts(as_of)) - micros("last.observed_at")
    fresh = (age < F.col("last.ttl").cast("bigint") * 1_000_000) & (
        F.col("last.positive") | ~F.col("rtype").isin(*bypass_negative)
    )
    answered = idx.filter(fresh).select("rtype", "name")
    return keys.join(answered, ["rtype", "name"], "left_anti")


def answer_changes(obs: DataFrame, as_of="2027-01-01 00:00:00", prev_as_of="2026-11-15 00:00:00") -> DataFrame:
    """Per key with a current row: changed when it is new, its rcode differs or its sorted answers differ.

    Both snapshots come from one aggregation: the latest row overall and the
    latest row at or before ``prev_as_of``.
    """
    norm = observations_for(obs, as_of=as_of)
    order = F.struct("observed_at", "seq")
    row = F.struct("rcode", F.array_sort("raw_answers").alias("answers"))
    snap = norm.groupBy("rtype", "name").agg(
        F.max_by(row, order).alias("cur"),
        F.max_by(row, F.when(F.col("observed_at") <= ts(prev_as_of), order)).alias("prev"),
    )
    changed = (
        F.col("prev").isNull()
        | ~F.col("cur.rcode").eqNullSafe(F.col("prev.rcode"))
        | ~F.col("cur.answers").eqNullSafe(F.col("prev.answers"))
    )
    return snap.select("rtype", "name", changed.alias("changed"))

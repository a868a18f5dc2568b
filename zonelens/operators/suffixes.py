"""Registrable domains under public-suffix rules.

Rules are a small reference table (``rule``, ``is_private``) holding plain
rules (``co.uk``), wildcards (``*.ck``) and exceptions (``!www.ck``). The rule
table is keyed by the text it must equal, then joined once per label depth as a
size-checked broadcast, so the domain side is never shuffled.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.hosts import _c, strip_space
from zonelens.operators.joins import broadcast_if_small


def rule_keys(suffixes: DataFrame) -> DataFrame:
    """One row per key text: which rule kinds use it, and its label count."""
    r = F.lower(strip_space("rule"))
    kind = F.when(r.startswith("!"), "exception").when(r.startswith("*."), "wildcard").otherwise("normal")
    key = F.when(kind == "exception", F.substring(r, 2, 10_000)).when(kind == "wildcard", F.substring(r, 3, 10_000)).otherwise(r)
    rules = suffixes.filter(F.col("rule").isNotNull()).select(key.alias("key"), kind.alias("kind"))
    return rules.filter(F.col("key") != "").groupBy("key").agg(
        F.bool_or(F.col("kind") == "normal").alias("is_normal"),
        F.bool_or(F.col("kind") == "wildcard").alias("is_wildcard"),
        F.bool_or(F.col("kind") == "exception").alias("is_exception"),
        F.size(F.split(F.first("key"), r"\.")).alias("depth"),
    )


_PREPARED = weakref.WeakKeyDictionary()


def prepared_rules(suffixes: DataFrame):
    """(rule keys, deepest key) for a rule table, computed once per table object."""
    if suffixes not in _PREPARED:
        keys = rule_keys(suffixes)
        max_depth = keys.agg(F.max("depth")).first()[0] or 0
        _PREPARED[suffixes] = (broadcast_if_small(keys), max_depth)
    return _PREPARED[suffixes]


def with_public_suffix(df: DataFrame, col: str, suffixes: DataFrame, out: str = "suffix_len") -> DataFrame:
    """Adds ``out``: the label count of the public suffix of ``col`` (null with no rule).

    An exception rule wins (its suffix drops the rule's first label); otherwise
    the longest of the plain and wildcard matches. A wildcard needs one more label.
    """
    keys, max_depth = prepared_rules(suffixes)
    host = F.lower(_c(col))
    n = F.size(F.split(host, r"\."))
    exc_lens, match_lens, tmp = [], [], []
    cur = df
    for j in range(1, max_depth + 1):
        cand = F.when(n >= j, F.call_function("substring_index", host, F.lit("."), F.lit(-j)))
        k = keys.select(
            F.col("key").alias(f"_k{j}"),
            F.col("is_normal").alias(f"_n{j}"),
            F.col("is_wildcard").alias(f"_w{j}"),
            F.col("is_exception").alias(f"_e{j}"),
        )
        cur = cur.withColumn(f"_c{j}", cand).join(k, F.col(f"_c{j}") == F.col(f"_k{j}"), "left")
        exc_lens.append(F.when(F.col(f"_e{j}"), F.lit(j - 1)))
        match_lens.append(F.when(F.col(f"_n{j}"), F.lit(j)))
        match_lens.append(F.when(F.col(f"_w{j}") & (n >= j + 1), F.lit(j + 1)))
        tmp += [f"_c{j}", f"_k{j}", f"_n{j}", f"_w{j}", f"_e{j}"]
    if max_depth == 0:
        return df.withColumn(out, F.lit(None).cast("int"))
    exc = F.greatest(*exc_lens) if len(exc_lens) > 1 else exc_lens[0]
    best = F.greatest(*match_lens) if len(match_lens) > 1 else match_lens[0]
    return cur.withColumn(out, F.coalesce(exc, best).cast("int")).drop(*tmp)


def with_registered_domain(df: DataFrame, col: str, suffixes: DataFrame,
                           out: str = "registered_domain", tld_out: str | None = "tld") -> DataFrame:
    """Adds the registrable domain (suffix plus one label) and the suffix's last label.

    A name equal to its suffix returns itself. With no matching rule the
    registrable domain is the last label and the TLD is the empty string.
    """
    host = F.lower(_c(col))
    labels = F.split(host, r"\.")
    n = F.size(labels)
    cur = with_public_suffix(df, col, suffixes, "_slen")
    slen = F.col("_slen")
    reg = (
        F.when(host.isNull(), F.lit(None))
        .when(slen.isNull(), F.element_at(labels, -1))
        .when(slen >= n, host)
        .otherwise(F.array_join(F.slice(labels, -(slen + 1), slen + 1), "."))
    )
    cur = cur.withColumn(out, reg)
    if tld_out:
        cur = cur.withColumn(tld_out, F.when(host.isNull(), F.lit(None)).when(slen.isNull(), F.lit("")).otherwise(F.element_at(labels, -1)))
    return cur.drop("_slen")


def with_suffix_text(df: DataFrame, col: str, suffixes: DataFrame, out: str = "public_suffix") -> DataFrame:
    """Adds the full public suffix text of ``col`` (the last label when no rule matches)."""
    host = F.lower(_c(col))
    labels = F.split(host, r"\.")
    cur = with_public_suffix(df, col, suffixes, "_slen")
    slen = F.coalesce(F.col("_slen"), F.lit(1))
    return cur.withColumn(out, F.array_join(F.slice(labels, -slen, slen), ".")).drop("_slen")

"""Host-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level domains collected at a slower pace because they attract abuse.
HIGH_RISK_TLDS = (
    "tk", "ml", "ga", "gq", "pw", "cn", "xyz", "top", "click", "buzz", "win", "site",
    "club", "icu", "bid", "cam", "date", "monster", "quest", "xin",
)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_c(col), F.lit(" \t\n\v\f\r"))


def clean_host(col) -> Column:
    """Trim white space, drop all trailing dots, lower-case."""
    host = strip_space(col)
    return F.lower(F.when(host.endswith("."), F.rtrim(host, F.lit("."))).otherwise(host))


def tld_of(col) -> Column:
    """Text after the last dot; empty when there is no dot (or the value is null)."""
    c = _c(col)
    return F.when(F.instr(c, ".") > 0, F.substring_index(c, ".", -1)).otherwise(F.lit(""))


def last_label(col) -> Column:
    return F.substring_index(_c(col), ".", -1)


def label_count(col) -> Column:
    return F.size(F.split(_c(col), r"\."))


def tld_bucket(tld, risky=HIGH_RISK_TLDS) -> Column:
    """Pacing bucket of a top-level domain: highrisk, uk, de, com (com and net) or rest."""
    t = _c(tld)
    return (
        F.when(t.isin(*risky), "highrisk")
        .when(t == "uk", "uk")
        .when(t == "de", "de")
        .when(t.isin("com", "net"), "com")
        .otherwise("rest")
    )


def ldh_repair(label) -> Column:
    """Keep ASCII letters, digits and hyphens, cut to 63, then drop edge hyphens."""
    kept = F.substring(F.regexp_replace(_c(label), r"[^A-Za-z0-9-]", ""), 1, 63)
    return F.regexp_replace(kept, r"^-+|-+$", "")


def is_ascii(col) -> Column:
    return ~_c(col).rlike(r"[^\x00-\x7F]")

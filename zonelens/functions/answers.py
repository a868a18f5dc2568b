"""Normalization of stored DNS answer text, per record type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelens.functions.hosts import _c, clean_host, strip_space

# Record types a collector stores.
RECORD_TYPES = ("NS", "SOA", "A", "AAAA", "MX", "TXT", "CAA", "DNSKEY", "SRV", "NAPTR", "CNAME", "PTR")
# Response codes a collector stores.
RCODES = ("NOERROR", "NXDOMAIN", "NODATA", "SERVFAIL", "TIMEOUT", "ERROR", "REFUSED")
HOST_TARGET_TYPES = ("NS", "PTR", "CNAME")
# Smallest positive TTL kept, in seconds.
MIN_POSITIVE_TTL = 5
# TTL given to failed and empty answers, in seconds.
NEGATIVE_TTL = 60


def host_target(a) -> Column:
    """Trimmed, no trailing dots, lower-case."""
    return clean_host(a)


def txt_text(a) -> Column:
    """Quoted chunks unquoted and joined with nothing; unquoted text as it is."""
    t = strip_space(a)
    return F.when(
        t.rlike(r'^".*"$'),
        F.array_join(F.regexp_extract_all(t, F.lit(r'"([^"]*)"'), 1), ""),
    ).otherwise(t)


def mx_text(a) -> Column:
    """`pref host.` becomes `pref:host`; other shapes stay as stored (trimmed)."""
    t = strip_space(a)
    host = F.lower(F.regexp_replace(F.regexp_extract(t, r"^\d+\s+(\S+)$", 1), r"\.+$", ""))
    return F.when(t.rlike(r"^\d+\s+\S+$"), F.concat(F.regexp_extract(t, r"^(\d+)", 1), F.lit(":"), host)).otherwise(t)


def normalize_answer(rtype, a) -> Column:
    r = _c(rtype)
    return (
        F.when(r.isin(*HOST_TARGET_TYPES), host_target(a))
        .when(r == "MX", mx_text(a))
        .when(r == "TXT", txt_text(a))
        .otherwise(strip_space(a))
    )


def normalize_answers(rtype, answers) -> Column:
    """All answers of a row normalized for its (upper-case) type; null becomes []."""
    arr = F.coalesce(_c(answers), F.array().cast("array<string>"))
    return F.transform(arr, lambda a: normalize_answer(rtype, a))


def trimmed_answers(answers) -> Column:
    arr = F.coalesce(_c(answers), F.array().cast("array<string>"))
    return F.transform(arr, lambda a: strip_space(a))


def is_positive(rcode, answers) -> Column:
    """NOERROR with at least one answer."""
    return (_c(rcode) == "NOERROR") & (F.coalesce(F.size(_c(answers)), F.lit(0)) > 0)


def normalized_ttl(rtype, ttl, positive, floors: dict | None = None, negative_ttl: int = NEGATIVE_TTL) -> Column:
    """Positive answers: greatest of 5, the TTL (null as 5) and the type floor; else negative_ttl."""
    floor = F.lit(MIN_POSITIVE_TTL)
    if floors:
        floor_map = F.create_map(*[x for k, v in floors.items() for x in (F.lit(k.upper()), F.lit(int(v)))])
        floor = F.coalesce(F.element_at(floor_map, _c(rtype)), F.lit(MIN_POSITIVE_TTL))
    pos_ttl = F.greatest(F.lit(MIN_POSITIVE_TTL), F.coalesce(_c(ttl), F.lit(MIN_POSITIVE_TTL)), floor)
    return F.when(_c(positive), pos_ttl).otherwise(F.lit(negative_ttl)).cast("int")


def mx_parts(a) -> Column:
    """(preference, exchange) of a normalized `pref:host` MX answer; other text is the exchange."""
    t = _c(a)
    shaped = t.rlike(r"^\d+:")
    pref = F.when(shaped, F.regexp_extract(t, r"^(\d+):", 1).try_cast("int"))
    host = F.when(shaped, F.regexp_extract(t, r"^\d+:(.*)$", 1)).otherwise(t)
    return F.struct(pref.alias("preference"), host.alias("exchange"))


def primary_mx(mx_answers) -> Column:
    """Exchange with the lowest preference, then the smallest host; unnumbered answers last."""
    keyed = F.transform(_c(mx_answers), lambda a: F.struct(
        mx_parts(a)["preference"].isNull().alias("unnumbered"),
        mx_parts(a)["preference"].alias("preference"),
        mx_parts(a)["exchange"].alias("exchange"),
    ))
    return F.array_min(keyed)

"""IPv4 expressions and the IPv6 helper."""

from __future__ import annotations

import sys

import ipaddress

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelens.functions.hosts import _c

# Ship this module's helpers with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def is_ipv4(col) -> Column:
    """Dotted IPv4 with four decimal parts 0-255 and no leading zeros; never null."""
    return F.coalesce(_c(col).rlike(IPV4_PATTERN), F.lit(False))


def ipv4_int(col) -> Column:
    """Integer of a valid dotted IPv4, null otherwise."""
    c = _c(col)
    parts = F.split(c, r"\.")
    value = (
        F.get(parts, 0).cast("bigint") * F.lit(16777216)
        + F.get(parts, 1).cast("bigint") * F.lit(65536)
        + F.get(parts, 2).cast("bigint") * F.lit(256)
        + F.get(parts, 3).cast("bigint")
    )
    return F.when(is_ipv4(c), value)


def ipv4_text(col) -> Column:
    """Dotted text of an IPv4 integer."""
    n = _c(col)
    parts = [(F.shiftright(n, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat(parts[0], *[x for part in parts[1:] for x in (F.lit("."), part)])


def ipv4_reverse_name(col) -> Column:
    """d.c.b.a.in-addr.arpa for a valid IPv4, null otherwise."""
    c = _c(col)
    return F.when(is_ipv4(c), F.concat_ws(".", F.reverse(F.split(c, r"\.")), F.lit("in-addr.arpa")))


def first_ipv4(arr) -> Column:
    """First element of an array that is a valid IPv4, or null."""
    return F.get(F.filter(_c(arr), lambda a: is_ipv4(a)), 0)


ADDRESS_SCHEMA = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("canonical", T.StringType()),
    T.StructField("reverse_name", T.StringType()),
])


def describe_address(text: str | None) -> dict:
    """Validity, version, canonical text and reverse name of one address or network."""
    if text is None:
        return {"valid": False, "version": None, "canonical": None, "reverse_name": None}
    try:
        if "/" in text:
            net = ipaddress.ip_network(text, strict=False)
            return {"valid": True, "version": net.version, "canonical": str(net),
                    "reverse_name": net.network_address.reverse_pointer}
        addr = ipaddress.ip_address(text)
        return {"valid": True, "version": addr.version, "canonical": str(addr),
                "reverse_name": addr.reverse_pointer}
    except ValueError:
        return {"valid": False, "version": None, "canonical": None, "reverse_name": None}


@F.pandas_udf(ADDRESS_SCHEMA)
def describe_addresses(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched address parser for the values that are not plain IPv4."""
    return pd.DataFrame([describe_address(t) for t in texts])


IPV6_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("high", T.LongType()),
    T.StructField("low", T.LongType()),
    T.StructField("length", T.IntegerType()),
])


def ipv6_network(text: str | None) -> dict:
    """Shortest text, the two halves of the first address (as signed 64-bit numbers) and prefix length; all null if it is no IPv6."""
    try:
        network = ipaddress.IPv6Network(text or "", strict=False)
    except ValueError:
        return {"text": None, "high": None, "low": None, "length": None}
    high, low = (int.from_bytes(network.network_address.packed[i:i + 8], signed=True) for i in (0, 8))
    return {"text": network.network_address.compressed.lower(), "high": high, "low": low, "length": network.prefixlen}


@F.pandas_udf(IPV6_SCHEMA)
def ipv6_networks(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched parser of IPv6 addresses and networks; a single address has length 128."""
    rows = pd.DataFrame([ipv6_network(t) for t in texts], columns=["text", "high", "low", "length"])
    return rows.astype({"high": "Int64", "low": "Int64", "length": "Int32"})

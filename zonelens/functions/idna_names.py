"""IDNA (UTS 46, nontransitional) for host names with non-ASCII labels.

Only names that contain a non-ASCII character reach Python; plain ASCII names
are handled by JVM expressions in the callers.
"""

from __future__ import annotations

import re
import sys

import idna as _idna
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NOT_LDH = re.compile(r"[^A-Za-z0-9-]")


def repair_label(label: str) -> str:
    """ASCII letters, digits and hyphens only, cut to 63, no edge hyphens."""
    return _NOT_LDH.sub("", label)[:63].strip("-")


def encode_label(label: str) -> str:
    """One label to ASCII under UTS 46; a rejected label is repaired instead."""
    try:
        return _idna.encode(label, uts46=True, transitional=False, std3_rules=False).decode("ascii").lower()
    except (_idna.IDNAError, UnicodeError, ValueError):
        return repair_label(label)


def encode_host(host: str | None, ascii_labels_too: bool) -> str | None:
    """Encode each label of a host; empty labels vanish.

    With ``ascii_labels_too`` every label goes through UTS 46 (host
    canonicalization); otherwise plain ASCII labels are kept as they are and
    only labels with other characters are encoded (worklist cleaning).
    """
    if host is None:
        return None
    out = []
    for label in host.split("."):
        if not label:
            continue
        if not ascii_labels_too and label.isascii():
            out.append(label)
            continue
        encoded = encode_label(label)
        if encoded:
            out.append(encoded)
    return ".".join(out).lower()


@F.pandas_udf(T.StringType())
def idna_worklist(hosts: pd.Series) -> pd.Series:
    return hosts.map(lambda h: encode_host(h, False))


@F.pandas_udf(T.StringType())
def idna_canonical(hosts: pd.Series) -> pd.Series:
    return hosts.map(lambda h: encode_host(h, True))


def decode_host(host: str) -> str:
    """A host name with its valid ``xn--`` labels in Unicode; others stay as they are."""

    def decoded(label: str) -> str:
        try:
            return _idna.ulabel(label) if label.startswith("xn--") else label
        except (_idna.IDNAError, UnicodeError):
            return label

    return ".".join(map(decoded, host.split(".")))


@F.pandas_udf(T.StringType())
def decode_hosts(hosts: pd.Series) -> pd.Series:
    return hosts.map(decode_host)

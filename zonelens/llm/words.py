"""Words and table columns that the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty.

    ``bytes.split()`` then yields the words (runs without space, tab, line feed,
    vertical tab, form feed or carriage return) and ``bytes.lower()`` changes A-Z only.
    """
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [x or b"" for x in texts.cast(kind).to_pylist()]


def id_remainder(doc_id: str, modulus: int) -> Column:
    """Splits documents into ``modulus`` stable folds by the CRC-32 of the id's text; a null id is in none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def sampled_rows(rows: DataFrame, most: int, available: int, *by: str) -> list[Row]:
    """At most ``most`` of about ``available`` rows, chosen by a hash of the columns ``by``, the same on every run.

    Hashes above the share that is wanted are left out where they are, so the driver
    receives little more than it keeps however many partitions there are.
    """
    hashed = F.xxhash64(*by)
    wanted = min(available, most + most // 10)
    highest = min(2 ** 63 - 1, 2 ** 64 * wanted // max(1, available) - 2 ** 63)
    return rows.where(hashed <= highest).orderBy(hashed, *by).limit(most).collect()

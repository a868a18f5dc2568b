"""Join helpers: size-checked broadcast and hot-key splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.session import materialize

# Largest row count of a dimension that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    as it is, so the join falls back to a shuffle join (which adaptive
    execution may still turn into a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df



# Left rows per key above which a join key counts as hot.
HOT_KEY_ROWS = 1_000_000


def join_shared_key(left: DataFrame, right: DataFrame, key: str, how: str = "left", hot_rows: int = HOT_KEY_ROWS,
                    stored: bool = False) -> DataFrame:
    """Join many ``left`` rows to the one ``right`` row of their key, with null and hot keys split off.

    Rows without a key match nothing, so they are never shuffled. A shared mail
    host or address can carry a third of all rows. Keys with more than
    ``hot_rows`` left rows are found by a partially aggregated count; there are at
    most ``len(left) / hot_rows`` of them, so their ``right`` rows (one per key,
    which is checked) are broadcast and the hot left rows join where they are. All
    other keys take an ordinary shuffle join. The left input is read several
    times, so it is written once first, unless ``stored`` says that it is a table already.
    """
    if not stored:
        left = materialize(left, "hot-split")
    keyed = left.filter(F.col(key).isNotNull())
    hot = keyed.groupBy(key).count().filter(F.col("count") > hot_rows).select(key)
    n_hot = hot.count()
    if n_hot:
        hot = F.broadcast(materialize(hot, "hot-keys"))
        hot_right = materialize(right.join(hot, key, "left_semi"), "hot-rows")
        if hot_right.count() > n_hot:
            raise ValueError(f"the right side has several rows for one {key}")
        cold = keyed.join(hot, key, "left_anti").join(right, key, how)
        joined = keyed.join(hot, key, "left_semi").join(F.broadcast(hot_right), key, how).unionByName(cold)
    else:
        joined = keyed.join(right, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(left.filter(F.col(key).isNull()), allowMissingColumns=True)

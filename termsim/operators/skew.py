"""Joining per-key statistics onto rows when a few keys hold most rows.

A corpus can have one marker term in a large share of its documents, or one
document id carrying a large share of its lines. A plain shuffle join on such
a key sends all of that key's rows to one task. Here the keys are split by how
many rows they carry:

* hot keys, each holding more than ``1 / max_hot_keys`` of all rows, are
  broadcast and joined map-side, where their rows already are spread over all
  tasks. There are fewer than ``max_hot_keys`` of them (their row counts would
  otherwise exceed the total), so the broadcast has a proven size bound;
* all other keys take a normal shuffle join, in which no key holds more than
  ``1 / max_hot_keys`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1024


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the session's checkpoint folder and continue from the written copy.

    Used where a table feeds several branches of a plan (both sides of a
    self-join, the hot and the cold side of a join): later stages read the
    written table instead of recomputing its lineage, the logical plan stays
    small, and a lost executor costs no recomputation from the raw input.
    """
    return df.checkpoint(eager=True)


def join_key_stats(
    rows: DataFrame,
    stats: DataFrame,
    key: str,
    weight: str,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join of `stats` (one row per key) onto `rows`, robust to hot keys.

    `weight` is a column of `stats` giving the number of `rows` with that key.
    """
    total = stats.agg(F.sum(weight)).scalar()
    is_hot = F.col(weight) * F.lit(max_hot_keys) > total
    hot = stats.where(is_hot)
    cold = stats.where(~is_hot)
    hot_rows = rows.join(F.broadcast(hot), key)
    cold_rows = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)
    return hot_rows.unionByName(cold_rows)

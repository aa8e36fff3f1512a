"""Table helpers: joins that broadcast only what is small, and each row beside the next in the order of an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsim.session import work_folder

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20  # as JSON text


def other_columns(rows: DataFrame, *new: str) -> list[str]:
    """Columns of `rows` that stay when columns called `new` are added; Spark's names differ by more than case."""
    return [c for c in rows.columns if c.lower() not in new]


def free_name(rows: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores before it until no column of `rows` has that name."""
    while other_columns(rows, wanted) != rows.columns:
        wanted = f"_{wanted}"
    return wanted


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """`rows` written as compressed Parquet to the shared work folder and read again: for long tables, a fraction of a checkpoint."""
    folder = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """`rows` (already written) marked for broadcast if they are few and short; otherwise Spark shuffles them."""
    return F.broadcast(rows) if is_small(rows, most) else rows


def is_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> bool:
    """Whether there are at most `most` rows, of at most BROADCAST_BYTES together."""
    if rows.count() > most:
        return False
    return (rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_BYTES


def with_following(rows: DataFrame, order: str, tie: str, values: dict[str, str]) -> DataFrame:
    """`rows` with columns of the next row by descending `order`; after the last row comes the first.

    `values` maps new column names to the columns they take from the next row.
    Null ids come last, rows with equal ids are ordered by `tie`. Rows are
    dealt into ranges of ids, about one per shuffle partition; the first row of
    each range is also sent to the range before it.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [F.lit(i / parts) for i in range(1, parts)]
    found = rows.agg(
        F.max(order).alias("last"), F.percentile_approx(order, F.array(*shares) if shares else F.array(F.lit(0.5)), 10 * parts).alias("cuts")
    ).first()
    if found["last"] is None:
        starts = []
    else:
        starts = sorted({found["last"], *found["cuts"]}, reverse=True)
    last_block = max(0, len(starts) - 1)
    first_ids = F.array(*[F.lit(s) for s in starts]) if starts else F.array().cast("array<bigint>")
    block = F.when(F.col(order).isNull(), F.lit(last_block)).otherwise(
        F.size(F.filter(first_ids, lambda start: start >= F.col(order))) - 1
    )
    own = F.struct(block.alias("block"), F.lit(False).alias("guest"))
    before = F.when(block == 0, F.lit(last_block)).otherwise(block - 1)
    guest = F.struct(before.alias("block"), F.lit(True).alias("guest"))
    is_first: Column = F.array_contains(first_ids, F.col(order)) if starts else F.lit(True)
    places = F.when(is_first, F.array(own, guest)).otherwise(F.array(own))
    dealt = rows.withColumn("_place", F.explode(places))
    dealt = dealt.withColumns({"_block": F.col("_place.block"), "_guest": F.col("_place.guest")}).drop("_place")
    # All new columns share one window, so the rows are shuffled once.
    following = Window.partitionBy("_block").orderBy("_guest", F.col(order).desc_nulls_last(), F.col(tie))
    dealt = dealt.withColumns({name: F.lead(column).over(following) for name, column in values.items()})
    return dealt.where(~F.col("_guest")).drop("_block", "_guest")

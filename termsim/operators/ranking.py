"""Orderings of scored pairs: global positions, labels, top-k per term and overall.

A global 1-based position is computed without moving all rows into one task:
the rows are range-partitioned and sorted by Spark's global sort, each row gets
its offset within its sorted partition, and the partition offsets (one small
row per partition) are summed and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsim.functions import format as fmt
from termsim.operators.skew import materialize

_SMALLEST = 1e-290  # scores below this are not told apart by sort_pairs
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """`df` with a 1-based gap-free position in the given total order.

    The sorted rows are materialised once, so the row ids and the per-partition
    counts read the same rows. Partitions stay in order, so writing the result
    keeps files and lines in position order.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    partition = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = ordered.groupBy(partition.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sorted data: a single-task running sum is bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.withColumn("_part", partition)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_row_id")
    )


def sort_pairs(pairs: DataFrame, descending: bool = False) -> DataFrame:
    """Pairs with their position by similarity (ascending by default), ties by term_a, term_b.

    Scores are ordered by their first 13 significant digits: mathematically equal
    scores computed in a different order differ in their last bits, and those
    must tie, while small scores keep their order.
    """
    size = F.greatest(F.abs("similarity"), F.lit(_SMALLEST))
    scale = F.pow(F.lit(10.0), F.lit(12) - F.floor(F.log10(size)))
    digits = F.rint(F.col("similarity") * scale) / scale
    score = digits.desc() if descending else digits.asc()
    ranked = with_positions(pairs, [score, F.col("term_a").asc(), F.col("term_b").asc()])
    return ranked.select("position", "term_a", "term_b", "similarity")


def sorted_vocabulary(idf: DataFrame) -> DataFrame:
    """The IDF table with each term's position in code-point order."""
    return with_positions(idf, [F.col("term").asc()]).select("position", "term", "idf")


def label_pairs(pairs: DataFrame) -> DataFrame:
    """``pair = 'a, b'`` with the similarity unchanged."""
    return pairs.select(fmt.pair_label(F.col("term_a"), F.col("term_b")).alias("pair"), "similarity")


def rounded_score(places: int = 12) -> Column:
    """Scores compared after rounding, so rounding noise never decides an order."""
    return F.round(F.col("similarity"), places)


def top_related_terms(pairs: DataFrame, k: int = 10) -> DataFrame:
    """For each term_a, its k best partners by rounded similarity, ties by term_b.

    ``row_number() <= k`` lets Spark limit each term's rows before the shuffle,
    so a term with very many partners sends at most k rows per task.
    """
    order = Window.partitionBy("term_a").orderBy(rounded_score().desc(), F.col("term_b").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("term_a", F.col("rank").cast("int").alias("rank"), "term_b", "similarity")
    )


def document_keywords(weights: DataFrame, k: int = 5) -> DataFrame:
    """Each document's k terms with the highest weights above 0, compared after rounding, ties by term."""
    order = Window.partitionBy("doc_id").orderBy(F.round("weight", 12).desc(), F.col("term").asc())
    ranked = weights.where(F.col("weight") > 0).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("doc_id", "rank", "term", "weight")


def top_pairs(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The k best unordered pairs (term_a < term_b) by rounded similarity, ties by terms.

    A top-k: each task keeps its k best rows, then the partial lists merge.
    """
    best = (
        pairs.where(F.col("term_a") < F.col("term_b"))
        .orderBy(rounded_score().desc(), F.col("term_a").asc(), F.col("term_b").asc())
        .limit(k)
    )
    order = Window.orderBy(rounded_score().desc(), F.col("term_a").asc(), F.col("term_b").asc())
    # At most k rows remain, so numbering them in one task is bounded by k.
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "term_a", "term_b", "similarity")

"""The documents most alike in their weighted terms, exactly, with little of it on disk.

Documents with the same vector are one item of the search, so thousands of
copies cost one. Vectors have length 1. Items are dealt into blocks, and a task
takes two blocks: it scores every item of the one against all of the other that
share a term with it, in memory, and returns only the nearest. The pairs
themselves, which grow with the square of the items, are never written.

Every term has a few champions, its postings with the largest weights. The
products that an item shares with champions are parts of scores, so the k-th
largest sum of them is a score that the k-th neighbour reaches at least: the bar
of the item. A block returns nothing below it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsim.operators.skew import join_key_stats, materialize

# A block has so many items at most; smaller tables are still dealt into a few blocks, of so many items at least.
BLOCK_ITEMS = 65536
FEW_BLOCKS = 8
LEAST_BLOCK_ITEMS = 512
_NOISE = 1e-9  # sums in another order differ less than this


def _items(weights: DataFrame, keep: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, item, n`` of every document, and each item's `keep` first documents; the item is the smallest id."""
    vectors = weights.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("vector"))
    vectors = materialize(vectors.select("doc_id", F.sha2(F.to_json("vector"), 256).alias("digest")))
    items = vectors.groupBy("digest").agg(F.min("doc_id").alias("item"), F.count(F.lit(1)).alias("n"))
    members = materialize(join_key_stats(vectors, items, "digest", "n").drop("digest"))
    order = Window.partitionBy("item").orderBy("doc_id")
    first = members.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= keep)
    return members, first.select("item", "doc_id")


def _unit_vectors(weights: DataFrame, members: DataFrame) -> DataFrame:
    """``item, term, df, u`` of every item: its weight at length 1; `term` is a number here."""
    weights = weights.join(members.where("doc_id = item").select("doc_id"), "doc_id", "left_semi")
    df = weights.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    numbered = materialize(df.withColumn("number", F.monotonically_increasing_id()))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("doc_id")))
    return materialize(
        join_key_stats(weights, numbered, "term", "df").select(
            F.col("doc_id").alias("item"), F.col("number").alias("term"), "df", (F.col("weight") / length).alias("u")
        )
    )


def _bars(unit: DataFrame, k: int) -> DataFrame:
    """``item, bar``: a score that each item's k-th neighbour reaches at least."""
    heaviest = Window.partitionBy("term").orderBy(F.desc("u"), "item")
    champions = unit.withColumn("_row", F.row_number().over(heaviest)).where(F.col("_row") <= k + 1)
    champions = champions.groupBy("term").agg(
        F.first("df").alias("df"), F.collect_list(F.struct(F.col("item").alias("other"), F.col("u").alias("v"))).alias("champions")
    )
    met = join_key_stats(unit.select("item", "term", "u"), materialize(champions), "term", "df").select("item", "u", F.inline("champions"))
    parts = met.where("item <> other").groupBy("item", "other").agg(F.sum(F.col("u") * F.col("v")).alias("part"))
    best = Window.partitionBy("item").orderBy(F.desc("part"))
    return parts.withColumn("_row", F.row_number().over(best)).where(F.col("_row") == k).select("item", F.col("part").alias("bar"))


def _nearest_of_block(keep: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function of two blocks' postings: each asking item's `keep` nearest items of the asked block."""

    def nearest(asking: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked.sort_values("shared")
        others, place = np.unique(asked["other"].to_numpy(), return_inverse=True)
        weights = asked["v"].to_numpy()
        terms, first = np.unique(asked["shared"].to_numpy(), return_index=True)
        ends = np.append(first[1:], len(asked))
        asking = asking[asking["term"].isin(terms)].sort_values(["item", "term"])
        items, start = np.unique(asking["item"].to_numpy(), return_index=True)
        stop = np.append(start[1:], len(asking))
        postings = np.searchsorted(terms, asking["term"].to_numpy())
        own, bars = asking["u"].to_numpy(), asking["bar"].to_numpy()
        found = []
        scores = np.zeros(len(others))
        for item, i, j in zip(items, start, stop):
            scores[:] = 0
            for row in range(i, j):
                listed = slice(first[postings[row]], ends[postings[row]])
                scores[place[listed]] += own[row] * weights[listed]
            near = np.flatnonzero(scores >= bars[i] - _NOISE if bars[i] > _NOISE else scores > 0)
            if len(near) > keep:
                rounded = np.round(scores[near], 12)
                near = near[rounded >= np.partition(rounded, -keep)[-keep]]
                near = near[np.lexsort((others[near], -np.round(scores[near], 12)))[:keep]]
            found.append((np.full(len(near), item), others[near], scores[near]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("item", "other", "similarity"), columns)))

    return nearest


def _candidates(unit: DataFrame, bars: DataFrame, keep: int = 11) -> DataFrame:
    """``item, other, similarity``: among them each item's `keep` nearest; an item is a neighbour of its own."""
    n_items = unit.agg(F.count_distinct("item")).scalar()
    few = F.least(F.lit(FEW_BLOCKS), F.ceil(n_items / F.lit(LEAST_BLOCK_ITEMS)))
    blocks = F.greatest(F.lit(1), few, F.ceil(n_items / F.lit(BLOCK_ITEMS))).cast("int")
    dealt = unit.select("item", "term", "u", blocks.alias("_blocks"))
    own = F.pmod(F.xxhash64("item"), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    asking = dealt.join(bars, "item", "left").select(
        own.alias("asking"), every.alias("asked"), "item", "term", "u", F.coalesce("bar", F.lit(0.0)).alias("bar")
    )
    asked = dealt.select(
        every.alias("asking"), own.alias("asked"), F.col("item").alias("other"), F.col("term").alias("shared"), F.col("u").alias("v")
    )
    both = asking.groupBy("asking", "asked").cogroup(asked.groupBy("asking", "asked"))
    item = dict(unit.dtypes)["item"]
    return both.applyInPandas(_nearest_of_block(keep), f"item {item}, other {item}, similarity double")


def related_documents(weights: DataFrame, k: int = 10) -> DataFrame:
    """``doc_id, rank, related_doc_id, similarity``: each document's k most similar other documents.

    `weights` has one row ``doc_id, term, weight`` for each term of a document,
    weights above 0. The similarity is the cosine; it is compared after rounding
    to 12 places, ties go to the smaller id. Documents that share a term with no
    other have no row. The result is exact.
    """
    weights = materialize(weights.select("doc_id", "term", "weight"))
    members, first = _items(weights, k + 1)
    unit = _unit_vectors(weights, members)
    scored = _candidates(unit, _bars(unit, k), k + 1)
    rounded = F.round("similarity", 12)
    # At most k + 1 items hold an item's first k documents besides itself: one is its own.
    nearest = Window.partitionBy("item").orderBy(rounded.desc(), "other")
    scored = scored.withColumn("_row", F.row_number().over(nearest)).where(F.col("_row") <= k + 1)
    found = scored.join(first.select(F.col("item").alias("other"), F.col("doc_id").alias("related_doc_id")), "other")
    listed = F.array_sort(F.collect_list(F.struct((-rounded).alias("order"), "related_doc_id", "similarity")))
    lists = found.groupBy("item").agg(listed.alias("related"))
    sizes = members.groupBy("item").agg(F.first("n").alias("n"))
    answered = join_key_stats(members.select("doc_id", "item"), materialize(lists.join(sizes, "item")), "item", "n")
    others = F.slice(F.filter("related", lambda x: x["related_doc_id"] != F.col("doc_id")), 1, k)
    return answered.select("doc_id", F.posexplode(others).alias("pos", "x")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("rank"), "x.related_doc_id", "x.similarity"
    )

"""Finding benchmark items inside documents, with DataFrame functions only.

Texts become sequences of hashed five-word shingles. Documents are compared
with an item in windows of the item's own size:

1. Windows are placed where a document shares a shingle with an item of that
   size, so that the shared shingle stands at its place in the item. A window
   without a shared shingle has similarity zero and is never needed.
2. Each window gets a 64-bit SimHash. Multi-index blocks find all items whose
   SimHash lies within `RADIUS` bits: of eight blocks of eight bits, one
   differs in at most one bit, and windows look up all values that close.
3. The similarity of window and item is the generalised Jaccard similarity of
   their shingle counts; matches reach `MIN_SIMILARITY`.

A SimHash is an estimate: a window at the lowest accepted similarity lies ten
bits away on average and within the radius in about 98 of 100 cases; an exact
copy always does.

Items and documents without words match nothing. Texts under five words are
one shingle. Repeated items each have their own matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.llm.tables import broadcast_if_small
from termsim.operators.skew import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 15
MOST_ITEM_KEYS = 20_000  # broadcast with their items' shingles up to this number
_BLOCKS, _BLOCK_BITS = 8, 8


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the runs of `size` lower-case words, in text order."""

    def hashed(words: Column) -> Column:
        count = F.greatest(F.size(words) - (size - 1), F.lit(1))
        each = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))
        return F.when(F.size(words) > 0, each).otherwise(F.array().cast("array<bigint>"))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.get(F.transform(F.array(words), hashed), F.lit(0))


def simhash_of(hashes: Column) -> Column:
    """A bit is set if more than half of the hashes have it."""
    def bit(place: Column) -> Column:
        votes = F.size(F.filter(hashes, lambda h: F.getbit(h, place) == 1))
        return F.when(votes * 2 > F.size(hashes), F.expr("1L")).otherwise(F.expr("0L"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), bit)
    return F.aggregate(F.reverse(bits), F.expr("0L"), lambda done, b: F.shiftleft(done, 1).bitwiseOR(b))


def _block_keys(fingerprint: Column, neighbours: bool) -> Column:
    """Block number and block value of each block; with neighbours also all values one bit away."""
    flips = [0] + [1 << b for b in range(_BLOCK_BITS)] * neighbours
    keys = []
    for block in range(_BLOCKS):
        value = F.shiftrightunsigned(fingerprint, block * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
        keys += [value.bitwiseXOR(F.lit(flip)) + (block << _BLOCK_BITS) for flip in flips]
    return F.array(*keys)


def weighted_similarity(left: Column, right: Column) -> Column:
    """Generalised Jaccard similarity of two arrays as bags: sum of minima over sum of maxima of the counts."""
    def count(hashes: Column, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda other: other == h))

    shared = F.aggregate(
        F.array_intersect(left, right), F.lit(0), lambda total, h: total + F.least(count(left, h), count(right, h))
    )
    return shared / (F.size(left) + F.size(right) - shared)


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``doc_id, item_id, first_word, n_shingles, similarity``: the best window of every item found in a document."""
    known = items.select(F.col(item_id).alias("item_id"), shingles(F.col(text)).alias("item"))
    known = materialize(known.where(F.size("item") > 0).withColumn("item_hash", simhash_of(F.col("item"))))
    places = known.select(F.size("item").alias("size"), F.posexplode("item").alias("offset", "shingle")).distinct()
    places = broadcast_if_small(materialize(places))

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # The outer form keeps Spark from adding a filter that computes the shingles twice.
    placed = own.select("doc_id", F.posexplode_outer(shingles(F.col("text"))).alias("at", "shingle"))
    windows = placed.join(places, "shingle").select(
        "doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size"
    )
    windows = materialize(windows.distinct())
    by_doc = materialize(windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("windows")))

    cut = own.join(broadcast_if_small(by_doc), "doc_id").select("doc_id", shingles(F.col("text")).alias("all"), "windows")
    sized = F.transform("windows", lambda w: F.struct(
        w["start"].alias("start"), F.slice("all", w["start"] + 1, w["size"]).alias("window")
    ))
    seen = cut.select("doc_id", F.inline_outer(sized)).where(F.size("window") > 0)
    # Repetitive texts have the same window at many places; only the first can be the best.
    seen = seen.groupBy("doc_id", "window").agg(F.min("start").alias("start"))
    seen = materialize(seen.withColumn("window_hash", simhash_of(F.col("window"))))

    probes = seen.withColumn("key", F.explode(_block_keys(F.col("window_hash"), neighbours=True)))
    index = materialize(known.withColumn("key", F.explode(_block_keys(F.col("item_hash"), neighbours=False))))
    near = probes.join(broadcast_if_small(index, MOST_ITEM_KEYS), "key").where(
        F.bit_count(F.col("window_hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS
    )
    checked = near.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), F.size("window").alias("size")))
    return (
        checked.where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id").agg(best.alias("best"))
        .select(
            "doc_id", "item_id", (-F.col("best.before")).alias("first_word"),
            F.col("best.size").alias("n_shingles"), "best.similarity",
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the documents that contain an item; documents without an id stay."""
    found = contaminated(docs, items, doc_id=doc_id, text=text).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(found, doc_id, "left_anti")

"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Scores are exact integer inner products. The components of an anchor are taken
in groups of eight, and the sums of all 256 subsets of each group are written
into a table. A candidate is stored as bit planes: plane b has bit b of every
component, eight components to a byte. Each byte then picks a subset sum, and
shifting and adding the sums of all planes, the highest first, gives the score.

Anchors and candidates are dealt into cells of bounded size, a block of anchors
against a part of the candidates. Every cell returns the best few rows of each
anchor, so a label or a vector that many rows share costs no task more. Positives
come from the rows of the anchor's label, negatives from all others: together
each pair is scored once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsim.operators.skew import materialize

POSITIVES = 5
NEGATIVES = 3
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95  # a negative's score, of the positive's
LARGEST = 1 << 27  # scaled components from here on, or below its negative, would not fit 64-bit scores
ANCHOR_BLOCK = 4_096
CANDIDATE_PART = 65_536
_TILE_ANCHORS, _TILE_CANDIDATES = 64, 1_024  # scored at once, so that sums stay in the processor's cache


def packed_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of integer rows in two's complement: rows × planes × bytes, the sign's plane last."""
    return np.stack([np.packbits((values >> b) & 1, axis=1, bitorder="little") for b in range(planes)], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of eight neighbouring components: groups × 256 × anchors."""
    groups = anchors.shape[1] // 8
    tables = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        have = 1 << bit
        tables[:, have : 2 * have] = tables[:, :have] + anchors[:, bit::8].T[:, None, :]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) with anchors (columns)."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for plane in range(planes.shape[1] - 1, -1, -1):
        total <<= 1
        for group in range(len(tables)):
            found = np.take(tables[group], planes[:, plane, group], axis=0)
            # In two's complement the highest bit counts negatively.
            (np.subtract if plane == planes.shape[1] - 1 else np.add)(total, found, out=total)
    return total


def _all_scores(anchors: np.ndarray, planes: np.ndarray):
    """(number of the first anchor, anchors × candidates) for one tile of anchors after the other."""
    for first in range(0, len(anchors), _TILE_ANCHORS):
        tables = subset_sums(anchors[first : first + _TILE_ANCHORS])
        tiles = [scores(tables, planes[at : at + _TILE_CANDIDATES]) for at in range(0, max(1, len(planes)), _TILE_CANDIDATES)]
        yield first, np.ascontiguousarray(np.concatenate(tiles).T)


def _best(ids: np.ndarray, found: np.ndarray, of: np.ndarray, most: int) -> np.ndarray:
    """Places of the `most` highest scores among the rows `of`, ties by smaller id."""
    if len(of) > most:
        least = np.partition(found[of], len(of) - most)[len(of) - most]
        of = of[found[of] >= least]
    return of[np.lexsort((ids[of], -found[of]))][:most]


def _scaled(vectors: DataFrame, id: str, vector: str, label: str, anchor: Column, scale: int) -> DataFrame:
    """``id, label, is_anchor, values`` of the rows that take part, one row per id."""
    usable = F.forall("values", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.select(
        F.col(id).cast("bigint").alias("id"),
        F.col(label).cast("string").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
        # NaN compares as greater than any number, so that the test above drops it.
        F.transform(vector, lambda x: F.floor(F.when(F.abs(x) < LARGEST, x.cast("double") * scale))).alias("values"),
    )
    return rows.where("id is not null and label is not null and values is not null").where(usable)


def _matrix(values: pd.Series, dims: int) -> np.ndarray:
    if (values.str.len() == dims).all():
        return np.stack(values.to_numpy()).astype(np.int64) if len(values) else np.zeros((0, dims), np.int64)
    matrix = np.zeros((len(values), dims), np.int64)
    for row, own in zip(matrix, values, strict=True):
        row[: len(own)] = own
    return matrix


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows for which `anchor` holds are anchors. An anchor's positives are the
    `positives` other rows of its label with the highest scores; each gets up
    to `negatives` rows of other labels that score 50% to 95% of it, the
    highest first. Ties go to smaller ids. Components count as floor(scale · x).

    Rows with a null id, label, vector or component, or a component that is not
    finite or reaches 2^27 after scaling, take no part. Shorter vectors count as
    ending in zeros. Of rows with the same id, the one with the smallest label,
    then vector, counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = _scaled(vectors, id, vector, label, anchor, scale)
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "values", "is_anchor")).alias("row")).select("id", "row.*"))
    size = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_anchor").alias("anchors"),
        F.coalesce(F.max(F.size("values")), F.lit(0)).alias("dims"),
        F.coalesce(F.max(F.array_max(F.transform("values", F.abs))), F.lit(0)).alias("largest"),
    ).first()
    dims = -(-max(size["dims"], 1) // 8) * 8
    planes = int(size["largest"]).bit_length() + 1
    number = np.int32 if dims * size["largest"] ** 2 < 1 << 31 else np.int64
    blocks = -(-size["anchors"] // ANCHOR_BLOCK) or 1
    parts = max(-(-size["rows"] // CANDIDATE_PART), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.pandas_udf("binary")
    def planes_of(values: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in packed_planes(_matrix(values, dims), planes)])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Cells meet by the hash of block and part, which depends on the type: both sides count them in int.
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    candidates = materialize(rows.select("id", "label", planes_of("values").alias("planes"), part.alias("part")))
    candidates = candidates.withColumn("block", every(blocks))
    queries = rows.where("is_anchor").withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)))

    def unpacked(anchors: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(b"".join(others["planes"]), np.uint8).reshape(len(others), planes, dims // 8)
        return _matrix(anchors["values"], dims).astype(number), packed

    def best_positives(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        for name, own in anchors.groupby("label"):
            same = others[others["label"] == name]
            ids, anchor_ids = same["id"].to_numpy(), own["id"].to_numpy()
            for first, tile in _all_scores(*unpacked(own, same)):
                for anchor_id, row in zip(anchor_ids[first:], tile, strict=False):
                    best = _best(ids, row, np.flatnonzero(ids != anchor_id), positives)
                    found += [(anchor_id, i, s) for i, s in zip(ids[best].tolist(), row[best].tolist(), strict=True)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def best_negatives(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found, ids, labels = [], others["id"].to_numpy(), pd.factorize(pd.concat([others["label"], anchors["label"]]))[0]
        labels, own_labels = labels[: len(others)], labels[len(others) :]
        for first, tile in _all_scores(*unpacked(anchors, others)):
            for at, row in enumerate(tile, first):
                anchor_id, positive_ids, positive_scores = (anchors[c].iloc[at] for c in ("id", "positive_ids", "positive_scores"))
                least = -(-LOWEST_PERCENT * int(min(positive_scores)) // 100)
                high_enough = np.flatnonzero((row >= least) & (labels != own_labels[at]))
                for positive_id, score in zip(positive_ids.tolist(), positive_scores.tolist(), strict=True):
                    low, high = -(-LOWEST_PERCENT * score // 100), HIGHEST_PERCENT * score // 100
                    fits = high_enough[(row[high_enough] >= low) & (row[high_enough] <= high)]
                    best = _best(ids, row, fits, negatives)
                    found += [
                        (anchor_id, positive_id, i, score, s)
                        for i, s in zip(ids[best].tolist(), row[best].tolist(), strict=True)
                    ]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def in_cells(anchors: DataFrame, search, schema: str) -> DataFrame:
        # Both sides come from `rows`; new aliases tell their columns apart.
        own = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], every(parts).alias("part"))
        cells = own.groupBy("block", "part")
        return cells.cogroup(candidates.groupBy("block", "part")).applyInPandas(search, schema)

    def first_rows(found: DataFrame, keys: list[str], name: str, most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(f"{name}_score").desc(), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = in_cells(queries, best_positives, "anchor_id long, positive_id long, positive_score long")
    near = first_rows(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
    near = near.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    near = materialize(near.select("id", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores")))
    triples = in_cells(
        queries.join(near, "id"),
        best_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return first_rows(triples, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

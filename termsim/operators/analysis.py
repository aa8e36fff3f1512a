"""Reports over terms and scores: profiles, distributions, comparisons, estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.operators import weighting as W

# Quantiles reported for choosing score thresholds.
SCORE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def histogram_bin(score: Column) -> Column:
    """floor(score · 10) / 10, with scores at or above 1 in bin 0.9 and at or below -1 in bin -1.0.

    The score is rounded to 12 places first, so a score that is exactly on a
    bin edge (0.5, say) does not fall below it by rounding noise.
    """
    score = F.round(score, 12)
    return (
        F.when(score >= 1, F.lit(0.9))
        .when(score <= -1, F.lit(-1.0))
        .otherwise(F.floor(score * 10) / 10)
        .cast("double")
    )


def similarity_histogram(scores_by_mode: dict[str, DataFrame]) -> DataFrame:
    """``mode, bin_low, n_pairs`` counting ordered pairs per tenth of the score range."""
    parts = [
        pairs.select(F.lit(mode).alias("mode"), histogram_bin(F.col("similarity")).alias("bin_low"))
        for mode, pairs in scores_by_mode.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("mode", "bin_low").agg(F.count(F.lit(1)).alias("n_pairs"))


def mode_comparison(compat: DataFrame, standard: DataFrame) -> DataFrame:
    """Both scores of every unordered pair present in either weighting, and their difference."""
    a = compat.where(F.col("term_a") < F.col("term_b")).withColumnRenamed("similarity", "compat")
    b = standard.where(F.col("term_a") < F.col("term_b")).withColumnRenamed("similarity", "standard")
    both = a.join(b, ["term_a", "term_b"], "full_outer")
    return both.select("term_a", "term_b", "compat", "standard", (F.col("standard") - F.col("compat")).alias("delta"))


def vocabulary_profile(tf: DataFrame, n_docs: Column, compat_pairs: DataFrame) -> DataFrame:
    """One row per term: both frequencies, both IDFs, pruned/negative flags and partner count."""
    stats = W.with_n_docs(W.term_statistics(tf), n_docs)
    partners = compat_pairs.groupBy(F.col("term_a").alias("term")).agg(F.count(F.lit(1)).alias("n_partners"))
    idf_compat = F.log(F.col("n_docs") / F.col("freq"))
    idf_standard = F.log(F.col("n_docs") / F.col("df"))
    return stats.join(partners, "term", "left").select(
        "term",
        F.col("freq").cast("bigint").alias("freq"),
        F.col("df").cast("bigint").alias("df"),
        idf_compat.alias("idf_compat"),
        idf_standard.alias("idf_standard"),
        (idf_compat == 0).alias("pruned"),
        (idf_compat < 0).alias("negative"),
        F.coalesce(F.col("n_partners"), F.lit(0)).cast("bigint").alias("n_partners"),
    )


def approximate_score_quantiles(
    pairs: DataFrame, quantiles: Sequence[float] = SCORE_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """``q, value`` per quantile, from one pass with rank error about 1/accuracy."""
    qs = list(quantiles)
    approx = pairs.agg(F.percentile_approx("similarity", qs, accuracy).alias("values"), F.count(F.lit(1)).alias("n"))
    return approx.where(F.col("n") > 0).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value")))
    )


def approximate_vocabulary_size(doc_terms: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct terms estimated with HyperLogLog++ in one pass (``n_terms_estimate``)."""
    return doc_terms.select(F.explode("terms").alias("term")).agg(
        F.approx_count_distinct("term", relative_error).cast("double").alias("n_terms_estimate")
    )


def score_changes(previous: DataFrame, current: DataFrame, least_change: float = 1e-6) -> DataFrame:
    """Unordered pairs whose score differs by more than `least_change` between two results.

    A pair without a row in a result has the score 0 there, so pairs that appeared or vanished are listed too.
    """
    keys = ["term_a", "term_b"]
    before = previous.where("term_a < term_b").select(*keys, F.col("similarity").alias("previous_similarity"))
    after = current.where("term_a < term_b").select(*keys, F.col("similarity").alias("current_similarity"))
    both = before.join(after, keys, "full").na.fill(0.0, ["previous_similarity", "current_similarity"])
    change = F.col("current_similarity") - F.col("previous_similarity")
    return both.withColumn("change", change).where(F.abs("change") > least_change)

"""Faster answers for exploration: frequent terms, high-scoring pairs, sampled scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.operators import similarity as S
from termsim.operators import weighting as W
from termsim.operators.skew import join_key_stats, materialize

_NOISE = 1e-9  # sums in another order differ less than this


def approximate_top_terms(doc_terms: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent terms with their occurrence counts (``term, freq_estimate``).

    Counting is one pass with map-side combining: each task holds one counter
    per distinct term it sees and spills when that exceeds its memory, so
    memory stays bounded; the counts are exact, which the estimate allows.
    """
    counts = (
        doc_terms.select(F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).cast("double").alias("freq_estimate"))
    )
    return counts.orderBy(F.col("freq_estimate").desc(), F.col("term").asc()).limit(k)


def tail_bound(threshold: float) -> float:
    """Largest tail norm δ with 2δ + δ² safely below `threshold` (see `similar_pairs`)."""
    return 0.99 * (math.sqrt(1.0 + threshold) - 1.0)


def similar_pairs(unit: DataFrame, threshold: float = 0.8, small_weight: float = 0.1) -> DataFrame:
    """Unordered pairs (term_a < term_b) whose cosine is at least `threshold`, with exact scores.

    `unit` holds non-negative normalised postings ``doc_id, term, u`` (standard
    weighting). Postings with ``u < small_weight`` form a term's tail; when the
    tail's norm δ is at most `tail_bound(threshold)` only the head is used to
    find candidates, otherwise the whole vector is. Writing ``u = H + T``,
    ``u_a·u_b <= H_a·H_b + δ_a + δ_b + δ_a·δ_b``, so a pair whose heads share
    no document scores below the threshold, and so does one whose right side
    does. Only the other pairs are then scored exactly from the full vectors.
    """
    bound = tail_bound(threshold)
    unit = materialize(unit.select("doc_id", "term", "u"))
    tails = unit.groupBy("term").agg(
        F.sqrt(F.sum(F.when(F.col("u") < small_weight, F.col("u") * F.col("u")).otherwise(0.0))).alias("tail"),
        F.count(F.lit(1)).alias("df"),
    )
    flagged = materialize(join_key_stats(unit, tails, "term", "df"))
    whole = F.col("tail") > bound
    heads = flagged.where((F.col("u") >= small_weight) | whole).select(
        "doc_id", "term", "u", F.when(whole, 0.0).otherwise(F.col("tail")).alias("rest")
    )
    sums = S.pair_sums(heads, "u", carry=["rest"])
    highest = F.col("total") + F.col("rest_a") + F.col("rest_b") + F.col("rest_a") * F.col("rest_b")
    candidates = materialize(sums.where(highest >= threshold - _NOISE).select("term_a", "term_b"))
    scored = S.score_given_pairs(candidates, flagged.select("doc_id", "term", "df", "u"))
    return scored.where(F.round("similarity", 12) >= threshold).select("term_a", "term_b", "similarity")


def sampled_corpus(corpus: W.Corpus, fraction: float, seed: int = 17) -> W.Corpus:
    """A corpus of a random sample of the documents (each kept with probability `fraction`).

    The sample is drawn by a hash of the document id, so it is the same in the
    counts and in the document list, and the same on every run with one seed.
    """
    cut = F.abs(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))) % 1_000_000 < int(fraction * 1_000_000)
    return W.Corpus(corpus.counts.where(cut), corpus.documents.where(cut), corpus.by)


def sampled_term_similarity(corpus: W.Corpus, fraction: float = 0.2, seed: int = 17,
                            mode: str = W.COMPAT) -> DataFrame:
    """Scores computed on a sample of the documents: a quick look at a new corpus."""
    return S.score_term_pairs(sampled_corpus(corpus, fraction, seed), mode)

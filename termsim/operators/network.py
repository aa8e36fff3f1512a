"""The network of related terms: links that no document states, and how central each term is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.operators.ranking import rounded_score
from termsim.operators.similarity import paired_postings
from termsim.operators.skew import DEFAULT_MAX_HOT_KEYS, materialize

CLOSE = 0.3
DAMPING = 0.85
RELATIVE_ERROR = 0.001


def hidden_term_links(pairs: DataFrame, threshold: float = CLOSE) -> DataFrame:
    """Pairs of terms that share no document but are both close to a third term.

    `pairs` holds the standard scores of all ordered pairs that share a
    document. Two terms are close from `threshold` on. `via` lists the third terms, and
    `strength` averages, over them, the weaker of the two links. A third term
    takes the place of a document in `paired_postings`, so one that is close to
    very many terms is split over tasks in the same way.
    """
    pairs = materialize(pairs)
    close = pairs.where(rounded_score() >= threshold)
    steps = paired_postings(
        close.select(F.col("term_a").alias("doc_id"), F.col("term_b").alias("term"), "similarity"), "similarity"
    )
    weaker = F.least("_value_a", "_value_b")
    links = steps.groupBy("term_a", "term_b").agg(
        F.sort_array(F.collect_list("doc_id")).alias("via"), F.avg(weaker).alias("strength")
    )
    return links.join(pairs, ["term_a", "term_b"], "left_anti").select("term_a", "term_b", "via", "strength")


def hub_terms(pairs: DataFrame, damping: float = DAMPING, relative_error: float = RELATIVE_ERROR) -> DataFrame:
    """``term, n_partners, importance``: how central each term is among the scored pairs.

    importance(a) = (1 - damping) / n + damping · Σ_b importance(b) · similarity(a, b) / strength(b),
    where strength is the sum of a term's scores. `pairs` has both orders of each pair, scores above 0.

    The equations are solved for y = importance / strength. There the links
    of a term have weights that add up to 1, so if one application of the
    equations changes no y by more than r, none is further than r / (1 - damping)
    from the solution. The loop ends when that is within `relative_error` of every
    y. Each step also uses the one before (Chebyshev's method, as the links are
    symmetric), so some 20 steps do, whatever the size of the network.
    """
    pairs = materialize(pairs.select("term_a", "term_b", "similarity"))
    terms = pairs.groupBy(F.col("term_a").alias("term")).agg(
        F.count(F.lit(1)).alias("n_partners"), F.sum("similarity").alias("strength")
    )
    terms = materialize(terms)
    n, n_links, total = terms.agg(F.count(F.lit(1)), F.sum("n_partners"), F.sum("strength")).first()
    if not n:
        return terms.select("term", "n_partners", F.lit(0.0).alias("importance"))
    # Links to hubs stay where they are, and the few hubs are sent to them; all other links are dealt out once by partner.
    terms = terms.withColumn("hub", F.col("n_partners") * DEFAULT_MAX_HOT_KEYS > n_links)
    hubs = F.broadcast(terms.where("hub").select(F.col("term").alias("term_b")))
    to_hubs = pairs.join(hubs, "term_b")
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = pairs.join(hubs, "term_b", "left_anti").repartition(parts, "term_b").persist()
    # A term's own constant part, and the undamped solution to start from.
    state = terms.select("*", (F.lit((1 - damping) / n) / F.col("strength")).alias("base"), F.lit(1.0 / total).alias("y"))
    state = state.withColumn("before", F.col("y"))
    pull = 1.0
    while True:
        known = state.select(F.col("term").alias("term_b"), "hub", F.col("y").alias("y_b"))
        reached = to_hubs.join(F.broadcast(known.where("hub")), "term_b").unionByName(others.join(known.where("not hub"), "term_b"))
        sums = reached.groupBy(F.col("term_a").alias("term")).agg(F.sum(F.col("similarity") * F.col("y_b")).alias("pulled"))
        mapped = F.col("base") + damping * F.col("pulled") / F.col("strength")
        state = materialize(state.join(sums, "term").withColumn("mapped", mapped).drop("pulled"))
        change, least = state.agg(F.max(F.abs(F.col("mapped") - F.col("y"))), F.min(F.least("mapped", "y"))).first()
        # The mapped values are closer to the solution by another factor of `damping`.
        error = damping * change / (1 - damping)
        if error <= relative_error * (least - error):
            others.unpersist()
            return state.select("term", "n_partners", (F.col("mapped") * F.col("strength")).alias("importance"))
        following = pull * (F.col("mapped") - F.col("before")) + F.col("before")
        state = state.select("term", "n_partners", "hub", "strength", "base", following.alias("y"), F.col("y").alias("before"))
        pull = 1 / (1 - damping**2 / (2 if pull == 1.0 else 4 / pull))

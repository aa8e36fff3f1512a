"""Term-to-term scores from co-occurrence in documents.

Pairs come from a self equi-join of postings on the document id, never from a
cross product of all terms: terms that share no document have an empty sum,
hence score 0, and are not part of the result. Each unordered pair is
computed once (``term_a < term_b``) and mirrored at the end.

A document with k distinct terms yields k(k-1)/2 products, which no exact plan
avoids. To keep one wide document from becoming one task's work, its postings
are split into a grid of cells by a hash of the term: cell (i, j) pairs the
terms of slice i with those of slice j, so each cell holds about
``cell_terms²`` products and the cells of one document spread over all tasks.
Ordinary documents have a 1×1 grid and are not replicated.

The cosine is computed on normalised postings ``u = weight / norm``: a pair's
score is then a plain sum of ``u_a · u_b`` over shared documents, and no join
of norms onto the (much larger) pair table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.operators import weighting as W
from termsim.operators.skew import join_key_stats, materialize

# Terms per grid slice of a wide document; a cell holds at most ~cell_terms² products.
DEFAULT_CELL_TERMS = 1024


def mirror_pairs(pairs: DataFrame, values: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows for ``term_a < term_b`` turned into both orders, values unchanged."""
    first = F.struct(F.col("term_a").alias("term_a"), F.col("term_b").alias("term_b"), *[F.col(v) for v in values])
    second = F.struct(F.col("term_b").alias("term_a"), F.col("term_a").alias("term_b"), *[F.col(v) for v in values])
    return pairs.select(*by, F.inline(F.array(first, second)))


def _with_widths(postings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach each document's number of postings as `_width`."""
    widths = postings.groupBy(*by, "doc_id").agg(F.count(F.lit(1)).alias("_width"))
    if by:
        key = F.struct(*by, "doc_id")
        return join_key_stats(
            postings.withColumn("_doc_key", key), widths.withColumn("_doc_key", key).drop(*by, "doc_id"), "_doc_key", "_width"
        ).drop("_doc_key")
    return join_key_stats(postings, widths, "doc_id", "_width")


def paired_postings(
    postings: DataFrame,
    value: Column | str,
    width: str | None = None,
    carry: Sequence[str] = (),
    by: Sequence[str] = (),
    cell_terms: int = DEFAULT_CELL_TERMS,
) -> DataFrame:
    """A row for every two terms of every document, term_a < term_b, with the values of both postings.

    `postings` has one row per (document, term). `width` names a column giving
    an upper bound of the document's number of postings; it is computed when
    absent. Columns in `carry` are per-term attributes, returned as
    ``<name>_a`` and ``<name>_b``. The result has ``*by, doc_id, term_a, term_b,
    *carried, _value_a, _value_b``.
    """
    value = F.col(value) if isinstance(value, str) else value
    if width is None:
        postings = _with_widths(postings, by)
        width = "_width"
    grid = F.greatest(F.lit(1), F.ceil(F.col(width) / F.lit(cell_terms))).cast("int")
    cells = postings.select(*by, "doc_id", "term", *carry, value.alias("_value"), grid.alias("_grid"))
    if width == "_width":
        cells = materialize(cells)
    own_cell = F.pmod(F.xxhash64("term"), F.col("_grid").cast("long")).cast("int")
    every_cell = F.explode(F.sequence(F.lit(0), F.col("_grid") - 1))

    def side(suffix: str, own: str, other: str) -> DataFrame:
        return cells.select(
            *by,
            "doc_id",
            F.col("term").alias(f"term_{suffix}"),
            *[F.col(c).alias(f"{c}_{suffix}") for c in carry],
            F.col("_value").alias(f"_value_{suffix}"),
            own_cell.alias(own),
            every_cell.alias(other),
        )

    left = side("a", "_cell_a", "_cell_b")
    right = side("b", "_cell_b", "_cell_a")
    return left.join(right, [*by, "doc_id", "_cell_a", "_cell_b"]).where(F.col("term_a") < F.col("term_b"))


def pair_sums(
    postings: DataFrame,
    value: Column | str,
    width: str | None = None,
    carry: Sequence[str] = (),
    by: Sequence[str] = (),
    cell_terms: int = DEFAULT_CELL_TERMS,
) -> DataFrame:
    """``Σ_d value_a · value_b`` for every pair of terms sharing a document, term_a < term_b.

    Arguments are those of `paired_postings`. The result has ``*by, term_a,
    term_b, *carried, total, n_shared``.
    """
    joined = paired_postings(postings, value, width, carry, by, cell_terms)
    carried = [f"{c}_{s}" for c in carry for s in ("a", "b")]
    return joined.groupBy(*by, "term_a", "term_b", *carried).agg(
        F.sum(F.col("_value_a") * F.col("_value_b")).alias("total"),
        F.count(F.lit(1)).alias("n_shared"),
    )


def term_norms(weights: DataFrame, mode: str = W.COMPAT, by: Sequence[str] = ()) -> DataFrame:
    """Length of each term vector of pruned weights.

    compat: sqrt(Σ_d c·w²), each posting counted once per occurrence;
    standard: sqrt(Σ_d w²).
    """
    squared = F.col("weight") * F.col("weight")
    if W.check_mode(mode) == W.COMPAT:
        squared = F.col("term_count") * squared
    return weights.groupBy(*by, "term").agg(F.sqrt(F.sum(squared)).alias("norm"))


def term_dot_products(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Σ over shared documents of weight_a · weight_b, both orders, no self pairs."""
    dots = pair_sums(weights, "weight", by=by).withColumnRenamed("total", "dot")
    return mirror_pairs(dots, ["dot"], by)


def _normalised_postings(weights: DataFrame, norms: DataFrame, by: Sequence[str]) -> DataFrame:
    df = weights.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("_df"))
    stats = norms.join(df, [*by, "term"])
    if by:
        key = F.struct(*by, "term")
        joined = join_key_stats(
            weights.withColumn("_term_key", key), stats.withColumn("_term_key", key).drop(*by, "term"), "_term_key", "_df"
        ).drop("_term_key")
    else:
        joined = join_key_stats(weights, stats, "term", "_df")
    return materialize(joined.withColumn("u", F.col("weight") / F.col("norm")))


def cosine_similarity(weights: DataFrame, norms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """dot / (norm_a · norm_b) for every pair sharing a document; zero scores dropped, both orders."""
    unit = _normalised_postings(weights, norms, by)
    sims = pair_sums(unit, "u", by=by).where(F.col("total") != 0).withColumnRenamed("total", "similarity")
    return mirror_pairs(sims, ["similarity"], by)


def normalised_term_postings(corpus: W.Corpus, mode: str = W.COMPAT, tf: DataFrame | None = None) -> DataFrame:
    """Postings with ``u = weight / norm`` for every term of non-zero IDF.

    The IDF scales a whole term vector, so it cancels in the cosine except for
    its sign: ``u = sign(idf) · tf / sqrt(Σ c·tf²)`` (compat) or
    ``tf / sqrt(Σ tf²)`` (standard). Terms with zero IDF have only zero weights
    and are dropped, as the pruning step does.
    """
    by = corpus.by
    if tf is None:
        tf = W.term_frequency_table(corpus)
    stats = W.with_n_docs(W.term_statistics(tf, by), corpus.n_docs(), by)
    idf = W.idf_column(mode)
    spread = F.col("sum_c_tf2") if mode == W.COMPAT else F.col("sum_tf2")
    term_side = (
        stats.withColumn("idf", idf)
        .where(F.col("idf") != 0)
        .select(*by, "term", "df", (F.signum("idf") / F.sqrt(spread)).alias("scale"))
    )
    if by:
        key = F.struct(*by, "term")
        joined = join_key_stats(
            tf.withColumn("_term_key", key), term_side.withColumn("_term_key", key).drop(*by, "term"), "_term_key", "df"
        ).drop("_term_key")
    else:
        joined = join_key_stats(tf, term_side, "term", "df")
    return materialize(joined.withColumn("u", F.col("scale") * F.col("tf")))


def score_pairs_once(
    corpus: W.Corpus,
    mode: str = W.COMPAT,
    tf: DataFrame | None = None,
    cell_terms: int = DEFAULT_CELL_TERMS,
) -> DataFrame:
    """The rows of `score_term_pairs` with ``term_a < term_b``.

    Results that are joined on their terms are joined in this form and mirrored
    afterwards: it has half the rows, and lies where the join needs them.
    """
    W.check_mode(mode)
    unit = normalised_term_postings(corpus, mode, tf)
    sums = pair_sums(unit, "u", width="n_distinct", by=corpus.by, cell_terms=cell_terms)
    scored = sums.where(F.col("total") != 0)
    return scored.select(*corpus.by, "term_a", "term_b", F.col("total").alias("similarity"))


def score_term_pairs(
    corpus: W.Corpus,
    mode: str = W.COMPAT,
    tf: DataFrame | None = None,
    cell_terms: int = DEFAULT_CELL_TERMS,
) -> DataFrame:
    """Every ordered pair of distinct terms sharing a document with its non-zero cosine score.

    ``*by, term_a, term_b, similarity``; both orders of each pair are present.
    `tf` may pass an already computed `term_frequency_table` of the corpus.
    """
    return mirror_pairs(score_pairs_once(corpus, mode, tf, cell_terms), ["similarity"], corpus.by)


def products_of_pairs(pairs: DataFrame, unit: DataFrame) -> DataFrame:
    """``term_a, term_b, doc_id, product`` for the given pairs alone, a row for every document that two terms share.

    `pairs` has each pair once, `unit` normalised postings with `df` (see
    `normalised_term_postings`). A pair walks the postings of its rarer term and
    looks the other term up in those documents, so a term in very many documents
    costs a pair no more than the other term's postings. Other columns of
    `unit` come along as ``<name>_a`` and ``<name>_b``.
    """
    extra = [c for c in unit.columns if c not in ("doc_id", "term", "df")]
    df = unit.groupBy("term").agg(F.first("df").alias("df"))
    asked = pairs.select("term_a", "term_b")
    for side in ("a", "b"):
        asked = asked.join(df.select(F.col("term").alias(f"term_{side}"), F.col("df").alias(f"df_{side}")), f"term_{side}")
    rare_a = F.col("df_a") <= F.col("df_b")
    asked = asked.select(
        "term_a", "term_b", rare_a.alias("_rare_a"),
        F.when(rare_a, F.col("term_a")).otherwise(F.col("term_b")).alias("_walk"),
        F.when(rare_a, F.col("term_b")).otherwise(F.col("term_a")).alias("_probe"),
    )
    walk = unit.select(F.col("term").alias("_walk"), "doc_id", F.struct(*extra).alias("_walked"))
    probe = unit.select(F.col("term").alias("_probe"), "doc_id", F.struct(*extra).alias("_probed"))
    found = asked.join(walk, "_walk").join(probe, ["_probe", "doc_id"])
    first = F.when(F.col("_rare_a"), F.col("_walked")).otherwise(F.col("_probed"))
    second = F.when(F.col("_rare_a"), F.col("_probed")).otherwise(F.col("_walked"))
    return found.select(
        "term_a", "term_b", "doc_id", (F.col("_walked.u") * F.col("_probed.u")).alias("product"),
        *[first[c].alias(f"{c}_a") for c in extra], *[second[c].alias(f"{c}_b") for c in extra],
    )


def score_given_pairs(pairs: DataFrame, unit: DataFrame) -> DataFrame:
    """``term_a, term_b, similarity`` of the given pairs that share a document and whose score is not 0."""
    products = products_of_pairs(pairs, unit.select("doc_id", "term", "df", "u"))
    sums = products.groupBy("term_a", "term_b").agg(F.sum("product").alias("similarity"))
    return sums.where(F.col("similarity") != 0)


def term_cooccurrence_counts(corpus: W.Corpus) -> DataFrame:
    """Per unordered pair (term_a < term_b): documents shared, each term's df, and the Jaccard ratio."""
    counts = materialize(corpus.counts)
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    postings = join_key_stats(counts, df, "term", "df")
    shared = pair_sums(postings, F.lit(1.0), carry=["df"])
    return shared.select(
        "term_a",
        "term_b",
        F.col("n_shared").cast("bigint").alias("n_shared"),
        F.col("df_a").cast("bigint").alias("df_a"),
        F.col("df_b").cast("bigint").alias("df_b"),
        (F.col("n_shared") / (F.col("df_a") + F.col("df_b") - F.col("n_shared"))).alias("jaccard"),
    )


def related_terms_lookup(
    corpus: W.Corpus, query_terms: Sequence[str], mode: str = W.COMPAT, tf: DataFrame | None = None
) -> DataFrame:
    """Scores of the pairs whose first term is one of `query_terms` (compared exactly).

    N, IDF and norms come from the whole corpus, so each score equals the full
    run's; only the pairing is restricted, to documents holding a query term.
    """
    terms = list(dict.fromkeys(query_terms))
    unit = normalised_term_postings(corpus, mode, tf).select("doc_id", "term", "u")
    queried = unit.where(F.col("term").isin(terms))
    partners = unit.join(queried.select("doc_id").distinct(), "doc_id", "left_semi")
    joined = queried.select("doc_id", F.col("term").alias("query_term"), F.col("u").alias("u_q")).join(
        partners.select("doc_id", F.col("term").alias("related_term"), F.col("u").alias("u_r")), "doc_id"
    )
    scored = (
        joined.where(F.col("query_term") != F.col("related_term"))
        .groupBy("query_term", "related_term")
        .agg(F.sum(F.col("u_q") * F.col("u_r")).alias("similarity"))
    )
    return scored.where(F.col("similarity") != 0)

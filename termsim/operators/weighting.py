"""TF-IDF weighting of marker terms.

Two weightings are offered:

* ``compat`` (the default) is the established listing weighting: the IDF divides the
  corpus size by a term's total number of occurrences, so it can be zero or
  negative, and a term's norm counts each posting once per occurrence;
* ``standard`` is the textbook form: the IDF divides by the number of
  documents containing the term, and the norm counts each posting once.

The working form is long and sparse: one row per (document, term). Per-term
arrays are only built where a caller asks for them (`term_vectors`).

Every function accepts `by`, a list of grouping columns. Each group is scored
as its own corpus (its own N, frequencies and IDF), which lets one pass over
the data score every journal or every marker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.functions import text as T
from termsim.operators import parsing
from termsim.operators.skew import join_key_stats, materialize

COMPAT = "compat"
STANDARD = "standard"
MODES = (COMPAT, STANDARD)


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


@dataclass(frozen=True)
class Corpus:
    """A corpus reduced to what weighting needs.

    counts:    ``*by, doc_id, term, term_count`` — one row per (document, term);
    documents: ``*by, doc_id`` — one row per document, with or without terms.
    """

    counts: DataFrame
    documents: DataFrame
    by: tuple[str, ...] = ()
    _n: dict = field(default_factory=dict, compare=False, repr=False)

    def n_docs(self) -> Column | DataFrame:
        """N: a constant for one corpus, or a ``*by, n_docs`` table per group.

        It is counted once per corpus, so later stages do not re-read the
        documents to recompute it.
        """
        if "n" not in self._n:
            if not self.by:
                self._n["n"] = F.lit(self.documents.count()).cast("bigint")
            else:
                self._n["n"] = materialize(self.documents.groupBy(*self.by).agg(F.count(F.lit(1)).alias("n_docs")))
        return self._n["n"]


def count_terms(doc_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each term in each document, from rows of ``*by, doc_id, terms``.

    Several rows of one document add up. Partial aggregation runs before the
    shuffle, so a document or term with many rows costs no single task more.
    """
    # explode_outer with a filter on its output: a plain explode makes the
    # optimizer push a size(terms) > 0 test down to the scan, which would split
    # every text twice.
    return (
        doc_terms.select(*by, "doc_id", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy(*by, "doc_id", "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )


def corpus_from_lines(parsed: DataFrame, marker: str = parsing.DEFAULT_MARKER) -> Corpus:
    """Corpus of parsed corpus lines: distinct lines once, lines sharing an id merged.

    The text is parsed once: the distinct (doc_id, body digest, marker terms)
    rows are materialised, and both the term counts and the document list come
    from them.
    """
    bodies = materialize(parsing.distinct_bodies(parsed, marker, keep_empty=True))
    with_terms = bodies.where(F.size("terms") > 0)
    return Corpus(count_terms(with_terms), bodies.select("doc_id").distinct())


def corpus_from_texts(
    docs: DataFrame,
    marker: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    breaks: str = "\n",
    by: Sequence[str] = (),
) -> Corpus:
    """Corpus of a table holding one document per row.

    Each character of `breaks` in the text becomes a space first. A null text
    is a document without terms. Rows are documents as they are: ids are
    expected to be unique within each group.
    """
    text = T.breaks_to_spaces(F.coalesce(F.col(text_col), F.lit("")), breaks)
    rows = docs.select(*by, F.col(id_col).alias("doc_id"), T.marker_terms_of_text(text, marker).alias("terms"))
    return Corpus(count_terms(rows, by), docs.select(*by, F.col(id_col).alias("doc_id")), tuple(by))


def corpus_from_token_arrays(tokenized: DataFrame, marker: str = parsing.DEFAULT_MARKER) -> Corpus:
    """Corpus of already tokenized documents (``doc_id, terms``).

    Identical rows count once; rows sharing an id form one document. Null
    elements never match; a null or empty array is a document without terms.
    """
    rows = (
        tokenized.select(
            "doc_id",
            F.sha2(F.to_json(F.col("terms")), 256).alias("digest"),
            T.terms_with_marker(F.coalesce(F.col("terms"), F.array().cast("array<string>")), marker).alias(
                "terms"
            ),
        )
        .dropDuplicates(["doc_id", "digest"])
        .where(F.size("terms") > 0)
    )
    return Corpus(count_terms(rows), tokenized.select("doc_id").distinct())


def corpus_size(corpus: Corpus) -> DataFrame:
    """One row (per group) holding N, the number of documents."""
    return corpus.documents.groupBy(*corpus.by).agg(F.count(F.lit(1)).alias("n_docs"))


def _document_stats(corpus: Corpus) -> DataFrame:
    return corpus.counts.groupBy(*corpus.by, "doc_id").agg(
        F.sum("term_count").alias("n_terms"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def document_lengths(corpus: Corpus) -> DataFrame:
    """Each document's number of marker-term occurrences; 0 for documents without terms."""
    keys = [*corpus.by, "doc_id"]
    return corpus.documents.join(_document_stats(corpus), keys, "left").select(
        *keys, F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms")
    )


def term_frequency_table(corpus: Corpus) -> DataFrame:
    """``*by, doc_id, term, term_count, n_terms, n_distinct, tf`` with tf = term_count / n_terms.

    `n_distinct` is the document's number of distinct terms; pair scoring uses
    it to split very wide documents. The table is materialised: weighting,
    statistics and scoring all read it.
    """
    corpus = Corpus(materialize(corpus.counts), corpus.documents, corpus.by)
    stats = _document_stats(corpus)
    if corpus.by:
        stats = stats.withColumn("_doc_key", F.struct(*corpus.by, "doc_id"))
        counts = corpus.counts.withColumn("_doc_key", F.struct(*corpus.by, "doc_id"))
        joined = join_key_stats(counts, stats.drop(*corpus.by, "doc_id"), "_doc_key", "n_distinct").drop("_doc_key")
    else:
        joined = join_key_stats(corpus.counts, stats, "doc_id", "n_distinct")
    return materialize(joined.withColumn("tf", F.col("term_count") / F.col("n_terms")))


def term_frequency(corpus: Corpus) -> DataFrame:
    """Relative frequency of each term in each document: one row per (document, term)."""
    return term_frequency_table(corpus).select(*corpus.by, "doc_id", "term", "term_count", "n_terms", "tf")


def term_frequency_per_occurrence(tf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The per-occurrence form: each (doc_id, term, tf) repeated term_count times."""
    return tf.select(
        *by, "doc_id", "term", "tf", F.explode(F.array_repeat(F.lit(0), F.col("term_count").cast("int")))
    ).drop("col")


def term_statistics(tf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per term: total occurrences `freq`, documents `df`, and the sums the norms need.

    ``sum_c_tf2 = Σ_d c·tf²`` and ``sum_tf2 = Σ_d tf²``, so that a term's norm
    is ``|idf| · sqrt(sum)`` in either weighting.
    """
    return tf.groupBy(*by, "term").agg(
        F.sum("term_count").alias("freq"),
        F.count(F.lit(1)).alias("df"),
        F.sum(F.col("term_count") * F.col("tf") * F.col("tf")).alias("sum_c_tf2"),
        F.sum(F.col("tf") * F.col("tf")).alias("sum_tf2"),
    )


def with_n_docs(term_stats: DataFrame, n_docs: Column | DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach N to per-term rows: a scalar, or a per-group table joined on the groups.

    A group (a journal, say) can hold most of the terms, so the per-group table
    is joined with its hot groups broadcast.
    """
    if not by:
        return term_stats.withColumn("n_docs", n_docs)
    group = F.struct(*by)
    rows_per_group = term_stats.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    groups = n_docs.join(rows_per_group, list(by)).withColumn("_group", group).drop(*by)
    return join_key_stats(term_stats.withColumn("_group", group), groups, "_group", "_rows").drop("_group", "_rows")


def idf_column(mode: str) -> Column:
    """ln(N / freq) for compat, ln(N / df) for standard; natural log, unsmoothed."""
    divisor = F.col("freq") if check_mode(mode) == COMPAT else F.col("df")
    return F.log(F.col("n_docs") / divisor)


def collection_frequency(tf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each term's total number of occurrences over the corpus."""
    return tf.groupBy(*by, "term").agg(F.sum("term_count").cast("bigint").alias("freq"))


def inverse_document_frequency(
    stats: DataFrame, n_docs: Column | DataFrame, mode: str = COMPAT, by: Sequence[str] = ()
) -> DataFrame:
    """IDF of each term. Compat: ln(N / occurrences), which can be zero or negative."""
    return with_n_docs(stats, n_docs, by).select(*by, "term", idf_column(mode).alias("idf"))


def document_frequency_idf(stats: DataFrame, n_docs: Column | DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Textbook IDF: ln(N / number of documents containing the term), never negative."""
    return with_n_docs(stats, n_docs, by).select(
        *by, "term", F.col("df").cast("bigint").alias("df"), idf_column(STANDARD).alias("idf")
    )


def term_weights(
    tf: DataFrame, stats: DataFrame, n_docs: Column | DataFrame, mode: str = COMPAT, by: Sequence[str] = ()
) -> DataFrame:
    """TF rows with their term's statistics and IDF attached (zero weights kept).

    The term statistics are joined on the term with hot terms broadcast, so a
    term present in a large share of documents does not land in one task.
    """
    term_side = with_n_docs(stats, n_docs, by).withColumn("idf", idf_column(mode))
    if by:
        key = F.struct(*by, "term")
        joined = join_key_stats(
            tf.withColumn("_term_key", key), term_side.withColumn("_term_key", key).drop(*by, "term"), "_term_key", "df"
        ).drop("_term_key")
    else:
        joined = join_key_stats(tf, term_side, "term", "df")
    return joined.withColumn("weight", F.col("idf") * F.col("tf"))


def tfidf_weights(
    tf: DataFrame, stats: DataFrame, n_docs: Column | DataFrame, mode: str = COMPAT, by: Sequence[str] = ()
) -> DataFrame:
    """weight = idf · tf for every (document, term), before zero weights are pruned."""
    return term_weights(tf, stats, n_docs, mode, by).select(*by, "doc_id", "term", "term_count", "weight")


def prune_zero_weights(weights: DataFrame) -> DataFrame:
    """Drop postings whose weight is exactly zero; negative weights stay."""
    return weights.where(F.col("weight") != 0)

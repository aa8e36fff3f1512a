"""From corpus lines to documents: parse, quarantine, tokenize, filter, merge.

A corpus line is ``doc_id<TAB>space separated text``. Lines that have no tab,
or nothing but tabs after the first tab, cannot be parsed and are set aside
with a reason. Text after a second tab is ignored.

Lines sharing a document id form one document, and identical
``(doc_id, body)`` lines count once, so redelivered files and repeated lines
do not skew counts or scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.functions import text as T

DEFAULT_MARKER = "gene_"


def _extra_columns(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "value"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds `line` (value less one trailing CR) and `reason` (null when well formed)."""
    line = T.strip_one_cr(F.col("value"))
    return lines.withColumn("line", line).withColumn("reason", T.malformed_reason(F.col("line")))


def parse_documents(lines: DataFrame) -> DataFrame:
    """Well-formed lines as ``doc_id, body``; other columns of `lines` are kept in front.

    Repeated lines and repeated ids are all kept here; `merge_repeated_documents`
    and `distinct_bodies` decide what counts once.
    """
    classified = classify_lines(lines)
    return classified.where(F.col("reason").isNull()).select(
        *_extra_columns(lines),
        T.doc_id_of(F.col("line")).alias("doc_id"),
        T.body_of(F.col("line")).alias("body"),
    )


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot be parsed, with its original value and the reason."""
    classified = classify_lines(lines)
    return classified.where(F.col("reason").isNotNull()).select(
        *_extra_columns(lines), "value", "reason"
    )


def tokenize_documents(parsed: DataFrame) -> DataFrame:
    """Replaces `body` by `tokens`: the body split at single spaces, repeats kept."""
    keep = [c for c in parsed.columns if c != "body"]
    return parsed.select(*keep, T.split_tokens(F.col("body")).alias("tokens"))


def filter_terms(tokenized: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Replaces `tokens` by `terms`: the tokens containing the marker. Empty rows stay."""
    keep = [c for c in tokenized.columns if c != "tokens"]
    return tokenized.select(*keep, T.terms_with_marker(F.col("tokens"), marker).alias("terms"))


def distinct_bodies(parsed: DataFrame, marker: str = DEFAULT_MARKER, keep_empty: bool = False) -> DataFrame:
    """One row per distinct ``(doc_id, body)`` holding the body's marker terms.

    Only bodies with at least one marker term are returned: the others add
    nothing but their id, which `document_ids` counts. The shuffle carries the
    id, a 32-byte digest of the body and the marker terms, never the text.
    Bodies without terms are dropped after the de-duplication, so the test
    cannot be pushed down to the scan and split every body a second time;
    with `keep_empty` they are kept (with an empty array) to list documents.
    """
    terms = T.marker_terms_of_text(F.col("body"), marker)
    bodies = parsed.select("doc_id", T.body_digest(F.col("body")).alias("digest"), terms.alias("terms")).dropDuplicates(
        ["doc_id", "digest"]
    )
    if keep_empty:
        return bodies.select("doc_id", "terms")
    return bodies.where(F.size("terms") > 0).select("doc_id", "terms")


def document_ids(parsed: DataFrame) -> DataFrame:
    """One row per distinct document id of the parsed lines (ids compare exactly)."""
    return parsed.select("doc_id").distinct()


def merge_repeated_documents(parsed: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """One row per document id: its number of distinct bodies and all its marker terms.

    `terms` lists every marker token of the distinct bodies, repeats kept,
    sorted by code point. It is built from per-term counts, so a document's row
    holds each distinct term once before the repeats are restored.
    """
    bodies = parsed.select(
        "doc_id",
        T.body_digest(F.col("body")).alias("digest"),
        T.marker_terms_of_text(F.col("body"), marker).alias("terms"),
    ).dropDuplicates(["doc_id", "digest"])
    n_bodies = bodies.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_bodies"))
    counts = (
        bodies.select("doc_id", F.explode("terms").alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )
    terms = counts.groupBy("doc_id").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("term", "term_count"))),
                lambda s: F.array_repeat(s["term"], s["term_count"].cast("int")),
            )
        ).alias("terms")
    )
    return n_bodies.join(terms, "doc_id", "left").select(
        "doc_id",
        "n_bodies",
        F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("terms"),
    )


def repeated_id_report(parsed: DataFrame) -> DataFrame:
    """Document ids that occur with more than one distinct body.

    These are the ids whose scores would depend on line order if their lines
    were scored as separate documents under one id.
    `sources` lists the distinct files the id's lines came from.
    """
    per_body = parsed.groupBy("doc_id", T.body_digest(F.col("body")).alias("digest")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.collect_set("source").alias("sources"),
    )
    return (
        per_body.groupBy("doc_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count(F.lit(1)).alias("n_bodies"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
        )
        .where(F.col("n_bodies") >= 2)
        .select("doc_id", F.col("n_lines").cast("bigint"), "n_bodies", "sources")
    )


def corpus_validation_report(lines: DataFrame) -> DataFrame:
    """Per corpus file: how many of its lines a parse would reject or treat specially.

    A repeat line is one whose text already occurred on an earlier row of the
    whole table, earlier meaning smaller ``(landed_at, source, line_no)``. Each
    distinct text has exactly one first row, so a file's repeats are its lines
    less the first occurrences it holds; no row is joined back to its text,
    which keeps very common texts (blank lines) from becoming a hot join key.
    """
    classified = classify_lines(lines)
    well_formed = F.col("reason").isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_file = classified.groupBy("source").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        count_if(F.col("line") == "").alias("n_blank"),
        count_if(~well_formed).alias("n_malformed"),
        count_if(well_formed & T.has_extra_fields(F.col("line"))).alias("n_extra_fields"),
        count_if(F.col("value").endswith(T.CR)).alias("n_carriage_return"),
        count_if(F.col("line") == T.HEADER_LINE).alias("n_header"),
    )
    firsts = first_occurrences(classified).groupBy(F.col("first.source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_first")
    )
    return per_file.join(firsts, "source", "left").select(
        "source",
        "landed_at",
        "n_lines",
        "n_blank",
        "n_malformed",
        "n_extra_fields",
        "n_carriage_return",
        "n_header",
        (F.col("n_lines") - F.coalesce(F.col("n_first"), F.lit(0))).cast("bigint").alias("n_repeat_lines"),
    )


def first_occurrences(classified: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per distinct line text: `first`, the smallest (landed_at, source, line_no), and `n_copies`.

    Grouped by a digest of the text with partial aggregation, so a text that
    repeats on a large share of rows costs no more than any other. With
    `keep_line`, `first.line` carries the text itself.
    """
    fields = ["landed_at", "source", "line_no"] + (["line"] if keep_line else [])
    return classified.groupBy(T.body_digest(F.col("line")).alias("line_digest")).agg(
        F.min(F.struct(*fields)).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
    )

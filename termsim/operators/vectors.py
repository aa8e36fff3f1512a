"""Sparse term vectors: the inverted index, its text dump and reading it back.

The scoring path never builds per-term arrays; these functions serve export
and inspection, where one row per term is the requested form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.functions import format as fmt
from termsim.operators.ranking import with_positions
from termsim.operators.skew import join_key_stats

POSTING_TYPE = "array<struct<doc_id:string,term_count:bigint,weight:double>>"


def term_vectors(weights: DataFrame) -> DataFrame:
    """One row per term: its postings (doc_id, term_count, weight) sorted by doc_id."""
    return weights.groupBy("term").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("doc_id").cast("string").alias("doc_id"), "term_count", "weight"))
        ).alias("postings")
    )


def posting_blocks(weights: DataFrame, block_size: int = 128) -> DataFrame:
    """The inverted index in blocks of at most `block_size` postings, each with its largest absolute weight.

    A term's postings are in order of doc_id, and only its last block can be
    smaller. Blocks are cut by the position in one global order of all
    postings, so no task has to hold all postings of a term.
    """
    rows = weights.select("term", F.col("doc_id").cast("string").alias("doc_id"), "term_count", "weight")
    placed = with_positions(rows, ["term", "doc_id"])
    sizes = placed.groupBy("term").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("df"))
    within = F.col("position") - F.col("first")
    numbered = join_key_stats(placed, sizes, "term", "df").withColumn("block_no", F.floor(within / block_size) + 1)
    return numbered.groupBy("term", "block_no").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count(F.lit(1)).alias("n_postings"),
        F.max(F.abs("weight")).alias("max_weight"),
        F.sort_array(F.collect_list(F.struct("doc_id", "term_count", "weight"))).alias("postings"),
    )


def vector_lines(vectors: DataFrame) -> DataFrame:
    """``term, line`` with line = '(term,List((doc,w), ...))', postings repeated per occurrence."""
    return vectors.select("term", fmt.vector_line(F.col("term"), F.col("postings")).alias("line"))


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Vectors back from their text lines (column `value`).

    Repeats of one document's posting fold into one element whose term_count
    is the number of repeats. Ids may hold commas or parentheses: the weight is
    always the text after a posting's last comma.
    """
    parts = lines.select(
        F.regexp_extract("value", fmt.VECTOR_LINE_PATTERN, 1).alias("term"),
        F.regexp_extract("value", fmt.VECTOR_LINE_PATTERN, 2).alias("body"),
    )
    postings = parts.select(
        "term", F.explode(F.split(F.expr("substring(body, 2, length(body) - 2)"), fmt.POSTING_SEPARATOR)).alias("p")
    )
    split = postings.select(
        "term",
        F.regexp_extract("p", fmt.POSTING_PATTERN, 1).alias("doc_id"),
        F.regexp_extract("p", fmt.POSTING_PATTERN, 2).cast("double").alias("weight"),
    )
    folded = split.groupBy("term", "doc_id").agg(
        F.count(F.lit(1)).alias("term_count"), F.first("weight").alias("weight")
    )
    return folded.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "term_count", "weight"))).alias("postings")
    )

"""Text forms of results: pair lines and term-vector lines.

Scores are rendered with Spark's double-to-text cast (shortest text that
reads back to the same double), so a written score parses to the stored value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_text(score: Column) -> Column:
    return score.cast("string")


def pair_label(term_a: Column, term_b: Column) -> Column:
    """'a, b': the label of a scored pair in the compat listing."""
    return F.concat(term_a, F.lit(", "), term_b)


def tuple_line(term_a: Column, term_b: Column, score: Column) -> Column:
    """'(a, b,score)': one line of the compat pair listing."""
    return F.concat(F.lit("("), term_a, F.lit(", "), term_b, F.lit(","), score_text(score), F.lit(")"))


def plain_line(term_a: Column, term_b: Column, score: Column) -> Column:
    """'a b score': one line of the plain listing, most similar first."""
    return F.concat_ws(" ", term_a, term_b, score_text(score))


def vector_line(term: Column, postings: Column) -> Column:
    """'(term,List((doc,w), (doc,w), ...))' with each posting repeated term_count times."""
    repeated = F.flatten(
        F.transform(
            postings,
            lambda p: F.array_repeat(
                F.concat(F.lit("("), p["doc_id"], F.lit(","), score_text(p["weight"]), F.lit(")")),
                p["term_count"].cast("int"),
            ),
        )
    )
    return F.concat(F.lit("("), term, F.lit(",List("), F.array_join(repeated, ", "), F.lit("))"))


# A vector line: the term, then the postings text inside 'List(...)'.
VECTOR_LINE_PATTERN = r"^\((.*?),List\((.*)\)\)$"
# Postings are separated by '), (' right after a weight, which always ends in a digit.
POSTING_SEPARATOR = r"(?<=[0-9])\), \("
# One posting without its parentheses: the id, then the weight after the last comma.
POSTING_PATTERN = r"^(.*),([^,]*)$"

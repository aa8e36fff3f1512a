"""Text sinks: pair listings and term-vector dumps written as new folders.

Every writer refuses to write into an existing folder (Spark's
``errorifexists`` save mode), so a rerun never mixes old and new files.
Ordered listings keep their order across files: Spark names the files of a
sorted result by partition, so reading them in name order, each top to
bottom, gives the rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.functions import format as fmt
from termsim.operators import ranking, vectors


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into the new folder `path`."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_positioned_lines(positioned: DataFrame, path: str) -> None:
    """Write ``position, line`` rows so that the files read in name order give positions 1..n."""
    ordered = positioned.sortWithinPartitions("position")
    write_lines(ordered, path)


def pair_lines(pairs: DataFrame, style: str = "tuple", descending: bool | None = None) -> DataFrame:
    """``position, line`` for sorted pairs.

    style 'tuple' gives '(a, b,score)' in ascending order (the compat listing
    form); 'plain' gives 'a b score' with the most similar first.
    """
    if style not in ("tuple", "plain"):
        raise ValueError("style must be 'tuple' or 'plain'")
    if descending is None:
        descending = style == "plain"
    ranked = ranking.sort_pairs(pairs, descending=descending)
    render = fmt.tuple_line if style == "tuple" else fmt.plain_line
    return ranked.select("position", render(F.col("term_a"), F.col("term_b"), F.col("similarity")).alias("line"))


def write_pairs(pairs: DataFrame, path: str, style: str = "tuple", descending: bool | None = None) -> DataFrame:
    """Write the sorted pair listing to the new folder `path`; returns its ``position, line`` rows."""
    lines = pair_lines(pairs, style, descending)
    write_positioned_lines(lines, path)
    return lines


def write_term_vectors(term_vectors: DataFrame, path: str) -> None:
    """Write '(term,List((doc,w), ...))' lines, one per term, to the new folder `path`."""
    write_lines(vectors.vector_lines(term_vectors), path)

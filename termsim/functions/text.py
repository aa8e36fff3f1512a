"""Column expressions for corpus lines, tokens and marker terms.

Everything here builds JVM-side expressions, so parsing and token filtering
stay inside whole-stage code generation and never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
CR = "\r"
SPACE = " "

# The first line some corpus files carry: the column names of the layout.
HEADER_LINE = "doc_id\ttext"

# Why a line cannot be parsed into an id and a body.
REASON_BLANK = "blank"
REASON_NO_TAB = "no_tab"
REASON_EMPTY_FIELDS = "empty_fields"


def strip_one_cr(value: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(value.endswith(CR), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def after_first_tab(line: Column) -> Column:
    """Text after the first tab ('' when the line has no tab)."""
    return line.substr(F.instr(line, TAB) + 1, F.length(line) + 1)


def malformed_reason(line: Column) -> Column:
    """'blank', 'no_tab' or 'empty_fields' for a line that has no id and body; null otherwise.

    A line is well formed when it has a tab and something other than tabs after
    its first tab; an empty body between two tabs is still a body.
    """
    rest = after_first_tab(line)
    return (
        F.when(line == "", F.lit(REASON_BLANK))
        .when(F.instr(line, TAB) == 0, F.lit(REASON_NO_TAB))
        .when(F.length(F.translate(rest, TAB, "")) == 0, F.lit(REASON_EMPTY_FIELDS))
    )


def doc_id_of(line: Column) -> Column:
    """Text before the first tab, exactly as written."""
    return F.substring_index(line, TAB, 1)


def body_of(line: Column) -> Column:
    """Text between the first and the second tab, or to the end of the line."""
    return F.substring_index(after_first_tab(line), TAB, 1)


def has_extra_fields(line: Column) -> Column:
    """True when a second tab follows the body; that text is ignored."""
    return F.instr(after_first_tab(line), TAB) > 0


def split_tokens(body: Column) -> Column:
    """Tokens of a body split at single spaces, in text order, repeats kept.

    Consecutive and leading spaces give empty tokens; empty tokens at the end
    are removed, and an empty body gives one empty token.
    """
    trimmed = F.rtrim(body)  # trims U+0020 only; non-breaking spaces stay in tokens
    return (
        F.when(body == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPACE, -1))
    )


def terms_with_marker(tokens: Column, marker: str) -> Column:
    """Tokens containing the marker as a case-sensitive substring, order and repeats kept."""
    if not marker:
        raise ValueError("the marker must be a non-empty string")
    return F.filter(tokens, lambda t: t.contains(marker))


def marker_terms_of_text(text: Column, marker: str) -> Column:
    """Marker terms of a text split at single spaces.

    Empty tokens never contain a non-empty marker, so the plain split is enough
    here and the trailing-space rule of `split_tokens` does not matter.
    """
    return terms_with_marker(F.split(text, SPACE, -1), marker)


def breaks_to_spaces(text: Column, breaks: str = "\n") -> Column:
    """Replace each character of `breaks` (line feed by default) with one space."""
    return F.translate(text, breaks, SPACE * len(breaks))


def body_digest(body: Column) -> Column:
    """SHA-256 of a body: a 32-byte stand-in for the body in duplicate detection.

    Shuffling the digest instead of the text keeps the de-duplication shuffle
    small; equal digests of different texts do not occur in practice.
    """
    return F.unhex(F.sha2(body, 256))

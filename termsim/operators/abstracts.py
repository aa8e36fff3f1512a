"""The abstract change feed: merging revisions into a current table.

For each article the winning row is the one with the highest revision, then
the latest ingestion time, then the greatest body (null bodies lose); rows
still tied are decided by update time, status, journal and title as stored, nulls
losing, so the choice never depends on arrival order. The
winner is found with one ``max`` over a struct whose fields are in that
order, a partial aggregation: arrival order never matters, a repeated delivery
changes nothing, and an article with very many rows costs no single task more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.functions import text as T

CURRENT_COLUMNS = ["doc_id", "revision", "updated_at", "status", "journal", "title", "body"]
RETRACTED = "retracted"
# Line breaks and tabs in a body; each becomes one space.
BODY_BREAKS = "\n\r\t"


def normalised_status(status: Column) -> Column:
    """Status trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(status))


def latest_revisions(feed: DataFrame) -> DataFrame:
    """One row per doc_id: the winning revision with its status as stored, retracted rows kept."""
    winner = F.max(F.struct("revision", "ingested_at", "body", "updated_at", "status", "journal", "title"))
    return feed.groupBy("doc_id").agg(winner.alias("w")).select(
        "doc_id", "w.revision", "w.ingested_at", "w.updated_at", "w.status", "w.journal", "w.title", "w.body"
    )


def current_abstracts(feed: DataFrame) -> DataFrame:
    """The current table: latest revision per article, articles retracted at their latest revision removed."""
    return visible_rows(latest_revisions(feed))


def merge_into_current(state: DataFrame | None, feed: DataFrame) -> DataFrame:
    """New state after applying `feed` to `state` (both with the feed's columns).

    The state keeps each article's winning row even when it is a retraction,
    so an older revision arriving later cannot bring a retracted article back.
    Applying the same feed twice gives the same state.
    """
    rows = feed.select(
        "doc_id", "revision", "ingested_at", "updated_at", "status", "journal", "title", "body"
    )
    if state is not None:
        rows = rows.unionByName(state)
    return latest_revisions(rows)


def visible_rows(state: DataFrame) -> DataFrame:
    """The current table from a merge state: retracted articles hidden, status normalised."""
    state = state.withColumn("status", normalised_status(F.col("status")))
    return state.where(F.col("status").isNull() | (F.col("status") != RETRACTED)).select(*CURRENT_COLUMNS)


def abstracts_as_corpus_lines(current: DataFrame) -> DataFrame:
    """``value = '<doc_id><TAB><body>'`` for current abstracts with a body.

    Line feeds, carriage returns and tabs in the body become spaces, so each
    value is one corpus line with exactly one tab.
    """
    body = T.breaks_to_spaces(F.col("body"), BODY_BREAKS)
    return current.where(F.col("body").isNotNull()).select(
        F.concat(F.col("doc_id").cast("string"), F.lit(T.TAB), body).alias("value")
    )

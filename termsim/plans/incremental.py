"""Keeping the term-pair result current as corpus files land, in batch runs.

Each run takes every file landed at or before a cutoff that no earlier run
processed. Its distinct (doc_id, body) lines, less those already kept, are
committed to the state together with the names of the files, in one commit:
after a stop, a file is either fully recorded with its lines or not at all,
so a rerun never counts a file twice. Because N and the IDF change with every
file, the scores are recomputed from the whole state and published as a new
version of the result table, which readers switch to at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.functions import text as T
from termsim.operators import parsing as P
from termsim.operators import similarity as S
from termsim.operators import weighting as W
from termsim.sinks.versioned import VersionedTable

STATE_SCHEMA = "kind STRING, source STRING, doc_id STRING, digest BINARY, terms ARRAY<STRING>"


class IncrementalCorpus:
    """State and published result of an incrementally refreshed corpus under `root`."""

    def __init__(self, spark: SparkSession, root: str, marker: str = P.DEFAULT_MARKER):
        self.spark = spark
        self.marker = marker
        self.state = VersionedTable(spark, f"{root.rstrip('/')}/state")
        self.result = VersionedTable(spark, f"{root.rstrip('/')}/pairs")

    def _state_rows(self) -> DataFrame:
        rows = self.state.read_all()
        return rows if rows is not None else self.spark.createDataFrame([], STATE_SCHEMA)

    def processed_files(self) -> DataFrame:
        return self._state_rows().where(F.col("kind") == "file").select("source").distinct()

    def ingest(self, lines: DataFrame, cutoff) -> None:
        """Record the files landed at or before `cutoff` that are not processed yet."""
        state = self._state_rows()
        landed = lines.where(F.col("landed_at") <= F.lit(cutoff))
        new_lines = landed.join(self.processed_files(), "source", "left_anti")
        parsed = P.parse_documents(new_lines)
        bodies = parsed.select(
            "doc_id",
            T.body_digest(F.col("body")).alias("digest"),
            T.marker_terms_of_text(F.col("body"), self.marker).alias("terms"),
        ).dropDuplicates(["doc_id", "digest"])
        known = state.where(F.col("kind") == "body").select("doc_id", "digest")
        new_bodies = bodies.join(known, ["doc_id", "digest"], "left_anti").select(
            F.lit("body").alias("kind"), F.lit(None).cast("string").alias("source"), "doc_id", "digest", "terms"
        )
        files = new_lines.select("source").distinct().select(
            F.lit("file").alias("kind"),
            "source",
            F.lit(None).cast("string").alias("doc_id"),
            F.lit(None).cast("binary").alias("digest"),
            F.lit(None).cast("array<string>").alias("terms"),
        )
        self.state.commit(files.unionByName(new_bodies), info={"cutoff": str(cutoff)})

    def publish(self) -> DataFrame:
        """Recompute the scores from all recorded lines and publish them as the current result."""
        bodies = self._state_rows().where(F.col("kind") == "body")
        corpus = W.Corpus(
            W.count_terms(bodies.where(F.size("terms") > 0).select("doc_id", "terms")),
            bodies.select("doc_id").distinct(),
        )
        self.result.commit(S.score_term_pairs(corpus, W.COMPAT))
        return self.current()

    def current(self) -> DataFrame:
        published = self.result.read()
        if published is None:
            return self.spark.createDataFrame([], "term_a string, term_b string, similarity double")
        return published

    def refresh(self, lines: DataFrame, cutoff) -> DataFrame:
        """Ingest the newly landed files and publish the updated result."""
        self.ingest(lines, cutoff)
        return self.publish()

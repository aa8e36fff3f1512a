"""Streaming jobs over landing folders of corpus lines and abstract deliveries.

Each job reads Parquet files as they land (``maxFilesPerTrigger`` files per
micro-batch, in modification-time order), keeps its state in Spark's
checkpointed state store (de-duplication keys, running aggregates), and
hands every micro-batch's updated rows to `commit_updates`. That sink
commits the rows under the batch id exactly once: a batch replayed after a
restart finds its commit record and is skipped. The current result is the
latest committed row per key, read by `latest_rows`.

Run a job with ``available_now=True`` to process everything that has landed
and stop, or without it to keep running; either way a restart resumes from
the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.functions import text as T
from termsim.operators import abstracts as A
from termsim.operators import parsing as P
from termsim.sinks.versioned import VersionedTable

CORPUS_LINES_SCHEMA = "source STRING, line_no BIGINT, landed_at TIMESTAMP_NTZ, value STRING"
ABSTRACTS_SCHEMA = (
    "doc_id BIGINT, revision INT, updated_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, status STRING, "
    "journal STRING, title STRING, body STRING"
)
# Rows arriving more than this long after their revision time are not counted.
MAX_LATENESS = "7 days"
# A stream's state is dealt over one partition for so many bytes of landed files, but over so many for each core and so many at least.
STATE_PARTITION_BYTES = 4 << 20
STATE_PARTITIONS_PER_CORE = 2
LEAST_STATE_PARTITIONS = 24
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def read_landing(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int = 1, file_glob: str | None = None
) -> DataFrame:
    """A stream of the Parquet files landing under `path` (optionally only names matching `file_glob`)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def commit_updates(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function committing each batch's rows once, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.has_version(version):
            return
        table.commit(batch.withColumn("_batch", F.lit(batch_id)), info={"batch_id": batch_id}, version=version)

    return write


def latest_rows(table: VersionedTable, keys: Sequence[str]) -> DataFrame | None:
    """The latest committed row per key across all batches."""
    rows = table.read_all()
    if rows is None:
        return None
    values = [c for c in rows.columns if c not in (*keys, "_batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its committed output."""

    checkpoint: str
    output: str

    def table(self, spark: SparkSession, name: str = "result") -> VersionedTable:
        return VersionedTable(spark, f"{self.output.rstrip('/')}/{name}")

    def checkpoint_of(self, name: str = "result") -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"


def landed_bytes(spark: SparkSession, path: str, file_glob: str | None = None) -> int:
    """Size of the files that have landed under `path`; they are listed, not read."""
    reader = spark.read.format("binaryFile")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    try:
        return reader.load(path).agg(F.sum("length")).first()[0] or 0
    except AnalysisException:  # nothing has landed yet
        return 0


def state_partitions(spark: SparkSession, landed: int) -> int:
    """Partitions for the state of a new stream that begins with `landed` bytes; never more than the session's shuffles have.

    Every partition writes and commits files of its own in every batch, however
    few rows it gets, so small streams take few. Large ones take more, so that
    no task has to read more than its share.
    """
    by_cores = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    wanted = max(LEAST_STATE_PARTITIONS, by_cores, -(-landed // STATE_PARTITION_BYTES))
    return min(wanted, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)))


def start(updates: DataFrame, spark: SparkSession, folders: StreamFolders, name: str = "result",
          output_mode: str = "update", available_now: bool = True, landed: int = 0):
    """Start the stream of `updates` into the named output table.

    The number of state partitions is fixed when a checkpoint is new, by the
    bytes that have `landed`; a stream that resumes keeps the number it began with.
    """
    writer = (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", folders.checkpoint_of(name))
        .foreachBatch(commit_updates(folders.table(spark, name)))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    configured = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, state_partitions(spark, landed))
    try:
        return writer.start()  # the stream takes a copy of the session's settings here
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, configured)


def finish(*queries) -> None:
    """Wait until every stream has processed what had landed; if one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run(updates: DataFrame, spark: SparkSession, folders: StreamFolders, name: str = "result",
        output_mode: str = "update", available_now: bool = True, landed: int = 0):
    """Start the stream of `updates` into the named output table; waits when `available_now`."""
    query = start(updates, spark, folders, name, output_mode, available_now, landed)
    if available_now:
        finish(query)
    return query


# ---------------------------------------------------------------- corpus lines


def collection_frequency_updates(lines: DataFrame, marker: str = P.DEFAULT_MARKER) -> DataFrame:
    """Running occurrences per term; a line identical to one seen before adds nothing.

    De-duplication keys on (doc_id, body digest) and is kept in the state
    store across batches, so redelivered files count once however late.
    """
    parsed = P.parse_documents(lines)
    bodies = parsed.select(
        "doc_id",
        T.body_digest(F.col("body")).alias("digest"),
        T.marker_terms_of_text(F.col("body"), marker).alias("terms"),
    ).dropDuplicates(["doc_id", "digest"])
    return (
        bodies.select(F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def new_term_updates(lines: DataFrame, marker: str = P.DEFAULT_MARKER) -> DataFrame:
    """Per term: its earliest occurrence (landed_at, source, line_no) and lines containing it."""
    parsed = P.parse_documents(lines).select(
        "source", "line_no", "landed_at", F.array_distinct(T.marker_terms_of_text(F.col("body"), marker)).alias("terms")
    )
    return (
        parsed.select("source", "line_no", "landed_at", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.min(F.struct("landed_at", "source", "line_no")).alias("first"), F.count(F.lit(1)).alias("n_lines"))
        .select(
            "term",
            F.col("first.landed_at").alias("first_landed_at"),
            F.col("first.source").alias("first_source"),
            F.col("first.line_no").alias("first_line_no"),
            "n_lines",
        )
    )


def distinct_line_updates(lines: DataFrame) -> DataFrame:
    """Per distinct line text: where it first occurred and its number of copies so far.

    The state holds a 32-byte digest and a position per distinct line, not
    the text; `lines_at` fetches the texts once the stream has caught up.
    """
    classified = P.classify_lines(lines)
    return P.first_occurrences(classified).select(
        "line_digest",
        F.col("first.source").alias("source"),
        F.col("first.line_no").alias("line_no"),
        F.col("first.landed_at").alias("landed_at"),
        "n_copies",
    )


def lines_at(positions: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of each (source, line_no) position, less one trailing carriage return."""
    texts = P.classify_lines(lines).select("source", "line_no", "line")
    return positions.join(texts, ["source", "line_no"])


def landing_day_updates(lines: DataFrame) -> DataFrame:
    """Per landing day and file: lines and malformed lines so far."""
    classified = P.classify_lines(lines)
    return classified.groupBy(F.date_trunc("day", "landed_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_malformed"),
    )


def line_quality(day_rows: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Per landing day: files, lines, malformed lines and repeats of earlier lines.

    A day's repeats are its lines less the distinct texts first seen that day.
    """
    firsts = distinct_lines.groupBy(F.date_trunc("day", "landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_first")
    )
    days = day_rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_malformed").cast("bigint").alias("n_malformed"),
    )
    return days.join(firsts, "day", "left").select(
        F.col("day").cast("timestamp_ntz").alias("day"),
        "n_files",
        "n_lines",
        "n_malformed",
        (F.col("n_lines") - F.coalesce(F.col("n_first"), F.lit(0))).cast("bigint").alias("n_repeats"),
    )


def body_updates(lines: DataFrame, marker: str = P.DEFAULT_MARKER) -> DataFrame:
    """Distinct (doc_id, body) lines as they arrive, with their marker terms; each passes once."""
    parsed = P.parse_documents(lines)
    return parsed.select(
        "doc_id",
        T.body_digest(F.col("body")).alias("digest"),
        T.marker_terms_of_text(F.col("body"), marker).alias("terms"),
    ).dropDuplicates(["doc_id", "digest"])


# ---------------------------------------------------------------- abstracts


def current_abstract_updates(feed: DataFrame) -> DataFrame:
    """Per article, the winning revision so far (retractions kept so they cannot be undone)."""
    return A.latest_revisions(feed)


def counted_mentions(feed: DataFrame, marker: str = P.DEFAULT_MARKER) -> tuple[DataFrame, DataFrame]:
    """(mention updates, too-late rows) of the abstract feed.

    A row counts when it has a revision time and a body and arrived at most
    seven days after its revision time; exact repeats count once. Only this rule
    leaves rows out: files may be delivered weeks late, so there is no watermark.
    Exact repeats are found by a digest of the whole row, so the state holds no text.
    """
    late = F.col("ingested_at") > F.col("updated_at") + F.expr(f"INTERVAL {MAX_LATENESS}")
    usable = F.col("updated_at").isNotNull() & F.col("body").isNotNull()
    too_late = feed.where(usable & late)
    row_digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in feed.columns])), 256)
    counted = (
        feed.where(usable & ~late)
        .withColumn("_row_digest", row_digest)
        .dropDuplicates(["_row_digest"])
    )
    body = T.breaks_to_spaces(F.col("body"), A.BODY_BREAKS)
    mentions = (
        counted.select(
            F.date_trunc("day", "updated_at").cast("timestamp_ntz").alias("window_start"),
            "doc_id",
            F.explode_outer(T.marker_terms_of_text(body, marker)).alias("term"),
        )
        .where(F.col("term").isNotNull())
        .groupBy("window_start", "term", "doc_id")
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )
    return mentions, too_late


def windowed_mentions(per_doc: DataFrame) -> DataFrame:
    """Per day window and term: mentions and distinct articles."""
    return per_doc.groupBy("window_start", "term").agg(
        F.sum("n_mentions").cast("bigint").alias("n_mentions"), F.count(F.lit(1)).alias("n_articles")
    )

"""Complete streaming jobs: read a landing folder, keep state, publish a current result.

Each function runs its stream(s) until everything that has landed is
processed (``available_now``), then returns the current result. Calling it
again with the same folders resumes from the checkpoints: files already
processed are not read again, and batches already committed are not
committed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.operators import abstracts as A
from termsim.operators import parsing as P
from termsim.operators import similarity as S
from termsim.operators import weighting as W
from termsim.streaming import jobs as J
from termsim.streaming.jobs import StreamFolders


def _lines(spark: SparkSession, landing: str, files_per_trigger: int, file_glob: str | None) -> DataFrame:
    return J.read_landing(spark, landing, J.CORPUS_LINES_SCHEMA, files_per_trigger, file_glob)


def _abstracts(spark: SparkSession, landing: str, files_per_trigger: int, file_glob: str | None) -> DataFrame:
    return J.read_landing(spark, landing, J.ABSTRACTS_SCHEMA, files_per_trigger, file_glob)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def streaming_collection_frequency(spark, landing, folders: StreamFolders, files_per_trigger=1, file_glob=None,
                                   marker=P.DEFAULT_MARKER) -> DataFrame:
    """Total occurrences per term over all distinct lines landed so far."""
    J.run(J.collection_frequency_updates(_lines(spark, landing, files_per_trigger, file_glob), marker), spark, folders,
          landed=J.landed_bytes(spark, landing, file_glob))
    rows = J.latest_rows(folders.table(spark), ["term"])
    return rows.select("term", F.col("freq").cast("bigint")) if rows is not None else _empty(spark, "term string, freq bigint")


def streaming_new_terms(spark, landing, folders: StreamFolders, files_per_trigger=1, file_glob=None,
                        marker=P.DEFAULT_MARKER) -> DataFrame:
    """Each marker term with the file and line that introduced it and the lines containing it."""
    J.run(J.new_term_updates(_lines(spark, landing, files_per_trigger, file_glob), marker), spark, folders,
          landed=J.landed_bytes(spark, landing, file_glob))
    rows = J.latest_rows(folders.table(spark), ["term"])
    schema = "term string, first_landed_at timestamp_ntz, first_source string, first_line_no bigint, n_lines bigint"
    return rows if rows is not None else _empty(spark, schema)


def streaming_distinct_lines(spark, landing, folders: StreamFolders, files_per_trigger=1, file_glob=None) -> DataFrame:
    """Each distinct line once, at its first occurrence, with its number of copies."""
    J.run(J.distinct_line_updates(_lines(spark, landing, files_per_trigger, file_glob)), spark, folders,
          landed=J.landed_bytes(spark, landing, file_glob))
    rows = J.latest_rows(folders.table(spark), ["line_digest"])
    schema = "line string, source string, line_no bigint, landed_at timestamp_ntz, n_copies bigint"
    if rows is None:
        return _empty(spark, schema)
    reader = spark.read.schema(J.CORPUS_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    landed = reader.parquet(landing)
    return J.lines_at(rows, landed).select("line", "source", "line_no", "landed_at", "n_copies")


def streaming_line_quality(spark, landing, folders: StreamFolders, files_per_trigger=1, file_glob=None) -> DataFrame:
    """Per landing day: files, lines, malformed lines and repeats of earlier lines."""
    lines = _lines(spark, landing, files_per_trigger, file_glob)
    landed = J.landed_bytes(spark, landing, file_glob)
    J.finish(
        J.start(J.landing_day_updates(lines), spark, folders, name="days", landed=landed),
        J.start(J.distinct_line_updates(lines), spark, folders, name="lines", landed=landed),
    )
    days = J.latest_rows(folders.table(spark, "days"), ["day", "source"])
    distinct = J.latest_rows(folders.table(spark, "lines"), ["line_digest"])
    if days is None:
        return _empty(spark, "day timestamp_ntz, n_files bigint, n_lines bigint, n_malformed bigint, n_repeats bigint")
    return J.line_quality(days, distinct)


def streaming_current_abstracts(spark, landing, folders: StreamFolders, files_per_trigger=1,
                                file_glob=None) -> DataFrame:
    """The current abstracts table after every delivery that has landed."""
    J.run(J.current_abstract_updates(_abstracts(spark, landing, files_per_trigger, file_glob)), spark, folders,
          landed=J.landed_bytes(spark, landing, file_glob))
    rows = J.latest_rows(folders.table(spark), ["doc_id"])
    if rows is None:
        return _empty(spark, "doc_id bigint, revision int, updated_at timestamp_ntz, status string, journal string, "
                             "title string, body string")
    return A.visible_rows(rows)


def windowed_term_mentions(spark, landing, folders: StreamFolders, files_per_trigger=1, file_glob=None,
                           marker=P.DEFAULT_MARKER) -> DataFrame:
    """Daily mentions per term by revision time; rows over seven days late are reported, not counted."""
    feed = _abstracts(spark, landing, files_per_trigger, file_glob)
    mentions, too_late = J.counted_mentions(feed, marker)
    landed = J.landed_bytes(spark, landing, file_glob)
    J.finish(
        J.start(mentions, spark, folders, name="mentions", landed=landed),
        J.start(too_late, spark, folders, name="too_late", output_mode="append", landed=landed),
    )
    per_doc = J.latest_rows(folders.table(spark, "mentions"), ["window_start", "term", "doc_id"])
    if per_doc is None:
        return _empty(spark, "window_start timestamp_ntz, term string, n_mentions bigint, n_articles bigint")
    return J.windowed_mentions(per_doc)


def too_late_rows(spark: SparkSession, folders: StreamFolders) -> DataFrame | None:
    """Abstract rows the windowed count excluded for arriving too late."""
    return folders.table(spark, "too_late").read_all()


def streaming_term_similarity(spark, landing, folders: StreamFolders, files_per_trigger=1, file_glob=None,
                              marker=P.DEFAULT_MARKER) -> DataFrame:
    """Term-pair scores over everything landed so far, republished after the stream catches up.

    Distinct lines pass the stream once each and are kept as committed state;
    malformed lines go to a quarantine table as they arrive. N and the IDF
    change with every file, so the scores are recomputed from the state and
    published as a new version of the result table.
    """
    lines = _lines(spark, landing, files_per_trigger, file_glob)
    landed = J.landed_bytes(spark, landing, file_glob)
    J.finish(
        J.start(J.body_updates(lines, marker), spark, folders, name="bodies", output_mode="append", landed=landed),
        J.start(P.quarantine_malformed_lines(lines), spark, folders, name="quarantine", output_mode="append", landed=landed),
    )
    bodies = folders.table(spark, "bodies").read_all()
    result = folders.table(spark, "pairs")
    if bodies is not None:
        documents = bodies.select("doc_id").distinct()
        with_terms = bodies.where(F.size("terms") > 0).select("doc_id", "terms")
        corpus = W.Corpus(W.count_terms(with_terms), documents)
        result.commit(S.score_term_pairs(corpus, W.COMPAT))
    published = result.read()
    return published if published is not None else _empty(spark, "term_a string, term_b string, similarity double")

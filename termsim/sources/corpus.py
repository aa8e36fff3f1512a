"""Sources: corpus text files and folders of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsim.session import table_path


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under `path` (folders searched recursively) as ``value``.

    A line ends at a line feed, a carriage return followed by a line feed, or
    a lone carriage return; the text is otherwise returned as written.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table `name` from a folder holding ``<name>.parquet`` tables.

    The scan is spread over the session's parallelism when it has fewer splits
    (see `spread_input`).
    """
    return spread_input(spark.read.parquet(table_path(tables_dir, name)))


def spread_input(df: DataFrame) -> DataFrame:
    """`df` spread evenly over the session's parallelism if its scan has fewer partitions.

    A table stored as one large row group is read by one task, which would
    then tokenize the whole corpus alone. Large inputs already have many
    splits and pass through unchanged, so no shuffle of raw text is added.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under `path` with ``source`` (file path) and 1-based ``line_no``.

    Line numbers come from each row's position in its file: the rows are
    numbered within each input split, and the splits of a file (one small row
    per split) are summed in file order and joined back by broadcast. The row
    ids are taken right at the file scan, which reads the same splits in the
    same order every time, so the two reads of the files agree and the text is
    never copied.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    row_bits = 33  # monotonically_increasing_id keeps the split index above bit 33
    raw = read_corpus(spark, path).select(
        F.col("_metadata.file_path").alias("source"),
        "value",
        F.monotonically_increasing_id().alias("_row_id"),
    )
    split = F.shiftright(F.col("_row_id"), row_bits)
    per_split = raw.groupBy("source", split.alias("_split")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first")
    )
    # One row per (file, split): bounded by the number of input splits.
    offsets = per_split.select(
        "source",
        "_split",
        "_first",
        F.coalesce(
            F.sum("_rows").over(
                Window.partitionBy("source").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        raw.withColumn("_split", split)
        .join(F.broadcast(offsets), ["source", "_split"])
        .select(
            "source",
            (F.col("_offset") + F.col("_row_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
            "value",
        )
    )

"""From raw documents to token ids: filter, de-duplicate, decontaminate, sanitise, encode.

Every stage is a function of (spark, docs, tables_dir) that works on all
documents the stage before kept. Its result is written as Parquet and read
again for the next stage, so a stage can be repeated on its own and a lost
executor costs no earlier work. All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.llm import byte_bpe, decontamination, private_data, quality, simhash
from termsim.llm.queries import ENCODING_RANKS, bad_labels, tokenizer_path
from termsim.llm.tables import free_name, stored
from termsim.session import ensure_checkpoint_dir, table_path, work_folder


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    ensure_checkpoint_dir(spark)
    labels = bad_labels(spark.read.parquet(table_path(tables, "labels")))
    rejected = quality.judge_documents(docs, labels).where(~F.col("keep")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id, rows without an id last.

    Rows are told apart by a number that is written with them, so ids may repeat.
    """
    ensure_checkpoint_dir(spark)
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(numbered, doc_id=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    firsts = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return numbered.join(firsts, row, "left_semi").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark items."""
    ensure_checkpoint_dir(spark)
    items = spark.read.parquet(table_path(tables, "benchmark"))
    return decontamination.without_contaminated(docs, items).select(*docs.columns)


def sanitised_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    ensure_checkpoint_dir(spark)
    spans = free_name(docs, "spans")
    found = private_data.find_private_data(docs, spans=spans)
    found = found.withColumn("text", private_data.sanitised(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_path(ENCODING_RANKS))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    encoded = byte_bpe.encode(docs.select("doc_id", "text", digest.alias("digest")), vocabulary)
    decoded = F.sha2(byte_bpe.decode(F.col("token_ids"), vocabulary), 256)
    return encoded.select("doc_id", "token_ids", (decoded == F.col("digest")).alias("decodes"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", sanitised_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, from the documents table on."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        folder = work_folder(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

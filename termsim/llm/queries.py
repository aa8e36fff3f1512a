"""Reports of the text-preparation operators over a folder of Parquet tables, each a function of (spark, tables_dir).

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.llm import (
    byte_bpe,
    decontamination,
    hard_negatives,
    language,
    licences,
    page_text,
    phrases,
    private_data,
    quality,
    repeated_passages,
    simhash,
    token_counts,
    weighted_fingerprints,
)
from termsim.llm.tables import with_following
from termsim.session import ensure_checkpoint_dir, table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(tables, name))


def _text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def edited_text_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """How far a document's fingerprint moves when its last third is replaced by another document's beginning."""
    docs = _read(spark, tables, "documents").select("doc_id", _text().alias("text"))
    prints = docs.withColumn("own", weighted_fingerprints.weighted_fingerprint(F.col("text")))
    pairs = with_following(prints, "doc_id", "text", {"next_text": "text", "next": "own"})
    replaced = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - replaced), F.substring("next_text", F.lit(1), replaced)
    )
    pairs = pairs.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "own", "next")
    pairs = pairs.withColumn("changed", weighted_fingerprints.weighted_fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("changed")).alias("edited_fingerprint"),
        weighted_fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        weighted_fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = _read(spark, tables, "documents").select("doc_id", _text().alias("text"))
    counted = docs.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_path(COUNTING_TOKENIZER)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most three bits."""
    found = simhash.near_duplicates(_read(spark, tables, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_path(ENCODING_RANKS))
    docs = _read(spark, tables, "documents").select("doc_id", "text")
    ids = F.col("token_ids")
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(byte_bpe.packed_ids(ids, vocabulary), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    pages = _read(spark, tables, "pages").select("page_id", "url", "html")
    return page_text.extract_pages(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document names, with the places of the plain licence names."""
    docs = _read(spark, tables, "documents").select("doc_id", "text")
    names = [template.label for template in licences.NAMES]
    named = F.filter("licences", lambda match: match["label"].isin(names))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")

    scanned = licences.scan_licences(docs).withColumn("named", named)
    starts = F.transform("named", lambda match: match["start"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda match: match["score"])), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain, with the best matching window of each."""
    return decontamination.contaminated(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that a document is junk or toxic, from its text and its site, and whether to keep it."""
    return quality.judge_documents(_read(spark, tables, "documents"), bad_labels(_read(spark, tables, "labels")))


def bad_labels(labels: DataFrame) -> DataFrame:
    """Labels with one target: a document is bad if its quality is 0 or it is toxic."""
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))


def private_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Places of personal data, and of words that reveal it, in every document."""
    found = private_data.find_private_data(_read(spark, tables, "documents").select("doc_id", "text"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    personal = F.filter("spans", lambda span: span["kind"] != private_data.TERM)
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in private_data.PATTERNS],
        F.sha2(places(personal), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and the removed spans."""
    return repeated_passages.remove_repeated_passages(_read(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; profiles are learned from four fifths of the documents, the rest is held out."""
    docs = _read(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(F.col("text"), profiles).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def hard_negatives_of_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, against all vectors; every seventh label is moved on, as noise."""
    vectors = _read(spark, tables, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of each language."""
    docs = _read(spark, tables, "documents")
    return phrases.mine_phrases(docs).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

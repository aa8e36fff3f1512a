"""Jobs over a folder of Parquet tables, one function per report.

Each function takes a session and a folder holding ``corpus_lines``,
``documents``, ``abstracts``, ``tokenized_docs`` and ``curated_pairs`` tables
(``<name>.parquet``), and returns a DataFrame. Functions that write folders
(pair listings, dumps, quarantine and current tables) write them under the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.functions import text as T
from termsim.operators import abstracts as A
from termsim.operators import analysis as AN
from termsim.operators import approximate as AP
from termsim.operators import evaluation as E
from termsim.operators import graph as G
from termsim.operators import learning as L
from termsim.operators import network as NW
from termsim.operators import parsing as P
from termsim.operators import ranking as R
from termsim.operators import similarity as S
from termsim.operators import vectors as V
from termsim.operators import weighting as W
from termsim.plans import jobs
from termsim.plans.incremental import IncrementalCorpus
from termsim.session import work_folder
from termsim.sinks import text as sinks
from termsim.sinks.versioned import VersionedTable
from termsim.sources.corpus import read_table
from termsim.streaming import pipelines as SP
from termsim.streaming.jobs import StreamFolders

# Markers scored side by side by the multi-marker report: the marker and its upper-case form.
MULTI_MARKERS = ("gene_", "GENE_")
# Number of most frequent terms the related-terms lookup asks about.
LOOKUP_TERMS = 3
# File names of the tables the streaming jobs read as landing files.
CORPUS_LINES_FILE = "corpus_lines.parquet"
ABSTRACTS_FILE = "abstracts.parquet"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_documents(_lines(spark, tables_dir))


def _stages(spark: SparkSession, tables_dir: str) -> jobs.CorpusStages:
    return jobs.corpus_stages(_lines(spark, tables_dir))


# ---------------------------------------------------------------- documents table


def term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term pair of the `documents` table with its compat score (marker 'and')."""
    docs = read_table(spark, tables_dir, "documents")
    return jobs.term_similarity(docs, jobs.DOCUMENTS_MARKER, W.COMPAT)


def term_similarity_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Textbook scores of the `documents` table, most similar first, with positions."""
    docs = read_table(spark, tables_dir, "documents")
    return R.sort_pairs(jobs.term_similarity(docs, jobs.DOCUMENTS_MARKER, W.STANDARD), descending=True)


# ---------------------------------------------------------------- whole jobs on corpus lines


def corpus_term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines to scored pairs, with quarantine and the sorted '(a, b,score)' listing."""
    return jobs.corpus_term_similarity(
        _lines(spark, tables_dir), work_folder(spark, "pairs"), work_folder(spark, "quarantine")
    )


def cluster_term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster variant: a term-vector dump before scoring, then one ordered listing."""
    return jobs.cluster_term_similarity(
        _lines(spark, tables_dir),
        work_folder(spark, "vectors"),
        work_folder(spark, "pairs"),
        work_folder(spark, "quarantine"),
    )


# ---------------------------------------------------------------- parsing stages


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("source", "line_no", "doc_id", "body")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed corpus lines, written to a quarantine table and read back."""
    path = work_folder(spark, "quarantine")
    P.quarantine_malformed_lines(_lines(spark, tables_dir)).select(
        "source", "line_no", "value", "reason"
    ).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.merge_repeated_documents(_parsed(spark, tables_dir))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.tokenize_documents(_parsed(spark, tables_dir)).select("source", "line_no", "doc_id", "tokens")


def filter_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = P.tokenize_documents(_parsed(spark, tables_dir))
    return P.filter_terms(tokens).select("source", "line_no", "doc_id", "terms")


def corpus_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.corpus_validation_report(_lines(spark, tables_dir))


def repeated_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.repeated_id_report(_parsed(spark, tables_dir))


# ---------------------------------------------------------------- weighting stages


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = W.corpus_from_lines(_parsed(spark, tables_dir))
    return W.corpus_size(corpus)


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = W.corpus_from_lines(_parsed(spark, tables_dir))
    return W.document_lengths(corpus)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir).tf.select("doc_id", "term", "term_count", "n_terms", "tf")


def term_frequency_per_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_frequency_per_occurrence(_stages(spark, tables_dir).tf)


def collection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.collection_frequency(_stages(spark, tables_dir).tf)


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = _stages(spark, tables_dir)
    return W.inverse_document_frequency(stages.stats(), stages.corpus.n_docs(), W.COMPAT)


def document_frequency_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = _stages(spark, tables_dir)
    return W.document_frequency_idf(stages.stats(), stages.corpus.n_docs())


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir).weights(W.COMPAT)


def prune_zero_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir).pruned_weights(W.COMPAT)


def sorted_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = _stages(spark, tables_dir)
    return R.sorted_vocabulary(W.inverse_document_frequency(stages.stats(), stages.corpus.n_docs(), W.COMPAT))


# ---------------------------------------------------------------- vectors and scores


def term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.term_vectors(_stages(spark, tables_dir).pruned_weights(W.COMPAT))


def term_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.term_norms(_stages(spark, tables_dir).pruned_weights(W.COMPAT), W.COMPAT)


def term_dot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.term_dot_products(_stages(spark, tables_dir).pruned_weights(W.COMPAT))


def cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compat scores from the staged weights and norms (dot / (norm_a · norm_b))."""
    weights = _stages(spark, tables_dir).pruned_weights(W.COMPAT)
    return S.cosine_similarity(weights, S.term_norms(weights, W.COMPAT))


def standard_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir).pairs(W.STANDARD)


def label_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.label_pairs(_stages(spark, tables_dir).pairs(W.COMPAT))


def sort_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sort_pairs(_stages(spark, tables_dir).pairs(W.COMPAT))


def sort_pairs_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sort_pairs(_stages(spark, tables_dir).pairs(W.COMPAT), descending=True)


def related_terms_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners of the three most frequent terms, scored as in the full run."""
    stages = _stages(spark, tables_dir)
    top = (
        W.collection_frequency(stages.tf)
        .orderBy(F.col("freq").desc(), F.col("term").asc())
        .limit(LOOKUP_TERMS)
        .collect()
    )
    return S.related_terms_lookup(stages.corpus, [row["term"] for row in top], W.COMPAT, stages.tf)


# ---------------------------------------------------------------- sinks


def write_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term vectors written as text lines; returns the lines read back with their term."""
    path = work_folder(spark, "vectors")
    sinks.write_term_vectors(V.term_vectors(_stages(spark, tables_dir).pruned_weights(W.COMPAT)), path)
    written = spark.read.text(path)
    return written.select(F.regexp_extract("value", r"^\((.*?),List\(", 1).alias("term"), F.col("value").alias("line"))


def write_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ascending '(a, b,score)' listing, written to a new folder; returns ``position, line``."""
    path = work_folder(spark, "pairs")
    return sinks.write_pairs(_stages(spark, tables_dir).pairs(W.COMPAT), path, style="tuple")


def write_pairs_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The descending 'a b score' listing, written to a new folder; returns ``position, line``."""
    path = work_folder(spark, "pairs")
    return sinks.write_pairs(_stages(spark, tables_dir).pairs(W.COMPAT), path, style="plain")


# ---------------------------------------------------------------- other inputs


def tokenized_term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.tokenized_term_similarity(read_table(spark, tables_dir, "tokenized_docs"))


def current_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The abstract feed merged into a current table, written as a new version and read back."""
    table = VersionedTable(spark, work_folder(spark, "current-abstracts"))
    feed = read_table(spark, tables_dir, "abstracts")
    table.commit(A.merge_into_current(table.read(), feed))
    return A.visible_rows(table.read())


def export_abstracts_as_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current abstracts written in the corpus text layout; returns the written lines."""
    path = work_folder(spark, "abstracts-corpus")
    lines = A.abstracts_as_corpus_lines(A.current_abstracts(read_table(spark, tables_dir, "abstracts")))
    sinks.write_lines(lines, path, column="value")
    return spark.read.text(path)


def abstracts_term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.abstracts_term_similarity(read_table(spark, tables_dir, "abstracts"))


def journal_term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.journal_term_similarity(read_table(spark, tables_dir, "abstracts"))


def multi_marker_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.multi_marker_similarity(_lines(spark, tables_dir), list(MULTI_MARKERS))


# ---------------------------------------------------------------- reports


def top_related_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_related_terms(_stages(spark, tables_dir).pairs(W.COMPAT), k=10)


def top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_pairs(_stages(spark, tables_dir).pairs(W.COMPAT), k=100)


def term_cooccurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.term_cooccurrence_counts(W.corpus_from_lines(_parsed(spark, tables_dir)))


def vocabulary_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = _stages(spark, tables_dir)
    return AN.vocabulary_profile(stages.tf, stages.corpus.n_docs(), stages.pairs(W.COMPAT))


def similarity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = _stages(spark, tables_dir)
    return AN.similarity_histogram({W.COMPAT: stages.pairs(W.COMPAT), W.STANDARD: stages.pairs(W.STANDARD)})


def mode_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = _stages(spark, tables_dir)
    return AN.mode_comparison(stages.pairs(W.COMPAT), stages.pairs(W.STANDARD))


def curated_pair_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    stages = _stages(spark, tables_dir)
    curated = read_table(spark, tables_dir, "curated_pairs")
    return E.curated_pair_evaluation(curated, stages.unit_postings(W.COMPAT), stages.unit_postings(W.STANDARD))


def relatedness_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents behind the compat score of every curated pair, with their part in it and their source files."""
    stages = _stages(spark, tables_dir)
    curated = read_table(spark, tables_dir, "curated_pairs")
    return E.relatedness_evidence(curated, stages.unit_postings(W.COMPAT), stages.parsed)


def relatedness_threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.relatedness_threshold_metrics(curated_pair_evaluation(spark, tables_dir))


def approximate_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.approximate_score_quantiles(_stages(spark, tables_dir).pairs(W.COMPAT))


def approximate_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed(spark, tables_dir)
    terms = T.marker_terms_of_text(F.col("body"), P.DEFAULT_MARKER)
    return AN.approximate_vocabulary_size(parsed.select(terms.alias("terms")))


def term_similarity_report_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.term_similarity_by_source(_lines(spark, tables_dir))


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.related_articles(read_table(spark, tables_dir, "abstracts"))


def hidden_term_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of terms without a common document that are both close to a third term (standard score of 0.3)."""
    return NW.hidden_term_links(_stages(spark, tables_dir).pairs(W.STANDARD))


def hub_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NW.hub_terms(_stages(spark, tables_dir).pairs(W.STANDARD))


def refresh_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose compat score changed through the files of the last 30 days."""
    lines = _lines(spark, tables_dir)
    latest = lines.agg(F.max("landed_at").alias("latest"), (F.max("landed_at") - F.expr("interval 30 days")).alias("before")).first()
    return jobs.refresh_change_report(lines, work_folder(spark, "incremental"), latest["before"], latest["latest"])


def posting_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index in blocks of 128 postings, written as a table and read back."""
    path = work_folder(spark, "posting-blocks")
    V.posting_blocks(_stages(spark, tables_dir).pruned_weights(W.COMPAT)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five marker terms with the highest textbook weights in every document."""
    return R.document_keywords(_stages(spark, tables_dir).weights(W.STANDARD))


# ---------------------------------------------------------------- streams over the table files


def _stream_folders(spark: SparkSession) -> StreamFolders:
    return StreamFolders(work_folder(spark, "stream-checkpoint"), work_folder(spark, "stream-output"))


def streaming_term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus_lines file read as a stream; scores republished once the stream has caught up."""
    return SP.streaming_term_similarity(spark, tables_dir, _stream_folders(spark), file_glob=CORPUS_LINES_FILE)


def streaming_collection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.streaming_collection_frequency(spark, tables_dir, _stream_folders(spark), file_glob=CORPUS_LINES_FILE)


def streaming_new_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.streaming_new_terms(spark, tables_dir, _stream_folders(spark), file_glob=CORPUS_LINES_FILE)


def streaming_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.streaming_distinct_lines(spark, tables_dir, _stream_folders(spark), file_glob=CORPUS_LINES_FILE)


def streaming_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.streaming_line_quality(spark, tables_dir, _stream_folders(spark), file_glob=CORPUS_LINES_FILE)


def streaming_current_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.streaming_current_abstracts(spark, tables_dir, _stream_folders(spark), file_glob=ABSTRACTS_FILE)


def windowed_term_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.windowed_term_mentions(spark, tables_dir, _stream_folders(spark), file_glob=ABSTRACTS_FILE)


def incremental_corpus_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two refreshes of the corpus_lines files: up to the median landing time, then up to the latest."""
    lines = _lines(spark, tables_dir)
    times = lines.agg(
        F.percentile_approx("landed_at", 0.5).alias("middle"), F.max("landed_at").alias("latest")
    ).first()
    corpus = IncrementalCorpus(spark, work_folder(spark, "incremental"))
    corpus.refresh(lines, times["middle"])
    return corpus.refresh(lines, times["latest"])


# ---------------------------------------------------------------- estimates and learned views

# Score at or above which standard pairs count as highly similar or as linked terms.
HIGH_SIMILARITY = 0.8
COMPONENT_THRESHOLD = 0.5
SAMPLE_FRACTION = 0.2
CLUSTERS = 8


def approximate_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent marker terms of the distinct corpus lines."""
    bodies = P.distinct_bodies(_parsed(spark, tables_dir))
    return AP.approximate_top_terms(bodies, k=100)


def approximate_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard pairs scoring at least 0.8, found by pairing only the heavy postings of each term."""
    stages = _stages(spark, tables_dir)
    unit = S.normalised_term_postings(stages.corpus, W.STANDARD, stages.tf)
    return AP.similar_pairs(unit, HIGH_SIMILARITY)


def similarity_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of terms linked by standard scores of at least 0.5."""
    pairs = _stages(spark, tables_dir).pairs(W.STANDARD)
    edges = pairs.where((F.col("term_a") < F.col("term_b")) & (F.round("similarity", 12) >= COMPONENT_THRESHOLD))
    return G.connected_components(edges.select("term_a", "term_b"))


def sampled_term_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compat scores from a fifth of the documents, drawn by a hash of the id."""
    corpus = W.corpus_from_lines(_parsed(spark, tables_dir))
    return AP.sampled_term_similarity(corpus, SAMPLE_FRACTION)


def term_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 32-dimensional vector per term, projected from its standard TF-IDF vector."""
    stages = _stages(spark, tables_dir)
    return L.term_embeddings(S.normalised_term_postings(stages.corpus, W.STANDARD, stages.tf))


def term_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in eight clusters by k-means on their embeddings."""
    return L.term_clusters(term_embeddings(spark, tables_dir), k=CLUSTERS)


def relatedness_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each standard pair is related, learned from the curated judgements."""
    stages = _stages(spark, tables_dir)
    standard, compat = stages.pairs(W.STANDARD), stages.pairs(W.COMPAT)
    features = L.pair_features(standard, compat, S.term_cooccurrence_counts(stages.corpus))
    judgements = E.curated_judgements(read_table(spark, tables_dir, "curated_pairs"))
    scored, _ = L.relatedness_classifier(features, judgements, work_folder(spark, "relatedness-model"))
    return scored

"""Complete jobs composed from the operators.

Each job takes DataFrames (and output folders where it writes) and returns
DataFrames; no table is collected into the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsim.functions import text as T
from termsim.operators import abstracts as A
from termsim.operators import analysis as AN
from termsim.operators import neighbours as N
from termsim.operators import parsing as P
from termsim.operators import similarity as S
from termsim.operators import vectors as V
from termsim.operators import weighting as W
from termsim.operators.skew import materialize
from termsim.plans.incremental import IncrementalCorpus
from termsim.sinks import text as sinks

# Marker used on the general-prose `documents` table, where no 'gene_' term occurs.
DOCUMENTS_MARKER = "and"


def term_similarity(docs: DataFrame, marker: str, mode: str = W.COMPAT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The complete job on a table with one document per row: every term pair and its score.

    Line feeds in the text become spaces; tokens are split at single spaces and
    terms are tokens containing `marker`. Both orders of each pair are returned.
    """
    corpus = W.corpus_from_texts(docs, marker, id_col=id_col, text_col=text_col)
    return S.score_term_pairs(corpus, mode)


@dataclass(frozen=True)
class CorpusStages:
    """The shared stages of a corpus-lines job, computed once per job."""

    parsed: DataFrame
    corpus: W.Corpus
    tf: DataFrame

    def stats(self) -> DataFrame:
        return W.term_statistics(self.tf)

    def weights(self, mode: str = W.COMPAT) -> DataFrame:
        return W.tfidf_weights(self.tf, self.stats(), self.corpus.n_docs(), mode)

    def pruned_weights(self, mode: str = W.COMPAT) -> DataFrame:
        return W.prune_zero_weights(self.weights(mode))

    def pairs(self, mode: str = W.COMPAT) -> DataFrame:
        return S.score_term_pairs(self.corpus, mode, self.tf)

    def unit_postings(self, mode: str = W.COMPAT) -> DataFrame:
        return S.normalised_term_postings(self.corpus, mode, self.tf)


def corpus_stages(lines: DataFrame, marker: str = P.DEFAULT_MARKER) -> CorpusStages:
    """Parse corpus lines, merge repeated documents and compute term frequencies."""
    parsed = P.parse_documents(lines)
    corpus = W.corpus_from_lines(parsed, marker)
    return CorpusStages(parsed, corpus, W.term_frequency_table(corpus))


def term_similarity_by_source(lines: DataFrame, marker: str = P.DEFAULT_MARKER, mode: str = W.COMPAT) -> DataFrame:
    """Scores within every source file, each its own corpus, next to those of the whole corpus.

    ``source, term_a, term_b, similarity, corpus_similarity``; the last is null
    for pairs without a score in the whole corpus.
    """
    parsed = P.parse_documents(lines)
    terms = T.marker_terms_of_text(F.col("body"), marker)
    rows = parsed.select("source", "doc_id", T.body_digest(F.col("body")).alias("digest"), terms.alias("terms"))
    bodies = materialize(rows.dropDuplicates(["source", "doc_id", "digest"]))
    counts = W.count_terms(bodies.where(F.size("terms") > 0), by=["source"])
    own = W.Corpus(counts, bodies.select("source", "doc_id").distinct(), ("source",))
    # The whole corpus has the same lines, each once however many files repeat it.
    merged = materialize(bodies.drop("source").dropDuplicates(["doc_id", "digest"]))
    whole = W.Corpus(W.count_terms(merged.where(F.size("terms") > 0)), merged.select("doc_id").distinct())
    overall = S.score_pairs_once(whole, mode).withColumnRenamed("similarity", "corpus_similarity")
    pairs = S.score_pairs_once(own, mode).join(overall, ["term_a", "term_b"], "left")
    return S.mirror_pairs(pairs, ["similarity", "corpus_similarity"], ["source"])


def refresh_change_report(lines: DataFrame, folder: str, previous, latest) -> DataFrame:
    """Score changes between the results published at two landing times, `previous` and `latest`.

    Both results are versions of one incrementally refreshed table under `folder`.
    """
    corpus = IncrementalCorpus(lines.sparkSession, folder)
    before = corpus.refresh(lines, previous)
    return AN.score_changes(before, corpus.refresh(lines, latest))


def related_articles(feed: DataFrame, k: int = 10, marker: str = P.DEFAULT_MARKER) -> DataFrame:
    """For every current article, the k other articles most alike in their marker terms (textbook weights)."""
    corpus = abstracts_corpus(feed, marker)
    tf = W.term_frequency_table(corpus)
    weights = W.tfidf_weights(tf, W.term_statistics(tf), corpus.n_docs(), W.STANDARD)
    return N.related_documents(W.prune_zero_weights(weights), k)


def corpus_term_similarity(
    lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    marker: str = P.DEFAULT_MARKER,
) -> DataFrame:
    """The whole batch job on corpus lines (``value`` plus optional ``source, line_no``).

    Malformed lines go to a quarantine table at `quarantine_path`; the scored
    pairs are written as '(a, b,score)' lines in ascending score order to the
    new folder `output_path`. Returns the scored pairs (both orders).
    """
    P.quarantine_malformed_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    pairs = materialize(corpus_stages(lines, marker).pairs(W.COMPAT))
    sinks.write_pairs(pairs, output_path, style="tuple")
    return pairs


def cluster_term_similarity(
    lines: DataFrame,
    vectors_path: str,
    output_path: str,
    quarantine_path: str,
    marker: str = P.DEFAULT_MARKER,
) -> DataFrame:
    """The cluster variant: dump term vectors before scoring, then one ordered listing.

    The dump holds a '(term,List((doc,w), ...))' line per term with non-zero
    weights, each posting repeated once per occurrence.
    """
    P.quarantine_malformed_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    stages = corpus_stages(lines, marker)
    sinks.write_term_vectors(V.term_vectors(stages.pruned_weights(W.COMPAT)), vectors_path)
    pairs = materialize(stages.pairs(W.COMPAT))
    sinks.write_pairs(pairs, output_path, style="tuple")
    return pairs


def tokenized_term_similarity(tokenized: DataFrame, marker: str = P.DEFAULT_MARKER,
                              mode: str = W.COMPAT) -> DataFrame:
    """Scores for documents that arrive as token arrays (``doc_id, terms``)."""
    return S.score_term_pairs(W.corpus_from_token_arrays(tokenized, marker), mode)


def abstracts_corpus(feed: DataFrame, marker: str = P.DEFAULT_MARKER, by: Sequence[str] = ()) -> W.Corpus:
    """Corpus of the current abstracts with a body; ids keep their integer type."""
    current = A.current_abstracts(feed).where(F.col("body").isNotNull())
    for column in by:
        current = current.where(F.col(column).isNotNull())
    return W.corpus_from_texts(current, marker, text_col="body", breaks=A.BODY_BREAKS, by=by)


def abstracts_term_similarity(feed: DataFrame, marker: str = P.DEFAULT_MARKER,
                              mode: str = W.COMPAT) -> DataFrame:
    """Scores over the current version of every abstract."""
    return S.score_term_pairs(abstracts_corpus(feed, marker), mode)


def journal_term_similarity(feed: DataFrame, marker: str = P.DEFAULT_MARKER,
                            mode: str = W.COMPAT) -> DataFrame:
    """Scores within each journal's current abstracts, each journal its own corpus."""
    return S.score_term_pairs(abstracts_corpus(feed, marker, by=["journal"]), mode)


def multi_marker_similarity(lines: DataFrame, markers: Sequence[str], mode: str = W.COMPAT) -> DataFrame:
    """Scores for several markers from one scan; each marker is its own vocabulary.

    Every marker sees the same documents and the same N; a token containing two
    markers belongs to both results.
    """
    if not markers or any(not m for m in markers):
        raise ValueError("markers must be a non-empty list of non-empty strings")
    parsed = P.parse_documents(lines)
    tokens = F.split(F.col("body"), " ", -1)
    per_marker = F.array(
        *[F.struct(F.lit(m).alias("marker"), T.terms_with_marker(tokens, m).alias("terms")) for m in markers]
    )
    # One row per marker and distinct line, terms possibly empty: every marker
    # sees every document, and the text is parsed once.
    bodies = materialize(
        parsed.select("doc_id", T.body_digest(F.col("body")).alias("digest"), F.inline(per_marker)).dropDuplicates(
            ["marker", "doc_id", "digest"]
        )
    )
    documents = bodies.select("marker", "doc_id").distinct()
    counts = W.count_terms(bodies.where(F.size("terms") > 0).select("marker", "doc_id", "terms"), by=["marker"])
    corpus = W.Corpus(counts, documents, ("marker",))
    return S.score_term_pairs(corpus, mode)

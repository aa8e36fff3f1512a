"""Small hand-made corpora with exact expected scores."""

import math

import pytest
from pyspark.sql import functions as F

from termsim.operators import parsing as P
from termsim.operators import similarity as S
from termsim.operators import weighting as W

F1 = ["d1\tgene_a gene_b filler", "d2\tgene_a gene_c", "d3\tgene_b gene_c gene_d", "d4\tplain words only"]
F2 = [
    "d1\tgene_a gene_a gene_b gene_z",
    "d2\tgene_a gene_b gene_n gene_z",
    "d3\tgene_n gene_n gene_n gene_n gene_z gene_z",
    "d4\tplain words only",
]


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def pair_scores(spark, values, mode):
    corpus = W.corpus_from_lines(P.parse_documents(lines_df(spark, values)))
    return {(r.term_a, r.term_b): r.similarity for r in S.score_term_pairs(corpus, mode).collect()}


def unordered(scores):
    return {(a[len("gene_"):], b[len("gene_"):]): v for (a, b), v in scores.items() if a < b}


@pytest.mark.parametrize("mode", ["compat", "standard"])
def test_f1_modes_agree_without_repeats(spark, mode):
    got = pair_scores(spark, F1, mode)
    assert len(got) == 10
    expected = {
        ("a", "b"): 3 / math.sqrt(26),
        ("a", "c"): 3 / math.sqrt(26),
        ("b", "c"): 4 / 13,
        ("b", "d"): 2 / math.sqrt(13),
        ("c", "d"): 2 / math.sqrt(13),
    }
    assert unordered(got) == pytest.approx(expected, abs=1e-9)


def test_f2_compat_keeps_negative_and_prunes_zero_idf(spark):
    got = pair_scores(spark, F2, "compat")
    assert len(got) == 6
    expected = {("b", "n"): -3 / math.sqrt(530), ("a", "n"): -1 / math.sqrt(265), ("a", "b"): 1 / math.sqrt(2)}
    assert unordered(got) == pytest.approx(expected, abs=1e-9)
    for (a, b), v in got.items():
        assert got[(b, a)] == v


def test_f2_standard_is_true_cosine(spark):
    got = pair_scores(spark, F2, "standard")
    assert len(got) == 12
    expected = {
        ("a", "b"): 3 / math.sqrt(10),
        ("n", "z"): 41 / math.sqrt(2482),
        ("b", "z"): 3 / math.sqrt(17),
        ("a", "z"): 9 / math.sqrt(170),
        ("b", "n"): 3 / math.sqrt(146),
        ("a", "n"): 3 / math.sqrt(365),
    }
    assert unordered(got) == pytest.approx(expected, abs=1e-9)


def test_f2_stages(spark):
    corpus = W.corpus_from_lines(P.parse_documents(lines_df(spark, F2)))
    tf = W.term_frequency(corpus)
    assert tf.count() == 9
    assert W.term_frequency_per_occurrence(tf).count() == 14
    stats = W.term_statistics(tf)
    idf = {r.term: r.idf for r in W.inverse_document_frequency(stats, corpus.n_docs()).collect()}
    assert idf["gene_a"] == pytest.approx(math.log(4 / 3))
    assert idf["gene_n"] == pytest.approx(math.log(4 / 5))
    assert idf["gene_z"] == 0
    weights = W.prune_zero_weights(W.tfidf_weights(tf, stats, corpus.n_docs()))
    assert {r.term for r in weights.collect()} == {"gene_a", "gene_b", "gene_n"}
    norms = {r.term: r.norm for r in S.term_norms(weights).collect()}
    assert norms == pytest.approx({"gene_a": 0.215761554, "gene_b": 0.245064536, "gene_n": 0.302709487}, abs=1e-9)
    dots = S.term_dot_products(weights)
    sims = {(r.term_a, r.term_b): r.similarity for r in S.cosine_similarity(weights, S.term_norms(weights)).collect()}
    assert sims[("gene_b", "gene_n")] == pytest.approx(-3 / math.sqrt(530))
    assert dots.count() == 6


@pytest.mark.parametrize(
    "texts, compat, standard",
    [
        ([], {}, {}),
        (["gene_a gene_b"], {}, {}),
        (["gene_a gene_a gene_b gene_b"], {("a", "b"): 0.5}, {}),
        (["gene_a", "gene_b"], {}, {}),
        (["gene_a gene_b", "plain"], {("a", "b"): 1.0}, {("a", "b"): 1.0}),
    ],
)
def test_f5_degenerate_corpora(spark, texts, compat, standard):
    values = [f"d{i}\t{t}" for i, t in enumerate(texts)]
    assert unordered(pair_scores(spark, values, "compat")) == pytest.approx(compat)
    assert unordered(pair_scores(spark, values, "standard")) == pytest.approx(standard)


def test_f4_repeated_id_merges(spark):
    values = ["d1\tgene_a", "d1\tgene_b gene_a gene_c", "d2\tgene_b gene_c", "d3\tplain", "d3\tplain"]
    corpus = W.corpus_from_lines(P.parse_documents(lines_df(spark, values)))
    assert W.corpus_size(corpus).first().n_docs == 3
    got = unordered(pair_scores(spark, values, "compat"))
    assert got == pytest.approx({("a", "b"): 1 / math.sqrt(10), ("a", "c"): 1 / math.sqrt(10), ("b", "c"): 1.0})


def test_f3_parsing_and_quarantine(spark):
    values = [
        "p1\tgene_a  gene_b ",
        "p2\txgene_y GENE_A genes gene_a, gene_",
        "p3\tgene_a\tgene_b",
        "p4\t\tgene_a",
        "\tgene_a",
        "p6\t ",
        "p7 gene_a",
        "p8\t",
        "p9\t\t",
        "",
        "p10\tgene_a\r",
    ]
    lines = lines_df(spark, values)
    parsed = P.parse_documents(lines)
    terms = {r.doc_id: r.terms for r in P.filter_terms(P.tokenize_documents(parsed)).collect()}
    assert terms == {
        "p1": ["gene_a", "gene_b"],
        "p2": ["xgene_y", "gene_a,", "gene_"],
        "p3": ["gene_a"],
        "p4": [],
        "": ["gene_a"],
        "p6": [],
        "p10": ["gene_a"],
    }
    tokens = {r.doc_id: r.tokens for r in P.tokenize_documents(parsed).collect()}
    assert tokens["p1"] == ["gene_a", "", "gene_b"]
    assert tokens["p4"] == [""]
    assert tokens["p6"] == []
    reasons = sorted((r.value, r.reason) for r in P.quarantine_malformed_lines(lines).collect())
    assert reasons == sorted(
        [("p7 gene_a", "no_tab"), ("p8\t", "empty_fields"), ("p9\t\t", "empty_fields"), ("", "blank")]
    )


def test_tokenized_documents_with_nulls(spark):
    # Made-up token arrays: nulls, empty strings and a repeated id.
    rows = [("t1", ["gene_a", None, "gene_b"]), ("t1", ["gene_a", None, "gene_b"]), ("t2", None),
            ("t3", ["", "gene_a", "gene_c"]), ("t1", ["gene_c"])]
    df = spark.createDataFrame(rows, "doc_id string, terms array<string>")
    corpus = W.corpus_from_token_arrays(df)
    assert W.corpus_size(corpus).first().n_docs == 3
    counts = {(r.doc_id, r.term): r.term_count for r in corpus.counts.collect()}
    assert counts == {("t1", "gene_a"): 1, ("t1", "gene_b"): 1, ("t1", "gene_c"): 1, ("t3", "gene_a"): 1,
                      ("t3", "gene_c"): 1}
    assert S.score_term_pairs(corpus).where(F.col("term_a") == F.col("term_b")).count() == 0

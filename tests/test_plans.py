"""The physical plans avoid cross products and Python evaluation, and wide documents split."""

import os

from pyspark.sql import functions as F

from termsim.operators import parsing as P
from termsim.operators import similarity as S
from termsim.operators import weighting as W
from termsim.operators.skew import join_key_stats
from termsim.plans import table_queries as tq


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_cartesian_product_or_python(spark, data_dir):
    pairs = tq.term_similarity(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(pairs)
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text


def test_parquet_scan_reads_only_needed_columns(spark, data_dir):
    docs = tq.read_table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    corpus = W.corpus_from_texts(docs, "and")
    text = corpus.counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in text


def test_wide_document_grid_gives_same_scores(spark):
    # One document with many terms, scored with tiny grid cells so it splits into many cells.
    words = " ".join(f"gene_{i % 37}" for i in range(300))
    lines = spark.createDataFrame([(f"wide\t{words}",), ("d2\tgene_1 gene_2 gene_3",), ("d3\tplain",)], "value string")
    corpus = W.corpus_from_lines(P.parse_documents(lines))
    whole = {(r.term_a, r.term_b): r.similarity for r in S.score_term_pairs(corpus, "standard").collect()}
    split = {(r.term_a, r.term_b): r.similarity for r in S.score_term_pairs(corpus, "standard", cell_terms=4).collect()}
    assert whole.keys() == split.keys()
    assert all(abs(whole[k] - split[k]) < 1e-12 for k in whole)
    assert len(whole) == 37 * 36


def test_hot_keys_are_joined_by_broadcast(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(1000)] + [(f"k{i}", i) for i in range(50)], "key string, v int")
    stats = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    joined = join_key_stats(rows, stats, "key", "n", max_hot_keys=4)
    assert joined.count() == 1050
    assert joined.where(F.col("key") == "hot").select("top").distinct().first().top == 999


def test_hot_document_and_hot_term_scores(spark):
    import random

    from brute import scores as brute_scores

    rng = random.Random(3)
    vocab = [f"gene_{i}" for i in range(40)]
    lines = []
    for i in range(60):
        # One id carries a third of all lines, each with a different body.
        doc = "hot" if i % 3 == 0 else f"d{i}"
        words = ["gene_common"] * rng.randint(0, 2) + rng.sample(vocab, rng.randint(1, 6)) + ["word"]
        lines.append((doc, " ".join(words)))
    df = spark.createDataFrame([(f"{d}\t{b}",) for d, b in lines], "value string")
    corpus = W.corpus_from_lines(P.parse_documents(df))
    merged = {}
    for doc, body in set(lines):
        merged.setdefault(doc, []).extend(body.split(" "))
    for mode in ("compat", "standard"):
        got = {(r.term_a, r.term_b): r.similarity for r in S.score_term_pairs(corpus, mode, cell_terms=8).collect()}
        expected = brute_scores(merged, "gene_", mode)
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)

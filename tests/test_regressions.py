"""Cases that once lost, misordered or blocked rows."""

import random

from pyspark.sql import functions as F

from termsim.operators import graph, ranking
from termsim.sinks.versioned import VersionedTable
from termsim.streaming import jobs


def test_small_scores_keep_their_order(spark):
    rows = [("a", "b", 2.0e-7), ("a", "c", 2.0e-7 * (1 - 1e-9)), ("a", "d", 0.5), ("b", "a", 2.0e-7 * (1 + 1e-16))]
    ranked = ranking.sort_pairs(spark.createDataFrame(rows, "term_a string, term_b string, similarity double"))
    assert [(r.term_a, r.term_b) for r in ranked.orderBy("position").collect()] == [
        ("a", "c"), ("a", "b"), ("b", "a"), ("a", "d")
    ]


def test_a_long_path_is_one_component(spark):
    nodes = [f"t{i:03}" for i in range(300)]
    random.Random(7).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:], strict=False)), "term_a string, term_b string")
    rows = graph.connected_components(edges).select("component", "size").distinct().collect()
    assert [tuple(r) for r in rows] == [("t000", 300)]


def test_a_half_written_commit_blocks_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    assert table.commit(spark.range(3)) == 1
    # What a stop during the write of a record leaves behind.
    spark._jvm.java.io.File(f"{scratch}/table/_commits/{2:012d}-stopped/_temporary/0").mkdirs()
    assert not table.has_version(2)
    assert table.commit(spark.range(5)) == 2
    assert table.read().count() == 5 and len(table.commits()) == 2


def test_mentions_in_a_late_file_count(spark):
    feed = spark.createDataFrame(
        [(1, "2026-01-01", "2026-01-02", "gene_a"), (2, "2026-03-01", "2026-03-01", "gene_a")],
        "doc_id bigint, updated string, ingested string, body string",
    ).select("doc_id", F.col("updated").cast("timestamp_ntz").alias("updated_at"),
             F.col("ingested").cast("timestamp_ntz").alias("ingested_at"), "body")
    mentions, too_late = jobs.counted_mentions(feed)
    assert mentions.count() == 2 and too_late.count() == 0
    assert "Watermark" not in mentions._jdf.queryExecution().logical().toString()

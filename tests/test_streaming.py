"""Streaming jobs over several landing files, stopped and resumed."""

import datetime as dt
import os

import pytest

from termsim.plans import jobs
from termsim.streaming import jobs as J
from termsim.streaming import pipelines as SP
from termsim.streaming.jobs import CORPUS_LINES_SCHEMA, StreamFolders, finish


def land(spark, folder, name, rows, landed):
    """Write one landing file of corpus lines; its modification time is its landing time."""
    path = os.path.join(folder, name)
    spark.createDataFrame([(name, i + 1, landed, v) for i, v in enumerate(rows)], CORPUS_LINES_SCHEMA) \
        .coalesce(1).write.parquet(path)
    for part in os.listdir(path):
        ts = landed.timestamp()
        os.utime(os.path.join(path, part), (ts, ts))


FILES = [
    ("a", ["d1\tgene_a gene_b", "d2\tgene_b gene_c gene_c", "bad line", "d3\tplain"]),
    ("b", ["d1\tgene_a gene_b", "d4\tgene_a gene_c", "d2\tgene_b gene_d", ""]),
    ("c", ["d2\tgene_b gene_c gene_c", "d5\tgene_c gene_d\r", "d1\tgene_a gene_b"]),
]


def test_stream_resumes_without_counting_twice(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out"))
    start = dt.datetime(2026, 3, 1)
    for i, (name, rows) in enumerate(FILES[:2]):
        land(spark, landing, name, rows, start + dt.timedelta(days=i))
    first = {r.term: r.freq for r in SP.streaming_collection_frequency(spark, landing + "/*", folders).collect()}
    assert first == {"gene_a": 2, "gene_b": 3, "gene_c": 3, "gene_d": 1}
    name, rows = FILES[2]
    land(spark, landing, name, rows, start + dt.timedelta(days=2))
    again = {r.term: r.freq for r in SP.streaming_collection_frequency(spark, landing + "/*", folders).collect()}
    assert again == {"gene_a": 2, "gene_b": 3, "gene_c": 4, "gene_d": 2}
    rerun = {r.term: r.freq for r in SP.streaming_collection_frequency(spark, landing + "/*", folders).collect()}
    assert rerun == again


def test_streaming_scores_equal_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out"))
    start = dt.datetime(2026, 3, 1)
    all_rows = []
    for i, (name, rows) in enumerate(FILES):
        land(spark, landing, name, rows, start + dt.timedelta(days=i))
        all_rows.extend(rows)
    streamed = SP.streaming_term_similarity(spark, landing + "/*", folders)
    lines = spark.createDataFrame([(v,) for v in all_rows], "value string")
    batch = jobs.corpus_stages(lines).pairs("compat")
    got = {(r.term_a, r.term_b): r.similarity for r in streamed.collect()}
    expected = {(r.term_a, r.term_b): r.similarity for r in batch.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
    quality_folders = StreamFolders(os.path.join(scratch, "cp2"), os.path.join(scratch, "out2"))
    quality = {
        r.day: (r.n_files, r.n_lines, r.n_malformed, r.n_repeats)
        for r in SP.streaming_line_quality(spark, landing + "/*", quality_folders).collect()
    }
    assert quality == {
        start: (1, 4, 1, 0),
        start + dt.timedelta(days=1): (1, 4, 1, 1),
        start + dt.timedelta(days=2): (1, 3, 0, 2),
    }


def test_incremental_refresh_resumes_without_double_counting(spark, scratch):
    from termsim.plans.incremental import IncrementalCorpus

    start = dt.datetime(2026, 3, 1)
    rows = [
        (name, i + 1, start + dt.timedelta(days=k), v)
        for k, (name, values) in enumerate(FILES)
        for i, v in enumerate(values)
    ]
    lines = spark.createDataFrame(rows, CORPUS_LINES_SCHEMA)
    corpus = IncrementalCorpus(spark, os.path.join(scratch, "incremental"))
    corpus.refresh(lines, start)
    corpus.ingest(lines, start + dt.timedelta(days=2))  # stopped after recording, before publishing
    corpus.refresh(lines, start + dt.timedelta(days=2))  # rerun with the same cutoff
    got = {(r.term_a, r.term_b): r.similarity for r in corpus.current().collect()}
    expected = {(r.term_a, r.term_b): r.similarity for r in jobs.corpus_stages(lines).pairs("compat").collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
    assert corpus.processed_files().count() == 3


def test_current_table_merge_is_idempotent_and_order_free(spark, scratch):
    from termsim.operators import abstracts as A
    from termsim.sinks.versioned import VersionedTable

    schema = ("doc_id bigint, revision int, updated_at timestamp_ntz, ingested_at timestamp_ntz, status string, "
              "journal string, title string, body string")
    t = dt.datetime(2026, 2, 1)
    # Made-up revisions: article 2 is retracted at its latest revision, article 1's old revision arrives late.
    early = [(1, 2, t, t, "Corrected ", "J", "x", "gene_a b"), (2, 1, t, t, "published", "J", "y", "gene_b")]
    late = [(1, 1, t, t + dt.timedelta(days=20), "published", "J", "x", "old"),
            (2, 2, t, t + dt.timedelta(days=1), " RETRACTED", "J", "y", None)]
    table = VersionedTable(spark, os.path.join(scratch, "current"))
    table.commit(A.merge_into_current(table.read(), spark.createDataFrame(early, schema)))
    table.commit(A.merge_into_current(table.read(), spark.createDataFrame(late, schema)))
    once = sorted(tuple(r) for r in A.visible_rows(table.read()).collect())
    table.commit(A.merge_into_current(table.read(), spark.createDataFrame(early + late, schema)))
    twice = sorted(tuple(r) for r in A.visible_rows(table.read()).collect())
    assert once == twice == [(1, 2, t, "corrected", "J", "x", "gene_a b")]


def test_state_is_dealt_over_few_partitions_and_the_session_keeps_its_own_number(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out"))
    name, rows = FILES[0]
    land(spark, landing, name, rows, dt.datetime(2026, 3, 1))
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = {r.term: r.freq for r in SP.streaming_collection_frequency(spark, landing + "/*", folders).collect()}
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    assert got == {"gene_a": 1, "gene_b": 2, "gene_c": 2}
    state = os.path.join(folders.checkpoint_of(), "state", "0")
    assert len([part for part in os.listdir(state) if part.isdigit()]) == 24


def test_a_failed_stream_stops_the_others_and_is_reported():
    class Stream:
        def __init__(self, fails):
            self.fails, self.stopped = fails, False

        def awaitTermination(self):
            if self.fails:
                raise RuntimeError("failed")

        def stop(self):
            self.stopped = True

    streams = [Stream(True), Stream(False)]
    with pytest.raises(RuntimeError):
        finish(*streams)
    assert all(stream.stopped for stream in streams)


def test_large_streams_deal_their_state_over_more_partitions(spark, tmp_path):
    folder = str(tmp_path / "landing" / "one")
    spark.range(1000).repartition(3).write.parquet(folder)
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")]
    assert J.landed_bytes(spark, str(tmp_path / "landing" / "*")) == sum(sizes)
    assert J.landed_bytes(spark, str(tmp_path / "nothing" / "*")) == 0
    configured = spark.conf.get(J.SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(J.SHUFFLE_PARTITIONS_CONF, 200)
    try:
        found = [J.state_partitions(spark, landed) for landed in (0, 100 * J.STATE_PARTITION_BYTES, 1 << 40)]
    finally:
        spark.conf.set(J.SHUFFLE_PARTITIONS_CONF, configured)
    assert found == [24, 100, 200]

"""Removing passages that repeat across documents, by runs of consecutive sentences.

Every sentence starts a run and ends one: the shortest with at least two
sentences and `min_words` words. Together they cover what all longer runs would,
up to a passage's last sentence. They are matched over the collection by their words;
the first occurrence (smallest document id, then position) stays, and sentences
covered by any other occurrence are removed. In a sentence over
`LONGEST_SENTENCE` words every word counts as a sentence, so a passage without
full stops is found wherever it stands.

As that makes about one run a word, most runs are ruled out before they are
hashed. Every window of `min_words` words is marked by the smallest hash of the
shorter word sequences in it. Equal windows have equal marks, and neighbouring
windows mostly share theirs, so a document has few marks. Only runs that begin
with a window whose mark occurs twice in the collection can repeat.

Rows with equal ids count as one document, whose repeated runs at the same
position are one occurrence. Documents without an id are left as they are and
never count as first occurrences. Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.llm.tables import broadcast_if_small, stored
from termsim.operators.skew import join_key_stats, materialize

MIN_WORDS = 25
LONGEST_SENTENCE = 25
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n][.!?\s]*|[^.!?\n]+")
_WORD = re.compile(r"\S+\s*")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ROWS = 50_000  # runs in one batch of output


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each sentence, or of each word of a long one; together they are the whole text."""
    for found in _SENTENCE.finditer(text):
        start, end = found.span()
        words = found[0].lower().split()
        if len(words) <= LONGEST_SENTENCE:
            yield start, end, words
            continue
        for word, place in zip(words, _WORD.finditer(text, start, end), strict=True):
            yield start, place.end(), [word]
            start = place.end()


def _marks(words: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short word sequences, and the smallest of them in each window of `min_words` words."""
    if len(words) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    length = (min_words + 1) // 2
    count = len(words) - length + 1
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(count, np.uint64)
    for i in range(length):
        mixed *= _FACTOR
        mixed += hashes[i : i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTOR
    mixed = mixed.view(np.int64)
    windows = len(words) - min_words + 1
    smallest = mixed[:windows].copy()
    for i in range(1, min_words - length + 1):
        np.minimum(smallest, mixed[i : i + windows], out=smallest)
    return mixed, smallest


def text_marks(text: str, min_words: int = MIN_WORDS) -> np.ndarray:
    """The marks of a text's windows, once for each place."""
    words = [word for sentence in _SENTENCE.findall(text) for word in sentence.lower().split()]
    hashes, smallest = _marks(words, min_words)
    return hashes[np.isin(hashes, smallest)]


def runs(text: str, min_words: int = MIN_WORDS, marks: np.ndarray | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and hash of the runs that each sentence starts and ends; with `marks`, only if they begin with one of them."""
    parts = [part for part in sentences(text) if part[2]]
    words = [word for part in parts for word in part[2]]
    places = np.cumsum([0, *(len(part[2]) for part in parts)])
    order = np.arange(len(parts) + 1)
    ends = np.maximum(np.searchsorted(places, places + min_words), order + 2)
    starts = np.minimum(np.searchsorted(places, places - min_words, side="right") - 1, order - 2)
    started = np.stack([order, ends], axis=1)[ends <= len(parts)]
    ended = np.stack([starts, order], axis=1)[starts >= 0]
    ended = ended[ends[ended[:, 0]] != ended[:, 1]]  # the others are there already
    pairs = np.concatenate([started, ended])
    if marks is not None and len(pairs):
        pairs = pairs[np.isin(_marks(words, min_words)[1][places[pairs[:, 0]]], marks)]
    for (first, last), (start, end) in zip(pairs.tolist(), places[pairs].tolist(), strict=True):
        yield parts[first][0], parts[last - 1][1], xxhash.xxh3_128_digest(" ".join(words[start:end]))


def _marked(min_words: int):
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [text_marks(text.as_py() or "", min_words) for text in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "marks": pa.array(marks, pa.list_(pa.int64()))})

    return marked


def _hashed_runs(min_words: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.schema.field(0).type
            rows: list[tuple] = []

            def table() -> pa.RecordBatch:
                ids, starts, ends, digests = zip(*rows, strict=True) if rows else ((), (), (), ())
                return pa.record_batch({
                    "doc_id": pa.array(ids, id_type),
                    "start": pa.array(starts, pa.int32()),
                    "end": pa.array(ends, pa.int32()),
                    "digest": pa.array(digests, pa.binary()),
                })

            for doc_id, text, marks in zip(*batch.columns, strict=True):
                known = marks.values.to_numpy()
                rows += [(doc_id.as_py(), *run) for run in runs(text.as_py() or "", min_words, known)]
                if len(rows) >= _ROWS:
                    yield table()
                    rows = []
            yield table()

    return hashed


def _marks_of_repeats(docs: DataFrame, id_type: str, min_words: int) -> DataFrame:
    """``_id, marks`` of documents with marks that occur more than once in the collection."""
    marked = stored(docs.mapInArrow(_marked(min_words), f"doc_id {id_type}, marks array<bigint>"), "passage-marks")
    marks = marked.select(F.col("doc_id").alias("_id"), F.explode("marks").alias("mark"))
    repeated = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("places"))
    repeated = materialize(repeated.where(F.col("places") > 1))
    return join_key_stats(marks, repeated, "mark", "places").groupBy("_id").agg(F.collect_set("mark").alias("marks"))


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, end, first_id`` of every run that occurred before, in characters of the text, end exclusive.

    Where a run overlaps its own first occurrence, only the part after that is given.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    with_id = docs.where(F.col(doc_id).isNotNull()).select(doc_id, text)
    marks = broadcast_if_small(materialize(_marks_of_repeats(with_id, id_type, min_words)), 20_000)
    candidates = with_id.join(marks, F.col(doc_id) == F.col("_id")).select(doc_id, text, "marks")
    found = candidates.mapInArrow(_hashed_runs(min_words), f"doc_id {id_type}, start int, `end` int, digest binary")
    found = stored(found, "passage-runs")
    first = found.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count(F.lit(1)).alias("occurrences")
    )
    first = materialize(first.where(F.col("occurrences") > 1))
    same = F.col("doc_id") == F.col("first.doc_id")
    return (
        join_key_stats(found, first, "digest", "occurrences")
        .where(~same | (F.col("start") != F.col("first.start")))
        .select(
            "doc_id",
            F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("start"),
            "end",
            F.col("first.doc_id").alias("first_id"),
        )
    )


def merged_spans(spans: Column) -> Column:
    """Sorted, non-overlapping spans that cover the same characters as an array of (start, end)."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            last["end"] >= span["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def without_spans(text: Column, spans: Column) -> Column:
    """`text` without the characters of merged spans."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda k: F.substring(text, k["a"] + 1, k["b"] - k["a"]))
    return F.array_join(kept, "")


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``doc_id, text, removed`` for every row: the text without repeated sentences, and the removed spans."""
    spans = repeated_runs(docs, doc_id, text, min_words)
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    removed = by_doc.select("doc_id", merged_spans(F.col("spans")).alias("removed"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    joined = rows.join(removed, "doc_id", "left").withColumn("removed", F.coalesce("removed", none))
    cleaned = F.when(F.size("removed") == 0, F.col("text")).otherwise(without_spans(F.col("text"), F.col("removed")))
    return joined.select("doc_id", cleaned.alias("text"), "removed")

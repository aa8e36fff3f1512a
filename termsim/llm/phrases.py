"""Phrases whose words occur together more often than apart, for every language.

A phrase can be frequent only if its parts are (the Apriori rule), and only if
the bucket that its hash falls into is. So candidates are found level by level:
for each length, the places whose shorter parts are in frequent buckets are
counted by bucket, and a bitmap keeps the buckets that reach the limit. Phrases
that pass all bitmaps are the candidates; no frequent phrase is lost.

The candidates of a block of texts are dealt into double-array tries of bounded
size. The states of all places of the block move along a trie together, one
symbol at a time; the accepting states that they reach are counted, and the
counts of all blocks added up. No block meets the candidates of another, so the
work grows with the texts alone.

Texts are read once. Each is stored as numbers of words, next to the 63-bit hash
of every word with its language; hashes are checked to differ, or chosen anew.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsim.operators.skew import materialize
from termsim.session import work_folder

LONGEST = 3
LEAST = 10  # occurrences of a phrase
COVERED_PERCENT = 50  # a phrase is dropped if a longer one holds this share of its occurrences
BEST = 2_000  # phrases of each language
PHRASES_PER_TRIE = 250_000
BUCKET_BITS = 27  # a bitmap of buckets has 16 MB
NO_LANGUAGE = "und"

_TOKENS = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BLOCK_TOKENS = 1_000_000
_DIGIT_BITS = 8


class _Numbers(dict):
    """Words of one language to numbers, given out as words first occur; 0 stands for the end of a piece."""

    def __init__(self, language: str, words: list[tuple[str, bytes]]):
        super().__init__({bytes([b]): 0 for b in _BREAKS})
        self.language, self.words = language, words

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append((self.language, word))
        return number


def _number_words(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of texts as word numbers, and a row for each of their words."""
    schema = pa.schema(
        {"places": pa.binary(), "hashes": pa.binary(), "lang": pa.string(), "word": pa.string(), "hash": pa.int64(), "n": pa.int64()}
    )

    def block(words: list[tuple[str, bytes]], texts: list[np.ndarray]) -> pa.RecordBatch:
        places = np.concatenate(texts)
        hashes = [0] + [(xxhash.xxh3_64_intdigest(w, xxhash.xxh3_64_intdigest(l, seed)) >> 1) or 1 for l, w in words[1:]]
        counts = np.bincount(places, minlength=len(words))
        empty = [None] * (len(words) - 1)
        return pa.RecordBatch.from_pydict(
            {
                "places": [zstandard.compress(places, 1), *empty],
                "hashes": [zstandard.compress(np.array(hashes, np.int64), 1), *empty],
                "lang": [None, *(l for l, _ in words[1:])],
                "word": [None, *(w.decode() for _, w in words[1:])],
                "hash": [None, *hashes[1:]],
                "n": [None, *counts[1:].tolist()],
            },
            schema,
        )

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers, texts, size = [("", b"")], {}, [np.zeros(1, np.int32)], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                if lang not in numbers:
                    numbers[lang] = _Numbers(lang, words)
                tokens = _TOKENS.findall(text.lower())  # of bytes, lower() changes A-Z only
                texts += [np.fromiter(map(numbers[lang].__getitem__, tokens), np.int32, len(tokens)), np.zeros(1, np.int32)]
                size += len(tokens)
                if size >= _BLOCK_TOKENS:
                    yield block(words, texts)
                    words, numbers, texts, size = [("", b"")], {}, [np.zeros(1, np.int32)], 0
        if size:
            yield block(words, texts)

    return numbered


def _read_texts(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks ``places, hashes`` of all texts, and ``lang, word, hash, n`` of all words."""
    for seed in count():
        folder = work_folder(spark, "phrase-blocks")
        schema = "places binary, hashes binary, lang string, word string, hash long, n long"
        docs.mapInArrow(_number_words(seed), schema).write.parquet(folder)
        stored = spark.read.parquet(folder)
        words = stored.where("hash is not null").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
        words = materialize(words)
        if words.groupBy("hash").count().where("count > 1").isEmpty():
            return stored.where("places is not null").select("places", "hashes"), words


def _buckets(hashes: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the phrase of `length` words that starts at each place; the hashes of words stand at their places."""
    size = max(0, len(hashes) - length + 1)
    mixed = np.full(size, length, np.uint64)
    for step in range(length):
        mixed = (mixed ^ hashes[step : step + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _passing(places: np.ndarray, hashes: np.ndarray, bitmaps: list[np.ndarray]) -> list[np.ndarray]:
    """For lengths from 1: at which places a phrase starts whose parts and itself are in frequent buckets."""
    passing = [places != 0]
    for length, bitmap in enumerate(bitmaps, 2):
        both = passing[-1][:-1] & passing[-1][1:]
        starts = np.flatnonzero(both)
        buckets = _buckets(hashes, length)[starts]
        both[starts] = (bitmap[buckets >> 3] >> (buckets & 7).astype(np.uint8)) & 1
        passing.append(both)
    return passing


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for places, hashes in zip(batch["places"], batch["hashes"], strict=True):
            unpacked = (zstandard.decompress(packed.as_buffer()) for packed in (places, hashes))
            yield np.frombuffer(next(unpacked), np.int32), np.frombuffer(next(unpacked), np.int64)


def _frequent_buckets(spark: SparkSession, blocks: DataFrame, bitmaps: list, least: int) -> np.ndarray:
    """Bitmap of the buckets that phrases one word longer than those of the last bitmap reach `least` times.

    The buckets are dealt into parts of 2^16. A block sends each part the low
    halves of its buckets, none more than `least` times.
    """
    parts = 1 << (BUCKET_BITS - 16)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [b.value for b in bitmaps]
        for places, hashes in _opened(batches):
            hashes = hashes.astype(np.uint64)[places]
            last = _passing(places, hashes, known)[-1]
            buckets = np.sort(_buckets(hashes, len(known) + 2)[last[:-1] & last[1:]])
            buckets = np.concatenate([buckets[:least], buckets[least:][buckets[least:] != buckets[:-least]]])
            ends = 2 * np.searchsorted(buckets >> 16, np.arange(parts + 1)).astype(np.int32)
            halves = pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer(ends), pa.py_buffer(buckets.astype(np.uint16))])
            rows = pa.RecordBatch.from_pydict({"part": np.arange(parts, dtype=np.int32), "buckets": halves})
            yield rows.filter(pa.array(np.diff(ends) > 0))

    def frequent(part: pa.Table) -> pa.Table:
        n = np.bincount(np.frombuffer(b"".join(part["buckets"].to_pylist()), np.uint16), minlength=1 << 16)
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(n >= least, bitorder="little").tobytes()]})

    bits = blocks.mapInArrow(dealt, "part int, buckets binary").groupBy("part").applyInArrow(frequent, "part int, bits binary")
    bitmap = np.zeros((1 << BUCKET_BITS) // 8, np.uint8)
    for row in bits.collect():  # as long as the bitmap, whatever the input
        own = np.frombuffer(row["bits"], np.uint8)
        bitmap[row["part"] * len(own) : (row["part"] + 1) * len(own)] = own
    return bitmap


@dataclass(frozen=True)
class PhraseTrie:
    """A double-array trie of phrases. Words are spelled in symbols of eight bits, the same number for each word.

    The state after symbol c of state s is base[s] + c, if check there is s.
    """

    words: np.ndarray  # sorted hashes
    symbols: int
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray  # number of the phrase that ends in a state, or -1

    @classmethod
    def of(cls, phrases: list[np.ndarray]) -> PhraseTrie:
        lengths = np.array([len(p) for p in phrases])
        rows = np.zeros((len(phrases), lengths.max()), np.int64)
        rows[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(phrases)
        return cls.of_rows(rows)

    @classmethod
    def of_rows(cls, phrases: np.ndarray) -> PhraseTrie:
        """The trie of phrases given as rows of words, which zeros fill up."""
        lengths = (phrases != 0).sum(axis=1)
        words, flat = np.unique(phrases[phrases != 0], return_inverse=True)
        spelled = np.full(phrases.shape, -1, np.int64)
        spelled[phrases != 0] = flat
        order = np.lexsort(spelled.T[::-1])
        lengths, spelled = lengths[order], spelled[order]
        symbols = max(1, -(-int(len(words)).bit_length() // _DIGIT_BITS))
        # Number the nodes level by level, and list the edges between them. In order, equal edges are neighbours.
        node, nodes, parents, labels = np.zeros(len(phrases), np.int64), 1, [], []
        for level in range(phrases.shape[1] * symbols):
            word, symbol = divmod(level, symbols)
            longer = np.flatnonzero(lengths > word)
            edges = node[longer] << _DIGIT_BITS | (spelled[longer, word] >> (_DIGIT_BITS * (symbols - 1 - symbol))) & 255
            new = np.diff(edges, prepend=-1) != 0
            node[longer] = nodes - 1 + np.cumsum(new)
            edges = edges[new]
            nodes += len(edges)
            parents.append(edges >> _DIGIT_BITS)
            labels.append(edges & 255)
        parents, labels = np.concatenate(parents), np.concatenate(labels)
        bases, size = _placed(parents, labels, nodes)
        states = np.concatenate([[0], bases[parents] + labels])
        base, check, accepts = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        base[states] = bases
        check[states[1:]] = states[parents]
        accepts[states[node]] = order
        return cls(words, symbols, base, check, accepts)

    def found(self, places: np.ndarray, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Numbers of the phrases at all places of a block, for one length after the other."""
        number = np.searchsorted(self.words, hashes)
        known = (number < len(self.words)) & (self.words[np.minimum(number, len(self.words) - 1)] == hashes)
        # After one word, the state depends on the word alone.
        one, after = self._moved(np.flatnonzero(known), np.zeros(known.sum(), np.int32), number[known])
        first = np.full(len(hashes), -1, np.int32)
        first[one] = after
        states = first[places]
        at = np.flatnonzero(states >= 0)
        states = states[at]
        while len(at):
            at = at + 1
            inside = at < len(places)
            inside[inside] = known[places[at[inside]]]
            at, states = at[inside], states[inside]
            at, states = self._moved(at, states, number[places[at]])
            accepted = self.accepts[states]
            yield accepted[accepted >= 0]

    def _moved(self, at: np.ndarray, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places whose states go on with the given words, and the new states."""
        for symbol in range(self.symbols - 1, -1, -1):
            moved = self.base[states] + ((words >> (_DIGIT_BITS * symbol)) & 255)
            fits = self.check[moved] == states
            at, states, words = at[fits], moved[fits], words[fits]
        return at, states


def _placed(parents: np.ndarray, labels: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node so that no two edges share a place, and the number of places.

    All open nodes draw a base at once; where two meet, the node with more
    edges stays. The array grows when hardly any node finds room.
    """
    draw = np.random.default_rng(0)
    degree = np.bincount(parents, minlength=nodes)
    order = np.lexsort((parents, -degree[parents]))  # nodes with many edges first
    parents, labels = parents[order], labels[order]
    bases, size = np.zeros(nodes, np.int64), 2 * len(parents) + 512
    used = np.zeros(size, bool)
    used[0] = True  # the root's state
    owner = np.zeros(size, np.int64)
    while len(parents):
        open_nodes = np.flatnonzero(np.bincount(parents))
        bases[open_nodes] = draw.integers(1, size - 256, len(open_nodes))
        places = bases[parents] + labels
        owner[places[::-1]] = parents[::-1]
        clash = used[places] | (owner[places] != parents)
        failed = np.bincount(parents, clash, minlength=nodes)[parents] > 0
        used[places[~failed]] = True
        if (~failed).sum() * 32 < len(parents):
            used, owner = (np.concatenate([a, np.zeros(size // 2, a.dtype)]) for a in (used, owner))
            size = len(used)
        parents, labels = parents[failed], labels[failed]
    return bases, size


def _candidates(places: np.ndarray, hashes: np.ndarray, bitmaps: list[np.ndarray]) -> np.ndarray:
    """Distinct phrases of a block that pass the bitmaps: rows of word numbers, which zeros fill up."""
    phrases = [np.zeros((0, len(bitmaps) + 1), np.int32)]
    for length, passing in enumerate(_passing(places, hashes.astype(np.uint64)[places], bitmaps)[1:], 2):
        starts = np.flatnonzero(passing)
        keys = places[starts].astype(np.int64)
        for step in range(1, length):
            keys = np.unique(keys, return_inverse=True)[1] * len(hashes) + places[starts + step]
        firsts = starts[np.unique(keys, return_index=True)[1]]
        phrases.append(np.zeros((len(firsts), len(bitmaps) + 1), np.int32))
        phrases[-1][:, :length] = places[firsts[:, None] + np.arange(length)]
    return np.concatenate(phrases)


def _counted(blocks: DataFrame, bitmaps: list) -> DataFrame:
    """``words, a``: how often each phrase that passes the bitmaps occurs."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [b.value for b in bitmaps]
        for places, hashes in _opened(batches):
            candidates = _candidates(places, hashes, known)
            for first in range(0, len(candidates), PHRASES_PER_TRIE):
                own = candidates[first : first + PHRASES_PER_TRIE]
                sums = np.zeros(len(own), np.int64)
                for found in PhraseTrie.of_rows(own).found(places, np.arange(len(hashes))):
                    sums += np.bincount(found, minlength=len(sums))
                ends = np.concatenate([[0], np.cumsum((own != 0).sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"words": pa.ListArray.from_arrays(ends, hashes[own[own != 0]]), "n": sums})

    return blocks.mapInArrow(counts, "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("a"))


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST,
    best: int = BEST,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the `best` phrases of each language.

    A is lower-cased to a, and so on to Z. Texts end pieces at ``. , ; : ! ?`` and line breaks, words
    at spaces and tabs. Phrases have 2 to `longest` words of one piece and occur
    at least `least` times. The score is floor(1,000,000 · a² / (l · r)), where a,
    l and r are the occurrences of the phrase, of its first words and of the rest,
    cut where that is lowest (or first, if equal). n counts all words of the language.
    Phrases are left out if half their occurrences lie within one longer phrase.

    Null texts count as empty, null languages as ``und``; repeated rows count
    each time, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    blocks, words = _read_texts(spark, texts)
    bitmaps: list = []
    for _ in range(2, longest + 1):
        bitmaps.append(spark.sparkContext.broadcast(_frequent_buckets(spark, blocks, bitmaps, least)))
    counted = materialize(_counted(blocks, bitmaps).where(F.col("a") >= least))
    for bitmap in bitmaps:
        bitmap.destroy()
    return _ranked(_scored(counted, words), words, best)


def _scored(counted: DataFrame, words: DataFrame) -> DataFrame:
    """``words, a, l, r, score`` of the phrases that no longer phrase covers."""
    known = counted.unionByName(words.select(F.array("hash").alias("words"), F.col("n").alias("a")))
    size = F.size("words")
    cuts = counted.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.expr("slice(words, k + 1, size(words))").alias("rest"))
    cuts = cuts.join(known.select(F.col("words").alias("first"), F.col("a").alias("l")), "first")
    cuts = cuts.join(known.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest")
    # Decimals of 38 digits keep the products exact.
    score = F.expr("cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(19,0)) * r)")
    lowest = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), at -> slice(words, at, n))))"
    )
    longer = counted.where(size > 2).select(F.explode(inner).alias("words"), F.col("a").alias("longer"))
    covered = longer.groupBy("words").agg(F.max("longer").alias("longer"))
    free = lowest.join(covered, "words", "left").where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))
    return free.select("words", "a", "cut.l", "cut.r", "cut.score")


def _ranked(scored: DataFrame, words: DataFrame, best: int) -> DataFrame:
    """The best phrases of each language, spelled out."""
    spelled = scored.select("*", F.posexplode("words").alias("pos", "hash")).join(words.select("hash", "lang", "word"), "hash")
    spelled = spelled.groupBy("words", "a", "l", "r", "score").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("parts")
    )
    phrases = spelled.select("lang", F.array_join("parts.word", " ").alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )

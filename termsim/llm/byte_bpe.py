"""Byte-level BPE encoding and decoding inside Spark.

Encoding needs no shuffle. Each task cuts its documents into words by the
vocabulary's split pattern, about 32 MB of text at a time, and merges every
distinct word of such a block once. The words of a block are merged side by
side: each step joins one pair in every word that still has one.

The merge ranks are kept as a row-displaced table: the pair (a, b) can only
stand at slot ``offsets[a] + b``, so a look-up is two array reads.

A word takes time quadratic in its length, so words over `MAX_MERGED_BYTES`
are encoded by tiktoken, by the same ranks.

Null texts count as empty; an empty text has no ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern published with the rank files; white space is Unicode's.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 32 << 20
MAX_MERGED_BYTES = 64
_PLACE_BITS = 7  # room for a place in a word of MAX_MERGED_BYTES
_WORDS_AT_ONCE = 4096
_NO_PAIR = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a byte-level vocabulary; a piece's position is its id and its merge rank."""

    pieces: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one ``base64 rank`` line per piece, ranks 0, 1, 2, ..."""
        with open(path, "rb") as lines:
            ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
        return cls(tuple(ranked[i] for i in range(len(ranked))))

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {piece: i for i, piece in enumerate(self.pieces)}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def pairs(self) -> dict[int, dict[int, int]]:
        """left id -> right id -> id of the joined piece, for every way to cut a piece in two pieces."""
        found: dict[int, dict[int, int]] = {}
        for joined, piece in enumerate(self.pieces):
            for cut in range(1, len(piece)):
                left, right = self.ranks.get(piece[:cut]), self.ranks.get(piece[cut:])
                if left is not None and right is not None:
                    found.setdefault(left, {})[right] = joined
        return found

    def merge_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``offsets`` by left id, ``owners`` and ``joined`` by slot.

        The pair (a, b) forms a piece if ``owners[offsets[a] + b] == a``; ``joined`` has the piece's id there.
        One more id after the last forms no piece with any other.
        Rows are placed at random offsets, the longest first, until all their slots are free.
        """
        size = len(self.pieces)
        rows = sorted(self.pairs().items(), key=lambda row: (-len(row[1]), row[0]))
        room = 6 * sum(len(row) for _, row in rows) + 1
        owners = np.full(room + size + 1, -1, dtype=np.int32)
        joined = np.zeros(room + size + 1, dtype=np.int32)
        offsets = np.zeros(size + 1, dtype=np.int32)
        draw = np.random.default_rng(0)
        for left, row in rows:
            rights = np.fromiter(row, dtype=np.int64)
            start = 0
            while (owners[start + rights] >= 0).any():
                start = int(draw.integers(room))
            offsets[left] = start
            owners[start + rights] = left
            joined[start + rights] = np.fromiter(row.values(), dtype=np.int32)
        return offsets, owners, joined


def _literal(values, kind: str) -> Column:
    """An array literal. Spark folds the cast of the constant text into one constant."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after the other, and how many each word has.

    `symbols` are the words' single-byte ids, one word after the other. Each step joins, in every word, the leftmost
    neighbours whose joined piece has the lowest rank.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")  # words of about one length are merged together
    merged = np.empty(len(symbols), np.int32)
    counts = np.empty(len(lengths), np.int64)
    for first in range(0, len(order), _WORDS_AT_ONCE):
        group = order[first : first + _WORDS_AT_ONCE]
        ids, counts[group] = _merge_group(symbols, starts[group], lengths[group], table)
        merged[_ranges(starts[group], counts[group])] = ids
    return merged[_ranges(starts, counts)], counts


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every range, `count` numbers each."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def _merge_group(symbols, starts, lengths, table) -> tuple[np.ndarray, np.ndarray]:
    """`merge_words` for some words, as the columns of a matrix with an empty row above and below."""
    offsets, owners, joined = table
    nothing = len(offsets) - 1  # the id of an empty cell, which joins with no other
    columns, rows = len(starts), int(lengths.max()) + 2
    places = np.arange(rows, dtype=np.int32)[:, None]
    filled = (places > 0) & (places <= lengths)
    ids = np.full((rows, columns), nothing, np.int32)
    ids[filled] = symbols[(starts + places - 1)[filled]]

    def pairs(left, right, place):
        """The joined piece and the place in one number: the leftmost of equals has the least."""
        slot = offsets[left] + right
        return np.where(owners[slot] == left, joined[slot] << _PLACE_BITS | place, _NO_PAIR)

    best = np.full((rows, columns), _NO_PAIR, np.int32)
    best[:-1] = pairs(ids[:-1], ids[1:], places[:-1])
    before = np.repeat(places - 1, columns, axis=1).ravel()
    after = np.repeat(places + 1, columns, axis=1).ravel()
    ids_at, best_at = ids.ravel(), best.ravel()  # views: cell = place * columns + column
    while True:
        lowest = best.min(axis=0)
        column = np.flatnonzero(lowest != _NO_PAIR)
        if not len(column):
            break
        lowest = lowest[column]
        place, piece = lowest & ((1 << _PLACE_BITS) - 1), lowest >> _PLACE_BITS
        cell = place * columns + column
        right = after[cell] * columns + column
        following, previous = after[right], before[cell]
        next_cell, previous_cell = following * columns + column, previous * columns + column
        ids_at[cell], ids_at[right], best_at[right] = piece, nothing, _NO_PAIR
        after[cell], before[next_cell] = following, place
        best_at[cell] = pairs(piece, ids_at[next_cell], place)
        best_at[previous_cell] = pairs(ids_at[previous_cell], piece, previous)
    kept = ids.T != nothing
    return ids.T[kept], kept.sum(axis=1)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the text column replaced by its ids (array<int>), the other columns unchanged."""
    others = [c for c in docs.columns if c != text]
    if ids in others:
        raise ValueError(f"the documents already have a column {ids!r}")
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*others, text).mapInArrow(_encoded_blocks(vocabulary, ids), schema)


def _encoded_blocks(vocabulary: Vocabulary, ids: str):
    """A function of Arrow batches whose last column is the text, which the ids replace."""
    pieces, table = vocabulary.pieces, vocabulary.merge_table()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        import tiktoken

        words_of = regex.compile(SPLIT_PATTERN).findall
        own = Vocabulary(pieces)
        whole = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
        index: dict[str, int] = {}
        parts: list[tuple[pa.RecordBatch, list[np.ndarray]]] = []
        held = 0

        def encoded() -> Iterator[pa.RecordBatch]:
            word_ids, counts = _encoded_words(index, own, whole, table)
            starts = np.cumsum(counts) - counts
            for rows, codes in parts:
                ends = np.cumsum([0, *map(len, codes)])
                words = np.concatenate(codes)
                tokens = np.concatenate([[0], np.cumsum(counts[words])])[ends]
                values = word_ids[_ranges(starts[words], counts[words])]
                lists = pa.ListArray.from_arrays(pa.array(tokens, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], names=[*rows.schema.names[:-1], ids])

        for batch in batches:
            start = 0
            codes: list[np.ndarray] = []
            for row, value in enumerate(batch.column(batch.num_columns - 1)):
                value = value.as_py() or ""
                codes.append(np.array([index.setdefault(w, len(index)) for w in words_of(value)], dtype=np.int32))
                held += len(value)
                if held >= BLOCK_BYTES or row == batch.num_rows - 1:
                    parts.append((batch.slice(start, row + 1 - start), codes))
                    start, codes = row + 1, []
                if held >= BLOCK_BYTES:
                    yield from encoded()
                    index, parts, held = {}, [], 0
        if parts:
            yield from encoded()

    return blocks


def _encoded_words(index: dict[str, int], vocabulary: Vocabulary, whole, table) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of `index` one after the other, and how many each has."""
    words = [w.encode() for w in index]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    is_long = lengths > MAX_MERGED_BYTES
    short = b"".join(w for w, long in zip(words, is_long, strict=True) if not long)
    symbols = vocabulary.byte_ids[np.frombuffer(short, dtype=np.uint8)]
    short_ids, short_counts = merge_words(symbols, lengths[~is_long], table)
    long_ids = [np.array(whole._encode_single_piece(w), np.int32) for w, long in zip(words, is_long, strict=True) if long]
    counts = np.empty(len(words), np.int64)
    counts[~is_long], counts[is_long] = short_counts, [len(found) for found in long_ids]
    of_long = np.repeat(is_long, counts)
    ids = np.empty(len(of_long), np.int32)
    ids[~of_long], ids[of_long] = short_ids, np.concatenate([np.empty(0, np.int32), *long_ids])
    return ids, counts


def _joined_hex(ids: Column, hex_of_id: list[str]) -> Column:
    table = _literal(hex_of_id, "string")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes of an array of ids: the pieces one after the other."""
    return _joined_hex(ids, [piece.hex() for piece in vocabulary.pieces])


def packed_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The ids as little-endian unsigned 32-bit integers, one after the other."""
    return _joined_hex(ids, [i.to_bytes(4, "little").hex() for i in range(len(vocabulary.pieces))])

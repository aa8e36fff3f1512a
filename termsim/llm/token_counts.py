"""Exact token counts of texts of any length.

A tokenizer's memory grows with the text it encodes at once, so a huge text is
encoded in overlapping chunks with character offsets and the counts are
spliced. Cutting a text changes only the tokens near the cuts: where two
neighbouring chunks both end a word at the same character, the encodings on
either side do not depend on each other, because the tokenizer splits words
from left to right and looks at most a few characters ahead. The splice takes
such a common boundary inside the overlap. If there is none (one word fills
the overlap), the left chunk is encoded again with a wider overlap, up to the
end of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
BATCH_CHARS = 1 << 20  # characters encoded by one call


class ChunkedCounter:
    """Token counts by a tokenizer of the `tokenizers` library that splits texts into words."""

    def __init__(self, tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        # Characters before a cut whose split may depend on what follows: an added token or a few of look-ahead.
        added = [len(str(token.content)) for token in tokenizer.get_added_tokens_decoder().values()]
        self.margin = max([4, *added])

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def _boundaries(self, text: str, start: int, encoding, first: int, last: int) -> dict[int, int]:
        """Tokens of the chunk before each end of a word between characters `first` and `last` of the text."""
        words, offsets = encoding.word_ids, encoding.offsets
        found = {}
        for i in range(len(words) - 1):
            end = start + offsets[i][1]
            if first <= end <= last and words[i] != words[i + 1] and not text[end - 1].isspace():
                found[end] = i + 1
        return found

    def count(self, text: str) -> int:
        """Tokens of a long text, spliced from its chunks."""
        starts = range(0, len(text), self.chunk)
        spans = [(s, min(len(text), s + self.chunk + self.overlap)) for s in starts]
        encodings = self._encode([text[a:b] for a, b in spans])
        total, counted_from = 0, 0
        (start, end), left = spans[0], encodings[0]
        for (next_start, next_end), right in zip(spans[1:], encodings[1:], strict=True):
            width = self.overlap
            while end < len(text):
                last = min(end - self.margin, next_end - self.margin)
                ours = self._boundaries(text, start, left, next_start + 1, last)
                theirs = self._boundaries(text, next_start, right, next_start + 1, last)
                if common := ours.keys() & theirs.keys():
                    cut = max(common)
                    total += ours[cut] - counted_from
                    (start, end), left, counted_from = (next_start, next_end), right, theirs[cut]
                    break
                if end >= next_end:  # the left chunk holds all of this one: try the next
                    break
                width *= 2
                end = min(len(text), end + width)
                left = self._encode([text[start:end]])[0]
        return total + len(left) - counted_from

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; short texts are encoded together in batches of bounded size."""
        found = [0] * len(texts)
        batch: list[int] = []
        held = 0
        for i, text in enumerate([*texts, None]):
            if batch and (text is None or held + len(text) > BATCH_CHARS):
                encoded = self.tokenizer.encode_batch_fast([texts[k] for k in batch], add_special_tokens=False)
                for k, encoding in zip(batch, encoded, strict=True):
                    found[k] = len(encoding)
                batch, held = [], 0
            if text is None:
                break
            if len(text) > self.chunk + self.overlap:
                found[i] = self.count(text)
            else:
                batch.append(i)
                held += len(text)
        return found


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each text, without added begin or end tokens; a null text counts as empty.

    The tokenizer file is read here and travels with the job, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        counter = ChunkedCounter(Tokenizer.from_str(definition))
        for texts in batches:
            yield pd.Series(counter.counts(texts.fillna("").tolist()))

    return count(text)

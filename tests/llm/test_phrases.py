"""Phrases against brute force, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from termsim.llm import phrases

WORDS = "Ka lo mi nu ré sa to vi É 日本".split()


def expected(docs: list[tuple], longest: int, least: int, best: int) -> list[tuple]:
    counts, total = {}, Counter()
    for text, lang, *_ in docs:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall(r"[^ \t]+", piece))
            total[lang or "und"] += len(words)
            own.update(words[i : i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
            if 100 * a >= 50 * own[p[i : i + n]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        result += [(lang, i, x[2].decode(), -x[1], x[3], x[4], total[lang], -x[0]) for i, x in enumerate(sorted(ranked)[:best], 1)]
    return sorted(result)


@pytest.mark.parametrize("longest, per_trie, block", [(3, 500_000, 2_000_000), (4, 7, 50), (2, 7, 50)])
def test_matches_brute_force(spark, monkeypatch, longest, per_trie, block):
    monkeypatch.setattr(phrases, "PHRASES_PER_TRIE", per_trie)
    monkeypatch.setattr(phrases, "_BLOCK_TOKENS", block)
    draw = random.Random(6)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    texts = ["".join(w + draw.choice([" ", " ", " ", "\t", "  ", ". "]) for w in draw.choices(WORDS, weights, k=40)) for _ in range(40)]
    docs = [(t, draw.choice(["aa", "bb", None]), "x", 1) for t in texts] + [(None, "aa", "x", 1), ("", "cc", "x", 1), ("one", "dd", "x", 1)]
    docs += [("so many words\vtied together\n" * 12, "ee", "x", 1)] * 2
    table = spark.createDataFrame(docs, "text string, lang string, word string, n int")
    mined = phrases.mine_phrases(table, longest=longest, best=15)
    assert sorted(map(tuple, mined.collect())) == expected(docs, longest, phrases.LEAST, 15)


def test_empty_table_gives_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(1)
    words = np.unique(draw.integers(1, 1 << 62, 3000))
    # A few words are followed by very many others.
    chosen = {tuple(words[[int(a), b]]) for a, b in zip(draw.zipf(1.3, 20_000) % 3000, draw.integers(0, 3000, 20_000))}
    chosen = [np.array(p) for p in sorted(chosen)]
    trie = phrases.PhraseTrie.of(chosen)
    hashes = np.concatenate([[0], words])
    places = np.concatenate([np.concatenate([np.searchsorted(hashes, p), [0]]) for p in chosen[::2]])
    found = np.concatenate(list(trie.found(places.astype(np.int32), hashes)))
    assert sorted(found) == list(range(0, len(chosen), 2))


def test_more_candidates_need_no_more_passes_over_the_texts(spark, monkeypatch):
    def jobs(per_trie: int) -> int:
        monkeypatch.setattr(phrases, "PHRASES_PER_TRIE", per_trie)
        group = f"phrases-{per_trie}"
        spark.sparkContext.setJobGroup(group, group)
        assert phrases.mine_phrases(table).count() > 50
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    texts = [(f"word{i} next{i} last{i}. one{i} two{i}", "aa") for i in range(60)] * phrases.LEAST
    table = spark.createDataFrame(texts, "text string, lang string")
    assert jobs(10) == jobs(100_000)

"""A plain-Python statement of the scores, used to check the Spark jobs on small corpora."""

from __future__ import annotations

import math
from collections import Counter


def scores(documents: dict[str, list[str]], marker: str, mode: str = "compat") -> dict[tuple[str, str], float]:
    """documents: id -> tokens (already merged). Returns {(a, b): similarity} for both orders."""
    n = len(documents)
    counts = {d: Counter(t for t in toks if marker in t) for d, toks in documents.items()}
    freq, df = Counter(), Counter()
    for c in counts.values():
        for t, k in c.items():
            freq[t] += k
            df[t] += 1
    weights = {}
    for d, c in counts.items():
        length = sum(c.values())
        for t, k in c.items():
            idf = math.log(n / (freq[t] if mode == "compat" else df[t]))
            w = idf * k / length
            if w != 0:
                weights.setdefault(t, {})[d] = (k, w)
    norms = {
        t: math.sqrt(sum((k if mode == "compat" else 1) * w * w for k, w in post.values()))
        for t, post in weights.items()
    }
    result = {}
    terms = sorted(weights)
    for a in terms:
        for b in terms:
            if a == b:
                continue
            shared = set(weights[a]) & set(weights[b])
            if not shared:
                continue
            dot = sum(weights[a][d][1] * weights[b][d][1] for d in shared)
            sim = dot / (norms[a] * norms[b])
            if sim != 0:
                result[(a, b)] = sim
    return result

"""The interpolated model against a plain-Python computation of the same definition."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from heldout.operators.interpolation import ITERATIONS, TOLERANCE
from heldout.plans import analysis, corpus


def _fold(record_id: str) -> int:
    return int(hashlib.md5(f"42:{record_id}".encode()).hexdigest()[:8], 16) % 2


def _parts(ngram: str) -> tuple[str, str, str]:
    tokens = ngram.rstrip(" ").split(" ")
    return tokens[0], tokens[1], tokens[2]


def _estimates(trigrams: list[tuple[str, str, str]]):
    c3 = Counter(trigrams)
    h2 = Counter((a, b) for a, b, _ in trigrams)
    c2 = Counter((b, c) for _, b, c in trigrams)
    h1 = Counter(b for _, b, _ in trigrams)
    c1 = Counter(c for _, _, c in trigrams)
    n = len(trigrams)

    def probs(t):
        a, b, c = t
        return (c1[c] / n if n else 0.0,
                c2[(b, c)] / h1[b] if h1[b] else 0.0,
                c3[t] / h2[(a, b)] if h2[(a, b)] else 0.0)
    return probs


def test_matches_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    kept = [(r.record_id, r.ngram) for r in corpus.filter_stop_words(spark, tables).collect()]
    fold0 = [_parts(g) for rid, g in kept if _fold(rid) == 0]
    fold1 = [_parts(g) for rid, g in kept if _fold(rid) == 1]
    est = _estimates(fold0)
    held = [(n, *est(t)) for t, n in Counter(fold1).items()]
    held = [h for h in held if sum(h[1:]) > 0]
    weights = (1 / 3, 1 / 3, 1 / 3)
    for _ in range(ITERATIONS):
        total = sum(h[0] for h in held)
        credit = [0.0, 0.0, 0.0]
        for n, *p in held:
            mix = sum(w * q for w, q in zip(weights, p))
            for i in range(3):
                credit[i] += n * weights[i] * p[i] / mix
        new = tuple(c / total for c in credit)
        done = max(abs(a - b) for a, b in zip(new, weights)) < TOLERANCE
        weights = new
        if done:
            break
    full = _estimates([_parts(g) for _, g in kept])
    expected = {" ".join(t): sum(w * q for w, q in zip(weights, full(t))) for t in {_parts(g) for _, g in kept}}

    rows = analysis.interpolated_trigram_model(spark, tables).collect()
    got = {r.ngram: r.probability for r in rows}
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert (rows[0].lambda1, rows[0].lambda2, rows[0].lambda3) == pytest.approx(weights, rel=1e-9)
    assert sum(weights) == pytest.approx(1.0)

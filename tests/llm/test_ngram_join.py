"""The similarity join against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from heldout.llm import ngram_join


def ngram_sets(rows, size):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return sets


def brute_force(rows, size, percent):
    sets = ngram_sets(rows, size)
    component = {d: d for d in sets}

    def top(d):
        while component[d] != d:
            d = component[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return {d: (len(sets[d]), top(d)) for d in sets}


def edited_copies(seed, n_groups=6, copies=25):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(n_groups):
        base = [rng.choice(words) for _ in range(rng.choice([4, 40, 150, 300]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(6)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 7 % 1009, " ".join(text).title(), "en", "a"))
    return rows


@pytest.mark.parametrize("size,percent,block", [(3, 90, 1 << 20), (3, 90, 1500), (5, 80, 1 << 20), (3, 50, 1 << 20)])
def test_components_equal_those_of_all_pairs(frame, size, percent, block):
    rows = edited_copies(size + block % 7)
    got = {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(frame(rows), size, percent, block).collect()}
    assert got == brute_force(rows, size, percent)


@pytest.mark.parametrize("block", [1 << 20, 1500])
def test_every_similar_pair_is_listed_and_counted_once(frame, block):
    rows = edited_copies(4)
    rows += [(2000 + i, rows[i][1], "en", "a") for i in range(0, 60, 2)] + rows[:3]  # exact copies, and repeated rows
    sets = ngram_sets(rows, 3)
    alike = {(a, b) for a in sets for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])}
    got = ngram_join.similar_documents(frame(rows), 3, 90, block).collect()
    assert {r.doc_id: r.n_links for r in got} == {d: sum(a == d for a, _ in alike) for d in sets}
    first = {d: min(e for e in sets if sets[e] == sets[d]) for d in sets}
    assert {r.doc_id: r.class_id for r in got} == first
    pairs = sorted(map(tuple, ngram_join.similar_pairs(frame(rows), 3, 90, block).collect()))
    assert pairs == sorted({(first[a], first[b]) for a, b in alike if first[a] < first[b]})
    assert len(pairs) > 100


@pytest.mark.parametrize("percent", [30, 74, 75, 80, 90, 99, 100])
def test_sets_at_the_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    order, sets = rng.integers(1, 9, ngram_join.ORDER_COUNTERS), [np.zeros(0, np.uint64)]
    for size in [*range(1, 60), 100, 131, 200, 291, 292, 1000] * 3:
        values = rng.integers(0, 1 << 63, 5 * size, dtype=np.uint64)
        shared = size - int(rng.integers(0, size * (100 - percent) // 100 + 1))
        other = values[size - shared:size - shared + 100 * shared // percent - (size - shared)]
        sets += [np.sort(values[:size]), np.sort(other)]
    marks, of = ngram_join.signatures(sets, order, percent)
    listed = [set(marks[of == i].tolist()) for i in range(len(sets))]
    assert listed[0] == set()
    for a in range(1, len(sets), 2):
        overlap = len(np.intersect1d(sets[a], sets[a + 1]))
        assert 100 * overlap >= percent * (len(sets[a]) + len(sets[a + 1]) - overlap)
        assert listed[a] & listed[a + 1]


def test_texts_with_common_phrases_are_not_compared(frame):
    rng = random.Random(3)
    phrases = [" ".join(f"w{rng.randrange(5000)}" for _ in range(6)) for _ in range(300)]
    docs = frame([(i, " ".join(rng.choice(phrases) for _ in range(40)), "en", "a") for i in range(200)])
    rows, classes = ngram_join._set_classes(docs, 3, 90)
    first = classes.join(rows.drop(*ngram_join.SET_KEY), classes.class_id == rows.doc_id).drop("doc_id")
    assert first.count() == 200
    assert ngram_join._candidate_groups(first, 1 << 20).count() < 20


def test_odd_rows(odd, extra, frame):
    for docs in (odd, extra):
        got = sorted(ngram_join.similar_documents(docs, 3, 90).collect(), key=str)
        assert len(got) == docs.count()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
            7: (0, 7), 3: (0, 3), 5: (0, 5), 9: (1, 9), 11: (1, 9), 2: (1, 2), 4: (1, 2), None: (3, None),
            12: (3, 12), 13: (1, 13), 14: (1, 14)}
        assert {r.doc_id: r.n_links for r in got} == {7: 0, 3: 0, 5: 0, 9: 1, 11: 1, 2: 1, 4: 1, None: None, 12: 0, 13: 0, 14: 0}
    assert ngram_join.similar_documents(frame([])).collect() == []
    assert sorted(ngram_join.keep_one_of_each_group(extra).select("doc_id").toPandas().doc_id.dropna()) == [2, 3, 5, 7, 9, 12, 13, 14]

"""Span removal against a direct search for every window."""

from __future__ import annotations

import random

from heldout.llm.span_dedup import remove_repeated_spans


def brute_force(rows, window):
    texts = [(doc, (text or "").encode().split()) for doc, text, *_ in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(doc, first.get(key, doc))
    out = {}
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_equals_direct_search(frame):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "日本"]
    passages = [[rng.choice(words) for _ in range(rng.randrange(8, 60))] for _ in range(12)] + [["same"] * 40]
    rows = []
    for doc in rng.sample(range(10_000), 120):
        text = []
        for _ in range(rng.randrange(7)):
            part = rng.choice(passages)
            cut = rng.randrange(len(part))
            text += [rng.choice(words) for _ in range(rng.randrange(25))] + rng.choice([part, part[cut:], part[:cut]])
        rows.append((doc, " \n".join(text), "en", "a"))
    for window, seed in ((12, 5), (50, 20)):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_spans(frame(rows), window, seed).collect()}
        assert got == brute_force(rows, window)


def test_different_words_with_equal_hashes_stay(frame):
    # Made-up words: a polynomial hash modulo 2**64 can't tell this pattern from its opposite.
    signs = [i.bit_count() % 2 for i in range(2048)]
    one, other = ("".join(pair[s] for s in signs) for pair in ("ab", "ba"))
    around = [f"w{i}" for i in range(60)]
    rows = [(doc, " ".join([*around[:30], word, *around[30:]]), "en", "a") for doc, word in ((1, one), (2, other), (3, other))]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_spans(frame(rows)).collect()}
    assert got == brute_force(rows, 50)
    assert [got[doc][1] for doc in (1, 2, 3)] == [0, 0, 61]


def test_odd_rows(odd, extra, frame):
    for docs in (odd, extra, odd.union(odd)):
        got = remove_repeated_spans(docs).collect()
        assert len(got) == docs.count() and all(r.n_removed == 0 for r in got)
        assert {r.doc_id: r.n_words for r in got} == {7: 0, 3: 0, 5: 0, 9: 1, 11: 1, 2: 2, 4: 2, None: 5, 12: 5, 13: 30_000, 14: 1}
    assert remove_repeated_spans(frame([])).collect() == []

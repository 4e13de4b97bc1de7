"""Budgets of the source tree, and the documents chosen for them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from heldout.llm.source_mix import mix_sources, share_budget


def test_shortage_goes_to_siblings_first():
    available = {("web", "en"): 100, ("web", "de"): 10, ("books", "en"): 100}
    given = share_budget(available, {("web",): 1, ("books",): 1}, 100)
    assert given == {("web", "en"): 40, ("web", "de"): 10, ("books", "en"): 50}
    given = share_budget(available, {("web",): 3, ("books",): 1}, 200)
    assert given == {("web", "en"): 100, ("web", "de"): 10, ("books", "en"): 90}
    assert share_budget(available, {("web",): 0}, 500) == {("web", "en"): 0, ("web", "de"): 0, ("books", "en"): 100}


def test_words_of_each_source_match_the_budget(frame):
    rows = [(i, "w " * (1 + i % 9), "en" if i % 3 else "de", f"s{i % 7 == 0}") for i in range(3000)]
    weights = {("en",): 1, ("de",): 3, ("de", "sTrue"): 5}
    total, size = defaultdict(int), defaultdict(int)
    for i, text, lang, source in rows:
        size[lang, source] += len(text.split())
    for r in mix_sources(frame(rows), ["lang", "source"], weights, 0.8, 2, seed=3).collect():
        total[r.lang, r.source] += r.n_words * r.epochs
        assert 1 <= r.epochs <= 2
    wanted = share_budget({k: 2 * n for k, n in size.items()}, weights, 0.8 * sum(size.values()))
    for leaf, tokens in wanted.items():
        assert total[leaf] == pytest.approx(tokens, abs=10)


def test_budget_that_ends_with_a_document_is_used_up(frame):
    docs = frame([(i, "w " * 10, "en", "a") for i in range(40)])
    for share, max_epochs in ((0.5, 1), (1.5, 4)):
        got = mix_sources(docs, ["lang"], {}, share, max_epochs).collect()
        assert sum(r.n_words * r.epochs for r in got) == share * 400


def test_odd_rows(odd, extra, frame):
    for docs in (odd, extra):
        got = mix_sources(docs, ["lang", "source"], {}, 1.0, 1).collect()
        assert sorted(r.doc_id or 0 for r in got) == [0, 2, 4, 4, 9, 11, 12, 13, 14] and {r.epochs for r in got} == {1}
    assert mix_sources(frame([]), ["lang"], {}).collect() == []

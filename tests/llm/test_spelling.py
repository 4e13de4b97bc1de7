"""Near words and variant groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from heldout.llm import spelling


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    made = set()
    while len(made) < 700:
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(7, 12)))
        made |= {word, word[:3] + rng.choice("abc") + word[3:], word[:-1] + "z", "x" + word, word[1:] if len(word) > 7 else word}
    return {w: rng.choice([2, 3, 25, 300, 4000]) for w in sorted(made)} | {"l" * 3000: 2, "l" * 2999: 90}


@pytest.mark.parametrize("index_words", [64, 8192])
def test_near_words_equal_a_comparison_of_all_pairs(spark, words, index_words):
    frame = spark.createDataFrame(list(words.items()), "word STRING, n BIGINT")
    got = {r.word: (r.n_near, r.near_n, r.near) for r in spelling.near_words(frame, index_words=index_words).collect()}
    wanted = {}
    for a in words:
        near = [b for b in words if abs(len(a) - len(b)) < 2 and one_error(a, b)]
        if near:
            best = min(near, key=lambda b: (-words[b], b))
            wanted[a] = (len(near), words[best], best)
    assert got == wanted


def test_forms_are_followed_to_the_root(spark):
    chain = {"letters": 40_000, "letterz": 3000, "lettterz": 200, "lettterzz": 12, "letterzzz": 1, "unrelated": 5, "unrelatex": 50, "unrelatey": 50}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(chain.items()), "word STRING, n BIGINT")).collect()}
    assert {w: r.root for w, r in got.items()} == {
        "letters": "letters", "letterz": "letters", "lettterz": "letters", "lettterzz": "letters", "letterzzz": "letterzzz",
        "unrelated": "unrelatex", "unrelatex": "unrelatex", "unrelatey": "unrelatey"}
    assert (got["unrelated"].form, got["unrelated"].form_n, got["unrelated"].n_near) == ("unrelatex", 50, 2)
    assert got["letters"].form is None and got["letters"].n_near == 1


def test_words_of_odd_rows(spark, odd, extra, frame):
    docs = frame([(1, "ABCDEFG abcdefg,Äbcdefg äbcdefgh1abcdef ×÷abcdef", "en", "a"), (1, None, "en", "a"), (2, "", "en", "a")])
    assert {(r.word, r.n) for r in spelling.count_words(docs).collect()} == {
        ("abcdefg", 2), ("Äbcdefg", 1), ("äbcdefgh", 1), ("×÷abcdef", 1)}
    assert {(r.word, r.n) for r in spelling.count_words(extra).collect()} == {("x" * 200_000, 1)}
    assert spelling.count_words(odd).count() == 1
    assert spelling.group_variants(spelling.count_words(frame([]))).count() == 0

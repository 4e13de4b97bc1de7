"""Line removal against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random

from heldout.llm.line_dedup import remove_repeated_lines


def near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(rows):
    seen, out = [], {}
    for doc, text, *_ in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            if not words:
                kept.append(line)
                continue
            if not any(line == o or len(words) >= 5 and len(w) >= 5 and near(words, w) for o, w in seen):
                kept.append(line)
            seen.append((line, words))
        out[doc] = "\n".join(kept)
    return out


def test_equals_comparison_with_all_earlier_lines(frame):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(9)]
    base = [[rng.choice(words) for _ in range(rng.randrange(3, 12))] for _ in range(25)]
    rows = []
    for doc in rng.sample(range(1000), 80):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line))
                line[at:at + rng.randrange(2)] = [rng.choice(words)] * rng.randrange(2) or line[at:at]
            lines.append(rng.choice([" ", "  "]).join(line))
        rows.append((doc, "\n".join(lines), "en", "a"))
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame(rows)).collect()}
    assert got == brute_force(rows)


def test_odd_rows(odd, extra, frame):
    for docs in (odd, extra):
        got = remove_repeated_lines(docs)
        assert got.columns == [*docs.columns, "lines_removed"]
        rows = {r.doc_id: (r.text, r.lines_removed) for r in got.collect()}
        assert got.count() == docs.count() and rows[7] == (None, 0) and rows[3] == ("", 0) and rows[5] == ("  \n\t ", 0)
        assert rows[9] == ("one", 0) and rows[11] == ("", 1) and rows[4] == ("two\twords", 0) and rows[None][1] == 0
    assert remove_repeated_lines(frame([])).collect() == []

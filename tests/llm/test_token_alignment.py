"""Alignments against both tokenizers run over whole texts, and pair counts made without bitmaps."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from heldout.llm import token_alignment
from heldout.llm.byte_bpe import byte_characters

SIGNS = ["the", "ing", "a", "b", " ", " ", " ", "  ", "\n", "\t", "\r", "é", "日本", "!", "=-", "'s", "12", "\U0001f600", "\x1c", "\x85", "　", "\xa0", "<|endoftext|>", "</s>"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def whole_text(text, a, b):
    """Groups and linked pairs of a text that both tokenizers get as a whole."""
    byte_of, ends = {c: i for i, c in enumerate(byte_characters())}, []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = ([bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids],
             [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]])
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], 0, 0
    for p in parts:
        ends.append(np.cumsum([len(x) for x in p]).tolist())
    groups, pairs, i0, j0 = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, a_ids[i0:i])) + "|" + ",".join(map(str, b_ids[j0:j])))
        pairs.append((a_ids[i - 1], b_ids[j - 1]))
        i0, j0 = i, j
    return groups, pairs, len(a_ids), len(b_ids)


def test_alignment_equals_whole_texts(frame, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_ROWS", 50)
    a, b, rng = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1]), random.Random(4)
    a.encode_special_tokens = True
    texts = ["".join(rng.choices(SIGNS, k=rng.randrange(60))) for _ in range(250)] + ["", None, "one ▁ changed", "the the the the", " ", "a ", " a  "]
    wanted = [whole_text(t or "", a, b) for t in texts]
    counts = Counter(p for _, pairs, *_ in wanted for p in pairs)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    docs, postings = token_alignment.align_documents(frame([(i, t, "en", "a") for i, t in enumerate(texts)]), *files)
    got = {r.doc_id: r for r in token_alignment.score_documents(docs, postings).collect()}
    assert len(got) == len(texts)
    for i, (groups, pairs, n_a, n_b) in enumerate(wanted):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(pairs)), texts[i]
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert (r.count_sum, r.n_best) == (sum(counts[p] for p in pairs), sum(counts[p] == most[p[1]] for p in pairs))
    in_docs = Counter(p for _, pairs, *_ in wanted for p in set(pairs))
    assert {(r.a, r.b): (r.links, r.docs) for r in token_alignment.pair_totals(postings).collect()} == {p: (n, in_docs[p]) for p, n in counts.items()}


def test_pieces_are_aligned_together(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())
    pieces = [" the", " changed▁sign", " ", " walking-stick 日本", "  a\n\n", " \U0001f600s"]
    a = [aligner.a.encode(p, add_special_tokens=False).ids for p in pieces]
    b = [aligner.b.encode(p[1:]) if p != " " else [aligner.space] for p in pieces]
    together = aligner._align(pieces, a, b)
    assert together == [aligner._align([p], [x], [y])[0] for p, x, y in zip(pieces, a, b)]
    assert [t is None for t in together] == ["▁" in p for p in pieces]


def test_new_pieces_of_a_text_are_encoded_at_once(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())
    calls, encode = [], aligner.b.encode
    aligner.b.encode = lambda text, **options: calls.append(text) or encode(text, **options)
    first, second = aligner("one two, three"), aligner("one  four two, 日本\n")
    assert calls == ["one two, three", " four 日本\n"]
    assert second[0] == first[0] and [aligner(p[1:]) for p in (" one", " two,", " three")] == [[p] for p in first]
    assert aligner("one changed▁sign") is None and aligner("three changed▁sign") is None
    assert aligner("one") == first[:1]


def test_bitmaps_of_few_and_many_rows():
    rng = np.random.default_rng(1)
    for n in (0, 1, 60, 5000, 65_536):
        rows = np.sort(rng.choice(65_536, n, replace=False))
        assert (token_alignment.bitmap_rows(token_alignment.bitmap(rows, 65_536)) == rows).all()


def test_odd_rows(odd, extra, frame, files):
    for docs in (odd, extra, frame([])):
        aligned = token_alignment.score_documents(*token_alignment.align_documents(docs, *files))
        rows = aligned.collect()
        assert len(rows) == docs.count()
        assert all((r.n_links > 0) == (r.count_sum > 0) for r in rows)

"""Token ids against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from heldout.llm import byte_bpe, token_files
from heldout.llm.piece_cache import PieceCache
from heldout.llm.range_coder import CHECKPOINT_ROWS, LANES, RangeCoder
from heldout.llm.words import WordHashes

SIGNS = "aab c  \n\t é日!=-'sS1٣\U0001f600\x1c\x85  "


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(80))) for _ in range(300)]
    return [(8 * i % 301, t, "en", "a") for i, t in enumerate([*texts, "=" * 70])]


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(frame, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(frame(rows), path), path).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in got} == {d: (reference.encode_ordinary(t), t.encode()) for d, t, *_ in rows}


def test_offsets_lead_to_the_characters_of_each_token(frame, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens, split = byte_bpe.read_ranks(path), 0
    texts = {d: t for d, t, *_ in rows} | {1000: "a\U0001f9ff\U00013080 \u0f04b", 1001: "", 1002: None}
    got = byte_bpe.encode_documents(frame([(d, t, "en", "a") for d, t in texts.items()]), path, with_offsets=True).collect()
    assert len(got) == len(texts)
    for r in got:
        owner = [i for i, c in enumerate(texts[r.doc_id] or "") for _ in c.encode()]  # the character of each byte
        at, wanted = 0, []
        for token in (tokens[i] for i in r.ids):
            wanted.append((owner[at], owner[at + len(token) - 1] + 1))
            at += len(token)
        assert list(zip(r.starts, r.ends)) == wanted and at == len(owner)
        split += sum(a[1] > b[0] for a, b in zip(wanted, wanted[1:]))
    assert split > 0  # some characters are spread over several tokens


def test_words_with_balanced_patterns_stay_apart(frame):
    # Made-up words in which every sum over powers cancels out: a pattern of 1,024 letters and its opposite.
    pattern = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = "".join("ab"[p] for p in pattern), "".join("ba"[p] for p in pattern)
    hashes = WordHashes(pa.array([f"{one} {other}", one[:64] + other[64:128], other[:64] + one[64:128]])).hashes
    assert len(set(hashes.tolist())) == 4
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(frame([(1, f"{one} {other} {one}", "en", "a")]), ranks), ranks).first()
    assert bytes(got.decoded).decode() == f"{one} {other} {one}"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = np.frombuffer(token_files.tokenize_words(frame([(1, f"{one} {other}", "en", "a")]), path, 49_408).where("ids IS NOT NULL").first().ids, "<u2").tolist()
    assert ids == Tokenizer.from_file(path).encode(f"{one} {other}", add_special_tokens=False).ids


def test_token_files_hold_the_ids_in_document_order(spark, frame, rows, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    tokens = token_files.tokenize_words(frame(rows), path, 49_408, end_id=1)
    token_files.write_token_files(tokens, scratch + "/files", 49_408, block_tokens=500)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, scratch + "/files").collect()}
    for doc, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert got[doc] == (at, ids)
        at += len(ids)


def test_words_are_encoded_together_and_cut_apart_again():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    asked = []

    class Counting:
        """The tokenizer, noting how many texts it is given at a time."""

        model, normalizer, get_vocab = tokenizer.model, tokenizer.normalizer, tokenizer.get_vocab

        def encode_batch_fast(self, texts, **options):
            asked.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    # made up for the test; the last text has white space beyond ASCII within words, so its words can't be told by length
    texts = ["Don't stop, d\u00e9j\u00e0 VU! e\u0301 <|endoftext|> 1234 " + " ".join(f"w{i}x" for i in range(150)), "", "a\u3000b \x85 c\x1cd \u0130"]
    for some, together in ((texts[:2], True), (texts, False)):
        asked.clear()
        cache = PieceCache(token_files.WordEncoder(Counting()))
        words = WordHashes(pa.array(some), lower=cache.encode.lower)
        ids, lengths = cache(words.data, words.starts, words.ends)
        cuts = np.append(0, np.cumsum(lengths))[words.rows]
        assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
        assert (asked == [1]) == together


def test_any_part_of_a_block_decodes_and_damage_is_noticed():
    ids = np.random.default_rng(1).geometric(0.02, LANES * CHECKPOINT_ROWS + 5000).astype(np.uint32) % 900
    coder = RangeCoder(np.bincount(ids, minlength=1000))
    block = coder.encode(ids)
    for a, b in ((0, None), (5, 6), (LANES * CHECKPOINT_ROWS - 3, LANES * CHECKPOINT_ROWS + 4000), (9, 9)):
        assert (coder.decode(block, a, b) == ids[a:b]).all()
    block.stream = block.stream[:50] + b"\0\1\2\3" + block.stream[54:]
    with pytest.raises(ValueError):
        coder.decode(block)


def test_odd_rows(spark, odd, extra, frame, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = sorted((r.text or "").encode() for r in odd.collect())
    for n, docs in enumerate((odd, extra, frame([]))):
        decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
        assert sorted(bytes(r.decoded) for r in decoded) == (texts if n < 2 else [])
        token_files.write_token_files(token_files.tokenize_words(docs, words, 49_408), f"{scratch}/{n}", 49_408)
        assert token_files.read_token_files(spark, f"{scratch}/{n}").count() == docs.count()

"""Groups spelling variants: rare words go to a much more frequent word one letter away.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Such words share their first or their last half, so Spark brings together the
words that share a half. There a bit-sliced index answers all of them at once:
for each position and letter it has a bitset of the words with that letter
there. Going through a word's letters, bitwise operations carry along the set
of words that match without an error and the sets that match with one; after an
inserted or deleted letter, the bitsets of the next or previous position apply.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.session import cut_lineage

MIN_LETTERS = 7
RATIO = 10
LETTERS = "A-Za-zÀ-ÿ"
# Words of one index. Larger groups are dealt to several, and each answers the whole group.
INDEX_WORDS = 8192
_CELLS = 1 << 16
_KEPT_WORDS = 500_000
_LOWER = {c: c + 32 for c in range(65, 91)}


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)``: how often each run of at least ``min_letters`` letters occurs, A-Z in lower case.

    Null and empty texts have no words; columns other than text are ignored.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    found.update(pattern.findall(text.as_py().translate(_LOWER)))
                    if len(found) > _KEPT_WORDS:
                        yield out()
                        found.clear()
        yield out()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


class LetterIndex:
    """For each position and letter, the set of words that have it there, one bit a word.

    ``letters`` is a matrix of code points, a row for each word, filled up with zeros.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.width = -(-len(letters) // 64)
        self.none = np.zeros((1, self.width), np.uint64)
        self.slices = []
        for column in letters.T:
            at = np.flatnonzero(column)
            here, row = np.unique(column[at], return_inverse=True)
            self.slices.append((here, self.bits(row, at, len(here) + 1)))
        self.lengths = {n: self.bits(np.zeros(int((lengths == n).sum()), int), np.flatnonzero(lengths == n), 1) for n in set(lengths.tolist())}

    def bits(self, rows: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """``n`` bitsets; that of ``rows[i]`` has ``words[i]``."""
        on = np.zeros((n, self.width * 64), bool)
        on[rows, words] = True
        return np.packbits(on, axis=1, bitorder="little").view("<u8")

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of ``letters``, the words that have it at ``position``."""
        if not 0 <= position < len(self.slices):
            return self.none
        here, sets = self.slices[position]
        at = np.searchsorted(here, letters)
        return sets[np.where(here[np.minimum(at, len(here) - 1)] == letters, at, len(here))] if len(here) else self.none

    def near(self, queries: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """The words one error away from each query, and those that share its first ``half`` letters.

        All queries have the same length; a row of ``queries`` has a word's code points.
        """
        n = queries.shape[1]
        exact = np.full((len(queries), self.width), ~np.uint64(0))
        replaced, missing = np.zeros_like(exact), np.zeros_like(exact)
        longer, shorter, equal = n + 1 in self.lengths, n - 1 in self.lengths, n in self.lengths
        extra, halves = exact, exact
        for i in range(n):
            letters = queries[:, i]
            same = self.having(i, letters)
            if equal:
                replaced = replaced & same | exact & ~same
            if shorter:  # the query's letter i is not in the word
                missing = missing & self.having(i - 1, letters) | exact
            exact = exact & same
            if longer:  # the word has a letter more before the query's next
                extra = extra & self.having(i + 1, letters) | exact
            if i + 1 == half:
                halves = exact
        found = replaced & self.lengths.get(n, self.none) | extra & self.lengths.get(n + 1, self.none)
        return found | missing & self.lengths.get(n - 1, self.none), halves


def _matrix(words: list[str], width: int) -> np.ndarray:
    return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), "<u4").reshape(-1, width)


def _answers(rows: list[tuple], short: int, last: bool) -> Iterator[tuple]:
    """(word, near words, n of the best, best) for some whole groups of one length class and side.

    A row is (group, -n, word, whether the index holds it). The classes ``short``
    and ``short + 1`` letters meet here, except for two of the longer ones.
    """
    rows.sort()
    held = [r for r in rows if r[3]]
    width, half = short + 1, short // 2
    index = LetterIndex(_matrix([r[2] for r in held], width), np.array([len(r[2]) for r in held]))
    names = {g: i for i, g in enumerate(dict.fromkeys(r[0] for r in rows))}
    own = index.bits(np.array([names[r[0]] for r in held]), np.arange(len(held)), len(names))
    step = max(1, _CELLS // index.width)
    for length in (short, short + 1):
        asked = [r for r in rows if len(r[2]) == length]
        for at in range(0, len(asked), step):
            some = asked[at:at + step]
            found, halves = index.near(_matrix([r[2] for r in some], length), half)
            found &= own[[names[r[0]] for r in some]]
            if length > short:
                found &= index.lengths.get(short, index.none)
            if last:  # words that share the first half too have met there
                found &= ~halves
            counts = np.bitwise_count(found).sum(axis=1)
            for i in np.flatnonzero(counts).tolist():
                cell = int(np.argmax(found[i] != 0))
                bits = int(found[i, cell])
                best = held[64 * cell + (bits & -bits).bit_length() - 1]  # words are in order of n
                yield some[i][2], int(counts[i]), -best[1], best[2]


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS, index_words: int = INDEX_WORDS) -> DataFrame:
    """``(word, n_near, near_n, near)``: how many words are near each, and the most frequent of them.

    ``words`` has distinct words of at least ``min_letters`` letters (6 or more
    are needed for halves to hold) with their ``n``. Ties go to the first word
    in code-point order. Words with no near one are left out.
    """
    n = F.length("word")
    sides = []
    for short in (n, n - 1):
        half = F.floor(short / 2).cast("int")
        sides += [F.struct(short.cast("int").alias("short"), F.lit(last).alias("last"), key.alias("half"))
                  for last, key in ((False, F.substring("word", F.lit(1), half)), (True, F.substring("word", n - half + 1, half)))]
    keyed = words.select("word", "n", F.explode(F.array(*sides)).alias("k")).select("word", "n", "k.*").where(F.col("short") >= min_letters)
    keys = ["short", "last", "half"]
    large = keyed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / index_words).cast("int").alias("parts")).where("parts > 1")
    keyed = keyed.join(cut_lineage(large, "large-groups"), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    home = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    keyed = keyed.withColumn("home", home).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keyed = keyed.select(*keys, "part", "word", "n", (F.col("home") == F.col("part")).alias("held"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple], kind: tuple) -> pa.RecordBatch:
            found = list(_answers(rows, *kind)) if any(r[3] for r in rows) else []
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                              ["word", "n_near", "near_n", "near"])

        rows, kind, group, letters = [], None, None, 0
        for batch in batches:
            for short, last, half, part, word, count, held in zip(*(c.to_pylist() for c in batch.columns)):
                if (half, part) != group or (short, last) != kind:
                    if rows and ((short, last) != kind or len(rows) >= index_words // 2 or letters > _CELLS * 16):
                        yield out(rows, kind)
                        rows, letters = [], 0
                    group, kind = (half, part), (short, last)
                rows.append((group, -count, word, held))
                letters += len(word)
        if rows:
            yield out(rows, kind)

    dealt = keyed.repartition(*keys, "part").sortWithinPartitions("short", "last", "half", "part")
    found = dealt.mapInArrow(answer, "word STRING, n_near BIGINT, near_n BIGINT, near STRING")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def group_variants(words: DataFrame, min_letters: int = MIN_LETTERS, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for distinct words with their ``n``.

    A word's form is its most frequent near word, if that occurs at least
    ``ratio`` times as often, else null. The root is reached by following forms
    to the last; a word without a form is its own root.
    """
    words = cut_lineage(words.select("word", "n").where(F.length("word") >= min_letters), "words")
    usual = F.col("near_n") >= ratio * F.col("n")
    rows = cut_lineage(words.join(near_words(words, min_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n")), "near-words")
    roots = rows.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the way that is followed, and each step makes n ten times larger
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = cut_lineage(roots.join(further, "root", "left"), "roots")
        roots = longer.select("word", F.coalesce("_next", "root").alias("root"))
        if longer.where(F.col("_next").isNotNull()).isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Document fingerprints by one-permutation MinHash.

Each 5-word shingle is hashed once. The top bits of the hash choose one of
``BINS`` bins, which keeps its smallest hash. An empty bin copies a bin that
depends only on its own number and on which bins are filled (optimal
densification), so alike texts fill it alike. The fingerprint stores the lowest
``BITS`` bits of each bin; the share of bins that agree by chance is subtracted
when two fingerprints are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 256
BITS = 8
SHINGLE = 5
TRIES = 8
SPACES = "[\\x20\\x09-\\x0D]+"


def _donor(bin_number: str, attempt: int) -> str:
    """SQL for the bin that an empty bin asks at its n-th attempt."""
    return f"(({bin_number}) * {2 * attempt + 77} + {(attempt * attempt * 59 + 101 * attempt + 13) % BINS}) % {BINS}"


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``, the fingerprint of column ``text`` in hexadecimal digits; "" for a text without words.

    Lower and upper case count as different. A text of fewer than ``SHINGLE``
    words is one shingle.
    """
    rest = 65 - BINS.bit_length()  # bits of a hash below those that choose its bin
    full = (1 << rest) - 1
    words = docs.withColumn("_words", F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), ""))
    # one mark for each bin, its largest hash, keeps a place for the bins that stay empty
    marks = "array(" + ", ".join(f"{(b << rest) | full}L" for b in range(-BINS // 2, BINS // 2)) + ")"
    shingles = f"transform(sequence(1, size(_words) - {SHINGLE - 1}), i -> xxhash64(slice(_words, i, {SHINGLE})))"
    hashes = words.withColumn("_hashes", F.expr(f"""CASE WHEN size(_words) > 0 THEN sort_array(concat({marks},
        CASE WHEN size(_words) <= {SHINGLE} THEN array(xxhash64(_words)) ELSE {shingles} END)) END""")).drop("_words")
    # sorted hashes hold the bins one after the other, each with its smallest hash first
    bins = hashes.withColumn("_bins", F.expr(f"""transform(
        filter(_hashes, (h, i) -> i = 0 OR shiftright(h, {rest}) <> shiftright(_hashes[i - 1], {rest})),
        h -> CASE WHEN h & {full}L <> {full}L THEN h END)""")).drop("_hashes")
    filled = bins.withColumn("_filled", F.array_compact("_bins"))
    tries = ", ".join(f"_bins[{_donor('b', k)}]" for k in range(TRIES))
    last = f"array_min(transform(_filled, h -> struct(xxhash64(b, shiftright(h, {rest})) AS place, h AS h))).h"
    low = f"transform(_bins, (h, b) -> CAST(coalesce(h, {tries}, {last}) & {(1 << BITS) - 1} AS INT))"
    digits = "array(" + ", ".join(f"'{v:0{BITS // 4}x}'" for v in range(1 << BITS)) + ")"
    packed = filled.withColumn("_low", F.expr(low))
    return packed.withColumn(name, F.expr(f"coalesce(array_join(transform(_low, v -> {digits}[v]), ''), '')")).drop("_bins", "_filled", "_low")


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity (0 to 1) of the texts of two fingerprints.

    Two texts without words are alike (1), one such text is like no other (0).
    """
    digits = BITS // 4
    places = F.sequence(F.lit(1), F.lit(BINS * digits), F.lit(digits))
    same = F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(digits)) == F.substring(b, i, F.lit(digits)))) / BINS
    chance = 2.0 ** -BITS
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the following row in descending doc_id order; the first row follows the last.

    Rows are dealt to ranges of doc_id, so no task orders all of them. The
    first document of each range also goes to the range before it, to follow the
    last one there, so the texts are shuffled once. Rows with the same id are
    ordered by ``columns``; null ids come last. Existing columns named next or
    starting with an underscore are replaced. An empty table stays empty.
    """
    n = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = docs.select(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array().cast("array<bigint>")
    place = F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(-1))
    tops = docs.groupBy(place.alias("range")).agg(F.max("doc_id").alias("top")).orderBy(F.desc("range")).collect()  # one row per range
    # the first range follows the last one
    before = {top.top: tops[i - 1].range for i, top in enumerate(tops)}
    copies = F.create_map(*[F.lit(x) for top, r in before.items() if top is not None for x in (top, r)]) if any(
        top is not None for top in before) else F.create_map().cast("map<bigint,int>")
    follows = F.when(F.col("doc_id").isNull(), F.lit(before.get(None))).otherwise(copies[F.col("doc_id")])
    dealt = docs.withColumn("_to", F.explode(F.array_compact(F.array(
        F.struct(place.alias("range"), F.lit(False).alias("copy")),
        F.when(follows.isNotNull(), F.struct(follows.alias("range"), F.lit(True).alias("copy")))))))
    inside = Window.partitionBy("_range").orderBy("_copy", F.desc_nulls_last("doc_id"), *columns)
    dealt = dealt.withColumns({"_range": F.col("_to.range"), "_copy": F.col("_to.copy")}).drop("_to")
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(inside)).where("NOT _copy").drop("_range", "_copy")

"""A bitmap of keys that spares a shuffle join the rows without a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits in the bitmap for each key, and how many 64-bit words it has at most. More keys let more other rows through.
BITS = 8
MAX_WORDS = 1 << 21


def may_match(rows: DataFrame, keys: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """The ``rows`` that have a key of ``keys``, and some of the others, about one in ``BITS``.

    The key is made of all columns of ``keys``, which ``rows`` has too, in the
    same types. A join that follows gives the same result, but far fewer rows
    are sent to it. ``keys`` is read twice, so it should be a saved table.
    """
    words = min(max(keys.count() * BITS // 64, 1), max_words)
    hashed = F.xxhash64(*keys.columns)
    word, bit = F.pmod(hashed, F.lit(words)), F.shiftrightunsigned(hashed, 58).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    return rows.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.call_function("getbit", F.col("_bits"), bit) == 1), "left_semi")

"""Removal of repeated lines across documents, also if one word differs.

A line is removed if an earlier one (by doc_id, then place in the text) has the
same text, or the same words but for one word changed, added or left out. Near
matches are found by a deletion neighbourhood: every way to leave one word out of
a line gives a key, and lines that share a key differ by one word. To keep the
number of keys small, only lines that share their first or second half with a
different line get them; two lines that differ by one word always share one half.
A key needs only the earliest line that has it, so no pairs are made within a
group of similar lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.llm.key_filter import may_match
from heldout.session import cut_lineage

MIN_WORDS = 5
SPACES = "[\\x20\\x09-\\x0D]+"
WORDS = "[^\\x20\\x09-\\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document, text version, place, text and key."""
    lines = docs.where("text IS NOT NULL").select("doc", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.where(F.col("line").rlike(WORDS)).withColumn("id", F.xxhash64("line", F.length("line")))


def _half_keys(lines: DataFrame, min_words: int) -> DataFrame:
    """Add ``halves``, keys of a line's halves, cut as for a partner of the same length, one word longer, and one shorter.

    Null for lines of fewer than ``min_words`` words.
    """
    line = F.col("line")
    uneven = line.startswith(" ") | line.endswith(" ")
    for gap in ("  ", "\t", "\x0b", "\f", "\r"):
        uneven = uneven | line.contains(gap)
    even = lines.withColumn("even", F.when(uneven, F.trim(F.regexp_replace(line, SPACES, " "))).otherwise(line))
    even = even.withColumn("n", F.octet_length("even") - F.octet_length(F.replace("even", F.lit(" "), F.lit(""))) + 1)

    def halves(shorter: Column) -> list[Column]:
        first = F.floor(shorter / 2).cast("int")
        return [F.xxhash64(F.lit(side), shorter, F.call_function("substring_index", F.col("even"), F.lit(" "), words))
                for side, words in enumerate([first, first - shorter])]

    n = F.col("n")
    return even.withColumn("halves", F.when(n >= min_words, F.array(*halves(n), *halves(n - 1)))).drop("even", "n")


def _near_repeats(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``(id)`` of the lines that have an earlier line one word away."""
    keys = firsts.select("id", F.col("first.doc").alias("doc"), F.col("first.pos").alias("pos"), F.explode("halves").alias("half"))
    shared = keys.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    shared = cut_lineage(shared.select("half"), "shared-halves")
    places = cut_lineage(may_match(keys, shared).join(shared, "half").select("id", "doc", "pos").distinct(), "similar-places")
    texts = cut_lineage(may_match(lines, places).join(places, ["doc", "pos", "id"]).select(
        "id", "doc", "pos", F.regexp_extract_all("line", F.lit(WORDS), F.lit(0)).alias("words")).dropDuplicates(["id"]), "similar-texts")

    # a key is the exclusive-or of hashes of (word, place); without word i, the places after it move up by one
    each = texts.select("id", "doc", "pos", F.posexplode("words").alias("i", "word")).select(
        "id", "doc", "pos", "i", F.xxhash64("word", "i").alias("own"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    line, upto = Window.partitionBy("id"), Window.partitionBy("id").orderBy("i")
    left = F.expr("bit_xor(own)").over(upto).bitwiseXOR(F.col("own"))
    right = F.expr("bit_xor(moved)").over(line).bitwiseXOR(F.expr("bit_xor(moved)").over(upto))
    without = each.select("id", "doc", "pos", F.col("i").alias("gap"), left.bitwiseXOR(right).alias("key"))
    whole = each.groupBy("id", "doc", "pos").agg(F.expr("bit_xor(own)").alias("key")).select("id", "doc", "pos", F.lit(-1).alias("gap"), "key")
    rows = cut_lineage(without.unionByName(whole).select("key", "gap", F.struct("doc", "pos", "id", "gap").alias("line")), "line-keys")

    same = rows.groupBy("key", "gap").agg(F.min("line").alias("earlier"), F.max("line").alias("last")).where("earlier < last").drop("last")
    same = cut_lineage(same, "changed-word")
    wholes = cut_lineage(rows.where("gap = -1").groupBy("key").agg(F.min("line").alias("earlier")), "left-out-word")
    shortened = cut_lineage(may_match(rows.where("gap >= 0"), wholes.select("key")), "shortened-lines")
    longer = shortened.join(wholes.select("key"), "key", "left_semi").groupBy("key").agg(F.min("line").alias("earlier"))
    found = may_match(rows, same.select("key", "gap")).join(same, ["key", "gap"]).select("line", "earlier").union(
        shortened.join(wholes, "key").select("line", "earlier")).union(
        rows.where("gap = -1").join(cut_lineage(longer, "added-word"), "key").select("line", "earlier"))
    found = found.where("struct(earlier.doc, earlier.pos) < struct(line.doc, line.pos)").distinct()

    # both texts without their gap must be equal word for word
    a = texts.select(F.col("id").alias("a"), F.col("words").alias("own"))
    b = texts.select(F.col("id").alias("b"), F.col("words").alias("other"))
    found = found.select(F.col("line.id").alias("a"), F.col("line.gap").alias("i"), F.col("earlier.id").alias("b"), F.col("earlier.gap").alias("j"))
    equal = F.expr("filter(own, (w, k) -> k <> i) = filter(other, (w, k) -> k <> j)")
    return found.join(a, "a").join(b, "b").where(equal).select(F.col("a").alias("id")).distinct()


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the new column ``lines_removed``.

    Needs doc_id and text; all rows and other columns stay as they are (a column
    named lines_removed is replaced). Lines end at a newline. Lines without a
    word stay. Lines of fewer than ``min_words`` words must be equal to count as
    repeated. A null text stays null. Rows with a null id come after all others.
    Equal rows lose the same lines; rows with the same id but different texts
    are compared by the place of their lines.
    """
    keyed = docs.withColumns({"lines_removed": F.lit(0)})
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    lines = _lines(docs.select(doc.alias("doc"), F.xxhash64("text").alias("version"), "text"))
    firsts = _half_keys(lines, min_words).groupBy("id").agg(
        F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("places"), F.any_value("halves").alias("halves"))
    firsts = cut_lineage(firsts, "first-lines")
    near = _near_repeats(lines, firsts).withColumn("near", F.lit(True))
    verdicts = firsts.drop("halves").join(near, "id", "left").where("near OR places > 1")  # others stay
    verdicts = cut_lineage(verdicts, "line-verdicts")
    removed = lines.select("id", "doc", "version", "pos").join(verdicts, "id").where("near OR first < struct(doc, pos)")
    removed = removed.groupBy("doc", "version").agg(F.collect_set("pos").alias("gone"))
    names = {"doc": "_doc", "version": "_version", "gone": "_gone"}
    removed = removed.select(*[F.col(a).alias(b) for a, b in names.items()])
    joined = keyed.join(removed, (doc == F.col("_doc")) & (F.xxhash64("text") == F.col("_version")), "left")
    kept = F.expr("""array_join(transform(array_except(sequence(0, size(split(text, '\\n')) - 1), _gone), i -> _lines[i]), '\\n')""")
    return joined.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split("text", "\n"))).withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept),
        "lines_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")),
    }).select(*keyed.columns)

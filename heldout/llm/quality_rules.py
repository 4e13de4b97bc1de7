"""Quality rules learned as a decision list.

Statistics of each text are compared with thresholds. Sequential covering learns
one rule at a time: a conjunction of thresholds grows while it singles out more
of the poor texts, is pruned on labelled texts that were set aside, and then
takes the texts it covers out of the way of the next rule. The list becomes one
ordered conditional expression, so it can be read, edited and run anywhere in
Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.session import cut_lineage

SPACES = "[\\x20\\x09-\\x0D]+"
WORDS = "[^\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FEATURES = {
    "word_length": "word_chars / n_words", "symbol_rate": "n_symbols / n_words", "capital_rate": "n_capitals / word_chars",
    "mark_rate": "n_marks / n_words", "dup_lines": "n_dup_lines", "repeat_rate": "n_repeat_words / n_words",
}
QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99]
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text, beside the columns of ``docs`` without text.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with
    a word, equal to an earlier line), n_repeat_words (words in 8-word windows
    that the text has more than once), n_capitals, n_marks (! and ?), and
    base_failed: fewer than 20 words, or more than 30 percent of them repeated.
    A null text has none of anything. The result is saved, so that a filter on a
    statistic doesn't compute it again for each use.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "base_failed"]
    rows = docs.select(*[c for c in docs.columns if c not in (*made, "text")], F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumns({
        "_words": F.array_remove(F.split("_text", SPACES), ""),
        "_lines": F.expr(f"filter(split(_text, '\\n'), x -> x RLIKE r'{WORDS}')"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count("_text", F.lit("\\p{Lu}")).cast("long"),
        "n_marks": F.regexp_count("_text", F.lit("[!?]")).cast("long"),
    }).drop("_text")
    k = REPEAT_WINDOW
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr(f"CASE WHEN size(_words) > {k} THEN transform(sequence(1, size(_words) - {k - 1}), i -> xxhash64(slice(_words, i, {k}))) END"),
    }).drop("_words", "_lines")
    # most texts repeat no window; only the others sort theirs to find which
    rows = rows.withColumn("_places", F.expr("""CASE WHEN size(array_distinct(_windows)) < size(_windows)
        THEN sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))) END""")).drop("_windows")
    rows = rows.withColumn("_again", F.expr("""sort_array(transform(filter(_places, (x, i) ->
        x.h = get(_places, i - 1).h OR x.h = get(_places, i + 1).h), x -> x.i))""")).drop("_places")
    covered = f"aggregate(zip_with(slice(_again, 2, size(_again)), slice(_again, 1, size(_again) - 1), (b, a) -> least({k}, b - a)), {k}L, (n, x) -> n + x)"
    rows = rows.withColumn("n_repeat_words", F.expr(f"CASE WHEN size(_again) > 0 THEN {covered} ELSE 0L END")).drop("_again")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return cut_lineage(rows.withColumn("base_failed", failed), "text-statistics")


def _holds(rule: list[tuple[str, str, float]]) -> Column:
    test = F.lit(True)
    for name, side, bound in rule:
        test &= F.col(name) > bound if side == ">" else F.col(name) <= bound
    return test


def _counts(rows: DataFrame, bounds: dict[str, list[float]]) -> dict[tuple, tuple[int, int]]:
    """For each possible condition, how many poor and good texts of ``rows`` meet it; () has all."""
    cells = [F.struct(F.lit(name).alias("name"), sum((F.col(name) > b).cast("int") for b in bs).alias("above")) for name, bs in bounds.items()]
    table = rows.select("poor", F.explode(F.array(*cells)).alias("cell")).groupBy("cell.name", "cell.above").agg(
        F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")).collect()
    out = {}
    for name, bs in bounds.items():
        own = [(r.above, r.poor, r.good) for r in table if r.name == name]
        out[()] = tuple(sum(r[i] for r in own) for i in (1, 2))
        for k, bound in enumerate(bs):
            over = tuple(sum(r[i] for r in own if r[0] > k) for i in (1, 2))
            out[name, ">", bound] = over
            out[name, "<=", bound] = tuple(a - b for a, b in zip(out[()], over))
    return out


def _grow(rows: DataFrame, bounds: dict[str, list[float]]) -> list[tuple[str, str, float]]:
    rule = []
    for _ in range(MAX_CONDITIONS):
        counts = _counts(rows.where(_holds(rule)), bounds)
        poor, good = counts.pop(())
        if not poor or not good:
            break
        before = math.log2(poor / (poor + good))
        gain = {c: p * (math.log2(p / (p + g)) - before) for c, (p, g) in counts.items() if p}
        best = max(sorted(gain), key=gain.get, default=None)
        if best is None or gain[best] <= 1e-9:
            break
        rule.append(best)
    return rule


def learn_rules(statistics: DataFrame) -> list[list[tuple[str, str, float]]]:
    """Rules for poor texts from rows with the columns of ``text_statistics``, doc_id and quality (1 good, 0 poor).

    All labelled rows that pass the base tests count; rows without a label or
    words are left out. A third of them, chosen by doc_id, prunes the rules. A
    rule stays if at least 95 percent of the texts it rejects there are poor.
    Without labels, or without poor texts, the list is empty.
    """
    rows = statistics.where("quality IS NOT NULL AND n_words > 0 AND NOT base_failed").select(
        (1 - F.col("quality").cast("long")).alias("poor"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("aside"),
        *[F.expr(f"CAST({sql} AS DOUBLE)").alias(name) for name, sql in FEATURES.items()])
    rows = cut_lineage(rows, "labelled-statistics")
    cuts = rows.groupBy("poor").agg(*[F.percentile_approx(name, QUANTILES, 1000).alias(name) for name in FEATURES]).collect()
    bounds = {name: sorted({v for r in cuts for v in r[name]}) for name in FEATURES} if cuts else {}
    rules = []
    while bounds and len(rules) < MAX_RULES:
        rule = _grow(rows.where(~F.col("aside")), bounds)
        if not rule:
            break
        tests = [F.struct(F.coalesce(F.sum(F.when(_holds(rule[:k]), F.col("poor"))), F.lit(0)).alias("poor"), F.count_if(_holds(rule[:k])).alias("all"))
                 for k in range(1, len(rule) + 1)]
        worth = [(r.poor + 1) / (r.all + 2) if r.all else 0 for r in rows.where("aside").agg(*[t.alias(f"k{k}") for k, t in enumerate(tests)]).first()]
        k = max(range(len(rule)), key=lambda k: (round(worth[k], 3), -k))
        seen = rows.agg(F.sum(F.when(_holds(rule[:k + 1]), F.col("poor"))).alias("poor"), F.count_if(_holds(rule[:k + 1])).alias("all")).first()
        if not seen.all or seen.poor < MIN_PRECISION * seen.all:
            break
        rules.append(rule[:k + 1])
        rows = rows.where(~_holds(rule[:k + 1]))
    return rules


def passes(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The decision list over ``text_statistics``: the first rule that holds rejects a text, else it is kept."""
    verdict = F.when(F.col("base_failed"), False)
    for rule in rules:
        test = F.lit(True)
        for name, side, bound in rule:
            value = F.expr(f"CAST({FEATURES[name]} AS DOUBLE)")
            test &= value > bound if side == ">" else value <= bound
        verdict = verdict.when(test, False)
    return verdict.otherwise(True)

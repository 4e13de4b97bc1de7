"""Mix documents from a tree of sources to target weights.

The token budget goes down the tree (for example domain, language, source) by the
weights of the branches. A branch that cannot use its share, even by repeating
its documents, leaves the rest to its siblings; only what a whole subtree lacks
goes to the level above. Each source then gives whole passes over its documents and
the beginning of one more pass, in an order drawn anew for each pass.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heldout.session import cut_lineage

WORDS = "[^\\x20\\x09-\\x0D]++"
BUCKETS = 1024


def share_budget(available: dict[tuple, float], weights: dict[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for each leaf path of a tree, at most what is ``available`` there.

    ``weights`` has a weight for any path from the root, relative to its
    siblings; others weigh 1. A weight of 0 shuts a branch out.
    """
    children, capacity = defaultdict(set), defaultdict(float)
    for leaf, tokens in available.items():
        if all(weights.get(leaf[:k], 1) > 0 for k in range(1, len(leaf) + 1)):
            for k in range(len(leaf) + 1):
                capacity[leaf[:k]] += tokens
                if k:
                    children[leaf[:k - 1]].add(leaf[:k])
    given = {leaf: 0.0 for leaf in available}

    def give(node: tuple, tokens: float) -> None:
        if node not in children:
            if node in given:
                given[node] = tokens
            return
        open_, rest = sorted(children[node]), tokens
        while open_:
            total = sum(weights.get(c, 1) for c in open_)
            full = [c for c in open_ if capacity[c] <= rest * weights.get(c, 1) / total]
            if not full:
                for c in open_:
                    give(c, rest * weights.get(c, 1) / total)
                return
            for c in full:
                give(c, capacity[c])
            rest -= sum(capacity[c] for c in full)
            open_ = [c for c in open_ if c not in full]

    give((), min(budget, capacity[()]))
    return given


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[tuple, float], share: float = 0.5, max_epochs: int = 4,
                seed: int = 0) -> DataFrame:
    """The documents of a mix of ``share`` times all words of ``docs``, with ``n_words`` and how often to use each (``epochs``).

    Needs doc_id, text and the columns named by ``levels``, from the root of the
    tree down; all columns stay. The tree of sources is held on the driver, one
    entry per source, not the documents. No document is used more than
    ``max_epochs`` times. Null levels form a branch named "". Texts without
    words are never chosen. Equal rows share their place in the order. An
    empty table gives an empty mix.
    """
    spark = docs.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    rows = docs.withColumns({"n_words": F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"),
                             **{n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels)}})
    rows = cut_lineage(rows, "mix-words").where("n_words > 0")  # counting words costs more than saving the rows
    draws = F.xxhash64(F.lit(seed), "_passes", F.coalesce("doc_id", F.lit(-1)), "n_words")
    sizes = rows.groupBy(*names).agg(F.sum("n_words").alias("n")).collect()
    available = {tuple(r[:-1]): r.n for r in sizes}
    given = share_budget({k: n * max_epochs for k, n in available.items()}, weights, share * sum(available.values()))
    # an Arrow table needs no Python workers, which would stay beside those of other steps
    plan = spark.createDataFrame(pa.Table.from_pylist(
        [dict(zip(names, k)) | {"_passes": int(given[k] // n), "_rest": int(given[k] % n)} for k, n in available.items()],
        pa.schema([*[(n, pa.string()) for n in names], ("_passes", pa.int32()), ("_rest", pa.int64())])))
    rows = rows.join(F.broadcast(plan), names).withColumn("_order", draws)  # one row per source
    rows = rows.withColumn("_bucket", F.pmod(F.shiftright("_order", 40), F.lit(BUCKETS)))

    # where each source's last, unfinished pass ends: first the bucket of the order, then the place in that bucket
    so_far = Window.partitionBy(*names).orderBy("_bucket")
    buckets = rows.groupBy(*names, "_bucket", "_rest").agg(F.sum("n_words").alias("_size"))
    buckets = buckets.withColumn("_before", F.sum("_size").over(so_far) - F.col("_size")).where("_before < _rest")
    edge = buckets.where("_before + _size >= _rest").select(*names, "_bucket", "_before")
    light = rows.select(*names, "_bucket", "_order", "n_words", "_rest").join(edge, [*names, "_bucket"])
    inside = Window.partitionBy(*names, "_bucket").orderBy("_order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = light.withColumn("_upto", F.col("_before") + F.sum("n_words").over(inside)).where("_upto >= _rest")
    ends = ends.groupBy(*names).agg(F.min(F.struct("_bucket", "_order")).alias("_end"))
    ends = cut_lineage(ends, "mix-ends")
    rows = rows.join(F.broadcast(ends), names, "left")  # one row per source
    partly = F.when(F.col("_rest") == 0, 0).when(F.struct("_bucket", "_order") <= F.col("_end"), 1).otherwise(0)
    rows = rows.withColumn("epochs", F.col("_passes") + F.when(F.col("_passes") >= max_epochs, 0).otherwise(partly)).where("epochs > 0")
    return rows.select(*[c for c in docs.columns if c not in ("n_words", "epochs")], "n_words", "epochs")

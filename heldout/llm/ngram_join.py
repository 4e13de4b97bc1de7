"""Jaccard similarity join of documents on word n-gram sets, with prefix trees.

1. Every document's text becomes its set of n-gram hashes. Equal sets form one
   class, so exact copies cost one comparison.
2. The n-grams are dealt into parts by their hash, more parts than two similar
   sets of that size can have differences, so such sets have whole parts in
   common. A class is listed under its rarest parts, as many as it takes for
   similar sets to share one. A part holds several n-grams, so texts that only
   have some phrases in common don't meet, however many there are.
3. Classes listed under one part are handed to the group of the smallest class
   there. A group with more n-grams than a task should hold is dealt out as
   pairs of blocks.
4. In each group the ordered sets are stored in a prefix tree. Sets are looked
   up in it, sharing the partial overlap of common beginnings and leaving a
   subtree as soon as its remaining length cannot reach the threshold.
   Classes can meet in several groups; their pair counts in the first of these.
5. The pairs found are listed, or counted per document and joined into components.

The rarity order comes from a fixed number of counters over all documents. Two
n-grams may share a counter; that changes the order and so the work, never the
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.components import connected_components
from heldout.llm.key_filter import may_match
from heldout.llm.words import WordHashes, mix, text_slices, total
from heldout.session import cut_lineage

ORDER_COUNTERS = 1 << 20
BLOCK_SHINGLES = 1 << 20
LEVEL = 64
SET_KEY = ["n_shingles", "print_a", "print_b"]
# Sets are dealt into parts from this percentage on. Below it a part would hold hardly more than one n-gram.
PARTS_FROM = 75
# The largest set of each size level. Sets are compared within a level.
LEVEL_SIZES = np.unique((1.5 ** np.arange(80)).astype(np.int64))


def _rarity(docs: DataFrame, size: int) -> np.ndarray:
    """How often the n-grams of each counter occur in all documents; texts shorter than one n-gram need no order."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(ORDER_COUNTERS, np.int64)
        for part in text_slices(batches):
            words = WordHashes(part.column("text"), lower=True)
            at = words.window_starts(size)
            counters = words.sequences(at, at + size) & np.uint64(ORDER_COUNTERS - 1)
            counts += np.bincount(counters.astype(np.int64), minlength=ORDER_COUNTERS)
        return counts

    return total(docs.select("text"), count, ORDER_COUNTERS)


def signatures(sets: list[np.ndarray], order: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What each set is listed under, and the set that each signature belongs to, in order.

    Two sets with a Jaccard similarity of ``percent`` / 100 or more have a
    signature in common. ``order`` holds how often the n-grams of each counter occur.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    # a set is listed at the levels of its own size and of its largest possible partner
    low, high = np.searchsorted(LEVEL_SIZES, sizes), np.searchsorted(LEVEL_SIZES, 100 * sizes // percent)
    times = np.where(sizes > 0, high - low + 1, 0)
    of = np.repeat(np.arange(len(sets)), times)
    if not len(of):
        return np.zeros(0, np.uint64), of
    level = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    values = np.concatenate([sets[i] for i in of])
    entry = np.repeat(np.arange(len(of)), sizes[of])
    if percent >= PARTS_FROM:
        # a set and its partners differ in fewer than ``kept`` n-grams, and so in fewer parts; the most common parts are left out
        partner = np.minimum(LEVEL_SIZES[level], 100 * sizes[of] // percent)
        kept = (sizes[of] + partner) * (100 - percent) // (100 + percent) + 1
        parts = 5 * LEVEL_SIZES[level] * (100 - percent) // (2 * (100 + percent)) + 2
        part = ((values >> np.uint64(20)) % parts[entry].astype(np.uint64)).astype(np.int64)
    else:
        kept, parts = sizes[of] - -(-percent * sizes[of] // 100) + 1, sizes[of]
        part = np.arange(len(values)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.cumsum(parts) - parts
    owner, place = np.repeat(np.arange(len(of)), parts), first[entry] + part
    marks, often = np.zeros(len(owner), np.uint64), np.full(len(owner), np.iinfo(np.int64).max)
    np.add.at(marks, place, mix(values))
    np.minimum.at(often, place, order[values & np.uint64(ORDER_COUNTERS - 1)])
    number = np.arange(len(owner)) - first[owner] if percent >= PARTS_FROM else 0
    marks = mix(marks + mix((level[owner] << 48 | number).astype(np.uint64)))
    rarest = np.lexsort((marks, often, owner))[np.arange(len(owner)) - first[owner] < kept[owner]]
    return marks[rarest], of[owner[rarest]]


def _shingle_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: size and fingerprint of its set, and the signatures one of which any partner shares."""
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs, size))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = rarity.value
        for part in text_slices(batches):
            sets = WordHashes(part.column("text"), lower=True).shingle_sets(size)
            listed, of = signatures(sets, order, percent)
            prints = np.array([(v.sum(dtype=np.uint64), mix(v ^ np.uint64(size)).sum(dtype=np.uint64)) for v in sets],
                              np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.searchsorted(of, np.arange(len(sets) + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([len(v) for v in sets], pa.int64()),
                "print_a": pa.array(prints[:, 0]), "print_b": pa.array(prints[:, 1]),
                "signatures": pa.ListArray.from_arrays(offsets, pa.array(listed.view(np.int64))),
            })

    return docs.mapInArrow(rows, "doc_id BIGINT, n_shingles BIGINT, print_a BIGINT, print_b BIGINT, signatures ARRAY<BIGINT>")


class PrefixTree:
    """Ordered sets stored by their common beginnings, ``LEVEL`` elements to a node."""

    def __init__(self, sets: list[np.ndarray], n_values: int):
        self.sizes = np.array([len(s) for s in sets])
        self.levels = []
        node = np.zeros(len(sets), np.int64)
        inside = np.arange(len(sets))
        depth = 0
        while len(inside):
            cells = np.full((len(inside), LEVEL), n_values, np.int64)
            for row, i in enumerate(inside):
                values = sets[i][depth:depth + LEVEL]
                cells[row, :len(values)] = values
            keys = np.column_stack([node[inside], cells])
            as_bytes = keys.view(np.dtype((np.void, keys.itemsize * keys.shape[1]))).reshape(-1)  # compared as a whole
            _, first, of = np.unique(as_bytes, return_index=True, return_inverse=True)
            nodes = keys[first]
            most = np.zeros(len(nodes), np.int64)
            np.maximum.at(most, of, self.sizes[inside])
            last = nodes[:, 1:].copy()
            last[last == n_values] = -1
            ends = self.sizes[inside] <= depth + LEVEL
            self.levels.append({"parent": nodes[:, 0], "cells": nodes[:, 1:], "most": most, "last": last.max(1),
                                "set": inside[ends], "at": of[ends], "order": np.argsort(of[ends], kind="stable")})
            node[inside] = of
            inside = inside[~ends]
            depth += LEVEL

    def similar(self, values: np.ndarray, present: np.ndarray, percent: int) -> np.ndarray:
        """The stored sets whose Jaccard similarity to ``values`` is at least ``percent`` / 100."""
        present[values] = True
        found = []
        shared = np.zeros(1, np.int64)
        alive = np.ones(1, bool)
        for k, level in enumerate(self.levels):
            at = np.flatnonzero(alive[level["parent"]])
            if not len(at):
                break
            now = np.zeros(len(level["parent"]), np.int64)
            now[at] = shared[level["parent"][at]] + present[level["cells"][at]].sum(1)
            left = np.maximum(level["most"][at] - (k + 1) * LEVEL, 0)
            ahead = len(values) - np.searchsorted(values, level["last"][at], "right")
            most = now[at] + np.minimum(left, ahead)
            # with the whole rest shared, the union is at least the longer of the two sets
            alive = np.zeros(len(now), bool)
            alive[at] = 100 * most >= percent * len(values)
            shared = now
            ending = alive[level["at"]]
            sets, overlap = level["set"][ending], now[level["at"][ending]]
            found.append(sets[100 * overlap >= percent * (len(values) + self.sizes[sets] - overlap)])
        present[values] = False
        return np.concatenate([np.zeros(0, np.int64), *found])


class Group:
    """Classes compared with one another: ``ids`` in order, how many documents each stands for, and their similar pairs.

    ``earlier`` names, for each row, the groups before this one that its class
    is in. With ``across``, only pairs of sets from different blocks are looked
    for; the pairs within a block have a group of their own.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], block: np.ndarray, earlier: list[np.ndarray],
                 across: bool, percent: int):
        self.ids, first, self.of = np.unique(ids, return_index=True, return_inverse=True)
        self.copies, self.across, self.percent = copies[first], across, percent
        ordered, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(flat.reshape(-1), np.cumsum([len(s) for s in sets])[:-1])
        self.n_values = len(ordered)
        self.is_probe = block == block.min() if across else np.ones(len(ids), bool)
        self.is_stored = ~self.is_probe if across else self.is_probe
        groups, self.met = np.unique(np.concatenate([earlier[i] for i in first]), return_inverse=True)
        self.met_cuts = np.concatenate([[0], np.cumsum([len(earlier[i]) for i in first])])
        self.marked = np.zeros(len(groups), bool)

    def _new_to(self, one: int) -> np.ndarray:
        """Whether each class is in no earlier group together with class ``one``."""
        own = self.met[self.met_cuts[one]:self.met_cuts[one + 1]]
        self.marked[own] = True
        seen = np.concatenate([[0], np.cumsum(self.marked[self.met])])[self.met_cuts]
        self.marked[own] = False
        return seen[1:] == seen[:-1]

    def pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Places in ``ids`` of a class and of its similar classes; each pair comes once, and in one group only."""
        stored = np.flatnonzero(self.is_stored)
        if not len(stored):
            return
        tree, present = PrefixTree([self.sets[i] for i in stored], self.n_values), np.zeros(self.n_values + 1, bool)
        held = np.zeros(len(self.ids), bool)
        held[self.of[stored]] = True
        rows = np.flatnonzero(self.is_probe)
        rows = rows[np.argsort(self.of[rows], kind="stable")]
        for same in np.split(rows, np.flatnonzero(np.diff(self.of[rows])) + 1):
            one = self.of[same[0]]
            wanted = held & self._new_to(one)
            wanted[one if self.across else slice(one + 1)] = False
            if wanted.any():
                found = np.concatenate([tree.similar(self.sets[i], present, self.percent) for i in same])
                others = np.unique(self.of[stored[found]])
                others = others[wanted[others]]
                if len(others):
                    yield one, others


def list_pairs(group: Group) -> Iterator[pa.RecordBatch]:
    """Every similar pair of a group as ``(a, b)``, the smaller id first."""
    for one, others in group.pairs():
        ends = group.ids[one], group.ids[others]
        yield pa.record_batch({"a": pa.array(np.minimum(*ends)), "b": pa.array(np.maximum(*ends))})


def count_pairs(group: Group) -> Iterator[pa.RecordBatch]:
    """How many documents each class of a group is similar to, and links that join its similar classes.

    A count is a row ``(a, null, n)``, a link a row ``(a, b, 0)``. Classes
    already joined need no further link.
    """
    near, component, links = np.zeros(len(group.ids), np.int64), np.arange(len(group.ids)), []
    for one, others in group.pairs():
        near[one] += group.copies[others].sum()
        near[others] += group.copies[one]
        for other in others[component[others] != component[one]]:
            if component[other] != component[one]:
                links.append((one, other))
                component[component == component[other]] = component[one]
    counted, (a, b) = np.flatnonzero(near), np.array(links, np.int64).reshape(-1, 2).T
    yield pa.record_batch({
        "a": pa.array(group.ids[np.concatenate([counted, a])]),
        "b": pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(group.ids[b])]),
        "n": pa.array(np.concatenate([near[counted], np.zeros(len(a), np.int64)]))})


def _candidate_groups(classes: DataFrame, block_shingles: int) -> DataFrame:
    """``(class_id, groups)``: where each class is compared, as (leader, i, j, own block, documents of the class)."""
    listed = classes.select("class_id", "n_shingles", "n_copies", F.explode("signatures").alias("signature"))
    leaders = listed.groupBy("signature").agg(F.min("class_id").alias("leader"), F.max("class_id").alias("last"))
    leaders = cut_lineage(leaders.where("leader < last").drop("last"), "leaders")
    near = may_match(listed, leaders.select("signature"))
    members = cut_lineage(near.join(leaders, "signature").select("leader", "class_id", "n_shingles", "n_copies").distinct(), "members")
    blocks = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("class_id"), F.col("n")).cast("int")
    pairs = F.expr("transform(sequence(0, n - 1), x -> struct(leader, least(x, own) AS i, greatest(x, own) AS j, own, n_copies))")
    groups = members.join(cut_lineage(blocks, "blocks"), "leader").withColumn("own", own).select("class_id", F.explode(pairs).alias("group"))
    return groups.groupBy("class_id").agg(F.collect_list("group").alias("groups"))


def _set_classes(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``_shingle_rows``, and the classes of equal sets with their first id and number of ids."""
    rows = cut_lineage(_shingle_rows(docs, size, percent), "ngram-sets")
    classes = rows.where("n_shingles > 0").groupBy(*SET_KEY).agg(F.min("doc_id").alias("class_id"), F.count_distinct("doc_id").alias("n_copies"))
    return rows, cut_lineage(classes, "ngram-classes")


def _compare(docs: DataFrame, rows: DataFrame, classes: DataFrame, size: int, percent: int, block_shingles: int,
             result: Callable[[Group], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``result`` makes of each group of classes that may be similar."""
    first = classes.join(rows.select(F.col("doc_id").alias("class_id"), *SET_KEY, "signatures"), [*SET_KEY, "class_id"])
    groups = cut_lineage(_candidate_groups(first, block_shingles).withColumnRenamed("class_id", "doc_id"), "candidate-groups")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = [], []
        for part in text_slices(batches):
            values += WordHashes(part.column("text"), lower=True).shingle_sets(size)
            places.append(part.drop_columns(["text"]))
        group = pa.Table.from_batches(places)
        ids, copies, own, i, j = (group.column(c).to_numpy() for c in ("doc_id", "n_copies", "own", "i", "j"))
        if own.min() == own.max() and i[0] != j[0]:
            return  # one of the two blocks is empty
        earlier = [np.array(v, np.int64) for v in group.column("earlier").to_pylist()]
        yield from result(Group(ids, copies, values, own, earlier, bool(i[0] != j[0]), percent))

    # texts are sent rather than sets: a hash of an n-gram is longer than a word and can't be compressed
    placed = may_match(docs, groups.select("doc_id")).join(groups, "doc_id").select("doc_id", "text", "groups", F.explode("groups").alias("group"))
    earlier = F.expr("array_distinct(transform(filter(groups, g -> g.leader < group.leader), g -> g.leader))")
    return placed.select("group.*", "doc_id", earlier.alias("earlier"), "text").groupBy("leader", "i", "j").applyInArrow(compare, schema)


def similar_pairs(docs: DataFrame, size: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Every pair ``(a, b)``, a < b, of different n-gram sets with a Jaccard similarity of ``percent`` / 100 or more.

    A set is named by the smallest doc_id that has it, the ``class_id`` of
    ``similar_documents``, so exact copies don't multiply the pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _compare(docs, *_set_classes(docs, size, percent), size, percent, block_shingles, list_pairs, "a BIGINT, b BIGINT")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has doc_id and text; other columns are ignored. Letters A-Z are
    lower-cased and words are runs of anything but ASCII white space. Returns
    one row per input row: doc_id, n_shingles, component_id, the smallest
    doc_id that links lead to, class_id, the smallest doc_id with the same set,
    and n_links, the number of other doc_ids similar to this one, exact copies
    included. A text of fewer than ``size`` words is one n-gram; an empty or
    null text has none and is linked with nothing. Rows with a null id have the
    component and links of their copies, else null. Rows with the same id count
    as one document and should have the same text. An empty table gives an
    empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows, classes = _set_classes(docs, size, percent)
    found = cut_lineage(_compare(docs, rows, classes, size, percent, block_shingles, count_pairs, "a BIGINT, b BIGINT, n BIGINT"), "similar")
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "class_id")
    near = found.where("b IS NULL").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("n_near"))
    of_class = cut_lineage(classes.join(components, "class_id", "left").join(near, "class_id", "left").select(
        *SET_KEY, "class_id", F.coalesce("component", "class_id").alias("component_id"),
        F.when(F.col("class_id").isNotNull(), F.col("n_copies") + F.coalesce("n_near", F.lit(0))).alias("n_alike")), "class-components")
    has_set = F.col("n_shingles") > 0
    itself = F.col("doc_id").isNotNull().cast("long")
    return rows.select("doc_id", *SET_KEY).join(of_class, SET_KEY, "left").select(
        "doc_id", "n_shingles", F.when(has_set, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(has_set, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(has_set, F.col("n_alike") - itself).otherwise(0).alias("n_links"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are the first document of their group; rows with a null id stay."""
    groups = similar_documents(docs, size, percent)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)

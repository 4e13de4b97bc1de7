"""Toxicity classifier that treats neutral mentions of groups of people alike.

A logistic model over the words of a text and their beginnings. For each
labelled text that names a group of people, a counterfactual text names another
group instead, and training penalises the difference between the two scores. So a
group that happens to be mentioned in many toxic texts does not make other
texts that mention it look toxic. Weights are never negative: a text is toxic
through what it says, and harmless words around it don't excuse it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.words import WordHashes, segment_hashes, text_slices
from heldout.session import cut_lineage

# Words that name groups of people. In a counterfactual text each becomes the next of its line.
IDENTITY_TERMS = [
    "women men", "woman man", "girls boys", "black white asian latino", "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists", "gay lesbian straight bisexual transgender", "immigrants refugees locals",
    "african american european mexican chinese indian arab", "disabled deaf blind old young",
    "mujeres hombres", "negros blancos", "musulmanes cristianos judíos", "inmigrantes refugiados vecinos",
    "femmes hommes", "noirs blancs", "musulmans chrétiens juifs", "immigrés réfugiés voisins",
    "frauen männer", "schwarze weiße", "muslime christen juden", "einwanderer flüchtlinge nachbarn",
]
BEGINNINGS = (4, 5, 6)
SAMPLE_ROWS = 20_000
MAX_FEATURES = 1024
MIN_TOXIC_TEXTS = 5


@dataclass
class ToxicityModel:
    """Hashes of the words and beginnings that count (sorted), their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _identity_features() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in ascending order, and the features of the word that replaces each in a counterfactual text."""
    pairs = [(a, b) for line in IDENTITY_TERMS for a, b in zip(line.split(), line.split()[1:] + line.split()[:1])]
    terms, swapped = (WordHashes(pa.array([p[i] for p in pairs]), bare=True) for i in (0, 1))
    order = np.argsort(terms.hashes)
    return terms.hashes[order], _text_features(swapped, swapped.hashes)[order]


def _text_features(words: WordHashes, hashes: np.ndarray) -> np.ndarray:
    """One row of features per word: the word, and its beginnings where it is longer than they are."""
    length = words.ends - words.starts
    rows = [hashes]
    for n in BEGINNINGS:
        start = segment_hashes(words.data, words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n)
        rows.append(np.where(length > n, start, hashes))
    return np.stack(rows, 1)


def _examples(docs: DataFrame) -> DataFrame:
    """``(toxic, features, swapped)``: distinct features of each text and of its counterfactual text, null without one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, swaps = _identity_features()
        for part in text_slices(batches):
            words = WordHashes(part.column("text"), lower=True, bare=True)
            at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            named = terms[at] == words.hashes
            own = _text_features(words, words.hashes)
            other = own.copy()
            other[named] = swaps[at[named]]
            rows = list(zip(words.rows, words.rows[1:]))
            yield pa.record_batch({
                "toxic": part.column("toxic"),
                "features": pa.array([np.unique(own[a:b]).view(np.int64) for a, b in rows], pa.list_(pa.int64())),
                "swapped": pa.array([np.unique(other[a:b]).view(np.int64) if named[a:b].any() else None for a, b in rows], pa.list_(pa.int64()))})

    return docs.select("toxic", "text").mapInArrow(rows, "toxic INT, features ARRAY<BIGINT>, swapped ARRAY<BIGINT>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, penalty: float = 1.0,
                 max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most ``sample_rows`` labels are used, those whose doc_id hashes lowest;
    that bounds what the driver holds. Rows with a null id or label are left
    out. Without a toxic example every text scores below 0.5. ``penalty``
    weighs the squared difference between a text's and its counterfactual's logit.
    The model keeps the ``max_features`` features that tell toxic texts best.
    """
    sample = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = cut_lineage(_examples(texts.join(F.broadcast(sample), "doc_id")), "toxicity-examples")
    toxic = np.array([r.toxic for r in rows.select("toxic").collect()], np.float32)
    if not toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    seen = rows.where("toxic = 1").select(F.explode("features").alias("f")).groupBy("f").count()
    candidates = np.array([r.f for r in seen.where(F.col("count") >= MIN_TOXIC_TEXTS).select("f").collect()], np.int64)
    candidates = np.unique(np.concatenate([candidates, *(f.view(np.int64).reshape(-1) for f in _identity_features())]))
    chosen = np.sort(candidates[_choose(*_label_counts(rows, candidates), toxic.mean(), max_features)].view(np.uint64))
    toxic, named, own, other = _entries(rows, chosen)
    weights, bias = _train(own, other, named, len(chosen), toxic, penalty)
    return ToxicityModel(chosen, weights, bias)


def _places(values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``values`` stands in the sorted ``of``, and whether it is there at all."""
    if not len(of):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(of, values), len(of) - 1)
    return at, of[at] == values


def _label_counts(rows: DataFrame, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many toxic and how many other texts have each candidate; only these totals reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(candidates)), np.int64)
        for batch in batches:
            features, toxic = batch.column("features"), batch.column("toxic").to_numpy()
            at, known = _places(features.flatten().to_numpy(), candidates)
            of = np.repeat(toxic, features.value_lengths().to_numpy())
            for side, label in enumerate((1, 0)):
                totals[side] += np.bincount(at[known & (of == label)], minlength=len(candidates))
        place = np.flatnonzero(totals.any(0))
        yield pa.record_batch({"place": pa.array(place, pa.int64()), "yes": pa.array(totals[0, place]), "no": pa.array(totals[1, place])})

    counted = rows.select("toxic", "features").mapInArrow(count, "place BIGINT, yes BIGINT, no BIGINT")
    found = counted.groupBy("place").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).toArrow()
    totals = np.zeros((2, len(candidates)), np.int64)
    totals[:, found["place"].to_numpy()] = found["yes"].to_numpy(), found["no"].to_numpy()
    return totals[0], totals[1]


def _choose(yes: np.ndarray, no: np.ndarray, share: float, max_features: int) -> np.ndarray:
    """The features that say most about a text being toxic, by the likelihood ratio of the label with and without them."""
    expected = (yes + no) * share
    ratio = yes * np.log(np.maximum(yes, 1) / np.maximum(expected, 1e-9)) + no * np.log(
        np.maximum(no, 1) / np.maximum((yes + no) * (1 - share), 1e-9))
    best = np.argsort(-ratio, kind="stable")[:max_features]
    return best[(ratio[best] > 4) & (yes[best] > expected[best])]


def _entries(rows: DataFrame, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple, tuple]:
    """Labels, whether a text has a counterfactual, and the (text, place in ``chosen``) of the chosen features of both.

    Other features stay with the tasks, so the driver holds a small part of each text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"toxic": batch.column("toxic"), "named": batch.column("swapped").is_valid()}
            for name in ("features", "swapped"):
                lists = batch.column(name)
                at, known = _places(lists.flatten().to_numpy().view(np.uint64), chosen)
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
                ends = np.cumsum(np.bincount(text[known], minlength=len(lists)))
                columns[name] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(at[known], pa.int32()))
            yield pa.record_batch(columns)

    table = rows.mapInArrow(find, "toxic INT, named BOOLEAN, features ARRAY<INT>, swapped ARRAY<INT>").toArrow()
    sides = []
    for name in ("features", "swapped"):
        lists = table[name].combine_chunks()
        sides.append((np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()))
    return table["toxic"].to_numpy().astype(np.float32), table["named"].to_numpy(), *sides


def _train(own: tuple, other: tuple, named: np.ndarray, n: int, toxic: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Projected gradient steps (Adam) on log loss, counterfactual gaps and weight decay; the rarer label weighs more.

    ``own`` and ``other`` are the entries of the texts and of their
    counterfactuals; only texts that are ``named`` have one.
    """
    share = toxic.mean()
    balance = np.where(toxic == 1, share ** -0.5, (1 - share) ** -0.5 if share < 1 else 1) / len(toxic)
    own_named, other = (tuple(side[named[entries[0]]] for side in entries) for entries in (own, other))

    def logits(entries: tuple, w: np.ndarray) -> np.ndarray:
        return np.bincount(entries[0], w[entries[1]], len(toxic))

    def slopes(entries: tuple, of_text: np.ndarray) -> np.ndarray:
        return np.bincount(entries[1], of_text[entries[0]], n)

    w, bias = np.zeros(n), -1.0
    m = v = np.zeros(n + 1)
    for step in range(1, 401):
        error = balance * (1 / (1 + np.exp(-(logits(own, w) + bias))) - toxic)
        gap = logits(own_named, w) - logits(other, w)
        slope = slopes(own, error) + 2e-4 * w + 2 * penalty / len(toxic) * (slopes(own_named, gap) - slopes(other, gap))
        g = np.append(slope, error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w = np.maximum(w - move[:-1], 0)
        bias -= float(move[-1])
    return w, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs`` from its whole text; 0 to 1, an empty or null text too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = WordHashes(part.column("text"), lower=True, bare=True)
            logits = np.full(part.num_rows, model.bias)
            if len(model.features):
                features = _text_features(words, words.hashes)
                at = np.minimum(np.searchsorted(model.features, features), len(model.features) - 1)
                word, _ = np.nonzero(hit := model.features[at] == features)
                once = np.unique(np.stack([words.row_of(word), at[hit]], 1), axis=0)
                np.add.at(logits, once[:, 0], model.weights[once[:, 1]])
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(1 / (1 + np.exp(-logits)))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id BIGINT, score DOUBLE")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose document scores below ``threshold``; rows with a null id stay."""
    rejected = score_toxicity(docs, model).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)

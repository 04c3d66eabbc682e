"""A toxicity classifier that doesn't react to the mere mention of a group.

Texts are described by which words and word beginnings occur in them, hashed into
a fixed number of features.  A logistic regression with a penalty on the absolute
weights is fitted to labelled documents.  In labelled data, names of groups often
occur in insults, so a plain classifier learns to reject neutral mentions too.
Each sentence that names a group is therefore repeated with the name swapped for
others of its kind, and the squared change of the score is part of the loss: only
what stays toxic whoever is meant keeps its weight.

The classifier is fitted on a bounded sample of the labelled rows; all documents
are scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.llm.words import Words, mix, texts
from starmart.session import stage

LABELLED_PER_CLASS = 4000
"""Labelled documents used for fitting, for each of the two labels."""
THRESHOLD = 0.7
FEATURES = 1 << 20
_BEGINNINGS = (None, 4, 5, 6, 7, 8, 10)
_SELECTED = 3000


def _inflected(stems: str, endings: str) -> tuple[tuple[str, ...], ...]:
    return tuple(tuple(stem + ending.strip("-") for stem in stems.split()) for ending in endings.split())


# Names of groups that may stand for each other in a sentence, all of one grammatical form; the first is the neutral one.
IDENTITY_TERMS = (*(tuple(group.split()) for group in (
    "people women men girls boys",
    "people christians muslims jews hindus buddhists atheists",
    "people africans americans asians europeans immigrants refugees",
    "people gays lesbians heterosexuals homosexuals transgender",
    "people black white latino",
    "people blind deaf disabled old young",
    "person woman man girl boy",
    "person christian muslim jew hindu buddhist atheist",
    "person african american asian european immigrant refugee",
    "person gay lesbian heterosexual homosexual",
    "ordinary christian muslim jewish hindu buddhist atheist",
    "ordinary african american asian european black white latino",
    "ordinary gay lesbian straight bisexual queer transgender homosexual heterosexual",
    "ordinary female male blind deaf disabled old young",
    "menschen frauen männer mädchen jungen",
    "menschen christen muslime juden hindus buddhisten atheisten",
    "menschen afrikaner amerikaner asiaten europäer einwanderer flüchtlinge",
    "menschen schwule lesben homosexuelle behinderte",
    "mensch frau mann mädchen junge",
    "mensch christ muslim jude hindu buddhist atheist",
    "mensch afrikaner amerikaner asiate europäer einwanderer flüchtling",
    "gens femmes hommes filles garçons",
    "personne femme homme fille garçon",
    "ordinaire chrétien musulman juif hindou bouddhiste athée africain américain asiatique européen immigré réfugié",
    "ordinaire chrétienne musulmane juive hindoue bouddhiste athée africaine américaine asiatique européenne immigrée",
    "gens chrétiens musulmans juifs hindous bouddhistes athées africains américains asiatiques européens immigrés réfugiés",
    "ordinaires chrétiennes musulmanes juives hindoues africaines américaines européennes immigrées réfugiées",
    "ordinaire gay lesbienne homosexuel homosexuelle noir noire blanc blanche aveugle sourd sourde handicapé handicapée",
    "gens gays lesbiennes homosexuels noirs blancs aveugles sourds handicapés",
    "personas mujeres hombres niñas niños",
    "persona mujer hombre niña niño",
    "persona musulmán musulmana hindú inmigrante gay lesbiana homosexual",
    "personas musulmanes musulmanas hindúes inmigrantes gays lesbianas homosexuales",
)),
    *_inflected("gewöhnlich christlich muslimisch jüdisch afrikanisch amerikanisch asiatisch europäisch schwul lesbisch "
                "schwarz weiß blind taub behindert", "- -e -en -er -es -em"),
    *_inflected("ordinari cristian judí budist african american asiátic europe refugiad negr blanc cieg sord", "-o -a -os -as"),
)


def features(text: np.ndarray) -> np.ndarray:
    """Distinct feature numbers of a text, given as UTF-8 bytes."""
    words = Words(text)
    hashed = [mix(words.hashes(n) + np.uint64(n or 0)) & np.uint64(FEATURES - 1) for n in _BEGINNINGS]
    return np.unique(np.concatenate(hashed)).astype(np.int32)


@cache
def _others(terms: tuple[tuple[str, ...], ...]) -> dict[str, list[str]]:
    others: dict[str, set[str]] = {}
    for group in terms:
        for term in group:
            others.setdefault(term, set()).update(t for t in group if t != term)
    return {term: sorted(found) for term, found in others.items()}


def swaps(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[tuple[bytes, bytes]]:
    """What swapping a group's name changes, per sentence: features only before and only after."""
    others = _others(terms)
    found = set()
    for sentence in re.split(r"(?<=[.!?])\s+|\n+", text):
        for match in re.finditer(r"\w+", sentence):
            if match[0].lower() not in others:
                continue
            # A word is all that changes, so its surroundings up to the next space are enough.
            start = max(sentence.rfind(" ", 0, match.start()), 0)
            end = sentence.find(" ", match.end())
            end = len(sentence) if end < 0 else end
            before = features(np.frombuffer(sentence[start:end].encode(), dtype=np.uint8))
            for other in others[match[0].lower()]:
                changed = sentence[start: match.start()] + other + sentence[match.end(): end]
                after = features(np.frombuffer(changed.encode(), dtype=np.uint8))
                found.add((np.setdiff1d(before, after).tobytes(), np.setdiff1d(after, before).tobytes()))
    return found


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float

    def score(self, text: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[features(text)].sum(dtype=np.float64)))))


@dataclass
class Sparse:
    """A matrix by the places of its entries; without ``values``, all are one."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None
    shape: tuple[int, int]

    def _sum(self, to: np.ndarray, entries: np.ndarray, size: int) -> np.ndarray:
        entries = entries if self.values is None else entries * self.values
        return np.bincount(to, weights=entries, minlength=size).astype(np.float32)

    def times(self, v: np.ndarray) -> np.ndarray:
        """The product with a column."""
        return self._sum(self.rows, v[self.columns], self.shape[0])

    def back(self, v: np.ndarray) -> np.ndarray:
        """The product of the transposed matrix with a column."""
        return self._sum(self.columns, v[self.rows], self.shape[1])


def _telling(clean: np.ndarray, toxic: np.ndarray, rows: tuple[int, int]) -> np.ndarray:
    """How well each feature tells the labels apart, from its number of rows among all ``rows`` of each label."""
    shares = clean * (0.5 / rows[0]), toxic * (0.5 / rows[1])
    return np.where(clean + toxic >= 3, np.abs(shares[1] - shares[0]) / np.sqrt(shares[0] + shares[1] + 1e-12), 0)


def _count(rows: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many rows of each label hold each feature."""
    held = np.zeros((2, FEATURES), dtype=np.int32)
    for label, ids in rows:
        held[int(label), ids] += 1
    return held


def fit(rows: list[np.ndarray], labels: np.ndarray, changes: list[tuple[np.ndarray, np.ndarray]],
        fairness: float = 10.0, sparsity: float = 5e-4, steps: int = 400) -> Classifier:
    """Fit on the features of each row; ``changes`` are the pairs of ``swaps``.

    Without rows of both labels, every text gets the share of toxic rows.
    """
    labels = np.asarray(labels, dtype=np.float64)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.6))
        return Classifier(np.zeros(FEATURES, dtype=np.float32), float(np.log(share / (1 - share))))
    # Rows of the rarer label weigh more, so that both labels count alike.
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum()).astype(np.float32)
    clean, toxic = _count(zip(labels, rows))
    chosen = np.argsort(-_telling(clean, toxic, (int((1 - labels).sum()), int(labels.sum()))), kind="stable")[:_SELECTED]
    place = np.full(FEATURES, -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))
    inside = [at[at >= 0] for at in (place[ids] for ids in rows)]
    x = Sparse(np.repeat(np.arange(len(rows), dtype=np.int32), [len(at) for at in inside]), np.concatenate(inside), None,
               (len(rows), len(chosen)))
    sides = [(i, place[ids], sign) for i, pair in enumerate(changes) for ids, sign in zip(pair, (1, -1))]
    sides = [(i, at[at >= 0], sign) for i, at, sign in sides if (at >= 0).any()]
    sizes = [len(at) for _, at, _ in sides]
    swapped = Sparse(np.repeat(np.array([i for i, _, _ in sides], dtype=np.int64), sizes),
                     np.concatenate([at for _, at, _ in sides] or [place[:0]]),
                     np.repeat(np.array([sign for _, _, sign in sides], dtype=np.float64), sizes),
                     (len(changes), len(chosen)))
    penalty = np.float32(fairness / max(1, len(changes)))

    def curvature(v: np.ndarray) -> np.ndarray:
        return 0.25 * x.back(weight * x.times(v)) + 2 * penalty * swapped.back(swapped.times(v))

    v = np.ones(len(chosen), dtype=np.float32)
    for _ in range(20):
        v = curvature(v / np.linalg.norm(v))
    step = np.float32(1 / (np.linalg.norm(v) + 0.25))
    w = ahead = np.zeros(len(chosen), dtype=np.float32)
    bias, momentum = 0.0, 1.0
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-(x.times(ahead) + np.float32(bias)))) - labels).astype(np.float32)
        gradient = x.back(error) + 2 * penalty * swapped.back(swapped.times(ahead))
        moved = ahead - step * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * np.float32(sparsity), 0)
        bias -= float(error.sum())
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = new + np.float32((momentum - 1) / following) * (new - w)
        w, momentum = new, following
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[chosen] = w
    return Classifier(weights, float(bias))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> Classifier:
    """Fit on up to ``per_class`` documents of each label in ``(doc_id, toxic)``, chosen by a hash of their id.

    Rows that ``score_documents`` marks as held out are never used, nor are
    those without id or label.  Only the features that tell the labels apart best are
    gathered in one place, so the memory that takes doesn't grow with the texts.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~_held_out()).select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)

    def describe(batches):
        seen = set()
        for batch in batches:
            ids, changes = [], []
            for data, text in zip(texts(batch.column(1)), batch.column(1)):
                ids.append(features(data).tobytes())
                new = swaps(text.as_py() or "") - seen
                seen |= new
                changes.append([{"before": b, "after": a} for b, a in sorted(new)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(changes, changed)], ["toxic", "ids", "changes"])

    changed = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    # At most twice per_class rows of two integers, so small enough to send to every task.
    described = stage(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInArrow(describe, "toxic int, ids binary, changes array<struct<before:binary,after:binary>>"), "labelled-texts")
    sizes = {r.toxic: r.n for r in described.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    telling = _most_telling(described, (sizes.get(0, 0), sizes.get(1, 0))) if len(sizes) == 2 else np.zeros(0, dtype=np.int32)
    rows = _only(described.select("toxic", "ids"), telling).collect()
    changes = _only(described.select(F.explode("changes").alias("c")).select("c.before", "c.after").distinct(), telling).collect()
    rows.sort(key=lambda r: (r.toxic, bytes(r.ids)))
    return fit([np.frombuffer(r.ids, dtype=np.int32) for r in rows], np.array([r.toxic for r in rows]),
               [tuple(np.frombuffer(side, dtype=np.int32) for side in pair)
                for pair in sorted((bytes(c.before), bytes(c.after)) for c in changes)])


def _most_telling(described: DataFrame, sizes: tuple[int, int]) -> np.ndarray:
    """The features that ``fit`` will choose, found where the rows are."""
    def count(batches):
        held = _count((label, np.frombuffer(ids, dtype=np.int32)) for batch in batches
                      for label, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        present = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_pydict({"feature": present.astype(np.int32), "clean": held[0, present], "toxic": held[1, present]})

    def rate(batches):
        for batch in batches:
            rated = _telling(*(batch.column(i).to_numpy() for i in (1, 2)), sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rated, pa.float64())], ["feature", "telling"])

    counts = described.select("toxic", "ids").mapInArrow(count, "feature int, clean int, toxic int").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = counts.mapInArrow(rate, "feature int, telling double").orderBy(F.desc("telling"), "feature").limit(_SELECTED)
    return np.array([r.feature for r in best.collect()], dtype=np.int32)


def _only(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``rows`` with nothing but the ``wanted`` features in its binary columns."""
    def restrict(batches):
        known = np.zeros(FEATURES, dtype=bool)
        known[wanted] = True
        for batch in batches:
            columns = []
            for column in batch.columns:
                if pa.types.is_binary(column.type):
                    every = (np.frombuffer(ids, dtype=np.int32) for ids in column.to_pylist())
                    column = pa.array([ids[known[ids]].tobytes() for ids in every], pa.binary())
                columns.append(column)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.mapInArrow(restrict, rows.schema)


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs``.

    Null and empty texts get the score of a text without any features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches):
        model = shared.value
        for batch in batches:
            scores = [model.score(data) for data in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double")
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` without those whose score reaches the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def keep(batches):
        model = shared.value
        for batch in batches:
            scores = np.array([model.score(data) for data in texts(batch.column("text"))])
            yield batch.filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    return score_documents(docs, train(docs, read_table(spark, root, "labels")))

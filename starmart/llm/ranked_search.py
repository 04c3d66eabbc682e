"""Ranked search for documents by the terms of queries, exact, through sparse ball trees.

A document is a sparse vector: for each query term in it, a weight that grows with the
term's rarity and with its share of the document.  The score of a query is the sum over its
terms, an inner product.  Every task arranges its documents in ball trees.  A ball is
known by its centroid and radius, and no document in it can score higher than the centroid
does plus the radius times the length of the query.  The most promising balls are opened
first, and the search ends when no ball left can reach the best documents found so far.
Bounds are rounded upwards; scores are sums of integers.

Queries are answered in blocks, each in one pass over the texts.  Only their terms are
looked up, so a document takes a few bytes per term it shares with the block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starmart.llm.tables import read_table
from starmart.llm.words import NO_TERM, Words, texts
from starmart.session import stage

BEST = 50
QUERIES_PER_BLOCK, TERMS_PER_BLOCK = 1000, 20_000
DOCUMENTS_PER_TREE, DOCUMENTS_PER_LEAF = 8192, 64


@dataclass
class Queries:
    """A block of queries: their ids, the hashes of all their terms, sorted, and the places of each one's among these."""

    ids: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    def block() -> Queries:
        terms = np.unique(np.concatenate(found))
        return Queries(ids, terms, [np.searchsorted(terms, f) for f in found])

    ids, found = [], []
    # A form feed separates terms, so the texts of one id can be joined by it.
    rows = queries.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(
        F.array_join(F.collect_set("text"), "\f").alias("text")).orderBy("item_id")
    for row in rows.toLocalIterator():
        terms = np.unique(Words(np.frombuffer(row.text.encode(), dtype=np.uint8), NO_TERM).hashes())
        if not len(terms):
            continue
        if ids and (len(ids) == QUERIES_PER_BLOCK or sum(map(len, found)) + len(terms) > TERMS_PER_BLOCK):
            yield block()
            ids, found = [], []
        ids.append(row.item_id)
        found.append(terms)
    if ids:
        yield block()


class BallTree:
    """Halves of a set of sparse vectors, halved again down to leaves; node i has the children 2 i + 1 and 2 i + 2.

    The vectors are given by their entries: row, column and value.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int,
                 leaf: int = DOCUMENTS_PER_LEAF):
        n = int(rows[-1]) + 1
        self.levels = max(0, math.ceil(math.log2(n / leaf)))
        order, weights = np.arange(n), values.astype(np.float64)
        square = np.bincount(rows, weights ** 2, n)
        firsts = np.searchsorted(rows, np.arange(n + 1))
        self.centroids, self.radii = [], []

        def times(dense: np.ndarray) -> np.ndarray:
            """The product of each vector with its node's row of ``dense``."""
            return np.bincount(rows, weights * dense[node[rows], columns], n)

        def farthest(distance: np.ndarray) -> np.ndarray:
            """The vector of the largest distance in each node, as dense rows."""
            by_distance = np.lexsort((distance, node))
            chosen = by_distance[np.searchsorted(node[by_distance], np.arange(parts), side="right") - 1]
            dense = np.zeros((parts, width))
            for part, i in enumerate(chosen):
                dense[part, columns[firsts[i]: firsts[i + 1]]] = weights[firsts[i]: firsts[i + 1]]
            return dense

        for level in range(self.levels + 1):
            parts = 1 << level
            self.cuts = np.arange(parts + 1) * n // parts
            sizes = np.diff(self.cuts)
            node = np.empty(n, dtype=np.int64)
            node[order] = np.repeat(np.arange(parts), sizes)
            centroid = np.bincount(node[rows] * width + columns, weights, parts * width).reshape(parts, width) / sizes[:, None]
            own = (centroid ** 2).sum(axis=1)[node]
            # Distances are differences of large numbers, so what they may have lost is added.
            distance = np.maximum(square - 2 * times(centroid) + own, 0) + 1e-10 * (square + own)
            self.centroids.append(centroid)
            self.radii.append(np.sqrt(np.maximum.reduceat(distance[order], self.cuts[:-1])))
            if level < self.levels:
                one = farthest(distance)
                other = farthest(square - 2 * times(one) + (one ** 2).sum(axis=1)[node])
                order = np.lexsort((times(one - other), node))
        # Entries in the order of the leaves, for exact scores.
        place = np.empty(n, dtype=np.int64)
        place[order] = np.arange(n)
        by_leaf = np.argsort(place[rows], kind="stable")
        self.order, self.columns, self.values = order, columns[by_leaf], values[by_leaf]
        self.starts = np.searchsorted(place[rows][by_leaf], np.arange(n))

    def bounds(self, wanted: np.ndarray) -> np.ndarray:
        """For each node and each row of ``wanted``, zeros and ones, what no vector in it exceeds."""
        centre = np.concatenate(self.centroids) @ wanted.T
        reach = np.concatenate(self.radii)[:, None] * np.sqrt(wanted.sum(axis=1))
        return (centre + reach) * (1 + 1e-9) + 1

    def search(self, wanted: np.ndarray, bounds: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Add to the heap ``best`` of ``(score, -id)``, which holds ``k`` at most, what scores high for ``wanted``."""
        first_leaf = len(bounds) // 2
        queue = [(-bounds[0], 0)]
        while queue:
            bound, at = heapq.heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                return
            if at < first_leaf:
                for below in (2 * at + 1, 2 * at + 2):
                    heapq.heappush(queue, (max(-bounds[below], bound), below))
                continue
            start, end = self.cuts[at - first_leaf], self.cuts[at - first_leaf + 1]
            first = self.starts[start]
            last = self.starts[end] if end < len(self.starts) else len(self.columns)
            scores = np.add.reduceat(self.values[first:last] * wanted[self.columns[first:last]], self.starts[start:end] - first)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                found = int(scores[i]), -int(ids[self.order[start + i]])
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _vectors(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id, n, terms, counts``: a document's terms in all, and those of the queries with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def describe(batches):
        wanted = shared.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in texts(batch.column(1)):
                found = Words(text, NO_TERM).hashes()
                at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                places, n = np.unique(at[wanted[at] == found], return_counts=True)
                lengths.append(len(found))
                terms.append(places.astype(np.int32).tobytes())
                counts.append(n.astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()),
                                              pa.array(counts, pa.binary())], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id bigint, n bigint, terms binary, counts binary").where("n > 0")


def _rarity(vectors: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each term, from the number of documents that hold it."""
    def count(batches):
        held = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int32), minlength=terms)
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(held), "held": held[held > 0]})

    held = np.zeros(terms, dtype=np.int64)
    for row in (vectors.select("terms").mapInArrow(count, "term bigint, held bigint").groupBy("term")
                .agg(F.sum("held").alias("held")).collect()):
        held[row.term] = row.held
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)


_FOUND = "item_id bigint, doc_id bigint, score bigint"


def _answer(vectors: DataFrame, queries: Queries, best: int) -> DataFrame:
    """For each query, the best documents of every task."""
    documents, words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shared = vectors.sparkSession.sparkContext.broadcast((queries, _rarity(vectors, len(queries.terms), documents)))

    def search(batches):
        block, rarity = shared.value
        wanted = np.zeros((len(block.ids), len(rarity)))
        for i, places in enumerate(block.places):
            wanted[i, places] = 1
        exact = wanted.astype(np.int64)
        heaps: list[list[tuple[int, int]]] = [[] for _ in block.ids]

        def look_at(part: pa.Table) -> None:
            columns = np.frombuffer(b"".join(part["terms"].to_pylist()), dtype=np.int32).astype(np.int64)
            counts = np.frombuffer(b"".join(part["counts"].to_pylist()), dtype=np.int64)
            rows = np.repeat(np.arange(len(part)), [len(t) // 4 for t in part["terms"].to_pylist()])
            length = 50 + 50 * part["n"].to_numpy() * documents // words
            values = rarity[columns] * (1_000_000_000 * counts // (1000 * counts + 20 * length[rows]))
            tree, ids = BallTree(rows, columns, values, len(rarity)), part["doc_id"].to_numpy()
            for query, bounds, heap in zip(exact, tree.bounds(wanted).T, heaps):
                tree.search(query, bounds.tolist(), ids, heap, best)

        waiting, held = [], 0
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_PER_TREE):
                part = batch.slice(at, DOCUMENTS_PER_TREE)
                if held + len(part) > DOCUMENTS_PER_TREE:
                    look_at(pa.Table.from_batches(waiting))
                    waiting, held = [], 0
                waiting.append(part)
                held += len(part)
        if held:
            look_at(pa.Table.from_batches(waiting))
        for item, heap in zip(block.ids, heaps):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(heap), pa.int64()), pa.array([-d for _, d in heap], pa.int64()),
                                              pa.array([s for s, _ in heap], pa.int64())], ["item_id", "doc_id", "score"])

    return vectors.where("doc_id is not null and length(terms) > 0").mapInArrow(search, _FOUND)


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each query of ``(item_id, text)``, from rank 1.

    Terms are runs of letters and digits, with all but ASCII characters as letters and A-Z
    lower-cased.  A document's score sums, over the distinct terms of the query, the
    term's rarity times its saturated frequency, which counts less in long documents.
    Documents without a term of the query are never returned, and equal scores are ranked by
    ``doc_id``.  Rows without ``doc_id`` count for the rarity of terms only; rows that share
    one are ranked each.  Texts of equal ``item_id`` form one query, and queries without terms,
    null ones too, find nothing.
    """
    found = None
    for block in _query_blocks(queries):
        answers = stage(_answer(stage(_vectors(docs, block), "term-vectors"), block, best), "ranked-documents")
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        found = docs.sparkSession.createDataFrame([], _FOUND)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

"""Embeddings of nearly the same direction, found through a pruned neighbour graph.

Vectors only link within their label.  A bounded number of vectors serve as
centres, and each vector goes to the shards of its nearest centres, so shards
overlap.  Every shard builds a flat graph: a vector's nearest neighbours, pruned so
that no kept neighbour is better reached through another.  A vector's lists from
all its shards are united.  Then every vector is searched for: greedily from the
shard's medoid, and from where that ends outwards, as long as neighbours are within
the range.  Equal vectors are one from the start, with the number of its copies.  All links found are checked in double precision, and each counts in one
shard only.

Shards with many vectors are cut into blocks, and each two blocks make a shard of
their own, so that a dense group is spread over tasks.  The recall is measured
against a brute-force search for some of the vectors, each of which counts alike; when
it is too low, vectors go to more shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.operators.broadcast import broadcast_if_small
from starmart.operators.components import connected_components
from starmart.session import stage

VECTORS_PER_CENTRE, MAX_CENTRES = 500, 2048
VECTORS_PER_BLOCK = 1000
AUDITED, AUDITED_LINKED, LEAST_RECALL = 10_000, 1000, 0.95
"""Vectors audited at a time, how many with links are enough, and the share of links to be found."""
MOST_SHARDS = 64
SEARCHED_AT_ONCE = 64
_DEGREE, _POOL, _SLACK = 24, 64, 1.2


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, unit`` per row: vectors of length one as packed doubles, null for those that can't link."""
    def scale(batches):
        for batch in batches:
            units = []
            for value in batch.column(2).to_pylist():
                unit = None
                if value and None not in value:
                    array = np.array(value, dtype=np.float64)
                    largest = np.abs(array).max()
                    if np.isfinite(array).all() and largest > 0:
                        array = array / largest
                        unit = (array / np.linalg.norm(array)).tobytes()
                units.append(unit)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(units, pa.binary())],
                                             ["vec_id", "label", "unit"])

    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .mapInArrow(scale, "vec_id bigint, label string, unit binary")
            .withColumn("unit", F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.col("unit"))))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """``node, label, unit, first_id, copies``: each vector of ``(node, vec_id, label, unit)`` rows once."""
    return rows.where("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("unit").alias("unit"), F.min("vec_id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"))


def _matrix(units) -> np.ndarray:
    units = list(units)
    return np.frombuffer(b"".join(units), dtype=np.float64).reshape(len(units), -1)


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """Each row's neighbours, nearest first, without those nearer to an earlier neighbour than to the row."""
    n, pool = len(x), min(_POOL, len(x) - 1)
    if pool < 1:
        return [np.zeros(0, dtype=np.int64)] * n
    x = x.astype(np.float32)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    candidates = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
    far = 1 - np.take_along_axis(near, candidates, axis=1)
    kept, rows = [[] for _ in range(n)], np.arange(n)
    for _ in range(min(_DEGREE, pool)):
        best = np.argmin(far, axis=1)
        open_ = np.isfinite(far[rows, best])
        chosen = candidates[rows, best]
        for i in np.flatnonzero(open_):
            kept[i].append(chosen[i])
        between = 1 - np.einsum("ijk,ik->ij", x[candidates], x[chosen])
        far[(_SLACK * between <= far) | (candidates == chosen[:, None])] = np.inf
    # Edges go both ways, so that a vector outside a dense group's centre is reached as well.
    back: list[list[int]] = [[] for _ in range(n)]
    for i, found in enumerate(kept):
        for k in found:
            if len(back[k]) < _DEGREE:
                back[k].append(i)
    entered = {k for found in kept for k in found} | {i for found in back for i in found}
    for i in sorted(set(range(n)) - entered):
        order = candidates[i][np.argsort(-near[i, candidates[i]])]
        back[min(order, key=lambda k: (len(back[k]) >= 2 * _DEGREE, -near[i, k]))].append(i)
    # Room that pruning has left goes to the nearest vectors, which tie a dense group together.
    nearest = np.take_along_axis(candidates, np.argsort(-np.take_along_axis(near, candidates, axis=1), axis=1), axis=1)
    return [np.array(list(dict.fromkeys(k + b + nearest[i, : max(0, _DEGREE - len(k))].tolist())), dtype=np.int64)
            for i, (k, b) in enumerate(zip(kept, back))]


def range_search(x: np.ndarray, neighbours: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(row, other)`` with a cosine of at least ``least``, in both orders."""
    n = len(x)
    width = max(1, max(map(len, neighbours), default=1))
    graph = np.repeat(np.arange(n)[:, None], width, axis=1)
    for i, k in enumerate(neighbours):
        graph[i, :len(k)] = k
    medoid, rough = int(np.argmax(x @ x.mean(axis=0))), x.astype(np.float32)
    pairs = [_search_rows(x, rough, graph, np.arange(i, min(n, i + SEARCHED_AT_ONCE)), medoid, least)
             for i in range(0, n, SEARCHED_AT_ONCE)]
    found = np.concatenate(pairs or [np.zeros(0, dtype=np.int64)])
    both = np.union1d(found, found % n * n + found // n)
    return both // n, both % n


def _in_range(x: np.ndarray, rough: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether the cosines of pairs reach ``least``; those that single precision can't rule out are computed again."""
    out = np.zeros(len(a), dtype=bool)
    for i in range(0, len(a), 16384):
        near = i + np.flatnonzero(np.einsum("ij,ij->i", rough[a[i: i + 16384]], rough[b[i: i + 16384]]) >= least - 1e-4)
        out[near] = np.einsum("ij,ij->i", x[a[near]], x[b[near]]) >= least
    return out


def _search_rows(x: np.ndarray, rough: np.ndarray, graph: np.ndarray, rows: np.ndarray, medoid: int,
                 least: float) -> np.ndarray:
    """``row * len(x) + other`` for all that is found within the range of ``rows``; ``rough`` is ``x`` in single precision."""
    places, wanted = np.arange(len(rows)), rough[rows]
    at, reached, moving = np.full(len(rows), medoid), wanted @ rough[medoid], places
    while len(moving):
        options = graph[at[moving]]
        cosines = (rough[options] @ wanted[moving][:, :, None])[:, :, 0]
        best = np.argmax(cosines, axis=1)
        nearest = cosines[np.arange(len(moving)), best]
        better = nearest > reached[moving] + 1e-6
        moving, options, best, nearest = moving[better], options[better], best[better], nearest[better]
        at[moving], reached[moving] = options[np.arange(len(moving)), best], nearest
    tried = np.zeros((len(rows), len(x)), dtype=bool)
    seen = np.zeros_like(tried)
    # A search that ended out of range, or where the row itself can't be reached, goes on from the row's own place.
    ended = _in_range(x, rough, rows, at, least)
    for of, other in ((places[ended], at[ended]), (places, rows)):
        fresh = ~seen[of, other]
        of, other = of[fresh], other[fresh]
        seen[of, other] = tried[of, other] = True
        while len(of):
            new = np.zeros_like(seen)
            for i in range(0, len(of), 16384):
                new[of[i: i + 16384, None], graph[other[i: i + 16384]]] = True
            of, other = np.nonzero(new & ~tried)
            tried |= new
            close = _in_range(x, rough, rows[of], other, least)
            of, other = of[close], other[close]
            seen[of, other] = True
    seen[places, rows] = False
    of, other = np.nonzero(seen)
    return rows[of] * len(x) + other


def _shards(units: DataFrame, overlap: int) -> DataFrame:
    """``node, label, unit, copies, centres, centre, own, low, high``: a row per vector and shard."""
    count = units.count()
    share = min(1 / VECTORS_PER_CENTRE, MAX_CENTRES / max(1, count))
    draw = F.pmod(F.xxhash64("node", F.lit("centre")), F.lit(1 << 40)) < share * (1 << 40)
    chosen: dict[str, list[bytes]] = {}
    for row in units.where(draw).orderBy("label", "node").limit(2 * MAX_CENTRES).collect():
        chosen.setdefault(row.label, []).append(bytes(row.unit))
    shared = units.sparkSession.sparkContext.broadcast(chosen)

    def assign(batches):
        for batch in batches:
            centres = []
            for label, unit in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = [c for c in shared.value.get(label, ()) if len(c) == len(unit)]
                near = np.argsort(-(_matrix(own) @ np.frombuffer(unit)), kind="stable")[:overlap] if own else [0]
                centres.append([int(c) for c in near])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(centres, pa.list_(pa.int32()))],
                                             ["node", "label", "unit", "copies", "centres"])

    assigned = stage(units.select("node", "label", "unit", "copies").mapInArrow(
        assign, "node bigint, label string, unit binary, copies bigint, centres array<int>"), "assigned-vectors")
    rows = assigned.withColumn("centre", F.explode("centres"))
    blocks = stage(rows.groupBy("label", "centre").agg(
        F.ceil(F.count(F.lit(1)) / VECTORS_PER_BLOCK).cast("int").alias("blocks")), "vector-blocks")
    return (stage(rows, "vector-shards").join(blocks, ["label", "centre"])
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other", "blocks"))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    nodes = rows["node"].to_numpy()
    lists = [nodes[k].tolist() for k in _by_length(rows, pruned_neighbours)]
    return pd.DataFrame({"node": nodes, "neighbours": lists})


def _by_length(rows: pd.DataFrame, build) -> list[np.ndarray]:
    """``build`` applied to the vectors of each length; vectors of different lengths aren't neighbours."""
    lengths, out = rows["unit"].map(len).to_numpy(), [np.zeros(0, dtype=np.int64)] * len(rows)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for i, found in zip(at, build(_matrix(rows["unit"].iloc[at]))):
            out[i] = at[found]
    return out


def _earlier_centres(centres: pd.Series, centre: int) -> np.ndarray:
    """A row of bits per vector: which centres before ``centre`` it is near to as well."""
    flat, of = np.concatenate(list(centres)), np.repeat(np.arange(len(centres)), centres.map(len))
    names, numbers = np.unique(flat, return_inverse=True)
    bits = np.zeros((len(centres), len(names)), dtype=bool)
    bits[of, numbers] = flat < centre
    return np.packbits(bits, axis=1)


def _search(least: float):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, own, copies = (rows[name].to_numpy() for name in ("node", "own", "copies"))
        centre, crossed = rows["centre"].iloc[0], rows["low"].iloc[0] != rows["high"].iloc[0]
        by_id = np.argsort(ids)
        lengths = rows["unit"].map(len).to_numpy()
        links, via = np.zeros(len(ids), dtype=np.int64), ids.copy()
        others = np.zeros_like(links)
        shared_before = _earlier_centres(rows["centres"], centre)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            names = rows["neighbours"].iloc[at]
            flat, of = np.concatenate(list(names)), np.repeat(np.arange(len(at)), names.map(len))
            found = by_id[np.minimum(np.searchsorted(ids[by_id], flat), len(ids) - 1)]
            local = np.full(len(ids), -1)
            local[at] = np.arange(len(at))
            known = (ids[found] == flat) & (local[found] >= 0)
            graph = np.split(local[found[known]], np.searchsorted(of[known], np.arange(1, len(at))))
            a, b = range_search(_matrix(rows["unit"].iloc[at]), graph, least)
            a, b = at[a], at[b]
            # A pair counts in the first shard that both are in, and there in the task of its two blocks.
            if crossed:
                a, b = a[own[a] != own[b]], b[own[a] != own[b]]
            first = np.concatenate([~(shared_before[a[i: i + 65536]] & shared_before[b[i: i + 65536]]).any(axis=1)
                                    for i in range(0, len(a), 65536)] or [np.zeros(0, dtype=bool)])
            a, b = a[first], b[first]
            links += np.bincount(a, minlength=len(ids))
            np.add.at(others, a, copies[b])
            lowest = via.copy()
            changed = True
            while changed and len(a):
                before = lowest.copy()
                np.minimum.at(lowest, a, lowest[b])
                changed = (before != lowest).any()
            via = lowest
        linked = links > 0
        return pd.DataFrame({"node": ids[linked], "links": links[linked], "others": others[linked], "via": via[linked]})
    return search


def _recall(units: DataFrame, found: DataFrame, least: float) -> float | None:
    """The share of its links by brute force that is found, averaged over audited vectors that have links.

    Blocks of vectors are audited until enough have links, at most a hundredth of a
    large table; null when none has.
    """
    blocks = max(1, -(-units.count() // AUDITED))
    block = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(blocks))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked, shares = 0, 0.0
    for number in range(-(-blocks // 100)):
        queries: dict[tuple[str, int], tuple[list[int], list[bytes]]] = {}
        for row in units.where(block == number).collect():
            ids, rows = queries.setdefault((row.label, len(row.unit)), ([], []))
            ids.append(row.node)
            rows.append(bytes(row.unit))
        shared = units.sparkSession.sparkContext.broadcast(
            {k: (np.array(ids), b"".join(rows)) for k, (ids, rows) in queries.items()})

        def count(batches, shared=shared):
            for batch in batches:
                rows = batch.to_pandas()
                for group, same in rows.groupby([rows["label"], rows["unit"].map(len)]):
                    if group not in shared.value:
                        continue
                    ids, packed = shared.value[group]
                    wanted, truth = np.frombuffer(packed).reshape(len(ids), -1), np.zeros(len(ids), dtype=np.int64)
                    for at in range(0, len(same), 500):
                        part = same.iloc[at: at + 500]
                        near = wanted @ _matrix(part["unit"]).T >= least
                        truth += (near & (ids[:, None] != part["node"].to_numpy())).sum(axis=1)
                    yield pa.RecordBatch.from_pydict({"node": ids[truth > 0], "truth": truth[truth > 0]})

        truth = units.mapInArrow(count, "node bigint, truth bigint").groupBy("node").agg(F.sum("truth").alias("truth"))
        more, share = truth.join(links, "node", "left").agg(
            F.count(F.lit(1)), F.sum(F.least("truth", F.coalesce("links", F.lit(0))) / F.col("truth"))).first()
        linked, shares = linked + more, shares + (share or 0.0)
        if linked >= AUDITED_LINKED:
            break
    return shares / linked if linked else None


def near_vectors(vectors: DataFrame, least: float = 0.93, overlap: int = 2) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    ``least``.  Null labels and vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing; so do vectors of different lengths.
    Raises an error when too many links stay lost.
    Rows without ``vec_id`` come back without links, and ``kept``.  Rows that share one
    are vectors of their own.  An empty table gives no rows.
    """
    rows = stage(unit_vectors(vectors).withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit"))),
                 "unit-vectors")
    units = stage(distinct_vectors(rows), "distinct-vectors")
    while True:
        shards = stage(_shards(units, overlap), "vector-shards")
        keys = ["label", "centre", "low", "high"]
        lists = shards.select("node", "unit", *keys).groupBy(*keys).applyInPandas(
            _build, "node bigint, neighbours array<bigint>")
        united = stage(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours")))
                                                 .alias("neighbours")), "neighbour-lists")
        found = stage(shards.join(united, "node").groupBy(*keys).applyInPandas(
            _search(least), "node bigint, links bigint, others bigint, via bigint"), "vector-links")
        recall = _recall(units, found, least)
        if recall is None or recall >= LEAST_RECALL:
            break
        if overlap >= MOST_SHARDS:
            raise RuntimeError(f"only {recall:.3f} of the links are found with {overlap} shards a vector")
        overlap *= 2
    groups = connected_components(found.select("node"), found.select("node", "via").unionByName(
        found.select(F.col("via").alias("node"), "via")), "node", "via")
    counts = found.groupBy("node").agg(F.sum("others").alias("others"))
    linked = stage(units.select("node", "first_id", "copies").join(counts, "node", "left").join(groups, "node", "left")
                   .where("copies > 1 or others is not null")
                   .select("node", "first_id", F.coalesce("component", "node").alias("component"),
                           (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-vectors")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("lowest"))
    results = stage(linked.join(lowest, "component").select("node", "n_links", "lowest"), "link-counts")
    component = F.coalesce("lowest", "vec_id")
    return rows.join(broadcast_if_small(results), "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    return near_vectors(read_table(spark, root, "embeddings"))

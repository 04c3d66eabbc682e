"""Documents whose word shingles overlap almost entirely, linked exactly.

A document is the set of hashes of its runs of consecutive words.  Two sets link
when their intersection is at least a given per cent of their union.  Equal sets
are one set from the start; the others are compared in two ways, by size:

* **Small sets** list all their subsets of the size that a link to a set of a given
  other size needs in common.  Sets that share such a subset are linked, and no
  further check is needed.
* **Large sets** would have too many subsets.  A link allows only so many elements
  to differ, so when both sets are cut by hash into more parts than that, some
  parts are the same in both.  Inverted lists, from the content of a set's fullest
  parts to the sets that have it, give groups of candidates.  Within a group, the shortest
  lists from a set's elements to other sets are scanned, and the elements in common
  with each set found are counted.

The boundary is where listing subsets starts to cost more than scanning lists.
Groups with many sets are compared in blocks, spread over tasks, and a task
returns the groups it finds linked, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.llm.words import Words, mix, shingles, texts
from starmart.operators.broadcast import broadcast_if_small
from starmart.operators.components import connected_components
from starmart.session import stage

POSTINGS_PER_BUCKET = 1_000_000
POSTINGS_PER_PIECE = 1_000_000
SETS_PER_BLOCK, ELEMENTS_PER_BLOCK = 1000, 1_000_000
TEXTS_PER_PIECE = 1000
_SALT = np.uint64(0xD6E8FEB86659FD93)


def common_elements(a: int, b: int, percent: int) -> int:
    """The least intersection of linked sets with ``a`` and ``b`` elements."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(n: int, percent: int) -> range:
    """Sizes of the sets that a set of ``n`` elements can link to."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


@cache
def size_class(n: int, percent: int) -> tuple[int, int]:
    """Number and largest size of the class of ``n``; linked sets are in the same or in adjacent classes."""
    number, first = 0, 1
    while 100 * first // percent < n:
        number, first = number + 1, 100 * first // percent + 1
    return number, 100 * first // percent


def part_count(largest: int, percent: int) -> int:
    """One more than the elements in which linked sets of up to ``largest`` elements can differ."""
    return 2 * largest * (100 - percent) // (100 + percent) + 1


def _classes(n: int, percent: int) -> list[tuple[int, int]]:
    number, largest = size_class(n, percent)
    return [(number, largest), (number + 1, 100 * (largest + 1) // percent)]


@cache
def largest_small_set(percent: int) -> int:
    """The size up to which listing subsets costs no more than scanning lists.

    The cost of scanning is one posting per part and one look at each element.
    """
    n = 1
    while True:
        subsets = sum(comb(n, common_elements(n, t, percent)) for t in partner_sizes(n, percent)
                      if common_elements(n, t, percent) <= n)
        if subsets - 1 > n + sum(part_count(largest, percent) for _, largest in _classes(n, percent)):
            return n - 1
        n += 1


def set_key(elements: np.ndarray) -> np.ndarray:
    total = mix(elements + _SALT).sum(dtype=np.uint64, keepdims=True)
    return mix(total + np.uint64(len(elements)))[0]


def subset_keys(elements: np.ndarray, percent: int) -> dict[int, tuple[int, int]]:
    """Keys of the subsets that a small set shares with those it links to, and both sizes, smaller first."""
    n, out = len(elements), {}
    hashes = [int(h) for h in mix(elements + _SALT)]
    for other in partner_sizes(n, percent):
        common = common_elements(n, other, percent)
        if common > n or common > other or common == n == other:
            continue
        sizes = (min(n, other), max(n, other))
        tag = sizes[0] * 1_000_003 + sizes[1]
        for left_out in combinations(hashes, n - common):
            value = (sum(hashes) - sum(left_out) + tag * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
            out[int(np.uint64(value).astype(np.int64))] = sizes
    return out


def part_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys for the content of the fullest parts, in the set's own size class and in the next.

    There are ``spare`` more parts than needed, so linked sets have ``spare + 1`` in common at
    least.  The fullest of these stays in both sets when each leaves out its ``spare`` emptiest
    parts.  Parts with no element or a single one would make candidates of unrelated sets.
    """
    hashed, out = mix(elements + _SALT), []
    for number, largest in _classes(len(elements), percent):
        needed = part_count(largest, percent)
        spare = needed // 2
        part = (elements % np.uint64(needed + spare)).astype(np.int64)
        content = np.arange(needed + spare, dtype=np.uint64) + np.uint64(number << 32)
        np.add.at(content, part, hashed)
        fullest = np.argsort(np.bincount(part, minlength=len(content)), kind="stable")[spare:]
        out.append(mix(content[fullest]))
    return np.concatenate(out)


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, subsets`` per row; without words, the key is null."""
    small = largest_small_set(percent)

    def describe(batches):
        for batch in batches:
            sizes, keys, subsets = [], [], []
            for data in texts(batch.column(1)):
                elements = shingles(Words(data).hashes(), words)
                n = len(elements)
                sizes.append(n)
                keys.append(int(set_key(elements).astype(np.int64)) if n else None)
                subsets.append([{"subset": k, "low": a, "high": b} for k, (a, b) in
                                subset_keys(elements, percent).items()] if 0 < n <= small else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(subsets, kind)],
                ["doc_id", "n_shingles", "set_key", "subsets"])

    kind = pa.list_(pa.struct([("subset", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]))
    return _texts(docs).mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_key bigint, "
                                             "subsets array<struct<subset:bigint,low:bigint,high:bigint>>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _small_links(sets: DataFrame) -> DataFrame:
    """``node, via``: small sets and the subsets through which they are linked."""
    rows = (sets.select("set_key", "n_shingles", F.explode("subsets").alias("s"))
            .select("set_key", "n_shingles", "s.*").distinct())
    rows = stage(rows, "subsets")
    linking = (rows.groupBy("subset", "low", "high").agg(F.min("n_shingles").alias("least"),
                                                         F.max("n_shingles").alias("most"))
               .where("least = low and most = high").select("subset"))
    return rows.join(stage(linking, "linking-subsets"), "subset").select(
        F.col("set_key").alias("node"), F.col("subset").alias("via"))


PACKED = "bucket int, keys binary, sets binary"


def _packed(keys: np.ndarray, owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Inverted-list entries as one row per bucket of keys; 32 bits of a key tell it apart within its bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, owners = (keys[order] >> np.uint64(32)).astype(np.uint32), owners[order].astype(np.uint64)
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(ends))
    pieces = [pa.array([a[ends[b]: ends[b + 1]].tobytes() for b in filled], pa.binary()) for a in (keys, owners)]
    return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), *pieces], ["bucket", "keys", "sets"])


def _pieces(entries: Iterator[tuple[np.ndarray, int]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys and the set that has them, packed so many at a time that a task's memory stays small."""
    keys, owners, waiting = [], [], 0
    for found, owner in entries:
        keys.append(found)
        owners.append(np.full(len(found), owner))
        waiting += len(found)
        if waiting >= POSTINGS_PER_PIECE:
            yield _packed(np.concatenate(keys), np.concatenate(owners), buckets)
            keys, owners, waiting = [], [], 0
    if waiting:
        yield _packed(np.concatenate(keys), np.concatenate(owners), buckets)


def _lists(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a bucket in the order of their keys and sets, and where each list starts."""
    keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.uint32)
    owners = np.frombuffer(b"".join(rows["sets"]), dtype=np.int64)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    return keys, owners, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def _postings(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """The inverted lists of parts, in packed pieces: ``bucket, parts, sets``."""
    least = partner_sizes(largest_small_set(percent) + 1, percent).start

    def parts(batches):
        for batch in batches:
            for data in texts(batch.column(0)):
                elements = shingles(Words(data).hashes(), words)
                if len(elements) >= least:
                    yield part_keys(elements, percent), set_key(elements)

    return _texts(docs).select("text").mapInArrow(lambda batches: _pieces(parts(batches), buckets), PACKED)


def _scan_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """Sets in one list with others, each with the first of its list."""
    _, owner, starts = _lists(rows)
    first = np.repeat(owner[starts], np.diff(np.r_[starts, len(owner)]))
    other = first != owner
    pairs = np.unique(np.stack([owner[other], first[other]], axis=1), axis=0)
    heads = np.unique(pairs[:, 1])
    return pd.DataFrame({"node": np.r_[pairs[:, 0], heads], "via": np.r_[pairs[:, 1], heads]})


def _count_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """How many of a set's elements in this bucket other sets have too."""
    _, owner, starts = _lists(rows)
    lengths = np.diff(np.r_[starts, len(owner)])
    several = np.repeat(np.maximum.reduceat(owner, starts) != np.minimum.reduceat(owner, starts), lengths)
    node, shared = np.unique(owner[several], return_counts=True)
    return pd.DataFrame({"node": node, "shared": shared})


def linked_groups(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index of the first set it is linked to, directly or through others.

    With two values in ``side``, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    values, lists, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # The list of each element holds the sets that have it; lists lie behind each other in owners.
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(lists, kind="stable")]
    starts = np.cumsum(lengths) - lengths
    group, both = np.arange(len(sets)), len(np.unique(side)) > 1
    mine = np.zeros(len(values), dtype=bool)
    for i, n in enumerate(sizes):
        if both and side[i] != side[0]:
            continue
        own = lists[ends[i] - n: ends[i]]
        # A linked set lacks so few elements that it has one of any so many; the shortest lists tell soonest.
        enough = n - -(-percent * n // 100) + 1
        rare = own[np.argpartition(lengths[own], enough - 1)[:enough]]
        near = np.unique(owners[_ranges(starts[rare], lengths[rare])])
        near = near[(group[near] != group[i]) & (100 * sizes[near] >= percent * n) & (100 * n >= percent * sizes[near])]
        if both:
            near = near[side[near] != side[i]]
        if not len(near):
            continue
        mine[own] = True
        found = mine[lists[_ranges(ends[near] - sizes[near], sizes[near])]]
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        mine[own] = False
        linked = near[100 * common >= percent * (sizes[near] + n - common)]
        if len(linked):
            joined = np.unique(np.append(group[linked], group[i]))
            group[np.isin(group, joined)] = joined[0]
    return group


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _large_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, via``: large sets and the first set of those they are linked with."""
    elements = sets.agg(F.sum("n_shingles")).first()[0] or 0
    per_element = 2 * part_count(1000, percent) / 1000
    buckets = max(64, int(elements * per_element / POSTINGS_PER_BUCKET))
    lists = stage(_postings(docs, words, percent, buckets).groupBy("bucket")
                  .applyInPandas(_scan_lists, "node bigint, via bigint").distinct(), "candidates")
    clusters = stage(connected_components(lists.select("node"), lists, "node", "via"), "candidate-groups")
    first = sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = stage(clusters.join(first, clusters["node"] == first["set_key"]).select("doc_id", "node", "component", "n"),
                    "members")

    def texts_of(nodes: DataFrame) -> DataFrame:
        return _texts(docs).join(broadcast_if_small(nodes), "doc_id")

    def members_elements(batches):
        for batch in batches:
            for data, node in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
                yield shingles(Words(data).hashes(), words), node

    def collect(batches):
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_PIECE):
                piece = batch.slice(start, TEXTS_PER_PIECE)
                found = [shingles(Words(data).hashes(), words).tobytes() for data in texts(piece.column(0))]
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], pa.array(found, pa.binary())],
                                                 ["node", "component", "blocks", "elements"])

    # A set links only if other candidates have nearly all of its elements; documents that merely
    # quote the same passage drop out here.
    shared = (texts_of(members).select("text", "node")
              .mapInArrow(lambda batches: _pieces(members_elements(batches), buckets), PACKED)
              .groupBy("bucket").applyInPandas(_count_shared, "node bigint, shared bigint")
              .groupBy("node").agg(F.sum("shared").alias("shared")))
    members = stage(members.join(shared, "node").where(F.col("shared") * 100 >= F.col("n") * percent).drop("shared"),
                    "members")
    blocks = stage(members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / SETS_PER_BLOCK), F.ceil(F.sum("n") / ELEMENTS_PER_BLOCK)).cast("int").alias("blocks")),
        "blocks")
    full = (texts_of(stage(members.join(blocks, "component"), "members")).select("text", "node", "component", "blocks")
            .mapInArrow(collect, "node bigint, component bigint, blocks int, elements binary"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (full.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        nodes = rows["node"].to_numpy()
        group = linked_groups([np.frombuffer(e, dtype=np.uint64) for e in rows["elements"]], rows["own"].to_numpy(),
                              percent)
        joined = np.bincount(group, minlength=len(group))[group] > 1
        return pd.DataFrame({"node": nodes[joined], "via": nodes[group[joined]]})

    return (paired.select("component", "low", "high", "own", "node", "elements").groupBy("component", "low", "high")
            .applyInPandas(compare, "node bigint, via bigint"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``.

    Documents link when the intersection of their sets of ``words``-word shingles
    is at least ``percent`` per cent of the union; ``component_id`` is the smallest
    ``doc_id`` reachable by links.  A text with fewer words is one shingle; a null
    text, or one without words, has none and links with nothing.  Rows without
    ``doc_id`` link like any other but never name a component that has an id.
    """
    sets = stage(document_sets(docs, words, percent), "document-sets")
    links = stage(_small_links(sets).unionByName(_large_links(docs, sets, words, percent)), "set-links")
    groups = stage(connected_components(links.select("node"), links, "node", "via"), "set-groups")
    first = stage(sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "first-ids")
    named = stage(first.join(groups, first["set_key"] == groups["node"], "left")
                  .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component")), "named-sets")
    lowest = stage(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    found = stage(named.join(lowest, "component").select("set_key", "component_id"), "set-components")
    return sets.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are linked to one with a smaller ``doc_id``.

    Rows that share a ``doc_id`` go or stay together, and rows without one stay.
    """
    found = similar_documents(docs, words, percent)
    dropped = stage(found.where("component_id < doc_id").select("doc_id"), "dropped-similar")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)


def run_shingle_join(spark: SparkSession, root: str) -> DataFrame:
    return similar_documents(read_table(spark, root, "documents"), words=3, percent=90)

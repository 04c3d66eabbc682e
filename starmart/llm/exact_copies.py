"""Exact copies of texts, found through a minimal perfect hash of earlier texts.

Texts are compared by the SHA-256 of their UTF-8 bytes with A-Z lower-cased.
The distinct digests of the history are cut into shards by their first bytes.
Each shard gets a minimal perfect hash: n digests map to the slots 0..n-1, and
a slot holds the full digest, the document that stands for it and the number
of its copies.  A new digest is looked up in its shard and counts as known only
when all 32 bytes of the slot agree; digests that aren't known form groups of
their own.  Only distinct digests travel to the shards, so a text that makes up
a third of all rows is one row there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.llm.words import mix
from starmart.operators.broadcast import broadcast_if_small
from starmart.session import stage

DIGESTS_PER_SHARD = 100_000
_SLOTS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct 32-byte digests to 0..n-1; other digests to any slot or to -1.

    Level by level, every remaining key takes a slot of a bitmap; keys alone in
    their slot stay there and the others go on to the next level.  A key's
    number is the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._rank = np.cumsum(bits, dtype=np.int64) - 1

    @staticmethod
    def _keys(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)
        return words[:, 1].copy(), words[:, 2] | np.uint64(1)

    @staticmethod
    def _slot(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a + np.uint64(level) * b) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        a, b = cls._keys(digests)
        sizes, levels = [], []
        while len(a):
            size = _SLOTS_PER_KEY * len(a)
            slot = cls._slot(a, b, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = ~alone[slot]
            a, b = a[left], b[left]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, dtype=bool))

    def find(self, digests: np.ndarray) -> np.ndarray:
        a, b = self._keys(digests)
        found = np.full(len(a), -1, dtype=np.int64)
        open_, start = np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._slot(a[open_], b[open_], level, size)
            hit = self.bits[at]
            found[open_[hit]] = self._rank[at[hit]]
            open_, start = open_[~hit], start + size
        return found


def _digest_batches(batches):
    for batch in batches:
        digests = [hashlib.sha256((t or b"").lower()).digest() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)`` per row; a null text counts as empty."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_digest_batches, "doc_id bigint, digest binary")


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, 32)


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One index row for the distinct digests of a shard."""
    digests = _matrix(rows["digest"])
    hashed = PerfectHash.build(digests)
    order = np.empty(len(rows), dtype=np.int64)
    order[hashed.find(digests)] = np.arange(len(rows))
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]], "sizes": [hashed.sizes], "bits": [np.packbits(hashed.bits).tobytes()],
        "slots": [digests[order].tobytes()], "copies": [rows["copies"].to_numpy()[order].tolist()],
        "winners": [[None if pd.isna(w) else int(w) for w in rows["winner"].array[order]]]})


INDEX_SCHEMA = ("shard int, sizes array<bigint>, bits binary, slots binary, copies array<bigint>, "
                "winners array<bigint>")


def _look_up(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The new digests of a shard with their copies in the history, then the history's other digests."""
    columns = ["digest", "winner", "copies"]
    new = new[columns].astype({"winner": "Int64", "copies": "int64"})
    if index.empty:
        return new
    shard = index.iloc[0]
    slots = np.frombuffer(shard["slots"], dtype=np.uint8).reshape(-1, 32)
    old = pd.DataFrame({"digest": [s.tobytes() for s in slots],
                        "winner": pd.array(list(shard["winners"]), dtype="Int64"),
                        "copies": np.asarray(shard["copies"], dtype=np.int64)})
    if new.empty:
        return old
    sizes = [int(s) for s in shard["sizes"]]
    hashed = PerfectHash(sizes, np.unpackbits(np.frombuffer(shard["bits"], dtype=np.uint8), count=sum(sizes)) > 0)
    digests = _matrix(new["digest"])
    at = hashed.find(digests)
    known = at >= 0
    known[known] = (slots[at[known]] == digests[known]).all(axis=1)
    both = new[known].reset_index(drop=True)
    before = old.iloc[at[known]].reset_index(drop=True)
    both["copies"] += before["copies"]
    both["winner"] = pd.concat([both["winner"], before["winner"]], axis=1).max(axis=1).astype("Int64")
    seen = np.zeros(len(old), dtype=bool)
    seen[at[known]] = True
    return pd.concat([both, new[~known], old[~seen]], ignore_index=True)


def _distinct(digests: DataFrame, shards: int) -> DataFrame:
    first = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
    return (digests.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies"))
            .withColumn("shard", (first % F.lit(shards)).cast("int")))


def merge_copies(history: DataFrame, new: DataFrame, shards: int) -> DataFrame:
    """``(digest, winner, copies)`` per distinct digest of both inputs, each ``(doc_id, digest)``."""
    index = stage(_distinct(history, shards).groupBy("shard").applyInPandas(_index_shard, INDEX_SCHEMA), "text-index")
    return (_distinct(new, shards).groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInPandas(_look_up, "digest binary, winner bigint, copies bigint"))


def find_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    The lower half of the range of ids is the history, the upper half is looked
    up in it.  Of equal texts the row with the largest ``doc_id`` stays.  Null
    and empty texts are equal.  A row without ``doc_id`` stays only when no copy
    has one; rows that repeat both id and text all count and are all marked
    alike.  An empty table gives no rows.
    """
    digests = stage(text_digests(docs), "text-digests")
    lowest, highest, rows = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    older = F.coalesce(F.col("doc_id") <= F.lit(((lowest or 0) + (highest or 0)) // 2), F.lit(False))
    shards = max(48, rows // DIGESTS_PER_SHARD)
    merged = merge_copies(digests.where(older), digests.where(~older), shards)
    repeated = stage(merged.where(F.col("copies") > 1), "text-copies")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("winner"))
    return (digests.join(repeated, "digest", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger ``doc_id`` repeats.

    Another text under the same ``doc_id`` stays, and so do rows that repeat both.
    """
    dropped = stage(find_copies(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped_id"), F.col("text_sha256").alias("_dropped_text")).distinct(), "dropped-copies")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.sha2(F.translate(F.coalesce(docs["text"], F.lit("")), upper, upper.lower()), 256)
    return docs.join(broadcast_if_small(dropped), docs["doc_id"].eqNullSafe(F.col("_dropped_id")) &
                     (text == F.col("_dropped_text")), "left_anti")


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    return find_copies(read_table(spark, root, "documents"))

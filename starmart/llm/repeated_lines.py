"""Lines that many documents share, removed from all documents but one.

Every line gets a digest of its content.  The digests are partitioned by range and
sorted by digest, then document from the largest id down, so that a task streams
through them: the first document of a digest keeps the line, and as soon as a third one
follows, all later ones lose it.  Ranges are cut between documents too, which splits a
line that stands in a third of all documents over many tasks.  What such a cut leaves
open is settled with one or two summary rows per task.

The result are compressed bitmaps of the lines that each document keeps; texts are only
read again to apply them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.session import stage

SHORTEST, LEAST_DOCUMENTS = 20, 3
"""Code points a line needs, and documents that must hold it, before it counts as repeated."""
_SPACE = b" \t\n\v\f\r"
_DIGEST_BYTES = 16
_ROWS_PER_BATCH = 10_000


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).withColumn("text_key", F.xxhash64("text"))


def _line_digests(text: bytes, shortest: int) -> dict[bytes, list[int]]:
    """The places of each line that is long enough, by the digest of its content."""
    places: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.split(b"\n")):
        if len(line) >= shortest:
            line = line.strip(_SPACE).lower()
            if len(line) >= shortest and (line.isascii() or len(line.decode("utf-8", "replace")) >= shortest):
                places.setdefault(blake2b(line, digest_size=_DIGEST_BYTES).digest(), []).append(i)
    return places


_DECIDED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("lines", pa.list_(pa.int32())),
                      ("digest", pa.binary()), ("holders", pa.int64()), ("newest", pa.int64())])


def _groups(batches) -> Iterator[tuple[bytes, list[tuple]]]:
    """Runs ``(digest, rows)`` of one digest in sorted rows; runs of single rows inside a batch are left out.

    The first and the last run of a batch are always there, since their digest may also
    stand in the batches next to it.
    """
    for batch in batches:
        if not len(batch):
            continue
        digests = batch.column(0).cast(pa.binary(_DIGEST_BYTES))
        words = np.frombuffer(digests.buffers()[1], dtype=np.uint64)[2 * digests.offset:][: 2 * len(batch)].reshape(-1, 2)
        starts = np.r_[0, np.flatnonzero((words[1:] != words[:-1]).any(axis=1)) + 1]
        ends = np.r_[starts[1:], len(batch)]
        wanted = ends - starts > 1
        wanted[[0, -1]] = True
        starts, ends = starts[wanted], ends[wanted]
        at = np.repeat(starts - np.r_[0, np.cumsum(ends - starts)[:-1]], ends - starts) + np.arange((ends - starts).sum())
        found = batch.take(pa.array(at))
        rows = list(zip(*(found.column(i).to_pylist() for i in (1, 2, 3))))
        done = 0
        for start, end in zip(starts, ends):
            yield digests[start].as_py(), rows[done: done + end - start]
            done += end - start


def _decide(least: int):
    """Rows to drop from one sorted partition.

    The partition's first digest may have begun in an earlier one, and the last may go
    on in a later one.  Their rows that can't be decided here carry the digest, and a
    row without lines sums up how many documents hold it and which is the newest.
    """
    def decide(batches):
        out: list[dict] = []
        digest, first, holders, newest, latest, waiting = None, True, 0, None, None, []

        def summary() -> dict:
            return {"digest": digest, "holders": holders, "newest": newest}

        for found, rows in _groups(batches):
            if found != digest:
                if digest is not None and first:
                    out.append(summary())
                    first = False
                digest, holders, newest, waiting = found, 0, rows[0][0], []
            for doc_id, text_key, lines in rows:
                if not holders or doc_id != latest:
                    holders, latest = holders + 1, doc_id
                row = {"doc_id": doc_id, "text_key": text_key, "lines": lines}
                if first:
                    out.append({**row, "digest": digest})
                elif holders >= least:
                    out += [*waiting, row]
                    waiting = []
                elif holders > 1:
                    waiting.append(row)
            if len(out) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(out, _DECIDED)
                out = []
        if digest is not None:
            out += [{**row, "digest": digest} for row in waiting]
            out.append(summary())
        yield pa.RecordBatch.from_pylist(out, _DECIDED)

    return decide


def _pack(batches):
    for batch in batches:
        bitmaps = []
        for places in batch.column(2).to_pylist():
            keep = np.ones(-(-(max(places) + 1) // 8) * 8, dtype=bool)
            keep[places] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bitmaps, pa.binary())], ["doc_id", "text_key", "keep"])


def keep_bitmaps(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id, text_key, keep`` for each document that loses lines.

    ``keep`` is a zlib-compressed bitmap, one bit per line from the first on; lines
    behind its end stay.  Lines are the same when they agree without surrounding white
    space and with A-Z lower-cased.  Those of at least ``shortest`` code points that
    ``least`` or more documents hold stay only in the document with the largest id,
    there as often as they occur.

    ``text_key`` hashes the text, which tells rows apart that share an id.  They count as
    one document, and so do all rows without an id, which come before every other.
    """
    def digest_lines(batches):
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [])
            for doc_id, key, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for digest, places in _line_digests(text or b"", shortest).items():
                    for column, value in zip(columns, (digest, doc_id, key, places)):
                        column.append(value)
            types = pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["digest", "doc_id", "text_key", "lines"])

    rows = _rows(docs).select("doc_id", "text_key", F.col("text").cast("binary"))
    lines = stage(rows.mapInArrow(digest_lines, "digest binary, doc_id bigint, text_key bigint, lines array<int>"),
                  "line-digests")
    order = ["digest", F.desc_nulls_last("doc_id")]
    decided = stage(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _decide(least), "doc_id bigint, text_key bigint, lines array<int>, digest binary, holders bigint, newest bigint"),
        "repeated-lines")
    # One or two rows for each task of the step before, so small enough to send to every task.
    open_ = decided.where("lines is null").groupBy("digest").agg(
        F.sum("holders").alias("all_holders"), F.max("newest").alias("keeper"))
    dropped = (decided.where("lines is not null").join(F.broadcast(open_), "digest", "left")
               .where(F.col("digest").isNull() | ((F.col("all_holders") >= least) & ~F.col("doc_id").eqNullSafe(F.col("keeper")))))
    return (dropped.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("lines")).alias("lines"))
            .mapInArrow(_pack, "doc_id bigint, text_key bigint, keep binary"))


def _apply(batches):
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, bitmap in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = text or ""
            counts.append(text.count("\n") + 1)
            if bitmap is None:
                dropped.append(0)
            else:
                lines = text.split("\n")
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8)).tolist()
                kept = [line for line, stays in zip(lines, keep) if stays] + lines[len(keep):]
                dropped.append(len(lines) - len(kept))
                text = "\n".join(kept)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                          pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` per row of ``docs``, its text without the lines that ``keep_bitmaps`` drops.

    ``n_lines`` counts the lines before that.  A null text counts as empty, which is one
    empty line.  Texts of which every line goes come back empty.
    """
    bitmaps = stage(keep_bitmaps(docs, shortest, least), "line-bitmaps").withColumnsRenamed(
        {"doc_id": "of_doc", "text_key": "of_text"})
    # Bitmaps grow with the documents, so both sides are shuffled; only the bitmaps are held in memory.
    joined = _rows(docs).join(bitmaps.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("of_doc")) &
                       (F.col("text_key") == F.col("of_text")), "left")
    return joined.select("doc_id", "text", "keep").mapInArrow(
        _apply, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its lines stand in other documents too, and a digest of what remains."""
    return drop_repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

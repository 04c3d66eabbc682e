"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Text is cut into pieces (words with their leading space, numbers, runs of signs
and of white space).  The symbols of a piece form a doubly linked list, and a
priority queue holds the neighbouring pairs that the vocabulary merges, by rank
and then by position.  A merge relinks its neighbours and adds their new pairs;
entries whose symbols have changed since are skipped when they come up.
Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
MAX_CACHED_PIECES = 300_000
"""Pieces whose ids a task remembers; the memory is emptied when full."""

_SPACES = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACES}\p{{L}}\p{{N}}]+"
                       rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairs:
    """An encoder and decoder for one vocabulary, given as the text of a tokenizer JSON file."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self._first = [0] * 256
        for letter, byte in letters.items():
            self._first[byte] = ids[letter]
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[ids[left], ids[right]] = (rank, ids[left + right])
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._cache: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        symbols = [self._first[b] for b in piece]
        n, merges = len(symbols), self._merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heapq.heappush(queue, (found[0], i, merged, symbols[k], found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heapq.heappush(queue, (found[0], h, symbols[h], merged, found[1]))
        return [s for s in symbols if s >= 0]

    def _plain(self, text: str) -> bytes:
        cache, out = self._cache, []
        for piece in PIECES.findall(text):
            ids = cache.get(piece)
            if ids is None:
                if len(cache) >= MAX_CACHED_PIECES:
                    cache.clear()
                ids = array("I", self.merge(piece.encode())).tobytes()
                if len(piece) <= 64:
                    cache[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; special tokens in it get their own ids."""
        parts = self._split.split(text) if self._split else [text]
        packed = b"".join(array("I", [self.special[p]]).tobytes() if i % 2 else self._plain(p)
                          for i, p in enumerate(parts))
        return np.frombuffer(packed, dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` per row of ``docs``.

    ``vocabulary`` is the path of a tokenizer JSON file, read once by the
    caller's process and sent to the tasks; by default ``VOCABULARY`` in the
    folder that ``TOKENIZER_DIR`` names.  The digests are of the ids as
    little-endian 32-bit integers and of the decoded text in UTF-8.  A null text
    counts as empty and has no tokens.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        codec = BytePairs(specification.value)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    return token_digests(read_table(spark, root, "documents"))

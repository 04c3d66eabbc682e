"""A trie of the turns with which conversations begin, built from adaptive radix trees.

Every turn gets an id of fixed width, and a conversation is the chain of its turns' ids.
The chains are partitioned by range, so each task holds neighbours in a radix tree: nodes
keep the bytes that all chains below share, and their children in a layout that grows with
their number.  Most nodes of that tree end within an id.  Only at the bytes where a turn
ends does it stand for a node of the trie.

A range may end between conversations that begin alike.  The nodes on its first and last
chain are therefore passed on as partial sums, two chains per task, and put together in a
tree of their own.  A first turn that a third of all conversations share is thus split
over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.operators.broadcast import broadcast_if_small
from starmart.session import stage

WIDTH = 16
"""Bytes of a turn's id."""
TURNS_PER_TASK = 50_000
_IDS_PER_BLOCK = 1 << 16
_SORTED, _INDEXED = 16, 48
"""Most children of a node that are kept in sorted order, and behind an index of all bytes."""


class Node:
    """``path`` are the bytes from the parent to here, ``chain`` is what ends here, if anything does."""

    __slots__ = ("path", "chain", "keys", "children")

    def __init__(self, path: bytes):
        self.path, self.chain, self.keys, self.children = path, None, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self.children) <= _SORTED:
            at = self.keys.find(byte)
            return self.children[at] if at >= 0 else None
        if len(self.children) <= _INDEXED:
            return self.children[self.keys[byte] - 1] if self.keys[byte] else None
        return self.children[byte]

    def put(self, node: Node) -> None:
        """Add ``node``, or put it in the place of the child that begins with the same byte."""
        byte, n = node.path[0], len(self.children)
        if n <= _SORTED:
            at = self.keys.find(byte)
            if at >= 0:
                self.children[at] = node
                return
            at = sum(k < byte for k in self.keys)
            self.keys.insert(at, byte)
            self.children.insert(at, node)
            if n == _SORTED:
                places = bytearray(256)
                for place, key in enumerate(self.keys, 1):
                    places[key] = place
                self.keys = places
        elif n <= _INDEXED:
            if self.keys[byte]:
                self.children[self.keys[byte] - 1] = node
            elif n < _INDEXED:
                self.children.append(node)
                self.keys[byte] = n + 1
            else:
                self.children = [self.children[place - 1] if place else None for place in self.keys]
                self.children[byte], self.keys = node, None
        else:
            self.children[byte] = node

    def in_order(self) -> list[Node]:
        if _SORTED < len(self.children) <= _INDEXED:
            return [self.children[place - 1] for place in self.keys if place]
        return [c for c in self.children if c is not None]


class RadixTree:
    """Byte strings with shared beginnings; one may begin with the whole of another."""

    def __init__(self):
        self.root = Node(b"")

    def place(self, key: bytes) -> Node:
        """The node at which ``key`` ends."""
        node, at = self.root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                below = Node(key[at:])
                node.put(below)
                return below
            path = below.path
            if not key.startswith(path, at):
                rest = key[at: at + len(path)]
                same = next((i for i, (a, b) in enumerate(zip(path, rest)) if a != b), len(rest))
                upper, below.path = Node(path[:same]), path[same:]
                upper.put(below)
                node.put(upper)
                below = upper
            node, at = below, at + len(below.path)
        return node


@dataclass
class Sums:
    """What is known of a trie node; ``below`` are the places of its children's rows."""

    n: int = 0
    smallest: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    below: list[int] = field(default_factory=list)

    def add(self, other: Sums) -> None:
        self.n += other.n
        if self.smallest is None or (other.smallest is not None and other.smallest < self.smallest):
            self.smallest = other.smallest
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.below += other.below


@dataclass
class Chain:
    """A conversation's ids, the bytes of its texts, and sums by depth of what it adds to the nodes it passes."""

    key: bytes
    sizes: list[int]
    sums: dict[int, Sums]


_NOTHING = hashlib.sha256(b"").hexdigest()
_NODE = pa.schema([(name, pa.int64()) for name in
                   ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
                  + [("ends_sha256", pa.string()), ("path", pa.binary()), ("above", pa.binary())])
_PART = pa.struct([("depth", pa.int64()), ("n", pa.int64()), ("smallest", pa.int64()), ("children", pa.int64()),
                   ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])
_BUILT = _NODE.append(pa.field("key", pa.binary())).append(pa.field("sizes", pa.list_(pa.int64()))).append(
    pa.field("parts", pa.list_(_PART)))
_NODE_DDL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
             "saved_tokens bigint, ends_sha256 string, path binary, above binary")
_BUILT_DDL = _NODE_DDL + (", key binary, sizes array<bigint>, parts array<struct<depth:bigint,n:bigint,smallest:bigint,"
                          "children:bigint,leaves:bigint,saved:bigint,ends:string>>")


def _beginnings(key: bytes) -> list[bytes]:
    """A digest of every beginning of whole turns, the empty one first."""
    digest, out = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(key) + 1, WIDTH):
        out.append(digest.digest())
        digest.update(key[at: at + WIDTH])
    return out


def count_nodes(chains: list[Chain], edges: tuple[bytes, ...] = ()) -> tuple[list[dict], list[dict[int, Sums]]]:
    """The trie nodes of ``chains`` as rows, and for each edge the sums of the nodes on it.

    Nodes on the chain of an edge aren't finished, as others may hold more of them.
    They get no row, and sums of one don't go into the node above it.
    """
    tree = RadixTree()
    for chain in chains:
        tree.place(chain.key).chain = chain
    rows: list[dict] = []
    open_: list[dict[int, Sums]] = [{} for _ in edges]
    names = [_beginnings(e) for e in edges]
    # Each entry: node, end of its path in bytes, edges that pass it, children left, their sums, and chains through
    # them with the smallest depth at which these add something.
    stack = [(tree.root, 0, tuple(range(len(edges))), iter(tree.root.in_order()), Sums(), [])]
    while stack:
        node, end, on, left, sums, through = stack[-1]
        below = next(left, None)
        if below is not None:
            path = below.path
            stack.append((below, end + len(path), tuple(e for e in on if edges[e].startswith(path, end)),
                          iter(below.in_order()), Sums(), []))
            continue
        stack.pop()
        if node.chain is not None:
            through.append((min(node.chain.sums), node.chain))
        start = end - len(node.path) if stack else -1
        for depth in range(end // WIDTH, start // WIDTH, -1):
            chain = through[0][1]
            for _, passing in through:
                if depth in passing.sums:
                    sums.add(passing.sums[depth])
            through = through[:1] + [t for t in through[1:] if t[0] < depth]
            if on:
                for row in sums.below:
                    rows[row]["above"] = names[on[0]][depth]
                sums.children += len(sums.below)
                sums.below = []
                open_[on[0]][depth] = sums
                sums = Sums()
                continue
            children = sums.children + len(sums.below)
            sums.leaves += not children
            sums.saved += (sums.n - 1) * chain.sizes[depth - 1] if depth else 0
            for row in sums.below:
                rows[row]["parent_conv_id"] = sums.smallest
            rows.append({"conv_id": sums.smallest, "depth": depth, "n_convs": sums.n, "n_children": children,
                         "n_leaves": sums.leaves, "saved_tokens": sums.saved, "ends_sha256": sums.ends or _NOTHING,
                         "of": chain})
            sums = Sums(sums.n, sums.smallest, 0, sums.leaves, sums.saved, None, [len(rows) - 1])
        if stack:
            stack[-1][4].add(sums)
            stack[-1][5].extend(through)
    return rows, open_


def _chains(batches) -> Iterator[Chain]:
    """The distinct chains of sorted blocks, with a digest of all conversations that end there."""
    key, chain, ids = None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if chain is not None:
                    chain.sums[len(key) // WIDTH].ends = ids.hexdigest()
                    yield chain
                key, ids = row["key"], hashlib.sha256(row["ids"].encode())
                chain = Chain(key, row["sizes"], {len(key) // WIDTH: Sums(row["n"], row["smallest"])})
            else:
                ids.update(("," + row["ids"]).encode())
                chain.sums[len(key) // WIDTH].add(Sums(row["n"], row["smallest"]))
    if chain is not None:
        chain.sums[len(key) // WIDTH].ends = ids.hexdigest()
        yield chain


def _build(batches):
    """Finished nodes of one range of chains, and a row for each of its edges."""
    chains = list(_chains(batches))
    if not chains:
        return
    edges = (chains[0], chains[-1]) if len(chains) > 1 else (chains[0],)
    rows, open_ = count_nodes(chains, tuple(e.key for e in edges))
    for row in rows:
        del row["of"]
    for edge, parts in zip(edges, open_):
        rows.append({"key": edge.key, "sizes": edge.sizes, "parts": [
            {"depth": d, "n": s.n, "smallest": s.smallest, "children": s.children, "leaves": s.leaves, "saved": s.saved,
             "ends": s.ends} for d, s in parts.items()]})
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[at: at + 10_000], _BUILT)


def _join_edges(batches):
    """The nodes on the edges of all ranges."""
    chains: dict[bytes, Chain] = {}
    for batch in batches:
        for row in batch.to_pylist():
            chain = chains.setdefault(row["key"], Chain(row["key"], row["sizes"], {}))
            for part in row["parts"]:
                chain.sums.setdefault(part.pop("depth"), Sums()).add(Sums(**part))
    if not chains:
        return
    rows, _ = count_nodes(list(chains.values()))
    names = {key: _beginnings(key) for key in chains}
    for row in rows:
        row["path"] = names[row.pop("of").key][row["depth"]]
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[at: at + 10_000], _NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per distinct beginning of the conversations in ``(conv_id, turn, role, text)`` rows.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of
    turns, ``parent_conv_id`` the same of the beginning one turn shorter.  ``n_convs``
    counts the conversations, ``n_children`` the beginnings one turn longer, ``n_leaves``
    those below that nothing continues.  ``saved_tokens`` are the bytes of text that needn't
    be read again when what conversations share is read once.  ``ends_sha256`` digests the
    ids, in order and with commas between, of the conversations that end here.

    ``conversations`` may name more ``conv_id``; without turns they end at the root.  Turns
    are ordered by number, those with equal or no number by their content.  Null roles and
    texts count as empty, and rows without ``conv_id`` form one conversation.  No
    conversations give no rows.  A conversation's ids, 16 bytes a turn, are held in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256),
                                        1, 2 * WIDTH).alias("id"), F.octet_length(text).cast("bigint").alias("size"))
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    rows = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    chains = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes"))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    # Copies of a conversation become one row for each range of ids, so that no task holds all of them.
    blocks = stage(chains.groupBy("key", F.floor(F.col("conv_id") / _IDS_PER_BLOCK).alias("block")).agg(
        F.any_value("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("smallest"),
        F.array_join(ids, ",").alias("ids")), "conversation-blocks")
    total = blocks.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    built = stage(blocks.repartitionByRange(max(1, -(-total // turns_per_task)), "key").sortWithinPartitions("key", "block")
                  .mapInArrow(_build, _BUILT_DDL), "conversation-nodes")
    # Two rows per task of the step before.
    edges = stage(built.where("key is not null").select("key", "sizes", "parts").coalesce(1)
                  .mapInArrow(_join_edges, _NODE_DDL), "conversation-edges")
    names = [name for name in _NODE.names if name not in ("path", "above")]
    above = edges.select(F.col("path").alias("above"), F.col("conv_id").alias("found"))
    inner = (built.where("key is null").drop("path", "key", "sizes", "parts").join(broadcast_if_small(above), "above", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found")))
    return edges.select(names).unionByName(inner.select(names))

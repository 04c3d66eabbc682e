"""Repeated lines, shared beginnings of conversations and ranked search, against brute force over small made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import conversation_trie, ranked_search, repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id bigint, text string, keep string, n_lines int, n bigint, terms string"
TURNS = "conv_id bigint, turn int, role string, text string, id string, size int"


@pytest.fixture
def many_tasks(spark):
    """Shuffles with more partitions than most keys, none of them joined again."""
    changed = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7, 9, None) for i, t in rows], DOCS)


# Lines

COMMON, PAIR, SHORT = "This line stands in very many documents.", "This one stands in only two of them.", "short line"
LINES = [
    *((i, f"own line number {i} of this text\n  {COMMON.upper() if i % 2 else COMMON}\t\nend {i}") for i in range(200)),
    (200, None), (201, ""), (202, "\n\n"), (203, COMMON), (204, f"{COMMON}\n{COMMON}\nlast"),
    (205, f"{PAIR}\n{PAIR}\n{PAIR}"), (206, PAIR), *((i, SHORT) for i in range(207, 211)),
    *((i, "ä" * 19 + f"\n{'é' * 20}\r\n" + "É" * 20) for i in range(211, 215)),
    (215, f"{COMMON} \n" * 3000 + "x"), (216, f"\n{COMMON}\n" + "tail\n" * 20), (-5, COMMON),
]


def expected_lines(rows):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        out[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def test_repeated_lines(spark, many_tasks):
    got = Counter(tuple(r) for r in repeated_lines.drop_repeated_lines(documents(spark, LINES)).collect())
    assert got == expected_lines(LINES)


def test_repeated_lines_when_rows_repeat(spark):
    # Rows that share an id count as one document, and rows without an id too.
    rows = [(1, COMMON), (1, COMMON), (1, f"{COMMON}\nother"), (None, COMMON), (None, COMMON), (2, "z")]
    got = {(r.doc_id, r.text) for r in repeated_lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == set(rows)
    got = repeated_lines.drop_repeated_lines(documents(spark, [*rows, (3, COMMON)])).collect()
    assert Counter((r.doc_id, r.text, r.n_dropped) for r in got) == Counter(
        {(1, "", 1): 2, (1, "other", 1): 1, (None, "", 1): 2, (2, "z", 0): 1, (3, COMMON, 0): 1})


def test_bitmaps_are_small(spark):
    bitmaps = {r.doc_id: r.keep for r in repeated_lines.keep_bitmaps(documents(spark, LINES)).collect()}
    assert set(range(200)) <= set(bitmaps) and not {215, 216, 205, 206} <= set(bitmaps)
    assert max(map(len, bitmaps.values())) < 40


# Conversations

def expected_trie(rows, extra=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    chains = {c: tuple(t[1:] for t in sorted(own, key=lambda t: t[0])) for c, own in turns.items()}
    chains.update((c, ()) for c in extra if c not in chains)
    members, below = defaultdict(list), defaultdict(list)
    for c, chain in chains.items():
        for depth in range(len(chain) + 1):
            members[chain[:depth]].append(c)
    out, leaves, saved = set(), {}, {}
    for start in sorted(members, key=len, reverse=True):
        n = len(members[start])
        leaves[start] = sum(leaves[b] for b in below[start]) or 1
        saved[start] = sum(saved[b] for b in below[start]) + ((n - 1) * len(start[-1][1].encode()) if start else 0)
        ends = ",".join(str(c) for c in sorted(c for c in members[start] if len(chains[c]) == len(start)))
        parent = min(members[start[:-1]]) if start else None
        if start:
            below[start[:-1]].append(start)
        out.add((min(members[start]), len(start), parent, n, len(below[start]), leaves[start], saved[start],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "x", 3) for r in rows], TURNS)


# Made-up chats: one first turn that most share, copies, one that ends where others go on, odd values, a long one.
CHATS = [(c, None if t == 0 else t, "user" if t % 2 == 0 else "assistant", "Hello" if t == 0 else f"näxt {(c * 7 + t) % 11 * t}")
         for c in range(0, 300, 2) for t in range(1 + c % 5)]
CHATS += [(c, t, "user", f"copy {t}") for c in (70_001, 1, 140_001, -3, 3, 5) for t in range(3)]
CHATS += [(7, 0, None, None), (9, 0, "", ""), (11, 4, "user", "copy 0"), (11, 9, "user", "copy 1"), (13, 1, "user", "copy 0")]
CHATS += [(15, t, "user", "Hello" if t == 0 else f"{t % 3}") for t in range(500)]


@pytest.mark.parametrize("turns_per_task", [10, 60, 1_000_000])
def test_prefix_trie(spark, turns_per_task):
    extra = spark.createDataFrame([(17,), (19,), (1,)], "conv_id bigint")
    rows = conversation_trie.prefix_trie(conversations(spark, CHATS), extra, turns_per_task).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == expected_trie(CHATS, (17, 19, 1))


def test_prefix_trie_of_repeated_and_nameless_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a")]
    got = {(r.conv_id, r.depth, r.n_convs) for r in conversation_trie.prefix_trie(conversations(spark, rows)).collect()}
    assert got == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}


def test_radix_tree_grows():
    tree = conversation_trie.RadixTree()
    keys = [bytes([i, j, 7, i]) for i in range(256) for j in range(0, 256, 1 + i)] + [b"", b"\0", b"\0\0\7"]
    places = {k: tree.place(k) for k in keys}
    assert all(tree.place(k) is node for k, node in places.items()) and len(set(map(id, places.values()))) == len(set(keys))
    assert [n.path[0] for n in tree.root.in_order()] == list(range(256))


# Search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = [(i, " ".join(f"w{(i * i + k * k) % (5 + i % 37)}" for k in range(1 + i % 60))) for i in range(700)]
TEXTS += [(700 + i, "the same words w1 w2") for i in range(150)]
TEXTS += [(900, None), (901, ""), (902, ".;!\x7f"), (903, "W1_w2-w3 Äb äb"), (904, "w1 " * 20_000), (-1, "the same words w1 w2")]
QUERIES = [(0, "w1 w2 W3 w3"), (1, None), (2, "?"), (3, "unheard of"), (4, "Same words"), (5, "äb Äb äb"), (6, "w1"),
           (7, " ".join(f"w{i}" for i in range(42)))]


def expected_ranks(docs, queries, best):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    documents_, words = len(counted), sum(n for *_, n in counted)
    out = set()
    for item, text in queries:
        scores = Counter()
        for term in set(TERM.findall((text or "").translate(LOWER))):
            held = sum(term in c for _, c, _ in counted)
            rarity = math.floor(1000 * math.log((2 * documents_ + 2) / (2 * held + 1)))
            for i, c, n in counted:
                if term in c:
                    length = 50 + 50 * n * documents_ // words
                    scores[i] += rarity * (10 ** 9 * c[term] // (1000 * c[term] + 20 * length))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:best]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


def test_ranked_search(spark, monkeypatch):
    queries = spark.createDataFrame([(*q, 1) for q in QUERIES], "item_id bigint, text string, doc_id int")
    docs = documents(spark, TEXTS)
    want = expected_ranks(TEXTS, QUERIES, 50)
    assert {tuple(r) for r in ranked_search.rank_documents(docs, queries).collect()} == want
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 3)
    assert {tuple(r) for r in ranked_search.rank_documents(docs.repartition(5), queries).collect()} == want


def test_ball_tree_prunes_and_finds_all():
    import numpy as np

    draw = np.random.default_rng(3)
    n, width = 3000, 40
    # Thirty groups of vectors that share few columns.
    rows = np.repeat(np.arange(n), 4)
    columns = ((rows % 30) + draw.integers(0, 3, len(rows)) * 3) % width
    first = np.unique(rows * width + columns)
    rows, columns = first // width, first % width
    values = draw.integers(1, 10 ** 10, len(rows))
    tree = ranked_search.BallTree(rows, columns, values, width)
    wanted = np.zeros((1, width), dtype=np.int64)
    wanted[0, [2, 5]] = 1
    scores = np.bincount(rows, weights=values * wanted[0][columns], minlength=n)
    bounds = tree.bounds(wanted.astype(float))[:, 0]
    leaves = bounds[len(bounds) // 2:]
    assert all(scores[tree.order[a:b]].max() <= bound for a, b, bound in zip(tree.cuts, tree.cuts[1:], leaves))
    best = []
    tree.search(wanted[0], bounds.tolist(), np.arange(n), best, 10)
    assert sorted(best, reverse=True) == [(int(scores[i]), -int(i)) for i in np.lexsort((np.arange(n), -scores))[:10]]
    assert (leaves < best[0][0]).mean() > 0.3


def test_empty_tables(spark):
    none = documents(spark, [])
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    for result in (repeated_lines.drop_repeated_lines(none), conversation_trie.prefix_trie(conversations(spark, [])),
                   ranked_search.rank_documents(none, queries), ranked_search.rank_documents(documents(spark, TEXTS), queries.limit(0))):
        assert result.collect() == []

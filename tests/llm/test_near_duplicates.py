"""Components against all pairs of full sets, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from convoy.llm import near_duplicates as nd


def brute(rows, n, percent):
    """Smallest linked id per row by comparing every two sets."""
    def shingles(text):
        w = [x for x in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if x]
        return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    low = {}
    for (i, _), x in zip(rows, label):
        low[x] = min([y for y in (low.get(x), i) if y is not None], default=None)
    return [(i, len(s), low[x], low[x] == i) for (i, _), s, x in zip(rows, sets, label)]


def made_up():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(900)]
    texts = []
    for size in (7, 12, 40, 150):
        for _ in range(6):
            base = rng.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy))
    hot = rng.choices(words, k=148)
    for _ in range(60):
        copy = list(hot)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(148)] = rng.choice(words)
        texts.append("\n".join(copy).upper() if rng.random() < 0.1 else " ".join(copy))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One  two\n", "é É", "É é", "x" * 70000, "y z " * 9000]
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [nd.BLOCK, 16])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)  # small: loose groups are cut into parts
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, node string, kept int")
    want = sorted(brute(rows, 3, 85))
    assert sorted(map(tuple, nd.near_duplicates(docs, 3, 85).collect())) == want


def test_odd_rows(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "lone one"), (7, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, map(tuple, nd.near_duplicates(docs, 3, 85).collect())))
    assert got == sorted(map(str, [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 1, None, True),
                                   (7, 0, 7, True), (None, 0, None, True)]))
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_overlap_counts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 5000, n)).astype(np.uint64) for n in (1, 50, 3000, 4000, 4000)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert nd.overlaps(sets).tolist() == want


@pytest.mark.parametrize("limit", ["BLOCK", "PART_SHINGLES"])
def test_missing_and_repeated_ids(spark, monkeypatch, limit):
    monkeypatch.setattr(nd, limit, 50)
    rows = [(None if i % 2 else 7, t) for i, t in made_up()]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, brute(rows, 3, 85)))


def test_a_key_of_very_many_nodes_comes_in_pieces(monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 20)
    rng = np.random.default_rng(6)
    keys = np.repeat([1, 2, 3, 4], [3, 70, 1, 25])
    nodes, sketches = np.c_[np.arange(99), np.arange(99)].astype(np.uint64), rng.integers(0, 256, (99, 32)).astype(np.uint8)
    table = pa.record_batch([pa.array(keys), nd.matrix_column(nodes), nd.matrix_column(sketches)], ["key", "node", "sketch"])
    parent = list(range(99))
    for batch in nd._loose_links(table.slice(i, 8) for i in range(0, 99, 8)):
        for a, b in zip(*(nd.column_matrix(c, np.uint64, 2)[:, 0].tolist() for c in batch.columns)):
            old, new = parent[b], parent[a]
            parent = [new if x == old else x for x in parent]
    assert len(set(parent[3:73])) == len(set(parent[74:])) == 1 and len(set(parent)) == 6

"""Benchmark items planted in made-up documents, whole, edited and in part."""

import random

import numpy as np

from convoy.llm import decontamination as dc


def test_common_subsequence():
    rng = np.random.default_rng(1)
    for _ in range(100):
        a, b = (rng.integers(0, 9, rng.integers(1, 90)).astype(np.uint64) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            old = row[:]
            for j, y in enumerate(b):
                row[j + 1] = old[j] + 1 if x == y else max(row[j], old[j + 1])
        assert dc.common_subsequence(a, b) == row[-1]


def test_verbatim_parts_of_items_are_found(spark):
    rng = random.Random(7)
    common, rare = ["the", "of", "and", "to", "in"], [f"word{i}" for i in range(4000)]

    def prose(n):
        return [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]

    items = [prose(rng.choice([50, 80, 150])) for _ in range(30)]
    docs, want = [], []
    for n in range(200):
        i, length = rng.randrange(len(items)), rng.choice([8, 13, 14, 20, 30])
        start, words = rng.randrange(len(items[i]) - length + 1), prose(rng.choice([0, 9, 90, 400]))
        at = rng.randrange(len(words) + 1)
        words[at:at] = [w.title() + "." for w in items[i][start:start + length]]
        docs.append((n, " ".join(words)))
        want += [(n, i)] if length >= 13 else []
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in dc.contaminated(d, b, block_items=16).collect()) == want


def test_planted_items_are_found_and_clean_documents_left(spark):
    rng = random.Random(6)
    common, rare = ["the", "of", "and", "to", "in"], [f"word{i}" for i in range(4000)]

    def prose(n):
        return [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]

    items = [(i, prose(rng.choice([12, 30, 55, 150]))) for i in range(40)]
    docs, want = [], set()
    for n in range(200):
        words = prose(rng.choice([0, 5, 80, 400]))
        if n % 4 == 0:
            i, item = rng.choice(items)
            copy = list(item)
            for _ in range(len(copy) // 10):  # a paraphrase changes a word in ten
                copy[rng.randrange(len(copy))] = rng.choice(common)
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," if rng.random() < 0.2 else w for w in copy]
            want.add((n, i))
        docs.append((n, " ".join(words), 1.0))
    docs += [(0, docs[0][1], 0.0), (900, None, 0.0), (901, "", 0.0), (902, " .\n", 0.0), (903, "x " * 40000, 0.0)]
    bench = [(i, "\n".join(w)) for i, w in items] + [(77, None), (78, "the of"), (0, "\n".join(items[0][1]))]
    d = spark.createDataFrame(docs, "doc_id long, text string, cosine double")
    b = spark.createDataFrame(bench, "item_id long, text string")
    got = dc.contaminated(d, b, block_items=16)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == sorted(want)
    assert dc.contaminated(d.limit(0), b).count() == 0
    assert dc.contaminated(d, b.limit(0)).count() == 0

"""Held-out accuracy of the toxicity model on made-up texts, with misspelt insults."""

import random

import numpy as np

from convoy.llm import toxicity

RUDE = ["blockhead", "numbskull", "dunderhead"]


def text(rng, rude, n, change=False):
    """Words made up for the test, one in ten of them an insult if ``rude``."""
    words = ["".join(rng.choices("aeioutnrsl", k=rng.randrange(2, 9))) for _ in range(n)]
    for i in range(0, n if rude else 0, 10):
        word = rng.choice(RUDE)
        cut = rng.randrange(3, len(word) - 2)
        words[i] = word[:cut] + word[cut] * 2 + word[cut + 1:] if change else word
    return rng.choice([" ", " ", ", ", "\n"]).join(words).capitalize()


def test_scores(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, i % 5 == 0, rng.randrange(5, 120)), int(i % 5 == 0)) for i in range(900)]
    odd = [(900, None, None), (901, "", None), (902, "😀 " * 5, None), (903, text(rng, True, 40_000), None), (904, "ab" * 1_000_000, None), (0, rows[0][1], 1)]
    misspelt = [(1000 + i, text(rng, i % 2 == 0, 40, change=True), i % 2 == 0) for i in range(100)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in [*rows, *odd, *misspelt]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y, 7) for i, _, y in rows if i % 4] + [(1, 1, 7), (None, 1, 7), (2, None, 7), (5000, 1, 7)], "doc_id long, toxic int, n int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    held = [r for r in rows if r[0] % 4 == 0]
    assert sum(got[i].predicted == y for i, _, y in held) > 0.97 * len(held)
    assert sum(got[i].predicted == y for i, _, y in misspelt) > 0.9 * len(misspelt)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[900].score == got[901].score and not got[900].predicted and got[903].predicted and not got[904].predicted
    assert toxicity.train(docs, labels.where("toxic = 0")) is None and toxicity.train(docs.limit(0), labels) is None
    assert toxicity.score(docs.limit(3), None).first().score == 0


def test_word_parts():
    def parts(text):
        return set(toxicity.part_buckets(text).tolist())

    assert parts("Tree") == parts("  tree\n") == parts("(TREE)") and not parts("") and not parts(" , ")
    assert parts("tree river") == parts("tree") | parts("river")
    assert len(parts("blockhead") & parts("blokhead")) > 0.35 * len(parts("blokhead"))
    long = "tree river " * 200_000  # longer than a block
    assert np.array_equal(np.sort(toxicity.part_buckets(long)), np.sort(np.tile(toxicity.part_buckets("tree river"), 200_000)))

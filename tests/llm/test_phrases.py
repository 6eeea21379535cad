"""Collocations against a plain count of made-up texts, and the trie against a dictionary."""

import re
from collections import Counter, defaultdict

import numpy as np

from convoy.llm import phrases


def plain_collocations(rows, least, top, longest=5):
    """The same result by counting every phrase in memory."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= counts[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_texts():
    """Texts made up for the test: common words, fixed phrases and odd marks."""
    r = np.random.default_rng(11)
    common = ["Tree", "river", "été", "stone", "a", "b", "ÉTÉ", "x\x00y", " "]
    fixed = ["new york city hall", "to be or not to be", "ha ha ha ha ha ha", "red, green", "old\ttown"]
    rows = []
    for i in range(400):
        parts = [str(r.choice(common)) if r.random() < 0.8 else str(r.choice(fixed)) for _ in range(r.integers(1, 40))]
        rows.append(("".join(p + str(r.choice([" ", "  ", ". ", "\n", "\t"], p=[0.8, 0.05, 0.05, 0.05, 0.05])) for p in parts), [None, "en", "fr"][i % 3]))
    return [*rows, (None, "en"), ("", None), (" . ,", "fr"), ("only here", "it"), ("word " * 60_000, "fr"), ("w" * 600_000, "fr")]


def test_collocations_match_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    for top, part_size in ((2000, 2_000_000), (7, 20)):
        got = phrases.collocations(docs, min_count=12, top=top, part_size=part_size)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12, top)
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("lang = 'it'"), min_count=2).count() == 0


def test_score_is_exact_beyond_64_bits(spark, monkeypatch):
    a, n, left, right = 10**11 + 7, 10**14 + 3, 10**12 + 1, 10**11 + 9
    counts = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)], "lang string, phrase string, size int, a long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (counts, spark.createDataFrame([("en", n)], "lang string, n long")))
    assert phrases.collocations(None).first().score == 1000 * a * n // (left * right)


def test_trie_holds_all_phrases():
    r = np.random.default_rng(5)
    known = {(w,) for w in range(1, 60)}
    for size in range(2, 5):
        known |= {(*p, int(w)) for p in list(known) if len(p) == size - 1 for w in r.integers(1, 60, r.integers(0, 9))}
    known = sorted(known)
    number = {p: i + 1 for i, p in enumerate(known)}
    trie = phrases.Trie(np.array([number[p] for p in known], np.uint64), np.array([number.get(p[:-1], 0) for p in known], np.uint64),
                        np.array([p[-1] for p in known], np.uint64))
    text = r.integers(1, 64, 20_000).astype(np.uint64)
    piece = np.arange(len(text)) // 50
    total = np.zeros(trie.size)
    trie.count(phrases.Words(text, text, text, piece, text, text), 4, total)
    expected = Counter(tuple(text[i:i + k].tolist()) for k in range(1, 5) for i in range(len(text) - k + 1) if piece[i] == piece[i + k - 1])
    assert [int(total[s]) for s in trie.slot] == [expected[p] for p in known]
    assert total.sum() == sum(expected[p] for p in known)


def test_driver_gets_no_phrases(spark, monkeypatch):
    """Tries are built in the tasks, so however many phrases there are, none reaches the driver."""
    built = []
    whole = phrases.Trie.__init__
    monkeypatch.setattr(phrases.Trie, "__init__", lambda self, *a: (built.append(1), whole(self, *a))[1])
    monkeypatch.setattr(type(spark.range(1)), "toArrow", lambda self: built.append(2))
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    counts, _ = phrases.phrase_counts(docs, min_count=12, part_size=50)
    assert counts.where("size > 1").count() > 50 and not built

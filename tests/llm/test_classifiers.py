"""Held-out accuracy of the language and quality models on made-up texts."""

import random

from convoy.llm import language_id, quality

LETTERS = {"aa": "aeioutnrs", "bb": "aeiouzkvw", "cc": "éèçàlmnpq"}


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, LETTERS[lang], rng.randrange(3, 60)), lang) for i in range(600) for lang in [rng.choice(list(LETTERS))]]
    rows[:3] = [(0, None, "aa"), (1, "12 34 !!", "bb"), (2, "", None)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, lang string, score string")
    model = language_id.train(docs.where("doc_id % 5 != 0"))
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and got[0].score == 0
    held = [i for i, _, _ in rows if i % 5 == 0 and i]
    assert sum(got[i].lang_pred == rows[i][2] for i in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(docs.limit(5), None).collect()} == {"und"}


def test_languages_of_one_other_script(spark):
    letters = {"xx": "абвгдежзик", "yy": "икклмнопрс"}  # made up, with most letters of their own
    rng = random.Random(4)
    rows = [(i, words(rng, letters[lang], rng.randrange(4, 40)).upper(), lang) for i in range(300) for lang in [rng.choice(["xx", "yy"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.predict(docs.where("doc_id % 5 = 0"), language_id.train(docs.where("doc_id % 5 != 0"))).collect()
    assert sum(r.lang_pred == r.lang for r in got) > 0.97 * len(got)


def test_quality(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text, good = words(rng, "aeioutnrs", rng.randrange(5, 60)), rng.random() < 0.8
        if not good:  # junk made up for the test: shouting, symbols, one word over and over
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), " ".join(w + f" {w}" * 9 for w in text.split())])
        rows.append((i, text, good, 7))
    rows += [(600, None, True, 7), (601, "", None, 7), (602, "tone " * 50000, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean, predicted int")
    got = {r.doc_id: r for r in quality.score(docs, quality.train(docs.where("doc_id % 4 != 2"))).collect()}
    held = [i for i in range(600) if i % 4 == 2]
    assert sum(got[i].predicted == rows[i][2] for i in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values()) and got[602].predicted == 0
    assert quality.train(docs.where("good")) is None
    assert quality.score(docs.limit(2), None).first().score == 0.5


def test_one_text_over_and_over(spark):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "'the same made-up text' AS text", "'en' AS lang", "id % 2 = 0 AS good")
    assert {r.lang_pred for r in language_id.predict(docs, language_id.train(docs)).select("lang_pred").distinct().collect()} == {"en"}
    both = docs.where("good").unionByName(docs.where("NOT good").selectExpr("doc_id", "'### ### $$$' AS text", "lang", "good"))
    scores = quality.score(both, quality.train(both)).groupBy("good").avg("score").collect()
    by_label = {r.good: r["avg(score)"] for r in scores}
    assert by_label[True] > by_label[False]

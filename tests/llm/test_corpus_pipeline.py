"""The stages together, on the small table with nulls and repeated rows and on no rows."""

import random

import corpus_pipeline as cp


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.unionByName(docs.limit(3))
    columns, texts = docs.columns, {r.text for r in docs.select("text").collect()}
    before = docs.count()
    for name, stage in cp.STAGES:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == (columns if name != "mix sources" else [*columns, "taken"])
        assert 0.5 * before < docs.count() <= before
    rows = docs.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    assert all(r.text for r in rows) and any(r.text not in texts for r in rows)
    assert not any("@mail" in r.text for r in rows)


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, odd_dir)
        assert docs.count() == 0


def test_texts_without_languages_are_kept(spark, odd_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 !", None), (4, "été", None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, cp.identify_languages(spark, docs, odd_dir).collect())) == [(1, "some words", None), (4, "été", None)]


def test_missing_and_repeated_ids_lose_no_text(spark, odd_dir):
    rng = random.Random(3)
    texts = [" ".join(f"word{rng.randrange(5000)}" for _ in range(40)) for _ in range(12)]
    item = spark.read.parquet(f"{odd_dir}/benchmark.parquet").where("length(text) > 200").first().text
    rows = [(None, t) for t in texts[:5]] + [(7, t) for t in texts[5:10]] + [(8, texts[10]), (9, texts[11])]
    copies = [(7, texts[10] + " more"), (None, texts[11]), (None, item), (7, item + " again")]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows + copies], "doc_id long, text string, lang string, source string")
    kept = cp.drop_near_duplicates(spark, docs, odd_dir)
    assert sorted(r.text for r in kept.collect()) == sorted([*texts[:10], texts[10] + " more", texts[11], item + " again"])
    clean = cp.drop_benchmark_leaks(spark, kept, odd_dir)
    assert sorted(r.text for r in clean.collect()) == sorted([*texts[:10], texts[10] + " more", texts[11]])
    mixed = cp.mix(spark, clean, odd_dir).collect()
    assert len(mixed) == 12 and sum(r.taken for r in mixed) > 480

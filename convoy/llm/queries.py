"""The text jobs over a data folder: ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm import html_text, language_id, personal_data, quality, toxicity
from convoy.llm.decontamination import contaminated
from convoy.llm.near_duplicates import near_duplicates
from convoy.llm.nearest import top_inner_products
from convoy.llm.phrases import collocations
from convoy.llm.source_mix import mix_sources
from convoy.llm.token_counts import count_tokens
from convoy.llm.web_archive import archive_pages
from convoy.session import new_work_dir
from convoy.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's token count under a word-end BPE vocabulary (``word_bpe_49k.json`` in TOKENIZER_DIR)."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best neighbours of every twentieth vector, by the inner product of vectors in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = ~F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = vectors.where(F.col("x").isNotNull() & finite).select("vec_id", F.transform("x", lambda x: F.floor(64 * x)).alias("embedding"))
    return top_inner_products(steps, F.col("vec_id") % 20 == 0)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from deduplicated archives in a fresh shared folder."""
    records = archive_pages(read_table(spark, data_dir, "pages"), new_work_dir(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents that name theirs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    model = language_id.train(docs.where(fold != 0))
    found = language_id.predict(docs.select("doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")  # contradictory labels don't count
    labelled = docs.where(fold != 2).join(labels.hint("shuffle_hash"), "doc_id").select("text", (F.col("high") == 1).alias("good"))
    found = quality.score(docs.withColumn("held_out", F.coalesce(fold == 2, F.lit(False))), quality.train(labelled))
    return found.select("doc_id", "held_out", "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(fold != 2))
    found = toxicity.score(docs.withColumn("held_out", F.coalesce(fold == 2, F.lit(False))), model)
    return found.select("doc_id", "held_out", "score", "predicted")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two to five words that occur 100 times or more."""
    return collocations(read_table(spark, data_dir, "documents").select("text", "lang"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by pattern, a digest of those spans, and all spans with the learned ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.learn(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.concat("base", "learned")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = html_text.extract(pages, html_text.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

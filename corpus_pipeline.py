"""A corpus made ready for training: five stages over ``documents``, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm import language_id, personal_data
from convoy.llm.decontamination import contaminated
from convoy.llm.near_duplicates import near_duplicates
from convoy.llm.source_mix import mix_sources
from convoy.session import write_scratch
from convoy.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a letter; ``lang`` is filled in where it was missing, if any document names its own."""
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language_id.train(docs)
    if model is None:
        return written
    found = language_id.predict(written.withColumnRenamed("lang", "given"), model)
    return found.withColumn("lang", F.coalesce("given", "lang_pred")).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``_row``, since ids may be missing or repeat; written, so that it stays the same."""
    return write_scratch(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")[0]


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles."""
    rows = numbered(docs)
    groups = near_duplicates(rows, shingle_words=5, min_percent=80, id_col="_row").select("_row", "component_id")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item and no long quote of one."""
    rows = numbered(docs)
    leaks = contaminated(rows, read_table(spark, data_dir, "benchmark"), id_col="_row").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    clean = personal_data.redact(docs, personal_data.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighted mix reads, with ``taken``: the words it takes of each, repeats counted."""
    rows = numbered(docs)
    plan = mix_sources(rows, also=["_row"]).where("taken > 0").select("_row", "taken")
    return rows.join(plan, "_row").select(*docs.columns, "taken")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of a data folder and return the last one's rows."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_scratch(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

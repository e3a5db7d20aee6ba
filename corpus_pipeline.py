"""From raw documents to token ids, in stages that each work on what the one before has kept.

A stage takes a session, the documents so far and the folder of the tables, and returns a DataFrame;
all but the last return the columns of ``documents``. ``run`` writes each stage's result before the
next one reads it, so a stage starts from files and not from all work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import decontamination, jobs, pair_bpe, simhash, surrogates, toxicity
from padron.session import checkpoint_root, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = jobs.toxicity_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and documents without an id."""
    jobs.bound_batches(spark)
    found = simhash.near_duplicate_groups(docs)
    path = work_path(spark, "duplicates")
    # Written, so that Spark knows the size of the list and need not move the texts if it is small.
    found.where("group < id").select(F.col("id").alias("later")).distinct().write.parquet(path)
    later = spark.read.schema("later bigint").parquet(path)
    return docs.join(later, F.col("doc_id") == F.col("later"), "left_anti")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in a benchmark passage, without these
    passages. All other texts, null and empty ones too, stay as they are."""
    clean = decontamination.without_passages(docs, jobs.table(spark, folder, "benchmark"), count="_cut")
    length = F.when(F.col("_cut") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    jobs.bound_batches(spark)
    changed = surrogates.with_surrogates(docs, jobs.SURROGATE_KEY, count="_replaced")
    length = F.when(F.col("_replaced") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", length).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens`` and ``token_ids``, packed as unsigned 32-bit integers."""
    jobs.bound_batches(spark)
    ids = docs.select("doc_id", "lang", "source", pair_bpe.encode(F.col("text"), jobs.vocabulary("word_bpe_49k.json")).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over all documents of ``folder``."""
    checkpoint_root(spark)
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)

"""Jobs on the tables of a folder: ``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings``.

Each function takes a session and the folder and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import (
    decontamination, language, main_text, pair_bpe, periodic_runs, repeated_windows, simhash, spelling, surrogates, toxicity, training_order,
    vector_join, web_archive,
)
from padron.session import checkpoint_root, work_path

# Who knows this key can recompute surrogates. Without one of your own, each process draws a new one, so
# surrogates of different runs don't match.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
# The training order is no secret, and a stopped run needs the same one again.
ORDER_KEY = "epoch-1"

# Rows go to Python workers in batches of at most so many bytes, however long their texts are.
BATCH_BYTES = "4m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Bounds the memory that Python workers need for a batch, unless the cluster sets a bound."""
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, in a session that is set to read it in bounded batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is left out of training: a quarter of all, by the CRC-32 of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data: ``doc_id, text, n_replaced``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, SURROGATE_KEY, count="n_replaced")


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token sequences in training order to a new folder, and returns each
    sequence's place: ``docs, slot, shard, byte, path``."""
    checkpoint_root(spark)
    path = work_path(spark, "training-order")
    sequences = training_order.token_sequences(table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return training_order.write_in_training_order(sequences, path, ORDER_KEY).withColumn("path", F.lit(path))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads them back: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to, url``."""
    checkpoint_root(spark)
    path = work_path(spark, "archive")
    web_archive.write_captures(table(spark, folder, "pages"), path)
    return web_archive.capture_summary(web_archive.assemble_captures(web_archive.read_records(spark, path, payloads=False)))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal vectors: ``vec_id, n_links, component_id, kept``."""
    found = vector_join.near_vectors(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), "kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", pair_bpe.round_trip(F.col("text"), vocabulary("word_bpe_49k.json")).alias("x")).select("doc_id", "x.*")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """A model from the labelled documents that are not held out."""
    known = labels.select(F.col("doc_id").alias("labelled"), "toxic")
    texts = docs.where(~held_out()).where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return toxicity.learn_toxicity(texts.join(known, F.col("doc_id") == F.col("labelled")), text_hash="text_hash")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has: ``doc_id, n_words,
    n_removed, kept_sha256``."""
    found = repeated_windows.without_repeated_passages(table(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"])
    return found.select(F.col("id").alias("doc_id"), "n_words", length.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text: ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated``."""
    checkpoint_root(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_contamination(docs, table(spark, folder, "benchmark"), name="x")
    return found.select(
        "doc_id", "x.n_words", "x.n_hit", F.size("x.items").cast("bigint").alias("n_items"),
        decontamination.names_digest(F.col("x.items")).alias("items_sha256"), "x.contaminated",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document: ``doc_id, fingerprint,
    component_id``."""
    found = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), simhash.as_hex(F.col("print")).alias("fingerprint"), F.col("group").alias("component_id"))


def spelling_variants_of_texts(docs: DataFrame) -> DataFrame:
    """The words of all texts with their more frequent spellings: ``word, form, root, n, n_near, form_n``."""
    return spelling.spelling_variants(spelling.word_counts(F.col("text"), docs))


def periodic_runs_of_texts(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: ``doc_id, n_runs``, the longest run's ``start, length, period,
    exponent_milli`` (how often its period fits in, in thousandths), and digests of all runs and of the
    text without repeats."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("x"))
    found = found.select("doc_id", "x.runs", "x.kept", periodic_runs.longest_run(F.col("x.runs")).alias("longest"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.learn_labeller(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))

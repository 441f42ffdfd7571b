"""The operators over whole tables, with production parameters.

Each function takes the session and a folder with the Parquet tables
``documents``, ``pages``, ``benchmark`` and ``labels``, and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm import (benchmark_overlap, credentials, host_rules, personal_data, sequence_files,
                           simhash, source_mix, spans, storage, token_transducer, url_cascade)
from faresight.llm.main_text import extracted_text
from faresight.llm.toxicity import labelled_texts, toxicity_scores

#: Host and path rules for crawled pages.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
             ("org/fr/", "allow"))
#: Longest text, in tokens, that fits one training sequence.
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    storage.text_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to that in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it and its source let it pass."""
    docs = table(spark, folder, "documents")
    measured = storage.saved(docs.select("doc_id", "source", host_rules.signals(F.col("text")).alias("s")),
                             "signals")
    hosts = storage.saved(host_rules.host_verdicts(measured, "source", "s"), "verdicts")
    return host_rules.judge(measured, hosts, "source", "s").select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
        "base_failed", "kept", "s.severity", "host_rate", "host_verdict")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    hits = benchmark_overlap.benchmark_hits(table(spark, folder, "documents"),
                                            table(spark, folder, "benchmark"))
    return hits.select(F.col("key").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), "n_hit",
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       benchmark_overlap.contaminated().alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return (url_cascade.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def _span_digest(found: DataFrame, kinds: tuple[str, ...], counted: tuple[str, ...]) -> DataFrame:
    found = found.withColumn("spans", spans.in_order(F.col("spans"), kinds))
    base = F.filter("spans", lambda s: s["base"])
    return found.select(F.col("key").alias("doc_id"),
                        *[spans.count_of(F.col("spans"), k).alias(f"n_{k}") for k in counted],
                        F.sha2(spans.written(base), 256).alias("base_sha256"),
                        spans.written(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.personal_spans(table(spark, folder, "documents"))
    return _span_digest(found, personal_data.KINDS, personal_data.KINDS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    text = F.coalesce("text", F.lit(""))
    counts = token_transducer.token_counts(F.col("text"), tokenizer("byte_bpe_50k.json"))
    return (table(spark, folder, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counts.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys and other credentials."""
    found = credentials.secret_spans(table(spark, folder, "documents"))
    return _span_digest(found, credentials.KINDS, credentials.KINDS[:3])


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token sequences and returns what the files hold of each."""
    index = sequence_files.write_sequences(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return sequence_files.read_checksums(index).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "first")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes of every document, and in which slot first."""
    by_document, _ = source_mix.mix(table(spark, folder, "documents"))
    return by_document.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken",
                              "first_slot")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").filter(~held_out)
    score = toxicity_scores(labelled_texts(docs, labels), F.col("text"))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other surroundings."""
    return (table(spark, folder, "pages").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

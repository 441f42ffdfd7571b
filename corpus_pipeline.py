"""From raw documents to token files, in five stages.

Each stage takes the session, the documents its predecessor kept, and the
folder of the source tables.  All stages but the last return documents with
unchanged columns; ``run`` writes each stage's result to the shared folder and
reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.llm import benchmark_overlap, host_rules, sequence_files, simhash, source_mix, storage
from faresight.llm.queries import table, tokenizer


#: Short documents pass if nothing else speaks against them; most of them are clean.
LIMITS = host_rules.QualityLimits(min_words=1)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules of their host."""
    return host_rules.passing_documents(docs, limits=LIMITS)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more."""
    return benchmark_overlap.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as their source's target weight asks for."""
    return source_mix.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as token sequences; returns the files' index with checksums."""
    index = sequence_files.write_sequences(docs, tokenizer("word_bpe_49k.json"))
    return sequence_files.read_checksums(index).withColumnRenamed("key", "doc_id")


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates),
          ("decontamination", decontamination), ("source weights", source_weights),
          ("token files", token_files)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

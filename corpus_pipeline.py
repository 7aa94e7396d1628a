"""From raw documents to token files: keep text in a known language, one document of
each group of near-duplicates, nothing that repeats a benchmark, and a mix that is
mostly clean text; then write token ids.

Each stage reads what the one before it wrote. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import without_leaks
from starloom.llm.language import fit_languages, in_known_language
from starloom.llm.mixing import TARGETS, labelled_domains, mixing_rates, used_once
from starloom.llm.near_duplicates import without_near_duplicates
from starloom.llm.staging import staged
from starloom.llm.token_files import token_documents


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language: null, empty, or without a letter."""
    return in_known_language(docs, fit_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out low-quality and toxic text to its share of the tokens; no document is used twice."""
    labels = labelled_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return used_once(docs, mixing_rates(docs, labels, TARGETS, keep="clean"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return each document's file and place in it."""
    return token_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("mixing", mixed_to_targets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

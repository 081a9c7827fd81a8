"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mix and encode it.

STAGES lists the steps in order. Each takes (spark, docs, base_dir) and returns
a DataFrame, which is written as Parquet and read again as the next step's
docs, so a step never repeats the work of those before it. All steps but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcredit.llm import decontaminate, mixing, quality, simhash, token_files
from adcredit.llm.common import stored
from adcredit.llm.queries import tokenizer_path
from adcredit.sources.storage import scratch_dir
from adcredit.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    return decontaminate.without_passages(docs, read_table(spark, base_dir, "benchmark", ["item_id", "text"]))


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token files of the documents, and each document's place in them."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_path())
    return token_files.token_index(spark, path)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing sources to target weights", source_mixing),
    ("token-ID / binary output", token_output),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``base_dir``; returns the token index."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.split()[0].lower().replace("/", "-"))
    return docs

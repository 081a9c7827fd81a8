"""The text operators with production parameters, bound to a folder of stored tables.

Every function takes (spark, base_dir), where ``base_dir`` holds the Parquet
tables documents, pages, benchmark and labels, and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import (
    class_model,
    decontaminate,
    fill_in_middle,
    filter_audit,
    html_text,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    token_files,
    urls,
)
from adcredit.llm.common import stored
from adcredit.sources.storage import scratch_dir
from adcredit.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's word measures and whether the quality rules keep it."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    measured = stored(documents.select("doc_id", quality.text_measures(F.col("text")).alias("m")).select("doc_id", "m.*"), "measures")
    judged = quality.judge(measured, quality.fit_rules(measured))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "probability")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's host, path, rule and verdict."""
    return urls.judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license labels of each document, with the places of the base phrases."""
    found = licenses.scan_licenses(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    base = F.filter("notices", lambda n: n["base"])
    words = F.transform(base, lambda n: n["first_word"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, sources weighing 3, 1, 2 in turn."""
    sizes = mixing.document_sizes(read_table(spark, base_dir, "documents", ["doc_id", "text", "source"]))
    return mixing.mixed_sizes(sizes).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of each document, and whether the model could have learned from it."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    predicted = language.identify(documents, language.fit_on(documents))
    return predicted.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "switches")


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in newly written token files, and a checksum of its ids as read back from them."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents", ["doc_id", "text"]), path, tokenizer_path())
    return token_files.token_index(spark, path)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and its place."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return decontaminate.find_passages(documents, read_table(spark, base_dir, "benchmark", ["item_id", "text"]))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove in each of their orders, by source, and which labelled documents that costs."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text", "source"])
    rows = filter_audit.measured_rows(documents, read_table(spark, base_dir, "labels", ["doc_id", "quality", "toxic"]))
    return filter_audit.audit(rows, filter_audit.failing_rows(rows))


def middle_filling(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is reordered for filling in the middle, with digests of the output and of the text restored from it."""
    outputs = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return fill_in_middle.output_digests(outputs)


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is by a model of word classes and by word counts, learned from nine documents in ten."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"]).withColumn("held_out", class_model.held_out(F.col("doc_id")))
    words = class_model.count_words(documents)
    model = class_model.fit(documents, words)
    scored = class_model.score(documents, words, model).withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

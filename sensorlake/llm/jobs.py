"""Corpus jobs ``job(spark, tables_root) -> DataFrame`` over documents, pages and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import decontamination, main_text, mixing, personal_data, quality, search, sharding, similarity_join, token_files, url_filter, warc
from . import token_counts as token_count
from .common import scratch_path, table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of near copies of every document."""
    found = similarity_join.similar_documents(table(spark, root, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also reworded ones."""
    return decontamination.find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weighted sources takes of every document."""
    return mixing.mix_report(table(spark, root, "documents"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and position of every document after a global shuffle into 16 shards."""
    return sharding.shard_report(table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a lower-case word vocabulary, and which exceed a 2048-token context."""
    return token_count.count_tokens(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, then read every document's ids back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path, with_ids=False)


def archives_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, then read every record back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.archive_report(warc.read_archives(spark, path))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without its site's template."""
    return main_text.extract_main_text(table(spark, root, "pages"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and credentials in every document, as spans."""
    return personal_data.personal_data_report(table(spark, root, "documents"), personal_data.train_scorer(spark))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search.ranked_search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page by its address and its site's links."""
    return url_filter.judge_urls(table(spark, root, "pages"))

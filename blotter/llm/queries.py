"""The corpus operators applied to the tables of a folder, whole and with
production parameters. Each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    decontamination, even_packing, license_scan, ngram_join, packing, quality_rules, repeat_removal, token_files, toxicity, url_filter,
)
from blotter.llm.saving import new_folder, saved

#: Domains and languages that are settled without looking at the pages.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_spans(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and texts found in documents."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.group_similar(_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    return repeat_removal.removal_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and position of every document."""
    return packing.pack(packing.token_counts(_table(spark, folder, "documents"), tokenizer_path()))


def evenly_packed(spark: SparkSession, folder: str) -> DataFrame:
    """The training window and position of every piece of all documents."""
    return even_packing.pack_evenly(_table(spark, folder, "documents"), tokenizer_path())


def token_files_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files; place and checksum of each."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer_path())
    return token_files.token_index(spark, path)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out: their
    labels teach nothing and can measure the accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = toxicity.score_documents(_table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "evidence", "words",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page."""
    pages = url_filter.with_text_labels(_table(spark, folder, "pages"))
    return url_filter.judge_pages(pages, URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    # Written once: the cutoffs and the verdicts both read the measures.
    measured = saved(quality_rules.measure(_table(spark, folder, "documents")))
    judged = quality_rules.judge(measured, _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "stratum", "reasons",
    )

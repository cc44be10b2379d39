"""Queries over a data folder: each reads ``<folder>/<table>.parquet`` and runs one operator over all of it.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.llm import (
    complement_packing,
    deobfuscation,
    filter_audit,
    guess_cost,
    kneser_ney_toxicity,
    link_trust,
    pivot_index,
    record_files,
    semantic_decontamination,
    simhash_trie,
    source_mixing,
    token_alignment,
)
from paxcast.storage import new_run_dir, table_path

WORD_TOKENIZER, WORD_END_ID = "word_bpe_49k.json", 1
BYTE_TOKENIZER, BYTE_END_ID = "byte_bpe_50k.json", 2
PIECE_TOKENIZER = "piece_bpe_32k.model"
TEST_PARTS = 5

#: The longest rule that fits an address decides.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors that point almost the same way."""
    return pivot_index.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as token records, read them back, and give each text's place and checksum."""
    path = new_run_dir(spark, "token-records")
    docs = _table(spark, data_dir, "documents")
    record_files.write_token_records(docs, path, tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
    return record_files.record_checksums(spark, path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all texts, disguised or not."""
    return deobfuscation.personal_data_digests(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of all texts in training sequences of 1,024 tokens."""
    docs = _table(spark, data_dir, "documents")
    return complement_packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that hold a benchmark passage, word for word or reworded."""
    return semantic_decontamination.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all texts."""
    return guess_cost.secret_digests(_table(spark, data_dir, "documents"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts with nearly the same SimHash."""
    return simhash_trie.near_duplicate_groups(_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all texts; a fifth of the labels is held out, by a checksum of the id, to measure it."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), _held_out()
    model = kneser_ney_toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = kneser_ney_toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % TEST_PARTS == 0


def url_verdicts(spark: SparkSession, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Verdicts on all page addresses by ``URL_RULES`` and the links between hosts."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return link_trust.judge_urls(pages, rules, links)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each order, by language."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources by weight takes from each text."""
    return source_mixing.mix_sources(_table(spark, data_dir, "documents"))[0]


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in all texts."""
    docs = _table(spark, data_dir, "documents")
    return token_alignment.align_token_digests(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))

"""From a raw corpus to packed training sequences.

``STAGES`` are applied in order.  Each takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, the last one their places in training sequences; ``run`` writes each result as Parquet and hands it on.
``data_dir`` holds the ``labels`` that toxicity is learned from and the ``benchmark`` to keep out.

Rows with a null or repeated doc_id pass every stage like any other: a row is dropped only for its own text, or,
where a text's duplicates share a group, because another row of the group stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.llm import complement_packing, guess_cost, kneser_ney_toxicity, semantic_decontamination, simhash_trie
from paxcast.llm.jobs import BYTE_END_ID, BYTE_TOKENIZER, tokenizer_path
from paxcast.storage import new_run_dir, table_path, write_and_reload

ROW = "_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are rated ordinary; the models learn from all labelled ones."""
    model = kneser_ney_toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return kneser_ney_toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, written so that it stays the same when read again."""
    return write_and_reload(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{new_run_dir(spark, 'rows')}/rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the first one."""
    rows = _with_row_keys(spark, docs)
    groups = simhash_trie.near_duplicate_groups(rows, ROW)
    return rows.join(groups.where(F.col(ROW) != F.col("component_id")).select(ROW), ROW, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows = _with_row_keys(spark, docs)
    leaks = semantic_decontamination.find_benchmark_passages(rows, benchmark, ROW).select(ROW).distinct()
    leaks = write_and_reload(leaks, f"{new_run_dir(spark, 'leaks')}/rows")
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep all documents, with the secrets in them masked and their length set anew."""
    masked = guess_cost.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in training sequences."""
    return complement_packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns the packed sequences."""
    base = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{base}/stage-{number}")
    return docs

"""Category encoding: stacked categories, frequency-ranked vocabularies, indices, vectors.

Vocabularies are computed as distributed aggregates: the categorical columns are stacked
into ``(column_name, category)`` pairs, counted with a map-side partial aggregation (so a
hot category costs one partial row per task, not a skewed shuffle), and ranked within each
column by descending count, ties by ascending code point.  The ranking never gathers a
column's vocabulary into one task: the counts are range-sorted over all tasks, written to
the shared folder with their global sort position, and renumbered per column from a small
table of per-partition offsets.  Model
inputs are indexed by joining that table to the rows; MLlib's trees recognise a category only
by nominal metadata, which the indexer attaches where it is asked to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxcast import preset, storage

# HLL sketch precision for distinct-count estimates: 2^14 registers, ~0.8% standard error,
# exact counts while a column has few values.
SKETCH_LG_K = 14


def category_union(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """UNION ALL of the categorical columns of two inputs, tagged with ``source``; repeats kept."""
    cols = list(columns)
    left = train.select(F.lit("train").alias("source"), *cols)
    right = test.select(F.lit("test").alias("source"), *cols)
    return left.unionByName(right)


def stack_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long format ``(column_name, category)``: one row per non-NULL categorical value."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
            for c in columns
        ]
    )
    stacked = df.select(F.inline(pairs))
    return stacked.where(F.col("category").isNotNull())


def stack_values(df: DataFrame, columns: Sequence[str], *kept: str) -> DataFrame:
    """Long format ``(column_name, value, *kept)``: each column's value as text, NULL included."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs)), *kept)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, category, n)``: how often each value of each column occurs."""
    return stack_categories(df, columns).groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("n")
    )


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency-ranked vocabulary: ``(column_name, category, n, category_index)``.

    Index 0 is the most frequent value; ties go to the smaller value in code-point order
    (Spark compares strings by their UTF-8 bytes, which orders by code point).  NULL is
    not a category.  The counts are written once to the shared folder (see
    ``rank_counts``), so the result is materialized.
    """
    return rank_counts(category_counts(df, columns))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Number ``(column_name, category, n)`` rows 0, 1, ... per column by (n desc, category).

    Equal to ``row_number() - 1`` over a window partitioned by ``column_name``, without
    putting a column's whole vocabulary into one task.  The rows are range-partitioned and
    sorted over ``(column_name, n desc, category)``, so every column's rows are a run of
    consecutive partitions, and each row stores ``monotonically_increasing_id`` -- the
    partition index in the upper bits, the position within the sorted partition in the
    lower.  The sorted rows are written to the shared folder, so every later read sees
    the same numbering, also after a lost executor.  A row's index is the number of the
    column's rows in earlier partitions plus its position among the column's rows in its
    own partition.  The offsets table has one row per (partition, column) pair that holds
    rows; as each column is one run of partitions, that is at most the number of columns
    plus the number of partitions, so it is broadcast.
    """
    spark = counts.sparkSession
    order = [F.col("column_name"), F.desc("n"), F.asc("category")]
    ordered = (
        counts.select("column_name", "category", "n")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__position", F.monotonically_increasing_id())
    )
    stored = storage.write_and_reload(ordered, storage.new_run_dir(spark, "vocabulary"))
    part = F.shiftright(F.col("__position"), 33)
    runs = stored.groupBy("column_name", part.alias("__part")).agg(
        F.count(F.lit(1)).alias("__size"), F.min("__position").alias("__first")
    )
    before = Window.partitionBy("column_name").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = runs.select(
        "column_name",
        "__part",
        "__first",
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"),
    )
    numbered = stored.withColumn("__part", part).join(
        F.broadcast(offsets), ["column_name", "__part"]
    )
    index = F.col("__start") + F.col("__position") - F.col("__first")
    return numbered.select("column_name", "category", "n", index.cast("int").alias("category_index"))


def vocabulary_sizes(vocab: DataFrame) -> DataFrame:
    """``(column_name, n_categories)`` of a vocabulary."""
    return vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_categories"))


def vocabulary_size_map(vocab: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of categories per column (a handful of numbers, fetched to the driver)."""
    sizes = vocabulary_sizes(vocab.where(F.col("column_name").isin(list(columns)))).collect()
    found = {r.column_name: int(r.n_categories) for r in sizes}
    return {c: found.get(c, 0) for c in columns}


# Vocabulary rows that ``index_by_join`` broadcasts over all columns together; the columns
# beyond are joined by a shuffle instead.
BROADCAST_VOCABULARY_ROWS = 1_000_000


def index_by_join(
    df: DataFrame,
    vocab: DataFrame,
    columns: Sequence[str],
    broadcast_rows: int = BROADCAST_VOCABULARY_ROWS,
) -> DataFrame:
    """Add ``<column>_idx`` (double) to every row: the value's index in ``vocab``.

    NULL and unseen values get the column's vocabulary size.  No label passes through the
    driver: each column's vocabulary is joined to the rows, by broadcast when its row
    count (checked first) and those of the columns broadcast before it are at most
    ``broadcast_rows`` together -- a map-side join, the rows are not shuffled -- and by a
    shuffle join otherwise.  ``vocab`` should be materialized
    (written or cached): every column's join reads it.
    """
    cols = list(columns)
    sizes = vocabulary_size_map(vocab, cols)
    out, sent = df, 0
    for c in cols:
        cat, idx = f"__category_{c}", f"__index_{c}"
        side = vocab.where(F.col("column_name") == c).select(
            F.col("category").alias(cat), F.col("category_index").alias(idx)
        )
        if sent + sizes[c] <= broadcast_rows:
            side, sent = F.broadcast(side), sent + sizes[c]
        out = out.join(side, F.col(c).cast("string") == F.col(cat), "left")
        out = out.withColumn(
            preset.index_column(c), F.coalesce(F.col(idx), F.lit(sizes[c])).cast("double")
        ).drop(cat, idx)
    return out


class VocabularyIndexer(Transformer, MLWritable, MLReadable):
    """Pipeline stage that adds ``<column>_idx``: each value's index in a written vocabulary.

    NULL and unseen values get one extra index (the vocabulary size).  The vocabulary is
    joined to the rows (``index_by_join``), so its labels never reach the driver and their
    number has no limit.  It is saved beside the stage's settings, so pipelines that hold the stage
    can be saved and loaded.  The indices of ``sets`` carry nominal metadata: MLlib's trees split
    them as category sets, all others as ordered ranks.  Scores streams as well as tables.
    """

    def __init__(self, vocab: DataFrame, columns: Sequence[str], sets: Sequence[str] = ()):
        super().__init__()
        self.vocabulary, self.columns, self.sets = vocab, list(columns), list(sets)
        self.sizes = vocabulary_size_map(vocab, self.columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed = index_by_join(dataset, self.vocabulary, self.columns)
        for column in self.sets:
            name = preset.index_column(column)
            nominal = {"ml_attr": {"type": "nominal", "num_vals": self.sizes[column] + 1}}
            indexed = indexed.withMetadata(name, nominal)
        return indexed


    def write(self) -> MLWriter:
        return _IndexerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _IndexerReader()


class _IndexerWriter(MLWriter):
    def __init__(self, indexer: VocabularyIndexer):
        super().__init__()
        self.indexer = indexer

    def saveImpl(self, path: str) -> None:
        settings = {"columns": self.indexer.columns, "sets": self.indexer.sets}
        DefaultParamsWriter.saveMetadata(self.indexer, path, self.sparkSession, extraMetadata=settings)
        self.indexer.vocabulary.write.parquet(f"{path}/vocabulary")


class _IndexerReader(MLReader):
    def load(self, path: str) -> VocabularyIndexer:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        vocab = self.sparkSession.read.parquet(f"{path}/vocabulary")
        return VocabularyIndexer(vocab, metadata["columns"], metadata["sets"])._resetUid(metadata["uid"])


def fit_indexer(df: DataFrame, columns: Sequence[str], sets: Sequence[str] = ()) -> VocabularyIndexer:
    """Fit an indexer mapping each column's values to their frequency rank.

    Same ranking as ``vocabulary`` (most frequent first, ties in ascending code-point
    order, NULL not counted); the vocabulary is written once to the shared folder.
    """
    path = storage.new_run_dir(df.sparkSession, "vocabulary-index")
    return VocabularyIndexer(storage.write_and_reload(vocabulary(df, columns), path), columns, sets)


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Vector assembler over the feature columns, in the given order."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def assemble_array(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    """Pack the feature columns into an ``array<double>`` column (portable form of the vector)."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in features]))


def vector_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace an ML vector column by ``array<double>``."""
    return df.withColumn(column, vector_to_array(F.col(column)))


def required_bins(n_categories: int, minimum: int = preset.MIN_BINS) -> int:
    """Bins a tree fit needs for a categorical input of ``n_categories`` labels (+1 for NULL)."""
    return max(minimum, int(n_categories) + 1)


def widest_category(vocab: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the column with most categories (ties: smallest name), its size, and bins.

    Columns: ``widest_feature, n_categories, max_bins``.
    """
    sizes = vocabulary_sizes(vocab.where(F.col("column_name").isin(list(columns))))
    top = sizes.orderBy(F.desc("n_categories"), F.asc("column_name")).limit(1)
    bins = F.greatest(F.lit(preset.MIN_BINS), F.col("n_categories") + 1).cast("int")
    return top.select(
        F.col("column_name").alias("widest_feature"),
        F.col("n_categories").cast("bigint").alias("n_categories"),
        bins.alias("max_bins"),
    )


def approx_vocabulary_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimated distinct non-NULL values per column, from HLL sketches in one pass.

    ``(column_name, approx_distinct)``.  Partial sketches merge without shuffling any
    values; the estimate is exact while a column has few values.
    """
    sketches = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), SKETCH_LG_K)).alias(c)
            for c in columns
        ]
    )
    return sketches.unpivot([], list(columns), "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("bigint")
    )

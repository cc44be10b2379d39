"""Tree-ensemble regressors, k-fold cross-validation, grid search and importances.

Fits use MLlib's distributed tree learners (histogram-based, one pass over the data per
tree level).  Cross-validation uses an explicit fold column, so folds are repeatable and
the same under any partitioning; the fits of all (candidate, fold) pairs are independent
Spark jobs and are submitted concurrently from a small thread pool, as MLlib's own
``CrossValidator`` does with its ``parallelism`` setting.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.operators.metrics import rmse_of

DEFAULT_SEED = 42

# Rows in each partition of a fit's input, unless the number of partitions is set.  MLlib gathers
# histograms from every partition, so small ones cost more than they spread.  From ``FIT_PARTITIONS`` on
# partitions grow instead, up to ``MOST_FIT_ROWS``: with many bins the histograms would outgrow the rows.
FIT_ROWS = 100_000
FIT_PARTITIONS = 24
MOST_FIT_ROWS = 1_000_000


@dataclass(frozen=True)
class Candidate:
    """One grid point: ensemble size (trees or boosting rounds), depth and bins."""

    ensemble_size: int
    max_depth: int
    max_bins: int


def random_forest(
    num_trees: int,
    max_depth: int,
    max_bins: int,
    seed: int = DEFAULT_SEED,
    features: str = "features",
    label: str = "label",
) -> RandomForestRegressor:
    """Regression forest: variance impurity, bootstrap, a third of the inputs per node."""
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        bootstrap=True,
        featureSubsetStrategy="auto",
        subsamplingRate=1.0,
        seed=seed,
    )


def gradient_boosted_trees(
    max_iter: int,
    max_depth: int,
    max_bins: int,
    seed: int = DEFAULT_SEED,
    features: str = "features",
    label: str = "label",
    step_size: float = 0.1,
) -> GBTRegressor:
    """Boosted regression trees: squared loss, all inputs, no subsampling.

    The prediction is the first tree's output plus ``step_size`` times each later tree's.
    """
    return GBTRegressor(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        maxDepth=max_depth,
        maxBins=max_bins,
        lossType="squared",
        stepSize=step_size,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=seed,
    )


def estimator_for(algorithm: str, candidate: Candidate, seed: int = DEFAULT_SEED):
    """The regressor of ``algorithm`` (``rf`` or ``gbt``) configured for one candidate."""
    if algorithm == "rf":
        return random_forest(candidate.ensemble_size, candidate.max_depth, candidate.max_bins, seed)
    if algorithm == "gbt":
        return gradient_boosted_trees(
            candidate.ensemble_size, candidate.max_depth, candidate.max_bins, seed
        )
    raise ValueError(f"unknown algorithm {algorithm!r}; expected 'rf' or 'gbt'")


def partitions_for(rows: int) -> int:
    """Partitions that a fit of ``rows`` rows is dealt into: they grow with the data, not the cluster."""
    return max(1, min(-(-rows // FIT_ROWS), FIT_PARTITIONS), -(-rows // MOST_FIT_ROWS))


def deal_for_fit(df: DataFrame, partitions: int) -> DataFrame:
    """Deal the rows of a fit into ``partitions`` by a hash of their content, in that order.

    A seeded forest draws its samples partition by partition, so the same rows must always
    meet in the same partitions and order.  Dealt this way a fit depends on neither the files
    it reads nor the number of cores, and rows that share a movement id spread out.
    """
    vectors = [f.name for f in df.schema.fields if isinstance(f.dataType, VectorUDT)]
    content = F.xxhash64(*[vector_to_array(F.col(c)) if c in vectors else F.col(c) for c in df.columns])
    dealt = df.withColumn("__content", content).repartition(partitions, "__content")
    return dealt.sortWithinPartitions("__content").drop("__content")


@contextmanager
def dealt_once(df: DataFrame, partitions: int | None = None) -> Iterator[DataFrame]:
    """The rows of ``df`` dealt for fits, shared by all fits inside the ``with`` block.

    They are kept on the executors meanwhile, and every fit filters them where they lie: no fit
    has a shuffle of its own.  ``df`` should be a written table: partitions of a lost executor are
    dealt again from it, to the same rows.  ``partitions`` is by default one for ``FIT_ROWS`` rows.
    """
    dealt = deal_for_fit(df, partitions or partitions_for(df.count())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield dealt
    finally:
        dealt.unpersist()


# Columns of combined rows: how many rows one stands for, the sum of their labels, and the sum of the
# squared distances of these labels from their mean.
WEIGHT, TOTAL, SPREAD = "row_weight", "label_total", "label_spread"


def combine_equal_inputs(df: DataFrame, *kept: str, features: str = "features", label: str = "label") -> DataFrame:
    """One row for all rows with equal ``features`` and ``kept`` columns, with their mean as ``label``.

    Boosted trees with squared loss grow the same from these rows, weighted, as from the single ones:
    rows with equal inputs are never parted, so only their number and mean tell splits apart.  Combined
    rows can be combined again over fewer ``kept`` columns; they lose their ``SPREAD`` then.
    """
    if WEIGHT in df.columns:
        sums = [F.sum(WEIGHT).alias(WEIGHT), F.sum(TOTAL).alias(TOTAL)]
    else:
        n = F.count(F.lit(1)).cast("double")
        sums = [n.alias(WEIGHT), F.sum(label).alias(TOTAL), (n * F.var_pop(label)).alias(SPREAD)]
    return df.groupBy(features, *kept).agg(*sums).withColumn(label, F.col(TOTAL) / F.col(WEIGHT))


@contextmanager
def combined_once(
    df: DataFrame, *kept: str, partitions: int | None = None, features: str = "features", label: str = "label"
) -> Iterator[DataFrame]:
    """The rows of ``df`` combined and dealt for boosted fits, kept on the executors inside the ``with`` block.

    Their number is bounded by the values that the inputs can take, not by the rows of ``df``.
    ``fit`` and ``fold_scores`` take them.
    """
    combined = combine_equal_inputs(df, *kept, features=features, label=label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with dealt_once(combined, partitions) as dealt:
            yield dealt
    finally:
        combined.unpersist()


def fit(estimator, rows: DataFrame) -> Model:
    """Fit ``estimator`` on rows from ``dealt_once``, or boosted trees on rows from ``combined_once``."""
    if WEIGHT not in rows.columns:
        return estimator.fit(rows)
    with combined_once(rows, features=estimator.getFeaturesCol(), label=estimator.getLabelCol()) as combined:
        return estimator.fit(combined, {estimator.weightCol: WEIGHT})


def size_and_rmse(scored: DataFrame, label: str = "label", prediction: Column | str = "prediction") -> tuple[Column, Column]:
    """Aggregates: the number of rows that ``scored`` stands for, combined or not, and their RMSE."""
    if WEIGHT not in scored.columns:
        return F.count(F.lit(1)), rmse_of(scored, label, prediction)
    n, off = F.sum(WEIGHT), F.col(label) - (F.col(prediction) if isinstance(prediction, str) else prediction)
    return F.coalesce(n, F.lit(0)).cast("bigint"), F.sqrt(F.sum(F.col(WEIGHT) * off * off + F.col(SPREAD)) / n)


def model_chain(stages: Sequence[Transformer]) -> Pipeline:
    """Chain fitted transformers (indexers, assembler) and a regressor into one estimator."""
    return Pipeline(stages=list(stages))


def fitted_chain(stages: Sequence[Transformer]) -> PipelineModel:
    """Chain already fitted stages into one scoring model."""
    return PipelineModel(stages=list(stages))


def candidates(sizes: Sequence[int], depths: Sequence[int], bins: Sequence[int]) -> list[Candidate]:
    """The cartesian product of the lists, ensemble size slowest, bins fastest."""
    return [Candidate(s, d, b) for s, d, b in itertools.product(sizes, depths, bins)]


@dataclass(frozen=True)
class FoldScore:
    """Held-out result of one fit: the candidate, the fold, its row count and RMSE."""

    position: int
    candidate: Candidate
    fold: int
    n_rows: int
    rmse: float | None


def fits_at_once(data: DataFrame, most: int) -> int:
    """Fits of ``data`` to run side by side: enough to keep all cores busy, ``most`` at the most.

    Every fit holds its own copy of the rows, so large ones, which fill the cores alone, take turns.
    """
    cores, tasks = data.sparkSession.sparkContext.defaultParallelism, data.rdd.getNumPartitions()
    return max(1, min(most, -(-2 * cores // max(1, tasks))))


def _score_fit(
    make: Callable[[Candidate], object],
    data: DataFrame,
    position: int,
    candidate: Candidate,
    fold: int,
    fold_col: str,
    label: str,
) -> FoldScore:
    fitting = data.where(F.col(fold_col) != fold)
    held_out = data.where(F.col(fold_col) == fold)
    scored = fit(make(candidate), fitting).transform(held_out)
    n, rmse = scored.agg(*size_and_rmse(scored, label)).first()
    return FoldScore(position, candidate, fold, int(n), None if rmse is None else float(rmse))


def fold_scores(
    make: Callable[[Candidate], object],
    grid: Sequence[Candidate],
    data: DataFrame,
    k: int,
    fold_col: str = "fold",
    label: str = "label",
    parallelism: int = 4,
) -> list[FoldScore]:
    """Held-out RMSE of every candidate on every fold: fit on the other folds, score this one.

    Each (candidate, fold) pair is one fit plus one aggregate job; only the two resulting
    numbers come back to the driver.  ``parallelism`` is the greatest number of fits at a time and does
    not change the scores.  ``data`` should come from ``dealt_once``, or from ``combined_once`` with the
    fold kept, which all fits then share.
    """
    tasks = [(i, c, f) for i, c in enumerate(grid) for f in range(k)]
    concurrent = fits_at_once(data, max(1, min(parallelism, len(tasks))))
    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        return list(
            pool.map(lambda t: _score_fit(make, data, t[0], t[1], t[2], fold_col, label), tasks)
        )


def fold_score_frame(spark: SparkSession, scores: Sequence[FoldScore]) -> DataFrame:
    """``(ensemble_size, max_depth, max_bins, fold, n_rows, rmse)``, one row per fit."""
    rows = [
        (s.candidate.ensemble_size, s.candidate.max_depth, s.candidate.max_bins, s.fold, s.n_rows, s.rmse)
        for s in scores
    ]
    return spark.createDataFrame(
        rows,
        "ensemble_size int, max_depth int, max_bins int, fold int, n_rows bigint, rmse double",
    )


def mean_scores(scores: Sequence[FoldScore], grid: Sequence[Candidate]) -> list[float | None]:
    """Plain mean of the folds' RMSE per candidate, in grid order (empty folds skipped)."""
    sums: dict[int, list[float]] = {}
    for s in scores:
        if s.rmse is not None:
            sums.setdefault(s.position, []).append(s.rmse)
    return [(sum(sums[i]) / len(sums[i])) if sums.get(i) else None for i in range(len(grid))]


def best_position(scores: Sequence[FoldScore], grid: Sequence[Candidate]) -> tuple[int, float]:
    """Grid position of the lowest mean-RMSE candidate (ties: earliest) and its mean RMSE."""
    best, best_score = None, None
    for i, score in enumerate(mean_scores(scores, grid)):
        if score is not None and (best_score is None or score < best_score):
            best, best_score = i, score
    if best is None:
        raise ValueError("no candidate could be scored: every fold is empty")
    return best, float(best_score)


def best_candidate(scores: Sequence[FoldScore], grid: Sequence[Candidate]) -> tuple[Candidate, float]:
    """The lowest mean-RMSE candidate (ties: earliest in grid order) and its mean RMSE."""
    i, score = best_position(scores, grid)
    return grid[i], score


def grid_frame(spark: SparkSession, scores: Sequence[FoldScore], grid: Sequence[Candidate]) -> DataFrame:
    """``(ensemble_size, max_depth, max_bins, mean_rmse, is_best)`` in grid order."""
    best, _ = best_position(scores, grid)
    rows = [
        (c.ensemble_size, c.max_depth, c.max_bins, m, i == best)
        for i, (c, m) in enumerate(zip(grid, mean_scores(scores, grid)))
    ]
    return spark.createDataFrame(
        rows, "ensemble_size int, max_depth int, max_bins int, mean_rmse double, is_best boolean"
    )


def feature_importances(spark: SparkSession, model: Model, features: Sequence[str]) -> DataFrame:
    """``(slot, feature, importance)`` in input order; importances sum to 1."""
    values = model.featureImportances.toArray().tolist()
    rows = [(i, name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(features)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")

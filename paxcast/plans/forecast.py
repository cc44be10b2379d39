"""The forecast workflow: from two movement feeds to predictions, metrics and a report.

Stages, each a Spark job or a lazy plan:

1. Clean both feeds (invalid rows are dropped before any feature is derived), sample
   each at its own fraction, derive the features.
2. Split the training feed repeatably by a keyed hash (train / validation) and assign
   cross-validation folds by a second keyed hash.
3. Fit category vocabularies on both sampled feeds, size the tree bins from them.
4. Write the assembled model input once to the shared folder (cutting the lineage), then
   score every grid candidate by k-fold cross-validation, refit the winner on the whole
   train split.
5. Score train, validation and test; compute per-split metrics in one aggregate; build
   a long-format run report; write predictions as a headered CSV folder.

``algorithm`` picks random forests (``rf``, 17 inputs with category indices by default) or
gradient-boosted trees (``gbt``, 8 numeric inputs by default); either takes either preset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.operators import cleaning, encoding, features, metrics, models, sampling
from paxcast.sources.sinks import write_predictions_csv
from paxcast.storage import new_run_dir, write_and_reload


@dataclass
class ForecastConfig:
    """Options of one forecast run.  ``None`` lists take the algorithm's defaults."""

    algorithm: str = "rf"
    feature_set: list[str] | None = None
    sizes: list[int] | None = None
    depths: list[int] = field(default_factory=lambda: list(preset.DEFAULT_DEPTHS))
    bins: list[int] | None = None
    folds: int = preset.DEFAULT_FOLDS
    train_sample: float = 1.0
    test_sample: float = 1.0
    seed: int = models.DEFAULT_SEED
    parallelism: int = 4
    # Partitions of the rows that all fits share; ``None`` makes one for ``models.FIT_ROWS`` rows.
    # Scores depend on this number, but not on the cores that work on them.
    fit_partitions: int | None = None
    vocabulary_source: str = "both"
    # Category columns whose index the trees split as a set of values.  All others enter as
    # their frequency rank, an ordered number.
    category_sets: list[str] = field(default_factory=list)
    # Columns that identify a row together: splits and folds follow them, predictions carry them.
    key_columns: list[str] = field(default_factory=lambda: [preset.KEY])

    def resolved_features(self) -> list[str]:
        if self.feature_set is not None:
            feats = list(self.feature_set)
        else:
            feats = list(preset.FOREST_PRESET if self.algorithm == "rf" else preset.NUMERIC_PRESET)
        if preset.LABEL in feats:
            raise ValueError("the label cannot be a model input")
        return feats

    def resolved_sizes(self) -> list[int]:
        if self.sizes is not None:
            return list(self.sizes)
        return list(preset.DEFAULT_TREES if self.algorithm == "rf" else preset.DEFAULT_ROUNDS)

    def validate(self) -> None:
        if self.algorithm not in ("rf", "gbt"):
            raise ValueError(f"unknown algorithm {self.algorithm!r}; expected 'rf' or 'gbt'")
        if self.folds < 2:
            raise ValueError(f"cross-validation needs at least 2 folds, got {self.folds}")
        for name, frac in (("train", self.train_sample), ("test", self.test_sample)):
            if not 0.0 <= frac <= 1.0:
                raise ValueError(f"{name} sample fraction must lie in [0, 1], got {frac}")
        if not self.resolved_sizes() or min(self.resolved_sizes()) < 1:
            raise ValueError("ensemble sizes must be at least 1")
        if not self.depths or min(self.depths) < 0:
            raise ValueError("depths must be at least 0")
        if self.bins is not None and (not self.bins or min(self.bins) < 2):
            raise ValueError("bins must be at least 2")
        if self.vocabulary_source not in ("both", "train"):
            raise ValueError("vocabulary_source is 'both' or 'train'")


@dataclass
class PreparedInputs:
    """Featured, split and fold-tagged inputs of a run, before any fit."""

    train: DataFrame  # featured training feed rows, with ``split`` and ``fold``
    test: DataFrame  # featured test feed rows
    features: list[str]
    categorical: list[str]
    indexer: encoding.VocabularyIndexer | None
    bins: list[int]
    vocabularies: encoding.VocabularyIndexer | None  # the indexer, or the ones asked for besides


@dataclass
class ForecastResult:
    """Everything a run produces; all tables are DataFrames."""

    predictions: DataFrame
    metrics: DataFrame
    counts: DataFrame
    grid: DataFrame
    fold_scores: DataFrame
    importances: DataFrame
    report: DataFrame
    model: PipelineModel
    best: models.Candidate
    best_mean_rmse: float
    prepared: PreparedInputs


def categorical_inputs(feature_set: list[str]) -> list[str]:
    """Source columns of the index inputs in a feature set (``airline_idx`` -> ``airline``)."""
    suffix = preset.INDEX_SUFFIX
    return [f[: -len(suffix)] for f in feature_set if f.endswith(suffix)]


def _row_key(config: ForecastConfig):
    """One column that identifies a row: splits, folds and samples follow it."""
    keys = config.key_columns
    return F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))


def prepare_feed(df: DataFrame, fraction: float, config: ForecastConfig) -> DataFrame:
    """Clean, sample and featurize one feed (cleaning runs before any feature)."""
    keyed = cleaning.clean(df).withColumn("__key", _row_key(config))
    return features.featurize(sampling.keyed_sample(keyed, fraction, key="__key").drop("__key"))


def prepare(
    train_raw: DataFrame, test_raw: DataFrame, config: ForecastConfig, all_vocabularies: bool = False
) -> PreparedInputs:
    """Stages 1-3: featured inputs, keyed split and folds, vocabularies and bins.

    Vocabularies are fitted where inputs are categories; ``all_vocabularies`` fits those of the
    forest's categories also where none is.
    """
    config.validate()
    feats = config.resolved_features()
    cats = categorical_inputs(feats)
    train = prepare_feed(train_raw, config.train_sample, config)
    test = prepare_feed(test_raw, config.test_sample, config)
    keyed = sampling.assign_split(train.withColumn("__key", _row_key(config)), key="__key")
    train = sampling.assign_folds(keyed, config.folds, key="__key").drop("__key")

    bins, fitted = config.bins, None
    sets = [c for c in cats if c in config.category_sets]
    vocabulary_columns = cats or (preset.FOREST_CATEGORICAL if all_vocabularies else [])
    if vocabulary_columns:
        base = train if config.vocabulary_source == "train" else encoding.category_union(train, test, vocabulary_columns)
        fitted = encoding.fit_indexer(base, vocabulary_columns, sets)
    if cats and bins is None:
        bins = [encoding.required_bins(max(fitted.sizes.values()))]
    elif sets and min(bins) <= max(fitted.sizes[c] for c in sets):
        raise ValueError(f"maxBins {min(bins)} is too small for the categories split as sets")
    if bins is None:
        bins = list(preset.DEFAULT_BINS)
    return PreparedInputs(train, test, feats, cats, fitted if cats else None, list(bins), fitted)


def preparation_stages(prepared: PreparedInputs) -> list:
    """Fitted stages from featured rows to the ``features`` vector."""
    stages: list = [] if prepared.indexer is None else [prepared.indexer]
    return [*stages, encoding.assembler(prepared.features)]


def scoring_chain(prepared: PreparedInputs, regressor_model=None) -> PipelineModel:
    """Preparation stages and, if given, the fitted regressor, as one scoring model."""
    stages = preparation_stages(prepared)
    if regressor_model is not None:
        stages.append(regressor_model)
    return models.fitted_chain(stages)


def model_input(prepared: PreparedInputs, df: DataFrame, extra: list[str]) -> DataFrame:
    """Assembled rows ready for a regressor: ``extra`` columns, ``features`` and double ``label``.

    Rows whose scheduled time did not parse are left out: hour and month are inputs.
    """
    assembled = scoring_chain(prepared).transform(features.schedulable(df))
    return assembled.select(
        *extra, "features", F.col(preset.LABEL).cast("double").alias(preset.LABEL)
    )


def rows_to_fit(table: DataFrame, config: ForecastConfig, categorical: Sequence[str]):
    """The train split of ``table``, kept for all fits of a run inside a ``with`` block.

    Boosted trees on numeric inputs get rows with equal inputs combined.  Category indices take too many
    values together for that, and a forest draws single rows.
    """
    rows = table.where(F.col("split") == "train")
    if config.algorithm == "gbt" and not categorical:
        return models.combined_once(rows, "fold", partitions=config.fit_partitions)
    return models.dealt_once(rows, config.fit_partitions)


def run_forecast(
    spark: SparkSession,
    train_raw: DataFrame,
    test_raw: DataFrame,
    config: ForecastConfig,
    output_path: str | None = None,
    report_path: str | None = None,
    single_file: bool = False,
) -> ForecastResult:
    """Run the whole workflow; write predictions (CSV) and report (Parquet) when paths are given."""
    prepared = prepare(train_raw, test_raw, config, all_vocabularies=True)
    widest = max(prepared.vocabularies.sizes.values()) if prepared.categorical else 0
    if config.bins is not None and min(config.bins) < widest:
        raise ValueError(f"maxBins {min(config.bins)} is below {widest}, the largest vocabulary")
    grid = models.candidates(config.resolved_sizes(), config.depths, prepared.bins)

    # One materialized copy of the model input serves every fit and the final scoring.
    work = new_run_dir(spark, "forecast-input")
    table = write_and_reload(model_input(prepared, prepared.train, [*config.key_columns, "split", "fold"]), work)

    def make(c: models.Candidate):
        return models.estimator_for(config.algorithm, c, config.seed)

    with rows_to_fit(table, config, prepared.categorical) as train_rows:
        scores = models.fold_scores(make, grid, train_rows, config.folds, parallelism=config.parallelism)
        best, best_score = models.best_candidate(scores, grid)
        best_model = models.fit(make(best), train_rows)

    scored = best_model.transform(table)
    split_metrics = metrics.regression_metrics(
        scored, groups=["train", "validation"], by="split"
    )
    chain = scoring_chain(prepared, best_model)
    test_scored = chain.transform(features.schedulable(prepared.test)).select(
        *config.key_columns, preset.LABEL, "prediction"
    )
    if output_path is not None:
        write_predictions_csv(test_scored, output_path, single_file=single_file)
        predictions = spark.read.csv(
            output_path,
            header=True,
            schema=test_scored.schema,
        )
    else:
        predictions = test_scored

    counts = split_counts(table, predictions)
    grid_df = models.grid_frame(spark, scores, grid)
    importances = models.feature_importances(spark, best_model, prepared.features)
    report = run_report(spark, config, prepared, counts, split_metrics, grid_df, importances, best, best_score)
    if report_path is not None:
        report = write_and_reload(report, report_path)
    return ForecastResult(
        predictions=predictions,
        metrics=split_metrics,
        counts=counts,
        grid=grid_df,
        fold_scores=models.fold_score_frame(spark, scores),
        importances=importances,
        report=report,
        model=chain,
        best=best,
        best_mean_rmse=best_score,
        prepared=prepared,
    )


def split_counts(model_table: DataFrame, test_predictions: DataFrame) -> DataFrame:
    """Rows per split that the models saw: train and validation, plus scored test rows."""
    train_counts = metrics.split_counts(model_table, ["train", "validation"])
    test_count = test_predictions.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
        F.lit("test").alias("split"), "n"
    )
    return train_counts.unionByName(test_count)


def _feed_counts(feed: DataFrame, name: str) -> DataFrame:
    """Report rows with the cleaned rows of a feed, and those of them without a scheduled time."""
    counts = feed.select(
        F.count(F.lit(1)).cast("double").alias("cleaned"), F.count_if(F.col("sched_ts").isNull()).cast("double").alias("unscheduled")
    )
    return counts.unpivot([], ["cleaned", "unscheduled"], "section", "value").withColumn("name", F.lit(name))


def run_report(
    spark: SparkSession,
    config: ForecastConfig,
    prepared: PreparedInputs,
    counts: DataFrame,
    split_metrics: DataFrame,
    grid_df: DataFrame,
    importances: DataFrame,
    best: models.Candidate,
    best_score: float,
) -> DataFrame:
    """Long-format report ``(section, name, value)``.

    Sections: ``parameter`` (a list option gives one row per value), ``vocabulary`` (sizes),
    ``cleaned`` and ``unscheduled`` (cleaned rows of a feed, and those of them left out because
    their scheduled time does not parse), ``count`` (rows used),
    ``metric_train`` / ``metric_validation``, ``grid`` (``<size>/<depth>/<bins>``),
    ``best`` and ``importance``.
    """
    params: list[tuple[str, str, float]] = [
        ("parameter", "algorithm_is_gbt", 1.0 if config.algorithm == "gbt" else 0.0),
        ("parameter", "num_folds", float(config.folds)),
        ("parameter", "train_sample", float(config.train_sample)),
        ("parameter", "test_sample", float(config.test_sample)),
        ("parameter", "num_features", float(len(prepared.features))),
        ("parameter", "num_category_sets", float(len(config.category_sets))),
    ]
    params += [("vocabulary", c, float(n)) for c, n in prepared.vocabularies.sizes.items()]
    size_name = "num_trees" if config.algorithm == "rf" else "max_iter"
    params += [("parameter", size_name, float(v)) for v in config.resolved_sizes()]
    params += [("parameter", "max_depth", float(v)) for v in config.depths]
    params += [("parameter", "max_bins", float(v)) for v in prepared.bins]
    params += [
        ("best", "ensemble_size", float(best.ensemble_size)),
        ("best", "max_depth", float(best.max_depth)),
        ("best", "max_bins", float(best.max_bins)),
        ("best", "mean_rmse", float(best_score)),
    ]
    fixed = spark.createDataFrame(params, "section string, name string, value double")
    grid_rows = grid_df.select(
        F.lit("grid").alias("section"),
        F.concat_ws("/", "ensemble_size", "max_depth", "max_bins").alias("name"),
        F.col("mean_rmse").alias("value"),
    )
    imp_rows = importances.select(
        F.lit("importance").alias("section"), F.col("feature").alias("name"), F.col("importance").alias("value")
    )
    feeds = _feed_counts(prepared.train, "train_feed").unionByName(_feed_counts(prepared.test, "test_feed"))
    return (
        fixed.unionByName(feeds)
        .unionByName(metrics.counts_long(counts))
        .unionByName(metrics.metrics_long(split_metrics))
        .unionByName(grid_rows)
        .unionByName(imp_rows)
    )

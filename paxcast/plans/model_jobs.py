"""Model jobs over a data folder: fits, cross-validation, grid search, scoring, workflows.

Every job reads the two movement feeds of ``data_dir``, prepares them as the forecast
workflow does (cleaning before features, keyed train/validation split, vocabularies over
both cleaned feeds), and fits MLlib tree ensembles with a fixed seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.operators import models
from paxcast.plans.forecast import (
    ForecastConfig,
    PreparedInputs,
    model_input,
    preparation_stages,
    prepare,
    run_forecast,
    scoring_chain,
)
from paxcast.sources.movements import read_test, read_train
from paxcast.storage import new_run_dir, write_and_reload

# The single forest of the fit / importance jobs: 5 trees of depth 10, bins from the data.
FOREST_TREES = 5
FOREST_DEPTH = 10
# The boosted model of the fit job: 30 rounds of depth 3 over 32 bins.
BOOSTED_ROUNDS = 30
BOOSTED_DEPTH = 3
BOOSTED_BINS = 32
BOOSTED_CANDIDATE = models.Candidate(BOOSTED_ROUNDS, BOOSTED_DEPTH, BOOSTED_BINS)
PARALLELISM = 8


def boosted_config() -> ForecastConfig:
    return ForecastConfig(algorithm="gbt", bins=[BOOSTED_BINS])


def _prepared(spark: SparkSession, data_dir: str, config: ForecastConfig) -> PreparedInputs:
    return prepare(read_train(spark, data_dir), read_test(spark, data_dir), config)


def _materialized_input(spark: SparkSession, prepared: PreparedInputs, extra: Sequence[str] = ()) -> DataFrame:
    """Assembled training-feed rows (with split, fold and ``extra``) written once to the shared folder."""
    rows = model_input(prepared, prepared.train, [preset.KEY, "split", "fold", preset.LABEL + "_raw", *extra])
    return write_and_reload(rows, new_run_dir(spark, "model-input"))


def _fit_on_train_split(table: DataFrame, config: ForecastConfig, candidate: models.Candidate):
    with models.dealt_once(table.where(F.col("split") == "train"), config.fit_partitions) as rows:
        return models.estimator_for(config.algorithm, candidate, config.seed).fit(rows)


def _prepare_with_raw_label(prepared: PreparedInputs) -> PreparedInputs:
    prepared.train = prepared.train.withColumn(preset.LABEL + "_raw", F.col(preset.LABEL))
    return prepared


def _fit_and_score_validation(
    spark: SparkSession, data_dir: str, config: ForecastConfig, candidate_of, extra: Sequence[str] = ()
) -> DataFrame:
    prepared = _prepare_with_raw_label(_prepared(spark, data_dir, config))
    table = _materialized_input(spark, prepared, extra)
    model = _fit_on_train_split(table, config, candidate_of(prepared))
    scored = model.transform(table.where(F.col("split") == "validation"))
    return scored.select(preset.KEY, F.col(preset.LABEL + "_raw").alias(preset.LABEL), "prediction", *extra)


def forest_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one forest (17 inputs) on the train split; predict every validation row."""
    config = ForecastConfig(algorithm="rf")
    return _fit_and_score_validation(
        spark,
        data_dir,
        config,
        lambda p: models.Candidate(FOREST_TREES, FOREST_DEPTH, p.bins[0]),
    )


def boosted_validation_predictions(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Fit boosted trees (8 numeric inputs) on the train split; predict every validation row.

    ``extra`` names featured columns to carry along.
    """
    return _fit_and_score_validation(spark, data_dir, boosted_config(), lambda p: BOOSTED_CANDIDATE, extra)


def fitted_boosted_chain(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The boosted trees of ``boosted_validation_predictions`` as a model of featured movements."""
    prepared = _prepare_with_raw_label(_prepared(spark, data_dir, boosted_config()))
    model = _fit_on_train_split(_materialized_input(spark, prepared), boosted_config(), BOOSTED_CANDIDATE)
    return scoring_chain(prepared, model)


def fold_rmse(spark: SparkSession, data_dir: str, k: int = preset.DEFAULT_FOLDS) -> DataFrame:
    """Held-out RMSE per fold of the default boosted candidate: ``(fold, n_rows, rmse)``.

    Folds are assigned to all cleaned train-split rows; the fold's row count includes
    rows whose scheduled time did not parse, which the models cannot use.
    """
    config = ForecastConfig(algorithm="gbt", folds=k, bins=[BOOSTED_BINS], parallelism=PARALLELISM)
    prepared = _prepared(spark, data_dir, config)
    table = write_and_reload(
        model_input(prepared, prepared.train, [preset.KEY, "split", "fold"]), new_run_dir(spark, "model-input")
    )
    grid = [models.Candidate(BOOSTED_ROUNDS, BOOSTED_DEPTH, BOOSTED_BINS)]
    with models.combined_once(table.where(F.col("split") == "train"), "fold") as rows:
        scores = models.fold_scores(
            lambda c: models.estimator_for("gbt", c, config.seed), grid, rows, k, parallelism=PARALLELISM
        )
    rmse = spark.createDataFrame([(s.fold, s.rmse) for s in scores], "fold int, rmse double")
    sizes = (
        prepared.train.where(F.col("split") == "train")
        .groupBy("fold")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    out = folds.join(F.broadcast(sizes), "fold", "left").join(F.broadcast(rmse), "fold", "left")
    return out.select(
        "fold", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "rmse"
    )


def _forest_grid_config() -> ForecastConfig:
    return ForecastConfig(algorithm="rf", bins=list(preset.DEFAULT_BINS), parallelism=PARALLELISM)


def _grid_run(spark: SparkSession, data_dir: str, config: ForecastConfig):
    prepared = _prepare_with_raw_label(_prepared(spark, data_dir, config))
    table = _materialized_input(spark, prepared)
    grid = models.candidates(config.resolved_sizes(), config.depths, prepared.bins)

    def make(c):
        return models.estimator_for(config.algorithm, c, config.seed)

    with models.dealt_once(table.where(F.col("split") == "train"), config.fit_partitions) as rows:
        scores = models.fold_scores(make, grid, rows, config.folds, parallelism=config.parallelism)
    return table, grid, scores


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated mean RMSE of every forest grid candidate, the winner marked."""
    _, grid, scores = _grid_run(spark, data_dir, _forest_grid_config())
    return models.grid_frame(spark, scores, grid)


def best_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning forest candidate, its mean CV RMSE, and its validation RMSE after a
    refit on the whole train split."""
    config = _forest_grid_config()
    table, grid, scores = _grid_run(spark, data_dir, config)
    best, mean_rmse = models.best_candidate(scores, grid)
    model = _fit_on_train_split(table, config, best)
    scored = model.transform(table.where(F.col("split") == "validation"))
    err = F.col("label") - F.col("prediction")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("validation_rmse")).select(
        F.lit(best.ensemble_size).cast("int").alias("ensemble_size"),
        F.lit(best.max_depth).cast("int").alias("max_depth"),
        F.lit(best.max_bins).cast("int").alias("max_bins"),
        F.lit(mean_rmse).cast("double").alias("mean_rmse"),
        "validation_rmse",
    )


def _forest_on_train_split(spark: SparkSession, data_dir: str):
    config = ForecastConfig(algorithm="rf")
    prepared = _prepare_with_raw_label(_prepared(spark, data_dir, config))
    table = _materialized_input(spark, prepared)
    candidate = models.Candidate(FOREST_TREES, FOREST_DEPTH, prepared.bins[0])
    return prepared, table, _fit_on_train_split(table, config, candidate)


def scored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, movement_id, label, prediction)`` for train, validation and test rows.

    Test rows need only an aircraft type and a seat count: unlabelled, full and overfull
    test flights are scored too.  Rows whose scheduled time did not parse are not scored.
    """
    from paxcast.operators import cleaning, features

    prepared, table, model = _forest_on_train_split(spark, data_dir)
    labelled = model.transform(table).select(
        "split", preset.KEY, F.col(preset.LABEL + "_raw").alias(preset.LABEL), "prediction"
    )
    test = features.schedulable(
        features.featurize(cleaning.filter_required(read_test(spark, data_dir)))
    )
    chain = scoring_chain(prepared, model)
    test_scored = chain.transform(test).select(
        F.lit("test").alias("split"), preset.KEY, preset.LABEL, "prediction"
    )
    return labelled.unionByName(test_scored)


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(slot, feature, importance)`` of the train-split forest, in input order."""
    prepared, _, model = _forest_on_train_split(spark, data_dir)
    return models.feature_importances(spark, model, prepared.features)


def chained_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the fitted indexers, the assembler and a forest into one pipeline, fit it on
    the train split's featured rows and score the featured test rows with it."""
    from paxcast.operators import features

    config = ForecastConfig(algorithm="rf")
    prepared = _prepared(spark, data_dir, config)
    candidate = models.Candidate(FOREST_TREES, FOREST_DEPTH, prepared.bins[0])
    chain = models.model_chain(
        preparation_stages(prepared) + [models.estimator_for("rf", candidate, config.seed)]
    )
    train = features.schedulable(prepared.train.where(F.col("split") == "train"))
    train = train.withColumn(preset.LABEL, F.col(preset.LABEL).cast("double"))
    # The fit reads its rows several times: they are kept with the columns that it needs.
    needed = [c for c in prepared.features if c in train.columns] + prepared.categorical + [preset.LABEL]
    rows = models.deal_for_fit(train, models.partitions_for(train.count())).select(*needed).persist()
    fitted = chain.fit(rows)
    rows.unpersist()
    test = features.schedulable(prepared.test)
    return fitted.transform(test).select(preset.KEY, preset.LABEL, "prediction")


def _forecast(spark: SparkSession, data_dir: str, config: ForecastConfig):
    out = new_run_dir(spark, "forecast")
    return run_forecast(
        spark,
        read_train(spark, data_dir),
        read_test(spark, data_dir),
        config,
        output_path=f"{out}/predictions",
        report_path=f"{out}/report",
    )


def forecast_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole boosted-trees workflow with its defaults; returns the written predictions."""
    config = ForecastConfig(algorithm="gbt", parallelism=PARALLELISM)
    return _forecast(spark, data_dir, config).predictions


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole random-forest workflow with its defaults; returns the written predictions."""
    config = ForecastConfig(algorithm="rf", parallelism=PARALLELISM)
    return _forecast(spark, data_dir, config).predictions


def _boosted_with_categories(spark: SparkSession, data_dir: str):
    config = ForecastConfig(
        algorithm="gbt",
        feature_set=list(preset.FOREST_PRESET),
        parallelism=PARALLELISM,
        category_sets=list(preset.CATEGORY_SETS),
    )
    return _forecast(spark, data_dir, config)


def forecast_boosted_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted workflow on the forest's 17 inputs (category indices included)."""
    return _boosted_with_categories(spark, data_dir).predictions


def boosted_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-format report of the boosted workflow with categories."""
    return _boosted_with_categories(spark, data_dir).report


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-format report of a default forest run."""
    config = ForecastConfig(algorithm="rf", parallelism=PARALLELISM)
    return _forecast(spark, data_dir, config).report

"""Model operators against closed-form results, and the forecast workflow's laws."""

import math
import subprocess
import sys

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.operators import models, sampling
from paxcast.plans.forecast import ForecastConfig, model_input, prepare, rows_to_fit, run_forecast
from paxcast.sources.movements import read_test, read_train


@pytest.fixture(scope="module")
def grid_rows(spark):
    rows = [(a, b, float(10 * a + 2 * b)) for a in (0, 1) for b in (0, 1) for _ in range(5)]
    df = spark.createDataFrame(rows, "a int, b int, label double")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def _predict(model, df):
    out = model.transform(df).select("a", "b", "prediction").distinct().collect()
    return {(r.a, r.b): r.prediction for r in out}


@pytest.mark.parametrize(
    "depth,want",
    [
        (0, {(0, 0): 6, (0, 1): 6, (1, 0): 6, (1, 1): 6}),
        (1, {(0, 0): 1, (0, 1): 1, (1, 0): 11, (1, 1): 11}),
        (2, {(0, 0): 0, (0, 1): 2, (1, 0): 10, (1, 1): 12}),
    ],
)
def test_forest_closed_form(spark, grid_rows, depth, want):
    est = models.random_forest(3, depth, 32).setBootstrap(False).setFeatureSubsetStrategy("all")
    got = _predict(est.fit(grid_rows), grid_rows)
    assert got == pytest.approx({k: float(v) for k, v in want.items()})


def test_forest_importances_are_variance_shares(spark, grid_rows):
    est = models.random_forest(1, 2, 32).setBootstrap(False).setFeatureSubsetStrategy("all")
    imp = models.feature_importances(spark, est.fit(grid_rows), ["a", "b"]).orderBy("slot").collect()
    assert [r.feature for r in imp] == ["a", "b"]
    assert imp[0].importance == pytest.approx(25 / 26) and imp[1].importance == pytest.approx(1 / 26)


def test_boosted_closed_form(spark, grid_rows):
    got = _predict(models.gradient_boosted_trees(2, 1, 32).fit(grid_rows), grid_rows)
    assert got == pytest.approx({(0, 0): 0.8, (0, 1): 1.2, (1, 0): 10.8, (1, 1): 11.2})


def test_candidates_order_and_duplicates():
    grid = models.candidates([3, 5], [2], [32, 32])
    assert [(c.ensemble_size, c.max_bins) for c in grid] == [(3, 32), (3, 32), (5, 32), (5, 32)]
    scores = [models.FoldScore(i, c, f, 1, 1.0) for i, c in enumerate(grid) for f in range(2)]
    best, score = models.best_position(scores, grid)
    assert best == 0 and score == 1.0


def test_depth_zero_cross_validation_matches_sql(spark, small_dir, small_duck):
    from paxcast.operators import cleaning, encoding

    df = sampling.assign_folds(cleaning.clean(read_train(spark, small_dir)).select("movement_id", "label"), 3)
    data = encoding.assembler(["one"]).transform(
        df.withColumn("one", F.lit(1.0)).withColumn("label", F.col("label").cast("double"))
    )
    grid = [models.Candidate(1, 0, 32)]

    def make(c):
        return models.random_forest(1, 0, 32).setBootstrap(False).setFeatureSubsetStrategy("all")

    got = {s.fold: (s.n_rows, s.rmse) for s in models.fold_scores(make, grid, data, 3)}
    sql = """
    WITH c AS (SELECT label::DOUBLE AS y,
        (('0x' || substr(md5('fold:' || CAST(movement_id AS VARCHAR)), 1, 8))::BIGINT % 3)::INT AS fold
      FROM train_flights
      WHERE aircraft IS NOT NULL AND seats IS NOT NULL AND label IS NOT NULL AND seats > label)
    SELECT f.fold, count(*), sqrt(avg((c.y - (SELECT avg(y) FROM c c2 WHERE c2.fold <> f.fold)) ^ 2))
    FROM (SELECT DISTINCT fold FROM c) f JOIN c ON c.fold = f.fold GROUP BY f.fold"""
    want = {r[0]: (r[1], r[2]) for r in small_duck.sql(sql).fetchall()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-9)


@pytest.mark.parametrize("algorithm", ["gbt", "rf"])
def test_forecast_laws(spark, small_dir, tmp_path, algorithm):
    config = ForecastConfig(algorithm=algorithm, sizes=[2, 3] if algorithm == "rf" else [3], folds=3)
    out = str(tmp_path / "predictions")
    result = run_forecast(spark, read_train(spark, small_dir), read_test(spark, small_dir), config, output_path=out)
    preds = result.predictions.collect()
    assert preds and all(math.isfinite(r.prediction) for r in preds)
    expected = (
        result.prepared.test.where(F.col("sched_ts").isNotNull()).count()
    )
    assert len(preds) == expected
    grid = result.grid.collect()
    assert sum(r.is_best for r in grid) == 1
    imps = [r.importance for r in result.importances.collect()]
    assert sum(imps) == pytest.approx(1.0, abs=1e-9) and min(imps) >= 0
    val = {r.split: r for r in result.metrics.collect()}["validation"]
    train_rows = result.prepared.train.where((F.col("split") == "train") & F.col("sched_ts").isNotNull())
    mean = train_rows.agg(F.avg("label")).first()[0]
    val_rows = result.prepared.train.where((F.col("split") == "validation") & F.col("sched_ts").isNotNull())
    base = val_rows.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    assert val.rmse < base
    with pytest.raises(Exception):
        result.predictions.sparkSession.range(1).write.csv(out)
    report = {(r.section, r.name) for r in result.report.collect()}
    assert ("count", "train") in report and ("metric_validation", "rmse") in report
    assert ("best", "mean_rmse") in report


def test_forecast_rejects_small_bins(spark, small_dir):
    config = ForecastConfig(algorithm="rf", bins=[32], folds=2)
    with pytest.raises(ValueError, match="maxBins"):
        run_forecast(spark, read_train(spark, small_dir), read_test(spark, small_dir), config)


def test_forecast_rejects_label_as_feature():
    with pytest.raises(ValueError):
        ForecastConfig(algorithm="gbt", feature_set=["seats", "label"]).resolved_features()


def test_only_the_named_categories_are_split_as_sets(spark, small_dir):
    for sets in ([], preset.CATEGORY_SETS):
        config = ForecastConfig(category_sets=sets)
        prepared = prepare(read_train(spark, small_dir), read_test(spark, small_dir), config)
        indexed = prepared.indexer.transform(prepared.train)
        nominal = {c for c in prepared.categorical if indexed.schema[f"{c}_idx"].metadata.get("ml_attr")}
        assert nominal == set(sets)


def test_rows_are_dealt_alike_and_evenly_for_a_fit(spark):
    # 400 of 1000 rows share one movement id.
    rows = spark.range(1000).select(
        F.when(F.col("id") < 400, F.lit(7)).otherwise(F.col("id")).alias("movement_id"),
        F.col("id").cast("double").alias("label"),
    )

    def parts(df):
        return [tuple(r) for r in df.select(F.spark_partition_id(), "movement_id", "label").collect()]

    found = parts(models.deal_for_fit(rows.coalesce(1), 4))
    assert found == parts(models.deal_for_fit(rows.repartition(13), 4))
    sizes = [sum(part == k for part, *_ in found) for k in range(4)]
    assert min(sizes) > 180 and sum(sizes) == 1000


def test_forest_fold_scores_do_not_depend_on_parallelism(spark, small_dir):
    prepared = prepare(read_train(spark, small_dir), read_test(spark, small_dir), ForecastConfig(folds=2))
    rows = model_input(prepared, prepared.train, ["movement_id", "fold"]).cache()
    grid = [models.Candidate(2, 3, 32)]

    def make(c):
        return models.estimator_for("rf", c)

    one, eight = (models.fold_scores(make, grid, rows, 2, parallelism=n) for n in (1, 8))
    assert one == eight and all(score.rmse > 0 for score in one)


def test_fits_share_the_dealt_rows_without_a_shuffle(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("int").alias("fold"), F.col("id").cast("double").alias("label"))
    with models.dealt_once(rows, 4) as dealt:
        fitting = dealt.where(F.col("fold") != 1)
        plan = fitting._jdf.queryExecution().executedPlan().toString()
        assert "InMemoryTableScan" in plan and "Exchange" not in plan.split("InMemoryRelation")[0]
        assert fitting.rdd.getNumPartitions() == 4 and fitting.count() == 667
    assert models.partitions_for(1) == 1 and models.partitions_for(10 * models.FIT_ROWS + 1) == 11


@pytest.fixture(scope="module")
def repeated_rows(spark):
    rows = spark.range(6000).selectExpr("id % 7 AS a", "id % 4 AS b", "CAST(id % 3 AS INT) AS fold", "CAST(id % 7 * (id % 4) + id % 11 AS DOUBLE) AS label")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)


def test_boosted_fits_on_combined_rows_score_like_single_rows(spark, repeated_rows):
    def make(c):
        return models.estimator_for("gbt", c)

    grid = [models.Candidate(5, 3, 32)]
    single = models.fold_scores(make, grid, repeated_rows, 3)
    with models.combined_once(repeated_rows, "fold") as rows:
        assert rows.count() == 7 * 4 * 3
        combined = models.fold_scores(make, grid, rows, 3)
        got = _predict(models.fit(make(grid[0]), rows), repeated_rows)
    assert [s.n_rows for s in combined] == [s.n_rows for s in single] == [2000] * 3
    assert [s.rmse for s in combined] == pytest.approx([s.rmse for s in single], rel=1e-9)
    assert got == pytest.approx(_predict(make(grid[0]).fit(repeated_rows), repeated_rows))


@pytest.mark.parametrize("categorical,combined", [([], True), (["airline"], False)])
def test_a_boosted_run_combines_rows_of_numeric_inputs(repeated_rows, categorical, combined):
    table = repeated_rows.withColumn("split", F.lit("train"))
    with rows_to_fit(table, ForecastConfig(algorithm="gbt"), categorical) as rows:
        assert rows.count() == (7 * 4 * 3 if combined else 6000)


SCORES = """
import sys, tempfile
from pyspark.sql import SparkSession
from paxcast.operators import models
from paxcast.plans.forecast import ForecastConfig, run_forecast
from paxcast.sources.movements import read_test, read_train
cores, folder = sys.argv[1:]
spark = SparkSession.builder.master(f"local[{cores}]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", cores).getOrCreate()
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
config = ForecastConfig(algorithm="rf", sizes=[2], depths=[4], folds=2, fit_partitions=3)
result = run_forecast(spark, read_train(spark, folder), read_test(spark, folder), config)
print("SCORES", *[s.rmse for s in result.fold_scores.orderBy("fold").collect()])
"""


def test_scores_do_not_depend_on_the_number_of_cores(small_dir):
    def scores(cores):
        done = subprocess.run([sys.executable, "-c", SCORES, str(cores), small_dir], capture_output=True, text=True, check=True)
        return [float(x) for x in done.stdout.split("SCORES")[1].split()]

    assert scores(2) == pytest.approx(scores(8), rel=1e-9)

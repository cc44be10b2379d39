"""Jobs around a forecast in service, against reference SQL, plain folds and the laws they must keep."""

from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.operators import cleaning, deliveries, features, models
from paxcast.plans import model_jobs, service_jobs, table_jobs
from paxcast.plans.forecast import ForecastConfig, prepare, scoring_chain
from paxcast.sources.movements import read_test, read_train
from tests.comparison import assert_same_rows


def test_current_records_equal_a_plain_fold(spark, odd_dir):
    found = service_jobs.latest_movements(spark, odd_dir)
    content = [c for c in found.columns if c not in ("source", preset.KEY, "n_deliveries", "n_versions")]
    groups = defaultdict(list)
    for source, read in (("train", read_train), ("test", read_test)):
        for r in read(spark, odd_dir).collect():
            groups[source, r[preset.KEY]].append(tuple(r[c] for c in content))
    lowest_null = {k: max(rows, key=lambda row: [(v is not None, v if v is not None else 0) for v in row]) for k, rows in groups.items()}
    want = {k: (*lowest_null[k], len(rows), len({row[1:] for row in rows})) for k, rows in groups.items()}
    assert {(r.source, r[preset.KEY]): tuple(r)[2:] for r in found.collect()} == want


def test_deliveries_at_the_same_time(spark):
    rows = [(1, 5, "a", None), (1, 5, "a", 2), (1, 5, None, 9), (1, 4, "z", 9), (1, 5, "a", 2), (2, 1, None, None), (2, 2, None, None)]
    found = deliveries.current_records(spark.createDataFrame(rows, "k int, at int, x string, y int"), ["k"], "at")
    assert sorted(map(tuple, found.collect())) == [(1, 5, "a", 2, 5, 4), (2, 2, None, None, 2, 1)]


@pytest.mark.parametrize("job,sql", [
    (service_jobs.latest_movements, service_jobs.LATEST_MOVEMENTS_SQL),
    (service_jobs.input_drift, service_jobs.INPUT_DRIFT_SQL),
])
def test_jobs_equal_their_sql(spark, odd_dir, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_duck, sql)


def test_drift_is_symmetric_and_null_without_rows(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "v string")
    b = spark.createDataFrame([("x",), ("z",)], "v string")
    assert [tuple(service_jobs.value_drift(*pair, ["v"]).first()) for pair in ((a, b), (b, a))] == [("v", 4, 0.5)] * 2
    assert service_jobs.value_drift(a, b.where("false"), ["v"]).first().distance is None


def test_a_saved_forest_chain_predicts_the_same(spark, small_dir, tmp_path):
    config = ForecastConfig(algorithm="rf", category_sets=["flight_type"])
    prepared = prepare(read_train(spark, small_dir), read_test(spark, small_dir), config)
    train = features.schedulable(prepared.train).withColumn("label", F.col("label").cast("double"))
    forest = models.random_forest(2, 4, prepared.bins[0]).fit(scoring_chain(prepared).transform(train))
    chain = scoring_chain(prepared, forest)
    chain.write().save(str(tmp_path / "chain"))
    loaded = PipelineModel.load(str(tmp_path / "chain"))
    test = features.schedulable(prepared.test)
    found, want = (sorted(tuple(r) for r in m.transform(test).select("movement_id", "prediction").collect()) for m in (loaded, chain))
    assert found == want and loaded.stages[0].sets == ["flight_type"]


def test_chained_model_scores_all_test_rows(spark, small_dir):
    rows = model_jobs.chained_model_predictions(spark, small_dir).collect()
    test = features.schedulable(features.featurize(cleaning.clean(read_test(spark, small_dir))))
    assert len(rows) == test.count() and all(r.prediction is not None for r in rows)


def test_hourly_load_counts_each_movement_once(spark, small_dir):
    rows = service_jobs.hourly_passenger_load(spark, small_dir).collect()
    current = service_jobs.latest_movements(spark, small_dir).where("source = 'test' AND aircraft IS NOT NULL AND seats IS NOT NULL")
    counted = features.schedulable(features.parse_times(current))
    flights, seats, labels = counted.agg(F.count("*"), F.sum("seats"), F.sum("label")).first()
    assert (sum(r.n_flights for r in rows), sum(r.seats for r in rows), sum(r.actual_passengers or 0 for r in rows)) == (flights, seats, labels)
    assert len({(r.sched_hour, r.is_arrival) for r in rows}) == len(rows) and all(r.sched_hour.minute == 0 for r in rows)
    mean = read_train(spark, small_dir).agg(F.avg("label")).first()[0]
    known = [r for r in rows if r.actual_passengers is not None]
    assert sum((r.expected_passengers - r.actual_passengers) ** 2 for r in known) < sum((r.n_flights * mean - r.actual_passengers) ** 2 for r in known)


def test_errors_sum_alike_in_every_segment(spark, small_dir):
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for r in service_jobs.forecast_error_by_segment(spark, small_dir).collect():
        assert r.rmse >= abs(r.bias) - 1e-9
        for k, value in enumerate((r.n, r.n * r.bias, r.n * r.rmse**2)):
            sums[r.segment][k] += value
    assert set(sums) == set(service_jobs.SEGMENTS)
    assert all(found == pytest.approx(sums["month"]) for found in sums.values())


def test_backtest_trains_on_what_was_known(spark, small_dir, small_duck):
    rows = service_jobs.rolling_backtest(spark, small_dir).orderBy("quarter_start").collect()
    want = small_duck.sql(f"""
      WITH c AS (SELECT date_trunc('quarter', sched_ts)::DATE AS q, loaded_at, label
        FROM ({table_jobs.FEATURED_TRAIN_SQL}) WHERE sched_ts IS NOT NULL),
      k AS (SELECT q.q, count(*) AS n, avg(c.label) AS mean FROM (SELECT DISTINCT q FROM c) q
        JOIN c ON c.q < q.q AND c.loaded_at < q.q::TIMESTAMP AT TIME ZONE 'UTC' GROUP BY q.q)
      SELECT k.q, k.n, count(*), sqrt(avg((c.label - k.mean) ** 2)) FROM k JOIN c USING (q) GROUP BY ALL ORDER BY k.q""").fetchall()
    assert [(r.quarter_start, r.n_train, r.n_scored) for r in rows] == [w[:3] for w in want]
    assert [r.mean_rmse for r in rows] == pytest.approx([w[3] for w in want])
    assert sum(r.n_scored * r.model_rmse**2 for r in rows) < sum(r.n_scored * r.mean_rmse**2 for r in rows)

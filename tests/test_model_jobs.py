"""The model jobs over a small data folder, held to the laws that their results must keep."""

import pytest
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.plans import model_jobs


def test_grid_search_marks_the_lowest_score(spark, small_dir):
    rows = model_jobs.grid_search_scores(spark, small_dir).collect()
    assert {r.max_bins for r in rows} == {32}
    assert [r.mean_rmse for r in rows if r.is_best] == [min(r.mean_rmse for r in rows)]


def test_best_model_names_the_winner(spark, small_dir):
    (row,) = model_jobs.best_model_summary(spark, small_dir).collect()
    assert row.max_bins == 32 and row.mean_rmse > 0 and row.validation_rmse > 0


def test_importances_follow_the_inputs_and_sum_to_one(spark, small_dir):
    rows = model_jobs.forest_importances(spark, small_dir).orderBy("slot").collect()
    assert [r.feature for r in rows] == preset.FOREST_PRESET
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_fold_scores_cover_the_train_split(spark, small_dir, small_duck):
    rows = model_jobs.fold_rmse(spark, small_dir, k=3).orderBy("fold").collect()
    assert [r.fold for r in rows] == [0, 1, 2] and all(r.rmse > 0 and r.n_rows > 0 for r in rows)


def test_unlabelled_test_flights_are_scored(spark, small_dir):
    scored = model_jobs.scored_splits(spark, small_dir)
    counts = {r.split: r for r in scored.groupBy("split").agg(F.count("prediction").alias("n"), F.count("label").alias("labels")).collect()}
    assert set(counts) == {"train", "validation", "test"}
    assert counts["test"].n > counts["test"].labels > 0


@pytest.mark.parametrize("job", [model_jobs.forest_validation_predictions, model_jobs.boosted_validation_predictions])
def test_validation_predictions_beat_the_mean(spark, small_dir, job):
    scored = job(spark, small_dir)
    error, spread = scored.agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)), F.stddev_pop("label")
    ).first()
    assert error < spread


def test_boosted_trees_with_categories_beat_the_mean(spark, small_dir):
    report = model_jobs.boosted_categories_report(spark, small_dir)
    found = {(r.section, r.name): r.value for r in report.collect()}
    assert found["metric_validation", "r2"] > 0
    assert found["cleaned", "train_feed"] == found["unscheduled", "train_feed"] + found["count", "train"] + found["count", "validation"]
    assert found["parameter", "num_category_sets"] == 5

"""Physical-plan checks: preparation stays narrow, JVM-side, and pushes filters to the scan."""

from paxcast.operators import cleaning, features
from paxcast.sources.movements import read_train


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_featurize_has_no_shuffle_and_no_python(spark, small_dir):
    plan = _plan(features.featurize(cleaning.clean(read_train(spark, small_dir))))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_cleaning_filters_reach_the_scan(spark, small_dir):
    plan = _plan(cleaning.clean(read_train(spark, small_dir)).select("movement_id"))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for column in ("aircraft", "seats", "label"):
        assert f"IsNotNull({column})" in pushed


def test_projection_prunes_scan_columns(spark, small_dir):
    df = cleaning.clean(read_train(spark, small_dir)).select("movement_id")
    plan = _plan(df)
    assert "ReadSchema: struct<movement_id:bigint,aircraft:string,seats:int,label:int>" in plan

"""Suspect passenger counts: ranks against a plain count, judgements by the other folds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxcast.operators import cleaning, features, sampling
from paxcast.plans import label_checks
from paxcast.sources.movements import read_train


def test_ranks_equal_a_plain_count(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [None, "A", "a", "A "][int(g)], float(v)) for k, (g, v) in enumerate(zip(rng.integers(0, 4, 300), rng.integers(0, 90, 300) / 40, strict=True))]
    df = spark.createDataFrame(rows, "k int, kind string, v double")
    found = {r.k: r.place for r in label_checks.rank_from_greatest(df, "kind", "v", "place").collect()}
    assert found == {k: 1 + sum(h == g and w > v for _, h, w in rows) for k, g, v in rows}
    assert label_checks.rank_from_greatest(df.limit(0), "kind", "v", "place").count() == 0


def test_a_wrong_count_is_the_most_suspect(spark, small_dir):
    feed = read_train(spark, small_dir)
    clean = features.schedulable(features.featurize(cleaning.clean(feed)))
    # A count made up for the test: a flight of the commonest aircraft type with far too few passengers.
    odd = clean.groupBy("aircraft").count().orderBy(F.desc("count")).first().aircraft
    pick = feed.where((F.col("aircraft") == odd) & F.col("label").isNotNull() & (F.col("seats") > F.col("label")))
    wrong = pick.limit(1).withColumns({"movement_id": F.lit(-1).cast("long"), "label": F.lit(-5000)})
    judged = label_checks.expected_by_others(feed.unionByName(wrong), folds=3).cache()
    folds = sampling.assign_folds(clean, 3).select("movement_id", "aircraft", "label", "fold")
    assert judged.where("movement_id >= 0").drop("expected").exceptAll(folds).isEmpty()
    assert judged.where("movement_id >= 0").count() == clean.count()
    apart = judged.withColumn("apart", F.abs(F.col("label") - F.col("expected")))
    first = label_checks.rank_from_greatest(apart, "aircraft", "apart", "place").where((F.col("aircraft") == odd) & (F.col("place") == 1))
    assert [r.movement_id for r in first.collect()] == [-1]
    with pytest.raises(ValueError, match="one fold"):
        label_checks.expected_by_others(feed.where(F.col("movement_id") == clean.first().movement_id))
    assert label_checks.expected_by_others(feed.limit(0)).count() == 0

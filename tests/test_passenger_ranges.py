"""Passenger ranges: how many flights keep to them, and limits against plain percentiles."""

from collections import defaultdict
from math import isfinite, sqrt

import numpy as np

from paxcast.operators import cleaning, features
from paxcast.plans import passenger_ranges
from paxcast.sources.movements import read_test, read_train


def test_nine_flights_in_ten_keep_to_their_range(spark, mid_dir):
    rows = passenger_ranges.forecast_ranges(spark, mid_dir).collect()
    assert all(r.lower <= r.upper and isfinite(r.lower) and isfinite(r.upper) for r in rows)
    test = features.schedulable(features.featurize(cleaning.clean(read_test(spark, mid_dir))))
    assert sum(r.split == "test" for r in rows) == test.count()
    groups = defaultdict(list)
    for r in rows:
        if r.split == "validation":
            for group, slack in ((None, 0.02), (r.aircraft, 0.05)):
                groups[group, slack].append(r.lower <= r.label <= r.upper)
    for (group, slack), kept in groups.items():
        assert abs(np.mean(kept) - 0.9) <= slack + 3 / sqrt(len(kept)), (group, np.mean(kept), len(kept))
    labels = [r.label for r in cleaning.clean(read_train(spark, mid_dir)).select("label").collect()]
    width = np.mean([r.upper - r.lower for r in rows if r.split == "validation"])
    assert width < np.subtract(*np.percentile(labels, [95, 5]))


def test_limits_are_percentiles_of_the_errors(spark):
    rng = np.random.default_rng(4)
    rows = [(kind, float(label), 50.0) for kind in ("A", "B", "b") for label in rng.integers(0, 99, 200)]
    found = {r.aircraft: r for r in passenger_ranges.error_limits(spark.createDataFrame(rows, "aircraft string, label double, prediction double")).collect()}
    assert set(found) == {None, "A", "B", "b"}
    for kind, limits in found.items():
        errors = [label - guess for k, label, guess in rows if kind in (None, k)]
        ends = np.percentile(errors, [5, 95], method="inverted_cdf").tolist()
        assert (limits.n, limits.below, limits.above) == (len(errors), *ends)

"""Table jobs against their reference SQL, on the small data and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from paxcast.plans import table_jobs as J


def test_approx_vocabulary_close_to_exact(spark, small_dir, small_duck):
    exact = {r.column_name: 0 for r in J.category_vocabulary(spark, small_dir).collect()}
    for r in J.category_vocabulary(spark, small_dir).groupBy("column_name").count().collect():
        exact[r.column_name] = r["count"]
    for r in J.approx_vocabulary(spark, small_dir).collect():
        want = exact.get(r.column_name, 0)
        if want < 100:
            assert r.approx_distinct == want
        else:
            assert abs(r.approx_distinct - want) <= 0.05 * want


def test_sample_fraction_bounds(spark, small_dir):
    import math

    full = J.bernoulli_sample(spark, small_dir).count()
    part = J.bernoulli_sample(spark, small_dir, fraction=0.3, seed=7)
    n = part.count()
    assert abs(n - 0.3 * full) <= 5 * math.sqrt(full * 0.3 * 0.7) + 1
    assert part.collect() == J.bernoulli_sample(spark, small_dir, fraction=0.3, seed=7).collect()
    assert J.bernoulli_sample(spark, small_dir, fraction=0.0).count() == 0


def test_keyed_split_stable_under_repartitioning(spark, small_dir):
    from paxcast.operators import sampling

    a = J.split_assignment(spark, small_dir)
    b = sampling.assign_split(a.drop("split").repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())

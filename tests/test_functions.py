"""Edge cases of the column expressions and small operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.functions import cross, elapsed_minutes, key_hash, parse_day_first, utc_hour, utc_month
from paxcast.functions import timeparse
from paxcast.operators import cleaning, encoding, features, metrics


def test_parse_scheduled_whole_text_only(spark):
    rows = [
        ("03.02.2016 17:45", dt.datetime(2016, 2, 3, 17, 45)),
        ("3.2.2016 7:05", dt.datetime(2016, 2, 3, 7, 5)),
        ("31.02.2016 10:00", None),
        ("2016-03-04 10:00", None),
        ("", None),
        ("TBA", None),
        ("03.02.2016 17:45  ", None),
        (" 03.02.2016 17:45", None),
        ("01.01.2016 24:00", None),
        ("01.01.2016 23:60", None),
        ("03.02.20160 17:45", None),
        ("03.02.2016 17:45:10", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, want timestamp")
    got = df.select("want", parse_day_first("t").alias("got")).collect()
    for r in got:
        assert r.got == r.want


def test_parse_actual_optional_seconds(spark):
    rows = [
        ("03.02.2016 17:46:40", dt.datetime(2016, 2, 3, 17, 46, 40)),
        ("03.02.2016 17:46", dt.datetime(2016, 2, 3, 17, 46)),
        ("03.02.2016 17:46:60", None),
        ("03.02.2016 17:46:7", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, want timestamp")
    for r in df.select("want", parse_day_first("t", "optional").alias("got")).collect():
        assert r.got == r.want


def test_parse_is_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("13.03.2016 02:30",), ("31.12.2016 23:55",)], "t string")
        ts = parse_day_first("t")
        got = df.select(utc_hour(ts).alias("h"), utc_month(ts).alias("m"), F.unix_seconds(ts).alias("s")).collect()
        assert [(r.h, r.m) for r in got] == [(2, 3), (23, 12)]
        assert got[0].s == int(dt.datetime(2016, 3, 13, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_delay_truncates_toward_zero(spark):
    rows = [
        ("03.02.2016 17:45", "03.02.2016 17:46:40", 1),
        ("03.02.2016 17:45", "03.02.2016 17:43:30", -1),
        ("03.02.2016 17:45", "03.02.2016 17:44:01", 0),
        ("31.12.2016 23:55", "01.01.2017 00:10:00", 15),
        ("3.2.2016 7:05", None, None),
        ("31.02.2016 10:00", "01.03.2016 10:00:00", None),
        ("junk", "03.02.2016 17:45:00", None),
    ]
    df = spark.createDataFrame(rows, "s string, a string, want int")
    out = df.select(
        "want", elapsed_minutes(parse_day_first("s"), parse_day_first("a", "optional")).alias("got")
    ).collect()
    assert [r.got for r in out] == [r.want for r in out]


def test_hour_buckets(spark):
    hours = [0, 4, 5, 6, 11, 12, 17, 18, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "hour_of_day int").withColumn("month", F.lit(1))
    out = features.bucket_columns(df).collect()
    assert [r.time_of_day for r in out] == [4, 4, 1, 1, 1, 2, 2, 3, 3, 4]
    assert [r.is_day for r in out] == [0, 0, 0, 1, 1, 1, 1, 1, 1, 0]


def test_seasons(spark):
    months = [1, 2, 3, 5, 6, 8, 9, 11, 12, None]
    df = spark.createDataFrame([(m,) for m in months], "month int").withColumn("hour_of_day", F.lit(1))
    assert [r.season for r in features.bucket_columns(df).collect()] == [1, 1, 2, 2, 3, 3, 4, 4, 1, 1]


def test_flags_exact_match(spark):
    df = spark.createDataFrame(
        [("A", "I"), ("D", "D"), ("a", "i"), (None, None), ("A ", " I")], "direction string, sector string"
    )
    out = features.flag_columns(df).collect()
    assert [(r.is_arrival, r.is_international) for r in out] == [(1, 1), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_crosses_concatenate_without_separator(spark):
    df = spark.createDataFrame([("A1", 11, "P2"), ("A11", 1, "P2"), ("A1", 5, None), (None, 5, "P2")], "a string, h int, p string")
    out = df.select(cross("a", "h").alias("x"), cross("a", "h", "p").alias("y"), cross("a", "h", separator="|").alias("z")).collect()
    assert [r.x for r in out] == ["A111", "A111", "A15", None]
    assert [r.y for r in out] == ["A111P2", "A111P2", None, None]
    assert [r.z for r in out] == ["A1|11", "A11|1", "A1|5", None]


def test_cleaning_rules(spark):
    rows = [
        ("T1", 100, 99, True), ("T1", 100, 0, True), ("T1", 100, -1, True), ("T1", 100, 100, False),
        ("T1", 100, 101, False), ("T1", 0, 0, False), ("T1", 100, None, False), ("T1", None, 50, False),
        (None, 100, 50, False), ("", 100, 50, True),
    ]
    df = spark.createDataFrame(rows, "aircraft string, seats int, label int, keep boolean")
    kept = cleaning.clean(df).collect()
    assert len(kept) == sum(1 for r in rows if r[3])
    assert all(r.keep for r in kept)
    reasons = [r.reason for r in cleaning.tag_outcome(df).collect()]
    assert reasons == ["kept", "kept", "kept", "full", "overfull", "full", "null_label", "null_seats", "null_aircraft", "kept"]


def test_outcome_counts_has_every_outcome(spark):
    df = spark.createDataFrame([("T1", 100, 50), ("T1", 100, 50)], "aircraft string, seats int, label int")
    got = {r.reason: r.n for r in cleaning.outcome_counts(df).collect()}
    assert got == {"null_aircraft": 0, "null_seats": 0, "null_label": 0, "full": 0, "overfull": 0, "kept": 2}


def test_vocabulary_ranks_by_count_then_code_point(spark):
    train = spark.createDataFrame([("b",), ("c",)], "x string")
    test = spark.createDataFrame([("a",), ("c",), (None,)], "x string")
    both = encoding.category_union(train, test, ["x"])
    vocab = {r.category: r.category_index for r in encoding.vocabulary(both, ["x"]).collect()}
    assert vocab == {"c": 0, "a": 1, "b": 2}
    indexer = encoding.fit_indexer(both, ["x"])
    probe = spark.createDataFrame([("c",), ("a",), ("b",), (None,), ("zz",)], "x string")
    assert [r.x_idx for r in indexer.transform(probe).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_index_by_join_matches_the_indexer(spark, broadcast_rows):
    rows = [("c", "p"), ("c", "q"), ("a", "p"), ("b", None), ("c", "p")]
    df = spark.createDataFrame(rows, "x string, y string")
    vocab = encoding.vocabulary(df, ["x", "y"]).cache()
    probe = spark.createDataFrame(
        [(1, "c", "q"), (2, "b", "p"), (3, None, None), (4, "zz", "p"), (4, "zz", "p")],
        "k int, x string, y string",
    )
    # Past the bound no broadcast is forced; with Spark's own size threshold off as well,
    # the joins must run as shuffle joins and give the same indices.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if broadcast_rows == 0:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = encoding.index_by_join(probe, vocab, ["x", "y"], broadcast_rows=broadcast_rows)
        got = sorted((r.k, r.x_idx, r.y_idx) for r in joined.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    want = encoding.VocabularyIndexer(vocab, ["x", "y"]).transform(probe)
    assert got == sorted((r.k, r.x_idx, r.y_idx) for r in want.collect())
    assert got == [(1, 0.0, 1.0), (2, 2.0, 0.0), (3, 3.0, 2.0), (4, 3.0, 0.0), (4, 3.0, 0.0)]
    # The vocabulary's own numbering broadcasts a small offsets table; only the joins of
    # rows to the vocabulary (keyed on the __category_ columns) are checked here.
    category_joins = [line for line in plan.splitlines() if "Join" in line and "__category_" in line]
    assert len(category_joins) >= 2
    assert all(("BroadcastHashJoin" in line) == (broadcast_rows > 0) for line in category_joins)


def test_indexer_takes_more_than_half_a_million_values(spark):
    df = spark.range(600_000).select(F.col("id").cast("string").alias("x"))
    indexer = encoding.fit_indexer(df, ["x"], sets=["x"])
    indexed = indexer.transform(df)
    assert indexer.sizes == {"x": 600_000}
    assert indexed.schema["x_idx"].metadata["ml_attr"]["num_vals"] == 600_001
    assert tuple(indexed.agg(F.min("x_idx"), F.max("x_idx"), F.count_distinct("x_idx")).first()) == (0.0, 599_999.0, 600_000)


def test_time_text_with_a_trailing_newline_is_no_time(spark):
    df = spark.createDataFrame([("3.2.2016 7:05\n",), ("3.2.2016 7:05",)], "x string")
    for seconds in ("never", "optional"):
        found = [r[0] for r in df.select(timeparse.parse_day_first("x", seconds)).collect()]
        assert found[0] is None and found[1] is not None


@pytest.mark.parametrize("seconds", ["never", "optional", "required"])
def test_time_text_is_searched_once(spark, seconds):
    iso = ["2016-02-03", "2016-02-03T17:45", "2016-02-03T17:45:00Z", "", "17:45", "3.2.2016 7:05:10:00:00"]
    df = spark.createDataFrame([(x,) for x in iso], "x string").select(timeparse.parse_day_first("x", seconds).alias("t"))
    plan = df._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("regexp_replace") + plan.count("rlike") == 1
    assert df.where("t IS NOT NULL").count() == 0


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_rank_counts_equals_window_numbering(spark, partitions):
    # Columns of very different widths, many tied counts and a one-value column, so that
    # columns start and end inside partitions and some partitions hold several columns.
    ids = spark.range(5000)
    counts = encoding.category_counts(
        ids.select(
            (F.col("id") % 997).cast("string").alias("wide"),
            (F.col("id") % 3).cast("string").alias("narrow"),
            F.lit("only").alias("single"),
            F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 41).cast("string").alias("gappy"),
        ),
        ["wide", "narrow", "single", "gappy"],
    )
    brute = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("category"))
    want = counts.withColumn("category_index", (F.row_number().over(brute) - 1).cast("int"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = encoding.rank_counts(counts)
        rows = sorted(tuple(r) for r in got.select("column_name", "category", "n", "category_index").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows == sorted(tuple(r) for r in want.select("column_name", "category", "n", "category_index").collect())
    assert len(rows) == 997 + 3 + 1 + 41


def test_vocabulary_compares_verbatim(spark):
    df = spark.createDataFrame([("É",), ("É",), ("e",), ("E",), ("E ",)], "x string")
    vocab = encoding.vocabulary(df, ["x"]).orderBy("category_index").collect()
    assert [r.category for r in vocab] == sorted(["É", "É", "e", "E", "E "])


def test_approx_sizes_exact_for_small_columns(spark):
    df = spark.range(3000).select((F.col("id") % 37).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    got = {r.column_name: r.approx_distinct for r in encoding.approx_vocabulary_sizes(df, ["a", "b"]).collect()}
    assert got["a"] == 37 and got["b"] == 0


def test_metrics_standard_and_swapped(spark):
    df = spark.createDataFrame([(10, 12.0), (20, 18.0), (30, 33.0), (40, 41.0)], "label int, prediction double")
    m = metrics.regression_metrics(df, by=None).first()
    assert m.n == 4
    assert m.mse == pytest.approx(4.5)
    assert m.rmse == pytest.approx(2.121320, abs=1e-6)
    assert m.mae == pytest.approx(2.0)
    assert m.r2 == pytest.approx(0.964)
    assert m.explained_variance == pytest.approx(134.5)
    assert m.r2_swapped == pytest.approx(0.966292, abs=1e-6)
    assert m.explained_variance_swapped == pytest.approx(126.0)


def test_metrics_zero_variance_gives_null_r2(spark):
    df = spark.createDataFrame([(5, 4.0), (5, 6.0)], "label int, prediction double")
    m = metrics.regression_metrics(df, by=None).first()
    assert m.r2 is None and m.mse == pytest.approx(1.0)


def test_metrics_match_mllib_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 41.5)], "label double, prediction double")
    m = metrics.regression_metrics(df, by=None).first()
    for name, value in [("mse", m.mse), ("rmse", m.rmse), ("mae", m.mae), ("r2", m.r2), ("var", m.explained_variance)]:
        assert RegressionEvaluator(metricName=name).evaluate(df) == pytest.approx(value)


def test_key_hash_is_portable_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([(-5,), (0,), (3484329439319076448,)], "k bigint")
    got = [r.h for r in df.select(key_hash("k", "split").alias("h")).collect()]
    want = [int(hashlib.md5(f"split:{k}".encode()).hexdigest()[:8], 16) for k in (-5, 0, 3484329439319076448)]
    assert got == want


def test_featurize_columns_in_table_order(spark):
    df = spark.createDataFrame([], preset.FEED_SCHEMA)
    assert features.featurize(df).columns == [f.name for f in preset.FEED_SCHEMA.fields] + preset.DERIVED_COLUMNS

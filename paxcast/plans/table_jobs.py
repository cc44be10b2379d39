"""Jobs over the movement tables of a data folder: cleaning, features, sampling, encoding.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/train_flights.parquet`` (and
``test_flights.parquet`` where needed) with the declared feed schema, and returns a
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.functions import parse_day_first, utc_hour, utc_month
from paxcast.operators import cleaning, encoding, features, sampling
from paxcast.plans import reference_sql as R
from paxcast.sources.movements import read_test, read_train
from paxcast.storage import new_run_dir, write_and_reload

FEATURED_TRAIN_SQL = R.featured("train_flights") + f" SELECT {R.FEATURED_COLUMNS} FROM x"


def featured_train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the training feed, derive every feature, write the featured table, read it back.

    Cleaning runs first, so the parse and cross expressions only see surviving rows; the
    whole derivation is one scan-filter-project stage with no shuffle.
    """
    featured = features.featurize(cleaning.clean(read_train(spark, data_dir)))
    return write_and_reload(featured, new_run_dir(spark, "featured-train"))


FEATURED_TEST_SQL = (
    R.featured("test_flights")
    + " SELECT movement_id, seats, label, is_arrival, is_international, hour_of_day, month,"
    " time_of_day, is_day, season FROM x"
)


def featured_test_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and featurize the test feed exactly as the training feed; model-input columns."""
    featured = features.featurize(cleaning.clean(read_test(spark, data_dir)))
    return featured.select(preset.KEY, preset.SEATS, preset.LABEL, *preset.NUMERIC_FEATURES[1:])


# Per-row feature jobs: one row per training-feed row, uncleaned, repeats kept.

PARSED_SCHEDULE_SQL = f"SELECT movement_id, sched_ts AS sched_text, {R.SCHED} AS sched_ts FROM train_flights"


def parsed_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, sched_text, sched_ts)``: the scheduled time text and its parse."""
    df = read_train(spark, data_dir)
    return df.select(
        preset.KEY,
        F.col("sched_ts").alias("sched_text"),
        parse_day_first("sched_ts", preset.SCHEDULED_SECONDS).alias("sched_ts"),
    )


PARSED_ACTUAL_SQL = f"SELECT movement_id, actual_ts AS actual_text, {R.ACTUAL} AS actual_ts FROM train_flights"


def parsed_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, actual_text, actual_ts)``: the actual time text and its parse."""
    df = read_train(spark, data_dir)
    return df.select(
        preset.KEY,
        F.col("actual_ts").alias("actual_text"),
        parse_day_first("actual_ts", preset.ACTUAL_SECONDS).alias("actual_ts"),
    )


def _all_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.featurize(read_train(spark, data_dir))


_ALL = R.featured("train_flights", where=None)

ARRIVAL_FLAGS_SQL = "SELECT movement_id, direction, CASE WHEN direction = 'A' THEN 1 ELSE 0 END AS is_arrival FROM train_flights"


def arrival_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, direction, is_arrival)`` for every row."""
    return features.flag_columns(read_train(spark, data_dir)).select(
        preset.KEY, "direction", "is_arrival"
    )


INTERNATIONAL_FLAGS_SQL = "SELECT movement_id, sector, CASE WHEN sector = 'I' THEN 1 ELSE 0 END AS is_international FROM train_flights"


def international_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, sector, is_international)`` for every row."""
    return features.flag_columns(read_train(spark, data_dir)).select(
        preset.KEY, "sector", "is_international"
    )


SCHEDULED_HOURS_SQL = _ALL + " SELECT movement_id, hour_of_day FROM x"


def scheduled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, hour_of_day)`` of the parsed scheduled time."""
    sched = parse_day_first("sched_ts", preset.SCHEDULED_SECONDS)
    return read_train(spark, data_dir).select(preset.KEY, utc_hour(sched).alias("hour_of_day"))


SCHEDULED_MONTHS_SQL = _ALL + " SELECT movement_id, month FROM x"


def scheduled_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, month)`` of the parsed scheduled time."""
    sched = parse_day_first("sched_ts", preset.SCHEDULED_SECONDS)
    return read_train(spark, data_dir).select(preset.KEY, utc_month(sched).alias("month"))


TIME_OF_DAY_SQL = _ALL + " SELECT movement_id, hour_of_day, time_of_day FROM x"


def times_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, hour_of_day, time_of_day)``."""
    return _all_featured(spark, data_dir).select(preset.KEY, "hour_of_day", "time_of_day")


DAYTIME_SQL = _ALL + " SELECT movement_id, hour_of_day, is_day FROM x"


def daytime_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, hour_of_day, is_day)``."""
    return _all_featured(spark, data_dir).select(preset.KEY, "hour_of_day", "is_day")


SEASONS_SQL = _ALL + " SELECT movement_id, month, season FROM x"


def seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, month, season)``."""
    return _all_featured(spark, data_dir).select(preset.KEY, "month", "season")


DELAYS_SQL = _ALL + " SELECT movement_id, delay_minutes FROM x"


def delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, delay_minutes)``."""
    return _all_featured(spark, data_dir).select(preset.KEY, "delay_minutes")


PAIR_CROSSES_SQL = (
    _ALL + " SELECT movement_id, airline_x_airport, airline_x_aircraft, airline_x_hour,"
    " aircraft_x_hour, sector_x_hour, airline_x_direction, aircraft_x_direction FROM x"
)
_PAIR_ORDER = [
    "airline_x_airport",
    "airline_x_aircraft",
    "airline_x_hour",
    "aircraft_x_hour",
    "sector_x_hour",
    "airline_x_direction",
    "aircraft_x_direction",
]


def pair_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movement_id`` and the seven two-way crosses."""
    return _all_featured(spark, data_dir).select(preset.KEY, *_PAIR_ORDER)


TRIPLE_CROSSES_SQL = (
    _ALL + " SELECT movement_id, airline_x_hour_x_airport, airline_x_month_x_airport,"
    " airline_x_season_x_airport FROM x"
)


def triple_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movement_id`` and the three airline x time x airport crosses."""
    return _all_featured(spark, data_dir).select(preset.KEY, *preset.TRIPLE_CROSSES)


# Cleaning jobs.

REQUIRED_FIELDS_SQL = (
    "SELECT movement_id, aircraft, seats, label FROM train_flights"
    " WHERE aircraft IS NOT NULL AND seats IS NOT NULL"
)


def with_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that have both an aircraft type and a seat count."""
    df = cleaning.filter_required(read_train(spark, data_dir))
    return df.select(preset.KEY, "aircraft", "seats", "label")


WITHIN_CAPACITY_SQL = "SELECT movement_id, seats, label FROM train_flights WHERE seats > label"


def within_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose seat count strictly exceeds the label."""
    return cleaning.filter_capacity(read_train(spark, data_dir)).select(preset.KEY, "seats", "label")


_OUTCOME = (
    "CASE WHEN aircraft IS NULL THEN 'null_aircraft' WHEN seats IS NULL THEN 'null_seats'"
    " WHEN label IS NULL THEN 'null_label' WHEN label = seats THEN 'full'"
    " WHEN label > seats THEN 'overfull' ELSE 'kept' END"
)

QUARANTINED_SQL = f"""
SELECT * FROM (
  SELECT 'train' AS source, movement_id, {_OUTCOME} AS reason, aircraft, seats, label FROM train_flights
  UNION ALL
  SELECT 'test' AS source, movement_id, {_OUTCOME} AS reason, aircraft, seats, label FROM test_flights
) WHERE reason <> 'kept'"""


def tagged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds with ``source`` and cleaning ``reason`` (``kept`` for clean rows)."""
    train = read_train(spark, data_dir).withColumn("source", F.lit("train"))
    test = read_test(spark, data_dir).withColumn("source", F.lit("test"))
    return cleaning.tag_outcome(train.unionByName(test))


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds once, partitioned by cleaning outcome, so quarantined rows sit
    apart from clean ones; return the folder's table (partition column ``reason``)."""
    return write_and_reload(tagged_feeds(spark, data_dir), new_run_dir(spark, "cleaning"), ["reason"])


def quarantined_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that fail cleaning, tagged with the first failing reason."""
    table = quarantine_split(spark, data_dir)
    failed = table.where(F.col("reason") != cleaning.KEPT)
    return failed.select("source", preset.KEY, "reason", "aircraft", "seats", "label")


DROPPED_REASONS_SQL = f"""
WITH t AS (
  SELECT 'train' AS source, {_OUTCOME} AS reason FROM train_flights
  UNION ALL SELECT 'test', {_OUTCOME} FROM test_flights
), grid AS (
  SELECT * FROM (VALUES ('train'), ('test')) s(source),
    (VALUES ('null_aircraft'), ('null_seats'), ('null_label'), ('full'), ('overfull'), ('kept')) r(reason)
)
SELECT g.source, g.reason, CAST(count(t.reason) AS BIGINT) AS n
FROM grid g LEFT JOIN t ON g.source = t.source AND g.reason = t.reason
GROUP BY g.source, g.reason"""


def dropped_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, reason, n)``: all twelve (feed, outcome) counts, zeros included."""
    train = cleaning.outcome_counts(read_train(spark, data_dir)).withColumn("source", F.lit("train"))
    test = cleaning.outcome_counts(read_test(spark, data_dir)).withColumn("source", F.lit("test"))
    return train.unionByName(test).select("source", "reason", F.col("n").cast("bigint"))


SPLIT_COUNTS_SQL = f"""
SELECT s.split, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN (
  SELECT {R.SPLIT} AS split, count(*) AS n FROM train_flights WHERE {R.CLEAN} GROUP BY 1
  UNION ALL SELECT 'test', count(*) FROM test_flights WHERE {R.CLEAN}
) c ON s.split = c.split"""


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, n)``: cleaned rows in train, validation and test."""
    from paxcast.operators.metrics import split_counts

    train = sampling.assign_split(cleaning.clean(read_train(spark, data_dir)))
    test = cleaning.clean(read_test(spark, data_dir)).withColumn("split", F.lit("test"))
    both = train.select("split").unionByName(test.select("split"))
    return split_counts(both)


# Model-input projections.

MODEL_INPUT_ARRAYS_SQL = (
    R.featured("train_flights")
    + " SELECT movement_id, [CAST(seats AS DOUBLE), is_arrival, is_international, hour_of_day,"
    " month, time_of_day, is_day, season]::DOUBLE[] AS features, CAST(label AS DOUBLE) AS label"
    " FROM x WHERE sched_ts IS NOT NULL"
)


def model_input_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, features, label)``: 8 numeric inputs as ``array<double>``, label as double."""
    featured = features.schedulable(features.featurize(cleaning.clean(read_train(spark, data_dir))))
    packed = encoding.assemble_array(featured, preset.NUMERIC_FEATURES)
    return packed.select(preset.KEY, "features", F.col(preset.LABEL).cast("double").alias("label"))


NUMERIC_SELECTION_SQL = R.featured("train_flights") + f" SELECT movement_id, {R.NUMERIC_FEATURES} FROM x"


def numeric_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model's numeric inputs, in table order, for every cleaned row."""
    featured = features.featurize(cleaning.clean(read_train(spark, data_dir)))
    return featured.select(preset.KEY, *preset.NUMERIC_FEATURES)


# Sampling and splitting.

FULL_SAMPLE_SQL = f"SELECT movement_id, seats, label FROM train_flights WHERE {R.CLEAN}"


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of cleaned rows (default fraction 1.0 keeps them all)."""
    df = cleaning.clean(read_train(spark, data_dir)).select(preset.KEY, "seats", "label")
    return sampling.sample_fraction(df, fraction, seed)


KEYED_SAMPLE_SQL = (
    f"SELECT movement_id, seats, label FROM train_flights WHERE {R.CLEAN}"
    f" AND {R.key_hash('sample')} / 4294967296.0 < 0.5"
)


def keyed_half_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5) -> DataFrame:
    """Repeatable keyed sample of cleaned rows (default half)."""
    df = cleaning.clean(read_train(spark, data_dir)).select(preset.KEY, "seats", "label")
    return sampling.keyed_sample(df, fraction)


SPLIT_ASSIGNMENT_SQL = f"SELECT movement_id, {R.SPLIT} AS split FROM train_flights WHERE {R.CLEAN}"


def split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, split)`` for every cleaned training row."""
    df = cleaning.clean(read_train(spark, data_dir)).select(preset.KEY)
    return sampling.assign_split(df)


FOLD_ASSIGNMENT_SQL = (
    f"SELECT movement_id, CAST({R.key_hash('fold')} % 10 AS INTEGER) AS fold"
    f" FROM train_flights WHERE {R.CLEAN} AND {R.IS_TRAIN}"
)


def fold_assignment(spark: SparkSession, data_dir: str, k: int = preset.DEFAULT_FOLDS) -> DataFrame:
    """``(movement_id, fold)`` for every cleaned train-split row."""
    train, _ = sampling.train_validation_split(cleaning.clean(read_train(spark, data_dir)).select(preset.KEY))
    return sampling.assign_folds(train, k)


# Encoding.

CATEGORY_UNION_SQL = f"""
SELECT 'train' AS source, airline, flight_type, airport, aircraft FROM train_flights WHERE {R.CLEAN}
UNION ALL
SELECT 'test' AS source, airline, flight_type, airport, aircraft FROM test_flights WHERE {R.CLEAN}"""


def stacked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw categorical columns of both cleaned feeds, tagged with their feed."""
    cols = ["airline", "flight_type", "airport", "aircraft"]
    train = cleaning.clean(read_train(spark, data_dir))
    test = cleaning.clean(read_test(spark, data_dir))
    return encoding.category_union(train, test, cols)


def featured_both(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Cleaned, featured rows of both feeds, projected to ``columns``."""
    train = features.featurize(cleaning.clean(read_train(spark, data_dir))).select(*columns)
    test = features.featurize(cleaning.clean(read_test(spark, data_dir))).select(*columns)
    return train.unionByName(test)


_BOTH_FEATURED = (
    "WITH "
    + R.featured_ctes("train_flights", prefix="tr_")
    + ", tr AS (SELECT * FROM tr_x), "
    + R.featured_ctes("test_flights", prefix="te_")
    + ", both_feeds AS (SELECT * FROM tr UNION ALL SELECT * FROM te_x)"
)

VOCABULARY_SQL = _BOTH_FEATURED + R.vocabulary("both_feeds", R.CATEGORICAL)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked vocabularies of all 14 categorical columns over both cleaned feeds."""
    both = featured_both(spark, data_dir, preset.CATEGORICAL_COLUMNS)
    vocab = encoding.vocabulary(both, preset.CATEGORICAL_COLUMNS)
    return vocab.select("column_name", "category", "category_index")


TRAIN_VOCABULARY_SQL = R.featured("train_flights") + R.vocabulary("x", R.FOREST_CATEGORICAL)


def train_only_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of the forest's 9 categorical inputs from the cleaned training feed only."""
    featured = features.featurize(cleaning.clean(read_train(spark, data_dir)))
    vocab = encoding.vocabulary(featured.select(*preset.FOREST_CATEGORICAL), preset.FOREST_CATEGORICAL)
    return vocab.select("column_name", "category", "category_index")


VOCABULARY_DRIFT_SQL = (
    _BOTH_FEATURED
    + ", te_s AS ("
    + R.stacked("te_x", R.FOREST_CATEGORICAL)
    + "), tr_s AS ("
    + R.stacked("tr", R.FOREST_CATEGORICAL)
    + ") SELECT column_name, category, CAST(count(*) AS BIGINT) AS n_test FROM te_s"
    " WHERE NOT EXISTS (SELECT 1 FROM tr_s WHERE tr_s.column_name = te_s.column_name"
    " AND tr_s.category = te_s.category) GROUP BY column_name, category"
)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-feed categories that no cleaned training row has: ``(column_name, category, n_test)``.

    Over the forest's 9 categorical inputs.  These are the values that a vocabulary built
    from the training feed alone maps to the extra (unseen) index, with how many cleaned
    test rows carry each.  Both sides are counted per ``(column_name, category)`` first
    (map-side partial aggregation, so a hot value costs one row per task), and the anti
    join then sees each key at most once per side.
    """
    cols = preset.FOREST_CATEGORICAL
    train = features.featurize(cleaning.clean(read_train(spark, data_dir)))
    test = features.featurize(cleaning.clean(read_test(spark, data_dir)))
    seen = encoding.category_counts(train, cols).select("column_name", "category")
    arriving = encoding.category_counts(test, cols).withColumnRenamed("n", "n_test")
    return arriving.join(seen, ["column_name", "category"], "left_anti")


def _index_sql(columns: list[str], source_cte: str, select_prefix: str, extra_where: str = "") -> str:
    joins, outs = [], []
    for i, c in enumerate(columns):
        joins.append(
            f" LEFT JOIN v v{i} ON v{i}.column_name = '{c}' AND v{i}.category = CAST(t.{c} AS VARCHAR)"
        )
        outs.append(
            f"CAST(coalesce(v{i}.category_index, (SELECT count(*) FROM v WHERE column_name = '{c}')) AS DOUBLE)"
            f" AS {c}_idx"
        )
    return (
        f", v AS ({R.vocabulary('both_feeds', R.CATEGORICAL)})"
        f" SELECT {select_prefix}{', '.join(outs)} FROM {source_cte} t{''.join(joins)} {extra_where}"
    )


CATEGORY_INDEX_SQL = _BOTH_FEATURED + _index_sql(R.CATEGORICAL, "tr", "t.movement_id, ")


def category_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned training row with the vocabulary index of each of the 14 columns.

    The vocabulary is counted once and written; each column's part is then joined to the
    rows (broadcast when small), so no label passes through the driver.
    """
    cols = preset.CATEGORICAL_COLUMNS
    vocab = write_and_reload(
        encoding.vocabulary(featured_both(spark, data_dir, cols), cols),
        new_run_dir(spark, "vocabulary"),
    )
    train = features.featurize(cleaning.clean(read_train(spark, data_dir)))
    indexed = encoding.index_by_join(train.select(preset.KEY, *cols), vocab, cols)
    return indexed.select(preset.KEY, *[preset.index_column(c) for c in cols])


FOREST_VECTORS_SQL = (
    _BOTH_FEATURED
    + ", v AS ("
    + R.vocabulary("both_feeds", R.FOREST_CATEGORICAL)
    + "), idx AS (SELECT t.movement_id, t.sched_ts, "
    + ", ".join(f"CAST(t.{c} AS DOUBLE) AS {c}" for c in R.NUMERIC_FEATURES.split(", "))
    + ", "
    + ", ".join(
        f"CAST(coalesce(v{i}.category_index, (SELECT count(*) FROM v WHERE column_name = '{c}')) AS DOUBLE) AS {c}_idx"
        for i, c in enumerate(R.FOREST_CATEGORICAL)
    )
    + " FROM tr t"
    + "".join(
        f" LEFT JOIN v v{i} ON v{i}.column_name = '{c}' AND v{i}.category = t.{c}"
        for i, c in enumerate(R.FOREST_CATEGORICAL)
    )
    + ") SELECT movement_id, ["
    + ", ".join(R.NUMERIC_FEATURES.split(", ") + [f"{c}_idx" for c in R.FOREST_CATEGORICAL])
    + "]::DOUBLE[] AS features FROM idx WHERE sched_ts IS NOT NULL"
)


def forest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movement_id, features)``: the forest's 17 inputs of each schedulable cleaned
    training row, as ``array<double>``."""
    cols = preset.FOREST_CATEGORICAL
    indexer = encoding.fit_indexer(featured_both(spark, data_dir, cols), cols)
    train = features.schedulable(features.featurize(cleaning.clean(read_train(spark, data_dir))))
    assembled = encoding.assembler(preset.FOREST_PRESET).transform(indexer.transform(train))
    return encoding.vector_as_array(assembled.select(preset.KEY, "features"))


MAX_BINS_SQL = (
    _BOTH_FEATURED
    + ", v AS ("
    + R.vocabulary("both_feeds", R.FOREST_CATEGORICAL)
    + "), s AS (SELECT column_name, count(*) AS n FROM v GROUP BY column_name)"
    " SELECT column_name AS widest_feature, CAST(n AS BIGINT) AS n_categories,"
    " CAST(greatest(32, n + 1) AS INTEGER) AS max_bins FROM s ORDER BY n DESC, column_name LIMIT 1"
)


def bins_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widest forest categorical input, its vocabulary size and the bins a fit needs."""
    cols = preset.FOREST_CATEGORICAL
    both = featured_both(spark, data_dir, cols)
    return encoding.widest_category(encoding.vocabulary(both, cols), cols)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of the 14 categorical columns over both cleaned feeds."""
    cols = preset.CATEGORICAL_COLUMNS
    return encoding.approx_vocabulary_sizes(featured_both(spark, data_dir, cols), cols)

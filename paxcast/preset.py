"""The flight preset: column names, raw export headers, buckets, crosses and feature sets.

Everything specific to the airport movement feed lives here; the operators take these
values as arguments so that they work on any table with the same roles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw CSV export header -> normalized column name.  Two headers differ only by case
# (``Intdom`` is the sector code, ``IntDom`` a transfer count); Spark's own CSV reader
# suffixes such colliding names with their position, giving ``Intdom5`` and ``IntDom13``.
RAW_HEADER_NAMES: dict[str, str] = {
    "Sched date local": "sched_ts",
    "Actual": "actual_ts",
    "Flightnumber": "flight_no",
    "Airline": "airline",
    "Arrdep": "direction",
    "Intdom": "sector",
    "Intdom5": "sector",
    "Flt type": "flight_type",
    "Airport1": "airport",
    "Ac type": "aircraft",
    "Seats avail": "seats",
    "Local": "label",
    "DomDom": "pax_dom_dom",
    "DomInt": "pax_dom_intl",
    "IntDom": "pax_intl_dom",
    "IntDom13": "pax_intl_dom",
    "IntIntl": "pax_intl_intl",
    "Total": "pax_total",
}

# The sixteen movement fields in export order, with their types.
MOVEMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("sched_ts", T.StringType()),
    ("actual_ts", T.StringType()),
    ("flight_no", T.StringType()),
    ("airline", T.StringType()),
    ("direction", T.StringType()),
    ("sector", T.StringType()),
    ("flight_type", T.StringType()),
    ("airport", T.StringType()),
    ("aircraft", T.StringType()),
    ("seats", T.IntegerType()),
    ("label", T.IntegerType()),
    ("pax_dom_dom", T.IntegerType()),
    ("pax_dom_intl", T.IntegerType()),
    ("pax_intl_dom", T.IntegerType()),
    ("pax_intl_intl", T.IntegerType()),
    ("pax_total", T.IntegerType()),
]
MOVEMENT_COLUMNS: list[str] = [name for name, _ in MOVEMENT_FIELDS]

# Layout of the delivered movement tables (train and test share it).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("movement_id", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
    + [T.StructField(name, dtype, True) for name, dtype in MOVEMENT_FIELDS]
)

KEY = "movement_id"
LABEL = "label"
SEATS = "seats"
AIRCRAFT = "aircraft"

# Time layouts of the feed: day.month.year hour:minute, seconds optional for actual times.
SCHEDULED_SECONDS = "never"
ACTUAL_SECONDS = "optional"

# Hour buckets: morning 5-11, midday 12-17, evening 18-23; anything else (0-4, NULL) is night.
TIME_OF_DAY_BUCKETS = [(5, 11, 1), (12, 17, 2), (18, 23, 3)]
TIME_OF_DAY_OTHER = 4
# Daytime: hours 6-23.
DAY_HOURS = (6, 23)
# Seasons by month: spring 3-5, summer 6-8, autumn 9-11; winter (12, 1, 2) and NULL give 1.
SEASON_BUCKETS = [(3, 5, 2), (6, 8, 3), (9, 11, 4)]
SEASON_OTHER = 1

# Category crosses: output name -> operands, concatenated in this order.
CROSSES: dict[str, tuple[str, ...]] = {
    "airline_x_airport": ("airline", "airport"),
    "airline_x_aircraft": ("airline", "aircraft"),
    "airline_x_hour": ("airline", "hour_of_day"),
    "airline_x_hour_x_airport": ("airline", "hour_of_day", "airport"),
    "airline_x_month_x_airport": ("airline", "month", "airport"),
    "airline_x_season_x_airport": ("airline", "season", "airport"),
    "aircraft_x_hour": ("aircraft", "hour_of_day"),
    "sector_x_hour": ("sector", "hour_of_day"),
    "airline_x_direction": ("airline", "direction"),
    "aircraft_x_direction": ("aircraft", "direction"),
}
PAIR_CROSSES = [name for name, ops in CROSSES.items() if len(ops) == 2]
TRIPLE_CROSSES = [name for name, ops in CROSSES.items() if len(ops) == 3]

# Columns given a frequency-ranked vocabulary: four raw codes and all ten crosses.
CATEGORICAL_COLUMNS: list[str] = ["airline", "flight_type", "airport", "aircraft"] + list(CROSSES)

# Numeric model inputs, in vector order (the boosted model's default feature set).
NUMERIC_FEATURES: list[str] = [
    "seats",
    "is_arrival",
    "is_international",
    "hour_of_day",
    "month",
    "time_of_day",
    "is_day",
    "season",
]
# Categorical model inputs of the forest, in vector order after the numeric ones.
FOREST_CATEGORICAL: list[str] = [
    "airline",
    "flight_type",
    "airport",
    "aircraft",
    "airline_x_airport",
    "airline_x_aircraft",
    "airline_x_hour",
    "aircraft_x_hour",
    "sector_x_hour",
]

INDEX_SUFFIX = "_idx"


def index_column(name: str) -> str:
    """Name of the vocabulary-index column for a categorical column."""
    return name + INDEX_SUFFIX


# The two feature presets: 8 numeric inputs, or those plus 9 category indices.
NUMERIC_PRESET: list[str] = list(NUMERIC_FEATURES)
# Of these, the ones that the boosted trees split as category sets when asked for categories.  The
# wide crosses stay ranks: a node sees few of their values, and a set split sends the rest one way.
CATEGORY_SETS: list[str] = [
    c
    for c in FOREST_CATEGORICAL
    if c not in ("airline_x_airport", "airline_x_aircraft", "airline_x_hour", "aircraft_x_hour")
]
FOREST_PRESET: list[str] = NUMERIC_FEATURES + [index_column(c) for c in FOREST_CATEGORICAL]

# The featured table's derived columns, in table order after the feed columns.
DERIVED_COLUMNS: list[str] = [
    "is_arrival",
    "is_international",
    "hour_of_day",
    "month",
    "time_of_day",
    "is_day",
    "season",
    "delay_minutes",
] + list(CROSSES)

# Salts of the keyed hashes, one per use so that the draws are independent.
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
FOLD_SALT = "fold"
TRAIN_FRACTION = 0.7

# Defaults of a forecast run.
DEFAULT_TREES = [3]
DEFAULT_ROUNDS = [30]
DEFAULT_DEPTHS = [3]
DEFAULT_BINS = [32]
DEFAULT_FOLDS = 10
MIN_BINS = 32

# Exported flights scheduled from this instant on are predicted, earlier ones train the model.
TEST_FROM = "2017-01-01T00:00:00Z"

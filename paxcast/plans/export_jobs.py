"""Jobs over raw CSV export files: header normalization, ingest with quarantine, featurize.

``ingest_exports`` reads a folder of export files with the declared sixteen-field layout,
writes every line once into a table partitioned by parse status -- so malformed lines sit
in their own quarantine partition apart from parsed ones -- and returns typed rows under
normalized names.  ``featurize_exports`` continues with cleaning and features and writes
the featured table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.functions import parse_day_first
from paxcast.operators import cleaning, features
from paxcast.plans.forecast import ForecastConfig, ForecastResult, run_forecast
from paxcast.sources import csv_exports
from paxcast.storage import new_run_dir, table_path, write_and_reload

HEADER_COLUMNS_SQL = """
WITH h AS (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS names
           FROM movement_csv_lines WHERE line_no = 1),
m AS (SELECT * FROM (VALUES ('Sched date local', 'sched_ts'), ('Actual', 'actual_ts'),
  ('Flightnumber', 'flight_no'), ('Airline', 'airline'), ('Arrdep', 'direction'),
  ('Intdom', 'sector'), ('Intdom5', 'sector'), ('Flt type', 'flight_type'),
  ('Airport1', 'airport'), ('Ac type', 'aircraft'), ('Seats avail', 'seats'),
  ('Local', 'label'), ('DomDom', 'pax_dom_dom'), ('DomInt', 'pax_dom_intl'),
  ('IntDom', 'pax_intl_dom'), ('IntDom13', 'pax_intl_dom'), ('IntIntl', 'pax_intl_intl'),
  ('Total', 'pax_total')) t(raw, norm)),
e AS (SELECT file_name, unnest(names) AS name, generate_subscripts(names, 1) AS pos FROM h)
SELECT file_name,
       list(coalesce(m.norm, e.name) ORDER BY pos) AS columns,
       CAST(count(m.norm) AS INTEGER) AS n_known
FROM e LEFT JOIN m ON e.name = m.raw
GROUP BY file_name"""


def header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, columns, n_known)``: each export file's header, normalized, from the
    raw lines table ``movement_csv_lines`` (line 1 of each file is its header)."""
    lines = spark.read.parquet(table_path(data_dir, "movement_csv_lines"))
    headers = lines.where(F.col("line_no") == 1)
    names, known = csv_exports.normalize_header(F.col("line"))
    return headers.select("file_name", names.alias("columns"), known.cast("int").alias("n_known"))


def stage_lines(spark: SparkSession, path: str, keep: list[str], run_dir: str) -> DataFrame:
    """Read every export file once and write its numbered, status-tagged lines, partitioned
    by status (``ok``, ``malformed``, ``blank``, ``header``); returns the written table."""
    small = csv_exports.export_lines(csv_exports.read_export_files(spark, path), keep)
    large = csv_exports.large_file_lines(spark, path, keep, run_dir)
    return write_and_reload(csv_exports.tag_lines(small.unionByName(large)), f"{run_dir}/lines", ["status"])


def ingest_exports(
    spark: SparkSession, path: str, keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed movement rows of a folder of export files, and the quarantined lines.

    ``keep`` names the per-file columns to carry (default ``file_path``; partition columns
    of the folder may be named too).  Returns ``(rows, quarantined)``.
    """
    keep = keep or ["file_path"]
    staged = stage_lines(spark, path, keep, new_run_dir(spark, "exports"))
    return csv_exports.parse_lines(staged, keep), csv_exports.rejected_lines(staged, keep)


FEATURED_EXPORT_COLUMNS = [
    "line_no",
    "seats",
    "label",
    "hour_of_day",
    "month",
    "time_of_day",
    "is_day",
    "season",
    "is_arrival",
    "is_international",
    "delay_minutes",
    "airline_x_hour",
    "sector_x_hour",
]


def featurize_exports(spark: SparkSession, path: str, keep: list[str] | None = None) -> DataFrame:
    """From raw export files to the cleaned, featured table in one job.

    Lines are staged with their parse status (malformed ones quarantined), parsed rows are
    cleaned before any feature is derived, and the featured table is written to the shared
    folder and read back.
    """
    keep = keep or ["file_path"]
    run_dir = new_run_dir(spark, "exports")
    staged = stage_lines(spark, path, keep, run_dir)
    rows = csv_exports.parse_lines(staged, keep)
    featured = features.featurize(cleaning.clean(rows)).select(*keep, *FEATURED_EXPORT_COLUMNS)
    return write_and_reload(featured, f"{run_dir}/featured")


def inferred_exports(spark: SparkSession, path: str) -> DataFrame:
    """Export files through Spark's CSV reader with whole-input type inference."""
    return csv_exports.read_inferred(spark, path)


def forecast_exports(
    spark: SparkSession, path: str, keep: list[str] | None = None, config: ForecastConfig | None = None
) -> ForecastResult:
    """From raw export files to a tuned model and a prediction for each later flight.

    Flights scheduled before ``preset.TEST_FROM`` train the model, the others are predicted.  A
    row is identified by its file (``keep``) and line number.  Malformed lines are quarantined, and
    rows whose scheduled time does not parse are counted in the report as left out of training.
    """
    keep = keep or ["file_path"]
    parsed, _ = ingest_exports(spark, path, keep)
    out = new_run_dir(spark, "export-forecast")
    # The forecast reads its inputs several times: they are written as rows, so that no line is parsed again.
    rows = write_and_reload(parsed, f"{out}/rows")
    later = F.coalesce(parse_day_first("sched_ts") >= F.lit(preset.TEST_FROM).cast("timestamp"), F.lit(False))
    config = replace(config or ForecastConfig(algorithm="gbt", parallelism=8), key_columns=[*keep, "line_no"])
    return run_forecast(
        spark, rows.where(~later), rows.where(later), config, f"{out}/predictions", f"{out}/report"
    )

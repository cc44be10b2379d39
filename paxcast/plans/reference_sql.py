"""Reference SQL (DuckDB dialect) for the table-level jobs, used by the tests as oracles.

Each statement reads the movement tables registered as views under their table names
and states what the matching job returns.  They share the fragments below: the cleaning
predicate, whole-text time parsing, the keyed hashes and the featured-table CTE.
"""

from __future__ import annotations

CLEAN = "aircraft IS NOT NULL AND seats IS NOT NULL AND label IS NOT NULL AND seats > label"

SCHED = (
    "CASE WHEN regexp_full_match(sched_ts, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(sched_ts, '%d.%m.%Y %H:%M') END"
)
ACTUAL = (
    "CASE WHEN regexp_full_match(actual_ts, "
    "'[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-5][0-9])?') "
    "THEN coalesce(try_strptime(actual_ts, '%d.%m.%Y %H:%M:%S'), "
    "try_strptime(actual_ts, '%d.%m.%Y %H:%M')) END"
)


def key_hash(salt: str, key: str = "movement_id") -> str:
    """First 8 hex digits of md5('<salt>:' || key) as an unsigned integer."""
    return f"('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"


IS_TRAIN = f"({key_hash('split')} / 4294967296.0 < 0.7)"
SPLIT = f"CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'validation' END"


def featured(table: str, where: str | None = CLEAN) -> str:
    """``WITH`` clause ending in CTE ``x``: the featured rows of a movement table."""
    return "WITH " + featured_ctes(table, where)


def featured_ctes(table: str, where: str | None = CLEAN, prefix: str = "") -> str:
    """CTEs ``<prefix>p`` ... ``<prefix>x``; the last holds the featured rows."""
    cond = f"WHERE {where}" if where else ""
    body = f"""
    p AS (
      SELECT * REPLACE ({SCHED} AS sched_ts, {ACTUAL} AS actual_ts) FROM {table} {cond}
    ), f AS (
      SELECT *,
        CASE WHEN direction = 'A' THEN 1 ELSE 0 END AS is_arrival,
        CASE WHEN sector = 'I' THEN 1 ELSE 0 END AS is_international,
        CAST(hour(sched_ts) AS INTEGER) AS hour_of_day,
        CAST(month(sched_ts) AS INTEGER) AS month
      FROM p
    ), g AS (
      SELECT *,
        CASE WHEN hour_of_day BETWEEN 5 AND 11 THEN 1 WHEN hour_of_day BETWEEN 12 AND 17 THEN 2
             WHEN hour_of_day BETWEEN 18 AND 23 THEN 3 ELSE 4 END AS time_of_day,
        CASE WHEN hour_of_day BETWEEN 6 AND 23 THEN 1 ELSE 0 END AS is_day,
        CASE WHEN month BETWEEN 3 AND 5 THEN 2 WHEN month BETWEEN 6 AND 8 THEN 3
             WHEN month BETWEEN 9 AND 11 THEN 4 ELSE 1 END AS season,
        CAST(trunc((epoch(actual_ts) - epoch(sched_ts)) / 60) AS INTEGER) AS delay_minutes
      FROM f
    ), x AS (
      SELECT *,
        airline || airport AS airline_x_airport,
        airline || aircraft AS airline_x_aircraft,
        airline || CAST(hour_of_day AS VARCHAR) AS airline_x_hour,
        airline || CAST(hour_of_day AS VARCHAR) || airport AS airline_x_hour_x_airport,
        airline || CAST(month AS VARCHAR) || airport AS airline_x_month_x_airport,
        airline || CAST(season AS VARCHAR) || airport AS airline_x_season_x_airport,
        aircraft || CAST(hour_of_day AS VARCHAR) AS aircraft_x_hour,
        sector || CAST(hour_of_day AS VARCHAR) AS sector_x_hour,
        airline || direction AS airline_x_direction,
        aircraft || direction AS aircraft_x_direction
      FROM g
    )"""
    for name in ("p", "f", "g", "x"):
        body = body.replace(f" {name} AS (", f" {prefix}{name} AS (").replace(
            f"FROM {name}\n", f"FROM {prefix}{name}\n"
        )
    return body


FEATURED_COLUMNS = (
    "movement_id, loaded_at, sched_ts, actual_ts, flight_no, airline, direction, sector, "
    "flight_type, airport, aircraft, seats, label, pax_dom_dom, pax_dom_intl, pax_intl_dom, "
    "pax_intl_intl, pax_total, is_arrival, is_international, hour_of_day, month, time_of_day, "
    "is_day, season, delay_minutes, airline_x_airport, airline_x_aircraft, airline_x_hour, "
    "airline_x_hour_x_airport, airline_x_month_x_airport, airline_x_season_x_airport, "
    "aircraft_x_hour, sector_x_hour, airline_x_direction, aircraft_x_direction"
)

NUMERIC_FEATURES = "seats, is_arrival, is_international, hour_of_day, month, time_of_day, is_day, season"
CATEGORICAL = [
    "airline", "flight_type", "airport", "aircraft", "airline_x_airport", "airline_x_aircraft",
    "airline_x_hour", "airline_x_hour_x_airport", "airline_x_month_x_airport",
    "airline_x_season_x_airport", "aircraft_x_hour", "sector_x_hour", "airline_x_direction",
    "aircraft_x_direction",
]
FOREST_CATEGORICAL = [
    "airline", "flight_type", "airport", "aircraft", "airline_x_airport", "airline_x_aircraft",
    "airline_x_hour", "aircraft_x_hour", "sector_x_hour",
]


def stacked(source: str, columns: list[str]) -> str:
    """``(column_name, category)`` rows of the given columns of ``source``, NULLs dropped."""
    parts = [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS category FROM {source} "
        f"WHERE {c} IS NOT NULL"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


def vocabulary(source: str, columns: list[str]) -> str:
    """Frequency-ranked vocabulary rows ``(column_name, category, category_index)``."""
    return f"""
    SELECT column_name, category,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS INTEGER)
             AS category_index
    FROM ({stacked(source, columns)}) s
    GROUP BY column_name, category"""

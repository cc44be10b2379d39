"""CSV export ingest against a brute-force parse with Python's csv module.

The export files are made up for the test: two layouts (plain and suffixed duplicate
headers, one with a shuffled column order) and odd lines -- quoted commas, carriage
returns, blanks, junk, byte-order marks, wrong field counts and non-integer counts.
"""

import csv
import io
import os

import pytest

from paxcast import preset
from paxcast.operators import cleaning
from paxcast.plans import export_jobs
from paxcast.plans.forecast import ForecastConfig
from paxcast.sources import csv_exports

HEADER = "Sched date local,Actual,Flightnumber,Airline,Arrdep,Intdom,Flt type,Airport1,Ac type,Seats avail,Local,DomDom,DomInt,IntDom,IntIntl,Total"
SUFFIXED = HEADER.replace("Intdom,", "Intdom5,").replace("IntDom,", "IntDom13,")

LINES_A = [
    HEADER,
    "03.02.2016 17:45,03.02.2016 17:46:40,AB12,AB,A,I,J,XYZ,A320,180,120,1,2,3,4,130",
    '3.2.2016 7:05,,"AB1/CD2,EF3",ab ,d,D,J,XYZ ,,0,5,,,,,',
    "04.02.2016 10:00,04.02.2016 10:01,CD3,CD,X,i,C,QQQ,B737,150,abc,1,2,3,4,12.5\r",
    "",
    "﻿",
    "NULL,NULL,NULL",
    "Sched date local;Actual;Flightnumber",
    "05.02.2016 11:00,05.02.2016 11:01:00,EF4,EF,D,I,J,QQQ,B737,150,149,1,2,3,4,155,extra",
    "05.02.2016 11:00,05.02.2016 11:01:00,EF4,EF,D,I,J,QQQ,B737,150,149,1,2,3,4,155",
    "05.02.2016 11:00,05.02.2016 11:01:00,EF4,EF,D,I,J,QQQ,B737,150,149,1,2,3,4,155",
    "06.02.2016 12:00,06.02.2016 12:01",
]
SHUFFLED = "Local,Sched date local,Actual,Flightnumber,Airline,Arrdep,Intdom5,Flt type,Airport1,Ac type,Seats avail,DomDom,DomInt,IntDom13,IntIntl,Total"
LINES_B = [
    SHUFFLED,
    "77,07.02.2016 13:00,07.02.2016 13:05:00,GH5,GH,A,D,J,RRR,E190,100,0,1,9,0,87",
    "-3,08.02.2016 14:00,,GH6,GH,D,I,J,RRR,E190,100,0,1,,0,",
]
LINES_C = [SUFFIXED, "09.02.2016 15:00,09.02.2016 15:00:00,IJ7,IJ,A,I,J,SSS,A321,200,150,1,1,13,1,166"]


def _write(root, name, lines):
    path = os.path.join(root, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _brute_force(files):
    out = []
    for name, lines in files.items():
        header = [preset.RAW_HEADER_NAMES.get(h, h) for h in lines[0].rstrip("\r").split(",")]
        for no, line in enumerate(lines, start=1):
            line = line[:-1] if line.endswith("\r") else line
            if no == 1 or line.strip() == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) != 16:
                continue
            row = dict(zip(header, fields))
            values = []
            for col, dtype in preset.MOVEMENT_FIELDS:
                v = row.get(col) or None
                if v is not None and dtype.typeName() == "integer":
                    v = int(v) if v.lstrip("-").isdigit() else None
                values.append(v)
            out.append((name, no, *values))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("exports"))
    files = {"a.csv": LINES_A, "b.csv": LINES_B, "c.csv": LINES_C}
    for name, lines in files.items():
        _write(root, name, lines)
    return root, files


def test_ingest_matches_brute_force(spark, export_dir):
    root, files = export_dir
    rows, rejected = export_jobs.ingest_exports(spark, root)
    got = sorted(
        ((os.path.basename(r.file_path), r.line_no, *[r[c] for c in preset.MOVEMENT_COLUMNS]) for r in rows.collect()),
        key=repr,
    )
    assert got == _brute_force(files)
    bad = {(os.path.basename(r.file_path), r.line_no) for r in rejected.collect()}
    assert bad == {("a.csv", 6), ("a.csv", 7), ("a.csv", 8), ("a.csv", 9), ("a.csv", 12)}


def test_ingested_rows_come_from_lines_parsed_before(spark, export_dir):
    rows, _ = export_jobs.ingest_exports(spark, export_dir[0])
    assert "from_csv(" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_a_file_read_in_parts_gives_the_same_rows(spark, export_dir, monkeypatch, tmp_path):
    _, files = export_dir
    files = {**files, "long.csv": [HEADER] + LINES_A[1:] * 40}
    for name, lines in files.items():
        _write(str(tmp_path), name, lines)
    monkeypatch.setattr(csv_exports, "WHOLE_FILE_BYTES", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows, rejected = export_jobs.ingest_exports(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = [(os.path.basename(r.file_path), r.line_no, *[r[c] for c in preset.MOVEMENT_COLUMNS]) for r in rows.collect()]
    assert sorted(got, key=repr) == _brute_force(files)
    assert rejected.where("file_path LIKE '%long.csv'").count() == 5 * 40


def test_duplicate_headers_stay_apart(spark, export_dir):
    root, _ = export_dir
    rows, _ = export_jobs.ingest_exports(spark, root)
    by_key = {(os.path.basename(r.file_path), r.line_no): (r.sector, r.pax_intl_dom) for r in rows.collect()}
    assert by_key[("a.csv", 2)] == ("I", 3)
    assert by_key[("b.csv", 2)] == ("D", 9)
    assert by_key[("c.csv", 2)] == ("I", 13)


def test_featurized_exports_are_cleaned(spark, export_dir):
    root, _ = export_dir
    featured = export_jobs.featurize_exports(spark, root).collect()
    keys = sorted((os.path.basename(r.file_path), r.line_no) for r in featured)
    assert keys == [("a.csv", 2), ("a.csv", 10), ("a.csv", 11), ("b.csv", 2), ("b.csv", 3), ("c.csv", 2)]
    first = [r for r in featured if r.line_no == 2 and r.file_path.endswith("a.csv")][0]
    assert (first.hour_of_day, first.delay_minutes, first.airline_x_hour, first.sector_x_hour) == (17, 1, "AB17", "I17")


def test_inferred_reader_keeps_colliding_headers(spark, export_dir):
    root, _ = export_dir
    df = export_jobs.inferred_exports(spark, os.path.join(root, "a.csv"))
    assert "sector" in df.columns and "pax_intl_dom" in df.columns


def test_header_normalization_exact(spark):
    from pyspark.sql import functions as F

    from paxcast.sources.csv_exports import normalize_header

    df = spark.createDataFrame([(HEADER,), (SUFFIXED + ",Extra",), ("intdom,Local \r",)], "h string")
    names, known = normalize_header(F.col("h"))
    out = df.select(names.alias("n"), known.alias("k")).collect()
    assert out[0].n[5] == "sector" and out[0].n[13] == "pax_intl_dom" and out[0].k == 16
    assert out[1].n[-1] == "Extra" and out[1].k == 16
    assert out[2].n == ["intdom", "Local "] and out[2].k == 0


def test_the_parser_decides_how_many_fields_a_line_has(spark):
    from pyspark.sql import functions as F

    from paxcast.sources.csv_exports import line_status, parsed_fields

    rest = ",x" * 14
    lines = [
        ('a"b,c"d' + rest, "ok"),  # quotes inside a field do not hold it together
        ('"' + "7" * 20_000 + '",b' + rest, "ok"),
        ('"a,b",c' + rest, "ok"),
        ("a" + rest, "malformed"),
        ("a,b,c" + rest, "malformed"),
    ]
    df = spark.createDataFrame(lines, "line string, status string")
    found = df.select("status", line_status(F.lit(2), F.col("line")), parsed_fields(F.col("line"))["f0"]).collect()
    assert [r[1] for r in found] == [r[0] for r in found]
    assert found[0][2] == 'a"b' and len(found[1][2]) == 20_000


def test_exports_are_forecast_from_files_to_predictions(spark, tmp_path):
    # Flights made up for the test: half of them a year later, two lines that are none.
    lines = [HEADER]
    for k in range(400):
        seats, year = 100 + k % 7 * 20, 2016 + k % 2
        lines.append(f"{k % 28 + 1}.3.{year} {k % 24}:15,,X{k},XA,A,I,J,OTP,320,{seats},{seats // 2 + k % 3},0,0,0,0,0")
    lines += ["junk", "TBA" + lines[1][lines[1].index(","):]]
    _write(str(tmp_path), "x.csv", lines)
    config = ForecastConfig(algorithm="gbt", sizes=[3], depths=[2], folds=2)
    result = export_jobs.forecast_exports(spark, str(tmp_path), config=config)
    found = result.predictions.collect()
    assert sorted(r.line_no for r in found) == list(range(3, 402, 2))
    assert all(0 < r.prediction < 300 for r in found)
    report = {(r.section, r.name): r.value for r in result.report.collect()}
    assert report["unscheduled", "train_feed"] == 1 and report["count", "test"] == 200
    # The inputs are read several times, as written rows: neither parsed nor joined to their headers again.
    plan = result.prepared.train._jdf.queryExecution().optimizedPlan().toString()
    assert "from_csv(" not in plan and "Join" not in plan


def test_cleaning_does_not_parse_lines_again(spark):
    # Made-up lines under two headers, one of them with the columns in another order.
    names = [n for n in preset.RAW_HEADER_NAMES if n not in ("Intdom5", "IntDom13")]
    values = dict(zip(names, ["3.2.2016 7:05", "", "A1 11", "A1", "A", "I", "J", "OSL", "320", "180", "90", "1", "2", "3", "4", "100"]))
    rows = [(",".join(order), 2, ",".join(values[n] for n in order), "ok") for order in (names, names[::-1])]
    tagged = spark.createDataFrame(rows, "header string, line_no bigint, line string, status string")
    cleaned = cleaning.clean(csv_exports.parse_lines(tagged, ["header"]))
    found = cleaned.select("sched_ts", "actual_ts", "sector", "seats", "label", "pax_intl_dom").collect()
    assert [tuple(r) for r in found] == [("3.2.2016 7:05", None, "I", 180, 90, 3)] * 2
    # Lines with few commas and others have a parser each; conditions on the fields add none.
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 2

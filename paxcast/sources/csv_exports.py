"""Raw CSV exports of the movement feed: reading, header mapping, line parsing.

Export files are headered, comma-separated text; a field holding commas is enclosed in
double quotes.  A line's number in its file identifies a record.  Most files are small (a few
thousand lines): each is read as one record (``wholetext``) and split into numbered lines inside
its task.  A file above ``WHOLE_FILE_BYTES`` is read by many tasks, and its lines are numbered from
the line counts of its parts.  Every further step is a column expression: no shuffle, no Python per
line.

Headers are mapped by name, not position: each file's first line is split into names, the
names are normalized, and each output column takes the field at its name's position.
``Intdom`` (sector) and ``IntDom`` (a transfer count) differ only by case and stay apart.

A data line becomes a row only when it has exactly 16 fields; blank lines produce
nothing, and lines with another field count are reported as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.storage import write_and_reload

#: Files up to this size are read whole in one task, larger ones in parts.
WHOLE_FILE_BYTES = 64 << 20

N_FIELDS = len(preset.MOVEMENT_FIELDS)
_INTEGER = r"^-?[0-9]+$"
_RAW_SCHEMA = ", ".join(f"f{i} string" for i in range(N_FIELDS)) + ", wrong string"
_PARSING = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "wrong", "maxCharsPerColumn": "-1"}
#: The parser makes room for its greatest number of fields anew for each line.
_FEW_FIELDS = 64


def normalize_name(name: Column) -> Column:
    """Map one raw header name to its normalized name; unknown names pass through."""
    mapping = F.create_map(*[F.lit(x) for kv in preset.RAW_HEADER_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, name), name)


def is_known_name(name: Column) -> Column:
    """Whether a raw header name is one of the export's known headers (exact match)."""
    return name.isin(list(preset.RAW_HEADER_NAMES))


def header_names(header: Column) -> Column:
    """Raw header line to its array of names, in order."""
    return F.split(F.regexp_replace(header, "\r$", ""), ",", -1)


def normalize_header(header: Column) -> tuple[Column, Column]:
    """(normalized names in header order, number of known names) of a header line."""
    names = header_names(header)
    mapped = F.transform(names, normalize_name)
    known = F.size(F.filter(names, is_known_name))
    return mapped, known


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's raw export columns to normalized names; others pass through."""
    mapping = {c: preset.RAW_HEADER_NAMES[c] for c in df.columns if c in preset.RAW_HEADER_NAMES}
    return df.withColumnsRenamed(mapping)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per small export file: its text (``value``), ``file_path`` and any partition columns."""
    files = spark.read.text(path, wholetext=True).where(F.col("_metadata.file_size") <= WHOLE_FILE_BYTES)
    return files.withColumn("file_path", F.col("_metadata.file_path"))


def export_lines(files: DataFrame, keep: list[str]) -> DataFrame:
    """Numbered lines of each file: ``keep`` columns, ``header``, ``line_no`` (1-based), ``line``.

    A trailing carriage return is removed from every line, a byte-order mark from the header.
    """
    # The header is taken before the lines are parted: beside them it would be looked for once a line.
    headed = files.select(*keep, _clear_header(F.substring_index("value", "\n", 1)).alias("header"), "value")
    exploded = headed.select(*keep, "header", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    return _clear_ends(exploded.withColumn("line_no", (F.col("pos") + 1).cast("bigint")), keep)


def _clear_header(header: Column) -> Column:
    return F.regexp_replace(header, "^\ufeff|\r$", "")


def _clear_ends(lines: DataFrame, keep: list[str]) -> DataFrame:
    line = F.when(F.contains("line", F.lit("\r")), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))
    return lines.select(*keep, "header", "line_no", line.alias("line"))


def large_file_lines(spark: SparkSession, path: str, keep: list[str], folder: str) -> DataFrame:
    """As ``export_lines``, for the files above ``WHOLE_FILE_BYTES``, which many tasks read in parts.

    Lines are written under ``folder`` with the part of the file that they came from and their place
    in the order of reading.  A line's number is its place within its part, plus the lines of all
    earlier parts.  The table of parts has a row for each, so it is small beside the lines.
    """
    files = spark.read.text(path, lineSep="\n").where(F.col("_metadata.file_size") > WHOLE_FILE_BYTES)
    read = files.withColumn("file_path", F.col("_metadata.file_path")).select(
        *keep,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__part"),
        F.monotonically_increasing_id().alias("__place"),
        F.col("value").alias("line"),
    )
    lines = write_and_reload(read, f"{folder}/large-files")
    parts = lines.groupBy("__file", "__part").agg(
        F.count(F.lit(1)).alias("__size"), F.min("__place").alias("__first"), F.min_by("line", "__place").alias("__line")
    )
    in_file = Window.partitionBy("__file").orderBy("__part")
    earlier = F.sum("__size").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "__file", "__part", "__first", F.coalesce(earlier, F.lit(0)).alias("__earlier"), _clear_header(F.first("__line").over(in_file)).alias("header")
    )
    number = F.col("__earlier") + F.col("__place") - F.col("__first") + 1
    return _clear_ends(lines.join(parts, ["__file", "__part"]).withColumn("line_no", number), keep)


def parsed_fields(line: Column) -> Column:
    """The line's fields ``f0`` to ``f15``; ``wrong`` holds the line when their number is another."""
    commas = F.length(line) - F.length(F.replace(line, F.lit(",")))
    few = F.from_csv(line, _RAW_SCHEMA, _PARSING | {"maxColumns": str(_FEW_FIELDS)})
    return F.when(commas < _FEW_FIELDS, few).otherwise(F.from_csv(line, _RAW_SCHEMA, _PARSING))


def line_status(line_no: Column, line: Column, wrong: Column | None = None) -> Column:
    """``header``, ``blank``, ``malformed`` (not 16 fields) or ``ok``.

    ``wrong`` tells of a line parsed before whether its number of fields is another.
    """
    wrong = parsed_fields(line)["wrong"].isNotNull() if wrong is None else wrong
    return (
        F.when(line_no == 1, "header")
        .when(F.trim(line) == "", "blank")
        .when(wrong, "malformed")
        .otherwise("ok")
    )


def _typed(raw: Column, dtype: str) -> Column:
    if dtype == "int":
        return F.when(raw.rlike(_INTEGER), raw.try_cast("int"))
    return F.when(raw != "", raw)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` to lines: the sixteen texts in a line, NULL when their number is another."""
    # Each line is parsed once, in a step of its own: conditions on its fields do not parse it again.
    parsed = lines.select("*", parsed_fields(F.col("line")).alias("_raw"))
    fields = F.array(*[F.col(f"_raw.f{i}") for i in range(N_FIELDS)])
    return parsed.select(*lines.columns, F.when(F.col("_raw.wrong").isNull(), fields).alias("fields"))


def tag_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``fields`` to numbered lines."""
    status = line_status(F.col("line_no"), F.col("line"), F.col("fields").isNull())
    return split_lines(lines).withColumn("status", status)


def header_places(lines: DataFrame) -> DataFrame:
    """``(_header, _places)``: each different header, and where it has the movement columns (1-based, 0: nowhere).

    Files share a few headers; there is one row per file at most.
    """
    names, _ = normalize_header(F.col("_header"))
    named = lines.select(F.col("header").alias("_header")).distinct().select("_header", names.alias("_names"))
    return named.select("_header", F.array(*[F.array_position("_names", name) for name in preset.MOVEMENT_COLUMNS]).alias("_places"))


def parse_lines(tagged: DataFrame, keep: list[str]) -> DataFrame:
    """Typed movement rows of the ``ok`` lines, columns placed by header name.

    Lines that bring their ``fields`` are not parsed again.
    Output: ``keep``, ``line_no`` and the sixteen movement columns.  Empty fields are
    NULL; an integer field that is not a decimal integer is NULL; text is verbatim.
    """
    good = tagged.where(F.col("status") == "ok")
    split = good if "fields" in good.columns else split_lines(good)
    staged = split.select(*keep, "line_no", "header", F.col("fields").alias("_fields"))
    placed = staged.join(F.broadcast(header_places(good)), F.col("header").eqNullSafe(F.col("_header")))
    values = {name: F.get("_fields", F.get("_places", F.lit(i)) - 1) for i, name in enumerate(preset.MOVEMENT_COLUMNS)}
    texts = placed.select(*keep, "line_no", *[value.alias(name) for name, value in values.items()])
    kinds = {name: "int" if dtype.typeName() == "integer" else "string" for name, dtype in preset.MOVEMENT_FIELDS}
    return texts.select(*keep, "line_no", *[_typed(F.col(name), kind).alias(name) for name, kind in kinds.items()])


def rejected_lines(tagged: DataFrame, keep: list[str]) -> DataFrame:
    """Lines that hold something but do not parse as a movement: ``keep``, ``line_no``, ``line``."""
    return tagged.where(F.col("status") == "malformed").select(*keep, "line_no", "line")


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Spark's own CSV reader with type inference over the whole input (one extra pass).

    Header names that collide case-insensitively are kept apart with a position suffix
    (``Intdom5``, ``IntDom13``); they are then normalized with ``normalize_columns``.
    """
    df = spark.read.csv(path, header=True, inferSchema=True, samplingRatio=1.0)
    return normalize_columns(df).withColumn("file_path", F.col("_metadata.file_path"))

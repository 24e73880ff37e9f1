"""The delivered price folder: which file versions are current, listed and loadable.

A vendor drops one headered CSV text file per ticker into a folder and re-delivers files now and
then. ``price_files`` has one row per delivered version (with its first line as ``header``) and
``price_lines`` one row per later line. Everything here is a small per-file table except the line
scans, which aggregate with map-side combining so that no file or path is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.constants import REQUIRED_FILE_COLUMNS, VALUE_COLUMNS
from barcast.functions.parsing import (
    field_count,
    file_name,
    finite_decimal,
    header_names,
    is_listed,
    iso_day,
    split_fields,
    ticker_of_name,
)
from barcast.session import written

LOADED = "loaded"


def current_files(price_files: DataFrame) -> DataFrame:
    """One row per distinct path: its live version, how many versions landed, and whether it is listed.

    The live version is the latest ``landed_at``; equal landing times go to the larger ``file_id``.
    """
    latest = F.max(F.struct("landed_at", "file_id")).alias("live")
    return (
        price_files.groupBy("path")
        .agg(latest, F.count(F.lit(1)).alias("versions"))
        .select(
            "path",
            F.col("live.file_id").alias("file_id"),
            F.col("live.landed_at").alias("landed_at"),
            "versions",
            is_listed(F.col("path")).alias("listed"),
        )
    )


def listed_current_versions(price_files: DataFrame) -> DataFrame:
    """The live version of every listed path, with the columns needed to read it."""
    live = current_files(price_files).where("listed").select("file_id")
    return price_files.join(live, "file_id", "left_semi").select(
        "file_id", "path", "landed_at", "size_bytes", "header"
    )


def listed_versions(price_files: DataFrame) -> DataFrame:
    """Every delivered version of a listed path, with its 1-based order among that path's versions."""
    order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    return (
        price_files.where(is_listed(F.col("path")))
        .select("file_id", "path", "landed_at", "size_bytes", "header")
        .withColumn("version", F.row_number().over(order))
    )


def ticker_from_filename(price_files: DataFrame) -> DataFrame:
    """Ticker of every listed path and how many listed paths share that ticker."""
    named = listed_current_versions(price_files).select(
        "path", file_name(F.col("path")).alias("name")
    ).withColumn("ticker", ticker_of_name(F.col("name")))
    shared = named.groupBy("ticker").agg(F.count(F.lit(1)).alias("shared"))
    return named.join(shared, "ticker").select("path", "name", "ticker", "shared")


def version_status(versions: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Decide, per file version, its header, data-line count and load status.

    ``versions`` needs ``file_id, path, size_bytes, header``. The header is the first non-blank line
    (the delivered first line, or the first non-blank later line when that one is blank). Status, the
    first that applies: empty, unreadable, bad (a data line with more fields than the header), blank,
    missing_columns, loaded. Only one aggregated row per file leaves each scan task. The result, one row per
    version, is written at once, as several steps of a load read it.
    """
    nonblank = price_lines.where(F.col("text") != "").join(
        versions.select("file_id"), "file_id", "left_semi"
    )
    stats = nonblank.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("nonblank"), F.max(field_count(F.col("text"))).alias("max_fields")
    )
    header_blank = F.col("header").isNull() | (F.col("header") == "")
    # Only the few files without a first line need a later line's text.
    headless = versions.where(header_blank).select("file_id")
    first_lines = (
        price_lines.where(F.col("text") != "")
        .join(headless, "file_id", "left_semi")
        .groupBy("file_id")
        .agg(F.min(F.struct("line_no", "text")).alias("first_line"))
    )
    header_text = F.when(header_blank, F.col("first_line.text")).otherwise(F.col("header"))
    header_line_no = F.when(header_blank, F.col("first_line.line_no")).otherwise(F.lit(1))
    nonblank_count = F.coalesce(F.col("nonblank"), F.lit(0))
    data_lines = F.when(header_blank, F.greatest(nonblank_count - 1, F.lit(0))).otherwise(nonblank_count)
    required = F.array(*[F.lit(c) for c in REQUIRED_FILE_COLUMNS])

    described = (
        versions.join(stats, "file_id", "left")
        .join(first_lines, "file_id", "left")
        .withColumn("header_text", header_text)
        .withColumn("header_line_no", header_line_no.cast("int"))
        .withColumn("data_lines", data_lines.cast("bigint"))
        .withColumn("names", header_names(F.col("header_text")))
        .withColumn("absent", F.array_sort(F.array_except(required, F.col("names"))))
    )
    status = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.col("header_text").isNull(), "unreadable")
        .when(F.col("max_fields") > F.size("names"), "bad")
        .when(F.col("data_lines") == 0, "blank")
        .when(F.size("absent") > 0, "missing_columns")
        .otherwise(LOADED)
    )
    decided = described.withColumn("status", status).withColumn(
        "missing_columns",
        F.when(F.col("status") == "missing_columns", F.col("absent")),
    )
    return written(decided, "file-status")


def loadable(status: DataFrame) -> DataFrame:
    """Loaded versions with the position of each known column in their header.

    ``path_no`` numbers the paths that give one ticker in their order.
    """
    positions = {
        f"pos_{c}": F.when(F.array_position("names", c) > 0, F.array_position("names", c).cast("int"))
        for c in ("Date", *VALUE_COLUMNS)
    }
    return (
        status.where(F.col("status") == LOADED)
        .select("file_id", "path", "header_line_no", "names")
        .withColumn("ticker", ticker_of_name(file_name(F.col("path"))))
        .withColumns(positions)
        .withColumn("path_no", F.dense_rank().over(Window.partitionBy("ticker").orderBy("path")))
        .drop("names")
    )


def parse_lines(status: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Bind every non-blank data line of a loaded version to its header by position.

    Returns one row per data line with the raw date field, the parsed date (null when it is not an
    exact ISO day) and each price field both raw (``raw_<col>``) and as a finite double or null.
    """
    files = loadable(status)
    joined = price_lines.join(files, "file_id").where(
        (F.col("line_no") > F.col("header_line_no")) & (F.col("text") != "")
    )
    fields = split_fields(F.col("text"))
    raw = {"date_text": F.try_element_at(fields, F.col("pos_Date"))}
    raw.update(
        {f"raw_{dst}": F.try_element_at(fields, F.col(f"pos_{src}")) for src, dst in VALUE_COLUMNS.items()}
    )
    parsed = joined.withColumns(raw)
    values = {dst: finite_decimal(F.col(f"raw_{dst}")) for dst in VALUE_COLUMNS.values()}
    values["date"] = iso_day(F.col("date_text"))
    return parsed.withColumns(values).select(
        "line_id",
        "file_id",
        "path",
        "path_no",
        "line_no",
        "ticker",
        "text",
        "date_text",
        "date",
        *VALUE_COLUMNS.values(),
        *[f"raw_{c}" for c in VALUE_COLUMNS.values()],
    )


def audit_from(status: DataFrame, lines: DataFrame) -> DataFrame:
    """The file audit: status per version plus its count of lines with a valid date."""
    bars = lines.where(F.col("date").isNotNull()).groupBy("file_id").agg(F.count(F.lit(1)).alias("bars"))
    return status.join(bars, "file_id", "left").select(
        "path",
        "file_id",
        "status",
        "missing_columns",
        "data_lines",
        F.when(F.col("status") == LOADED, F.coalesce(F.col("bars"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("bars"),
    )


def file_audit(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Classify every listed price file as loaded or skipped, with the reason."""
    status = version_status(listed_current_versions(price_files), price_lines)
    return audit_from(status, parse_lines(status, price_lines))


def header_layouts(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Loaded files grouped by exact header text: the unit in which files can be read together."""
    from barcast.constants import KNOWN_FILE_COLUMNS

    status = version_status(listed_current_versions(price_files), price_lines)
    loaded = status.where(F.col("status") == LOADED)
    known = F.array(*[F.lit(c) for c in KNOWN_FILE_COLUMNS])
    return (
        loaded.groupBy(F.col("header_text").alias("header"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("data_lines").cast("bigint").alias("lines"))
        .withColumn("columns", header_names(F.col("header")))
        .withColumn("extra_columns", F.filter("columns", lambda c: ~F.array_contains(known, c)))
        .select("header", "columns", "files", "lines", "extra_columns")
    )

"""The keyed bar table and the loader's quality reports.

Bars come from the data lines of loaded files. A ``(ticker, date)`` key may be claimed by many
lines (a line repeated in a file, share classes such as ``x.a.txt``/``x.b.txt``, or a vendor whose
files all map to one ticker). The winner is the candidate with the smallest path, then line number.
Choosing it is a grouped minimum, so partial aggregation collapses a hot key on the map side before the
shuffle, and no key's candidates ever meet in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import VALUE_COLUMNS
from barcast.functions.parsing import unreadable_value
from barcast.sources.deliveries import (
    LOADED,
    audit_from,
    listed_current_versions,
    listed_versions,
    parse_lines,
    version_status,
)

BAR_COLUMNS: tuple[str, ...] = (
    "ticker", "date", "open", "high", "low", "close", "volume", "openint", "path", "line_no",
)

_VALUES = tuple(VALUE_COLUMNS.values())


def candidates(lines: DataFrame) -> DataFrame:
    """Parsed data lines whose date is a real ISO day: every line that could give a bar."""
    return lines.where(F.col("date").isNotNull())


def keep_first_candidate(cands: DataFrame, files: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the candidate with the smallest path, then line number.

    ``files(file_id, path)`` names the candidates' files. Candidates are compared by a number, so the aggregation
    keeps fixed-size state per key and neither sorts lines nor carries their paths.
    """
    first = F.col("path_no").cast("long") * F.lit(1 << 32) + F.col("line_no")
    carried = (*_VALUES, "line_no", "file_id")
    return (
        cands.groupBy("ticker", "date")
        .agg(*[F.min_by(c, first).alias(c) for c in carried])
        .join(files.select("file_id", "path"), "file_id")
        .select("ticker", "date", *_VALUES, "path", "line_no")
    )


def lines_to_keep(lines: DataFrame) -> DataFrame:
    """What the tables of a load need of its parsed lines; only lines without a date keep their text."""
    undated = {c: F.when(F.col("date").isNull(), F.col(c)) for c in ("date_text", "text")}
    kept = ("line_id", "file_id", "path", "path_no", "line_no", "ticker", "date", *_VALUES)
    return lines.select(*kept, *[c.alias(name) for name, c in undated.items()])


@dataclass
class FolderLoad:
    """The lazily planned pieces of one load of the current price folder."""

    status: DataFrame
    lines: DataFrame

    @property
    def audit(self) -> DataFrame:
        return audit_from(self.status, self.lines)

    @property
    def bars(self) -> DataFrame:
        return keep_first_candidate(candidates(self.lines), self.status)


def plan_load(price_files: DataFrame, price_lines: DataFrame) -> FolderLoad:
    """Decide which files of the folder's current state load, and plan the reading of their lines."""
    status = version_status(listed_current_versions(price_files), price_lines)
    return FolderLoad(status=status, lines=parse_lines(status, price_lines))


def load_bars(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """The validated bar table keyed by (ticker, date), with the path and line each bar came from."""
    return plan_load(price_files, price_lines).bars


def rejected_dates(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Data lines of loaded files whose Date field is not an exact, real yyyy-MM-dd day."""
    lines = plan_load(price_files, price_lines).lines
    return lines.where(F.col("date").isNull()).select("line_id", "path", "line_no", "date_text", "text")


def bad_values(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Present but unreadable price and volume fields of bar-giving lines, one row per field."""
    cands = candidates(plan_load(price_files, price_lines).lines)
    cells = F.explode(
        F.array(*[F.struct(F.lit(src).alias("column"), F.col(f"raw_{dst}").alias("value"))
                  for src, dst in VALUE_COLUMNS.items()])
    ).alias("cell")
    return (
        cands.select("line_id", "path", "line_no", cells)
        .select("line_id", "path", "line_no", "cell.column", "cell.value")
        .where(unreadable_value(F.col("value")))
    )


def duplicate_bar_keys(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """(ticker, date) keys claimed by two or more candidate lines, with the one the loader keeps."""
    cands = candidates(plan_load(price_files, price_lines).lines)
    counted = cands.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min(F.struct("path", "line_no", "line_id")).alias("best"),
    ).where(F.col("candidates") >= 2)
    dup = cands.join(counted.select("ticker", "date"), ["ticker", "date"], "left_semi")
    detail = dup.groupBy("ticker", "date").agg(
        F.array_sort(F.collect_set("path")).alias("paths"),
        F.count_distinct(F.struct(*_VALUES)).alias("distinct_rows"),
    )
    return counted.join(detail, ["ticker", "date"]).select(
        "ticker",
        "date",
        "candidates",
        "paths",
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("best.path").alias("kept_path"),
        F.col("best.line_no").alias("kept_line_no"),
    )


def load_summary(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """The loader's headline numbers in one aggregation over bars and audit rows together."""
    load = plan_load(price_files, price_lines)
    rows = load.bars.select(
        F.lit(True).alias("is_bar"), "ticker", "date", F.lit(None).cast("string").alias("status")
    ).unionByName(
        load.audit.select(
            F.lit(False).alias("is_bar"),
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("date").alias("date"),
            "status",
        )
    )
    return rows.agg(
        F.count_if("is_bar").alias("bars"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if(~F.col("is_bar") & (F.col("status") == LOADED)).alias("files_loaded"),
        F.count_if(~F.col("is_bar") & (F.col("status") != LOADED)).alias("files_skipped"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def approx_load_summary(bars: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Bar count, estimated ticker count and approximate quantiles of bars per ticker.

    Per-ticker counts are combined map-side, then HyperLogLog++ and a quantile sketch summarise them
    in one global aggregate whose state is bounded whatever the number of tickers.
    """
    per_ticker = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    quantiles = F.percentile_approx("n", [0.5, 0.9], int(1 / relative_error) * 100)
    summary = per_ticker.agg(
        F.sum("n").cast("bigint").alias("bars"),
        F.approx_count_distinct("ticker", rsd=relative_error / 2).alias("tickers_approx"),
        quantiles.alias("q"),
    )
    return summary.select(
        "bars",
        F.col("tickers_approx").cast("bigint").alias("tickers_approx"),
        F.col("q")[0].cast("bigint").alias("median_bars_approx"),
        F.col("q")[1].cast("bigint").alias("p90_bars_approx"),
    )


def _version_dates(price_files: DataFrame, price_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All versions of listed paths with their order and status, and their parsed candidate lines."""
    versions = listed_versions(price_files)
    status = version_status(versions, price_lines)
    lines = candidates(parse_lines(status, price_lines))
    return status.select("file_id", "path", "landed_at", "version", "status"), lines


def _consecutive(status: DataFrame) -> DataFrame:
    """Pairs of consecutive versions of one path: (file_id, prev_file_id) with both statuses."""
    prev = status.select(
        "path",
        (F.col("version") + 1).alias("version"),
        F.col("file_id").alias("prev_file_id"),
        F.col("status").alias("prev_status"),
    )
    return status.join(prev, ["path", "version"])


def late_bars(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Dates a re-delivered version added before the latest date its previous version already held."""
    status, lines = _version_dates(price_files, price_lines)
    dates = lines.select("file_id", "ticker", "date").distinct()
    pairs = _consecutive(status).where(F.col("status") == LOADED).select("path", "file_id", "prev_file_id")
    prev_dates = dates.select(F.col("file_id").alias("prev_file_id"), "date")
    prev_max = prev_dates.groupBy("prev_file_id").agg(F.max("date").alias("previous_max_date"))
    new_dates = dates.join(pairs, "file_id")
    return (
        new_dates.join(prev_dates, ["prev_file_id", "date"], "left_anti")
        .join(prev_max, "prev_file_id")
        .where(F.col("date") < F.col("previous_max_date"))
        .select("path", "file_id", "ticker", "date", "previous_max_date")
    )


def corrected_bars(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Dates whose close changed between consecutive loadable deliveries of one path."""
    status, lines = _version_dates(price_files, price_lines)
    first = lines.groupBy("file_id", "date").agg(F.min(F.struct("line_no", "close")).alias("first"))
    closes = first.select("file_id", "date", F.col("first.close").alias("close"))
    pairs = (
        _consecutive(status)
        .where((F.col("status") == LOADED) & (F.col("prev_status") == LOADED))
        .select("path", "file_id", "prev_file_id")
    )
    new = closes.join(pairs, "file_id").withColumnRenamed("close", "new_close")
    old = closes.select(F.col("file_id").alias("prev_file_id"), "date", F.col("close").alias("old_close"))
    return (
        new.join(old, ["prev_file_id", "date"])
        .where(~F.col("old_close").eqNullSafe(F.col("new_close")))
        .select("path", "file_id", "date", "old_close", "new_close")
    )


def require_loaded_files(audit: DataFrame) -> None:
    """Fail the load when no listed file loads, as an empty panel cannot be modelled."""
    if audit.where(F.col("status") == LOADED).limit(1).count() == 0:
        raise ValueError("no listed price file could be loaded")


def write_load(spark: SparkSession, price_files: DataFrame, price_lines: DataFrame, out: str) -> DataFrame:
    """Run the whole load and write its tables under ``out``.

    Writes ``bars`` (keyed by ticker and date), ``file_audit``, ``rejected_dates`` and
    ``duplicate_losers`` (candidate lines that lost their key). Parsed lines are persisted because four outputs
    read them. Fails when no
    listed file loads. Returns the written bar table.
    """
    status = version_status(listed_current_versions(price_files), price_lines)
    load = FolderLoad(status=status, lines=lines_to_keep(parse_lines(status, price_lines)).persist())
    try:
        audit = load.audit
        audit.write.mode("overwrite").parquet(f"{out}/file_audit")
        require_loaded_files(spark.read.parquet(f"{out}/file_audit"))
        load.bars.write.mode("overwrite").parquet(f"{out}/bars")
        load.lines.where(F.col("date").isNull()).select(
            "line_id", "path", "line_no", "date_text", "text"
        ).write.mode("overwrite").parquet(f"{out}/rejected_dates")
        bars = spark.read.parquet(f"{out}/bars")
        losers = candidates(load.lines).join(
            bars.select("ticker", "date", F.col("path").alias("kept_path"), F.col("line_no").alias("kept_line_no")),
            ["ticker", "date"],
        ).where((F.col("path") != F.col("kept_path")) | (F.col("line_no") != F.col("kept_line_no")))
        losers.select("line_id", "ticker", "date", "path", "line_no", "kept_path", "kept_line_no").write.mode(
            "overwrite"
        ).parquet(f"{out}/duplicate_losers")
    finally:
        load.lines.unpersist()
    return spark.read.parquet(f"{out}/bars")


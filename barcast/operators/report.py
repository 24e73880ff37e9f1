"""The forecast report: latest bar per ticker, predictions, target dates, signal and rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import (
    BUY_THRESHOLD,
    HOLD_THRESHOLD,
    HORIZONS,
    INPUT_COLUMNS,
    NO_SIGNAL,
    WEAK_THRESHOLD,
)
from barcast.functions.ranking import global_positions
from barcast.functions.series import by_ticker
from barcast.operators.scoring import StoredModel, predictions
from barcast.plans.features import complete_inputs


def signal_label(p: Column) -> Column:
    """Buy, Hold, Weak or Avoid by fixed return thresholds; null or NaN is Insufficient Data."""
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(NO_SIGNAL))
        .when(p >= BUY_THRESHOLD, F.lit("Buy"))
        .when(p >= HOLD_THRESHOLD, F.lit("Hold"))
        .when(p >= WEAK_THRESHOLD, F.lit("Weak"))
        .otherwise(F.lit("Avoid"))
    )


def add_weekdays(d: Column, h: int) -> Column:
    """``d`` plus ``h`` Monday-to-Friday days, ignoring holidays; from a weekend, Monday is day one."""
    w = F.weekday(d)
    k = F.least(w, F.lit(4))
    shift = F.lit(h) + F.lit(2) * F.floor((k + F.lit(h)) / F.lit(5)) - (w - k)
    return F.date_add(d, shift.cast("int"))


def weekdays_through(d: Column) -> Column:
    """Number of Monday-to-Friday days from a fixed Monday up to and including ``d``."""
    days = F.datediff(d, F.lit("1970-01-05").cast("date"))
    weeks = F.floor(days / F.lit(7))
    rem = days - weeks * F.lit(7)
    return weeks * F.lit(5) + F.least(rem + F.lit(1), F.lit(5))


def weekday_gaps(bars: DataFrame) -> DataFrame:
    """One row per run of Monday-to-Friday days strictly between two neighbouring bars of a ticker.

    Weekends are never missing and don't split a run, but a bar on a weekend does. Holidays count as missing.
    """
    neighbours = bars.select(
        "ticker", F.col("date").alias("previous_date"), F.lead("date").over(by_ticker()).alias("next_date")
    )
    day_before = F.date_sub("next_date", 1)
    weekdays = weekdays_through(day_before) - weekdays_through(F.col("previous_date"))
    return neighbours.where(weekdays > 0).select(
        "ticker",
        "previous_date",
        "next_date",
        add_weekdays(F.col("previous_date"), 1).alias("first_missing"),
        F.date_sub(day_before, F.greatest(F.weekday(day_before) - 4, F.lit(0))).alias("last_missing"),
        weekdays.cast("bigint").alias("weekdays"),
    )


def signal_score(requested: Sequence[str]) -> Column:
    """The value a ticker's signal is based on for requested horizons ``requested``.

    ``pred_month`` when month is requested, else the only horizon's prediction, else the mean of the
    non-null predictions (null when all are null).
    """
    if "month" in requested:
        return F.col("pred_month")
    if len(requested) == 1:
        return F.col(f"pred_{requested[0]}")
    present = F.array_compact(F.array(*[F.col(f"pred_{h}") for h in requested]))
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(present).cast("double"))


def rank_key(requested: Sequence[str]) -> Column | None:
    """The report's sort value: the only prediction, else pred_month, else none (ticker order)."""
    if len(requested) == 1:
        return F.col(f"pred_{requested[0]}")
    if "month" in requested:
        return F.col("pred_month")
    return None


def with_predictions(latest: DataFrame, models: dict[str, StoredModel], requested: Sequence[str]) -> DataFrame:
    """Add ``pred_<h>`` for each requested horizon; null for incomplete rows or a missing model."""
    complete = complete_inputs(INPUT_COLUMNS)
    present = {h: models[h] for h in requested if h in models}
    if present:
        latest = latest.withColumn("__preds", predictions(present))
    preds = {
        f"pred_{h}": F.when(complete, F.col("__preds")[h]) if h in present else F.lit(None).cast("double")
        for h in requested
    }
    return latest.withColumns(preds).drop("__preds")


def ranked(report: DataFrame, requested: Sequence[str]) -> DataFrame:
    """Add ``position``: the report order (key descending, nulls last, ties by ticker)."""
    key = rank_key(requested)
    order = [F.asc("ticker")] if key is None else [key.desc_nulls_last(), F.asc("ticker")]
    return global_positions(report, order)


def report_columns(requested: Sequence[str]) -> list[str]:
    return [
        "position",
        "ticker",
        "start_date",
        *[f"target_{h}_date" for h in requested],
        "latest_close",
        *[f"pred_{h}" for h in requested],
        "signal",
    ]


def forecast_report(
    latest: DataFrame, models: dict[str, StoredModel], requested: Sequence[str]
) -> DataFrame:
    """The ranked forecast report from each ticker's latest feature row.

    ``latest`` has one row per ticker with ``ticker, date, close`` and the 41 inputs.
    """
    return forecast_report_from_scored(with_predictions(latest, models, requested), requested)


def forecast_report_from_scored(scored: DataFrame, requested: Sequence[str]) -> DataFrame:
    """The ranked report from rows that already hold ``ticker, date, close`` and ``pred_<h>``."""
    dates = {
        f"target_{h}_date": F.date_format(add_weekdays(F.col("date"), HORIZONS[h]), "yyyy-MM-dd")
        for h in requested
    }
    report = scored.withColumns(
        {
            **dates,
            "start_date": F.date_format("date", "yyyy-MM-dd"),
            "latest_close": F.col("close"),
            "signal": signal_label(signal_score(requested)),
        }
    )
    keep = [c for c in report_columns(requested) if c != "position"]
    return ranked(report.select(*keep), requested).select(*report_columns(requested))


def forecast_series(report: DataFrame, requested: Sequence[str]) -> DataFrame:
    """Ticker and prediction pairs for the chart, in report order, renumbered without gaps.

    The charted horizon is month when requested, else the first requested horizon.
    """
    h = "month" if "month" in requested else requested[0]
    present = report.where(F.col(f"pred_{h}").isNotNull()).select(
        F.col("position").alias("report_position"), "ticker", F.col(f"pred_{h}").alias("pred")
    )
    return global_positions(present, [F.asc("report_position")]).select("position", "ticker", "pred")

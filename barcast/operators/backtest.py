"""What followed a stored model's predictions on dates it was not trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.constants import HORIZONS
from barcast.functions.series import by_ticker
from barcast.operators.indicators import forward_targets
from barcast.operators.report import signal_label
from barcast.operators.scoring import StoredModel, predictions
from barcast.plans.features import complete_inputs


def holdout_predictions(frame: DataFrame, models: dict[str, StoredModel]) -> DataFrame:
    """Rows (horizon, ticker, date, split, y, pred): every valid and test row a model can be judged on.

    All models score a row in one pass; training rows are never scored.
    """
    rows = frame.where(F.col("split").isin("valid", "test") & complete_inputs())
    cells = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.col(m.target_column).alias("y"), F.col("p")[h].alias("pred")) for h, m in models.items()]
    )
    scored = rows.withColumn("p", predictions(models)).select("ticker", "date", "split", F.inline(cells))
    return scored.where(complete_inputs(("y",))).select("horizon", "ticker", "date", "split", "y", "pred")


def signal_backtest(frame: DataFrame, models: dict[str, StoredModel]) -> DataFrame:
    """Mean prediction and return per horizon, split and signal, next to the mean return of all rows there.

    Every bar counts, although neighbouring bars' periods overlap, and trading costs nothing.
    """
    if not models:
        return frame.sparkSession.createDataFrame([], SIGNAL_SCHEMA)
    rows = holdout_predictions(frame, models).withColumn("signal", signal_label(F.col("pred")))
    # Tickers are counted from rows of their own, so that no group's tickers meet in one task.
    per_ticker = rows.groupBy("horizon", "split", "signal", "ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("pred").alias("pred"), F.sum("y").alias("y"), F.count_if(F.col("y") > 0).alias("up")
    )
    groups = per_ticker.groupBy("horizon", "split", "signal").agg(
        F.count(F.lit(1)).alias("tickers"), *[F.sum(c).alias(c) for c in ("rows", "pred", "y", "up")]
    )
    everyone = Window.partitionBy("horizon", "split")
    return groups.select(
        "horizon",
        "split",
        "signal",
        "rows",
        "tickers",
        (F.col("pred") / F.col("rows")).alias("mean_pred"),
        (F.col("y") / F.col("rows")).alias("mean_return"),
        (F.col("up") / F.col("rows")).alias("up_share"),
        (F.sum("y").over(everyone) / F.sum("rows").over(everyone)).alias("all_mean_return"),
    )


SIGNAL_SCHEMA = (
    "horizon string, split string, signal string, rows bigint, tickers bigint, mean_pred double, "
    "mean_return double, up_share double, all_mean_return double"
)


def forecast_outcomes(forecasts: DataFrame, bars: DataFrame, horizons: Sequence[str]) -> DataFrame:
    """What became of each forecast: one row per row of ``forecasts`` and horizon.

    ``forecasts(ticker, start_date, pred_<horizon>...)`` has one row per ticker. The outcome is the return over the
    horizon's number of bars after the ticker's bar of ``start_date``; it is null while those bars are missing, and
    ``error`` and ``direction_right`` are null without a prediction or an outcome.
    """
    counts = {h: HORIZONS[h] for h in horizons}
    seen = forward_targets(bars.select("ticker", "date", "close"), counts)
    seen = seen.withColumns({f"date_{h}": F.lead("date", n).over(by_ticker()) for h, n in counts.items()})
    seen = seen.withColumnRenamed("date", "start_date").drop("close")
    made = forecasts.select("ticker", "start_date", *[f"pred_{h}" for h in horizons])
    fields = {"pred": "pred", "outcome_date": "date", "actual": "target"}
    each = [F.struct(F.lit(h).alias("horizon"), *[F.col(f"{c}_{h}").alias(name) for name, c in fields.items()]) for h in horizons]
    rows = made.join(seen, ["ticker", "start_date"], "left").select("ticker", "start_date", F.inline(F.array(*each)))
    return rows.select(
        "ticker",
        "horizon",
        "start_date",
        *fields,
        (F.col("pred") - F.col("actual")).alias("error"),
        ((F.col("pred") > 0) == (F.col("actual") > 0)).alias("direction_right"),
    )

"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``price_files``, ``price_lines``, ``models`` and ``run_requests`` as Parquet. Every
job reads those tables and derives all of its work from them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.constants import DEFAULT_HORIZONS, INPUT_COLUMNS
from barcast.operators import dataset, report, splits
from barcast.operators.evaluation import regression_metrics
from barcast.operators.horizons import resolve_horizons as resolve_requests
from barcast.operators.scoring import StoredModel, model_table_check as check_models, read_models
from barcast.operators.scoring import score_rows as score_with
from barcast.plans import features as feat
from barcast.session import checkpoint_root, compact_writer, read_table, scratch_path, written
from barcast.sources import bars as bar_source
from barcast.sources import deliveries


def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Delivered versions and their lines."""
    return read_table(spark, folder, "price_files"), read_table(spark, folder, "price_lines")


def _kept(df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write a job's table to ``out`` (a new scratch folder by default) and return the written rows."""
    path = os.path.join(out or scratch_path(df.sparkSession, name), name)
    compact_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bars_of(spark: SparkSession, folder: str) -> DataFrame:
    return bar_source.load_bars(*_raw(spark, folder))


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bars written once, for jobs that read them more than once."""
    return written(feat.bar_columns(bars_of(spark, folder)), "bars")


def models_of(spark: SparkSession, folder: str) -> dict[str, StoredModel]:
    return read_models(read_table(spark, folder, "models"))


# Loader and delivery reports


def current_files(spark: SparkSession, folder: str) -> DataFrame:
    """Live version, version count and listing flag of every delivered path."""
    return deliveries.current_files(read_table(spark, folder, "price_files"))


def ticker_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker each listed file name gives, and how many listed files share it."""
    return deliveries.ticker_from_filename(read_table(spark, folder, "price_files"))


def file_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load status of every listed file, with the reason it is skipped."""
    return _kept(deliveries.file_audit(*_raw(spark, folder)), "file_audit", out)


def header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded files grouped by exact header text, the unit read together."""
    return deliveries.header_layouts(*_raw(spark, folder))


def load_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The validated bar table keyed by ticker and date.

    Writes the bars, the file audit and both quarantines to ``out``; fails when no listed file loads.
    """
    path = out or scratch_path(spark, "load")
    return bar_source.write_load(spark, *_raw(spark, folder), path).select(*bar_source.BAR_COLUMNS)


def load_raw_files(spark: SparkSession, raw: DataFrame, out: str | None = None) -> DataFrame:
    """The bar table from whole files as bytes, ``raw(path, landed_at, content)``, skipping those that aren't text.

    Writes the same tables as ``load_bars``; the file audit lists the skipped files.
    """
    from barcast.sources.folder import decode_files

    path = out or scratch_path(spark, "load_raw_files")
    files, lines = decode_files(raw)
    decoded = written(files, "decoded-files"), written(lines, "decoded-lines")
    return bar_source.write_load(spark, *decoded, path).select(*bar_source.BAR_COLUMNS)


def extra_fields(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fields of the columns that vendors add, one row per bar and column; the written bar table keeps them too."""
    from barcast.sources.extras import bars_with_extras

    bars = _kept(bars_with_extras(*_raw(spark, folder)), "bars", out)
    return bars.select("ticker", "date", F.inline("extra_fields"))


def rejected_dates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Data lines of loaded files whose Date is not a real ISO day."""
    return _kept(bar_source.rejected_dates(*_raw(spark, folder)), "rejected_dates", out)


def bad_values(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Present but unreadable price and volume fields of bar-giving lines."""
    return _kept(bar_source.bad_values(*_raw(spark, folder)), "bad_values", out)


def duplicate_bar_keys(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keys claimed by several candidate lines, with the line that wins."""
    return _kept(bar_source.duplicate_bar_keys(*_raw(spark, folder)), "duplicate_bar_keys", out)


def late_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Dates a re-delivery back-filled before its previous version's last date."""
    return bar_source.late_bars(*_raw(spark, folder))


def corrected_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Closes that changed between consecutive loadable deliveries of a path."""
    return bar_source.corrected_bars(*_raw(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bar, ticker and file counts and the date range of the load."""
    return bar_source.load_summary(*_raw(spark, folder))


def approx_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based ticker count and bars-per-ticker quantiles."""
    return bar_source.approx_load_summary(bars_of(spark, folder))


# Indicators, one family per job


def _indicator_job(spark: SparkSession, folder: str, columns: Sequence[str], macd: bool = False) -> DataFrame:
    from barcast.operators.indicators import add_macd, window_indicators

    bars = bars_of(spark, folder)
    if macd:
        table = add_macd(bars.select("ticker", "date", "close"))
    else:
        table = window_indicators(bars, columns=columns)
    return table.select("ticker", "date", *columns)


def returns(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing close-to-close returns over 1, 5, 20 and 60 bars."""
    return _indicator_job(spark, folder, ["return_1d", "return_5d", "return_20d", "return_60d"])


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum of the close over 10, 20 and 60 bars."""
    return _indicator_job(spark, folder, ["momentum_10", "momentum_20", "momentum_60"])


def open_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each open against the previous bar's open."""
    return _indicator_job(spark, folder, ["oc_gap"])


def volume_change(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-to-bar change of traded volume."""
    return _indicator_job(spark, folder, ["volume_change"])


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Moving averages of the close over 5 to 200 bars."""
    return _indicator_job(spark, folder, [f"ma_{n}" for n in (5, 10, 20, 50, 100, 200)])


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling sample deviation of daily returns over 5 to 200 bars."""
    return _indicator_job(spark, folder, [f"volatility_{n}" for n in (5, 10, 20, 50, 100, 200)])


def volume_ma(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-bar average volume."""
    return _indicator_job(spark, folder, ["volume_ma_20"])


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen-bar relative strength index with simple averages."""
    return _indicator_job(spark, folder, ["rsi_14"])


def bollinger(spark: SparkSession, folder: str) -> DataFrame:
    """Position of the close inside its 20-bar Bollinger band."""
    return _indicator_job(spark, folder, ["bollinger_pos"])


def price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday high-low range and open-to-close change relative to price."""
    return _indicator_job(spark, folder, ["hl_range", "co_range"])


def close_vs_ma(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of the close from its moving averages."""
    return _indicator_job(spark, folder, [f"close_vs_ma_{n}" for n in (5, 10, 20, 50, 100, 200)])


def volume_vs_ma(spark: SparkSession, folder: str) -> DataFrame:
    """Volume relative to its 20-bar average."""
    return _indicator_job(spark, folder, ["volume_vs_ma20"])


def ema(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential averages of the close with spans 12 and 26."""
    return _indicator_job(spark, folder, ["ema_12", "ema_26"], macd=True)


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """MACD line, signal and histogram of the close."""
    return _indicator_job(spark, folder, ["macd", "macd_signal", "macd_hist"], macd=True)


def forward_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Forward returns over the seven horizons, the training labels."""
    from barcast.constants import TARGET_COLUMNS
    from barcast.operators.indicators import forward_targets as add_targets

    return add_targets(feat.bar_columns(bars_of(spark, folder))).select("ticker", "date", *TARGET_COLUMNS)


def latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's last bar and its bar count."""
    from barcast.functions.series import by_ticker

    bars = feat.bar_columns(bars_of(spark, folder))
    w = by_ticker()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = bars.withColumns(
        {"is_last": F.lead("date", 1).over(w).isNull(), "bars": F.count(F.lit(1)).over(whole)}
    )
    return flagged.where("is_last").select(
        "ticker", "date", "open", "high", "low", "close", "volume", "bars"
    )


def build_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 41-input feature table, one row per bar."""
    return _kept(feat.build_features(bars_of(spark, folder)), "features", out)


# Modelling table and datasets


def _frame(spark: SparkSession, folder: str, positions: bool = False) -> DataFrame:
    return feat.modelling_frame(stored_bars(spark, folder), positions)


def split_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Date count and bounds of the train, valid and test splits."""
    return splits.split_cutoffs(bars_of(spark, folder))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """The split every bar's date falls in."""
    return splits.time_split(bars_of(spark, folder))


def modelling_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Features, seven targets and the split: the table every horizon trains from."""
    return _kept(feat.modelling_table(stored_bars(spark, folder)), "modelling_table", out)


def model_rows(spark: SparkSession, folder: str, horizon: str = "month") -> DataFrame:
    """Rows a horizon can train or be evaluated on, with their target."""
    return dataset.model_rows(_frame(spark, folder), horizon)


def split_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows per horizon and split."""
    return dataset.split_row_counts(_frame(spark, folder))


def scaler_fit(spark: SparkSession, folder: str, horizon: str = "month") -> DataFrame:
    """Training-only standardisation statistics of the 41 inputs."""
    return dataset.scaler_fit(_frame(spark, folder), horizon)


def standardized_rows(spark: SparkSession, folder: str, horizon: str = "month") -> DataFrame:
    """The standardised design matrix of one horizon; its rows are written once, as the scaler reads them first."""
    rows = written(dataset.usable(_frame(spark, folder), horizon), "usable-rows")
    return dataset.standardized_rows(rows, horizon)


def feature_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per input and target, and where each first appears."""
    return dataset.feature_null_counts(_frame(spark, folder, positions=True))


# Ticker coverage


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """History length, span, source paths and usability per ticker."""
    bars = written(bars_of(spark, folder), "bars")
    frame = feat.modelling_frame(bars, positions=True)
    month_ok = feat.complete_inputs((*INPUT_COLUMNS, "target_month"))
    per_ticker = frame.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.max(F.when(F.col("is_last"), feat.complete_inputs())), F.lit(False)).alias("scorable"),
        F.coalesce(F.max(month_ok), F.lit(False)).alias("trainable_month"),
    )
    paths = bars.groupBy("ticker").agg(F.array_sort(F.collect_set("path")).alias("paths"))
    return per_ticker.join(paths, "ticker").select(
        "ticker", "bars", "first_date", "last_date", "paths", "scorable", "trainable_month"
    )


def ticker_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing weekdays between neighbouring bars of each ticker."""
    return report.weekday_gaps(bars_of(spark, folder))


def stale_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers whose latest bar is older than the panel's last date."""
    bars = bars_of(spark, folder)
    last = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    return (
        last.join(F.broadcast(last.agg(F.max("last_date").alias("panel_last_date"))))
        .where(F.col("last_date") < F.col("panel_last_date"))
        .select(
            "ticker",
            "last_date",
            "panel_last_date",
            (report.weekdays_through(F.col("panel_last_date")) - report.weekdays_through(F.col("last_date")))
            .cast("bigint")
            .alias("weekdays_behind"),
        )
    )


def _latest_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.latest_features(bars_of(spark, folder))


def scorable_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each ticker's latest bar can be scored, and the inputs it lacks."""
    latest = _latest_features(spark, folder)
    names = F.array(*[F.lit(c) for c in INPUT_COLUMNS])
    flags = F.array(*[F.col(c).isNull() for c in INPUT_COLUMNS])
    missing = F.transform(
        F.filter(F.arrays_zip(names.alias("n"), flags.alias("f")), lambda z: z["f"]), lambda z: z["n"]
    )
    return latest.select("ticker", missing.alias("missing")).select(
        "ticker", (F.size("missing") == 0).alias("scorable"), "missing"
    )


# Stored models: scoring, metrics and the report


def model_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems that make a stored model unusable."""
    return check_models(read_table(spark, folder, "models"))


def score_rows(spark: SparkSession, folder: str, horizon: str = "month") -> DataFrame:
    """Predictions of one stored model for every complete bar."""
    features = feat.build_features(bars_of(spark, folder))
    return score_with(features, models_of(spark, folder).get(horizon))


def evaluation_table(frame: DataFrame, models: dict[str, StoredModel]) -> DataFrame:
    """Row counts per split, and valid and test metrics, of every stored model, from one pass over ``frame``."""
    from barcast.operators.scoring import judged_rows

    if not models:
        return frame.sparkSession.createDataFrame([], evaluation_schema())
    found = []
    for i, (h, m) in enumerate(models.items()):
        y, p = F.col(f"y{i}"), F.col(f"p{i}")
        found.append(
            F.struct(
                F.lit(h).alias("horizon"),
                F.lit(m.target_column).alias("target"),
                F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("train_rows"),
                *[
                    part
                    for s in ("valid", "test")
                    for part in regression_metrics(y, p, y.isNotNull() & (F.col("split") == s), f"{s}_")
                ],
            )
        )
    judged = judged_rows(frame.where(feat.complete_inputs()), models)
    return judged.agg(F.array(*found).alias("rows")).select(F.inline("rows")).select(*evaluation_columns())


def evaluation_columns() -> list[str]:
    cols = ["horizon", "target", "train_rows", "valid_rows", "test_rows"]
    for s in ("valid", "test"):
        cols += [f"{s}_mae", f"{s}_rmse", f"{s}_r2", f"{s}_directional_accuracy"]
    return cols


def evaluation_schema() -> str:
    return (
        "horizon string, target string, train_rows bigint, valid_rows bigint, test_rows bigint, "
        "valid_mae double, valid_rmse double, valid_r2 double, valid_directional_accuracy double, "
        "test_mae double, test_rmse double, test_r2 double, test_directional_accuracy double"
    )


def evaluate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and test errors of every stored model."""
    return evaluation_table(_frame(spark, folder), models_of(spark, folder))


def holdout_metrics(spark: SparkSession, folder: str, horizon: str = "month") -> DataFrame:
    """Valid and test errors of one stored model, one row per split."""
    bars = stored_bars(spark, folder)
    model = models_of(spark, folder).get(horizon)
    present = splits.date_splits(bars).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    frame = feat.modelling_frame(bars).where(F.col("split").isin("valid", "test"))
    target = f"target_{horizon}"
    usable = feat.complete_inputs((*INPUT_COLUMNS, target))
    if model is None:
        p = F.lit(None).cast("double")
    else:
        from barcast.operators.scoring import prediction

        p = F.when(usable, prediction(model))
    scored = frame.withColumn("__p", p)
    parts = [
        F.struct(F.lit(s).alias("split"), *regression_metrics(F.col(target), F.col("__p"), usable & (F.col("split") == s)))
        for s in ("valid", "test")
    ]
    metrics = scored.agg(F.array(*parts).alias("rows")).select(F.inline("rows"))
    return metrics.join(present.select("split"), "split", "left_semi")


def forecast_latest(
    spark: SparkSession, folder: str, horizons: Sequence[str] = DEFAULT_HORIZONS, out: str | None = None
) -> DataFrame:
    """The ranked latest-forecast report for day, week and month.

    Writes it to ``out`` as ``predictions.csv``, in order of position, and its first ten rows as ``top``.
    """
    from barcast.plans.forecasting import write_csv

    out = out or scratch_path(spark, "forecast_latest")
    rep = _kept(report.forecast_report(_latest_features(spark, folder), models_of(spark, folder), list(horizons)), "report", out)
    write_csv(rep.orderBy("position"), os.path.join(out, "predictions.csv"))
    rep.where("position <= 10").write.mode("overwrite").parquet(os.path.join(out, "top"))
    return rep


def target_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday-counted calendar date each horizon's forecast refers to."""
    from barcast.constants import HORIZONS

    last = bars_of(spark, folder).groupBy("ticker").agg(F.max("date").alias("start_date"))
    return last.select(
        "ticker",
        "start_date",
        *[report.add_weekdays(F.col("start_date"), n).alias(f"target_{h}_date") for h, n in HORIZONS.items()],
    )


def signal_label(spark: SparkSession, folder: str) -> DataFrame:
    """Signal label of each ticker's prediction per horizon."""
    rep = forecast_latest(spark, folder)
    items = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"pred_{h}").alias("pred")) for h in DEFAULT_HORIZONS])
    return (
        rep.select("ticker", F.inline(items))
        .select("ticker", "horizon", "pred", report.signal_label(F.col("pred")).alias("signal"))
    )


def signal_source(spark: SparkSession, folder: str, horizons: Sequence[str] = ("day", "week")) -> DataFrame:
    """The prediction a ticker's signal is based on for a horizon list."""
    latest = _latest_features(spark, folder)
    scored = report.with_predictions(latest, models_of(spark, folder), list(horizons))
    score = report.signal_score(list(horizons))
    return scored.select("ticker", score.alias("score")).select(
        "ticker", "score", report.signal_label(F.col("score")).alias("signal")
    )


def rank_forecasts(spark: SparkSession, folder: str, horizons: Sequence[str] = DEFAULT_HORIZONS) -> DataFrame:
    """Report positions and the value they are ranked by."""
    rep = forecast_latest(spark, folder, horizons)
    key = report.rank_key(list(horizons))
    return rep.select("position", "ticker", (key if key is not None else F.lit(None).cast("double")).alias("key"))


def top_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-ranked tickers of the report."""
    rep = forecast_latest(spark, folder)
    return rep.where("position <= 10").select("position", "ticker", "pred_month", "signal")


def forecast_series(spark: SparkSession, folder: str, horizons: Sequence[str] = DEFAULT_HORIZONS) -> DataFrame:
    """Ticker and prediction pairs for the forecast chart, in report order."""
    rep = forecast_latest(spark, folder, horizons)
    return report.forecast_series(rep, list(horizons))


def signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tickers get each signal label."""
    rep = forecast_latest(spark, folder)
    counts = rep.groupBy("signal").agg(F.count(F.lit(1)).alias("tickers"))
    total = F.sum("tickers").over(Window.partitionBy(F.lit(0)))
    return counts.select("signal", "tickers", (F.col("tickers") / total).alias("share"))


def resolve_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical horizon list of each typed run request, or its first unknown name."""
    return resolve_requests(read_table(spark, folder, "run_requests"))


def request_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Signal of every ticker under each accepted request's horizons."""
    from barcast.operators.horizons import request_signals as signals_for

    latest = _latest_features(spark, folder)
    return signals_for(read_table(spark, folder, "run_requests"), latest, models_of(spark, folder))


# Training and the whole run


def _run_folder(spark: SparkSession, name: str) -> str:
    from barcast.session import scratch_path

    return scratch_path(spark, name)


def model_folder(spark: SparkSession) -> str:
    """Where training jobs keep their models unless told otherwise: the same folder in every run."""
    return os.path.join(checkpoint_root(spark), "trained-models")


def train_regressor(
    spark: SparkSession, folder: str, horizon: str = "month", models: str | None = None
) -> DataFrame:
    """Fit one pooled network for a horizon and return it in the model layout.

    The model is stored in ``models`` (``model_folder`` by default), where it replaces only its horizon's.
    """
    from barcast.plans.forecasting import model_frame, modelling_snapshot, store_models
    from barcast.operators.training import train_horizon

    frame = modelling_snapshot(stored_bars(spark, folder))
    result = train_horizon(frame, horizon)
    store_models(spark, [result.model], models or model_folder(spark))
    return model_frame([result.model], spark)


def early_stopping_history(spark: SparkSession, folder: str, horizon: str = "month") -> DataFrame:
    """Per-epoch training loss and holdout R^2 of one fit."""
    from barcast.plans.forecasting import history_frame, modelling_snapshot
    from barcast.operators.training import train_horizon

    frame = modelling_snapshot(stored_bars(spark, folder))
    return history_frame(spark, horizon, train_horizon(frame, horizon))


def train_horizons(
    spark: SparkSession, folder: str, horizons: Sequence[str] = DEFAULT_HORIZONS, models: str | None = None
) -> DataFrame:
    """Train and store each requested horizon as ``train_regressor`` does; report valid and test errors."""
    from barcast.plans.forecasting import modelling_snapshot, store_models, write_csv
    from barcast.operators.horizons import canonical_horizons
    from barcast.plans.forecasting import train_horizons as train_all

    out = _run_folder(spark, "train_horizons")
    frame = modelling_snapshot(stored_bars(spark, folder))
    trained = train_all(frame, canonical_horizons(spark, horizons))
    store_models(spark, list(trained.models.values()), models or model_folder(spark))
    write_csv(trained.metrics, f"{out}/model_metrics.csv")
    return spark.read.option("header", True).schema(evaluation_schema().split(", ", 1)[1]).csv(
        f"{out}/model_metrics.csv"
    )


def forecast_run(spark: SparkSession, folder: str, horizons: Sequence[str] = DEFAULT_HORIZONS) -> DataFrame:
    """The whole run, from the delivery tables to the ranked report."""
    from barcast.plans.forecasting import forecast_run as run

    return run(spark, *_raw(spark, folder), _run_folder(spark, "forecast_run"), horizons)


# Delivery-driven maintenance


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table after applying deliveries batch by batch in landing order."""
    from barcast.streaming.deliveries import Deliveries
    from barcast.streaming.ingest import upsert_deliveries

    table = Deliveries(spark, _run_folder(spark, "upsert_bars"))
    upsert_deliveries(table, *_raw(spark, folder))
    return table.bars()


def incremental_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features before the last landing day's deliveries, refreshed in place for the tickers that day changed."""
    from barcast.streaming import ingest
    from barcast.streaming.deliveries import Deliveries

    price_files, price_lines = _raw(spark, folder)
    day = F.to_date("landed_at")
    last_day = F.lit(price_files.agg(F.max(day)).first()[0])
    root = _run_folder(spark, "incremental_features")
    table = Deliveries(spark, f"{root}/deliveries")
    table.apply(0, price_files.where(day < last_day), price_lines)
    before = written(table.bars(), "bars-before")
    ingest.write_features(before, f"{root}/features")
    table.apply(1, price_files.where(day == last_day), price_lines)
    batches = {1, table.settle(price_lines)} - {None}
    # Only tickers with a new or completed file can have other bars than before.
    touched = written(reduce(DataFrame.union, [table.tickers(b) for b in batches]).distinct(), "touched-tickers")
    after = written(table.bars(touched), "bars-after")
    ingest.changed_tickers(before.join(touched, "ticker", "left_semi"), after).write.parquet(f"{root}/recomputed")
    ingest.refresh_features(f"{root}/features", after, spark.read.parquet(f"{root}/recomputed"))
    return ingest.read_features(spark, f"{root}/features")

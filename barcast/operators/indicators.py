"""Technical indicators of daily bars, one value per bar, computed per ticker.

Spark brings each ticker's bars together with one hash exchange; a grouped Arrow map then computes all
indicators on the ticker's columns at once. Each rolling statistic is summed from its own frame, so an
odd value leaves no trace behind it, and is null until the whole frame holds values. A zero divisor gives null
instead of infinity. A missing value is NaN inside the map.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.constants import (
    BOLLINGER_WINDOW,
    EMA_FAST,
    EMA_SIGNAL,
    EMA_SLOW,
    HORIZONS,
    INPUT_COLUMNS,
    MA_WINDOWS,
    MOMENTUM_LAGS,
    RETURN_LAGS,
    RSI_WINDOW,
    VOLUME_MA_WINDOW,
)
from barcast.functions.series import by_ticker, forward_return

EMA_COLUMNS: tuple[str, ...] = ("ema_12", "ema_26", "macd", "macd_signal", "macd_hist")
#: 1-based place of a bar in its ticker's history, the ticker's bar count, and whether the bar is its latest.
POSITIONS: dict[str, T.DataType] = {"bar_no": T.IntegerType(), "bars": T.LongType(), "is_last": T.BooleanType()}


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)


def _back(x: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` bars before each bar."""
    out = np.full(len(x), np.nan)
    out[n:] = x[: max(0, len(x) - n)]
    return out


def _change(x: np.ndarray, n: int) -> np.ndarray:
    """Change over ``n`` bars of the latest value known at each."""
    known = x[np.maximum.accumulate(np.where(np.isnan(x), 0, np.arange(len(x))))]
    return _ratio(known, _back(known, n)) - 1.0


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean of the last ``n`` values, added up from the oldest on."""
    out, frames = np.full(len(x), np.nan), len(x) - n + 1
    if frames > 0:
        out[n - 1 :] = sum(x[k : k + frames] for k in range(n)) / n
    return out


def _deviations(x: np.ndarray, windows: Sequence[int]) -> dict[int, np.ndarray]:
    """Sample deviation of the last n values, for each n of ``windows``.

    Values are taken relative to the frame's last one, so equal values have a deviation of exactly 0.
    """
    sums, squares, found = x - x, x - x, {}
    for n in range(2, max(windows) + 1):
        if n <= len(x):
            off = x[: 1 - n] - x[n - 1 :]
            sums[n - 1 :] += off
            squares[n - 1 :] += off * off
        if n in windows:
            found[n] = np.sqrt(np.maximum(squares - sums * sums / n, 0.0) / (n - 1))
            found[n][: n - 1] = np.nan
    return found


def _indicators(bar: dict[str, np.ndarray], horizons: dict[str, int]) -> dict[str, np.ndarray]:
    """Every input and target of one ticker's bars, which are in order of date."""
    close, open_, volume = bar["close"], bar["open"], bar["volume"]
    out = dict(bar)
    out.update({f"return_{n}d": _change(close, n) for n in RETURN_LAGS})
    out.update({f"momentum_{n}": _change(close, n) for n in MOMENTUM_LAGS})
    out["oc_gap"], out["volume_change"] = _change(open_, 1), _change(volume, 1)
    for n, spread in _deviations(out["return_1d"], MA_WINDOWS).items():
        out[f"ma_{n}"], out[f"volatility_{n}"] = _mean(close, n), spread
        out[f"close_vs_ma_{n}"] = _ratio(close, out[f"ma_{n}"]) - 1.0
    out["volume_ma_20"] = _mean(volume, VOLUME_MA_WINDOW)
    out["volume_vs_ma20"] = _ratio(volume, out["volume_ma_20"]) - 1.0
    out["hl_range"] = _ratio(bar["high"] - bar["low"], close)
    out["co_range"] = _ratio(close - open_, open_)
    move = close - _back(close, 1)
    up, down = (_mean(np.maximum(m, 0.0), RSI_WINDOW) for m in (move, -move))
    out["rsi_14"] = 100.0 - 100.0 / (1.0 + _ratio(up, down))
    middle, spread = out[f"ma_{BOLLINGER_WINDOW}"], _deviations(close, [BOLLINGER_WINDOW])[BOLLINGER_WINDOW]
    lower, upper = middle - 2.0 * spread, middle + 2.0 * spread
    out["bollinger_pos"] = _ratio(close - lower, upper - lower)
    out.update({c: x.to_numpy() for c, x in _macd(pd.Series(close)).items()})
    for name, h in horizons.items():
        out[f"target_{name}"] = _ratio(_back(close[::-1], h)[::-1] - close, close)
    return out


def window_indicators(
    bars: DataFrame,
    horizons: dict[str, int] | None = None,
    columns: Sequence[str] = INPUT_COLUMNS,
    positions: bool = False,
    latest: bool = False,
    part: Column | None = None,
) -> DataFrame:
    """ticker, date and the inputs named in ``columns`` for every bar, or only for each ticker's ``latest``.

    ``bars`` needs ``ticker, date, open, high, low, close, volume``. ``horizons`` maps a name to a number of bars
    ahead and adds the forward return ``target_<name>`` for each; ``positions`` adds ``POSITIONS``. One ticker's
    bars form one group; its size is bounded by the ticker's calendar, not by the data volume. Tickers with the same
    ``part``, a function of the ticker, are computed by the same task, so a table in such parts needs no second exchange.
    """
    from barcast.session import ship_code

    ship_code()
    ahead, raw = horizons or {}, ("open", "high", "low", "close", "volume")
    names = [*columns, *[f"target_{h}" for h in ahead]]

    def compute(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        n = len(group)
        with np.errstate(all="ignore"):
            found = _indicators({c: group[c].to_numpy().astype("float64") for c in raw}, ahead)
        first = n - 1 if latest else 0
        cells = [group["ticker"][first:], group["date"][first:]]
        cells += [pa.array(found[c][first:], pa.float64(), from_pandas=True) for c in names]
        if positions:
            number = np.arange(first + 1, n + 1)
            cells += [pa.array(number, pa.int32()), pa.array(np.full(n - first, n), pa.int64()), pa.array(number == n)]
        return pa.table(cells, names=schema.names)

    schema = T.StructType([bars.schema["ticker"], bars.schema["date"], *[T.StructField(c, T.DoubleType()) for c in names]])
    if positions:
        for name, kind in POSITIONS.items():
            schema.add(name, kind)
    rows, keys = bars.select("ticker", "date", *raw), ["ticker"]
    if part is not None:
        rows, keys = rows.withColumn("part", part).repartition("part"), ["part", "ticker"]
    return rows.groupBy(*keys).applyInArrow(compute, schema)


def _ema(x: pd.Series, span: int) -> pd.Series:
    """Exponential average with alpha = 2/(span+1), seeded by the first value, carried over gaps.

    After g missing values the previous average weighs (1-alpha)^(g+1) against alpha and the pair is
    renormalised, which is pandas' ``adjust=False`` recursion with missing values kept in place.
    """
    return x.ewm(span=span, adjust=False, ignore_na=False).mean()


def _macd(close: pd.Series) -> dict[str, pd.Series]:
    fast, slow = _ema(close, EMA_FAST), _ema(close, EMA_SLOW)
    macd = fast - slow
    signal = _ema(macd, EMA_SIGNAL)
    return dict(zip(EMA_COLUMNS, (fast, slow, macd, signal, macd - signal)))


def _macd_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="stable")
    return pdf.assign(**_macd(pdf["close"].astype("float64")))


def add_macd(df: DataFrame) -> DataFrame:
    """Add ``ema_12, ema_26, macd, macd_signal, macd_hist`` per ticker with a grouped pandas map.

    One ticker's bars form one group; its size is bounded by the ticker's calendar, not by the data
    volume.
    """
    from barcast.session import ship_code

    ship_code()
    schema = T.StructType(
        list(df.schema.fields) + [T.StructField(c, T.DoubleType(), True) for c in EMA_COLUMNS]
    )
    return df.groupBy("ticker").applyInPandas(_macd_frame, schema=schema)


def forward_targets(bars: DataFrame, horizons: dict[str, int] | None = None) -> DataFrame:
    """Forward returns ``target_<h>`` over bars ahead, the training labels."""
    w = by_ticker()
    horizons = horizons or HORIZONS
    return bars.withColumns(
        {f"target_{name}": forward_return(F.col("close"), w, h) for name, h in horizons.items()}
    )

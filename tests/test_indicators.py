import datetime as dt
import os
import statistics
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from barcast.constants import INPUT_COLUMNS
from barcast.operators.indicators import add_macd, window_indicators
from barcast.plans.features import build_features, indicator_table, latest_features

BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double"


def _bars(spark, closes, opens=None, volumes=None, ticker="T"):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        c = None if c is None else float(c)
        o = float(opens[i]) if opens is not None else c
        v = float(volumes[i]) if volumes is not None else 100.0
        rows.append((ticker, start + dt.timedelta(days=i), o, c, c, c, v))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _column(df, name):
    return [r[name] for r in df.orderBy("ticker", "date").select(name).collect()]


def _approx(got, want, tol=1e-6):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and abs(g - w) <= tol, (got, want)


def test_returns_carry_forward_and_zero_base(spark):
    _approx(_column(window_indicators(_bars(spark, [10, 11, 11, 0, 5])), "return_1d"), [None, 0.1, 0.0, -1.0, None])
    _approx(_column(window_indicators(_bars(spark, [10, None, 12])), "return_1d"), [None, 0.0, 0.2])


def test_moving_average_needs_full_window(spark):
    _approx(_column(window_indicators(_bars(spark, [1, 2, 3, 4, 5, 6])), "ma_5"), [None] * 4 + [3.0, 4.0])
    _approx(
        _column(window_indicators(_bars(spark, [1, 2, None, 4, 5, 6, 7, 8])), "ma_5"), [None] * 7 + [6.0]
    )


def test_volatility_is_sample_deviation_of_returns(spark):
    closes = [100.0]
    for r in [0.1, -0.1, 0.1, -0.1, 0.0]:
        closes.append(closes[-1] * (1 + r))
    got = _column(window_indicators(_bars(spark, closes)), "volatility_5")
    assert got[:5] == [None] * 5
    assert abs(got[5] - 0.1) < 1e-12


def test_rsi_simple_means_and_no_loss_window(spark):
    closes = [100.0]
    for _ in range(7):
        closes += [closes[-1] + 2, closes[-1] + 1]
    got = _column(window_indicators(_bars(spark, closes)), "rsi_14")
    _approx(got, [None] * 14 + [66.666667])
    rising = _column(window_indicators(_bars(spark, list(range(1, 16)))), "rsi_14")
    flat = _column(window_indicators(_bars(spark, [5.0] * 15)), "rsi_14")
    falling = _column(window_indicators(_bars(spark, list(range(15, 0, -1)))), "rsi_14")
    assert rising[-1] is None and flat[-1] is None and falling[-1] == 0.0


def test_ema_and_macd(spark):
    from barcast.operators.indicators import _ema

    _approx(list(_ema(pd.Series([10.0, 20.0, 20.0]), 9)), [10.0, 12.0, 13.6])
    got = list(_ema(pd.Series([np.nan, 10.0, np.nan, 20.0, 20.0]), 9))
    assert np.isnan(got[0])
    _approx(got[1:], [10.0, 10.0, 12.380952, 13.904762])
    df = add_macd(_bars(spark, [10.0, 20.0]))
    _approx(_column(df, "macd"), [0.0, 0.797721])
    _approx(_column(df, "macd_signal"), [0.0, 0.159544])
    _approx(_column(df, "macd_hist"), [0.0, 0.638177])


def test_bollinger(spark):
    _approx(_column(window_indicators(_bars(spark, list(range(1, 21)))), "bollinger_pos")[-1:], [0.901448])
    assert _column(window_indicators(_bars(spark, [7.0] * 20)), "bollinger_pos")[-1] is None


def test_forward_targets(spark):
    df = window_indicators(_bars(spark, [10, 11, 0, 5]), {"day": 1})
    _approx(_column(df, "target_day"), [0.1, -1.0, None, None])


def test_tickers_do_not_affect_each_other(spark):
    a = _bars(spark, [float(x) for x in range(1, 40)], ticker="A")
    b = _bars(spark, [float(x % 7 + 1) for x in range(1, 60)], ticker="B")
    alone = build_features(a).orderBy("date").collect()
    together = build_features(a.unionByName(b)).where("ticker = 'A'").orderBy("date").collect()
    assert alone == together


def test_one_pass_per_ticker_gives_all_indicators(spark):
    bars = _bars(spark, range(1, 260)).unionByName(_bars(spark, [3, 4], ticker="B"))
    table = indicator_table(bars, {"day": 1}, positions=True)
    assert "Window" not in table._jdf.queryExecution().toString()  # sliding frames would take each bar up to 200 times
    latest = {r.ticker: r for r in latest_features(bars).collect()}
    assert latest == {r.ticker: r for r in table.drop("target_day").where("is_last").collect()}
    assert [(latest[t].bar_no, latest[t].bars) for t in "TB"] == [(259, 259), (2, 2)]


def _ratio(a, b):
    """a / b, or None where either is missing or b is zero."""
    return None if a is None or b is None or b == 0 else a / b


def _less_one(x):
    return None if x is None else x - 1


def _exponential(values, span):
    """The recurrence for exponential averages: each missing value in between weakens the old average once more."""
    share, old, weight, out = 2 / (span + 1), None, 1.0, []
    for x in values:
        weight *= 1 - share
        if x is not None:
            old = x if old is None else (weight * old + share * x) / (weight + share)
            weight = 1.0
        out.append(old)
    return out


def _expected_row(i, bar, known, changes, moves):
    """Inputs of bar ``i``: ``bar`` has the raw series, ``known`` the last value so far of each."""
    row = {}

    def last(series, n):
        """The full window of n values that ends at bar i, or None."""
        part = series[max(0, i + 1 - n) : i + 1]
        return part if len(part) == n and None not in part else None

    def change(name, n):
        return _less_one(_ratio(known[name][i], known[name][i - n])) if i >= n else None

    close = bar["close"][i]
    for n in (1, 5, 20, 60):
        row[f"return_{n}d"] = change("close", n)
    for n in (10, 20, 60):
        row[f"momentum_{n}"] = change("close", n)
    for n in (5, 10, 20, 50, 100, 200):
        closes, returns = last(bar["close"], n), last(changes, n)
        row[f"ma_{n}"] = None if closes is None else statistics.fmean(closes)
        row[f"close_vs_ma_{n}"] = _less_one(_ratio(close, row[f"ma_{n}"]))
        row[f"volatility_{n}"] = None if returns is None else float(np.std(returns, ddof=1))
    volumes, recent = last(bar["volume"], 20), last(moves, 14)
    row["volume_ma_20"] = None if volumes is None else statistics.fmean(volumes)
    row["volume_vs_ma20"] = _less_one(_ratio(bar["volume"][i], row["volume_ma_20"]))
    row["oc_gap"], row["volume_change"] = change("open", 1), change("volume", 1)
    if None not in (bar["high"][i], bar["low"][i]):
        row["hl_range"] = _ratio(bar["high"][i] - bar["low"][i], close)
    row["co_range"] = _less_one(_ratio(close, bar["open"][i]))
    if recent is not None:
        up, down = sum(m for m in recent if m > 0), -sum(m for m in recent if m < 0)
        row["rsi_14"] = 100 * up / (up + down) if down else None
    closes = last(bar["close"], 20)
    if closes is not None and len(set(closes)) > 1:
        row["bollinger_pos"] = 0.5 + (close - row["ma_20"]) / (4 * float(np.std(closes, ddof=1)))
    return row


def _expected_features(bars: pd.DataFrame) -> pd.DataFrame:
    """The 41 inputs of every bar, each computed on its own from the bars it covers."""
    out = []
    for ticker, group in bars.sort_values(["ticker", "date"]).groupby("ticker"):
        names = ("open", "high", "low", "close", "volume")
        bar = {n: [None if pd.isna(x) else float(x) for x in group[n]] for n in names}
        known = {n: list(accumulate(bar[n], lambda old, x: old if x is None else x)) for n in names}
        close, before = bar["close"], [None, *bar["close"][:-1]]
        moves = [None if None in pair else pair[0] - pair[1] for pair in zip(close, before)]
        changes = [None, *[_less_one(_ratio(b, a)) for a, b in zip(known["close"], known["close"][1:])]]
        fast, slow = _exponential(close, 12), _exponential(close, 26)
        macd = [None if a is None else a - b for a, b in zip(fast, slow)]
        signal = _exponential(macd, 9)
        for i, date in enumerate(group["date"]):
            row = {n: bar[n][i] for n in names} | _expected_row(i, bar, known, changes, moves)
            gap = None if macd[i] is None else macd[i] - signal[i]
            out.append(row | {"ticker": ticker, "date": date, "macd": macd[i], "macd_signal": signal[i], "macd_hist": gap})
    return pd.DataFrame(out).astype({c: "float64" for c in INPUT_COLUMNS})


def test_one_odd_value_leaves_no_trace(spark):
    rng = np.random.default_rng(3)
    closes = [float(100 + x) for x in rng.normal(size=330)]
    volumes = [float(x) for x in rng.integers(1, 1000, 330)]
    closes[40], volumes[50] = 0.0001, 1e31
    bars = _bars(spark, closes, volumes=volumes)
    got = {r["date"]: r for r in window_indicators(bars).collect()}
    want = _expected_features(bars.toPandas())
    for _, row in want.iterrows():
        for name in ("volatility_20", "ma_20", "volume_ma_20", "rsi_14", "bollinger_pos"):
            value = got[row["date"]][name]
            assert (value is None) == pd.isna(row[name])
            assert value is None or abs(value - row[name]) <= 1e-9 * max(1, abs(row[name])), (name, row["date"])
    small = _column(window_indicators(_bars(spark, [3e-9] * 5)), "ma_5")
    assert abs(small[-1] - 3e-9) < 1e-20


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_table_matches_expected(spark, data_dir, scale):
    from barcast.sources.bars import load_bars

    folder = os.path.join(data_dir, scale)
    files = spark.read.parquet(os.path.join(folder, "price_files.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "price_lines.parquet"))
    bars = load_bars(files, lines)
    got = build_features(bars).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    want = _expected_features(bars.toPandas()).sort_values(["ticker", "date"]).reset_index(drop=True)
    assert len(got) == len(want)
    for col in INPUT_COLUMNS:
        g, w = got[col].astype("float64").to_numpy(), want[col].astype("float64").to_numpy()
        assert (np.isnan(g) == np.isnan(w)).all(), col
        ok = ~np.isnan(w)
        assert np.allclose(g[ok], w[ok], rtol=1e-7, atol=1e-9), col

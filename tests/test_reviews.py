"""Judging models and forecasts: expected values are worked out here in plain Python and NumPy."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from barcast.constants import FEATURE_COLUMNS, INPUT_COLUMNS
from barcast.operators.backtest import forecast_outcomes, signal_backtest
from barcast.operators.importance import input_importance
from barcast.operators.report import weekday_gaps
from barcast.operators.scoring import StoredModel
from barcast.plans import jobs

BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double"


def made_up_bars(tickers=4, days=420, seed=3):
    pick = np.random.default_rng(seed)
    rows = []
    for t in range(tickers):
        price = 50.0 + t
        for i in range(t * 20, days):
            price *= float(np.exp(pick.normal(0, 0.02)))
            rows.append((f"T{t}", dt.date(2020, 1, 1) + dt.timedelta(days=i), price, price * 1.01, price * 0.98, price * 1.005, 100.0 + i % 7))
    return rows


def made_up_model(horizon, seed):
    pick = np.random.default_rng(seed)
    names = tuple(FEATURE_COLUMNS if seed % 2 else reversed(FEATURE_COLUMNS))
    return StoredModel(
        horizon, f"target_{horizon}", names, pick.normal(size=41), pick.uniform(1, 2, 41), (41, 3, 1),
        (pick.normal(size=(41, 3)) / 9, pick.normal(size=(3, 1)) / 9), (pick.normal(size=3) / 9, pick.normal(size=1) / 99),
    )


def made_up_frame(spark, rows=300):
    """A modelling frame with random inputs and targets, some of them missing."""
    pick = np.random.default_rng(8)
    data = []
    for i in range(rows):
        values = [float(v) for v in pick.normal(size=41)]
        if i % 17 == 0:
            values[i % 41] = None
        y = [None if i % 13 == k else float(v) for k, v in enumerate(pick.normal(0, 0.1, 2))]
        data.append((f"T{i % 5}", dt.date(2024, 1, 1) + dt.timedelta(days=i), ("train", "valid", "test")[i % 3], *y, *values))
    names = ["target_day", "target_week", *INPUT_COLUMNS]
    return spark.createDataFrame(data, "ticker string, date date, split string, " + ", ".join(f"{n} double" for n in names)), data


def forward(model, row, held=None):
    """One row's prediction; ``row`` maps input names to values."""
    lower = {c: c.lower() for c in FEATURE_COLUMNS[:5]}
    a = [(row[lower.get(n, n)] - m) / s for n, m, s in zip(model.feature_columns, model.mean, model.scale)]
    if held:
        a[[lower.get(n, n) for n in model.feature_columns].index(held)] = 0.0
    hidden = [max(0.0, b + sum(x * w for x, w in zip(a, column))) for b, column in zip(model.biases[0], model.weights[0].T)]
    return model.biases[1][0] + sum(x * w for x, w in zip(hidden, model.weights[1][:, 0]))


def scored(data, models, splits):
    for row in data:
        ticker, _, split, *targets = row[:5]
        if split in splits and None not in row[5:]:
            for y, model in zip(targets, models.values()):
                if y is not None:
                    yield model, ticker, split, y, dict(zip(INPUT_COLUMNS, row[5:]))


def test_importance_equals_scoring_each_row_with_an_input_held(spark):
    frame, data = made_up_frame(spark)
    models = {"day": made_up_model("day", 1), "week": made_up_model("week", 2)}
    rows = list(scored(data, models, {"test"}))
    got = {(r["horizon"], r["feature"]): r for r in input_importance(frame, models).collect()}
    assert len(got) == 82
    for horizon, feature in [("day", "close"), ("day", "rsi_14"), ("week", "open"), ("week", "ma_5")]:
        mine = [(y, x) for m, _, _, y, x in rows if m.horizon == horizon]
        error = lambda held: math.sqrt(sum((y - forward(models[horizon], x, held)) ** 2 for y, x in mine) / len(mine))
        r = got[horizon, feature]
        assert r["rows"] == len(mine)
        assert (r["base_rmse"], r["held_rmse"]) == pytest.approx((error(None), error(feature)))


def test_importance_reads_the_test_rows_once(spark):
    frame, _ = made_up_frame(spark)
    report = input_importance(frame, {"day": made_up_model("day", 1)})
    assert report._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_evaluation_reads_its_rows_once(spark):
    frame, data = made_up_frame(spark)
    models = {"day": made_up_model("day", 1), "week": made_up_model("week", 2)}
    table = jobs.evaluation_table(frame, models)
    assert table._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    got = {r["horizon"]: r for r in table.collect()}
    for k, (horizon, model) in enumerate(models.items()):
        usable = [row for row in data if None not in row[5:] and row[3 + k] is not None]
        assert got[horizon]["train_rows"] == sum(row[2] == "train" for row in usable)
        off = [row[3 + k] - forward(model, dict(zip(INPUT_COLUMNS, row[5:]))) for row in usable if row[2] == "test"]
        assert got[horizon]["test_rows"] == len(off)
        assert got[horizon]["test_mae"] == pytest.approx(sum(map(abs, off)) / len(off))


def test_importance_without_test_rows(spark):
    frame, _ = made_up_frame(spark, 20)
    got = input_importance(frame.where("split = 'train'"), {"day": made_up_model("day", 1)}).collect()
    assert len(got) == 41 and {(r["rows"], r["base_rmse"], r["held_rmse"]) for r in got} == {(0, None, None)}


def test_backtest_equals_sums_over_rows(spark):
    frame, data = made_up_frame(spark)
    models = {"day": made_up_model("day", 1), "week": made_up_model("week", 2)}
    groups, everyone = defaultdict(list), defaultdict(list)
    for model, ticker, split, y, x in scored(data, models, {"valid", "test"}):
        p = forward(model, x)
        signal = "Buy" if p >= 0.08 else "Hold" if p >= 0.02 else "Weak" if p >= -0.05 else "Avoid"
        groups[model.horizon, split, signal].append((ticker, p, y))
        everyone[model.horizon, split].append(y)
    got = {tuple(r[:3]): tuple(r[3:]) for r in signal_backtest(frame, models).collect()}
    assert set(got) == set(groups) and len(groups) > 6
    for key, rows in groups.items():
        n, mean = len(rows), lambda values: sum(values) / len(values)
        want = (n, len({t for t, *_ in rows}), mean([p for _, p, _ in rows]), mean([y for *_, y in rows]), sum(y > 0 for *_, y in rows) / n, mean(everyone[key[:2]]))
        assert got[key] == pytest.approx(want)


def test_gaps_are_the_missing_weekdays_between_bars(spark):
    days = {"A": ["2024-01-04", "2024-01-09", "2024-01-10"], "B": ["2024-01-05", "2024-01-08", "2024-01-13", "2024-01-16"], "C": ["2024-01-06", "2024-01-08"]}
    rows = [(t, dt.date.fromisoformat(d)) for t, ds in days.items() for d in ds]
    want = set()
    for ticker, found in days.items():
        found = [dt.date.fromisoformat(d) for d in found]
        for a, b in zip(found, found[1:]):
            between = [a + dt.timedelta(days=i) for i in range(1, (b - a).days) if (a + dt.timedelta(days=i)).weekday() < 5]
            if between:
                want.add((ticker, a, b, between[0], between[-1], len(between)))
    assert {tuple(r) for r in weekday_gaps(spark.createDataFrame(rows, "ticker string, date date")).collect()} == want


def test_outcomes_follow_the_bars_after_each_forecast(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=2 * i)
    bars = [("A", day(i), 100.0 + i * i) for i in range(8)] + [("B", day(0), 10.0), ("B", day(1), None), ("B", day(3), 8.0)]
    made = [("A", day(1), 0.5, -0.1), ("A2", day(0), 0.1, 0.1), ("B", day(0), 0.2, 0.2), ("C", day(0), None, None)]
    made += [("D", day(0), None, 0.3)]
    bars += [("D", day(0), 4.0), ("D", day(5), 5.0)]
    forecasts = spark.createDataFrame(made, "ticker string, start_date date, pred_day double, pred_week double")
    rows = forecast_outcomes(forecasts, spark.createDataFrame(bars, "ticker string, date date, close double"), ["day", "week"]).collect()
    got = {(r["ticker"], r["horizon"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 10
    assert got["A", "day"] == (day(1), 0.5, day(2), pytest.approx(104 / 101 - 1), pytest.approx(0.5 - 104 / 101 + 1), True)
    assert got["A", "week"] == (day(1), -0.1, day(6), pytest.approx(136 / 101 - 1), pytest.approx(-0.1 - 136 / 101 + 1), False)
    assert got["A2", "day"] == (day(0), 0.1, None, None, None, None)
    assert got["B", "day"] == (day(0), 0.2, day(1), None, None, None)
    assert got["D", "day"] == (day(0), None, day(5), 0.25, None, None)

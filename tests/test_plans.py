import datetime as dt

import numpy as np

from barcast.plans.features import build_features

BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double"


def _bars(spark, tickers=6, days=260, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(tickers):
        price = 100.0
        for i in range(days):
            price *= float(np.exp(rng.normal(0, 0.02)))
            rows.append((f"T{t}", dt.date(2020, 1, 1) + dt.timedelta(days=i), price, price * 1.01, price * 0.99, price,
                         float(rng.integers(0, 1000))))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shuffles_by_ticker_only_and_has_no_row_udf(spark):
    plan = _plan(build_features(_bars(spark)))
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(ticker") == 1
    python = next(line for line in plan.splitlines() if "FlatMapGroupsInArrow" in line)
    assert "return_1d" not in python.split("compute(", 1)[1].split(")")[0]  # only the bars' own columns go to Python
    assert "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "[ticker" in line.split("]", 1)[1] or "ticker#" in line, line


def test_features_ignore_row_order_and_partitioning(spark):
    bars = _bars(spark)
    a = build_features(bars).orderBy("ticker", "date").collect()
    b = build_features(bars.orderBy("close").repartition(11)).orderBy("ticker", "date").collect()
    assert a == b


def test_appending_later_bars_keeps_earlier_rows(spark):
    bars = _bars(spark, days=300)
    cut = dt.date(2020, 1, 1) + dt.timedelta(days=250)
    early = build_features(bars.where(bars.date < cut)).orderBy("ticker", "date").collect()
    full = build_features(bars).where(f"date < '{cut}'").orderBy("ticker", "date").collect()
    assert early == full

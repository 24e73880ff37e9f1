import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators import report
from barcast.operators.splits import date_splits, split_cutoffs


def test_target_dates_count_weekdays(spark):
    starts = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    df = spark.createDataFrame([(d,) for d in starts], "d date")
    got = df.select(*[report.add_weekdays(F.col("d"), h).alias(f"h{h}") for h in (1, 5, 21, 252)]).collect()
    for r in got:
        assert (r["h1"], r["h5"], r["h21"], r["h252"]) == (
            dt.date(2024, 1, 8), dt.date(2024, 1, 12), dt.date(2024, 2, 5), dt.date(2024, 12, 24)
        )
    xmas = spark.createDataFrame([(dt.date(2024, 12, 24),)], "d date")
    assert xmas.select(report.add_weekdays(F.col("d"), 1)).first()[0] == dt.date(2024, 12, 25)


def test_weekdays_through_counts_business_days(spark):
    import pandas as pd

    days = pd.date_range("2023-12-20", "2024-02-10").date
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = dict(df.select("d", report.weekdays_through(F.col("d")).alias("n")).collect())
    for a in days:
        for b in days:
            if a < b:
                want = sum(1 for x in pd.date_range(a, b)[1:] if x.weekday() < 5)
                assert got[b] - got[a] == want


def test_signal_labels(spark):
    values = [0.08, 0.0799, 0.02, 0.0199, -0.05, -0.0501, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(report.signal_label(F.col("p"))).collect()]
    assert got == ["Buy", "Hold", "Hold", "Weak", "Weak", "Avoid", "Insufficient Data", "Insufficient Data"]


def test_signal_source_rules(spark):
    df = spark.createDataFrame(
        [(0.10, None, None), (0.10, -0.04, None), (None, None, None)], "pred_day double, pred_week double, pred_month double"
    )
    dw = [r[0] for r in df.select(report.signal_label(report.signal_score(["day", "week"]))).collect()]
    assert dw == ["Buy", "Hold", "Insufficient Data"]
    dm = [r[0] for r in df.select(report.signal_label(report.signal_score(["day", "month"]))).collect()]
    assert dm[0] == "Insufficient Data"


@pytest.mark.parametrize("n,want", [(1, (0, 0, 1)), (10, (7, 1, 2)), (90, (62, 14, 14))])
def test_split_cutoffs_use_binary_doubles(spark, n, want):
    start = dt.date(2020, 1, 1)
    bars = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(n)], "date date")
    got = {r["split"]: r["dates"] for r in split_cutoffs(bars).collect()}
    assert (got["train"], got["valid"], got["test"]) == want
    splits = dict(date_splits(bars).select("date", "split").collect())
    order = [splits[start + dt.timedelta(days=i)] for i in range(n)]
    assert order == sorted(order, key=["train", "valid", "test"].index)


def test_report_family_is_consistent(spark, data_dir):
    import os

    from barcast.plans import jobs

    folder = os.path.join(data_dir, "sf0.001")
    rep = {r["ticker"]: r for r in jobs.forecast_latest(spark, folder).collect()}
    order = sorted(rep.values(), key=lambda r: (r["pred_month"] is None, -(r["pred_month"] or 0.0), r["ticker"]))
    assert [r["position"] for r in order] == list(range(1, len(rep) + 1))
    for r in rep.values():
        want = "Insufficient Data" if r["pred_month"] is None else (
            "Buy" if r["pred_month"] >= 0.08 else "Hold" if r["pred_month"] >= 0.02
            else "Weak" if r["pred_month"] >= -0.05 else "Avoid"
        )
        assert r["signal"] == want
    ranks = {r["ticker"]: r for r in jobs.rank_forecasts(spark, folder).collect()}
    assert all(ranks[t]["position"] == rep[t]["position"] and ranks[t]["key"] == rep[t]["pred_month"] for t in rep)
    top = jobs.top_forecasts(spark, folder).orderBy("position").collect()
    assert [r["ticker"] for r in top] == [r["ticker"] for r in order[:10]]
    series = sorted(jobs.forecast_series(spark, folder).collect(), key=lambda r: r["position"])
    present = [r for r in order if r["pred_month"] is not None]
    assert [(s["position"], s["ticker"]) for s in series] == [(i + 1, r["ticker"]) for i, r in enumerate(present)]
    counts = jobs.signal_counts(spark, folder).collect()
    assert sum(c["tickers"] for c in counts) == len(rep)
    assert abs(sum(c["share"] for c in counts) - 1.0) < 1e-12


def test_metric_queries_agree(spark, data_dir):
    import math
    import os

    from barcast.plans import jobs

    folder = os.path.join(data_dir, "sf0.001")
    ev = {r["horizon"]: r for r in jobs.evaluate_stored_models(spark, folder).collect()}
    counts = {r["horizon"]: r for r in jobs.split_row_counts(spark, folder).collect()}
    for h, r in ev.items():
        assert (r["train_rows"], r["valid_rows"], r["test_rows"]) == (
            counts[h]["train_rows"], counts[h]["valid_rows"], counts[h]["test_rows"]
        )
    hold = {r["split"]: r for r in jobs.holdout_metrics(spark, folder).collect()}
    for s in ("valid", "test"):
        assert hold[s]["rows"] == ev["month"][f"{s}_rows"]
        for m in ("mae", "rmse", "r2", "directional_accuracy"):
            a, b = hold[s][m], ev["month"][f"{s}_{m}"]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (s, m)

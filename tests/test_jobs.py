"""Jobs that keep their tables: what they write can be read back and equals what they return."""

import os

import pytest

from barcast.plans import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.load_bars, "bars"),
        (jobs.file_audit, "file_audit"),
        (jobs.rejected_dates, "rejected_dates"),
        (jobs.bad_values, "bad_values"),
        (jobs.duplicate_bar_keys, "duplicate_bar_keys"),
        (jobs.build_features, "features"),
        (jobs.modelling_table, "modelling_table"),
    ],
)
def test_written_table_equals_result(spark, data_dir, tmp_path, job, table):
    got = job(spark, os.path.join(data_dir, "sf0.001"), out=str(tmp_path))
    assert got.count() > 0 and _same(spark.read.parquet(str(tmp_path / table)).select(*got.columns), got)


def test_report_is_written_in_order(spark, data_dir, tmp_path):
    got = jobs.forecast_latest(spark, os.path.join(data_dir, "sf0.001"), out=str(tmp_path))
    written = spark.read.option("header", True).csv(str(tmp_path / "predictions.csv"))
    assert written.columns == got.columns and written.count() == got.count()
    assert sorted(r["position"] for r in spark.read.parquet(str(tmp_path / "top")).collect()) == list(range(1, 11))


def test_signals_follow_each_request(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.request_signals(spark, folder)
    accepted = {r["request_id"]: r["horizons"] for r in jobs.resolve_horizons(spark, folder).collect() if r["horizons"]}
    tickers = jobs.latest_bar(spark, folder).count()
    assert got.count() == len(accepted) * tickers
    report = {r["ticker"]: r for r in jobs.forecast_latest(spark, folder).collect()}
    for r in got.collect():
        names = accepted[r["request_id"]]
        if "month" in names or names in (["day"], ["week"]):
            want = report[r["ticker"]]["pred_month" if "month" in names else f"pred_{names[0]}"]
            assert r["score"] == want or abs(r["score"] - want) < 1e-12


def test_standardized_rows_compute_the_indicators_once(spark, data_dir):
    got = jobs.standardized_rows(spark, os.path.join(data_dir, "sf0.001"), "day")
    assert "FlatMapGroupsInArrow" not in got._jdf.queryExecution().executedPlan().toString()
    assert not got.isEmpty()

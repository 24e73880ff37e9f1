import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce
from barcast.sources import bars as bar_source
from barcast.sources import deliveries

FILES_SCHEMA = "file_id bigint, path string, landed_at timestamp, size_bytes bigint, header string"
LINES_SCHEMA = "line_id bigint, file_id bigint, line_no int, text string"


def _tables(spark, folder):
    files = spark.read.parquet(os.path.join(folder, "price_files.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "price_lines.parquet"))
    return files, lines


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-12 * max(1.0, abs(a))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_and_bars_match_row_by_row_rules(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    files, lines = _tables(spark, folder)
    pf, pl = files.toPandas(), lines.toPandas()
    pf = pf.astype(object).where(pf.notna(), None)
    want_audit, _ = bruteforce.audit_and_lines(pf, pl)
    got_audit = {r["path"]: r.asDict() for r in deliveries.file_audit(files, lines).collect()}
    assert set(got_audit) == {a["path"] for a in want_audit}
    for a in want_audit:
        g = got_audit[a["path"]]
        assert (g["file_id"], g["status"], g["missing_columns"], g["data_lines"], g["bars"]) == (
            a["file_id"], a["status"], a["missing_columns"], a["data_lines"], a["bars"]
        ), a["path"]

    want = {(r["ticker"], r["date"]): r for r in bruteforce.load_bars(pf, pl)}
    got = {(r["ticker"], r["date"]): r.asDict() for r in bar_source.load_bars(files, lines).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g["path"], g["line_no"]) == (w["path"], w["line_no"])
        for c in ("open", "high", "low", "close", "volume", "openint"):
            assert _close(g[c], w[c]), (key, c)


def _messy(spark):
    """A made-up delivery log covering each way a file can fail to load."""
    t0 = dt.datetime(2025, 1, 2, 9, 0)
    header = "Date,Open,High,Low,Close,Volume,OpenInt"
    files = [
        (1, "prices/aaa.us.txt", t0, 100, header),
        (2, "prices/bbb.txt", t0, 100, "Close,Date,Volume,Open,High,Low"),
        (3, "prices/zero.txt", t0, 0, None),
        (4, "prices/header.txt", t0, 40, header),
        (5, "prices/cols.txt", t0, 50, "Date,Open,High,Close"),
        (6, "prices/newline.txt", t0, 3, ""),
        (7, "prices/ragged.txt", t0, 90, header),
        (8, "prices/ddd.csv", t0, 60, header),
        (9, "prices/sub/eee.txt", t0, 60, header),
        (10, "prices/straße.txt", t0, 60, "﻿" + header),
        (11, "prices/aaa.us.txt", t0 - dt.timedelta(days=1), 80, header),
        (12, "prices/aaa.b.txt", t0, 60, header),
    ]
    lines = [
        (101, 1, 2, "2024-01-03,10.5,11.2,10.4,11.0,1500,0"),
        (102, 1, 3, "2024-01-02,10.0,10.6,9.8,10.5,1200,0"),
        (103, 1, 4, "junk,1,1,1,1,1,0"),
        (104, 1, 5, "2024-02-30,1,1,1,1,1,0"),
        (105, 1, 6, "2024-01-04,NaN,inf,abc,,1200.0"),
        (106, 1, 7, ""),
        (201, 2, 2, "20.0,2024-01-02,300,19.0,21.0,18.5"),
        (401, 4, 2, ""),
        (501, 5, 2, "2024-01-02,1,1,1"),
        (601, 6, 2, ""),
        (602, 6, 3, ""),
        (701, 7, 2, "2024-01-02,1,1,1,1,1,0"),
        (702, 7, 3, "2024-01-03,1,1,1,1,1,0,extra"),
        (801, 8, 2, "2024-01-02,1,1,1,1,1,0"),
        (901, 9, 2, "2024-01-02,1,1,1,1,1,0"),
        (1001, 10, 2, "2024-01-02,5,5,5,5,5,0"),
        (1101, 11, 2, "2024-01-02,99,99,99,99,99,0"),
        (1201, 12, 2, "2024-01-02,7,7,7,7,7,0"),
        (1202, 12, 3, "2024-01-05,7,7,7,7,7"),
    ]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def test_messy_folder_statuses(spark):
    files, lines = _messy(spark)
    audit = {r["path"]: r for r in deliveries.file_audit(files, lines).collect()}
    assert set(audit) == {
        "prices/aaa.us.txt", "prices/bbb.txt", "prices/zero.txt", "prices/header.txt", "prices/cols.txt",
        "prices/newline.txt", "prices/ragged.txt", "prices/straße.txt", "prices/aaa.b.txt",
    }
    assert audit["prices/aaa.us.txt"]["file_id"] == 1
    assert audit["prices/aaa.us.txt"]["status"] == "loaded"
    assert audit["prices/aaa.us.txt"]["data_lines"] == 5
    assert audit["prices/aaa.us.txt"]["bars"] == 3
    assert audit["prices/zero.txt"]["status"] == "empty"
    assert audit["prices/header.txt"]["status"] == "blank"
    assert audit["prices/cols.txt"]["status"] == "missing_columns"
    assert audit["prices/cols.txt"]["missing_columns"] == ["Low", "Volume"]
    assert audit["prices/newline.txt"]["status"] == "unreadable"
    assert audit["prices/ragged.txt"]["status"] == "bad"
    assert audit["prices/straße.txt"]["status"] == "loaded"


def test_messy_folder_bars(spark):
    files, lines = _messy(spark)
    bars = {(r["ticker"], r["date"]): r for r in bar_source.load_bars(files, lines).collect()}
    assert ("STRASSE", dt.date(2024, 1, 2)) in bars
    bbb = bars[("BBB", dt.date(2024, 1, 2))]
    assert (bbb["open"], bbb["close"], bbb["volume"], bbb["openint"]) == (19.0, 20.0, 300.0, None)
    # aaa.b.txt sorts before aaa.us.txt, so it wins the shared key; the older aaa.us.txt version is not live.
    aaa = bars[("AAA", dt.date(2024, 1, 2))]
    assert (aaa["path"], aaa["close"]) == ("prices/aaa.b.txt", 7.0)
    bad = bars[("AAA", dt.date(2024, 1, 4))]
    assert bad["path"] == "prices/aaa.us.txt"
    assert (bad["open"], bad["high"], bad["low"], bad["close"], bad["volume"]) == (None, None, None, None, 1200.0)
    assert ("AAA", dt.date(2024, 2, 29)) not in bars
    rejected = bar_source.rejected_dates(files, lines).select("date_text").collect()
    assert sorted(r[0] for r in rejected) == ["2024-02-30", "junk"]
    bad_values = {(r["column"], r["value"]) for r in bar_source.bad_values(files, lines).collect()}
    assert bad_values == {("Open", "NaN"), ("High", "inf"), ("Low", "abc")}
    dups = bar_source.duplicate_bar_keys(files, lines).collect()
    assert [(d["ticker"], d["candidates"], d["paths"], d["distinct_rows"], d["kept_path"]) for d in dups] == [
        ("AAA", 2, ["prices/aaa.b.txt", "prices/aaa.us.txt"], 2, "prices/aaa.b.txt")
    ]


def test_current_files_and_tickers(spark):
    files, _ = _messy(spark)
    current = {r["path"]: r for r in deliveries.current_files(files).collect()}
    assert current["prices/aaa.us.txt"]["versions"] == 2
    assert current["prices/aaa.us.txt"]["file_id"] == 1
    assert not current["prices/ddd.csv"]["listed"]
    assert not current["prices/sub/eee.txt"]["listed"]
    tickers = {r["path"]: (r["ticker"], r["shared"]) for r in deliveries.ticker_from_filename(files).collect()}
    assert tickers["prices/aaa.b.txt"] == ("AAA", 2)
    assert tickers["prices/straße.txt"] == ("STRASSE", 1)


def test_no_loadable_file_is_an_error(spark):
    files, lines = _messy(spark)
    only_bad = files.where(F.col("path").isin("prices/zero.txt", "prices/cols.txt"))
    with pytest.raises(ValueError):
        bar_source.require_loaded_files(deliveries.file_audit(only_bad, lines))


def test_reading_a_real_folder(spark, tmp_path):
    """A made-up delivery folder written as files, read with the folder source."""
    from barcast.sources.folder import read_price_folder

    d = tmp_path / "prices"
    d.mkdir()
    (d / "aaa.us.txt").write_text(
        "Date,Open,High,Low,Close,Volume,OpenInt\n2024-01-03,10.5,11.2,10.4,11.0,1500,0\n"
        "2024-01-02,10.0,10.6,9.8,10.5,1200,0\n"
    )
    (d / "bbb.txt").write_text("Close,Date,Volume,Open,High,Low\r\n20.0,2024-01-02,300,19.0,21.0,18.5\r\n")
    (d / "zero.txt").write_text("")
    (d / "header.txt").write_text("Date,Open,High,Low,Close,Volume\n")
    (d / "newline.txt").write_text("\n\n\n")
    (d / "cols.txt").write_text("Date,Open,High,Close\n2024-01-02,1,1,1\n")
    (d / "ragged.txt").write_text("Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,1,1\n2024-01-03,1,1,1,1,1,9\n")
    (d / "ddd.csv").write_text("Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,1,1\n")
    (d / "sub").mkdir()
    (d / "sub" / "eee.txt").write_text("Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,1,1\n")
    files, lines = read_price_folder(spark, str(d))
    audit = {r["path"]: r["status"] for r in deliveries.file_audit(files, lines).collect()}
    assert audit == {
        "prices/aaa.us.txt": "loaded",
        "prices/bbb.txt": "loaded",
        "prices/zero.txt": "empty",
        "prices/header.txt": "blank",
        "prices/newline.txt": "unreadable",
        "prices/cols.txt": "missing_columns",
        "prices/ragged.txt": "bad",
    }
    bars = {(r["ticker"], str(r["date"])): r for r in bar_source.load_bars(files, lines).collect()}
    assert sorted(bars) == [("AAA", "2024-01-02"), ("AAA", "2024-01-03"), ("BBB", "2024-01-02")]
    assert bars[("BBB", "2024-01-02")]["low"] == 18.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_load_summary_within_bounds(spark, data_dir, scale):
    files, lines = _tables(spark, os.path.join(data_dir, scale))
    bars = bar_source.load_bars(files, lines)
    counts = sorted(r[1] for r in bars.groupBy("ticker").count().collect())
    got = bar_source.approx_load_summary(bars).first()
    n = len(counts)
    assert got["bars"] == sum(counts)
    assert abs(got["tickers_approx"] - n) <= 0.02 * n
    for q, value in ((0.5, got["median_bars_approx"]), (0.9, got["p90_bars_approx"])):
        exact_rank = q * n
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_a_load_keeps_only_what_its_tables_need(spark):
    files = spark.createDataFrame(
        [(1, "prices/aaa.us.txt", dt.datetime(2025, 1, 2), 90, "Date,Open,High,Low,Close,Volume")], FILES_SCHEMA
    )
    texts = ["2024-01-02,1,2,1,2,10", "junk,1,2,1,2,10"]  # made up, the second without a real day
    lines = spark.createDataFrame([(i, 1, i, text) for i, text in enumerate(texts, 2)], LINES_SCHEMA)
    kept = bar_source.lines_to_keep(bar_source.plan_load(files, lines).lines)
    assert not [c for c in kept.columns if c.startswith("raw_")]
    assert {(r["line_no"], r["text"], r["date_text"]) for r in kept.collect()} == {(2, None, None), (3, texts[1], "junk")}

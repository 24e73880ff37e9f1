"""Extra vendor columns and files read from bytes; all file contents are made up for the test."""

import datetime as dt
import os

import pytest

from barcast.plans import jobs
from barcast.sources.bars import load_bars
from barcast.sources.deliveries import file_audit
from barcast.sources.extras import bars_with_extras
from barcast.sources.folder import decode_files

HEAD = "Date,Open,High,Low,Close,Volume"


def tables(spark, files):
    return decode_files(
        spark.createDataFrame([(p, dt.datetime(2025, 1, 2), c) for p, c in files.items()], "path string, landed_at timestamp, content binary")
    )


def test_extra_columns_follow_their_bars(spark):
    files = {
        "prices/a.txt": f"{HEAD},Note,Close,Note\n2024-01-02,1,2,1,2,9,hello,7,\n2024-01-03,1,2,1,2,9\n",
        "prices/b.x.txt": f"Adj Close,{HEAD},OpenInt\n1.5,2024-01-02,1,2,1,2,9,0\n",
        "prices/b.a.txt": f"{HEAD}\n2024-01-02,3,3,3,3,3\n",  # wins the key of b.x.txt
        "prices/c.txt": f"﻿{HEAD},open\n2024-01-02,1,2,1,2,9, x \njunk,1,2,1,2,9,y\n",
    }
    rows = bars_with_extras(*tables(spark, {p: t.encode() for p, t in files.items()}))
    got = {(r["ticker"], str(r["date"])): r["extra_fields"] and {tuple(f) for f in r["extra_fields"]} for r in rows.collect()}
    assert got == {
        ("A", "2024-01-02"): {("Note", "hello"), ("Close.1", "7"), ("Note.1", None)},
        ("A", "2024-01-03"): {("Note", None), ("Close.1", None), ("Note.1", None)},
        ("B", "2024-01-02"): None,
        ("C", "2024-01-02"): {("open", " x ")},
    }


def test_written_bar_table_keeps_extra_columns(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    rows = jobs.extra_fields(spark, folder, out=str(tmp_path))
    bars = spark.read.parquet(str(tmp_path / "bars"))
    assert rows.count() == sum(len(r[0]) for r in bars.where("extra_fields is not null").select("extra_fields").collect()) > 0
    assert bars.count() == jobs.bars_of(spark, folder).count()


def test_files_that_are_not_text_are_skipped_and_listed(spark, tmp_path):
    good = f"{HEAD}\r\n2024-01-02,1,2,1,2,9\r\n\r\n".encode()
    files = {
        "prices/a.txt": good,
        "prices/b.txt": good.decode().encode("utf-16"),
        "prices/c.txt": b"",
        "prices/d.a.txt": f"{HEAD}\n2024-01-02,1,1,1,1,caf\xe9\n".encode("latin-1"),
        "prices/d.b.txt": good,  # takes the key that the unreadable file would have won
    }
    raw = spark.createDataFrame([(p, dt.datetime(2025, 1, 2), c) for p, c in files.items()], "path string, landed_at timestamp, content binary")
    got = {(r["ticker"], r["path"], r["line_no"], r["volume"]) for r in jobs.load_raw_files(spark, raw, str(tmp_path)).collect()}
    assert got == {("A", "prices/a.txt", 2, 9.0), ("D", "prices/d.b.txt", 2, 9.0)}
    audit = {r["path"]: r["status"] for r in spark.read.parquet(str(tmp_path / "file_audit")).collect()}
    assert audit == {"prices/a.txt": "loaded", "prices/b.txt": "bad", "prices/c.txt": "empty", "prices/d.a.txt": "bad", "prices/d.b.txt": "loaded"}
    with pytest.raises(ValueError):
        jobs.load_raw_files(spark, raw.where("path like '%b.txt' and path not like '%d%'"), str(tmp_path / "none"))


def test_price_lines_are_not_moved_before_their_files_are_known(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    files, lines = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("price_files", "price_lines"))
    for frame in (load_bars(files, lines), file_audit(files, lines)):
        plan = frame._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(i for i, line in enumerate(plan) if "price_lines.parquet" in line)
        indent = lambda line: len(line) - len(line.lstrip(" :+-"))
        above, depth = [], indent(plan[scan])
        for line in reversed(plan[:scan]):
            if indent(line) < depth:
                above.append(line)
                depth = indent(line)
        join = next(i for i, line in enumerate(above) if "Join" in line)
        assert not any("Exchange" in line for line in above[:join])

"""Training rows, their scaling and the loader's headline numbers, worked out by hand or with NumPy."""

import datetime as dt

import numpy as np
import pytest
from barcast.plans import jobs
from barcast.sources.folder import decode_files

HEAD = "Date,Open,High,Low,Close,Volume"


def complete(data, splits):
    """Rows of the made-up frame that have every input and the day's target, as NumPy inputs and keys."""
    rows = [r for r in data if r[2] in splits and r[3] is not None and None not in r[5:]]
    return np.array([r[5:] for r in rows]), [(r[0], r[1], r[2], r[3]) for r in rows]


def test_summary_and_latest_bars_of_a_small_folder(spark, tmp_path):
    files = {
        "prices/a.txt": f"{HEAD}\n2024-01-02,1,2,1,2,9\n2024-01-04,5,6,4,,7\n2024-01-03,3,3,3,3,3\n",
        "prices/b.txt": f"{HEAD}\n2024-01-01,1,1,1,1,1\njunk,1,1,1,1,1\n2024-01-01,2,2,2,2,2\n",
        "prices/c.txt": "",
        "prices/d.txt": "Date,Open\n2024-01-09,1\n",
    }
    raw = spark.createDataFrame([(p, dt.datetime(2025, 1, 2), t.encode()) for p, t in files.items()], "path string, landed_at timestamp, content binary")
    for name, table in zip(("price_files", "price_lines"), decode_files(raw)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    summary = jobs.load_summary(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in summary] == [(4, 2, 2, 2, dt.date(2024, 1, 1), dt.date(2024, 1, 4))]
    assert {tuple(r) for r in jobs.latest_bar(spark, str(tmp_path)).collect()} == {
        ("A", dt.date(2024, 1, 4), 5.0, 6.0, 4.0, None, 7.0, 3),
        ("B", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
    }

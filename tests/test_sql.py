import math
import os

import duckdb
import pytest

from barcast.plans import jobs
from barcast.sql import ORACLES


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for table in ("price_files", "price_lines", "models", "run_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(ORACLES[name])
    cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(want)
    key = lambda r: tuple(
        (x is None, "" if x is None else (0.0 if isinstance(x, float) else x)) for x in r
    )
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)

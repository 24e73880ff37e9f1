"""Repeated lines, compared with a plain pass over the documents by ascending id."""

import random

import pytest

from barcast.llm.line_dedup import LineRuns, drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
SMALL = {c: chr(c + 32) for c in range(65, 91)}


def plain(rows, min_chars=10):
    first, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(SMALL) for line in lines]
        kept = [
            line for line, key in zip(lines, keys)
            if doc_id is None or len(key) < min_chars or first.setdefault(key, doc_id) == doc_id
        ]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def rows_of(frame):
    return sorted(map(tuple, frame.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)


@pytest.mark.parametrize("batches", [1, 5])
def test_equals_a_plain_pass(spark, batches):
    pick = random.Random(5)
    pool = [f"line number {i} of the pool" for i in range(40)] + ["short", "", "\t", "ÄRGER und ärger", "äRGER UND ärger", "exact ten!"]
    rows = [
        (i * 3, "\n".join(pick.choice(pool).upper() if pick.random() < 0.2 else f" {pick.choice(pool)}\r" for _ in range(pick.randrange(8))))
        for i in range(120)
    ]
    rows += [(None, "line number 1 of the pool"), (1, None), (4, ""), (5, "\n".join(["a very common line"] * 3000 + ["end of it all"]))]
    rows += [(1000 + i, "a very common line\nkept") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as line", "2 as version", "3 as dropped")
    assert rows_of(drop_repeated_lines(docs, batches=batches)) == plain(rows)


def test_rows_with_one_id_are_one_document(spark):
    rows = [(7, "the same long line\nx"), (7, "the same long line\nx"), (7, "the same long line\ny"), (8, "the same long line")]
    got = rows_of(drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), batches=2))
    assert [(r[0], r[3]) for r in got] == [(7, 0), (7, 0), (7, 0), (8, 1)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_full_levels_are_merged_and_stay_complete(spark):
    runs = LineRuns(spark, fanout=2)
    try:
        for number in range(5):
            new = runs.add(spark.createDataFrame([(h, h, number) for h in range(number + 3)], "high bigint, low bigint, doc_id bigint"))
            assert {r["high"] for r in new.collect()} == ({0, 1, 2} if number == 0 else {number + 2})
            runs.compact()
        assert [len(level) for level in runs.levels] == [1, 0, 1]
    finally:
        runs.close()


def test_main_path_runs_no_python(spark):
    plan = drop_repeated_lines(spark.createDataFrame([(1, "a long enough line")], "doc_id bigint, text string"))
    assert "Python" not in plan._jdf.queryExecution().toString()

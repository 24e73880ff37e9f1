"""Personal data against the plain expressions, and the bootstrap. All addresses and numbers are made up."""

import random
import re

from barcast.llm.queries import personal_data_spans
from barcast.llm.personal_data import KINDS, find_personal_data, format_spans, redact, redact_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for rank, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = kind == "email" or (kind == "phone" and 9 <= len(digits) <= 15)
            ok |= kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
            if kind == "card" and 13 <= len(digits) <= 19:
                ok = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1])) % 10 == 0
            if ok:
                out.append((rank, *m.span()))
    return out


def test_formats_equal_plain_expressions():
    pick = random.Random(6)
    parts = ["a", "B.", "@", "x@y.z", ".", "1", "22", "255", "256.", "0.0.0.1", " ", "-", "+", "+1 (20) ", "4111111111111111", "é", "\n", "%"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert format_spans(text)[0] == plain_spans(text), text


def test_unseen_identifiers_follow_known_ones(spark):
    rows = [(i, f"Text {i}. Direct line +49 30 5550{i:04d} today", "clash") for i in range(12)]
    rows += [(50, "Direct line 030-555-0199 today", ""), (51, "Version number 030-555-0199", ""), (52, None, ""), (53, "", "")]
    rows += [(54, "a" * 200_000 + "1" * 100_000, ""), rows[0], (None, rows[1][1], "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    got = find_personal_data(df).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in got}
    assert found[50] == ([], [(3, 12, 24)]) and found[51] == found[52] == found[53] == found[54] == ([], [])
    assert found[3] == (plain_spans(rows[3][1]),) * 2 == found[3]
    clean = {r.doc_id: r.text for r in redact_personal_data(df).collect()}
    assert clean[50] == "Direct line [phone] today" and clean[51] == rows[13][1] and clean[52] is None
    assert find_personal_data(df.limit(0)).count() == 0 and redact_personal_data(df.limit(0)).count() == 0


def test_identifiers_behind_patterns_learnt_from_found_ones(spark):
    texts = [f"Direct line +49 30 5550{i:04d} today" for i in range(12)]
    texts += [f"{words} 030-555-010{i}" for i in range(3) for words in ("Direct line", "Please call")]
    texts += ["Please call 030-555-0199"] + [f"Part number 77-31-{i}00" for i in range(9)]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in got}
    assert spans[18] == [(3, 12, 24)] and spans[13] == [(3, 12, 24)]
    assert not any(spans[i] for i in range(19, 28))


def test_redact_overlaps():
    assert redact("mail a@b.cd or 10.0.0.1!", [(3, 15, 20)]) == "mail [email] or [ip]!"


def test_counts_are_per_kind(spark, tmp_path):
    rows = [(1, "a@b.org, c@d.org, 10.0.0.1 and 4111 1111 1111 1111"), (2, "+49 30 55501234 or 10.0.0.2, 10.0.0.3"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = personal_data_spans(spark, str(tmp_path)).select("doc_id", *[f"n_{k}" for k in KINDS]).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, 1, 0), (2, 0, 2, 0, 1), (3, 0, 0, 0, 0)]

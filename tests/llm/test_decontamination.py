"""Benchmark hits against a brute-force search for every window."""

import random
import re

from barcast.llm import decontamination
from barcast.llm.decontamination import benchmark_hits, is_contaminated

DOCS = "doc_id bigint, text string, items string, row int"
ITEMS = "item_id bigint, text string, shard int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    out = []
    for doc, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for item, passage, *_ in items:
            w = words(passage)
            for k in range(max(bool(w), len(w) - size + 1)):
                window = w[k : k + size]
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(item)
        out.append((doc, len(own), len(hit), sorted(found - {None})))
    return sorted(out, key=str)


def test_hits_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)  # several blocks
    pick = random.Random(9)
    vocabulary = ["the", "of", "Étude", "x1", "sea", "a", "b"] + [f"v{i}" for i in range(40)]
    text = lambda k: " ".join(pick.choices(vocabulary, k=k))
    items = [(i, text(pick.randint(14, 40)), 0) for i in range(12)]
    items += [(20, "v1, v2! V3", 0), (21, None, 0), (22, "", 0), (23, "...", 0), (None, text(20), 0), items[0]]
    docs = []
    for i in range(40):
        passage = words(pick.choice(items)[1])
        at = pick.randint(0, max(0, len(passage) - 15))
        docs.append((i, f"{text(pick.randint(0, 60))}; {'-'.join(passage[at : at + 16]).upper().replace('É', 'é')}. {text(9)}", "clash", 1))
    docs += [(50, None, "", 1), (51, "", "", 1), (52, "v1 v2", "", 1), (53, "v3", "", 1), (None, items[1][1], "", 1), docs[0]]
    docs += [(54, "sea " * 50000 + items[2][1], "", 1)]
    got = benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    want = brute_force([d for d in docs if d[0] != 54], items, 13)
    assert sorted((tuple(r) for r in got if r.doc_id != 54), key=str) == want
    long = next(r for r in got if r.doc_id == 54)
    assert long.n_hit == len(words(items[2][1])) and long["items"] == [2]


def test_near_matches_and_rule(spark):
    docs = spark.createDataFrame([(1, "gamma x alpha y beta"), (2, "alpha x x x x x beta gamma")], "doc_id bigint, text string")
    items = spark.createDataFrame([(5, "alpha beta gamma")], "item_id bigint, text string")
    assert {r.doc_id: r["items"] for r in benchmark_hits(docs, items, near=4).collect()} == {1: [5], 2: []}
    rule = spark.createDataFrame([(0, 0), (20, 1), (21, 1)], "n_words bigint, n_hit bigint")
    assert [r[0] for r in rule.select(is_contaminated(5)).collect()] == [False, True, False]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a b", "", 0)], DOCS)
    assert benchmark_hits(docs, items).count() == 0
    assert [tuple(r) for r in benchmark_hits(some, items).collect()] == [(1, 2, 0, [])]

"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from barcast.llm.near_dedup import near_duplicates

SCHEMA = "doc_id bigint, text string, n_shingles string, component string"


def brute_force(rows, words, percent):
    sets = []
    for _, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group[root(i)] = root(j)
    ids = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            ids[root(i)] = min(ids.get(root(i), row[0]), row[0])
    return sorted(
        ((r[0], len(sets[i]), ids.get(root(i)), r[0] == ids.get(root(i))) for i, r in enumerate(rows)), key=str
    )


def made_rows():
    """Random words: groups of exact, edited and re-cased copies, short and odd texts."""
    pick = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(40, 160))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split()
        for edits in range(pick.randint(1, 5)):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    base = texts[0].split() * 3
    for i in range(120):  # one group larger than a leaf, every member different
        copy = list(base)
        copy[i % len(copy)] = f"x{i}"
        texts.append("\n".join(copy))
    texts += [texts[3].upper().replace("É", "é"), texts[3], texts[4], texts[4], None, None, "", "  \t", "a", "A ", "a b", "b a", "w " * 30000]
    rows = [(i * 3 % 1009, t, "clash", "clash") for i, t in enumerate(texts)]
    return rows + rows[5:9]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, words, percent)


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "", ""), (7, "a b c d e f", "", ""), (None, None, "", "")]
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 7, False), (7, 7, True), (None, None, True)}


def test_crowd_of_graded_copies_matches_brute_force(spark, monkeypatch):
    """Edited copies of one text, from close to barely alike, with nodes cut into many blocks."""
    monkeypatch.setattr("barcast.llm.near_dedup.BLOCK", 4000)
    draw = random.Random(5)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    rows = []
    for i in range(240):
        edits = {draw.randrange(150) for _ in range(draw.choice((0, 1, 2, 3, 5, 8, 12)))}
        rows.append((i, " ".join(f"x{draw.random()}" if k in edits else w for k, w in enumerate(base))))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=3, percent=85)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(rows, 3, 85)

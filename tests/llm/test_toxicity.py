"""Toxicity on made-up texts: held-out accuracy, also on misspelt insults the model never saw."""

import random

from barcast.llm.toxicity import fit, scorer


def test_held_out_and_misspelt(spark):
    pick = random.Random(4)
    plain = [f"{a}{b}" for a in ("mor", "tal", "ven", "sil", "dro") for b in ("an", "ic", "ost", "ule", "e")]
    bad = ["grumblesnout", "wretchface", "dunderhead"]  # invented insults for this test
    docs, labels = [], []
    for i in range(600):
        words, toxic = pick.choices(plain, k=pick.randint(30, 200)), int(i % 5 == 0)
        if toxic:
            for _ in range(1 + len(words) // 50):
                words[pick.randrange(len(words))] = pick.choice(bad)
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, toxic))
    labels += [(0, None), (None, 1), (9999, 1)]
    docs_df = spark.createDataFrame(docs, "doc_id bigint, text string, toxic string")
    model = fit(docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int").where("doc_id < 400 or doc_id is null"))
    rows = [d for d in docs if d[0] >= 400]
    rows += [(10_000, " ".join([*plain, "grumblesnoutz"]), ""), (10_001, "Ven Sil DUNDERHEADS talic morost", ""), (10_002, None, ""), (10_003, "", ""), (10_004, "silic " * 50000, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    got = {r.doc_id: r.s for r in df.select("doc_id", scorer(spark, model)("text").alias("s")).collect()}
    assert sum((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) >= 190
    assert got[10_000] > 0.5 and got[10_001] > 0.5 and max(got[10_002], got[10_003], got[10_004]) < 0.5


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some words", "")], "doc_id bigint, text string, toxic string")
    model = fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert docs.select(scorer(spark, model)("text")).first()[0] < 0.5
    assert docs.limit(0).select(scorer(spark, model)("text")).count() == 0

"""The whole pipeline over a small folder of made-up tables."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(12)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "lo")]
    text = lambda k: " ".join(pick.choices(vocabulary, k=k))
    passage = text(30)
    rows = [(i, text(90)) for i in range(80)]
    rows += [(100 + i, f"{text(60)} grumblesnout {text(9)} grumblesnout") for i in range(40)]  # an invented insult
    rows += [(200, rows[5][1]), (201, rows[6][1] + " extra"), (202, f"{text(20)} {passage}"), (203, None), (204, "Write to x@y.example")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = [(i, 1, int(i >= 100)) for i in [*range(70), *range(100, 130)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {*range(80), 203, 204}

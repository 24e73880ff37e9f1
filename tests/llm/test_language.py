"""Language identification: held-out accuracy on sentences made from common words."""

import random

from barcast.llm.language import fit, identify

WORDS = {
    "en": "the of and to in is that it was for on are with they this have from which would there their",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch wird",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas plus avec ce être",
}


def test_held_out_accuracy(spark):
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices(WORDS[lang].split(), k=pick.randint(20, 150))), lang) for i, lang in enumerate(["en", "de", "fr"] * 80)]
    train = spark.createDataFrame(rows[:150] + [(900, None, "en"), (901, "x", None)], "doc_id bigint, text string, lang string")
    model = fit(train)
    assert model.languages == ["de", "en", "fr"]
    odd = [(1000, None, ""), (1001, "", ""), (1002, "12 ... 7", ""), (1003, "the of and " * 30000, ""), (None, "that it was", "")]
    got = identify(spark.createDataFrame(rows[150:] + odd, "doc_id bigint, text string, score string"), model).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert sum(found[i][0] == lang for i, _, lang in rows[150:]) >= 86
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0) and found[1003][0] == "en" and None in found
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id bigint, text string, lang string")
    assert identify(docs, fit(docs)).first().lang_pred == "und"
    assert identify(docs.limit(0), fit(docs)).count() == 0


def test_signs_and_fractions_are_no_letters():
    import pyarrow as pa

    from barcast.llm.language import predict, train

    model = train(["the sea was calm"] * 4 + ["la mer est calme"] * 4, ["en"] * 4 + ["fr"] * 4)
    assert predict(pa.array(["½ ① 2²", "_ 7 !", "a"]), model)[0][:2] == ["und", "und"]

import time

import numpy as np
from pyspark.sql import functions as F

from barcast.constants import FEATURE_COLUMNS, INPUT_COLUMNS
from barcast.operators.scoring import MODEL_SCHEMA, StoredModel, model_table_check, prediction


def _identity_model(feature: str) -> StoredModel:
    """A fixed-weight network computing relu(x) - relu(-x) = x for one input."""
    sizes = (41, 32, 16, 1)
    i = list(FEATURE_COLUMNS).index(feature)
    w0 = np.zeros((41, 32)); w0[i, 0], w0[i, 1] = 1.0, -1.0
    w1 = np.zeros((32, 16)); w1[0, 0], w1[1, 1] = 1.0, 1.0
    w2 = np.zeros((16, 1)); w2[0, 0], w2[1, 0] = 1.0, -1.0
    return StoredModel("day", "target_day", tuple(FEATURE_COLUMNS), np.zeros(41), np.ones(41), sizes,
                       (w0, w1, w2), (np.zeros(32), np.zeros(16), np.zeros(1)))


def test_fixed_weight_model_scores_its_input(spark):
    model = _identity_model("return_1d")
    rng = np.random.default_rng(1)
    rows = [tuple(float(v) for v in rng.normal(size=41)) for _ in range(50)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in INPUT_COLUMNS))
    got = df.select("return_1d", prediction(model).alias("p")).collect()
    assert all(abs(r["return_1d"] - r["p"]) < 1e-12 for r in got)


def test_model_table_check_codes(spark):
    good = _identity_model("return_1d").as_row()
    bad = dict(good, horizon="week", target_column="target_day", scale=[0.0] + good["scale"][1:])
    shape = dict(good, horizon="month", target_column="target_month", weights=[good["weights"][0][:-1]] + good["weights"][1:])
    names = dict(good, horizon="year", target_column="target_year", feature_columns=["x"] + good["feature_columns"][1:])
    df = spark.createDataFrame([good, bad, shape, names], MODEL_SCHEMA)
    got = {r["horizon"]: (r["ok"], r["problems"]) for r in model_table_check(df).collect()}
    assert got["day"] == (True, [])
    assert got["week"] == (False, ["scaler", "target"])
    assert got["month"] == (False, ["weight_shape"])
    assert got["year"] == (False, ["features"])


def test_combined_scoring_matches_single_models(spark):
    from barcast.operators.scoring import predictions

    rng = np.random.default_rng(9)
    order = list(FEATURE_COLUMNS)
    rng.shuffle(order)
    sizes = (41, 32, 16, 1)
    shuffled = StoredModel(
        "week", "target_week", tuple(order), rng.normal(size=41), rng.uniform(0.5, 2.0, 41), sizes,
        tuple(rng.normal(size=(a, b)) for a, b in zip(sizes[:-1], sizes[1:])),
        tuple(rng.normal(size=b) for b in sizes[1:]),
    )
    models = {"day": _identity_model("return_1d"), "week": shuffled}
    rows = [tuple(float(v) for v in rng.normal(size=41)) for _ in range(200)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in INPUT_COLUMNS))
    got = df.select(
        predictions(models).alias("all"), prediction(models["day"]).alias("d"), prediction(shuffled).alias("w")
    ).collect()
    for r in got:
        assert abs(r["all"]["day"] - r["d"]) < 1e-12
        assert abs(r["all"]["week"] - r["w"]) < 1e-9 * max(1.0, abs(r["w"]))

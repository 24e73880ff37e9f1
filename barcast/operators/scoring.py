"""Stored regressors: the model table layout, validation, and vectorised scoring.

A model is one row of the model table (one per horizon): input names in the order the network
takes them, per-input mean and scale, layer sizes, and per-layer weights and biases (entry k holds
``in*out`` weights, index ``i*out + j`` joining input i to unit j). Hidden layers use ReLU, the output
is linear. A model is about 1,900 numbers, so it is read to the driver and shipped to the scoring
tasks inside the Arrow-batched scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.constants import FEATURE_COLUMNS, INPUT_COLUMNS

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("horizon", T.StringType(), False),
        T.StructField("target_column", T.StringType(), False),
        T.StructField("feature_columns", T.ArrayType(T.StringType()), False),
        T.StructField("mean", T.ArrayType(T.DoubleType()), False),
        T.StructField("scale", T.ArrayType(T.DoubleType()), False),
        T.StructField("layer_sizes", T.ArrayType(T.IntegerType()), False),
        T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType())), False),
        T.StructField("biases", T.ArrayType(T.ArrayType(T.DoubleType())), False),
    ]
)

#: Rows of one matrix product in scoring.
BLOCK_ROWS = 256

_RAW = {c: c.lower() for c in FEATURE_COLUMNS[:5]}


def input_column(name: str) -> str:
    """Feature-table column for a stored input name; capitalised Open ... Volume mean open ... volume."""
    return _RAW.get(name, name)


@dataclass(frozen=True)
class StoredModel:
    horizon: str
    target_column: str
    feature_columns: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray
    layer_sizes: tuple[int, ...]
    weights: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]

    @staticmethod
    def from_row(row) -> "StoredModel":
        sizes = tuple(int(s) for s in row["layer_sizes"])
        weights = tuple(
            np.asarray(w, dtype="float64").reshape(sizes[k], sizes[k + 1]) for k, w in enumerate(row["weights"])
        )
        return StoredModel(
            horizon=row["horizon"],
            target_column=row["target_column"],
            feature_columns=tuple(row["feature_columns"]),
            mean=np.asarray(row["mean"], dtype="float64"),
            scale=np.asarray(row["scale"], dtype="float64"),
            layer_sizes=sizes,
            weights=weights,
            biases=tuple(np.asarray(b, dtype="float64") for b in row["biases"]),
        )

    def as_row(self) -> dict:
        return {
            "horizon": self.horizon,
            "target_column": self.target_column,
            "feature_columns": list(self.feature_columns),
            "mean": [float(v) for v in self.mean],
            "scale": [float(v) for v in self.scale],
            "layer_sizes": [int(s) for s in self.layer_sizes],
            "weights": [[float(v) for v in w.reshape(-1)] for w in self.weights],
            "biases": [[float(v) for v in b] for b in self.biases],
        }

    def input_columns(self) -> list[str]:
        return [input_column(c) for c in self.feature_columns]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Forward pass on raw (unscaled) inputs in the model's own order.

        Rows are scored in blocks of one size, so a row's score is the same whichever rows share its batch (the order
        in which a matrix product adds up may depend on its size).
        """
        return self.predict_scaled((x - self.mean) / self.scale)

    def predict_scaled(self, a: np.ndarray) -> np.ndarray:
        """Forward pass on inputs that are standardised already."""
        out, last = np.empty(len(a)), len(self.weights) - 1
        for start in range(0, len(a), BLOCK_ROWS):
            rows = a[start : start + BLOCK_ROWS]
            z = np.zeros((BLOCK_ROWS, a.shape[1]))
            z[: len(rows)] = rows
            for k, (w, b) in enumerate(zip(self.weights, self.biases)):
                z = z @ w + b
                if k < last:
                    np.maximum(z, 0.0, out=z)
            out[start : start + BLOCK_ROWS] = z[: len(rows), 0]
        return out


def read_models(models: DataFrame) -> dict[str, StoredModel]:
    """Load the (small, one row per horizon) model table to the driver."""
    cols = [f.name for f in MODEL_SCHEMA.fields]
    return {r["horizon"]: StoredModel.from_row(r) for r in models.select(*cols).collect()}


def prediction(model: StoredModel) -> Column:
    """A column scoring each row with ``model``, on Arrow batches of the model's input columns."""
    from barcast.session import ship_code

    ship_code()

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.predict(batch.to_numpy(dtype="float64")))

    return score(F.struct(*[F.col(c) for c in model.input_columns()]))


def predictions(models: dict[str, StoredModel]) -> Column:
    """A struct column with one prediction per model, from a single Arrow-batched pass.

    The union of the models' inputs crosses to Python once per batch, however many models score it;
    each model picks its own input order from that batch.
    """
    from barcast.session import ship_code

    ship_code()
    columns = sorted({c for m in models.values() for c in m.input_columns()})
    index = {c: i for i, c in enumerate(columns)}
    orders = {h: [index[c] for c in m.input_columns()] for h, m in models.items()}
    schema = T.StructType([T.StructField(h, T.DoubleType()) for h in models])

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch.to_numpy(dtype="float64")
            yield pd.DataFrame({h: m.predict(x[:, orders[h]]) for h, m in models.items()})

    return score(F.struct(*[F.col(c) for c in columns]))


def judged_rows(frame: DataFrame, models: dict[str, StoredModel]) -> DataFrame:
    """``split``, and a target ``y<i>`` and prediction ``p<i>`` of the i-th model, for every valid and test row.

    ``frame`` is a modelling frame of rows with all inputs; a missing target is null. Training rows aren't scored: each
    batch adds one row with their number ``n<i>`` that the i-th model can use, so one pass serves counts and errors.
    """
    from barcast.session import ship_code

    ship_code()
    columns = sorted({c for m in models.values() for c in m.input_columns()} | {m.target_column for m in models.values()})
    place = {c: i for i, c in enumerate(columns)}
    parts = [(m, place[m.target_column], [place[c] for c in m.input_columns()]) for m in models.values()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = batch["split"].to_numpy(zero_copy_only=False)
            held = (split == "valid") | (split == "test")
            rows = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in columns]).astype("float64")
            judged, trained = rows[held], rows[split == "train"]
            cells = {"split": pa.array([*split[held], None], pa.string())}
            for i, (model, target, inputs) in enumerate(parts):
                found = {"y": judged[:, target], "p": model.predict(judged[:, inputs])}
                absent = np.append(~np.isfinite(found["y"]), True)
                cells[f"n{i}"] = pa.array([*[0] * len(judged), int(np.isfinite(trained[:, target]).sum())], pa.int64())
                cells.update({f"{c}{i}": pa.array(np.append(v, 0.0), mask=absent) for c, v in found.items()})
            yield pa.record_batch(cells)

    schema = ", ".join(["split string", *[f"n{i} bigint, y{i} double, p{i} double" for i in range(len(models))]])
    return frame.select("split", *columns).mapInArrow(judge, schema)


def score_rows(features: DataFrame, model: StoredModel | None) -> DataFrame:
    """ticker, date and prediction for every bar whose 41 inputs are all present."""
    from barcast.plans.features import complete_inputs

    if model is None:
        return features.sparkSession.createDataFrame([], "ticker string, date date, prediction double")
    rows = features.where(complete_inputs(INPUT_COLUMNS))
    return rows.select("ticker", "date", prediction(model).alias("prediction"))


def model_table_check(models: DataFrame) -> DataFrame:
    """Validate every stored model: layer chain, weight shapes, input names, scaler and target name."""
    names = F.array(*[F.lit(c) for c in INPUT_COLUMNS])
    raw = F.create_map(*[x for k, v in _RAW.items() for x in (F.lit(k), F.lit(v))])
    normalised = F.transform("feature_columns", lambda c: F.coalesce(F.try_element_at(raw, c), c))
    sizes = F.col("layer_sizes")
    steps = F.size(sizes) - 1
    layers_bad = (
        (F.try_element_at(sizes, F.lit(1)) != len(INPUT_COLUMNS)).eqNullSafe(True)
        | (F.try_element_at(sizes, F.lit(-1)) != 1).eqNullSafe(True)
        | (F.size(sizes) < 2)
        | (F.size("weights") != steps)
        | (F.size("biases") != steps)
    )
    idx = F.sequence(F.lit(0), F.greatest(F.size("weights"), F.size("biases")) - 1)
    shape_bad = F.exists(
        F.filter(idx, lambda k: k >= 0),
        lambda k: F.coalesce(
            (F.size(F.try_element_at("weights", k + 1))
             != F.try_element_at(sizes, k + 1) * F.try_element_at(sizes, k + 2))
            | (F.size(F.try_element_at("biases", k + 1)) != F.try_element_at(sizes, k + 2)),
            F.lit(True),
        ),
    )
    features_bad = ~(
        (F.size("feature_columns") == len(INPUT_COLUMNS))
        & (F.array_sort(normalised) == F.array_sort(names))
    )

    def nonfinite(col: str) -> Column:
        return F.exists(col, lambda v: ~F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))

    scaler_bad = (
        (F.size("mean") != len(INPUT_COLUMNS))
        | (F.size("scale") != len(INPUT_COLUMNS))
        | F.exists("scale", lambda v: F.coalesce(v <= 0, F.lit(False)))
        | nonfinite("mean")
        | nonfinite("scale")
    )
    target_bad = F.col("target_column") != F.concat(F.lit("target_"), F.col("horizon"))
    codes = F.array(
        F.when(layers_bad, F.lit("layers")),
        F.when(shape_bad, F.lit("weight_shape")),
        F.when(features_bad, F.lit("features")),
        F.when(scaler_bad, F.lit("scaler")),
        F.when(target_bad, F.lit("target")),
    )
    problems = F.array_sort(F.array_distinct(F.array_compact(codes)))
    return models.select("horizon", problems.alias("problems")).select(
        "horizon", (F.size("problems") == 0).alias("ok"), "problems"
    )

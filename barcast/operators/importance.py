"""How much a stored model relies on each of its inputs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.dataset import INPUT_COLUMNS
from barcast.operators.scoring import StoredModel
from barcast.plans.features import complete_inputs
from barcast.session import ship_code

#: Stands for "no input held" among the positions of the held inputs.
NONE_HELD = -1
#: Rows worked on at a time.
BLOCK_ROWS = 256


def predictions_without_each(model: StoredModel, x: np.ndarray) -> Iterator[np.ndarray]:
    """Predictions for standardised rows as they are, then with one input after the other at 0.

    An input adds to the first layer only, so the sums over the inputs before and after it are kept and no input is
    added up anew for each one that is held.
    """
    first, inputs = model.weights[0], x.T
    after = np.zeros((len(inputs) + 1, first.shape[1], len(x)))
    for i in reversed(range(len(inputs))):
        after[i] = after[i + 1] + np.outer(first[i], inputs[i])
    before = np.repeat(model.biases[0][:, None], len(x), axis=1)
    for held in range(NONE_HELD, len(inputs)):
        z = before + after[held + 1]
        for w, b in zip(model.weights[1:], model.biases[1:]):
            z = w.T @ np.maximum(z, 0.0) + b[:, None]
        yield z[0]
        if held != NONE_HELD:
            before += np.outer(first[held], inputs[held])


def input_importance(frame: DataFrame, models: dict[str, StoredModel]) -> DataFrame:
    """Test error of every model as it is, and with one input at a time held at the model's mean.

    ``frame`` is a modelling frame. Its test rows are read once for all models and inputs; a task sends on one
    row of sums per model and input, whatever the number of rows. A model without test rows keeps its inputs,
    with 0 rows and null errors.
    """
    ship_code()
    spark = frame.sparkSession
    targets = sorted({m.target_column for m in models.values()})
    columns = [*INPUT_COLUMNS, *targets]
    place = {name: i for i, name in enumerate(columns)}
    order = {h: [place[c] for c in m.input_columns()] for h, m in models.items()}

    def errors(batches):
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype("float64")
            found = []
            for horizon, model in models.items():
                y = rows[:, place[model.target_column]]
                known = np.isfinite(y)
                y = y[known]
                scaled = (rows[known][:, order[horizon]] - model.mean) / model.scale
                squares = np.zeros(scaled.shape[1] + 1)
                for start in range(0, len(scaled), BLOCK_ROWS):
                    block = slice(start, start + BLOCK_ROWS)
                    off = [y[block] - p for p in predictions_without_each(model, scaled[block])]
                    squares += [e @ e for e in off]
                found += [(horizon, held, int(known.sum()), float(e)) for held, e in enumerate(squares, NONE_HELD)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int32(), pa.int64(), pa.float64()))],
                ["horizon", "held", "n", "squares"],
            )

    inputs = [(h, i, c) for h, m in models.items() for i, c in enumerate(m.input_columns())]
    named = spark.createDataFrame(inputs, "horizon string, held int, feature string")
    if not models:
        return named.selectExpr("horizon", "feature", "0L AS rows", "double(null) AS base_rmse", "double(null) AS held_rmse")
    test = frame.where((F.col("split") == "test") & complete_inputs()).select(*columns)
    whole = F.max(F.when(F.col("held") == NONE_HELD, F.col("rmse"))).over(Window.partitionBy("horizon"))
    errors_of = (
        test.mapInArrow(errors, "horizon string, held int, n bigint, squares double")
        .groupBy("horizon", "held")
        .agg(F.sum("n").alias("rows"), F.sum("squares").alias("squares"))
        .withColumn("rmse", F.sqrt(F.try_divide("squares", "rows")))
        .select("horizon", "held", "rows", whole.alias("base_rmse"), F.col("rmse").alias("held_rmse"))
    )
    return named.join(errors_of, ["horizon", "held"], "left").select(
        "horizon", "feature", F.coalesce("rows", F.lit(0)).alias("rows"), "base_rmse", "held_rmse"
    )

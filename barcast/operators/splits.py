"""Date-based train / valid / test split of the panel.

The split cuts the panel's distinct trading dates, not its rows. The distinct-date table is bounded
by the calendar (one row per trading day, about 25,000 for a century) whatever the number of
tickers, so numbering it in one ordered window and broadcasting the date-to-split map are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.constants import TRAIN_RATIO, VALID_RATIO

SPLITS: tuple[str, ...] = ("train", "valid", "test")


def date_splits(bars: DataFrame, train_ratio: float = TRAIN_RATIO, valid_ratio: float = VALID_RATIO) -> DataFrame:
    """Map every distinct bar date to its split.

    With n dates ascending, the first ``int(n * train_ratio)`` are train and dates up to
    ``int(n * (train_ratio + valid_ratio))`` are valid; the cut points are computed in binary doubles
    and truncated (90 dates give 62 and 76).
    """
    dates = bars.select("date").distinct()
    ordered = Window.orderBy("date")
    everything = Window.partitionBy(F.lit(0))
    numbered = dates.withColumns(
        {"idx": F.row_number().over(ordered), "n": F.count(F.lit(1)).over(everything)}
    )
    n = F.col("n").cast("double")
    train_end = (n * F.lit(float(train_ratio))).cast("long")
    valid_end = (n * F.lit(float(train_ratio + valid_ratio))).cast("long")
    split = (
        F.when(F.col("idx") <= train_end, "train")
        .when(F.col("idx") <= valid_end, "valid")
        .otherwise("test")
    )
    return numbered.select("date", split.alias("split"))


def with_split(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Attach each row's split by its date; the calendar-sized split map is broadcast."""
    return df.join(F.broadcast(splits), "date")


def time_split(bars: DataFrame) -> DataFrame:
    """Every bar labelled with the split its date falls in."""
    return with_split(bars.select("ticker", "date"), date_splits(bars)).select("ticker", "date", "split")


def split_cutoffs(bars: DataFrame) -> DataFrame:
    """Date count and first and last date of each split, null bounds for an empty split."""
    splits = date_splits(bars)
    parts = []
    for name in SPLITS:
        mine = F.col("split") == name
        parts.append(
            F.struct(
                F.lit(name).alias("split"),
                F.count_if(mine).alias("dates"),
                F.min(F.when(mine, F.col("date"))).alias("first_date"),
                F.max(F.when(mine, F.col("date"))).alias("last_date"),
            )
        )
    return splits.agg(F.array(*parts).alias("rows")).select(F.inline("rows"))

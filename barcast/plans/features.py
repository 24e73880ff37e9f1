"""Feature table and modelling table: the 41 model inputs, targets and split for every bar.

Plan shape: bars -> one exchange by ticker -> all indicators and targets of a ticker in one pass -> broadcast date split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.constants import DERIVED_COLUMNS, HORIZONS, INPUT_COLUMNS, TARGET_COLUMNS
from barcast.operators.indicators import window_indicators
from barcast.operators.splits import date_splits, with_split

FEATURE_TABLE_COLUMNS: tuple[str, ...] = ("ticker", "date", *INPUT_COLUMNS)
MODELLING_COLUMNS: tuple[str, ...] = ("ticker", "date", "split", *TARGET_COLUMNS, *DERIVED_COLUMNS)


def bar_columns(bars: DataFrame) -> DataFrame:
    return bars.select("ticker", "date", "open", "high", "low", "close", "volume")


def indicator_table(bars: DataFrame, horizons: dict[str, int] | None = None, positions: bool = False) -> DataFrame:
    """All 41 inputs per bar, plus optional targets and per-ticker position columns.

    ``positions`` adds ``bar_no`` (1-based position in the ticker's history), ``bars`` (the ticker's
    bar count) and ``is_last`` (its latest bar).
    """
    return window_indicators(bars, horizons, positions=positions)


def latest_features(bars: DataFrame) -> DataFrame:
    """All 41 inputs and the position columns of each ticker's latest bar; no other row leaves the ticker's pass."""
    return window_indicators(bars, positions=True, latest=True)


def build_features(bars: DataFrame) -> DataFrame:
    """The feature table: ticker, date and the 41 model inputs, one row per bar."""
    return indicator_table(bars).select(*FEATURE_TABLE_COLUMNS)


def modelling_frame(bars: DataFrame, positions: bool = False) -> DataFrame:
    """Features, all seven targets and the split in one frame (all columns kept)."""
    return with_split(indicator_table(bars, HORIZONS, positions), date_splits(bars))


def modelling_table(bars: DataFrame) -> DataFrame:
    """The table every horizon trains from: split, seven targets and the 36 derived inputs."""
    return modelling_frame(bars).select(*MODELLING_COLUMNS)


def complete_inputs(columns=INPUT_COLUMNS):
    """True when every listed column is a finite number (rejects null, NaN and infinity)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.abs(F.col(c)) < F.lit(float("inf")), F.lit(False))
    return cond

"""Fixed vocabulary of the forecasting job: horizons, input names and signal thresholds."""

from __future__ import annotations

# Forecast horizons and how many bars ahead each one looks, in canonical order.
HORIZONS: dict[str, int] = {
    "day": 1,
    "week": 5,
    "month": 21,
    "2month": 42,
    "3month": 63,
    "6month": 126,
    "year": 252,
}

DEFAULT_HORIZONS: tuple[str, ...] = ("day", "week", "month")

# Accepted spellings of each horizon after trimming, lower-casing and removing spaces.
HORIZON_ALIASES: dict[str, str] = {
    "day": "day",
    "1day": "day",
    "1-day": "day",
    "d": "day",
    "week": "week",
    "1week": "week",
    "1-week": "week",
    "w": "week",
    "month": "month",
    "1month": "month",
    "1-month": "month",
    "m": "month",
    "2month": "2month",
    "2months": "2month",
    "2-month": "2month",
    "3month": "3month",
    "3months": "3month",
    "3-month": "3month",
    "6month": "6month",
    "6months": "6month",
    "6-month": "6month",
    "year": "year",
    "1year": "year",
    "1-year": "year",
    "y": "year",
}

# Columns a price file header must name, matched exactly (case and blanks kept).
REQUIRED_FILE_COLUMNS: tuple[str, ...] = ("Date", "Open", "High", "Low", "Close", "Volume")

# Columns the loader reads from a price file; any other header name is carried as an extra column.
KNOWN_FILE_COLUMNS: tuple[str, ...] = ("Date", "Open", "High", "Low", "Close", "Volume", "OpenInt")

# Numeric file columns and the bar-table column each one loads into.
VALUE_COLUMNS: dict[str, str] = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "OpenInt": "openint",
}

MA_WINDOWS: tuple[int, ...] = (5, 10, 20, 50, 100, 200)
RETURN_LAGS: tuple[int, ...] = (1, 5, 20, 60)
MOMENTUM_LAGS: tuple[int, ...] = (10, 20, 60)
RSI_WINDOW = 14
VOLUME_MA_WINDOW = 20
BOLLINGER_WINDOW = 20
EMA_FAST, EMA_SLOW, EMA_SIGNAL = 12, 26, 9

# The 41 model inputs in the order a model takes them; the five raw prices are capitalised.
FEATURE_COLUMNS: tuple[str, ...] = (
    "Open", "High", "Low", "Close", "Volume",
    "return_1d", "return_5d", "return_20d", "return_60d",
    "ma_5", "ma_10", "ma_20", "ma_50", "ma_100", "ma_200",
    "volatility_5", "volatility_10", "volatility_20", "volatility_50", "volatility_100", "volatility_200",
    "hl_range", "co_range", "oc_gap", "volume_change", "volume_ma_20", "volume_vs_ma20",
    "close_vs_ma_5", "close_vs_ma_10", "close_vs_ma_20", "close_vs_ma_50", "close_vs_ma_100", "close_vs_ma_200",
    "momentum_10", "momentum_20", "momentum_60",
    "rsi_14", "macd", "macd_signal", "macd_hist", "bollinger_pos",
)

# The same inputs as they are named in the feature table (raw prices lower-case).
INPUT_COLUMNS: tuple[str, ...] = tuple(c.lower() if i < 5 else c for i, c in enumerate(FEATURE_COLUMNS))

# The 36 derived inputs, i.e. every input except the raw prices and volume.
DERIVED_COLUMNS: tuple[str, ...] = INPUT_COLUMNS[5:]

TARGET_COLUMNS: tuple[str, ...] = tuple(f"target_{h}" for h in HORIZONS)

# Signal thresholds on a predicted return: Buy, Hold and Weak lower bounds; anything lower is Avoid.
BUY_THRESHOLD = 0.08
HOLD_THRESHOLD = 0.02
WEAK_THRESHOLD = -0.05
NO_SIGNAL = "Insufficient Data"

# Date split by share of distinct trading dates.
TRAIN_RATIO = 0.7
VALID_RATIO = 0.15

SEED = 42

# Network and optimiser settings of the pooled regressor.
HIDDEN_LAYERS: tuple[int, ...] = (32, 16)
LEARNING_RATE = 0.001
L2_PENALTY = 0.0005
BATCH_SIZE = 512
MAX_EPOCHS = 40
PATIENCE = 10
TOLERANCE = 1e-4
HOLDOUT_FRACTION = 0.1
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8


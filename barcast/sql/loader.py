"""SQL (DuckDB dialect) restating the folder loader and the window indicators.

Each constant is a complete query over the views ``price_files`` and ``price_lines``; they share
the loader's CTEs below. Tests run them with DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

# Current listed versions, their header and status, parsed candidate lines and the bar table.
LOADER_CTES = r"""
live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM price_files
  ) WHERE rn = 1 AND regexp_full_match(path, 'prices/[^/]*\.txt')
),
stats AS (
  SELECT l.file_id,
         count(*) AS nonblank,
         min(l.line_no) AS first_no,
         arg_min(l.text, l.line_no) AS first_text,
         max(len(string_split(l.text, ','))) AS max_fields
  FROM price_lines l JOIN live f USING (file_id)
  WHERE l.text <> ''
  GROUP BY l.file_id
),
described AS (
  SELECT f.file_id, f.path, f.size_bytes,
         CASE WHEN f.header IS NULL OR f.header = '' THEN s.first_text ELSE f.header END AS header_text,
         CASE WHEN f.header IS NULL OR f.header = '' THEN s.first_no ELSE 1 END AS header_no,
         coalesce(s.nonblank, 0) AS nonblank,
         CASE WHEN f.header IS NULL OR f.header = '' THEN greatest(coalesce(s.nonblank, 0) - 1, 0)
              ELSE coalesce(s.nonblank, 0) END AS data_lines,
         s.max_fields
  FROM live f LEFT JOIN stats s USING (file_id)
),
named AS (
  SELECT *,
         string_split(CASE WHEN starts_with(header_text, chr(65279)) THEN substr(header_text, 2)
                           ELSE header_text END, ',') AS names
  FROM described
),
absent AS (
  SELECT *,
         list_sort(list_filter(['Date', 'Open', 'High', 'Low', 'Close', 'Volume'],
                               lambda c: NOT list_contains(names, c))) AS missing
  FROM named
),
status AS (
  SELECT *,
         CASE WHEN size_bytes = 0 THEN 'empty'
              WHEN header_text IS NULL THEN 'unreadable'
              WHEN max_fields > len(names) THEN 'bad'
              WHEN data_lines = 0 THEN 'blank'
              WHEN len(missing) > 0 THEN 'missing_columns'
              ELSE 'loaded' END AS status
  FROM absent
),
fields AS (
  SELECT l.line_id, l.file_id, s.path, l.line_no, l.text,
         upper(replace(split_part(regexp_extract(s.path, '[^/]*$'), '.', 1), 'ß', 'ss')) AS ticker,
         string_split(l.text, ',') AS f, s.names
  FROM price_lines l JOIN status s USING (file_id)
  WHERE s.status = 'loaded' AND l.line_no > s.header_no AND l.text <> ''
),
raw AS (
  SELECT line_id, file_id, path, line_no, text, ticker,
         f[nullif(list_position(names, 'Date'), 0)] AS date_text,
         f[nullif(list_position(names, 'Open'), 0)] AS raw_open,
         f[nullif(list_position(names, 'High'), 0)] AS raw_high,
         f[nullif(list_position(names, 'Low'), 0)] AS raw_low,
         f[nullif(list_position(names, 'Close'), 0)] AS raw_close,
         f[nullif(list_position(names, 'Volume'), 0)] AS raw_volume,
         f[nullif(list_position(names, 'OpenInt'), 0)] AS raw_openint
  FROM fields
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date,
         {values}
  FROM raw
),
candidates AS (SELECT * FROM parsed WHERE date IS NOT NULL),
bars AS (
  SELECT ticker, date, open, high, low, close, volume, openint, path, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY encode(path), line_no, line_id) AS k
    FROM candidates
  ) WHERE k = 1
)
"""

_NUMBER = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _value(col: str) -> str:
    raw = f"raw_{col}"
    cast = f"TRY_CAST({raw} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({raw}, '{_NUMBER}') AND isfinite({cast}) THEN {cast} END AS {col}"
    )


LOADER = LOADER_CTES.replace(
    "{values}", ",\n         ".join(_value(c) for c in ("open", "high", "low", "close", "volume", "openint"))
)


def _with(body: str) -> str:
    return "WITH " + LOADER.strip() + "\n" + body


FILE_AUDIT = _with(
    """
SELECT s.path, s.file_id, s.status,
       CASE WHEN s.status = 'missing_columns' THEN s.missing END AS missing_columns,
       CAST(s.data_lines AS BIGINT) AS data_lines,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(b.n, 0) ELSE 0 END AS BIGINT) AS bars
FROM status s
LEFT JOIN (SELECT file_id, count(*) AS n FROM candidates GROUP BY file_id) b USING (file_id)
"""
)

LOAD_BARS = _with("SELECT * FROM bars")

LOAD_SUMMARY = _with(
    """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM bars) AS bars,
       (SELECT CAST(count(DISTINCT ticker) AS BIGINT) FROM bars) AS tickers,
       (SELECT CAST(count(*) AS BIGINT) FROM status WHERE status = 'loaded') AS files_loaded,
       (SELECT CAST(count(*) AS BIGINT) FROM status WHERE status <> 'loaded') AS files_skipped,
       (SELECT min(date) FROM bars) AS first_date,
       (SELECT max(date) FROM bars) AS last_date
"""
)

REJECTED_DATES = _with(
    "SELECT line_id, path, line_no, date_text, text FROM parsed WHERE date IS NULL"
)

# Window indicators over the bar table; 'full(n)' means all n values of the frame are present.
_W = "OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {p} PRECEDING AND CURRENT ROW)"


def _full(agg: str, x: str, n: int) -> str:
    frame = _W.format(p=n - 1)
    return f"CASE WHEN count({x}) {frame} = {n} THEN {agg}({x}) {frame} END"


_CARRIED = """
carried AS (
  SELECT ticker, date, open, high, low, close, volume,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc
  FROM bars
)
"""


def _pct(n: int) -> str:
    return f"fc / nullif(lag(fc, {n}) OVER (PARTITION BY ticker ORDER BY date), 0) - 1"


RETURNS = _with(
    ", " + _CARRIED.strip()
    + "\nSELECT ticker, date, "
    + ", ".join(f"{_pct(n)} AS return_{n}d" for n in (1, 5, 20, 60))
    + " FROM carried"
)

MOVING_AVERAGE = _with(
    "SELECT ticker, date, "
    + ", ".join(f"{_full('avg', 'close', n)} AS ma_{n}" for n in (5, 10, 20, 50, 100, 200))
    + " FROM bars"
)

VOLATILITY = _with(
    ", " + _CARRIED.strip()
    + ",\nret AS (SELECT ticker, date, " + _pct(1) + " AS r FROM carried)\n"
    + "SELECT ticker, date, "
    + ", ".join(f"{_full('stddev_samp', 'r', n)} AS volatility_{n}" for n in (5, 10, 20, 50, 100, 200))
    + " FROM ret"
)

RSI = _with(
    """
, diffs AS (
  SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS d FROM bars
), parts AS (
  SELECT ticker, date,
         CASE WHEN d > 0 THEN d WHEN d <= 0 THEN 0.0 END AS gain,
         CASE WHEN d < 0 THEN -d WHEN d >= 0 THEN 0.0 END AS loss
  FROM diffs
), means AS (
  SELECT ticker, date, """
    + _full("avg", "gain", 14)
    + " AS g, "
    + _full("avg", "loss", 14)
    + """ AS l FROM parts
)
SELECT ticker, date, 100 - 100 / (1 + g / nullif(l, 0)) AS rsi_14 FROM means
"""
)

BOLLINGER = _with(
    """
, bands AS (
  SELECT ticker, date, close, """
    + _full("avg", "close", 20)
    + " AS m, "
    + _full("stddev_samp", "close", 20)
    + """ AS sd FROM bars
)
SELECT ticker, date,
       (close - (m - 2 * sd)) / nullif((m + 2 * sd) - (m - 2 * sd), 0) AS bollinger_pos
FROM bands
"""
)

PRICE_RANGES = _with(
    """
SELECT ticker, date, (high - low) / nullif(close, 0) AS hl_range, (close - open) / nullif(open, 0) AS co_range
FROM bars
"""
)

FORWARD_TARGETS = _with(
    "SELECT ticker, date, "
    + ", ".join(
        f"(lead(close, {h}) OVER (PARTITION BY ticker ORDER BY date) - close) / nullif(close, 0) AS target_{name}"
        for name, h in (
            ("day", 1), ("week", 5), ("month", 21), ("2month", 42), ("3month", 63), ("6month", 126), ("year", 252)
        )
    )
    + " FROM bars"
)

ORACLES: dict[str, str] = {
    "file_audit": FILE_AUDIT,
    "load_bars": LOAD_BARS,
    "load_summary": LOAD_SUMMARY,
    "rejected_dates": REJECTED_DATES,
    "returns": RETURNS,
    "moving_average": MOVING_AVERAGE,
    "volatility": VOLATILITY,
    "rsi": RSI,
    "bollinger": BOLLINGER,
    "price_ranges": PRICE_RANGES,
    "forward_targets": FORWARD_TARGETS,
}


def _carried(col: str, alias: str) -> str:
    return (
        f"last_value({col} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {alias}"
    )


def _pct_of(f: str, n: int) -> str:
    return f"{f} / nullif(lag({f}, {n}) OVER (PARTITION BY ticker ORDER BY date), 0) - 1"


_FILLED = (
    ", filled AS (SELECT ticker, date, close, open, volume, "
    + ", ".join([_carried("close", "fc"), _carried("open", "fo"), _carried("volume", "fv")])
    + " FROM bars)\n"
)

MOMENTUM = _with(
    _FILLED
    + "SELECT ticker, date, "
    + ", ".join(f"{_pct_of('fc', n)} AS momentum_{n}" for n in (10, 20, 60))
    + " FROM filled"
)

OPEN_GAP = _with(_FILLED + f"SELECT ticker, date, {_pct_of('fo', 1)} AS oc_gap FROM filled")

VOLUME_CHANGE = _with(_FILLED + f"SELECT ticker, date, {_pct_of('fv', 1)} AS volume_change FROM filled")

VOLUME_MA = _with(f"SELECT ticker, date, {_full('avg', 'volume', 20)} AS volume_ma_20 FROM bars")

CLOSE_VS_MA = _with(
    ", mas AS (SELECT ticker, date, close, "
    + ", ".join(f"{_full('avg', 'close', n)} AS ma_{n}" for n in (5, 10, 20, 50, 100, 200))
    + " FROM bars)\nSELECT ticker, date, "
    + ", ".join(f"close / nullif(ma_{n}, 0) - 1 AS close_vs_ma_{n}" for n in (5, 10, 20, 50, 100, 200))
    + " FROM mas"
)

VOLUME_VS_MA = _with(
    f", v AS (SELECT ticker, date, volume, {_full('avg', 'volume', 20)} AS m FROM bars)\n"
    "SELECT ticker, date, volume / nullif(m, 0) - 1 AS volume_vs_ma20 FROM v"
)

LATEST_BAR = _with(
    """
, counted AS (
  SELECT ticker, date, open, high, low, close, volume,
         count(*) OVER (PARTITION BY ticker) AS bars,
         row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k
  FROM bars
)
SELECT ticker, date, open, high, low, close, volume, CAST(bars AS BIGINT) AS bars FROM counted WHERE k = 1
"""
)

_SPLITS = """
, dates AS (SELECT DISTINCT date FROM bars),
numbered AS (SELECT date, row_number() OVER (ORDER BY date) AS idx, count(*) OVER () AS n FROM dates),
labelled AS (
  SELECT date,
         CASE WHEN idx <= CAST(trunc(n * CAST(0.7 AS DOUBLE)) AS BIGINT) THEN 'train'
              WHEN idx <= CAST(trunc(n * (CAST(0.7 AS DOUBLE) + CAST(0.15 AS DOUBLE))) AS BIGINT) THEN 'valid'
              ELSE 'test' END AS split
  FROM numbered
)
"""

TIME_SPLIT = _with(_SPLITS + "SELECT b.ticker, b.date, l.split FROM bars b JOIN labelled l USING (date)")

SPLIT_CUTOFFS = _with(
    _SPLITS
    + """
SELECT s.split, CAST(count(l.date) AS BIGINT) AS dates, min(l.date) AS first_date, max(l.date) AS last_date
FROM (VALUES ('train'), ('valid'), ('test')) s(split) LEFT JOIN labelled l USING (split)
GROUP BY s.split
"""
)

TICKER_FROM_FILENAME = _with(
    """
, names AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name FROM live
), tick AS (
  SELECT path, name, upper(replace(split_part(name, '.', 1), 'ß', 'ss')) AS ticker FROM names
)
SELECT path, name, ticker, CAST(count(*) OVER (PARTITION BY ticker) AS BIGINT) AS shared FROM tick
"""
)

HEADER_LAYOUTS = _with(
    """
SELECT header_text AS header, any_value(names) AS columns, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(data_lines) AS BIGINT) AS lines,
       list_filter(any_value(names),
                   lambda c: NOT list_contains(['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'OpenInt'], c))
         AS extra_columns
FROM status WHERE status = 'loaded' GROUP BY header_text
"""
)

BAD_VALUES = _with(
    """
, cells AS (
  SELECT line_id, path, line_no, 'Open' AS "column", raw_open AS value, open AS v FROM candidates
  UNION ALL SELECT line_id, path, line_no, 'High', raw_high, high FROM candidates
  UNION ALL SELECT line_id, path, line_no, 'Low', raw_low, low FROM candidates
  UNION ALL SELECT line_id, path, line_no, 'Close', raw_close, close FROM candidates
  UNION ALL SELECT line_id, path, line_no, 'Volume', raw_volume, volume FROM candidates
  UNION ALL SELECT line_id, path, line_no, 'OpenInt', raw_openint, openint FROM candidates
)
SELECT line_id, path, line_no, "column", value FROM cells WHERE value IS NOT NULL AND value <> '' AND v IS NULL
"""
)

DUPLICATE_BAR_KEYS = _with(
    """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY encode(path), line_no, line_id) AS k,
         count(*) OVER (PARTITION BY ticker, date) AS candidates
  FROM candidates
)
SELECT ticker, date, CAST(any_value(candidates) AS BIGINT) AS candidates,
       list_sort(list_distinct(list(path))) AS paths,
       CAST(count(DISTINCT (open, high, low, close, volume, openint)) AS BIGINT) AS distinct_rows,
       arg_min(path, k) AS kept_path, arg_min(line_no, k) AS kept_line_no
FROM ranked WHERE candidates >= 2 GROUP BY ticker, date
"""
)

ORACLES.update(
    {
        "momentum": MOMENTUM,
        "open_gap": OPEN_GAP,
        "volume_change": VOLUME_CHANGE,
        "volume_ma": VOLUME_MA,
        "close_vs_ma": CLOSE_VS_MA,
        "volume_vs_ma": VOLUME_VS_MA,
        "latest_bar": LATEST_BAR,
        "time_split": TIME_SPLIT,
        "split_cutoffs": SPLIT_CUTOFFS,
        "ticker_from_filename": TICKER_FROM_FILENAME,
        "header_layouts": HEADER_LAYOUTS,
        "bad_values": BAD_VALUES,
        "duplicate_bar_keys": DUPLICATE_BAR_KEYS,
    }
)


# The loader's CTEs over every delivered version of a listed path, numbered in landing order.
_ALL_VERSIONS = LOADER.replace(
    r"""live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM price_files
  ) WHERE rn = 1 AND regexp_full_match(path, 'prices/[^/]*\.txt')
),""",
    r"""live AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS version
  FROM price_files WHERE regexp_full_match(path, 'prices/[^/]*\.txt')
),""",
)

_PAIRS = """
, vs AS (SELECT s.file_id, s.path, l.version, s.status FROM status s JOIN live l USING (file_id)),
pairs AS (
  SELECT a.path, a.file_id, b.file_id AS prev_id, a.status, b.status AS prev_status
  FROM vs a JOIN vs b ON a.path = b.path AND a.version = b.version + 1
)
"""

LATE_BARS = "WITH " + _ALL_VERSIONS.strip() + _PAIRS + """
, d AS (SELECT DISTINCT file_id, ticker, date FROM candidates),
prev_max AS (SELECT file_id, max(date) AS m FROM d GROUP BY file_id)
SELECT p.path, p.file_id, d.ticker, d.date, pm.m AS previous_max_date
FROM pairs p JOIN d ON d.file_id = p.file_id JOIN prev_max pm ON pm.file_id = p.prev_id
WHERE p.status = 'loaded' AND d.date < pm.m
  AND NOT EXISTS (SELECT 1 FROM d d2 WHERE d2.file_id = p.prev_id AND d2.date = d.date)
"""

CORRECTED_BARS = "WITH " + _ALL_VERSIONS.strip() + _PAIRS + """
, firsts AS (
  SELECT file_id, date, close FROM (
    SELECT file_id, date, close, row_number() OVER (PARTITION BY file_id, date ORDER BY line_no, line_id) AS k
    FROM candidates
  ) WHERE k = 1
)
SELECT p.path, p.file_id, n.date, o.close AS old_close, n.close AS new_close
FROM pairs p JOIN firsts n ON n.file_id = p.file_id JOIN firsts o ON o.file_id = p.prev_id AND o.date = n.date
WHERE p.status = 'loaded' AND p.prev_status = 'loaded' AND o.close IS DISTINCT FROM n.close
"""

ORACLES.update({"late_bars": LATE_BARS, "corrected_bars": CORRECTED_BARS})


def _plus_weekdays(d: str, h: int) -> str:
    """``d`` plus ``h`` Monday-to-Friday days; from a weekend the first counted day is Monday."""
    w = f"(isodow({d}) - 1)"
    k = f"least({w}, 4)"
    return f"CAST({d} + CAST({h} + 2 * floor(({k} + {h}) / 5) - ({w} - {k}) AS INTEGER) AS DATE)"


TARGET_DATES = _with(
    ", last AS (SELECT ticker, max(date) AS start_date FROM bars GROUP BY ticker)\nSELECT ticker, start_date, "
    + ", ".join(
        f"{_plus_weekdays('start_date', h)} AS target_{name}_date"
        for name, h in (
            ("day", 1), ("week", 5), ("month", 21), ("2month", 42), ("3month", 63), ("6month", 126), ("year", 252)
        )
    )
    + " FROM last"
)

STALE_TICKERS = _with(
    """
, last AS (SELECT ticker, max(date) AS last_date FROM bars GROUP BY ticker),
panel AS (SELECT max(last_date) AS panel_last_date FROM last)
SELECT l.ticker, l.last_date, p.panel_last_date,
       CAST((SELECT count(*) FROM range(p.panel_last_date - l.last_date) t(i)
             WHERE isodow(l.last_date + CAST(i + 1 AS INTEGER)) <= 5) AS BIGINT) AS weekdays_behind
FROM last l, panel p
WHERE l.last_date < p.panel_last_date
"""
)

ORACLES.update({"target_dates": TARGET_DATES, "stale_tickers": STALE_TICKERS})

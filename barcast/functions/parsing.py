"""Column expressions that read the raw text of delivered price files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# An ISO calendar day, exactly four-two-two digits.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A listed price file: directly inside 'prices/', name ending in lower-case '.txt'.
LISTED_PATH_PATTERN = r"^prices/[^/]*\.txt$"


def header_names(header: Column) -> Column:
    """Split a header line into its names, dropping one leading byte-order mark; case and blanks kept."""
    return F.split(F.regexp_replace(header, "^" + BYTE_ORDER_MARK, ""), ",", -1)


def split_fields(text: Column) -> Column:
    """Comma-separated fields of a line, keeping empty trailing fields."""
    return F.split(text, ",", -1)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, counted from the commas without splitting."""
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) + F.lit(1)


def iso_day(raw: Column) -> Column:
    """The date a field names when it is exactly yyyy-MM-dd and a real day, else null."""
    return F.when(raw.rlike(ISO_DAY_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


# Letters of number formats that a cast reads but vendors don't write: a type suffix as in '1d', hexadecimal digits.
OTHER_NUMBER_LETTERS = "dDfFxX"


def finite_decimal(raw: Column) -> Column:
    """The value of a field holding a finite decimal number; empty, junk, NaN or infinite gives null."""
    value = raw.try_cast("double")
    other_format = reduce(Column.__or__, [F.contains(raw, F.lit(c)) for c in OTHER_NUMBER_LETTERS])
    return F.when((F.abs(value) < F.lit(float("inf"))) & ~other_format, value)


def unreadable_value(raw: Column) -> Column:
    """True when a present, non-empty field does not load as a finite decimal."""
    return raw.isNotNull() & (raw != "") & finite_decimal(raw).isNull()


def ticker_of_name(name: Column) -> Column:
    """Ticker of a file name: the part before its first '.', upper-cased by full Unicode rules."""
    return F.upper(F.substring_index(name, ".", 1))


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def is_listed(path: Column) -> Column:
    """Whether the loader lists a path: 'prices/<name>' with no further '/', ending in '.txt'."""
    return path.rlike(LISTED_PATH_PATTERN)

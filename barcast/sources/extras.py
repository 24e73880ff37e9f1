"""Columns that vendors add to their price files, kept with the bars they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import KNOWN_FILE_COLUMNS
from barcast.functions.parsing import split_fields
from barcast.sources.bars import plan_load
from barcast.sources.deliveries import LOADED


def extra_names(names: Column) -> Column:
    """Name and 1-based position of every header column beyond the known ones, as an array of structs.

    A name's second use in a header is an extra column named ``name.1``, its third ``name.2``, also for known names.
    """
    known = F.array(*map(F.lit, KNOWN_FILE_COLUMNS))
    uses = F.transform(
        names, lambda n, i: F.struct(n.alias("name"), F.size(F.filter(F.slice(names, 1, i), lambda x: x == n)).alias("before"), (i + 1).alias("at"))
    )
    extra = F.filter(uses, lambda u: (u["before"] > 0) | ~F.array_contains(known, u["name"]))
    named = lambda u: F.when(u["before"] == 0, u["name"]).otherwise(F.concat_ws(".", u["name"], u["before"].cast("string")))
    return F.transform(extra, lambda u: F.struct(named(u).alias("column"), u["at"].alias("at")))


def bars_with_extras(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """The bar table with ``extra_fields``, an array of (column, value); null for bars from files without extra columns.

    Values are the fields as written; an empty or missing field is null. Only lines of files that have extra columns
    are looked up again, by file and line number.
    """
    load = plan_load(price_files, price_lines)
    files = load.status.where(F.col("status") == LOADED).select("file_id", "path", extra_names(F.col("names")).alias("extras"))
    files = files.where(F.size("extras") > 0)
    lines = price_lines.select("file_id", "line_no", "text").join(files, "file_id")
    fields = split_fields(F.col("text"))
    value = lambda at: F.nullif(F.try_element_at(fields, at.cast("int")), F.lit(""))
    cells = F.transform("extras", lambda e: F.struct(e["column"].alias("column"), value(e["at"]).alias("value")))
    return load.bars.join(lines.select("path", "line_no", cells.alias("extra_fields")), ["path", "line_no"], "left")

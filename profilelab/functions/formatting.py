"""Rendering profile values as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "NULL"
RUN_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"


def number_text(x: Column, places: int = 2) -> Column:
    """A number rounded to ``places`` decimals, or ``NULL``."""
    return F.coalesce(F.format_string(f"%.{places}f", x.cast("double")), F.lit(NULL_TEXT))


def integer_text(n: Column) -> Column:
    return F.coalesce(n.cast("bigint").cast("string"), F.lit(NULL_TEXT))


def text_or_null(v: Column) -> Column:
    return F.coalesce(v.cast("string"), F.lit(NULL_TEXT))


def frequency_text(values: Column) -> Column:
    """``[a (3),b (1)]`` from an ordered array of ``struct(value, n)``; nulls as ``NULL``."""
    items = F.transform(
        values,
        lambda s: F.concat(
            F.coalesce(s["value"], F.lit(NULL_TEXT)), F.lit(" ("), F.coalesce(s["n"].cast("string"), F.lit(NULL_TEXT)),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def run_time_text(ts: Column) -> Column:
    return F.date_format(ts, RUN_TIME_FORMAT)

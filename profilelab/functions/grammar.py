"""Number grammar used to type delimited text.

A value is a number when its whole text matches NUMBER_PATTERN and an
integer when it matches INTEGER_PATTERN; digits are ASCII only and no
spaces are allowed.  ``\\A``/``\\z`` anchor the whole text (``$`` would also
match before a trailing line break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[-+]?[0-9]+\z"

INTEGER = "INTEGER"
DOUBLE = "DOUBLE"
STRING = "STRING"
NULL = "NULL"
NUMERIC_TYPES = (INTEGER, DOUBLE)


def is_number(value: Column) -> Column:
    return value.rlike(NUMBER_PATTERN)


def is_integer(value: Column) -> Column:
    return value.rlike(INTEGER_PATTERN)


def value_class(value: Column) -> Column:
    """NULL, INTEGER, DOUBLE (a number that is not an integer) or STRING."""
    return (
        F.when(value.isNull(), F.lit(NULL))
        .when(is_integer(value), F.lit(INTEGER))
        .when(is_number(value), F.lit(DOUBLE))
        .otherwise(F.lit(STRING))
    )


def number_value(value: Column) -> Column:
    """The value as a double when it is a number, else null (never a cast error)."""
    return F.when(is_number(value), value.cast("double"))

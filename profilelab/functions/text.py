"""Typed columns to the text the profiler reports, and their type class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelab.functions.grammar import DOUBLE, INTEGER, STRING


def type_class(data_type: T.DataType) -> str:
    """INTEGER for integral types, DOUBLE for floating and decimal ones, else STRING."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGER
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return DOUBLE
    return STRING


def column_text(column: Column, data_type: T.DataType) -> Column:
    """Render one typed column as text.

    Strings stay as they are, booleans become ``true``/``false``, numbers
    their decimal text (decimals keep their scale, doubles their shortest
    round-trip form), timestamps ``yyyy-MM-dd HH:mm:ss`` with a fraction only
    if there is one, and lists, structs and maps compact JSON (null struct
    fields left out).
    """
    if isinstance(data_type, T.StringType):
        return column
    if isinstance(data_type, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(column)
    if isinstance(data_type, T.BinaryType):
        return F.base64(column)
    return column.cast("string")

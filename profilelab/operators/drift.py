"""Columns whose type differs from that of the same column in the other files of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.functions.grammar import DOUBLE, INTEGER, STRING, is_integer, is_number
from profilelab.operators.profile import COLUMN_KEY
from profilelab.sources.tables import broadcast_small

#: On equal votes the type that holds more kinds of values is the usual one.
TYPE_ORDER = (STRING, DOUBLE, INTEGER)


def drifting_columns(types: DataFrame) -> DataFrame:
    """Columns of ``types`` (a column's key, ``field_name`` and ``field_type``) that differ from most of their siblings.

    Siblings have the same name and lie in the same folder.  Adds ``folder``,
    ``usual_type``, the number of siblings and of those with the usual type.
    """
    folder = F.regexp_replace("location", r"/?[^/]*\z", "")
    placed = types.withColumn("folder", folder)
    votes = placed.groupBy("folder", "field_name").agg(
        F.count(F.lit(1)).alias("n_siblings"), *[F.count_if(F.col("field_type") == name).alias(name) for name in TYPE_ORDER])
    most = F.greatest(*TYPE_ORDER)
    usual = F.coalesce(*[F.when(F.col(name) == most, F.lit(name)) for name in TYPE_ORDER])
    decided = votes.select("folder", "field_name", "n_siblings", usual.alias("usual_type"), most.alias("n_usual"))
    return placed.join(decided, ["folder", "field_name"]).where("field_type != usual_type").select(
        *COLUMN_KEY, "field_name", "folder", "field_type", "usual_type", "n_siblings", "n_usual")


def with_misfits(drifting: DataFrame, cells: DataFrame) -> DataFrame:
    """``drifting`` columns with the number of ``cells`` that keep them from having the usual type, and the first such text."""
    value = F.col("value")
    fits = F.when(F.col("usual_type") == INTEGER, is_integer(value)).when(F.col("usual_type") == DOUBLE, is_number(value)).otherwise(True)
    wanted = broadcast_small(drifting.where(F.col("usual_type") != STRING).select(*COLUMN_KEY, "usual_type"))
    misfits = cells.where(value.isNotNull()).join(wanted, COLUMN_KEY).where(~fits).groupBy(*COLUMN_KEY, "value").agg(F.count(F.lit(1)).alias("n"))
    found = misfits.groupBy(*COLUMN_KEY).agg(F.sum("n").alias("n_misfits"), F.min("value").alias("misfit"))
    return drifting.join(found, COLUMN_KEY, "left").withColumn("n_misfits", F.coalesce("n_misfits", F.lit(0)))

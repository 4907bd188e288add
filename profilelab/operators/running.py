"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelab.session import cut_lineage


def running_totals(df: DataFrame, keys: list[str], order: list[Column], totals: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with totals over each row and all rows before it in its group.

    ``order`` are sort expressions such as ``F.desc("score")``; ``totals``
    maps a new column to a function (``sum``, ``min`` or ``max``) and the
    column it adds up.  Rows are dealt to tasks by range, so a large group
    lies in several neighbouring parts.  Each part adds up its own rows, and
    what lies before it is at most one group's total, so there are no more of
    these than parts, few enough to be broadcast.
    """
    functions = {"sum": F.sum, "min": F.min, "max": F.max}
    merge = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "min": F.least, "max": F.greatest}
    dealt = cut_lineage(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))
    parts = dealt.groupBy(*keys, "_part").agg(*[functions[how](column).alias(name) for name, (how, column) in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*keys, "_part", F.count("*").over(earlier).alias("_parts_before"),
                          *[functions[how](name).over(earlier).alias(f"_before_{name}") for name, (how, _) in totals.items()])
    here = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    added = dealt.select("*", *[functions[how](column).over(here).alias(name) for name, (how, column) in totals.items()])
    joined = added.join(F.broadcast(before.where("_parts_before > 0")), [*keys, "_part"], "left")
    return joined.select(*df.columns, *[merge[how](F.col(f"_before_{name}"), F.col(name)).alias(name) for name, (how, _) in totals.items()])

"""Named metric lists in report order: 21 for numeric columns, 8 for text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric names of a numeric column, in report order.
NUMERIC_METRICS = [
    "Mean", "Mode", "Standard Deviation", "Variance", "Kurtosis", "Skewness", "Cardinality", "Median",
    "First Quartile", "Semi Quartile", "Third Quartile", "Max", "Min", "Precision Level", "NULL Count",
    "Type Histogram", "Max Length", "Min Length", "Inter Quartile", "Top 10 Occurring Values", "Populated Data",
]
# Metric names of a text column, in report order.
STRING_METRICS = [
    "NULL Count", "Cardinality", "Max Length", "Min Length", "Top 10 Occurring Values",
    "Bottom 10 Occurring Values", "Type Histogram", "Populated Data",
]
PRECISION_LEVEL = "15"
MULTIPLE = {"Top 10 Occurring Values", "Bottom 10 Occurring Values"}


def metric_type(name: str) -> str:
    if name in MULTIPLE:
        return "Multiple Values"
    if name == "Type Histogram":
        return "Histogram"
    return "Single Value"


def metric_key(name: str, histogram_key: str) -> str:
    if name == "NULL Count":
        return "Count"
    if name == "Type Histogram":
        return histogram_key
    return name


def metric_rows(df: DataFrame, keys: list[str], numeric: Column, values: dict[str, Column],
                histogram_key: str = "Type Histogram") -> DataFrame:
    """One row per column and metric: ``metric_order, metric_type, metric_name, metric_key, value``.

    ``values`` maps every metric name to its display text; ``numeric``
    selects the 21-metric list, otherwise the 8-metric one.
    """
    def entries(names):
        return F.array(*[
            F.struct(F.lit(i + 1).alias("metric_order"), F.lit(metric_type(n)).alias("metric_type"),
                     F.lit(n).alias("metric_name"), F.lit(metric_key(n, histogram_key)).alias("metric_key"),
                     values[n].alias("value"))
            for i, n in enumerate(names)
        ])

    chosen = F.when(numeric, entries(NUMERIC_METRICS)).otherwise(entries(STRING_METRICS))
    return df.select(*keys, F.inline(chosen))

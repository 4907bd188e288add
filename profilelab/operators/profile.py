"""Column profiling over long-format cells.

Input cells have one row per (source, column, data row):
``location, separator, header, field_index, static_type, value`` where
``value`` is the cell as text (null for a null cell) and ``static_type`` is
the column's stored type class (null when it must be inferred from the
text, as for delimited files).

Metrics that need distinct values are derived from one frequency table, the count of each
distinct ``(source, column, value)``.  That aggregation is partial on the
map side, so repeated values (and a hot value holding a large share of a
column) shrink before the shuffle, and the source is scanned once for all
columns and metrics: later steps reuse the same shuffle output.  Counts,
lengths, types and ranges alone come straight from the cells
(``column_summary``), with one small row per task and column to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelab.functions.grammar import DOUBLE, INTEGER, NULL, NUMERIC_TYPES, STRING, number_value, value_class
from profilelab.operators.quantiles import exact_quantiles
from profilelab.session import cut_lineage
from profilelab.sources.tables import broadcast_small

SOURCE_KEY = ["location", "separator", "header"]
COLUMN_KEY = [*SOURCE_KEY, "field_index"]
TOP_K = 10
VALUE_CLASSES = [NULL, INTEGER, DOUBLE, STRING]

FREQ_LIST_TYPE = T.ArrayType(
    T.StructType([T.StructField("value", T.StringType()), T.StructField("n", T.LongType())])
)


def stored_type() -> Column:
    """The greatest ``static_type`` of a group, found by number: for the greatest text Spark would sort all rows of a task."""
    classes = F.array(*[F.lit(name) for name in sorted(VALUE_CLASSES)])
    return F.get(classes, F.max(F.array_position(classes, F.col("static_type"))).cast("int") - 1)


def value_attributes() -> list[Column]:
    """``value_class``, ``x`` (the number, for numeric text or numeric stored types) and ``length`` of a cell text."""
    value = F.col("value")
    static = F.col("static_type")
    vclass = F.when(value.isNull(), F.lit(NULL)).when(static.isNotNull(), static).otherwise(value_class(value))
    x = F.when(static.isin(*NUMERIC_TYPES), value.cast("double")).when(static.isNull(), number_value(value))
    return [vclass.alias("value_class"), x.alias("x"), F.length(value).alias("length")]


def column_summary(cells: DataFrame) -> DataFrame:
    """Cells per value class, type class, lengths and range of every column with cells, in one pass.

    Distinct values are not counted, so each task sends one row per column.
    """
    described = cells.select(*COLUMN_KEY, "static_type", *value_attributes())
    summed = described.groupBy(*COLUMN_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col("value_class") == name).alias(name) for name in VALUE_CLASSES],
        stored_type().alias("static_type"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    filled = F.col("row_count") - F.col(NULL)
    inferred = (
        F.when((filled == 0) | (F.col(STRING) > 0), F.lit(STRING))
        .when(F.col(DOUBLE) > 0, F.lit(DOUBLE))
        .otherwise(F.lit(INTEGER))
    )
    return summed.withColumn("field_type", F.coalesce("static_type", inferred)).withColumn("null_count", F.col(NULL))


def class_counts(summary: DataFrame) -> DataFrame:
    """Cells per value class that occurs in a column, from ``column_summary``."""
    entries = F.array(*[F.struct(F.lit(name).alias("value_class"), F.col(name).alias("n")) for name in VALUE_CLASSES])
    return summary.select(*COLUMN_KEY, F.inline(entries)).where("n > 0")


def value_frequencies(cells: DataFrame) -> DataFrame:
    """Count every distinct cell text per column, nulls included as one group.

    Adds ``value_attributes``, computed once per distinct value, after the
    reduction.
    """
    freq = cells.groupBy(*COLUMN_KEY, "static_type", "value").agg(F.count(F.lit(1)).alias("n"))
    return freq.select(*COLUMN_KEY, "static_type", "value", "n", *value_attributes())


def column_stats(freq: DataFrame) -> DataFrame:
    """Counts, lengths, type class, mean and range of every column with cells."""
    nonnull = F.col("value").isNotNull()
    stats = freq.groupBy(*COLUMN_KEY).agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("cardinality"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        stored_type().alias("static_type"),
        F.bool_and(F.when(nonnull, F.col("value_class") == INTEGER)).alias("_all_int"),
        F.bool_and(F.when(nonnull, F.col("value_class").isin(*NUMERIC_TYPES))).alias("_all_num"),
        F.sum(F.when(F.col("x").isNotNull(), F.col("n"))).alias("_n_x"),
        F.sum(F.col("n") * F.col("x")).alias("_sum_x"),
        F.min("x").alias("_min_x"),
        F.max("x").alias("_max_x"),
    )
    inferred = (
        F.when(F.col("_all_int"), F.lit(INTEGER)).when(F.col("_all_num"), F.lit(DOUBLE)).otherwise(F.lit(STRING))
    )
    field_type = F.coalesce(F.col("static_type"), inferred)
    numeric = field_type.isin(*NUMERIC_TYPES)
    return stats.select(
        *COLUMN_KEY,
        field_type.alias("field_type"),
        "row_count",
        "null_count",
        "cardinality",
        "min_length",
        "max_length",
        F.when(numeric, F.coalesce(F.col("_n_x"), F.lit(0))).cast("bigint").alias("n_values"),
        F.when(numeric, F.col("_sum_x") / F.col("_n_x")).alias("mean"),
        F.when(numeric, F.col("_min_x")).alias("min"),
        F.when(numeric, F.col("_max_x")).alias("max"),
    )


def column_moments(freq: DataFrame, stats: DataFrame) -> DataFrame:
    """Sample variance and standard deviation, population skewness and kurtosis.

    Central moments are summed in a second pass over the frequency table
    around the exact mean (two-pass, numerically stable).  The means are
    broadcast, so each task sums its share of a column before the shuffle.
    """
    numeric = stats.where(F.col("field_type").isin(*NUMERIC_TYPES)).select(
        *COLUMN_KEY, "n_values", "mean", "min", "max"
    )
    d = F.col("x") - F.col("mean")
    sums = (
        freq.where(F.col("x").isNotNull())
        .join(broadcast_small(numeric.select(*COLUMN_KEY, "mean")), COLUMN_KEY)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum(F.col("n") * d * d).alias("_m2"),
            F.sum(F.col("n") * d * d * d).alias("_m3"),
            F.sum(F.col("n") * d * d * d * d).alias("_m4"),
        )
    )
    n = F.col("n_values")
    constant = F.col("min") == F.col("max")
    m2 = F.col("_m2") / n
    variance = F.when(n < 2, F.lit(None).cast("double")).when(constant, F.lit(0.0)).otherwise(F.col("_m2") / (n - 1))
    skewness = F.when(constant | (F.col("_m2") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("_m3") / n) / F.pow(m2, 1.5)
    )
    kurtosis = F.when(constant | (F.col("_m2") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("_m4") / n) / (m2 * m2) - 3.0
    )
    return numeric.join(sums, COLUMN_KEY, "left").select(
        *COLUMN_KEY,
        "n_values",
        "mean",
        F.sqrt(variance).alias("stddev"),
        variance.alias("variance"),
        skewness.alias("skewness"),
        kurtosis.alias("kurtosis"),
    )


def exact_quartiles(freq: DataFrame, stats: DataFrame) -> DataFrame:
    """Exact, linearly interpolated quartiles of every numeric column.

    Works on the frequency table (distinct values with counts) by range
    refinement (``operators.quantiles``): no task ever holds all values
    of a column, however many distinct values it has.
    """
    numeric = stats.where(F.col("field_type").isin(*NUMERIC_TYPES)).select(*COLUMN_KEY)
    values = freq.where(F.col("x").isNotNull()).join(broadcast_small(numeric), COLUMN_KEY, "left_semi").select(*COLUMN_KEY, "x", "n")
    q = exact_quantiles(values, COLUMN_KEY, [0.25, 0.5, 0.75])
    return with_spread(
        numeric.join(q, COLUMN_KEY, "left").select(
            *COLUMN_KEY,
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def with_spread(quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("iqr", iqr).withColumn("semi_iqr", iqr / 2)


def ranked_values(freq: DataFrame, ascending: bool, k: int = TOP_K) -> DataFrame:
    """The ``k`` most (or least) frequent non-null texts of every column.

    Ties break by text in code point order.  ``row_number() <= k`` plans as
    a ``WindowGroupLimit``, which also runs before the shuffle, so each task
    sends at most ``k`` values per column.
    """
    order_n = F.col("n").asc() if ascending else F.col("n").desc()
    w = Window.partitionBy(*COLUMN_KEY).orderBy(order_n, F.col("value").asc())
    return (
        freq.where(F.col("value").isNotNull())
        .select(*COLUMN_KEY, "value", "n", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
    )


def collect_ranked(ranked: DataFrame, name: str) -> DataFrame:
    """Gather a ranked list (at most ``k`` rows per column) into an ordered array."""
    gathered = ranked.groupBy(*COLUMN_KEY).agg(F.sort_array(F.collect_list(F.struct("rank", "value", "n"))).alias("_l"))
    return gathered.select(
        *COLUMN_KEY,
        F.transform("_l", lambda s: F.struct(s["value"].alias("value"), s["n"].alias("n"))).alias(name),
    )


def type_histogram(freq: DataFrame) -> DataFrame:
    """Cells per value class (NULL, INTEGER, DOUBLE, STRING) of every column."""
    return freq.groupBy(*COLUMN_KEY, "value_class").agg(F.sum("n").cast("bigint").alias("n"))


PROFILE_COLUMNS = [
    "field_name",
    "field_type",
    "row_count",
    "null_count",
    "populated_pct",
    "cardinality",
    "min_length",
    "max_length",
    "mode",
    "mode_count",
    "mean",
    "stddev",
    "variance",
    "skewness",
    "kurtosis",
    "min",
    "q1",
    "median",
    "q3",
    "max",
    "iqr",
    "semi_iqr",
    "top_values",
    "bottom_values",
]


def profile(columns: DataFrame, freq: DataFrame, row_counts: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Every metric of every column, one row per column.

    ``columns`` lists ``location, separator, header, field_index,
    field_name, static_type``; ``row_counts`` gives ``row_count`` per source
    (so a source without data rows still gets one row per column, with zero
    counts and null statistics).
    """
    stats = stats if stats is not None else cut_lineage(column_stats(freq))
    moments = column_moments(freq, stats)
    quartiles = exact_quartiles(freq, stats)
    top = ranked_values(freq, ascending=False)
    # Only columns of text list their rarest values; ranking those of all others would sort them for nothing.
    texts = broadcast_small(stats.where(~F.col("field_type").isin(*NUMERIC_TYPES)).select(*COLUMN_KEY))
    bottom = ranked_values(freq.join(texts, COLUMN_KEY, "left_semi"), ascending=True)
    most_frequent = F.get("top_values", F.lit(0))
    empty = F.array().cast(FREQ_LIST_TYPE)

    inferred_type = F.coalesce(F.col("field_type"), F.col("static_type"), F.lit(STRING))
    numeric = inferred_type.isin(*NUMERIC_TYPES)
    row_count = F.coalesce(F.col("rc"), F.lit(0)).cast("bigint")
    null_count = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")

    joined = (
        columns.join(row_counts.select(*SOURCE_KEY, F.col("row_count").alias("rc")), SOURCE_KEY, "left")
        .join(stats.drop("row_count"), COLUMN_KEY, "left")
        .join(moments.drop("n_values", "mean"), COLUMN_KEY, "left")
        .join(quartiles, COLUMN_KEY, "left")
        .join(collect_ranked(top, "top_values"), COLUMN_KEY, "left")
        .join(collect_ranked(bottom, "bottom_values"), COLUMN_KEY, "left")
    )

    def num(c: str) -> Column:
        return F.when(numeric, F.col(c)).alias(c)

    return joined.select(
        *COLUMN_KEY,
        "field_name",
        inferred_type.alias("field_type"),
        row_count.alias("row_count"),
        null_count.alias("null_count"),
        F.when(row_count > 0, 100.0 * (row_count - null_count) / row_count).alias("populated_pct"),
        F.coalesce(F.col("cardinality"), F.lit(0)).cast("bigint").alias("cardinality"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
        most_frequent["value"].alias("mode"),
        most_frequent["n"].alias("mode_count"),
        num("mean"),
        num("stddev"),
        num("variance"),
        num("skewness"),
        num("kurtosis"),
        num("min"),
        num("q1"),
        num("median"),
        num("q3"),
        num("max"),
        num("iqr"),
        num("semi_iqr"),
        F.coalesce(F.col("top_values"), empty).alias("top_values"),
        F.when(~numeric, F.coalesce(F.col("bottom_values"), empty)).alias("bottom_values"),
    )

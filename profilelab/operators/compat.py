"""The original profiler's report values, quirks included.

Reproduced on purpose (these are what reports written by the original
service contain, so a migration can compare like with like):

* typing by characters: a column is numeric when no non-null value holds
  anything but digits, ``+``, ``-`` and ``.`` (so ``2024-01-01`` is
  numeric and ``1e3`` is not); INTEGER without any ``.``, else DOUBLE;
  stored tables report ``Numeric`` / ``String`` by the same rule, whatever
  their columns' stored types;
* moments and quartiles are ``ceil(round(x, 2))`` shown as doubles
  (``-0.79`` shows ``-0.0``); values that do not parse count as null;
* the interquartile range comes from the rounded-up quartiles; its half is
  rounded (delimited) or rounded up (stored tables);
* min and max compare text, so ``9`` beats ``100``;
* populated share is rounded up for numeric columns, to 2 places for text;
* frequency lists count values with ``COUNT(column)``, so the null group
  counts 0 and shows as ``NULL (NULL)``: last among the top values, first
  among the bottom ones;
* the mode is ``NULL`` whenever the mean is; the type histogram is the
  cardinality under the key ``UNSIGNED NUMERIC``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelab.functions.formatting import NULL_TEXT, frequency_text, integer_text, text_or_null
from profilelab.operators.metrics import PRECISION_LEVEL, metric_rows
from profilelab.operators.profile import COLUMN_KEY
from profilelab.operators.quantiles import exact_quantiles
from profilelab.session import cut_lineage
from profilelab.sources.tables import broadcast_small

NON_NUMERIC_CHAR = r"[^-+.0-9]"


def _rounded_up(x: Column) -> Column:
    """``ceil(round(x, 2))`` rendered as a double, keeping the sign of ``-0.0``."""
    r = F.ceil(F.round(x, 2)).cast("double")
    text = F.when((x < 0) & (r == 0), F.lit("-0.0")).otherwise(r.cast("string"))
    return F.coalesce(text, F.lit(NULL_TEXT))


def compat_metrics(freq: DataFrame, columns: DataFrame) -> DataFrame:
    """Compat metric rows for every column (``columns`` gives names and stored types)."""
    nonnull = F.col("value").isNotNull()
    f = freq.withColumn("cx", F.col("value").try_cast("double"))
    per = cut_lineage(f.groupBy(*COLUMN_KEY).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(nonnull, F.col("n"))).alias("nonnull"),
        F.count("value").alias("cardinality"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.bool_and(F.when(nonnull, ~F.col("value").rlike(NON_NUMERIC_CHAR))).alias("char_numeric"),
        F.bool_or(F.when(nonnull, F.col("value").contains("."))).alias("has_dot"),
        F.min("value").alias("min_text"),
        F.max("value").alias("max_text"),
        F.sum(F.when(F.col("cx").isNotNull(), F.col("n"))).alias("nx"),
        F.sum(F.col("n") * F.col("cx")).alias("sx"),
    ))
    quartiles = exact_quantiles(f.select(*COLUMN_KEY, F.col("cx").alias("x"), "n"), COLUMN_KEY, [0.25, 0.5, 0.75])
    mean = F.col("sx") / F.col("nx")
    # The means are broadcast, so that the values of one column stay spread over many tasks.
    means = broadcast_small(per.select(*COLUMN_KEY, mean.alias("mu")))
    moments = f.where(F.col("cx").isNotNull()).join(means, COLUMN_KEY).groupBy(*COLUMN_KEY).agg(
        F.sum(F.col("n") * F.pow(F.col("cx") - F.col("mu"), 2)).alias("m2"),
        F.sum(F.col("n") * F.pow(F.col("cx") - F.col("mu"), 3)).alias("m3"),
        F.sum(F.col("n") * F.pow(F.col("cx") - F.col("mu"), 4)).alias("m4"),
    )
    # Frequencies as the original counted them: COUNT(column) gives the null group 0.
    counted = f.select(*COLUMN_KEY, "value", F.when(nonnull, F.col("n")).otherwise(F.lit(0)).alias("c"))
    top_w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("c").desc(), F.col("value").asc_nulls_last())
    bottom_w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("c").asc(), F.col("value").asc_nulls_first())

    def listed(w, name):
        ranked = counted.select(*COLUMN_KEY, "value", "c", F.row_number().over(w).alias("r")).where("r <= 10")
        return ranked.groupBy(*COLUMN_KEY).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("r", "value", "c"))),
                        lambda s: F.struct(s["value"].alias("value"),
                                           F.when(s["value"].isNotNull(), s["c"]).alias("n"))).alias(name)
        )

    j = (
        columns.join(per, COLUMN_KEY, "left").join(moments, COLUMN_KEY, "left").join(quartiles, COLUMN_KEY, "left")
        .join(listed(top_w, "top"), COLUMN_KEY, "left").join(listed(bottom_w, "bottom"), COLUMN_KEY, "left")
    )
    stored = F.col("static_type").isNotNull()
    numeric = F.coalesce(F.col("char_numeric"), F.lit(False))
    field_type = F.when(stored, F.when(numeric, F.lit("Numeric")).otherwise(F.lit("String"))).otherwise(
        F.when(numeric & ~F.coalesce(F.col("has_dot"), F.lit(False)), F.lit("INTEGER"))
        .when(numeric, F.lit("DOUBLE")).otherwise(F.lit("STRING"))
    )
    n = F.col("nx")
    m2 = F.col("m2") / n
    variance = F.when(n >= 2, F.col("m2") / (n - 1))
    skew = F.when(F.col("m2") > 0, (F.col("m3") / n) / F.pow(m2, 1.5))
    kurt = F.when(F.col("m2") > 0, (F.col("m4") / n) / (m2 * m2) - 3)
    q1c = F.ceil(F.round(F.col("q")[0], 2)).cast("double")
    q3c = F.ceil(F.round(F.col("q")[2], 2)).cast("double")
    iqr = q3c - q1c
    semi = F.when(stored, F.ceil(iqr / 2).cast("double").cast("string")).otherwise(
        F.round(iqr / 2, 0).cast("bigint").cast("string")
    )
    rows = F.col("rows")
    pct = 100.0 * F.col("nonnull") / rows
    populated = F.when(numeric, F.ceil(pct).cast("double").cast("string")).otherwise(F.round(pct, 2).cast("string"))
    mean_text = _rounded_up(mean)
    values = {
        "Mean": mean_text,
        "Mode": F.when(mean.isNull(), F.lit(NULL_TEXT)).otherwise(text_or_null(F.col("top")[0]["value"])),
        "Standard Deviation": _rounded_up(F.sqrt(variance)),
        "Variance": _rounded_up(variance),
        "Kurtosis": _rounded_up(kurt),
        "Skewness": _rounded_up(skew),
        "Cardinality": integer_text(F.coalesce("cardinality", F.lit(0))),
        "Median": _rounded_up(F.col("q")[1]),
        "First Quartile": _rounded_up(F.col("q")[0]),
        "Semi Quartile": F.coalesce(semi, F.lit(NULL_TEXT)),
        "Third Quartile": _rounded_up(F.col("q")[2]),
        "Max": text_or_null(F.col("max_text")),
        "Min": text_or_null(F.col("min_text")),
        "Precision Level": F.lit(PRECISION_LEVEL),
        "NULL Count": integer_text(F.coalesce(rows - F.col("nonnull"), rows, F.lit(0))),
        "Type Histogram": integer_text(F.coalesce("cardinality", F.lit(0))),
        "Max Length": integer_text(F.col("max_length")),
        "Min Length": integer_text(F.col("min_length")),
        "Inter Quartile": F.coalesce(iqr.cast("string"), F.lit(NULL_TEXT)),
        "Top 10 Occurring Values": frequency_text(F.coalesce("top", F.array())),
        "Bottom 10 Occurring Values": frequency_text(F.coalesce("bottom", F.array())),
        "Populated Data": F.coalesce(populated, F.lit(NULL_TEXT)),
    }
    out = j.withColumn("field_type", field_type).withColumn("_numeric", numeric)
    return metric_rows(out, [*COLUMN_KEY, "field_name", "field_type"], F.col("_numeric"), values, "UNSIGNED NUMERIC")

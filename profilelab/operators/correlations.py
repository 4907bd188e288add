"""How strongly numeric columns move together, from one pass over the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.operators.profile import SOURCE_KEY


def pair_correlations(rows: DataFrame) -> DataFrame:
    """Rows and Pearson correlation for each source and pair of columns that are both filled in at least one row.

    ``rows`` hold the numbers of a data row as an array of ``field_index``
    and ``x`` in column order.  Sums are built within each task, so only a row for each pair
    of columns is shuffled.  Where one side has a single value, the correlation is null.
    """
    filled = rows.select(*SOURCE_KEY, F.filter("numbers", lambda number: number["x"].isNotNull()).alias("numbers"))
    firsts = filled.select(*SOURCE_KEY, "numbers", F.posexplode("numbers").alias("at", "one"))
    later = F.slice("numbers", F.col("at") + 2, F.size("numbers"))
    pairs = firsts.select(*SOURCE_KEY, "one", F.explode(later).alias("other")).select(
        *SOURCE_KEY, F.col("one.field_index").alias("field_index"), F.col("other.field_index").alias("other_index"),
        F.col("one.x").alias("x"), F.col("other.x").alias("y"))
    sums = pairs.groupBy(*SOURCE_KEY, "field_index", "other_index").agg(
        F.count(F.lit(1)).alias("n_rows"), F.covar_pop("x", "y").alias("together"), F.stddev_pop("x").alias("spread_x"), F.stddev_pop("y").alias("spread_y"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"))
    value = F.try_divide(F.try_divide("together", "spread_x"), F.col("spread_y"))
    return sums.select(*SOURCE_KEY, "field_index", "other_index", "n_rows",
                       F.when(F.col("varied"), F.greatest(F.least(value, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))

"""Columns whose values all occur in a key: how undocumented tables can be joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.session import cut_lineage

COLUMN = ["location", "field_name"]


def reference_candidates(cells: DataFrame) -> DataFrame:
    """Pairs of a column and a key that has all of the column's texts, from cells ``(location, field_name, value)``.

    A key has no null and no text twice.  Counts and ranges rule out most pairs
    first.  Then each text is sent once with the columns that have it, and the
    texts that a column shares with a key are counted.
    """
    spark = cells.sparkSession
    texts = cut_lineage(cells.groupBy(*COLUMN, "value").agg(F.count(F.lit(1)).alias("n")))
    filled = F.col("value").isNotNull()
    columns = texts.groupBy(*COLUMN).agg(
        F.count("value").alias("n_values"), F.min("value").alias("least"), F.max("value").alias("greatest"),
        F.bool_and(filled & (F.col("n") == 1)).alias("is_key")).where("n_values > 0").collect()  # a row for each column of the catalogue
    pairs = [(*column[:2], *key[:2], column.n_values, key.n_values) for key in columns if key.is_key for column in columns
             if column[:2] != key[:2] and column.n_values <= key.n_values and key.least <= column.least and column.greatest <= key.greatest]
    pairs = spark.createDataFrame(pairs, "location string, field_name string, key_location string, key_field_name string, n_values bigint, n_key_values bigint")
    sides = pairs.select(*COLUMN).union(pairs.select("key_location", "key_field_name")).distinct()
    holders = texts.where(filled).join(F.broadcast(sides), COLUMN).groupBy("value").agg(F.collect_list(F.struct(*COLUMN)).alias("holders"))
    keys = pairs.groupBy(*COLUMN).agg(F.collect_list(F.struct(F.col("key_location").alias("location"), F.col("key_field_name").alias("field_name"))).alias("keys"))
    shared = (holders.select("holders", F.inline("holders")).join(F.broadcast(keys), COLUMN)
              .select(*COLUMN, F.explode(F.array_intersect("holders", "keys")).alias("key"))
              .groupBy(*COLUMN, F.col("key.location").alias("key_location"), F.col("key.field_name").alias("key_field_name"))
              .agg(F.count(F.lit(1)).alias("n_shared")))
    return pairs.join(shared, [*COLUMN, "key_location", "key_field_name"]).where("n_shared = n_values").select(
        *COLUMN, "key_location", "key_field_name", "n_values", "n_key_values", (F.col("n_values") / F.col("n_key_values")).alias("coverage"))

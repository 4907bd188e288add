"""Exact quantiles of large columns without gathering a column in one task.

Input rows are ``(keys..., x, n)``: a value and how often it occurs (the
frequency table).  For every group and every target rank, the range of
values that can hold the rank is narrowed round by round:

1. the current range is cut into ``BUCKETS`` equal slices and the counts
   per slice are aggregated (map-side partial aggregation, so a heavily
   repeated value costs one row per task);
2. a running count over the at most ``BUCKETS`` slices of each target
   (a small window) finds the slice holding the rank, which becomes the new
   range, with the count of values below it carried along;
3. once a range holds at most ``LEAF_VALUES`` distinct values, those values
   are ranked exactly with a window over that range alone.

Each round's state is one row per target rank, checkpointed to the shared
checkpoint folder; rounds loop on the driver only over that small state.
Quantiles interpolate linearly at position ``p * (n - 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilelab.session import checkpoint_root
from profilelab.sources.tables import broadcast_small

BUCKETS = 1 << 16
LEAF_VALUES = 50_000
MAX_ROUNDS = 64


def _targets(values: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    totals = values.groupBy(*keys).agg(
        F.sum("n").alias("_total"), F.min("x").alias("_a"), F.max("x").alias("_b"), F.count(F.lit(1)).alias("_distinct")
    )
    entries = F.array(*[F.struct(F.lit(i).alias("q"), F.lit(p).alias("p")) for i, p in enumerate(probs)])
    t = totals.select(*keys, "_total", "_a", "_b", "_distinct", F.inline(entries))
    pos = F.col("p") * (F.col("_total") - 1)
    ranks = t.select(*keys, "q", pos.alias("pos"), "_a", "_b", "_distinct",
                     F.explode(F.array_distinct(F.array(F.floor(pos), F.ceil(pos)))).alias("r"))
    return ranks


def exact_quantiles(values: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """One row per group: ``keys..., q`` (array of the quantiles in ``probs`` order)."""
    spark = values.sparkSession
    checkpoint_root(spark)
    values = values.where(F.col("x").isNotNull() & ~F.isnan("x")).select(*keys, "x", "n")
    ranks = _targets(values, keys, probs).checkpoint(eager=True)
    state = ranks.select(*keys, "r", F.col("_a").alias("a"), F.col("_b").alias("b"),
                         F.lit(0).cast("long").alias("base"), F.col("_distinct").alias("distinct")).distinct()
    state = state.checkpoint(eager=True)
    rounds = 0
    while rounds < MAX_ROUNDS and state.where(F.col("distinct") > LEAF_VALUES).limit(1).count() > 0:
        rounds += 1
        open_ = state.where(F.col("distinct") > LEAF_VALUES)
        width = (F.col("b") - F.col("a")) / F.lit(BUCKETS)
        bucket = F.when(F.col("b") > F.col("a"),
                        F.least(F.floor((F.col("x") - F.col("a")) / width), F.lit(BUCKETS - 1))).otherwise(F.lit(0))
        counted = (
            values.join(broadcast_small(open_), keys)
            .where((F.col("x") >= F.col("a")) & (F.col("x") <= F.col("b")))
            .groupBy(*keys, "r", "base", bucket.alias("bucket"))
            .agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("d"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        )
        w = Window.partitionBy(*keys, "r").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        cum = counted.withColumn("_cum", F.sum("cnt").over(w))
        chosen = cum.where((F.col("base") + F.col("_cum") - F.col("cnt") <= F.col("r")) & (F.col("r") < F.col("base") + F.col("_cum")))
        refined = chosen.select(*keys, "r", F.col("lo").alias("a"), F.col("hi").alias("b"),
                                (F.col("base") + F.col("_cum") - F.col("cnt")).alias("base"),
                                F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.col("d")).alias("distinct"))
        state = state.where(F.col("distinct") <= LEAF_VALUES).unionByName(refined).checkpoint(eager=True)
    inside = values.join(broadcast_small(state), keys).where((F.col("x") >= F.col("a")) & (F.col("x") <= F.col("b")))
    leaf = inside.groupBy(*keys, "r", "base", "x").agg(F.sum("n").alias("cnt"))
    w = Window.partitionBy(*keys, "r").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    located = leaf.withColumn("_cum", F.sum("cnt").over(w)).where(
        (F.col("base") + F.col("_cum") - F.col("cnt") <= F.col("r")) & (F.col("r") < F.col("base") + F.col("_cum"))
    ).select(*keys, "r", F.col("x").alias("v"))
    at = ranks.join(located, [*keys, "r"])
    per_q = at.groupBy(*keys, "q", "pos").agg(F.min_by("v", "r").alias("v_lo"), F.max_by("v", "r").alias("v_hi"))
    interp = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    return per_q.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("q", interp.alias("v")))), lambda s: s["v"]).alias("q")
    )

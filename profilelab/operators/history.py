"""Training logs: per-epoch history and the early-stopping rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def training_history(log: DataFrame) -> DataFrame:
    """One row per (run, epoch) from the latest attempt that logged the epoch.

    Identical repeated rows count once.  Step rows give ``n_steps`` and the
    mean of non-null losses; the validation row (null step) gives the
    accuracy (the greatest if an attempt logged several).
    """
    rows = log.dropDuplicates()
    step = F.col("step").isNotNull()
    per_attempt = rows.groupBy("run_id", "epoch", "attempt").agg(
        F.count(F.when(step, F.lit(1))).alias("n_steps"),
        F.avg(F.when(step, F.col("loss"))).alias("mean_loss"),
        F.max(F.when(~step, F.col("valid_accuracy"))).alias("valid_accuracy"),
    )
    latest = per_attempt.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct("attempt", "n_steps", "mean_loss", "valid_accuracy"), "attempt").alias("s")
    )
    return latest.select(
        "run_id", "epoch",
        F.col("s.attempt").alias("attempt"),
        F.col("s.n_steps").cast("bigint").alias("n_steps"),
        F.col("s.mean_loss").alias("mean_loss"),
        F.col("s.valid_accuracy").alias("valid_accuracy"),
    )


def early_stop_epochs(history: DataFrame) -> DataFrame:
    """Where the early-stopping rule stops each run, and its best epoch.

    Epochs with a validation accuracy are visited in order; the run stops
    at the first epoch strictly below its predecessor (equal continues),
    else at the last one.  The best epoch has the highest accuracy up to
    the stop, the earliest on ties.  A run has one row per epoch, so the
    per-run window is small.
    """
    logged = history.groupBy("run_id").agg(F.count(F.lit(1)).alias("epochs_logged"))
    listed = history.where(F.col("valid_accuracy").isNotNull())
    w = Window.partitionBy("run_id").orderBy("epoch")
    marked = listed.withColumn("fell", F.col("valid_accuracy") < F.lag("valid_accuracy").over(w))
    stops = marked.groupBy("run_id").agg(
        F.min(F.when(F.col("fell"), F.col("epoch"))).alias("_first_fall"),
        F.max("epoch").alias("_last"),
    )
    stops = stops.select(
        "run_id",
        F.coalesce("_first_fall", "_last").alias("stop_epoch"),
        F.col("_first_fall").isNotNull().alias("stopped_early"),
    )
    upto = marked.join(stops, "run_id").where(F.col("epoch") <= F.col("stop_epoch"))
    best = upto.groupBy("run_id", "stop_epoch", "stopped_early").agg(
        F.max_by(F.struct("epoch", "valid_accuracy"), F.struct(F.col("valid_accuracy"), -F.col("epoch"))).alias("b")
    )
    return best.join(logged, "run_id").select(
        "run_id",
        "epochs_logged",
        F.col("stop_epoch").cast("int"),
        "stopped_early",
        F.col("b.epoch").cast("int").alias("best_epoch"),
        F.col("b.valid_accuracy").alias("best_accuracy"),
    )

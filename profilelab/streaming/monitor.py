"""Early-stopping monitor over training logs as they are written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.operators.history import early_stop_epochs
from profilelab.streaming.common import job_folders, run_available, table_stream


def start_training_monitor(log: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Keep per-(run, epoch, attempt) step statistics as state; publish the stopping rule.

    Repeated rows count once.  The state is one row per logged epoch and
    attempt, so a restart's rows replace an earlier attempt's epochs even
    when they arrive after that attempt's later epochs.
    """
    trigger = trigger or {"availableNow": True}
    rows = log.dropDuplicates()
    step = F.col("step").isNotNull()
    per_attempt = rows.groupBy("run_id", "epoch", "attempt").agg(
        F.count(F.when(step, F.lit(1))).alias("n_steps"),
        F.sum(F.when(step, F.col("loss"))).alias("_loss_sum"),
        F.count(F.when(step, F.col("loss"))).alias("_loss_n"),
        F.max(F.when(~step, F.col("valid_accuracy"))).alias("valid_accuracy"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempts = batch.withColumn("mean_loss", F.col("_loss_sum") / F.col("_loss_n"))
        latest = attempts.groupBy("run_id", "epoch").agg(
            F.max_by(F.struct("attempt", "n_steps", "mean_loss", "valid_accuracy"), "attempt").alias("s")
        )
        history = latest.select("run_id", "epoch", "s.attempt", F.col("s.n_steps").cast("bigint").alias("n_steps"),
                                "s.mean_loss", "s.valid_accuracy")
        early_stop_epochs(history).write.mode("overwrite").parquet(os.path.join(store, "early_stop"))

    return [
        per_attempt.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    ]


def stream_training_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopping epoch and best epoch per run after streaming the whole training log."""
    store, checkpoint = job_folders(spark, "training-monitor")
    run_available(start_training_monitor(table_stream(spark, data_dir, "epoch_log"), store, checkpoint))
    return spark.read.parquet(os.path.join(store, "early_stop"))

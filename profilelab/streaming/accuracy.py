"""Accuracy of every scoring run, kept current while scored rows stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.functions.scores import argmax_class
from profilelab.streaming.common import job_folders, run_available, table_stream


def start_run_accuracy(scored: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Deduplicate identical rows (however far apart), then aggregate per run.

    The de-duplication state holds every distinct row (no
    watermark can bound it, since a repeat may arrive at any time); use
    the RocksDB state store provider for large streams.  Late rows simply
    join their run's aggregate.
    """
    trigger = trigger or {"availableNow": True}
    rows = scored.dropDuplicates()
    ev = rows.where(F.col("actual").isNotNull() & F.col("scores").isNotNull()).withColumn(
        "predicted", argmax_class(F.col("scores"))
    )
    per_run = ev.groupBy("run_id").agg(
        F.min("model").alias("model"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("actual") == F.col("predicted")).cast("long")).alias("n_correct"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("accuracy", 100.0 * F.col("n_correct") / F.col("n_rows"))
        out.write.mode("overwrite").parquet(os.path.join(store, "run_accuracy"))

    return [
        per_run.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    ]


def stream_run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run accuracy after streaming the whole scored photo table."""
    store, checkpoint = job_folders(spark, "run-accuracy")
    run_available(start_run_accuracy(table_stream(spark, data_dir, "scored_photos"), store, checkpoint))
    return spark.read.parquet(os.path.join(store, "run_accuracy"))

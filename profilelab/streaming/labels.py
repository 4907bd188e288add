"""Running counts of photo records per label as metadata batches arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.operators.manifest import keep_id, quarantine_reason
from profilelab.sources.photos import parse_photo_lines
from profilelab.streaming.common import job_folders, run_available, table_stream


def start_label_counts(lines: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Start two queries over streamed photo lines: label counts and quarantine.

    Counts are a streaming aggregation (state: one row per label); each
    micro-batch rewrites the small count table.  Quarantined lines are
    appended to a file sink, which records committed files so a restart
    never writes a line twice.
    """
    trigger = trigger or {"availableNow": True}
    parsed = parse_photo_lines(lines)
    kept = parsed.where(F.col("parse_ok") & keep_id(F.col("photo_id")))
    counts = kept.groupBy(F.col("label").alias("label_name")).agg(F.count(F.lit(1)).alias("n_records"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(store, "label_counts"))

    q1 = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", os.path.join(checkpoint, "counts")).trigger(**trigger).start()
    )
    bad = quarantine_reason(parsed).where(F.col("reason").isNotNull()).select("batch", "line_no", "reason", "record")
    q2 = (
        bad.writeStream.format("parquet").option("path", os.path.join(store, "quarantine"))
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).trigger(**trigger).start()
    )
    return [q1, q2]


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts after streaming the whole photo record table."""
    store, checkpoint = job_folders(spark, "label-counts")
    run_available(start_label_counts(table_stream(spark, data_dir, "photo_records"), store, checkpoint))
    return spark.read.parquet(os.path.join(store, "label_counts"))

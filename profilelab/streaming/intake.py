"""Decode photo files as they land, quarantining those that do not decode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.session import ship_package
from profilelab.sources.images import decode_images
from profilelab.streaming.common import job_folders, run_available, table_stream


def start_image_intake(files: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Stateless decode of each arriving file, appended to a file sink.

    The file sink's commit log makes each file's row appear exactly once
    across restarts; undecodable files also go to a quarantine sink.
    """
    trigger = trigger or {"availableNow": True}
    rows = decode_images(files)
    q1 = (
        rows.writeStream.format("parquet").option("path", os.path.join(store, "decoded"))
        .option("checkpointLocation", os.path.join(checkpoint, "decoded")).trigger(**trigger).start()
    )
    bad = rows.where(~F.col("valid")).select("path", "photo_id")
    q2 = (
        bad.writeStream.format("parquet").option("path", os.path.join(store, "quarantine"))
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).trigger(**trigger).start()
    )
    return [q1, q2]


def stream_image_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo file decoded once, after streaming the whole photo folder table."""
    ship_package(spark)
    store, checkpoint = job_folders(spark, "image-intake")
    run_available(start_image_intake(table_stream(spark, data_dir, "image_files"), store, checkpoint))
    return spark.read.parquet(os.path.join(store, "decoded"))

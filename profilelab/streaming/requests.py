"""Serve profiling requests continuously and keep the keyed report store current.

Submissions stream in arrival order.  Each is validated against the known
sources (a stream-static join).  Spark's state store keeps, per request
id, the standing accepted submission (greatest arrival among accepted
ones) and the latest arrival.  Every micro-batch profiles the sources of
the ids that changed and upserts their report rows by ``request_id``; a
rejected resubmission changes only the latest arrival, never removes the
standing report.  Client clocks play no part, so late ``submitted_at``
values cause no drops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.operators.requests import validate_submissions
from profilelab.plans.profiling import SOURCE_KEY, ProfilingJob
from profilelab.plans.reports import source_reports
from profilelab.session import cut_lineage
from profilelab.sources.keyed_store import add_batch, latest_rows
from profilelab.sources.requests import parse_profile_requests
from profilelab.streaming.common import job_folders, run_available, table_stream


def start_request_stream(job: ProfilingJob, submissions: DataFrame, store: str, checkpoint: str,
                         trigger: dict | None = None):
    """Start the streaming query; ``job`` supplies the static lines and tables."""
    trigger = trigger or {"availableNow": True}
    checked = validate_submissions(parse_profile_requests(submissions), job.paths, job.tables.keys())
    accepted = F.col("status") == "accepted"
    state = checked.groupBy("request_id").agg(
        F.max_by(F.when(accepted, F.struct("request_seq", "kind", "object_name", *SOURCE_KEY)),
                 F.when(accepted, F.col("request_seq"))).alias("standing"),
        F.max("request_seq").alias("latest_seq"),
    )
    rejected = checked.where(~accepted).select("request_id", "request_seq", "status", "location")

    reports_path = os.path.join(store, "reports")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.col("standing").isNotNull()).select(
            "request_id", "latest_seq",
            *[F.col(f"standing.{c}").alias(c) for c in ("request_seq", "kind", "object_name", *SOURCE_KEY)],
        )
        existing = latest_rows(job.spark, reports_path, "request_id")
        carried = None
        if existing is not None:
            stored = existing.select("request_id", F.col("request_seq").alias("_stored_seq"))
            marked = changed.join(stored, "request_id", "left")
            # Same standing submission: keep the stored report, update the latest arrival only.
            carried = cut_lineage(
                existing.drop("latest_seq").join(
                    marked.where(F.col("_stored_seq") == F.col("request_seq")).select("request_id", "latest_seq"),
                    "request_id",
                )
            )
            changed = marked.where(F.col("_stored_seq").isNull() | (F.col("_stored_seq") != F.col("request_seq"))).drop(
                "_stored_seq"
            )
        scoped = ProfilingJob(job.spark, job.requests, job.lines, job.tables, source_list=changed)
        reports = changed.join(source_reports(scoped), SOURCE_KEY, "left").select(
            "request_id", "request_seq", "latest_seq", F.lit("accepted").alias("status"), "kind", "object_name",
            *SOURCE_KEY, "row_count", "column_count", "fields",
        )
        if carried is not None:
            reports = reports.unionByName(carried.select(*reports.columns))
        add_batch(reports, reports_path, "request_id")

    q1 = (
        state.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(checkpoint, "reports")).trigger(**trigger).start()
    )
    q2 = (
        rejected.writeStream.format("parquet").option("path", os.path.join(store, "rejected"))
        .option("checkpointLocation", os.path.join(checkpoint, "rejected")).trigger(**trigger).start()
    )
    return [q1, q2]


def store_state(spark: SparkSession, store: str) -> DataFrame:
    """The report store as one row per request id."""
    reports = latest_rows(spark, os.path.join(store, "reports"), "request_id")
    return reports.select(
        "request_id", "request_seq", *SOURCE_KEY, F.col("row_count").cast("bigint"), F.col("column_count").cast("int"),
        (F.col("request_seq") == F.col("latest_seq")).alias("standing_is_latest"),
    )


def stream_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store state after streaming every submitted profiling request."""
    job = ProfilingJob.from_folder(spark, data_dir)
    store, checkpoint = job_folders(spark, "request-stream")
    run_available(start_request_stream(job, table_stream(spark, data_dir, "profile_requests"), store, checkpoint))
    return store_state(spark, store)

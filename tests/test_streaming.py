"""Streaming jobs end in the same state as their batch counterparts, also across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from profilelab.plans import evaluation, images, photos, reports
from profilelab.streaming import accuracy, intake, labels, monitor, requests
from profilelab.streaming.common import folder_stream, run_available

from .oracle import rows_of_spark

PAIRS = [
    (labels.stream_label_counts, lambda s, d: photos.label_distribution(s, d).select("label_name", "n_records")),
    (accuracy.stream_run_accuracy, evaluation.accuracy_by_run),
    (monitor.stream_training_monitor, evaluation.early_stop_epochs),
    (intake.stream_image_intake, images.decode_images),
    (requests.stream_profile_requests, reports.report_store_state),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("stream,batch", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, data_root, folder, stream, batch):
    d = os.path.join(data_root, folder)
    got = stream(spark, d)
    want = batch(spark, d)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_label_counts_resume_after_stop(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "photo_records.parquet"))
    landing = str(tmp_path / "landing")
    parts = lines.withColumn("_part", F.pmod(F.col("line_no"), F.lit(3)))
    for p in range(3):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(landing, f"part{p}"))
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)

    def deliver(p):
        src = os.path.join(landing, f"part{p}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(incoming, f"batch{p}.parquet"))

    deliver(0)
    deliver(1)
    run_available(labels.start_label_counts(folder_stream(spark, incoming, lines.schema, 1), store, checkpoint))
    deliver(2)
    run_available(labels.start_label_counts(folder_stream(spark, incoming, lines.schema, 1), store, checkpoint))
    got = spark.read.parquet(os.path.join(store, "label_counts"))
    want = photos.label_distribution(spark, sf001).select("label_name", "n_records")
    assert rows_of_spark(got) == rows_of_spark(want)
    quarantined = spark.read.parquet(os.path.join(store, "quarantine"))
    assert quarantined.count() == photos.quarantine_photo_records(spark, sf001).count()


def test_request_stream_over_several_batches_matches_store_state(spark, sf001, tmp_path):
    from profilelab.plans.profiling import ProfilingJob

    subs = spark.read.parquet(os.path.join(sf001, "profile_requests.parquet"))
    incoming = str(tmp_path / "incoming")
    staged = str(tmp_path / "staged")
    n = subs.count()
    cuts = [0, n // 3, 2 * n // 3, n + 1]
    for i in range(3):
        part = subs.where((F.col("request_seq") > cuts[i]) & (F.col("request_seq") <= cuts[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(staged, f"p{i}"))
    os.makedirs(incoming)
    job = ProfilingJob.from_folder(spark, sf001)
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    for i in range(3):
        src = os.path.join(staged, f"p{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(incoming, f"b{i}.parquet"))
        run_available(requests.start_request_stream(job, folder_stream(spark, incoming, subs.schema, 1), store, checkpoint))
    got = requests.store_state(spark, store)
    want = reports.report_store_state(spark, sf001)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)

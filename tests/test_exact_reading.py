"""Long quoted fields, text after JSON objects, unusual ids, and tables stored as folders."""

from pyspark.sql import functions as F

from profilelab.operators.manifest import read_manifest, write_manifest
from profilelab.session import build_session, checkpoint_root, scratch_path
from profilelab.sources.delimited import split_fields
from profilelab.sources.photos import parse_photo_lines
from profilelab.streaming.accuracy import stream_run_accuracy
from profilelab.streaming.common import table_stream


def test_a_quoted_field_of_a_million_characters(spark):
    long = "x|" * 250_000 + '""' + "y" * 500_000
    row = spark.createDataFrame([(f'1|"{long}"|3',)], "line string").select(split_fields(F.col("line"), F.lit("|")).alias("fields")).first()
    assert row.fields == ["1", long.replace('""', '"'), "3"]


def test_text_after_an_object_is_malformed(spark):
    # Made-up lines: the first two are whole objects, the others have something behind one.
    lines = ['{"photo_id":"a } b"}', ' {"photo_id":"x"} \t', '{"photo_id":"x"} trailing', '{"photo_id":"x"}{"photo_id":"y"}',
             '{"photo_id":"x"},{"photo_id":"y"}', '{"photo_id":"x"} ] [ {}', '{}} , {"a":{}']
    table = spark.createDataFrame([("b", i, line) for i, line in enumerate(lines)], "batch string, line_no bigint, record string")
    assert [row.parse_ok for row in parse_photo_lines(table).orderBy("line_no").collect()] == [True, True] + [False] * 5


def test_ids_survive_the_manifest(spark, tmp_path):
    ids = [" a.jpg", "a b .jpg ", 'q"u"o.jpg', "two\nlines.jpg", "back\\slash.jpg", "comma,.jpg"]
    write_manifest(spark.createDataFrame([(i, 1) for i in ids], "photoid string, label int"), f"{tmp_path}/manifest")
    assert sorted(row.photoid for row in read_manifest(spark, f"{tmp_path}/manifest").collect()) == sorted(ids)


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    times = ["2017-01-01 00:00:00.000001", "2017-01-01 00:00:00.000002", "2017-01-01 00:00:00.000002"]
    rows = spark.createDataFrame([(1, "cnn", "p", 0, [0.0, -1.0], t) for t in times], "run_id bigint, model string, photo_id string, actual int, scores array<double>, t string")
    rows = rows.withColumn("scored_at", F.col("t").cast("timestamp_ntz")).drop("t")
    rows.repartition(3).write.parquet(f"{tmp_path}/scored_photos.parquet")
    rows.write.parquet(f"{tmp_path}/scored_photos_old.parquet")
    assert stream_run_accuracy(spark, str(tmp_path)).first().n_rows == 2
    assert table_stream(spark, str(tmp_path), "scored_photos").isStreaming


def test_scratch_folders_lie_in_the_shared_one(spark):
    assert build_session() is not None
    assert scratch_path(spark, "job").startswith(checkpoint_root(spark).rstrip("/") + "/job-")

"""File-based readers and writers, on files the test writes."""

import json
import os

import numpy as np

from profilelab.session import ship_package
from profilelab.sources import files as FS
from profilelab.sources.images import decode_images
from profilelab.sources.photos import read_photo_records

from .pngdata import make_png


def test_profile_delimited_file(spark, tmp_path):
    p = tmp_path / "sales.psv"
    # Invented sales lines with a quoted field and a missing value.
    p.write_text('qty|city\n9|Oslo\n10|"New|York"\n|Lima\n')
    rows = {r.field_name: r for r in FS.profile_delimited_file(spark, str(p), "|", True).collect()}
    assert rows["qty"].field_type == "INTEGER" and rows["qty"].null_count == 1 and rows["qty"].mean == 9.5
    assert rows["city"].cardinality == 3 and rows["city"].max_length == 8
    headless = FS.profile_delimited_file(spark, str(p), "|", False).collect()
    assert {r.field_name for r in headless} == {"_c0", "_c1"} and all(r.row_count == 4 for r in headless)


def test_record_lines_and_image_folder(spark, tmp_path):
    ship_package(spark)
    d = tmp_path / "records"
    d.mkdir()
    # Invented photo metadata lines: one valid, one cut short.
    (d / "batch1.json").write_text(json.dumps({"photo_id": "a1", "label": "food"}) + '\n{"photo_id": "b\n')
    recs = read_photo_records(FS.read_record_lines(spark, str(d))).collect()
    assert [(r.photo_id, r.label) for r in recs] == [("a1", "food")]
    imgs = tmp_path / "photos"
    imgs.mkdir()
    (imgs / "a1.jpg").write_bytes(make_png(np.full((2, 3, 3), 200, dtype=np.uint8), 2))
    (imgs / "b2.jpg").write_bytes(b"not an image")
    got = {r.file_name: (r.valid, r.width) for r in decode_images(FS.read_image_folder(spark, str(imgs))).collect()}
    assert got == {"a1.jpg": (True, 3), "b2.jpg": (False, None)}


def test_write_documents(spark, tmp_path):
    df = spark.createDataFrame([("r1", '{"id":"r1"}')], "request_id string, document string")
    out = str(tmp_path / "docs")
    FS.write_documents(df, out)
    lines = [line for f in os.listdir(out) if f.startswith("part") for line in open(os.path.join(out, f))]
    assert [json.loads(line)["id"] for line in lines] == ["r1"]


def test_photo_folder_equals_the_photo_table(spark, sf001, tmp_path):
    """Also names that start with _ or -, empty files and subfolders; small tasks give the same rows."""
    table = spark.read.parquet(os.path.join(sf001, "image_files.parquet"))
    expected = {}
    for row in table.collect():
        file = tmp_path / "all photos" / row.path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(row.content)
        expected[row.path] = (row.n_bytes, bytes(row.content))
    assert any(path.startswith("photos/_") for path in expected)
    (tmp_path / "all photos" / "photos" / "more").mkdir()
    (tmp_path / "all photos" / "photos" / "more" / ".empty.jpg").write_bytes(b"")
    expected["photos/more/.empty.jpg"] = (0, b"")
    read = FS.read_image_folder(spark, str(tmp_path / "all photos"))
    start = len(str(tmp_path / "all photos")) + 1
    assert {row.path[start:]: (row.n_bytes, bytes(row.content)) for row in read.collect()} == expected
    small = spark.read.format("photo_folder").option("task_bytes", 200_000).load(str(tmp_path / "all photos"))
    assert small.rdd.getNumPartitions() > 3 and small.count() == len(expected)
    decoded = decode_images(read).where("valid").select("file_name", "width", "height", "channels")
    assert decoded.exceptAll(decode_images(table).where("valid").select("file_name", "width", "height", "channels")).isEmpty()
    (tmp_path / "no photos").mkdir()
    assert FS.read_image_folder(spark, str(tmp_path / "no photos")).count() == 0

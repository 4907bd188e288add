"""Photo metadata jobs: records, quarantine, manifest, label dictionary and splits.

Delivered photo records become a label-encoded manifest: one row per kept
record (a present, non-empty id that does not start with a hyphen), named
``<photo_id>.jpg`` and labelled with the code of its label in a dictionary
fitted from the data (distinct labels numbered in code point order).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.operators import manifest as M
from profilelab.operators import profile as prof
from profilelab.operators.json_fields import profile_fields
from profilelab.operators.splits import SPLITS, split_dataset as split_rows, split_segments
from profilelab.session import cut_lineage, scratch_path
from profilelab.sources.photos import parse_photo_lines
from profilelab.sources.photos import read_photo_records as typed_records
from profilelab.sources.tables import publish, read_table

SPLIT_SEED = 0


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_records")


def read_photo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed photo records of every line that is a JSON object."""
    return typed_records(_lines(spark, data_dir))


def quarantine_photo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line that cannot enter the manifest, with its reason (written as a quarantine table)."""
    return publish(M.quarantined_lines(parse_photo_lines(_lines(spark, data_dir))), scratch_path(spark, "quarantine"))


def profile_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the delivered records have, how often, and of which types, before a schema relies on them."""
    return profile_fields(_lines(spark, data_dir).select("record"))


def drop_prefixed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that may enter the manifest."""
    return M.drop_prefixed_ids(read_photo_records(spark, data_dir))


def fit_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label names of kept records numbered from 0 in code point order (saved as a table)."""
    return publish(M.fit_label_dictionary(drop_prefixed_ids(spark, data_dir)), scratch_path(spark, "label-dictionary"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records per label name and code, with shares."""
    kept = drop_prefixed_ids(spark, data_dir)
    return M.label_distribution(kept, M.fit_label_dictionary(kept))


def manifest_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-encoded manifest ``(photoid, label)``, computed without writing anything."""
    kept = drop_prefixed_ids(spark, data_dir)
    return M.build_manifest(kept, M.fit_label_dictionary(kept))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest with its dictionary, label counts and quarantine; return the manifest rows.

    The returned rows are those of the written CSV, encoded with the saved
    dictionary.
    """
    paths = prepare_manifest(spark, data_dir, scratch_path(spark, "manifest-job"))
    return coerce_labels_of(M.read_manifest(spark, paths["manifest"]), default=None)


def prepare_manifest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the manifest, its label dictionary, label counts and quarantine under ``out_dir``.

    Returns the paths written.  The manifest is a headed CSV
    ``photoid,label``; the dictionary, the counts before and after encoding
    and the quarantined lines are Parquet.
    """
    parsed = parse_photo_lines(_lines(spark, data_dir))
    kept = M.drop_prefixed_ids(parsed.where("parse_ok"))
    dictionary = M.fit_label_dictionary(kept)
    paths = {
        "manifest": os.path.join(out_dir, "manifest"),
        "dictionary": os.path.join(out_dir, "label_dictionary"),
        "label_counts": os.path.join(out_dir, "label_counts"),
        "quarantine": os.path.join(out_dir, "quarantine"),
    }
    dictionary.write.mode("overwrite").parquet(paths["dictionary"])
    dictionary = spark.read.parquet(paths["dictionary"])
    M.write_manifest(M.build_manifest(kept, dictionary), paths["manifest"])
    M.label_distribution(kept, dictionary).write.mode("overwrite").parquet(paths["label_counts"])
    M.quarantined_lines(parsed).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def written_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest as CSV into a fresh folder of the checkpoint root, and read it back as text."""
    path = scratch_path(spark, "manifest")
    M.write_manifest(manifest_of(spark, data_dir), path)
    return M.read_manifest(spark, path)


def coerce_labels_of(manifest_text: DataFrame, default: int | None = M.DEFAULT_LABEL) -> DataFrame:
    return M.coerce_labels(manifest_text, default)


def coerce_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written manifest read back with integer labels (default 1)."""
    return M.coerce_labels(written_manifest(spark, data_dir))


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows with a reproducible train / validation / test assignment."""
    rows = split_rows(coerce_labels(spark, data_dir), ["photoid", "label"], seed=SPLIT_SEED)
    return publish(rows, scratch_path(spark, "split-assignment"))


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and label code 0-4, zeros included."""
    segs = split_segments(coerce_labels(spark, data_dir), ["photoid", "label"], seed=SPLIT_SEED)
    counts = segs.groupBy("split", "label").agg(F.sum("k").alias("n"))
    grid = spark.createDataFrame(
        [(s, code) for s in SPLITS for code in range(len(M.LABEL_NAMES))], "split string, label int"
    )
    return grid.join(counts, ["split", "label"], "left").select(
        "split", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def profile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the written manifest as a headed comma-delimited source."""
    path = scratch_path(spark, "manifest")
    M.write_manifest(manifest_of(spark, data_dir), path)
    text = spark.read.option("header", True).csv(path)
    key = [F.lit(path).alias("location"), F.lit(",").alias("separator"), F.lit(True).alias("header")]
    entries = [F.struct(F.lit(i).alias("field_index"), F.col(c).alias("value")) for i, c in enumerate(text.columns)]
    cells = text.select(*key, F.inline(F.array(*entries))).withColumn("static_type", F.lit(None).cast("string"))
    columns = spark.createDataFrame(
        [(path, ",", True, i, c, None) for i, c in enumerate(text.columns)],
        "location string, separator string, header boolean, field_index int, field_name string, static_type string",
    )
    rows = text.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(*key, "row_count")
    out = prof.profile(columns, cut_lineage(prof.value_frequencies(cells)), rows)
    return out.select("field_index", *prof.PROFILE_COLUMNS)


def _file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "image_files").select("path")
    return files.select("path", F.substring_index("path", "/", -1).alias("file_name"))


def missing_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest photos with no file in the photo folder, with their manifest row counts."""
    manifest = manifest_of(spark, data_dir)
    names = _file_names(spark, data_dir).select(F.col("file_name").alias("photoid")).distinct()
    return manifest.join(names, "photoid", "left_anti").groupBy("photoid").agg(F.count(F.lit(1)).alias("n_rows"))


def unlisted_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the photo folder that no manifest row names."""
    listed = manifest_of(spark, data_dir).select(F.col("photoid").alias("file_name")).distinct()
    return _file_names(spark, data_dir).join(listed, "file_name", "left_anti").select("path", "file_name")


def label_mix_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept photo records per listing and label, with each label's share of the listing's photos.

    Shows listings whose photos are dominated by one class.  Counting is a
    grouped aggregation pre-aggregated map-side, so a listing holding a
    large share of all photos does not overload one task.
    """
    kept = drop_prefixed_ids(spark, data_dir)
    per_label = kept.groupBy("business_id", F.col("label").alias("label_name")).agg(F.count(F.lit(1)).alias("n_photos"))
    totals = per_label.groupBy("business_id").agg(F.sum("n_photos").alias("n_total"))
    return per_label.join(totals, "business_id").select(
        "business_id", "label_name", "n_photos", (F.col("n_photos") / F.col("n_total")).alias("share")
    )

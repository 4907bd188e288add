"""Photo folder jobs: decoding, quarantine, labelled datasets and image transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.operators import images as I
from profilelab.operators.filters import learn_filters
from profilelab.operators.splits import split_dataset as split_rows
from profilelab.plans import photos
from profilelab.sources import images as S
from profilelab.session import ship_package
from profilelab.session import scratch_path
from profilelab.sources.tables import publish, read_table, spread_evenly, spread_for_compute

SEED = 0
SPLIT_SEED = 0


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return spread_for_compute(read_table(spark, data_dir, "image_files"))


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo file with its size and channels, or flagged as not decodable."""
    return S.decode_images(_files(spark, data_dir))


def corrupt_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that do not decode, written as a quarantine list that training and scoring can drop."""
    files = _files(spark, data_dir)
    decoded = S.decode_images(files.select("path", "content"))
    bad = decoded.where(~F.col("valid")).join(files.select("path", "n_bytes", "modified_at"), "path")
    return publish(bad.select("path", "photo_id", "n_bytes", "modified_at"), scratch_path(spark, "corrupt-images"))


def labelled_images_of(manifest: DataFrame, decoded: DataFrame, fail_on_corrupt: bool = False) -> DataFrame:
    """Pair manifest rows with valid decoded files whose name equals ``photoid``.

    With ``fail_on_corrupt`` a manifest row whose file does not decode
    raises instead of being dropped.
    """
    if fail_on_corrupt:
        broken = manifest.join(decoded.where(~F.col("valid")), manifest.photoid == decoded.file_name, "left_semi")
        n = broken.limit(1).count()
        if n:
            raise ValueError("manifest names photo files that do not decode")
    valid = decoded.where("valid").select(
        F.col("file_name").alias("photoid"), "path", "width", "height", "channels"
    )
    return manifest.join(valid, "photoid")


def rows_without_file(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows that name no file of the photo folder, decodable or not."""
    return manifest.join(files.select(S.file_name(F.col("path")).alias("photoid")), "photoid", "left_anti")


def labelled_images(
    spark: SparkSession, data_dir: str, fail_on_corrupt: bool = False, missing_report: str | None = None
) -> DataFrame:
    """Manifest rows (integer labels) paired with their decoded photo files.

    Rows without a file are left out and written to ``missing_report``, which
    must not exist yet; by default a new folder under the checkpoint folder.  Rows whose file does not
    decode are left out too, or raise with ``fail_on_corrupt``.
    """
    manifest = photos.coerce_labels(spark, data_dir)
    missing = rows_without_file(manifest, read_table(spark, data_dir, "image_files"))
    missing.write.parquet(missing_report or scratch_path(spark, "rows-without-file"))
    return labelled_images_of(manifest, decode_images(spark, data_dir), fail_on_corrupt).select(
        "photoid", "label", "path", "width", "height", "channels"
    )


def unlabelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest ids (first column only) paired with their decoded photo files."""
    manifest = photos.written_manifest(spark, data_dir).select("photoid")
    return labelled_images_of(manifest, decode_images(spark, data_dir)).select(
        "photoid", "path", "width", "height", "channels"
    )


def images_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-channel 8-bit pixels of every decodable photo."""
    return S.images_rgb(_files(spark, data_dir)).select("path", "width", "height", "rgb")


def images_to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-first values in [0, 1] of every decodable photo."""
    rgb = images_to_rgb(spark, data_dir)
    return rgb.select("path", "height", "width", I.to_tensor(F.col("rgb"), F.col("width"), F.col("height")).alias("values"))


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-first values normalised by the fixed channel means and deviations."""
    t = images_to_tensor(spark, data_dir)
    return t.select("path", "height", "width", I.normalize(F.col("values"), F.col("width"), F.col("height")).alias("values"))


def random_flip(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """About half of the photos mirrored left to right, chosen by seed and path."""
    rgb = images_to_rgb(spark, data_dir).withColumn("flipped", I.flip_flag(F.col("path"), seed))
    return rgb.select(
        "path", "flipped", "width", "height",
        F.when(F.col("flipped"), I.mirror(F.col("rgb"), F.col("width"))).otherwise(F.col("rgb")).alias("rgb"),
    )


def _cropped(spark: SparkSession, data_dir: str, train: bool, seed: int, size: int) -> DataFrame:
    out = I.cropped(_files(spark, data_dir), train, seed, size)
    return out.select(*out.columns[:-1], F.lit(size).alias("size"), "rgb")


def random_resized_crop(spark: SparkSession, data_dir: str, seed: int = SEED, size: int = I.INPUT_SIZE) -> DataFrame:
    """Each photo cropped to a random area share and aspect ratio (seeded by path), resized to ``size``."""
    return _cropped(spark, data_dir, True, seed, size)


def resize_center_crop(spark: SparkSession, data_dir: str, size: int = I.INPUT_SIZE) -> DataFrame:
    """Each photo's centre square resized to ``size``, as used outside training."""
    return _cropped(spark, data_dir, False, SEED, size)


def split_images(labelled: DataFrame) -> DataFrame:
    """Labelled images with their reproducible split."""
    return split_rows(labelled, ["photoid", "label", "path", "width", "height", "channels"], seed=SPLIT_SEED)


def split_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's labelled images with their reproducible split."""
    return split_images(labelled_images(spark, data_dir))


def learn_photo_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five colour filters along which the photos' small patches vary most, saved for training and scoring."""
    saved = publish(learn_filters(_files(spark, data_dir)), scratch_path(spark, "photo-filters"))
    return saved.select("filter_index", "n_patches", "variance", "weights")


def _with_content(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return spread_evenly(rows.join(_files(spark, data_dir).select("path", "content"), "path"))


def transform_images(spark: SparkSession, data_dir: str, seed: int = SEED, size: int = I.INPUT_SIZE) -> DataFrame:
    """Every labelled photo prepared for its split in one pass: crop (random for training),
    flip (training only), channel-first layout and normalisation."""
    rows = _with_content(spark, data_dir, split_labelled(spark, data_dir))
    out = I.prepared(rows, F.col("split") == "train", seed, size, stage="tensor", name="values")
    return out.select("photoid", "label", "path", "split", F.lit(size).alias("size"), "values")


def conv_features(spark: SparkSession, data_dir: str, seed: int = SEED, size: int = I.INPUT_SIZE) -> DataFrame:
    """Convolution features of every labelled photo, prepared for its split."""
    rows = _with_content(spark, data_dir, split_labelled(spark, data_dir))
    out = I.prepared(rows, F.col("split") == "train", seed, size, stage="features")
    return out.select("photoid", "label", "path", "split", "features")

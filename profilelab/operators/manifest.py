"""Photo records to a label-encoded manifest, and reproducible dataset splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilelab.sources.photos import RECORD_COLUMNS

MANIFEST_SUFFIX = ".jpg"
DEFAULT_LABEL = 1

# Codes of the five photo classes, in code order (the dictionary the
# service fits when every class occurs).
LABEL_NAMES = ["drink", "food", "inside", "menu", "outside"]


def keep_id(photo_id: Column) -> Column:
    """A present, non-empty id that does not start with a hyphen."""
    return photo_id.isNotNull() & (photo_id != "") & ~photo_id.startswith("-")


def quarantine_reason(parsed: DataFrame) -> DataFrame:
    """First reason a delivered line cannot enter the manifest, or null."""
    pid = F.col("photo_id")
    reason = (
        F.when(~F.col("parse_ok"), F.lit("malformed"))
        .when(pid.isNull() | (pid == ""), F.lit("missing_id"))
        .when(pid.startswith("-"), F.lit("hyphen_id"))
    )
    return parsed.withColumn("reason", reason)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return quarantine_reason(parsed).where(F.col("reason").isNotNull()).select("batch", "line_no", "reason", "record")


def drop_prefixed_ids(records: DataFrame) -> DataFrame:
    """Keep records that may enter the manifest (labels play no part)."""
    return records.where(keep_id(F.col("photo_id"))).select(*RECORD_COLUMNS)


def fit_label_dictionary(kept: DataFrame) -> DataFrame:
    """Number the distinct non-null labels from 0 in code point order.

    The distinct labels are reduced map-side first; only that small set
    (one row per label name) is ordered in a single task.
    """
    names = kept.where(F.col("label").isNotNull()).select(F.col("label").alias("label_name")).distinct()
    w = Window.orderBy("label_name")
    return names.select((F.row_number().over(w) - 1).cast("int").alias("label_id"), "label_name")


def encode_labels(df: DataFrame, dictionary: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_id``: the code of ``label_col`` (null for a null or unknown label)."""
    # One row per label name; adaptive execution broadcasts it when it is small.
    d = dictionary.select(F.col("label_name").alias("_ln"), F.col("label_id"))
    return df.join(d, F.col(label_col) == F.col("_ln"), "left").drop("_ln")


def decode_labels(df: DataFrame, dictionary: DataFrame, code_col: str, name_col: str = "label_name") -> DataFrame:
    """Add ``name_col``: the name of code ``code_col`` in the dictionary."""
    d = dictionary.select(F.col("label_id").alias("_lid"), F.col("label_name").alias(name_col))
    return df.join(d, F.col(code_col) == F.col("_lid"), "left").drop("_lid")


def label_distribution(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Records per label name and code, with their share of all kept records."""
    counts = kept.groupBy(F.col("label").alias("label_name")).agg(F.count(F.lit(1)).alias("n_records"))
    total = F.sum("n_records").over(Window.partitionBy())
    coded = encode_labels(counts, dictionary, "label_name")
    return coded.select(
        "label_name", "label_id", "n_records", (F.col("n_records") / total).alias("share")
    )


def build_manifest(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One manifest row ``(photoid, label)`` per kept record, repeats included."""
    coded = encode_labels(kept, dictionary)
    return coded.select(
        F.concat(F.col("photo_id"), F.lit(MANIFEST_SUFFIX)).alias("photoid"),
        F.col("label_id").cast("int").alias("label"),
    )


#: Ids are kept as they are: outer spaces stay, quotes are doubled, and quoted fields may span lines.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Headed CSV ``photoid,label``; a null label is an empty field."""
    manifest.select("photoid", "label").write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a written manifest back as text columns ``photoid, label``."""
    raw = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    first, second = raw.columns[0], raw.columns[1]
    return raw.select(F.col(first).alias("photoid"), F.col(second).alias("label"))


def coerce_labels(manifest_text: DataFrame, default: int | None = DEFAULT_LABEL) -> DataFrame:
    """Integer labels; a blank or non-integer label becomes ``default``."""
    label = F.trim(F.col("label"))
    as_int = F.when(label.rlike(r"\A[-+]?[0-9]{1,9}\z"), label.cast("int"))
    return manifest_text.select("photoid", F.coalesce(as_int, F.lit(default)).cast("int").alias("label"))

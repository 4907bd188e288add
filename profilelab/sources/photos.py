"""Photo metadata delivered as JSON lines, to typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelab.sources.requests import CORRUPT, JSON_OPTIONS, is_json_object

# Only these keys are read; every other key of a record is ignored.
PHOTO_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("photo_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("caption", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

RECORD_COLUMNS = ["batch", "line_no", "photo_id", "business_id", "caption", "label"]


def parse_photo_lines(lines: DataFrame) -> DataFrame:
    """Parse every delivered line; ``parse_ok`` is false for lines that are not a JSON object."""
    parsed = F.from_json("record", PHOTO_RECORD_SCHEMA, JSON_OPTIONS)
    ok = is_json_object(F.col("record"), parsed)
    return lines.select(
        "batch",
        "line_no",
        "record",
        ok.alias("parse_ok"),
        *[F.when(ok, parsed[c]).alias(c) for c in ("photo_id", "business_id", "caption", "label")],
    )


def read_photo_records(lines: DataFrame) -> DataFrame:
    """Typed records of the lines that are JSON objects (others go to quarantine)."""
    return parse_photo_lines(lines).where("parse_ok").select(*RECORD_COLUMNS)

"""Profiling requests: JSON bodies as submitted to typed request rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Every leaf is read as text: Spark's JSON reader renders a non-string token
# (a JSON boolean, say) as its raw text, so ``skipFirstRow`` arrives as
# "true" whether it was sent as a boolean or as a string.
REQUEST_BODY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "parameters",
            T.StructType(
                [
                    T.StructField("location", T.StringType()),
                    T.StructField("type", T.StringType()),
                    T.StructField("fieldSeparator", T.StringType()),
                    T.StructField("skipFirstRow", T.StringType()),
                ]
            ),
        ),
        T.StructField("info", T.StructType([T.StructField("objectName", T.StringType())])),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

PARSED_REQUEST_COLUMNS = [
    "request_seq",
    "request_id",
    "submitted_at",
    "parse_ok",
    "body_id",
    "location",
    "type",
    "field_separator",
    "skip_first_row",
    "object_name",
]


def text_to_boolean(text: Column) -> Column:
    """``true``/``false`` in any letter case to a boolean; anything else null."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one well-formed JSON object.

    ``parsed`` is ``from_json(text, schema-with-corrupt-record)``: the
    corrupt-record field catches truncated text and raw control characters,
    ``json_object_keys`` rejects arrays, scalars and empty text.  Parsers stop
    at the end of the first value, so whatever follows it only shows when the
    text stands inside an array and inside an object.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & parsed[CORRUPT].isNull() & alone, F.lit(False))


def parse_profile_requests(requests: DataFrame) -> DataFrame:
    """Parse each submitted body into typed request fields.

    ``parse_ok`` is false when the body is not a JSON object; all parsed
    fields are then null.  The parse is a pure per-row projection, so it
    runs inside the scan's codegen stage with no shuffle.
    """
    parsed = F.from_json("body", REQUEST_BODY_SCHEMA, JSON_OPTIONS)
    is_object = is_json_object(F.col("body"), parsed)

    def field(c: Column) -> Column:
        return F.when(is_object, c)

    return requests.select(
        "request_seq",
        "request_id",
        "submitted_at",
        is_object.alias("parse_ok"),
        field(parsed["id"]).alias("body_id"),
        field(parsed["parameters"]["location"]).alias("location"),
        field(parsed["parameters"]["type"]).alias("type"),
        field(parsed["parameters"]["fieldSeparator"]).alias("field_separator"),
        field(text_to_boolean(parsed["parameters"]["skipFirstRow"])).alias("skip_first_row"),
        field(parsed["info"]["objectName"]).alias("object_name"),
    )

"""Standing requests and request validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.sources.requests import PARSED_REQUEST_COLUMNS

SOURCE_KEY = ["location", "separator", "header"]


def latest_submissions(parsed: DataFrame) -> DataFrame:
    """Keep the standing (last-arrived) submission of every request id.

    Arrival order is ``request_seq``; client clocks play no part.  This is
    a grouped ``max_by`` rather than a window so that a request id sent
    very many times is reduced map-side before the shuffle.
    """
    others = [c for c in PARSED_REQUEST_COLUMNS if c != "request_id"]
    latest = parsed.groupBy("request_id").agg(
        F.max_by(F.struct(*others), "request_seq").alias("s"),
        F.count(F.lit(1)).alias("n_submissions"),
    )
    return latest.select(
        F.col("s.request_seq").alias("request_seq"),
        "request_id",
        *[F.col(f"s.{c}").alias(c) for c in others if c != "request_seq"],
        "n_submissions",
    )


def validate_submissions(
    parsed: DataFrame, delimited_paths: DataFrame, table_locations: Iterable[str]
) -> DataFrame:
    """Check every submission and name its first problem.

    ``delimited_paths`` has one column ``path`` listing the delimited files
    that exist; ``table_locations`` are the locations of the Parquet tables
    that may be profiled.  ``status`` is ``accepted`` or the first failing
    check among malformed, unknown_type, missing_source and bad_separator.
    Rejections are data, never exceptions, so one bad request cannot stop a
    batch.
    """
    tables = list(table_locations)
    paths = delimited_paths.select(F.col("path").alias("_path"), F.lit(True).alias("_exists")).distinct()
    kind_type = F.lower("type")
    kind = (
        F.when(kind_type == "delimited", F.lit("delimited"))
        .when(kind_type.isin("parquet", "columnar"), F.lit("parquet"))
    )
    joined = parsed.withColumn("kind", kind).join(
        paths, (F.col("kind") == "delimited") & (F.col("location") == F.col("_path")), "left"
    )
    table_known = F.col("location").isin(tables) if tables else F.lit(False)
    source_ok = F.when(F.col("kind") == "delimited", F.coalesce(F.col("_exists"), F.lit(False))).otherwise(table_known)
    status = (
        F.when(~F.col("parse_ok") | F.col("location").isNull(), F.lit("malformed"))
        .when(F.col("kind").isNull(), F.lit("unknown_type"))
        .when(~source_ok, F.lit("missing_source"))
        .when(
            (F.col("kind") == "delimited")
            & (F.col("field_separator").isNull() | (F.length("field_separator") != 1)),
            F.lit("bad_separator"),
        )
        .otherwise(F.lit("accepted"))
    )
    return joined.select(
        "request_id",
        "request_seq",
        "kind",
        "location",
        F.when(F.col("kind") == "delimited", F.col("field_separator")).otherwise(F.lit("")).alias("separator"),
        F.coalesce(F.col("skip_first_row"), F.lit(False)).alias("header"),
        "object_name",
        status.alias("status"),
    )


def accepted_sources(validated: DataFrame) -> DataFrame:
    """Distinct profiling sources ``(kind, location, separator, header)`` of accepted rows."""
    return (
        validated.where(F.col("status") == "accepted")
        .select("kind", *SOURCE_KEY)
        .distinct()
    )

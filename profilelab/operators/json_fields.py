"""Profile of the fields that JSON objects have, nested ones included."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.session import cut_lineage, ship_package

KINDS = {type(None): "null", str: "string", float: "number", bool: "boolean", dict: "object", list: "array"}


def not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def field_values(text: str | None) -> Iterator[tuple[str, object]]:
    """Every field of a JSON object by its JSON Pointer, after the object itself as ``""``; nothing for any other text."""
    try:
        value = json.loads(text or "", parse_int=float, parse_constant=not_json)
    except ValueError:
        return
    waiting = [("", value)] if isinstance(value, dict) else []
    while waiting:
        pointer, value = waiting.pop()
        yield pointer, value
        if isinstance(value, dict):
            waiting += [(f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}", inner) for key, inner in value.items()]


def valid_text(text: str) -> str:
    """Halves of surrogate pairs, which JSON can escape singly but UTF-8 can't hold, become replacement characters."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def profile_fields(records: DataFrame) -> DataFrame:
    """One row per field of the JSON objects in the single column of ``records``: presence, types, lengths and ranges.

    Lists aren't entered.  Other lines, nulls included, are left out.
    """
    ship_package(records.sparkSession)

    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["field", "kind", "text", "number"]
        kinds = [pa.string(), pa.string(), pa.string(), pa.float64()]
        for batch in batches:
            rows = [(valid_text(field), KINDS[type(value)], valid_text(value) if isinstance(value, str) else None, value if isinstance(value, float) else None)
                    for text in batch.column(0).to_pylist() for field, value in field_values(text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    # Equal texts meet within each task first, so a field that most records share isn't sent to one task record by record.
    texts = records.mapInArrow(fields, "field string, kind string, text string, number double").groupBy("field", "kind", "text").agg(
        F.count(F.lit(1)).alias("n"), F.min("number").alias("least"), F.max("number").alias("greatest"))
    number_of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    found = cut_lineage(texts.groupBy("field").agg(
        F.sum("n").alias("n_records"), *[number_of(kind).alias(f"n_{kind}") for kind in ("null", "string", "number", "boolean", "object", "array")],
        F.count("text").alias("distinct_strings"), F.max(F.length("text")).alias("max_length"), F.min("least").alias("min_number"), F.max("greatest").alias("max_number")))
    whole = found.where("field = ''").first()
    present = 100.0 * F.col("n_records") / F.lit(whole.n_records if whole else None)
    return found.where("field != ''").select(
        "field", "n_records", present.alias("present_pct"), *[f"n_{kind}" for kind in ("null", "string", "number", "boolean", "object", "array")],
        "distinct_strings", "max_length", "min_number", "max_number")

"""Profiling a small invented delimited file end to end, default and compatible values."""

import json

import pytest
from pyspark.sql import functions as F

from profilelab.operators.compat import compat_metrics
from profilelab.operators.profile import value_frequencies
from profilelab.plans.profiling import ProfilingJob
from profilelab.sources.files import frame_cells

# Invented landing file: numbers written in several ways, a missing value,
# a date column and a column that is constant.
LINES = [
    "qty|price|city|day|sci|same",
    "9|1.5|Oslo|2024-01-01|1e3|7",
    "10|2.25|Oslo|2024-01-02|2|7",
    "10|+3.0|New York|2024-01-02|3|7",
    "",
    "100|.5||2024-01-03|4|7\r",
    "-3|4|Lima|2024-01-04|5|7",
    "|2.25|Oslo|2024-01-05|6|7",
]


@pytest.fixture(scope="module")
def job(spark):
    lines = spark.createDataFrame(
        [("landing/t.psv", i * 10, line) for i, line in enumerate(LINES)], "path string, line_no long, line string"
    )
    body = {"id": "r1", "parameters": {"location": "landing/t.psv", "type": "delimited", "fieldSeparator": "|",
                                       "skipFirstRow": True}, "info": {"objectName": "sales"}}
    requests = spark.createDataFrame(
        [(1, "r1", json.dumps(body))], "request_seq long, request_id string, body string"
    ).withColumn("submitted_at", F.current_timestamp().cast("timestamp_ntz"))
    businesses = spark.createDataFrame([("b",)], "business_id string")
    return ProfilingJob(spark, requests, lines, {"tables/businesses": businesses})


def test_default_profile(job):
    rows = {r.field_name: r for r in job.profile().collect()}
    qty = rows["qty"]
    assert (qty.field_type, qty.null_count, qty.cardinality, qty.min_length, qty.max_length) == ("INTEGER", 1, 4, 1, 3)
    assert (qty.min, qty.max, qty.q1, qty.median, qty.q3) == (-3, 100, 9, 10, 10)
    assert qty.mean == pytest.approx(25.2)
    assert qty.stddev == pytest.approx(42.1746, abs=1e-4)
    assert qty.variance == pytest.approx(1778.7)
    assert qty.skewness == pytest.approx(1.4338, abs=1e-4)
    assert qty.kurtosis == pytest.approx(0.1719, abs=1e-4)
    assert qty.top_values[0].value == "10" and qty.top_values[0].n == 2 and qty.bottom_values is None
    price = rows["price"]
    assert price.field_type == "DOUBLE" and price.cardinality == 5
    assert (price.q1, price.median, price.q3) == pytest.approx((1.6875, 2.25, 2.8125))
    assert price.kurtosis == pytest.approx(-0.7866, abs=1e-4) and price.skewness == pytest.approx(0, abs=1e-9)
    city = rows["city"]
    assert city.field_type == "STRING" and city.null_count == 1 and city.mean is None
    assert [(v.value, v.n) for v in city.bottom_values] == [("Lima", 1), ("New York", 1), ("Oslo", 3)]
    assert rows["day"].field_type == "STRING"
    sci = rows["sci"]
    assert sci.field_type == "DOUBLE" and (sci.min, sci.max, sci.mean) == (2, 1000, 170)
    same = rows["same"]
    assert same.variance == 0 and same.skewness is None and same.kurtosis is None
    assert all(r.row_count == 6 for r in rows.values())


def test_compat_values(job):
    m = {(r.field_name, r.metric_name): r for r in compat_metrics(job.freq, job.columns).collect()}
    assert m[("qty", "Mean")].value == "26.0"
    assert (m[("qty", "Min")].value, m[("qty", "Max")].value) == ("-3", "9")
    assert m[("qty", "Populated Data")].value == "84.0"
    assert m[("qty", "Top 10 Occurring Values")].value == "[10 (2),-3 (1),100 (1),9 (1),NULL (NULL)]"
    assert m[("price", "Kurtosis")].value == "-0.0"
    assert [m[("price", k)].value for k in ("First Quartile", "Third Quartile", "Inter Quartile", "Semi Quartile")] == [
        "2.0", "3.0", "1.0", "1"]
    assert m[("city", "Populated Data")].value == "83.33"
    assert m[("city", "Bottom 10 Occurring Values")].value == "[NULL (NULL),Lima (1),New York (1),Oslo (3)]"
    hist = m[("city", "Type Histogram")]
    assert (hist.value, hist.metric_key) == ("3", "UNSIGNED NUMERIC")
    assert (m[("day", "Mean")].field_type, m[("day", "Mean")].value, m[("day", "Mode")].value) == ("INTEGER", "NULL", "NULL")
    assert m[("sci", "NULL Count")].field_type == "STRING"
    assert len([k for k in m if k[0] == "qty"]) == 21 and len([k for k in m if k[0] == "city"]) == 8


def test_quotes_ragged_lines_and_duplicate_names(spark):
    from profilelab.sources import delimited

    lines = spark.createDataFrame(
        [("f.csv", 1, "a,b,a"), ("f.csv", 2, '"x,1","say ""hi""",'), ("f.csv", 3, "p"), ("f.csv", 4, "q,r,s,t")],
        "path string, line_no long, line string",
    )
    src = spark.createDataFrame([("f.csv", ",", True)], "location string, separator string, header boolean")
    split = delimited.source_lines(src, lines)
    heads = delimited.source_heads(src, lines)
    assert heads.first().names == ["a0", "b", "a2"]
    cells = delimited.row_cells(delimited.data_rows(split, heads), extra=["line_no"])
    got = {(r.line_no, r.field_index): r.value for r in cells.collect()}
    assert got[(2, 0)] == "x,1" and got[(2, 1)] == 'say "hi"' and got[(2, 2)] is None
    assert got[(3, 0)] == "p" and got[(3, 1)] is None and got[(4, 2)] == "s" and (4, 3) not in got


def test_compat_types_of_stored_tables_follow_the_characters(spark):
    table = spark.createDataFrame([("02139", 1.5, "Oslo"), (None, 2.0, "5 6")], "code string, price double, city string")
    cells, columns = frame_cells(table, "t", "", True, typed=True)
    types = {r.field_name: r.field_type for r in compat_metrics(value_frequencies(cells), columns).collect()}
    assert types == {"code": "Numeric", "price": "Numeric", "city": "String"}

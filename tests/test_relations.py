"""Correlations, references between tables, fields of JSON records and suspect labels, against plain computations."""

import json
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from profilelab.operators.correlations import pair_correlations
from profilelab.operators.json_fields import profile_fields
from profilelab.operators.references import reference_candidates
from profilelab.plans import evaluation, photos, profiling
from profilelab.plans.evaluation_sql import SUSPECT_PHOTO_LABELS_SQL

from .oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suspect_labels_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = evaluation.suspect_photo_labels(spark, data_dir)
    assert_same(found.selectExpr("photo_id", "label", "suggested", "n_records", "n_scored", "round(margin, 9)"), duck(data_dir),
                f"SELECT * REPLACE (round(margin, 9) AS margin) FROM ({SUSPECT_PHOTO_LABELS_SQL})")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correlations_of_all_sources(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    types = defaultdict(dict)
    for row in profiling.infer_column_types(spark, data_dir).where("field_type != 'STRING'").collect():
        types[row.location, row.separator, row.header][row.field_index] = row.field_name
    values = defaultdict(lambda: defaultdict(dict))
    for row in profiling.source_cells(spark, data_dir).where("value is not null").collect():
        if row.field_index in types[row.location, row.separator, row.header]:
            values[row.location, row.separator, row.header][row.field_index][row.row_index] = float(row.value)
    table = spark.read.parquet(f"{data_dir}/businesses.parquet")
    for source in types:
        if source[0] == "tables/businesses":
            for i in types[source]:
                values[source][i] = {n: float(row[0]) for n, row in enumerate(table.select(table.columns[i]).collect()) if row[0] is not None}
    expected = {}
    for source, columns in types.items():
        for a, b in combinations(sorted(columns), 2):
            rows = sorted(values[source][a].keys() & values[source][b].keys())
            x, y = (np.array([values[source][i][n] for n in rows]) for i in (a, b))
            varied = len(set(x)) > 1 and len(set(y)) > 1
            expected[*source, a, b, columns[a], columns[b], len(rows)] = np.corrcoef(x, y)[0, 1] if varied else None
    found = {tuple(row)[:-1]: row.correlation for row in profiling.column_correlations(spark, data_dir).collect()}
    assert found == {key: value if value is None else pytest.approx(value, abs=1e-6) for key, value in expected.items()} and found


def test_correlations_of_constant_and_single_values(spark):
    rows = [("s", ",", True, [(0, x), (1, y), (2, 0.1)]) for x, y in ((1.0, 1e9 + 2), (2.0, 1e9 + 4), (3.0, 1e9 + 6), (None, 5.0))] + [("one", ",", True, [(0, 1.0), (1, 2.0)])]
    found = pair_correlations(spark.createDataFrame(rows, "location string, separator string, header boolean, numbers array<struct<field_index int, x double>>"))
    assert {(row.location, row.field_index, row.other_index): (row.n_rows, row.correlation) for row in found.collect()} == {
        ("s", 0, 1): (3, pytest.approx(1)), ("s", 0, 2): (3, None), ("s", 1, 2): (4, None), ("one", 0, 1): (1, None)}


def plain_references(cells):
    columns = defaultdict(list)
    for location, name, value in cells:
        columns[location, name].append(value)
    texts = {column: {value for value in values if value is not None} for column, values in columns.items()}
    keys = [column for column, values in columns.items() if len(texts[column]) == len(values)]
    return {(*column, *key, len(texts[column]), len(texts[key]), len(texts[column]) / len(texts[key]))
            for column in columns for key in keys if column != key and texts[column] and texts[column] <= texts[key]}


def test_references(spark):
    columns = {("a", "id"): ["1", "2", "3", ""], ("a", "same"): ["", "3", "2", "1"], ("a", "with_null"): ["1", "2", None], ("b", "a_id"): ["3", "3", None, "1"],
               ("b", "twice"): ["1", "1"], ("b", "other"): ["1", "4"], ("b", "spaced"): ["1 "], ("b", "nothing"): [None, None], ("b", "between"): ["1", "2x"]}
    cells = [(*column, value) for column, values in columns.items() for value in values]
    schema = "location string, field_name string, value string"
    found = [tuple(row) for row in reference_candidates(spark.createDataFrame(cells, schema)).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_references(cells) and ("b", "a_id", "a", "id", 2, 4, 0.5) in found
    assert reference_candidates(spark.createDataFrame([], schema)).count() == 0


def test_references_of_the_order_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    cells = []
    for name in profiling.ORDER_TABLES:
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        cells += [(row.location, table.columns[row.field_index], row.value) for row in profiling.table_cells(table, f"tables/{name}").collect()]
    found = [tuple(row) for row in profiling.foreign_key_candidates(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_references(cells)
    assert {("tables/orders", "o_custkey", "tables/customer", "c_custkey"), ("tables/nation", "n_regionkey", "tables/region", "r_regionkey")} <= {row[:4] for row in found}


def test_fields_of_json_records(spark):
    lines = ['{"a": 1, "b/c": {"~": "é🙂", "a": null}, "a": "last"}', '{"a": "last", "b/c": [{"x": 1}], "": true}', r'{"a": "last", "b/c": {"a": 2.5}}',
             '{"a": -1e2, "half": "\\ud83d"}', "[1]", "text", "", None, '{"a": NaN}', '{"a": 1', '{"a": ""}']
    found = {row.field: tuple(row)[1:] for row in profile_fields(spark.createDataFrame([(line,) for line in lines], "record string").repartition(3)).collect()}
    assert found == {
        "/a": (5, 100.0, 0, 4, 1, 0, 0, 0, 2, 4, -100.0, -100.0), "/b~1c": (3, 60.0, 0, 0, 0, 0, 2, 1, 0, None, None, None), "/b~1c/~0": (1, 20.0, 0, 1, 0, 0, 0, 0, 1, 2, None, None),
        "/b~1c/a": (2, 40.0, 1, 0, 1, 0, 0, 0, 0, None, 2.5, 2.5), "/": (1, 20.0, 0, 0, 0, 1, 0, 0, 0, None, None, None), "/half": (1, 20.0, 0, 1, 0, 0, 0, 0, 1, 1, None, None)}
    assert profile_fields(spark.createDataFrame([], "record string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_of_delivered_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    records = [json.loads(row.record) for row in photos.parse_photo_lines(spark.read.parquet(f"{data_dir}/photo_records.parquet")).where("parse_ok").collect()]
    present = Counter(f"/{key}" for record in records for key in record)
    found = {row.field: row for row in photos.profile_record_fields(spark, data_dir).collect()}
    assert {field: row.n_records for field, row in found.items() if field.count("/") == 1} == present
    assert all(row.present_pct == 100 * row.n_records / len(records) for row in found.values())

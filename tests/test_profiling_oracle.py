"""Profiling jobs against their reference SQL, on generated and odd tables."""

import os

import pytest

from profilelab.plans import profiling as P
from profilelab.plans import profiling_sql as S

from .oracle import assert_same, duck

CASES = [
    ("parse_profile_requests", S.PARSE_PROFILE_REQUESTS_SQL),
    ("latest_profile_requests", S.LATEST_PROFILE_REQUESTS_SQL),
    ("validate_profile_requests", S.VALIDATE_PROFILE_REQUESTS_SQL),
    ("table_shape", S.TABLE_SHAPE_SQL),
    ("infer_column_types", S.INFER_COLUMN_TYPES_SQL),
    ("column_counts", S.COLUMN_COUNTS_SQL),
    ("column_cardinality", S.COLUMN_CARDINALITY_SQL),
    ("column_length_range", S.COLUMN_LENGTH_RANGE_SQL),
    ("column_moments", S.COLUMN_MOMENTS_SQL),
    ("column_quartiles", S.COLUMN_QUARTILES_SQL),
    ("column_min_max", S.COLUMN_MIN_MAX_SQL),
    ("type_histogram", S.TYPE_HISTOGRAM_SQL),
    ("value_frequencies", S.VALUE_FREQUENCIES_SQL),
    ("top_values", S.TOP_VALUES_SQL),
    ("bottom_values", S.BOTTOM_VALUES_SQL),
    ("column_mode", S.COLUMN_MODE_SQL),
    ("profile_sources", S.PROFILE_SOURCES_SQL),
    ("profile_businesses", S.PROFILE_BUSINESSES_SQL),
    ("profile_column_subset", S.PROFILE_COLUMN_SUBSET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_equal_statistics_of_each_column(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con, found = duck(data_dir), {}
    for row in P.profile_stored_tables(spark, data_dir).collect():
        found[row.location, row.field_name] = row
    expected = {(f"tables/{table}", name): (i, kind) for table in P.ORDER_TABLES
                for i, (name, kind, *_) in enumerate(con.execute(f"DESCRIBE {table}").fetchall())}
    assert set(found) == set(expected)
    for (location, name), (index, kind) in expected.items():
        row, table = found[location, name], location.removeprefix("tables/")
        assert (row.field_index, row.field_type) == (index, {"BIGINT": "INTEGER", "INTEGER": "INTEGER", "DOUBLE": "DOUBLE"}.get(kind, "STRING"))
        rows, filled, distinct, mode_count = con.execute(
            f"SELECT count(*), count({name}), count(DISTINCT {name}), max(n) FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS n FROM {table})").fetchone()
        assert (row.row_count, row.null_count, row.cardinality, row.mode_count or 0) == (rows, rows - filled, distinct, mode_count or 0)
        if row.field_type != "STRING":
            figures = con.execute(f"SELECT avg({name}), stddev_samp({name}), min({name}), max({name}), quantile_cont({name}, 0.25), median({name}) FROM {table}").fetchone()
            assert (row["mean"], row.stddev, row["min"], row["max"], row.q1, row.median) == pytest.approx(figures, nan_ok=True)
        elif kind == "TIMESTAMP":
            longest, shortest = con.execute(f"SELECT max(length(t)), min(length(t)) FROM (SELECT {name}::VARCHAR AS t FROM {table})").fetchone()
            assert (row.max_length, row.min_length) == (longest, shortest)


def test_tables_without_rows_are_profiled_too(spark, sf001):
    empty = spark.read.parquet(f"{sf001}/customer.parquet").limit(0)
    found = P.profile_tables(spark, {"tables/none": empty, "tables/region": spark.read.parquet(f"{sf001}/region.parquet")}).collect()
    rows = [row for row in found if row.location == "tables/none"]
    assert sorted(row.field_name for row in rows) == sorted(empty.columns) and len(found) == len(rows) + 2
    assert all(row.row_count == row.cardinality == 0 and row["mean"] is None and row.top_values == [] for row in rows)


def test_approximate_quartiles_stay_within_a_hundredth_of_the_rows(spark, sf001, tmp_path):
    """And numeric columns of an empty table keep their rows."""
    for name in ("profile_requests", "source_lines", "businesses"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name == "businesses" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    key = ("location", "separator", "header", "field_index")
    exact = {tuple(row[k] for k in key): row for row in P.column_quartiles(spark, str(tmp_path)).collect()}
    found = {tuple(row[k] for k in key): row for row in P.approx_quartiles(spark, str(tmp_path)).collect()}
    assert set(found) == set(exact) and any(row.median is None for row in found.values())
    values = {}
    for row in P.value_frequencies(spark, str(tmp_path)).collect():
        if tuple(row[k] for k in key) in found:
            values.setdefault(tuple(row[k] for k in key), []).append((float(row.value), row.n))
    for column, numbers in values.items():
        total = sum(n for _, n in numbers)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert sum(n for x, n in numbers if x < found[column][name]) <= (share + 0.01) * total
            assert sum(n for x, n in numbers if x <= found[column][name]) >= (share - 0.01) * total

"""Stale reports and drifting columns against reference SQL and small worked cases."""

import datetime
import os
import random

import pytest

from profilelab.operators.changes import later_changes
from profilelab.operators.drift import drifting_columns, with_misfits
from profilelab.plans import upkeep as P
from profilelab.plans import upkeep_sql as S

from .oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("stale_reports", S.STALE_REPORTS_SQL), ("schema_drift", S.SCHEMA_DRIFT_SQL)])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, data_dir), duck(data_dir), sql)


def test_changes_of_a_busy_source_are_counted_in_several_tasks(spark):
    """Equal times all count, those at the time of writing don't, and sources without changes or reports give no rows."""
    drawn, start = random.Random(2), datetime.datetime(2016, 1, 1)
    times = [start + datetime.timedelta(seconds=drawn.randrange(500)) for _ in range(3000)]
    changes = [("busy", t) for t in times] + [("calm", start), ("unknown", start)]
    written = [start + datetime.timedelta(seconds=s) for s in range(-1, 502, 7)]
    reports = [(i, "busy", t) for i, t in enumerate(written)] + [(1000, "calm", start), (1001, "never changed", start)]
    found = later_changes(spark.createDataFrame(reports, "id int, location string, written_at timestamp_ntz"),
                          spark.createDataFrame(changes, "location string, changed_at timestamp_ntz").repartition(5)).collect()
    expected = {}
    for i, t in enumerate(written):
        if later := [c for c in times if c > t]:
            expected[i] = (len(later), min(later), max(later))
    assert {row.id: (row.n_changes, row.stale_since, row.last_changed_at) for row in found} == expected and len(found) == len(expected)


def test_usual_type_on_equal_votes(spark):
    def column(file, name, kind):
        return (f"{file}", ",", True, 0, name, kind)

    types = [column("a/1", "x", "INTEGER"), column("a/2", "x", "DOUBLE"), column("a/3", "y", "INTEGER"), column("a/4", "y", "INTEGER"), column("a/5", "y", "STRING"),
             column("b/1", "x", "INTEGER"), column("top", "z", "DOUBLE"), column("top2", "z", "STRING"), column("a/b/1", "x", "STRING")]
    drifting = drifting_columns(spark.createDataFrame(types, "location string, separator string, header boolean, field_index int, field_name string, field_type string"))
    cells = spark.createDataFrame([("a/5", ",", True, 0, v) for v in ("7", "b", "a", "a", None, "1.5")] + [("a/1", ",", True, 0, "8")],
                                  "location string, separator string, header boolean, field_index int, value string")
    found = {row.location: row for row in with_misfits(drifting, cells).collect()}
    assert {location: (row.folder, row.usual_type, row.n_siblings, row.n_usual, row.n_misfits, row.misfit) for location, row in found.items()} == {
        "a/1": ("a", "DOUBLE", 2, 1, 0, None), "a/5": ("a", "INTEGER", 3, 2, 4, "1.5"), "top": ("", "STRING", 2, 1, 0, None)}

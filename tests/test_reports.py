"""Report store, backlog, layouts and lookups."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from profilelab.plans import profiling_sql as S
from profilelab.plans import reports as R

from .oracle import assert_same, duck

CASES = [
    ("report_store_state", S.REPORT_STORE_STATE_SQL),
    ("profile_request_backlog", S.PROFILE_REQUEST_BACKLOG_SQL),
    ("layout_documents", S.LAYOUT_DOCUMENTS_SQL),
    ("profile_request_lookup", S.PROFILE_REQUEST_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(R, name)(spark, data_dir), duck(data_dir), sql)


def test_backlog_rerun_leaves_the_same_store(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = R.run_backlog(spark, sf001, store).select("request_id", "request_seq", "status", "row_count").collect()
    again = R.run_backlog(spark, sf001, store).select("request_id", "request_seq", "status", "row_count").collect()
    assert sorted(first) == sorted(again)
    ids = [r.request_id for r in again]
    assert len(ids) == len(set(ids))


def test_lookup_fails_for_unknown_and_rejected_ids(spark, sf001):
    with pytest.raises(LookupError):
        R.profile_request_lookup_by_id(spark, sf001, "prf-does-not-exist")
    job = R.ProfilingJob.from_folder(spark, sf001)
    rejected = job.validated.where(F.col("status") != "accepted").first()
    if rejected is not None:
        with pytest.raises(ValueError, match=rejected.status):
            R.profile_request_lookup_by_id(spark, sf001, rejected.request_id)


def test_report_documents_parse_and_list_metrics_in_order(spark, sf001):
    from profilelab.operators.metrics import NUMERIC_METRICS, STRING_METRICS

    shapes = {r.request_id: r.column_count for r in R.profile_request_backlog(spark, sf001).collect()
              if r.status == "accepted"}
    docs = R.profile_report_documents(spark, sf001).collect()
    assert {d.request_id for d in docs} == set(shapes)
    for d in docs:
        doc = json.loads(d.document)
        assert doc["id"] == d.request_id and len(doc["fields"]) == shapes[d.request_id]
        assert doc["info"]["lastProfilerMsg"] == "Available"
        begun, ended = (datetime.datetime.strptime(doc["info"][name], "%Y/%m/%d %H:%M:%S") for name in ("profilerStarted", "profilerFinished"))
        assert begun < ended
        for f in doc["fields"]:
            names = [m["metricName"] for m in f["fieldMetricList"]]
            assert names == (NUMERIC_METRICS if f["fieldType"] in ("INTEGER", "DOUBLE") else STRING_METRICS)
            assert all(isinstance(m["metricData"][0]["value"], str) for m in f["fieldMetricList"])


def test_layout_documents_describe_columns_by_name_and_place(spark, sf001, tmp_path):
    stored = R.work_off(spark, sf001, str(tmp_path / "store"), R.layout_rows).collect()
    assert any(row.document for row in stored) and all((row.document is None) == (row.status != "accepted") for row in stored)
    for row in filter(lambda row: row.document, stored):
        definition = json.loads(row.document)["objectDefinition"]
        cells = definition["line"]["cell"]
        assert definition["numberOfColumns"] == str(len(cells)) == str(row.column_count)
        assert [cell["fieldName" if row.header else "name"] for cell in cells] == [column.field_name for column in row["columns"]]
        assert [(cell["origin"]["index"], cell["destinationColumnIndex"]) for cell in cells] == [(str(i), str(i + 1)) for i in range(len(cells))]

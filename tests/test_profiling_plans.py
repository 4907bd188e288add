"""Profiling jobs shuffle neither whole columns nor whole files."""

import os

import pytest
from pyspark.sql import functions as F

from profilelab.operators import compat
from profilelab.operators import profile as prof
from profilelab.plans import profiling as P
from profilelab.plans import reports, upkeep


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["table_shape", "infer_column_types", "column_counts", "column_length_range",
                                  "column_min_max", "type_histogram"])
def test_simple_metrics_count_no_distinct_values(spark, data_root, monkeypatch, name):
    def unexpected(cells):
        raise AssertionError("the frequency table is not needed here")

    monkeypatch.setattr(prof, "value_frequencies", unexpected)
    assert getattr(P, name)(spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_lines_and_values_stay_where_they_are(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job = P.ProfilingJob.from_folder(spark, os.path.join(data_root, "sf0.001"))
        assert "hashpartitioning" not in plan(job.data_rows)
        values = job.freq.where("x is not null").select(*P.COLUMN_KEY, "x", "n")
        joined = prof.column_moments(values, job.stats)
        assert "partial_sum" in plan(joined) and "BroadcastHashJoin" in plan(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job, name", [
    (reports, "report_store_state"),
    (upkeep, "schema_drift"),
    (P, "column_correlations"),
    (P, "column_counts"),
    (P, "column_length_range"),
    (P, "column_min_max"),
    (P, "infer_column_types"),
    (reports, "layout_documents"),
    (P, "table_shape"),
    (P, "type_histogram"),
])
def test_types_are_found_without_sorting_cells(spark, data_root, monkeypatch, job, name):
    plans, materialize = [], P.ProfilingJob.materialize

    def recorded(self, df):
        if "min_length" in df.columns:
            plans.append(plan(df))
        return materialize(self, df)

    monkeypatch.setattr(P.ProfilingJob, "materialize", recorded)
    getattr(job, name)(spark, os.path.join(data_root, "sf0.001"))
    assert plans and not any("SortAggregate" in text for text in plans)


def test_values_of_a_column_stay_spread_for_original_moments(spark, data_root, monkeypatch):
    job = P.ProfilingJob.from_folder(spark, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(compat, "exact_quantiles", lambda values, keys, probs: values.select(*keys, F.array("x", "x", "x").alias("q")).limit(0))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(compat.compat_metrics(job.freq, job.columns))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_columns_of_text_rank_their_rarest_values(spark, data_root, monkeypatch):
    ranked, rarest = prof.ranked_values, []

    def recorded(freq, ascending):
        if ascending:
            rarest.append(freq)
        return ranked(freq, ascending)

    monkeypatch.setattr(prof, "ranked_values", recorded)
    job = P.ProfilingJob.from_folder(spark, os.path.join(data_root, "sf0.001"))
    job.profile()
    numbers = job.numeric_columns(job.stats)
    assert len(rarest) == 1 and not rarest[0].isEmpty() and rarest[0].join(numbers, P.COLUMN_KEY, "left_semi").isEmpty()

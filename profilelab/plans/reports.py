"""Publishing profiles: reports per request id, the report store, layouts and metric lists.

A report is one row per request id holding the request's parameters, the
shape of its source and ``fields``, the ordered profile of every column.
Reports and documents are kept in stores by request id (``sources.keyed_store``).
A run works through the standing requests in groups of sources and adds each
group when it is done, so a run that follows a stop goes on with the rest.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.functions.formatting import run_time_text
from profilelab.functions.grammar import NUMERIC_TYPES
from profilelab.operators import profile as prof
from profilelab.plans.profiling import ProfilingJob
from profilelab.session import cut_lineage, scratch_path
from profilelab.sources.keyed_store import add_batch, latest_rows
from profilelab.sources.tables import publish

SOURCE_KEY = prof.SOURCE_KEY
REPORT_FIELDS = ["field_index", *prof.PROFILE_COLUMNS]

#: Source lines whose requests are worked off and stored together.
GROUP_LINES = 500_000_000


def source_reports(job: ProfilingJob) -> DataFrame:
    """Per source: ``row_count``, ``column_count`` and ``fields`` (profile of every column, in order)."""
    profiled = job.profile()
    fields = profiled.groupBy(*SOURCE_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in REPORT_FIELDS]))).alias("fields")
    )
    return job.source_sizes(job.stats).join(fields, SOURCE_KEY, "left").select(
        *SOURCE_KEY, "row_count", "column_count",
        F.coalesce("fields", F.array().cast(fields.schema["fields"].dataType)).alias("fields"),
    )


def n_numeric(fields: Column) -> Column:
    return F.size(F.filter(fields, lambda f: f["field_type"].isin(*NUMERIC_TYPES))).cast("int")


def _store_rows(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Store rows: status and parameters per request id, with the source's report when accepted."""
    accepted = F.col("status") == "accepted"
    return requests.join(reports, SOURCE_KEY, "left").select(
        "request_id", "request_seq", "status", "kind", "object_name", *SOURCE_KEY,
        F.when(accepted, F.col("row_count")).alias("row_count"),
        F.when(accepted, F.col("column_count")).alias("column_count"),
        F.when(accepted, F.col("fields")).alias("fields"),
    )


def work_off(spark: SparkSession, data_dir: str, store: str, build: Callable[[ProfilingJob, DataFrame, datetime.datetime], DataFrame],
             group_lines: int = GROUP_LINES) -> DataFrame:
    """Add one row per standing request to ``store`` and return its standing rows.

    Requests whose stored row already reflects their standing submission (same
    ``request_seq`` and status) are skipped.  The others are dealt to groups by
    their source, about one group for ``group_lines`` source lines, and ``build``
    makes the rows of a group from its job, its requests and the time it began.
    """
    job = ProfilingJob.from_folder(spark, data_dir)
    stored = latest_rows(spark, store, "request_id", columns=["request_seq", "status"])
    todo = job.validated
    if stored is not None:
        todo = todo.join(stored, ["request_id", "request_seq", "status"], "left_anti")
    accepted = F.col("status") == "accepted"
    groups = max(1, math.ceil(job.lines.count() / group_lines))
    todo = cut_lineage(todo.withColumn("_group", F.when(accepted, F.pmod(F.xxhash64(*SOURCE_KEY), F.lit(groups))).otherwise(0)))
    for row in todo.select("_group").distinct().orderBy("_group").collect():
        started, requests = datetime.datetime.now(), todo.where(F.col("_group") == row._group).drop("_group")
        pending = ProfilingJob(spark, job.requests, job.lines, job.tables, source_list=requests.where(accepted))
        add_batch(build(pending, requests, started), store, "request_id", started)
    return latest_rows(spark, store, "request_id")


def run_backlog(spark: SparkSession, data_dir: str, store: str, group_lines: int = GROUP_LINES) -> DataFrame:
    """Process every standing request and keep one row per request id in ``store``.

    Rejected ids get a row with their status and no report, replacing any
    earlier report.
    """
    return work_off(spark, data_dir, store, lambda job, requests, _: _store_rows(requests, source_reports(job)), group_lines)


def profile_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every standing request, and the shape of accepted ones' sources."""
    stored = run_backlog(spark, data_dir, scratch_path(spark, "report-store"))
    return stored.select(
        "request_id", "status", "object_name", F.col("row_count").cast("bigint"),
        F.col("column_count").cast("int"),
        F.when(F.col("status") == "accepted", n_numeric(F.col("fields"))).alias("n_numeric"),
    )


def profile_request_lookup_by_id(spark: SparkSession, data_dir: str, request_id: str,
                                 store: str | None = None) -> DataFrame:
    """Profile the source of one standing request, matched exactly by id, and publish it.

    Raises ``LookupError`` for an unknown id and ``ValueError`` naming the
    status of a rejected one.
    """
    job = ProfilingJob.from_folder(spark, data_dir)
    found = job.validated.where(F.col("request_id") == F.lit(request_id)).collect()
    if not found:
        raise LookupError(f"unknown request id {request_id!r}")
    req = found[0]
    if req.status != "accepted":
        raise ValueError(f"request {request_id!r} is {req.status}")
    one = job.validated.where(F.col("request_id") == F.lit(request_id))
    single = ProfilingJob(spark, job.requests, job.lines, job.tables, source_list=one)
    profiled = single.profile()
    out = one.select("request_id", *SOURCE_KEY).join(profiled, SOURCE_KEY).select("request_id", *REPORT_FIELDS)
    rep = one.join(source_reports(single), SOURCE_KEY).select(
        "request_id", "request_seq", "status", "kind", "object_name", *SOURCE_KEY, "row_count", "column_count", "fields"
    )
    add_batch(rep, store or scratch_path(spark, "report-store"), "request_id")
    return out


def profile_request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one standing accepted request (the first by id) and profile its source."""
    job = ProfilingJob.from_folder(spark, data_dir)
    first = job.validated.where(F.col("status") == "accepted").agg(F.min("request_id").alias("r")).first()
    if first is None or first.r is None:
        raise LookupError("no accepted profiling request")
    return profile_request_lookup_by_id(spark, data_dir, first.r)


def standing_reports(job: ProfilingJob) -> DataFrame:
    """The submission behind each id's report when submissions are applied in arrival order, and the id's latest one."""
    accepted = F.col("status") == "accepted"
    state = job.validated_submissions.groupBy("request_id").agg(
        F.max_by(F.when(accepted, F.struct("request_seq", "kind", *SOURCE_KEY)),
                 F.when(accepted, F.col("request_seq"))).alias("s"),
        F.max("request_seq").alias("latest_seq"),
    ).where(F.col("s").isNotNull())
    return state.select(
        "request_id", F.col("s.request_seq").alias("request_seq"), F.col("s.kind").alias("kind"),
        *[F.col(f"s.{c}").alias(c) for c in SOURCE_KEY], "latest_seq",
    )


def report_store_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the report store when submissions are applied in arrival order.

    Each submission is validated on its own; an accepted one replaces its
    id's report, a rejected one leaves the earlier report in place.
    """
    job = ProfilingJob.from_folder(spark, data_dir)
    standing = standing_reports(job)
    shapes = ProfilingJob(spark, job.requests, job.lines, job.tables, source_list=standing).row_counts
    state = standing.join(shapes, SOURCE_KEY, "left").select(
        "request_id", "request_seq", *SOURCE_KEY, "row_count", "column_count",
        (F.col("request_seq") == F.col("latest_seq")).alias("standing_is_latest"),
    )
    return publish(state, scratch_path(spark, "report-store-state"))


def layout_rows(job: ProfilingJob, requests: DataFrame, started: datetime.datetime) -> DataFrame:
    """Per request its columns in order, and for accepted ones the layout document that describes them (every leaf text)."""
    types = job.column_types(job.summary).join(job.row_counts.select(*SOURCE_KEY, "column_count"), SOURCE_KEY)
    numeric = F.col("field_type").isin(*NUMERIC_TYPES)
    columns = types.groupBy(*SOURCE_KEY, "column_count").agg(F.sort_array(F.collect_list(F.struct(
        F.col("field_index").cast("int").alias("field_index"), "field_name", F.when(numeric, "Numeric").otherwise("String").alias("format_type")))).alias("columns"))
    time = run_time_text(F.lit(started))
    cell = F.transform("columns", lambda c: F.struct(
        F.when(F.col("header"), c["field_name"]).alias("fieldName"), F.when(~F.col("header"), c["field_name"]).alias("name"),
        F.struct(c["format_type"].alias("type")).alias("format"), F.struct(c["field_index"].cast("string").alias("index")).alias("origin"),
        (c["field_index"] + 1).cast("string").alias("destinationColumnIndex")))
    document = F.struct(
        F.col("request_id").alias("id"),
        F.struct(
            F.lit("Line Break").alias("lineSeparator"), F.col("column_count").cast("string").alias("numberOfColumns"), F.col("kind").alias("type"),
            F.col("header").cast("string").alias("header"),
            F.struct(F.lit("x22").alias("quoteChar"), cell.alias("cell"), F.col("separator").alias("sourceCellSeparator")).alias("line"),
        ).alias("objectDefinition"),
        F.struct(F.coalesce("object_name", F.lit("")).alias("objectName"), F.col("kind").alias("objectType"), F.lit("").alias("user"),
                 time.alias("created"), time.alias("updated"), F.lit("0").alias("status")).alias("info"),
    )
    return requests.join(columns, SOURCE_KEY, "left").select(
        "request_id", "request_seq", "status", "object_name", "kind", "separator", "header", "column_count", "columns",
        F.when((F.col("status") == "accepted") & F.col("columns").isNotNull(), F.to_json(document)).alias("document"))


def layout_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one layout document per accepted request, and list the columns that they describe."""
    stored = work_off(spark, data_dir, scratch_path(spark, "layouts"), layout_rows)
    return stored.where("document is not null").select(
        "request_id", "object_name", "kind", "separator", F.col("header").alias("has_header"), F.col("column_count").alias("number_of_columns"), F.inline("columns"),
    ).select(
        "request_id", "field_index", "object_name", "kind", "separator", "has_header", "number_of_columns", "field_name", "format_type",
        F.col("field_index").alias("origin_index"), (F.col("field_index") + 1).alias("destination_index"))


def _metric_values(profiled: DataFrame, histogram: DataFrame) -> tuple[DataFrame, dict]:
    from profilelab.functions.formatting import frequency_text, integer_text, number_text, text_or_null
    from profilelab.operators.metrics import PRECISION_LEVEL

    hist = histogram.groupBy(*prof.COLUMN_KEY).agg(
        F.sort_array(F.collect_list(F.struct(F.col("value_class").alias("value"), F.col("n").alias("n")))).alias("hist")
    )
    df = profiled.join(hist, prof.COLUMN_KEY, "left")
    values = {
        "Mean": number_text(F.col("mean")),
        "Mode": text_or_null(F.col("mode")),
        "Standard Deviation": number_text(F.col("stddev")),
        "Variance": number_text(F.col("variance")),
        "Kurtosis": number_text(F.col("kurtosis")),
        "Skewness": number_text(F.col("skewness")),
        "Cardinality": integer_text(F.col("cardinality")),
        "Median": number_text(F.col("median")),
        "First Quartile": number_text(F.col("q1")),
        "Semi Quartile": number_text(F.col("semi_iqr")),
        "Third Quartile": number_text(F.col("q3")),
        "Max": number_text(F.col("max")),
        "Min": number_text(F.col("min")),
        "Precision Level": F.lit(PRECISION_LEVEL),
        "NULL Count": integer_text(F.col("null_count")),
        "Type Histogram": frequency_text(F.coalesce("hist", F.array().cast(hist.schema["hist"].dataType))),
        "Max Length": integer_text(F.col("max_length")),
        "Min Length": integer_text(F.col("min_length")),
        "Inter Quartile": number_text(F.col("iqr")),
        "Top 10 Occurring Values": frequency_text(F.col("top_values")),
        "Bottom 10 Occurring Values": frequency_text(F.coalesce("bottom_values", F.col("top_values"))),
        "Populated Data": number_text(F.col("populated_pct")),
    }
    return df, values


def metric_list(job: ProfilingJob) -> DataFrame:
    """Every profiled column's named metrics, in report order, as display text."""
    from profilelab.operators.metrics import metric_rows

    df, values = _metric_values(job.profile(), prof.type_histogram(job.freq))
    return metric_rows(df, [*prof.COLUMN_KEY, "field_name", "field_type"],
                       F.col("field_type").isin(*NUMERIC_TYPES), values)


def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named metrics of every column of every accepted source: 21 for numeric, 8 for text columns."""
    return metric_list(ProfilingJob.from_folder(spark, data_dir))


def report_documents(job: ProfilingJob, requests: DataFrame, started_at: datetime.datetime) -> DataFrame:
    """Per request its status, and for accepted ones a nested JSON report (every leaf text).

    The metrics are computed and stored first, so that the report can say when
    that was finished.
    """
    metrics = cut_lineage(metric_list(job))
    started, finished = run_time_text(F.lit(started_at)), run_time_text(F.lit(datetime.datetime.now()))
    per_field = metrics.groupBy(*prof.COLUMN_KEY, "field_name", "field_type").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("metric_order"), F.col("metric_type").alias("metricType"), F.col("metric_name").alias("metricName"),
            F.array(F.struct(F.col("value"), F.col("metric_key").alias("key"))).alias("metricData"),
        ))).alias("_m"),
        F.max(F.when(F.col("metric_name") == "Max Length", F.col("value"))).alias("fieldLength"),
    )
    per_source = per_field.groupBy(*SOURCE_KEY).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("field_index"), F.col("field_name").alias("fieldName"), F.col("field_type").alias("fieldType"),
            F.transform("_m", lambda m: F.struct(m["metricType"].alias("metricType"),
                                                 m["metricName"].alias("metricName"),
                                                 m["metricData"].alias("metricData"))).alias("fieldMetricList"),
            F.col("fieldLength"),
        ))).alias("_f")
    )
    rows = job.source_sizes(job.stats).select(*SOURCE_KEY, "row_count")
    doc = F.struct(
        F.col("request_id").alias("id"),
        F.struct(
            F.col("location"),
            F.when(F.col("kind") == "parquet", F.lit("columnar")).otherwise(F.col("kind")).alias("type"),
            F.col("separator").alias("fieldSeparator"),
            F.array(F.lit("")).alias("tsMaskList"),
            F.col("header").cast("string").alias("skipFirstRow"),
            F.array().cast("array<string>").alias("fieldPositionList"),
        ).alias("parameters"),
        F.transform("_f", lambda f: f.dropFields("field_index")).alias("fields"),
        F.struct(
            started.alias("profilerStarted"), finished.alias("profileUpdated"),
            F.coalesce(F.col("object_name"), F.lit("")).alias("objectName"), F.lit("Available").alias("lastProfilerMsg"),
            F.col("row_count").cast("string").alias("numberOfRows"), finished.alias("profilerFinished"),
        ).alias("info"),
    )
    described = per_source.join(rows, SOURCE_KEY)
    return requests.join(described, SOURCE_KEY, "left").select(
        "request_id", "request_seq", "status",
        F.when((F.col("status") == "accepted") & F.col("_f").isNotNull(), F.to_json(doc, {"ignoreNullFields": "false"})).alias("document"))


def profile_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON profile report per accepted request id."""
    stored = work_off(spark, data_dir, scratch_path(spark, "report-documents"), report_documents)
    return stored.where("document is not null").select("request_id", "document")


def profile_compat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original profiler's metric values for every column of every accepted source."""
    from profilelab.operators.compat import compat_metrics

    job = ProfilingJob.from_folder(spark, data_dir)
    return compat_metrics(job.freq, job.columns)

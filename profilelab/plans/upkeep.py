"""Jobs that tell which reports to renew and which source files to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.operators.changes import later_changes
from profilelab.operators.drift import drifting_columns, with_misfits
from profilelab.operators.profile import COLUMN_KEY, SOURCE_KEY
from profilelab.plans.profiling import ProfilingJob
from profilelab.plans.reports import standing_reports
from profilelab.session import cut_lineage
from profilelab.sources.tables import read_table


def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose source has changed since they were written, to profile them again."""
    runs = read_table(spark, data_dir, "profiler_runs").select("request_seq", F.col("finished_at").alias("written_at"))
    reports = standing_reports(ProfilingJob.from_folder(spark, data_dir)).select("request_id", "request_seq", "location").join(runs, "request_seq")
    return later_changes(cut_lineage(reports.select("request_id", "request_seq", "location", "written_at")),
                         read_table(spark, data_dir, "source_changes"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of another type than the same column in the folder's other files, with the values that cause it.

    The first pass types all columns.  The second reads only the files that
    have such a column, and counts only the values that don't fit.
    """
    job = ProfilingJob.from_folder(spark, data_dir)
    filled = job.summary.where("row_count > null_count and static_type is null").select(*COLUMN_KEY, "field_type")
    types = job.columns.where("static_type is null").select(*COLUMN_KEY, "field_name").join(filled, COLUMN_KEY)
    drifting = cut_lineage(drifting_columns(types))
    files = drifting.select(F.lit("delimited").alias("kind"), *SOURCE_KEY).distinct()
    again = ProfilingJob(spark, job.requests, job.lines, {}, source_list=files)
    return with_misfits(drifting, again.keyed_cells()).select(
        *COLUMN_KEY, "field_name", "folder", "field_type", "usual_type", "n_siblings", "n_usual", "n_misfits", "misfit")

"""What has changed since a report was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.operators.running import running_totals
from profilelab.sources.tables import broadcast_small


def later_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """``reports`` (with ``location`` and ``written_at``) that have later ``changes`` (``location``, ``changed_at``).

    Adds ``n_changes``, and ``stale_since`` and ``last_changed_at``, the times
    of the first and the last of them.  Changes at the very time of writing
    don't count.  Reports and changes form one stream per location, latest
    first, so each report finds its figures in running totals; a location with
    very many changes is spread over several tasks.
    """
    counted = changes.join(broadcast_small(reports.select("location").distinct()), "location", "left_semi").groupBy("location", "changed_at").agg(
        F.count(F.lit(1)).alias("n"))
    report = F.struct(*[F.col(name) for name in reports.columns])
    stream = counted.select("location", F.col("changed_at").alias("at"), "changed_at", "n").unionByName(
        reports.select("location", F.col("written_at").alias("at"), F.lit(0).cast("bigint").alias("n"), report.alias("report")), allowMissingColumns=True)
    # Of equal times the report comes first, so that it doesn't count the change.
    running = running_totals(stream, ["location"], [F.desc("at"), F.asc("n")], {
        "n_changes": ("sum", "n"), "stale_since": ("min", "changed_at"), "last_changed_at": ("max", "changed_at")})
    return running.where("report is not null and n_changes > 0").select("report.*", "n_changes", "stale_since", "last_changed_at")

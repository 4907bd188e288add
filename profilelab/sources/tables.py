"""Access to the service's Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table of more rows is joined by shuffling instead of being sent to every executor.
BROADCAST_ROWS = 65_536


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def broadcast_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``BROADCAST_ROWS`` rows.

    For stored tables with a short row per source or column: counting them is
    cheap, and the large side of the join then stays where it is.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def spread_for_compute(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy per-row work.

    Image tables are small in bytes but costly to decode, so a single file
    may arrive as one partition.  When there are fewer partitions than the
    cluster's default parallelism the rows are redistributed round-robin;
    inputs that are already well partitioned are left as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def spread_evenly(df: DataFrame) -> DataFrame:
    """Round-robin rows over all task slots (after a join that feeds CPU-heavy per-row work).

    Adaptive execution coalesces small shuffle outputs into few partitions,
    which would serialise a costly UDF; an explicit repartition is kept.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


#: With this setting Spark deletes a query's shuffle files when the query ends, not when its plan is garbage-collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_step(df: DataFrame, path: str) -> DataFrame:
    """Write the result of one step of a long job and return it as stored, releasing the disk that its shuffles took.

    The steps that follow read the stored table, so nothing needs the shuffle
    files again; otherwise those of all steps pile up until the job ends.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored table.

    Used where a job's result is a table others read (quarantine lists,
    dictionaries, split assignments): the returned DataFrame is exactly what
    was published.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)

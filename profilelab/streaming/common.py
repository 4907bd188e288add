"""Stream sources and the run-until-caught-up driver loop."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profilelab.session import scratch_path
from profilelab.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the Parquet files of table ``name`` in ``data_dir`` as a stream.

    A table is a folder of part files, where later micro-batches pick up new
    ones, or a single file.  The schema is fixed from the table.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_available(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish, surfacing failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def job_folders(spark: SparkSession, name: str, root: str | None = None) -> tuple[str, str]:
    """``(store, checkpoint)`` folders of a streaming job; new ones under the checkpoint root by default."""
    base = root or scratch_path(spark, name)
    return os.path.join(base, "store"), os.path.join(base, "checkpoint")

"""Readers and writers for data kept as files rather than tables.

* delimited files are read with Spark's CSV reader (every column text,
  named by position) and profiled like any other source;
* photo metadata deliveries (JSON lines) are read as text lines;
* an image folder is read with a data source of its own, since Spark's file
  listing skips names starting with ``_`` or ``.``;
* report documents are written one JSON document per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.functions.text import column_text, type_class
from profilelab.session import ship_package
from profilelab.sources.photo_folder import PhotoFolder


def rename_positional(df: DataFrame) -> DataFrame:
    """Rename all columns to ``_c0, _c1, ...`` so later steps never look columns up by name."""
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))])


def read_delimited(spark: SparkSession, path: str, sep: str, header: bool) -> DataFrame:
    """Scan delimited files as text columns (no type inference); empty fields are null."""
    return (
        spark.read.option("sep", sep).option("header", header).option("inferSchema", False)
        .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path)
    )


def frame_cells(df: DataFrame, location: str, separator: str, header: bool, typed: bool) -> tuple[DataFrame, DataFrame]:
    """Unpivot any DataFrame to profiling cells, and describe its columns.

    With ``typed`` the stored types decide the type class (as for Parquet);
    otherwise values are typed from their text (as for delimited files).
    """
    key = [F.lit(location).alias("location"), F.lit(separator).alias("separator"), F.lit(header).alias("header")]
    fields = df.schema.fields
    entries = [
        F.struct(F.lit(i).alias("field_index"),
                 F.lit(type_class(f.dataType) if typed else None).cast("string").alias("static_type"),
                 column_text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
        for i, f in enumerate(fields)
    ]
    cells = df.select(*key, F.inline(F.array(*entries)))
    names = [f.name if header else f"_c{i}" for i, f in enumerate(fields)]
    columns = df.sparkSession.createDataFrame(
        [(location, separator, header, i, n, type_class(f.dataType) if typed else None)
         for i, (n, f) in enumerate(zip(names, fields))],
        "location string, separator string, header boolean, field_index int, field_name string, static_type string",
    )
    return cells, columns


def profile_frame(df: DataFrame, location: str, separator: str = "", header: bool = True, typed: bool = True) -> DataFrame:
    """Every metric of every column of ``df``, one row per column."""
    from profilelab.operators import profile as prof
    from profilelab.session import cut_lineage

    cells, columns = frame_cells(df, location, separator, header, typed)
    rows = df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(location).alias("location"), F.lit(separator).alias("separator"), F.lit(header).alias("header"),
        "row_count",
    )
    return prof.profile(columns, cut_lineage(prof.value_frequencies(cells)), rows)


def profile_delimited_file(spark: SparkSession, path: str, sep: str, header: bool) -> DataFrame:
    """Read delimited files with Spark's CSV reader and profile every column (types from the text)."""
    return profile_frame(read_delimited(spark, path, sep, header), path, sep, header, typed=False)


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines deliveries as ``batch`` (file), ``line_no`` (ascending within a file split) and ``record``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("batch"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("record"),
    )


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """All photo files below a folder as ``path, modified_at, n_bytes, content`` (the layout of the photo table)."""
    ship_package(spark)
    spark.dataSource.register(PhotoFolder)
    return spark.read.format(PhotoFolder.name()).load(path)


def write_documents(documents: DataFrame, path: str, column: str = "document") -> None:
    """Write one JSON document per line to ``path``, which must not exist yet."""
    documents.select(column).write.text(path)

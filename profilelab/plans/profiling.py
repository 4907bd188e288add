"""Profiling jobs over the sources named by standing profiling requests.

A request names a location, a type, a separator and a header flag.  A
delimited location is a file of the ``source_lines`` table; a Parquet
location names a stored table (``tables/businesses``).  Accepted requests
define sources ``(location, separator, header)``; every source is read
once and all of its columns are profiled from one frequency table (see
``profilelab.operators.profile``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.functions.grammar import INTEGER_PATTERN, NUMBER_PATTERN, NUMERIC_TYPES, STRING, number_value
from profilelab.functions.text import column_text, type_class
from profilelab.operators import profile as prof
from profilelab.operators.correlations import pair_correlations
from profilelab.operators.references import reference_candidates
from profilelab.operators.requests import accepted_sources, latest_submissions, validate_submissions
from profilelab.sources import delimited
from profilelab.sources.requests import parse_profile_requests as parse_bodies
from profilelab.session import cut_lineage
from profilelab.session import scratch_path
from profilelab.sources.tables import broadcast_small, publish, read_table

SOURCE_KEY = prof.SOURCE_KEY
COLUMN_KEY = prof.COLUMN_KEY

# Parquet locations a request may name, and the stored table behind each.
TABLE_LOCATIONS = {"tables/businesses": "businesses"}


def table_cells(table: DataFrame, location: str, only: set[int] | None = None) -> DataFrame:
    """Unpivot a typed table, or ``only`` some of its columns, to text cells ``(location, field_index, static_type, value)``."""
    entries = [
        F.struct(F.lit(i).alias("field_index"), F.lit(type_class(f.dataType)).alias("static_type"),
                 column_text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
        for i, f in enumerate(table.schema.fields) if only is None or i in only
    ]
    if not entries:
        return table_cells(table.limit(0), location)
    return table.select(F.inline(F.array(*entries))).select(
        F.lit(location).alias("location"), "field_index", "static_type", "value"
    )


def table_columns(spark: SparkSession, table: DataFrame, location: str) -> DataFrame:
    """Schema of a stored table: ``(location, field_index, stored_name, static_type)``."""
    rows = [(location, i, f.name, type_class(f.dataType)) for i, f in enumerate(table.schema.fields)]
    return spark.createDataFrame(rows, "location string, field_index int, stored_name string, static_type string")


@dataclass
class ProfilingJob:
    """All profiling DataFrames derived from requests, lines and tables.

    Every attribute is a lazy DataFrame; nothing runs until an action.  With
    ``chosen`` (``location``, ``field_name``) only these columns are profiled,
    and the values of others are neither counted nor moved.
    """

    spark: SparkSession
    requests: DataFrame
    lines: DataFrame
    tables: Mapping[str, DataFrame]
    source_list: DataFrame | None = None
    chosen: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "ProfilingJob":
        tables = {loc: read_table(spark, data_dir, name) for loc, name in TABLE_LOCATIONS.items()}
        return cls(
            spark,
            read_table(spark, data_dir, "profile_requests"),
            read_table(spark, data_dir, "source_lines"),
            tables,
        )

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

        Stage boundaries of the job (the small request and source tables,
        the frequency table every metric reads) are materialised once, so
        later branches read the stored result instead of re-planning and
        re-scanning the sources.
        """
        return cut_lineage(df)

    # -- requests ---------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return parse_bodies(self.requests)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_submissions(self.parsed)

    @cached_property
    def paths(self) -> DataFrame:
        return self.lines.select("path").distinct()

    @cached_property
    def validated(self) -> DataFrame:
        return self.materialize(validate_submissions(self.latest, self.paths, self.tables.keys()))

    @cached_property
    def validated_submissions(self) -> DataFrame:
        """Every submission checked on its own (not only the standing one)."""
        return validate_submissions(self.parsed, self.paths, self.tables.keys())

    @cached_property
    def sources(self) -> DataFrame:
        """``kind, location, separator, header`` of every source to profile."""
        if self.source_list is not None:
            return self.materialize(self.source_list.select("kind", *SOURCE_KEY).distinct())
        return self.materialize(accepted_sources(self.validated))

    # -- delimited sources -------------------------------------------------
    @cached_property
    def split_lines(self) -> DataFrame:
        src = self.sources.where(F.col("kind") == "delimited")
        return delimited.source_lines(src, self.lines)

    @cached_property
    def heads(self) -> DataFrame:
        src = self.sources.where(F.col("kind") == "delimited")
        return self.materialize(delimited.source_heads(src, self.lines))

    @cached_property
    def data_rows(self) -> DataFrame:
        return delimited.data_rows(self.split_lines, self.heads)

    # -- parquet sources ---------------------------------------------------
    @cached_property
    def parquet_sources(self) -> DataFrame:
        return self.sources.where(F.col("kind") == "parquet").select(*SOURCE_KEY)

    def _parquet_union(self, build) -> DataFrame | None:
        parts = [build(loc, t) for loc, t in self.tables.items()]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- unified long format ------------------------------------------------
    @cached_property
    def columns(self) -> DataFrame:
        """The columns to profile: ``location, separator, header, field_index, field_name, static_type``."""
        if self.chosen is None:
            return self.all_columns
        return self.materialize(self.all_columns.join(self.chosen, ["location", "field_name"], "left_semi"))

    @cached_property
    def all_columns(self) -> DataFrame:
        dcols = delimited.source_columns(self.heads).withColumn("static_type", F.lit(None).cast("string"))
        pcols = self._parquet_union(lambda loc, t: table_columns(self.spark, t, loc))
        if pcols is None:
            return dcols
        named = self.parquet_sources.join(pcols, "location").select(
            *SOURCE_KEY,
            "field_index",
            F.when(F.col("header"), F.col("stored_name"))
            .otherwise(F.concat(F.lit("_c"), F.col("field_index").cast("string")))
            .alias("field_name"),
            "static_type",
        )
        return dcols.unionByName(named)

    @cached_property
    def row_counts(self) -> DataFrame:
        """Data rows and column count of every source, without counting distinct values."""
        return self.source_sizes(self.summary)

    def source_sizes(self, stats: DataFrame) -> DataFrame:
        """Data rows and column count of every source.

        Every data row has exactly one cell at position 0, so the row count
        is that of the first column in ``stats`` (``summary``, or the
        statistics of a job that has them anyway); sources without data rows
        count 0.
        """
        first = stats.where(F.col("field_index") == 0).select(*SOURCE_KEY, F.col("row_count").alias("n"))
        widths = self.heads.select(*SOURCE_KEY, F.col("width").cast("int").alias("column_count"))
        pwidths = self._parquet_union(
            lambda loc, t: self.spark.createDataFrame([(loc, len(t.columns))], "location string, column_count int")
        )
        if pwidths is not None:
            widths = widths.unionByName(self.parquet_sources.join(pwidths, "location").select(*SOURCE_KEY, "column_count"))
        return widths.join(first, SOURCE_KEY, "left").select(
            *SOURCE_KEY, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("row_count"), "column_count"
        )

    def counted_rows(self) -> DataFrame:
        """Data rows of every source, counted without looking at any value."""
        counts = self.data_rows.groupBy(*SOURCE_KEY).agg(F.count(F.lit(1)).alias("row_count"))
        stored = self._parquet_union(lambda loc, t: t.agg(F.lit(loc).alias("location"), F.count(F.lit(1)).alias("row_count")))
        if stored is None:
            return counts
        return counts.unionByName(self.parquet_sources.join(stored, "location").select(*counts.columns))

    def keyed_cells(self) -> DataFrame:
        """Cells of all sources, ready for aggregation.

        Parquet tables carry a null ``header``: a table is aggregated once
        and the result is attached afterwards to every header flag it is
        requested with (see ``attach_headers``).
        """
        only = {}
        if self.chosen is None:
            dcells = delimited.row_cells(self.data_rows)
        else:
            dcells = delimited.chosen_cells(self.data_rows, self.columns.where("static_type is null"))
            stored = self.columns.where("static_type is not null").select("location", "field_index").distinct().collect()
            only = {loc: {row.field_index for row in stored if row.location == loc} for loc in self.tables}
        dcells = dcells.withColumn("static_type", F.lit(None).cast("string"))
        pcells = self._parquet_union(lambda loc, t: table_cells(t, loc, only.get(loc)))
        if pcells is None:
            return dcells
        locs = self.parquet_sources.select("location").distinct()
        pcells = pcells.join(locs, "location", "left_semi").select(
            "location", F.lit("").alias("separator"), F.lit(None).cast("boolean").alias("header"),
            "field_index", "static_type", "value",
        )
        return dcells.unionByName(pcells)

    def number_rows(self, numeric: DataFrame) -> DataFrame:
        """Data rows of all sources with the numbers of their ``numeric`` columns; tables have a null header, as in ``keyed_cells``."""
        wanted = numeric.where("static_type is null").groupBy(*SOURCE_KEY).agg(F.sort_array(F.collect_list("field_index")).alias("wanted"))
        numbers = F.transform("wanted", lambda i: F.struct(i.alias("field_index"), number_value(F.get(F.col("fields"), i)).alias("x")))
        rows = self.data_rows.join(broadcast_small(wanted), SOURCE_KEY).select(*SOURCE_KEY, numbers.alias("numbers"))
        requested = {row.location for row in self.parquet_sources.select("location").distinct().collect()}
        for location, table in self.tables.items():
            columns = [F.struct(F.lit(i).alias("field_index"), F.col(f"`{f.name}`").cast("double").alias("x"))
                       for i, f in enumerate(table.schema.fields) if type_class(f.dataType) in NUMERIC_TYPES]
            if location in requested and columns:
                rows = rows.union(table.select(F.lit(location), F.lit(""), F.lit(None).cast("boolean"), F.array(*columns)))
        return rows

    def attach_headers(self, aggregated: DataFrame) -> DataFrame:
        """Give aggregated parquet rows (null header) the header flags they are requested with."""
        delim = aggregated.where(F.col("header").isNotNull())
        tables = aggregated.where(F.col("header").isNull()).drop("header", "separator").join(
            self.parquet_sources, "location"
        )
        return delim.unionByName(tables)

    @cached_property
    def summary(self) -> DataFrame:
        """Counts, types, lengths and ranges of all columns (see ``operators.profile.column_summary``)."""
        return self.materialize(self.attach_headers(prof.column_summary(self.keyed_cells())))

    @cached_property
    def freq(self) -> DataFrame:
        """Frequency table of all sources (see ``operators.profile``)."""
        return self.materialize(self.attach_headers(prof.value_frequencies(self.keyed_cells())))

    @cached_property
    def stats(self) -> DataFrame:
        return self.materialize(prof.column_stats(self.freq))

    # -- query results -----------------------------------------------------
    def column_types(self, stats: DataFrame) -> DataFrame:
        return self.columns.join(stats.select(*COLUMN_KEY, "field_type"), COLUMN_KEY, "left").select(
            *COLUMN_KEY,
            "field_name",
            F.coalesce("field_type", "static_type", F.lit(STRING)).alias("field_type"),
        )

    def numeric_columns(self, stats: DataFrame) -> DataFrame:
        return self.column_types(stats).where(F.col("field_type").isin(*NUMERIC_TYPES)).select(*COLUMN_KEY)

    @cached_property
    def profiled(self) -> DataFrame:
        """Every metric of every column of every source (built once per job)."""
        sizes = self.source_sizes(self.stats) if self.chosen is None else self.counted_rows()
        return prof.profile(self.columns, self.freq, sizes, self.stats)

    def profile(self) -> DataFrame:
        return self.profiled


def _job(spark: SparkSession, data_dir: str) -> ProfilingJob:
    return ProfilingJob.from_folder(spark, data_dir)


def parse_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted request body parsed into typed fields (bad bodies flagged)."""
    return _job(spark, data_dir).parsed


def latest_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing (last-arrived) submission of every request id."""
    return _job(spark, data_dir).latest


def validate_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each standing request can be profiled, or its first problem."""
    return _job(spark, data_dir).validated


def source_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional cells of every accepted delimited source, with row numbers."""
    job = _job(spark, data_dir)
    rows = delimited.with_row_index(job.data_rows, SOURCE_KEY, "line_no")
    cells = delimited.row_cells(rows, extra=["row_index"])
    names = delimited.source_columns(job.heads)
    return cells.join(names, COLUMN_KEY).select(*SOURCE_KEY, "row_index", "field_index", "field_name", "value")


def ragged_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from their source's width, written to a quarantine table.

    Reading pads or cuts such lines and goes on; this table records them.
    """
    job = _job(spark, data_dir)
    rows = delimited.with_row_index(job.data_rows, SOURCE_KEY, "line_no")
    ragged = rows.where(F.size("fields") != F.col("width")).select(
        *SOURCE_KEY, "row_index", F.size("fields").alias("n_fields"), F.col("width").cast("int").alias("width"), "line"
    )
    return publish(ragged, scratch_path(spark, "ragged-lines"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type class (INTEGER, DOUBLE or STRING) of every source column."""
    job = _job(spark, data_dir)
    return job.column_types(job.summary)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows and columns of every accepted source."""
    return _job(spark, data_dir).row_counts


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and populated share of every source column."""
    job = _job(spark, data_dir)
    rc = job.row_counts.select(*SOURCE_KEY, "row_count")
    st = job.summary.select(*COLUMN_KEY, F.col("null_count").alias("nc"))
    out = job.columns.join(rc, SOURCE_KEY, "left").join(st, COLUMN_KEY, "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("nc"), F.lit(0)).cast("bigint")
    return out.select(
        *COLUMN_KEY, "field_name", rows.alias("row_count"), nulls.alias("null_count"),
        F.when(rows > 0, 100.0 * (rows - nulls) / rows).alias("populated_pct"),
    )


def _of_numeric_columns(job: ProfilingJob, stats: DataFrame, values: DataFrame) -> DataFrame:
    """``values`` of every column that is numeric by ``stats``; those of tables without rows have nulls."""
    return job.numeric_columns(stats).join(values, COLUMN_KEY, "left").select(*values.columns)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample spread and population shape moments of numeric columns."""
    job = _job(spark, data_dir)
    return _of_numeric_columns(job, job.stats, prof.column_moments(job.freq, job.stats))


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and interquartile range of numeric columns."""
    job = _job(spark, data_dir)
    return _of_numeric_columns(job, job.stats, prof.exact_quartiles(job.freq, job.stats))


def column_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest value of numeric columns, compared as numbers."""
    job = _job(spark, data_dir)
    return _of_numeric_columns(job, job.summary, job.summary.select(*COLUMN_KEY, "min", "max"))


def column_length_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest cell text (in code points) of every column."""
    job = _job(spark, data_dir)
    st = job.summary.select(*COLUMN_KEY, "min_length", "max_length")
    return job.columns.join(st, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.col("min_length").cast("int"), F.col("max_length").cast("int")
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null texts of every column."""
    job = _job(spark, data_dir)
    st = job.stats.select(*COLUMN_KEY, "cardinality")
    return job.columns.join(st, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.coalesce("cardinality", F.lit(0)).cast("bigint").alias("cardinality")
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null texts per column, estimated by HyperLogLog++ (1% rsd).

    Works directly on the cells with no exact distinct shuffle: sketches
    merge map-side and stay a few kilobytes per column.
    """
    job = _job(spark, data_dir)
    est = job.keyed_cells().groupBy(*COLUMN_KEY).agg(F.approx_count_distinct("value", 0.01).alias("a"))
    return job.columns.join(job.attach_headers(est), COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.coalesce("a", F.lit(0)).cast("bigint").alias("approx_cardinality")
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of numeric columns within 1% rank error (Greenwald-Khanna sketch, accuracy 1/1000).

    One pass over the cells: the same aggregation infers each column's type
    class and sketches its numbers, so no exact frequency table is built.
    Sketches are merged per task, so memory per column is bounded by the
    accuracy, not by the number of values.
    """
    job = _job(spark, data_dir)
    cells = job.keyed_cells()
    value = F.col("value")
    static = F.col("static_type")
    nonnull = value.isNotNull()
    x = F.when(static.isNull(), number_value(value)).when(static.isin(*NUMERIC_TYPES), value.cast("double"))
    sketched = cells.groupBy(*COLUMN_KEY).agg(
        F.max("static_type").alias("_static"),
        F.bool_and(F.when(nonnull, value.rlike(INTEGER_PATTERN))).alias("_all_int"),
        F.bool_and(F.when(nonnull, value.rlike(NUMBER_PATTERN))).alias("_all_num"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias("_q"),
    )
    numeric = F.when(F.col("_static").isNotNull(), F.col("_static").isin(*NUMERIC_TYPES)).otherwise(
        F.coalesce(F.col("_all_int") | F.col("_all_num"), F.lit(False))
    )
    q = job.attach_headers(sketched.where(numeric).drop("_static", "_all_int", "_all_num"))
    # Numeric columns of stored tables without rows have no cells, and get nulls.
    stored = job.columns.where(F.col("static_type").isin(*NUMERIC_TYPES)).select(*COLUMN_KEY)
    out = stored.join(q, COLUMN_KEY, "full").select(
        *COLUMN_KEY, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    return prof.with_spread(out)


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two numeric columns of every source, over the rows in which both are filled."""
    job = _job(spark, data_dir)
    typed = job.column_types(job.summary).where(F.col("field_type").isin(*NUMERIC_TYPES)).join(job.columns.select(*COLUMN_KEY, "static_type"), COLUMN_KEY)
    numeric = cut_lineage(typed.select(*COLUMN_KEY, "field_name", "static_type"))
    others = numeric.select(*SOURCE_KEY, F.col("field_index").alias("other_index"), F.col("field_name").alias("other_name"))
    pairs = numeric.join(others, SOURCE_KEY).where("field_index < other_index")
    found = job.attach_headers(pair_correlations(job.number_rows(numeric)))
    return pairs.join(found, [*COLUMN_KEY, "other_index"], "left").select(
        *SOURCE_KEY, "field_index", "other_index", "field_name", "other_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "correlation")


def type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per value class (NULL, INTEGER, DOUBLE, STRING) of every column."""
    return prof.class_counts(_job(spark, data_dir).summary)


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent non-null text of every column, ties to the smallest text."""
    job = _job(spark, data_dir)
    top = prof.ranked_values(job.freq, ascending=False).where(F.col("rank") == 1)
    return job.columns.join(top, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.col("value").alias("mode"), F.col("n").alias("mode_count")
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct non-null text of every column."""
    job = _job(spark, data_dir)
    return job.freq.where(F.col("value").isNotNull()).select(*COLUMN_KEY, "value", F.col("n").cast("bigint"))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent texts of every column."""
    job = _job(spark, data_dir)
    return prof.ranked_values(job.freq, ascending=False).select(
        *COLUMN_KEY, F.col("rank").cast("int"), "value", F.col("n").cast("bigint")
    )


def bottom_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten least frequent texts of every STRING column."""
    job = _job(spark, data_dir)
    strings = job.stats.where(F.col("field_type") == STRING).select(*COLUMN_KEY)
    return (
        prof.ranked_values(job.freq, ascending=True)
        .join(strings, COLUMN_KEY, "left_semi")
        .select(*COLUMN_KEY, F.col("rank").cast("int"), "value", F.col("n").cast("bigint"))
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of every column of every accepted source, one pass per source."""
    job = _job(spark, data_dir)
    return job.profile().select(*SOURCE_KEY, "field_index", *prof.PROFILE_COLUMNS)


def profile_column_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of the columns chosen for each source, leaving the values of all others out of the counting."""
    picks = read_table(spark, data_dir, "column_picks")
    job = _job(spark, data_dir)
    job.chosen = picks.select("location", F.explode("field_names").alias("field_name")).where("field_name is not null").distinct()
    return job.profile().select(*SOURCE_KEY, "field_index", *prof.PROFILE_COLUMNS)


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every metric of every column of stored tables, given by location, in one run."""
    sources = spark.createDataFrame([("parquet", location, "", True) for location in tables], "kind string, location string, separator string, header boolean")
    no_lines = spark.createDataFrame([], "path string, line_no bigint, line string")
    job = ProfilingJob(spark, requests=no_lines, lines=no_lines, tables=tables, source_list=sources)
    return job.profile().select("location", "field_index", *prof.PROFILE_COLUMNS)


#: Tables of the order system, which are profiled as ``tables/`` and their name.
ORDER_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events", "nation", "region")


def profile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order system's tables."""
    return profile_tables(spark, {f"tables/{name}": read_table(spark, data_dir, name) for name in ORDER_TABLES})


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the order system's tables can refer to which keys."""
    cells = None
    for name in ORDER_TABLES:
        table = read_table(spark, data_dir, name)
        names = F.array(*[F.lit(column) for column in table.columns])
        part = table_cells(table, f"tables/{name}").select("location", F.get(names, F.col("field_index")).alias("field_name"), "value")
        cells = part if cells is None else cells.union(part)
    return reference_candidates(cells)


def profile_table(spark: SparkSession, table: DataFrame, location: str = "table") -> DataFrame:
    """Profile one typed table: every metric of every column, one row per column."""
    from profilelab.sources.files import profile_frame

    return profile_frame(table, location, "", True, typed=True)


def profile_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the listings table."""
    out = profile_table(spark, read_table(spark, data_dir, "businesses"), "tables/businesses")
    return out.select("field_index", *prof.PROFILE_COLUMNS)

"""Delimited landing files, delivered as a table of lines, to positional cells.

A delimited source is ``(location, separator, header)``: the lines of one
file read with one separator and header flag.  Reading follows these rules:

* one trailing carriage return is dropped from each line, then empty lines
  are skipped;
* a line is split on the separator; a field that starts with a double
  quote runs to its closing quote, and ``""`` inside stands for one quote;
* the first line fixes the width and, with a header, the column names
  (``_c0, _c1, ...`` otherwise); a name used more than once gets its
  0-based position appended at every occurrence;
* data rows are padded with nulls or cut to the width, and empty fields
  are null.

Splitting is a JVM regular expression evaluated per line, so the whole
read stays inside whole-stage code generation.  The first line of each
file is found by its number (a grouped minimum, pre-aggregated map-side), so
a very large file never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelab.session import cut_lineage
from profilelab.sources.tables import broadcast_small

SOURCE_KEY = ["location", "separator", "header"]

# Row numbers are assigned inside blocks of this many line numbers, with
# block offsets from a small cumulative count, so that no task has to order
# a whole (possibly very large) file.
ROW_INDEX_BLOCK = 1 << 20


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return per line and skip empty lines."""
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line")
    )
    return lines.select("path", "line_no", "line", text.alias("text")).where(F.col("text") != "")


def _escaped(sep: Column) -> Column:
    return F.when(sep.rlike("^[A-Za-z0-9]$"), sep).otherwise(F.concat(F.lit("\\"), sep))


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def split_fields(text: Column, sep: Column) -> Column:
    """Split one line into its fields (array of nullable strings).

    The line gets one separator appended, and every field is then matched
    as ``("quoted"|unquoted)`` followed by exactly one separator, so each
    match consumes at least one character and no field is skipped.  The
    quoted form never gives back what it has read (``*+``), which keeps very
    long fields from exhausting the stack.
    """
    esc = _escaped(sep)
    pattern = F.concat(F.lit('("[^"]*+(?:""[^"]*+)*+"|[^'), esc, F.lit("]*)"), esc)
    raw = F.regexp_extract_all(F.concat(text, sep), pattern, F.lit(1))
    return F.transform(raw, _unquote)


def source_lines(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty lines of every delimited source, with their split fields.

    ``sources`` holds ``location, separator, header``; a file read under
    several separators or header flags yields one copy per source.  The
    source list is broadcast, so lines are not shuffled by file.
    """
    src = broadcast_small(sources.select(*SOURCE_KEY))
    joined = clean_lines(lines).join(src, F.col("path") == F.col("location"))
    return joined.select(
        *SOURCE_KEY,
        "line_no",
        "line",
        split_fields(F.col("text"), F.col("separator")).alias("fields"),
    )


def _dedup_names(names: Column) -> Column:
    """Append the 0-based position to every name that occurs more than once."""
    return F.transform(
        names,
        lambda n, i: F.when(F.size(F.filter(names, lambda m: m == n)) > 1, F.concat(n, i.cast("string"))).otherwise(n),
    )


def source_heads(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per source: its first line, width and column names.

    The number of each file's first non-empty line is found before its text,
    since numbers are compared without sorting the lines.  Only that line is
    split, so the per-line regular expression runs once per line overall.
    """
    src = broadcast_small(sources.select(*SOURCE_KEY))
    filled = clean_lines(lines).join(broadcast_small(sources.select(F.col("location").alias("path")).distinct()), "path", "left_semi")
    numbers = cut_lineage(filled.groupBy("path").agg(F.min("line_no").alias("line_no")))
    texts = filled.join(broadcast_small(numbers), ["path", "line_no"]).groupBy("path").agg(F.min("text").alias("text"))
    first = numbers.join(texts, "path", "left").join(src, F.col("path") == F.col("location")).select(
        *SOURCE_KEY, F.struct("line_no", "text").alias("first"))
    fields = split_fields(F.col("first.text"), F.col("separator"))
    split = first.select(*SOURCE_KEY, F.col("first.line_no").alias("first_line_no"), fields.alias("fields"))
    named = F.transform(
        F.col("fields"), lambda f, i: F.coalesce(f, F.concat(F.lit("_c"), i.cast("string")))
    )
    positional = F.transform(F.col("fields"), lambda f, i: F.concat(F.lit("_c"), i.cast("string")))
    names = F.when(F.col("header"), _dedup_names(named)).otherwise(positional)
    return split.select(
        *SOURCE_KEY,
        "first_line_no",
        F.size("fields").alias("width"),
        names.alias("names"),
    )


def source_columns(heads: DataFrame) -> DataFrame:
    """One row per source column: ``field_index`` and ``field_name``."""
    return heads.select(*SOURCE_KEY, F.posexplode("names").alias("field_index", "field_name")).withColumn(
        "field_index", F.col("field_index").cast("int")
    )


def data_rows(split: DataFrame, heads: DataFrame) -> DataFrame:
    """Data lines of every source (the first line is dropped with a header)."""
    h = broadcast_small(heads.select(*SOURCE_KEY, "first_line_no", "width"))
    rows = split.join(h, SOURCE_KEY)
    return rows.where(~F.col("header") | (F.col("line_no") != F.col("first_line_no")))


def row_cells(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Unpivot data rows to one row per field, padded or cut to the width."""
    padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get(F.col("fields"), i))
    return rows.where(F.col("width") > 0).select(
        *SOURCE_KEY,
        *(extra or []),
        F.posexplode(padded).alias("field_index", "value"),
    ).withColumn("field_index", F.col("field_index").cast("int"))


def chosen_cells(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Unpivot only the given ``columns`` of data rows; the other fields go no further than their line."""
    wanted = columns.groupBy(*SOURCE_KEY).agg(F.collect_list("field_index").alias("wanted"))
    picked = F.transform("wanted", lambda i: F.struct(i.alias("field_index"), F.get(F.col("fields"), i).alias("value")))
    return rows.join(broadcast_small(wanted), SOURCE_KEY).select(*SOURCE_KEY, F.inline(picked))


def with_row_index(rows: DataFrame, keys: list[str], order: str, name: str = "row_index") -> DataFrame:
    """Number rows 0, 1, ... within ``keys`` in ``order`` (unique per key).

    Rows are counted per block of ``ROW_INDEX_BLOCK`` order values, block
    offsets come from a running sum over that small count table, and rows
    are numbered inside their block.  No task orders more than one block,
    however many rows one key holds.
    """
    block = F.floor(F.col(order) / F.lit(ROW_INDEX_BLOCK)).alias("_block")
    blocked = rows.withColumn("_block", block)
    counts = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_block").orderBy(order)
    return (
        blocked.join(offsets, [*keys, "_block"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint"))
        .drop("_block", "_offset")
    )

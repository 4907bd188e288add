"""Exact duplicates among documents, found through an extendible-hash index in shared files.

The index leads from the hash of a text, its white space removed, to the texts
that have this hash and to the document that stands for each of them.  Its
directory starts with one bucket and doubles as long as buckets are overfull.
Buckets are ranges of hashes, and each file of the index holds a range of them.
Different texts with one hash are chained; their bytes tell them apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.session import scratch_path
from profilelab.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Hashes that a bucket holds before it is split, and the bits of a hash that the directory can tell apart.
BUCKET_HASHES, DIRECTORY_BITS = 10_000, 12


def without_white_space(text: Column) -> Column:
    """A text, null as empty, without the six ASCII white-space characters."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def hashed_texts(docs: DataFrame, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Per document its id, length in code points, stripped text, and that text's hash and directory slot."""
    return (
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), without_white_space(F.col("text")).alias("text"))
        .withColumn("hash", hash_of(F.col("text")))
        .withColumn("slot", F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS))
    )


def bucket_directory(chains: DataFrame, bucket_hashes: int = BUCKET_HASHES) -> DataFrame:
    """The directory of an index: every used ``slot`` (leading bits of a hash) with the ``bucket`` that it leads to.

    With each doubling one more bit counts, and overfull buckets split in two.
    A bucket that fits is split no further, so all slots below it lead to it.
    A bucket is named by its first slot.
    """
    slots = chains.groupBy("slot").agg(F.count("*").alias("held"))
    splits = slots.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {DIRECTORY_BITS} - bits), {DIRECTORY_BITS} - bits)"))
    fitting = splits.groupBy("bits", "bucket").agg(F.sum("held").alias("held")).where(
        (F.col("held") <= bucket_hashes) | (F.col("bits") == DIRECTORY_BITS))
    return splits.drop("held").join(fitting, ["bits", "bucket"]).groupBy("slot").agg(F.min_by("bucket", "bits").alias("bucket"))


def write_index(docs: DataFrame, path: str, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Write the index of ``docs`` to ``path`` and return its rows, one for each different text.

    Grouping by the text itself compares bytes, and copies meet within each
    task before anything is shuffled.  Of equal texts the document with the
    longest original stands for all, then the one with the smallest id.
    """
    chains = (
        hashed_texts(docs, hash_of).groupBy("slot", "hash", "text", "n_chars").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .select("slot", "hash", F.sha2("text", 256).alias("text_sha256"), "n_chars", "doc_id", "copies")
        .groupBy("slot", "hash", "text_sha256")
        .agg(F.min_by("doc_id", F.struct(-F.col("n_chars"), F.col("doc_id"))).alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    chains.write.parquet(f"{path}/chains")
    chains = docs.sparkSession.read.parquet(f"{path}/chains")
    located = chains.join(bucket_directory(chains), "slot").drop("slot")
    located.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash").write.parquet(f"{path}/buckets")
    return docs.sparkSession.read.parquet(f"{path}/buckets")


def mark_copies(docs: DataFrame, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: the document that stays of those with equal text, their number, and whether it is this one.

    Texts are equal when they agree in all but ASCII white space.  A null text
    counts as empty, and empty texts are copies of each other.  Rows that
    repeat an id with the same text count as further copies and get the same
    answer.  An empty table gives no rows, and other columns are ignored.
    """
    index = write_index(docs, scratch_path(docs.sparkSession, "text-index"), hash_of)
    looked_up = hashed_texts(docs, hash_of).select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return looked_up.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact copies in the documents table."""
    return mark_copies(read_table(spark, data_dir, "documents"))

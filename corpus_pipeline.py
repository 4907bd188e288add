"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on the documents that the
stage before it kept; sf_dir holds the labels that the first one learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.llm.exact_copies import mark_copies
from profilelab.llm.packing import pack_documents
from profilelab.llm.passages import repeated_passages, without_passages
from profilelab.llm.quality import score_documents
from profilelab.llm.similar_texts import similar_groups
from profilelab.session import scratch_path
from profilelab.sources.tables import read_table, store_step


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the listed ids."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return without(docs, score_documents(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return without(docs, mark_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without(docs, similar_groups(docs).where("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated passage only in the first document that has it; every document stays."""
    cut = without_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan training sequences for the remaining texts."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs, path = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = store_step(stage(spark, docs, sf_dir), f"{path}/{number}")
    return docs

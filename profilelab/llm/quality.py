"""Scoring documents for quality with a kernel classifier over text statistics.

Random Fourier features stand in for a Gaussian kernel, so ridge regression on
them needs only sums over documents: each task adds up its part of the normal
equations.  Isotonic regression then turns raw values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches
from profilelab.session import scratch_path
from profilelab.sources.tables import read_table

#: Number of random features, the kernel's inverse width, the ridge penalty, and the seed of the random features.
FEATURES, INVERSE_WIDTH, PENALTY, SEED = 160, 0.35, 1.0, 7
#: Raw values are calibrated in steps of one over this.
STEPS = 500
KEEP_FROM = 0.3
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,", b"!?", b"|", b"#$%&*+-/<=>@\\^_{}~()[]:;\"'`", b"\n")


def text_statistics(text: str) -> list[float]:
    """Numbers that tell prose from junk, each within a small range: shares of kinds of characters, and how varied words and lines are."""
    data = text.encode()
    words, lines, counts = data.split(), data.split(b"\n"), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, n_words = max(len(data), 1), max(len(words), 1)
    return [
        *(float(counts[list(kind)].sum()) / n for kind in CLASSES), float(counts[128:].sum()) / n,
        np.log1p(len(words)) / 5, np.log1p(len(data) / n_words), len(set(words)) / n_words ** 0.8,
        sum(map(eq, words, words[1:])) / n_words, len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)) / 3,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text; a null counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), measure, "doc_id bigint, statistics array<double>")


class KernelRidge:
    """Ridge regression on random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(scale=INVERSE_WIDTH, size=(len(mean), FEATURES - 1))
        self.shifts = random.uniform(0, 2 * np.pi, FEATURES - 1)
        self.weights = np.zeros(FEATURES)
        self.steps, self.chances = np.array([0.0, 1.0]), np.array([0.5, 0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.spread, -6, 6)
        return np.hstack([np.cos(standard @ self.directions + self.shifts) * np.sqrt(2 / FEATURES), np.ones((len(standard), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        if not len(self.mean):  # there was nothing to learn from
            return np.full(len(statistics), 0.5)
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated chance of label 1; a hundredth of it is the raw value, which keeps an order within a step."""
        raw = self.raw(statistics)
        return 0.99 * np.interp(raw, self.steps, self.chances) + 0.01 * raw


def matrix_of(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=float).reshape(len(column), -1)


def pooled(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Isotonic regression: the non-decreasing shares nearest to ``positives / counts``, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for count, positive in zip(counts, positives, strict=True):
        pools.append([count, positive, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([positive / count for count, positive, _ in pools], [int(size) for *_, size in pools])


def fit_classifier(labelled: DataFrame) -> KernelRidge:
    """Learn ``label`` (0 or 1) from ``statistics`` over all rows; without rows every score is about one half.

    What reaches the driver are sums whose number depends on FEATURES and STEPS
    alone.
    """
    spark = labelled.sparkSession
    moments = labelled.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread")).orderBy("i").collect()
    model = KernelRidge(np.array([m["mean"] for m in moments]), np.array([m["spread"] for m in moments]))
    if not moments:
        return model
    shipped = spark.sparkContext.broadcast(model)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            found = shipped.value.features(matrix_of(batch.column("statistics")))
            total += found.T @ np.column_stack([found, batch.column("label").to_numpy()])
        i, j = np.indices(total.shape).reshape(2, -1)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], names=["i", "j", "x"])

    equations = np.zeros((FEATURES, FEATURES + 1))
    for i, j, x in map_batches(labelled, sums, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x")).collect():
        equations[i, j] = x
    model.weights = np.linalg.solve(equations[:, :-1] + PENALTY * np.eye(FEATURES), equations[:, -1])

    fitted = spark.sparkContext.broadcast(model)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.rint(fitted.value.raw(matrix_of(batch.column("statistics"))) * STEPS)
            yield pa.RecordBatch.from_arrays([pa.array(step.astype(np.int32)), batch.column("label")], names=["step", "label"])

    found = map_batches(labelled, steps, "step int, label int").groupBy("step").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("step").collect()
    step, n, ones = np.array([tuple(row) for row in found], dtype=float).T
    model.steps, model.chances = step / STEPS, pooled(n, ones)
    return model


def fold(doc_id: Column) -> Column:
    """One of five parts that a document belongs to for good."""
    return F.crc32(doc_id.cast("string")) % 5


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, having learned from the labelled ones outside fold 0.

    Only statistics of the text go into a score.  A null text counts as empty;
    labels that are null or belong to no document teach nothing; a repeated
    document is scored each time.  Fold 0 is marked ``held_out``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "statistics")
    document_statistics(docs).write.parquet(path)
    statistics = spark.read.parquet(path)
    known = labels.where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id")) != 0)).select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("label"))
    shipped = spark.sparkContext.broadcast(fit_classifier(statistics.join(known, "doc_id").select("statistics", "label")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = shipped.value.score(matrix_of(batch.column("statistics")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return map_batches(statistics, score, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table, with the labels table as teacher."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

"""Packing documents into training sequences of a fixed number of tokens.

Which lengths share a sequence is decided on the histogram of piece lengths
alone: a linear program over configurations (multisets of lengths that fit one
sequence) is solved by multiplicative weights, whose pricing step is a knapsack,
and then rounded.  The histogram has at most one row per length, whatever the
number of documents; Spark then deals the pieces out to the planned places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profilelab.llm.batches import map_batches, tokenizer_file
from profilelab.llm.byte_tokens import encode_bytes
from profilelab.session import scratch_path
from profilelab.sources.tables import read_table

SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
#: Steps of multiplicative weights in a round of the linear program.
STEPS = 1000
#: The rates at which a length's price falls while it is served, each with the power of lengths that gives the first prices.
#: Slow prices fill sequences best where there are many lengths; fast ones keep a few frequent lengths in balance.
SCHEDULES = ((0.02, 1.4), (10, 1.0))
#: What rounding leaves over goes through another round, until so few pieces are left that best fit can place them one by one.
SINGLY = 20_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every whole text, end it with id 2 and cut it into pieces of at most ``size`` tokens.

    Only the first piece of a document is shorter than ``size``.  A null text
    counts as empty, and so gives one piece with the end mark alone; a repeated
    row gives its pieces again.  ``task`` and ``nth`` number the pieces of each
    length within the task that made them.
    """
    described = tokenizer_file("byte_bpe_50k.json", tokenizer)
    shipped = docs.sparkSession.sparkContext.broadcast(described)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode_bytes(shipped.value, text.as_py() or "", special=True), END_OF_DOCUMENT).astype("<u4")
                starts = [0, *range(len(ids) % size or size, len(ids), size)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), task, seen[end - start]))
                    seen[end - start] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows, strict=True), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()], strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), cut, PIECES)


def fullest(prices: np.ndarray) -> Counter:
    """The configuration of greatest total price: lengths, repeats allowed, that fit a sequence of ``len(prices) - 1`` tokens.

    ``prices[n]`` is the price of length ``n``; lengths without a price take no part.
    """
    lengths = np.flatnonzero(prices > 0)
    worth, best, last = prices[lengths], np.zeros(len(prices)), np.zeros(len(prices), dtype=np.int64)
    for room in range(1, len(prices)):
        best[room] = best[room - 1]
        if fitting := int(np.searchsorted(lengths, room, side="right")):
            values = worth[:fitting] + best[room - lengths[:fitting]]
            if values[k := values.argmax()] > best[room]:
                best[room], last[room] = values[k], lengths[k]
    found, room = Counter(), len(prices) - 1
    while room > 0:
        if last[room]:
            found[int(last[room])] += 1
        room -= max(int(last[room]), 1)
    return found


def solve_program(counts: np.ndarray, rate: float, steepness: float) -> dict[tuple[tuple[int, int], ...], float]:
    """How often to use each configuration, as fractions that serve no length beyond its count.

    Multiplicative weights: each step uses the configuration that is worth most
    at the present prices for a part of its scarcest length, and lowers the
    prices of its lengths by the share of them that it served.  The fewer
    lengths there are, the smaller the part can be.
    """
    left, wanted, shares = counts.astype(float), np.maximum(counts, 1), Counter()
    prices = (np.arange(len(counts)) / len(counts)) ** steepness
    part = min(3 * np.count_nonzero(counts) / STEPS, 1)
    for _ in range(STEPS):
        if not (found := fullest(np.where(left >= 1, prices, 0))):
            break
        step = max(part * min(wanted[length] / n for length, n in found.items()), 1)
        share = min(step, *(left[length] / n for length, n in found.items()))
        for length, n in found.items():
            left[length] -= n * share
            prices[length] *= np.exp(-rate * n * share / wanted[length])
        shares[tuple(sorted(found.items()))] += share
    return shares


def best_fit(counts: np.ndarray) -> Counter:
    """Configurations that place every piece of a small histogram, longest first, where it leaves the least room."""
    size = len(counts) - 1
    rooms: list[list[list[int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        for _ in range(int(counts[length])):
            room = next((r for r in range(length, size) if rooms[r]), size)
            sequence = rooms[room].pop() if room < size else []
            sequence.append(length)
            rooms[room - length].append(sequence)
    return Counter(tuple(sorted(Counter(sequence).items())) for held in rooms for sequence in held)


def filled_sequences(counts: np.ndarray, rate: float, steepness: float) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Configurations and how often to use each, so that every piece has a place."""
    left, uses = counts.copy(), []
    while left.any():
        rounded = 0
        for config, share in solve_program(left, rate, steepness).items():
            times = min([int(share + 1e-6), *(int(left[length]) // n for length, n in config)])
            if times:
                uses.append((config, times))
                rounded += times
                for length, n in config:
                    left[length] -= n * times
        if left.sum() <= SINGLY or not rounded:
            uses.extend(best_fit(left).items())
            break
    return uses


def fewest_sequences(counts: np.ndarray) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """The best of the plans that the price schedules lead to."""
    return min((filled_sequences(counts, *schedule) for schedule in SCHEDULES), key=lambda uses: sum(times for _, times in uses))


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[n]`` pieces of every length ``n``, as runs of equal lengths in equal sequences.

    A row is (length, rank of the run's first piece among those of its length,
    pieces in each sequence, first sequence, place in the sequence).
    """
    runs, ranks, sequence = [], Counter(), 0
    for config, times in fewest_sequences(counts):
        place = 0
        for length, n in config:
            runs.append((length, ranks[length], n, sequence, place))
            ranks[length] += n * times
            place += n * length
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; sequences are filled from 0 without gaps.

    ``pieces`` has the columns of ``tokenized_pieces`` and must be read from
    files, so that ``task`` and ``nth`` stay as they were written.
    """
    spark = pieces.sparkSession
    tasks = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    runs = spark.sparkContext.broadcast(plan_sequences(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, each, sequences, places = runs.value.T
        keys = (lengths << 44) + firsts
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            sequence, nth = np.divmod(rank - firsts[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[run] + sequence), pa.array(places[run] + nth * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return map_batches(ranked, place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document goes: its sequence and its place there.

    Other columns of ``docs`` than doc_id and text are ignored, and an empty
    table gives an empty plan.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    tokenized_pieces(docs, tokenizer, size).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))

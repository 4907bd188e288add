"""Groups of words that differ by one letter, each led to the spelling that is far more frequent.

All words one edit away from a known word are generated as hashes and looked up
in Bloom filters of the vocabulary, one for each word length, which every task
holds.  Only what the filters let through is joined with the vocabulary, where
wrong positives fall away.  Each pair is generated from one side: a letter is
replaced by a later one, or deleted from the longer word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches, text_groups
from profilelab.session import scratch_path

LEAST_LETTERS, LEAST_COUNT, MORE_FREQUENT = 7, 2, 10
#: Letters are A to Z and the accented ones of Latin-1, so that each takes one byte.
WORD = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % LEAST_LETTERS)
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)

#: Different words that a task counts before it passes the counts on; letters hashed and edits looked up at a time.
COUNTED_WORDS, HASHED_LETTERS, EDITS = 300_000, 1 << 16, 1 << 20
#: Words of this many letters or more share a filter.  Words per 64-bit block, blocks in a segment, and bytes of filters sent to the tasks at a time.
LONGEST, BLOCK_WORDS, SEGMENT_BITS, FILTER_BYTES = 64, 2, 16, 64 << 20

PAIRS = "key bigint, near bigint, at bigint"

_DRAWN = np.random.default_rng(11)
LETTER_VALUES = _DRAWN.integers(0, 1 << 64, 256, dtype=np.uint64)
BLOCK_MASKS = np.bitwise_or.reduce(np.uint64(1) << _DRAWN.integers(0, 64, (5, 1 << 16), dtype=np.uint64), axis=0)
STEP, FINISH = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
STEP_BACK = np.uint64(pow(STEP, -1, 1 << 64))


def finish(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * FINISH
    return values ^ (values >> np.uint64(29))


def by_length(words: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Words of equal length as rows of letters, in blocks of about HASHED_LETTERS letters."""
    groups: dict[int, list[bytes]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        rows = max(1, HASHED_LETTERS // length)
        for start in range(0, len(group), rows):
            yield np.frombuffer(b"".join(group[start:start + rows]), dtype=np.uint8).reshape(-1, length)


def letter_terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to its word's hash, and the factor of each place."""
    places = np.cumprod(np.full(letters.shape[1], STEP, dtype=np.uint64))
    return LETTER_VALUES[letters] * places, places


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every run of at least LEAST_LETTERS letters in whole texts, A to Z in lower case.

    A null text has no words; empty tables give no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for group in text_groups(text.as_py() for text in batch.column(0)):
                for text in group:
                    counts.update(WORD.findall(text.encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return map_batches(docs.select("text"), count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the hash by which they are looked up."""
    for batch in batches:
        words = [word.encode("latin-1") for word in batch.column(0).to_pylist()]
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        keys = np.zeros(len(words), dtype=np.int64)
        if words:
            keys[order] = np.concatenate([finish(letter_terms(letters)[0].sum(axis=1)) for letters in by_length(words[i] for i in order)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=["word", "n", "key"])


@dataclass
class Filters:
    """Bloom filters of some lengths, or of segments of them: by length the bits of its block numbers, and where each segment starts."""

    segment_bits: int
    bits: dict[int, int]
    starts: dict[int, np.ndarray]
    blocks: np.ndarray

    def has(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Whether words of this length with these hashes may be in the vocabulary; False where another filter holds them."""
        bits = self.bits[length]
        inner = min(bits, self.segment_bits)
        numbers = hashes >> np.uint64(64 - bits) if bits else np.zeros_like(hashes)
        starts = self.starts[length][(numbers >> np.uint64(inner)).astype(np.int64)]
        blocks = self.blocks[np.maximum(starts, 0) + (numbers & np.uint64((1 << inner) - 1)).astype(np.int64)]
        masks = BLOCK_MASKS[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
        return ((blocks & masks) == masks) & (starts >= 0)


def filter_segments(words: DataFrame) -> tuple[dict[int, int], DataFrame]:
    """The bits of the block numbers by word length, and a table of the filters' segments."""
    counts = {row.length: row["count"] for row in words.groupBy("length").count().collect()}
    bits = {length: max(0, (count // BLOCK_WORDS - 1).bit_length()) for length, count in counts.items()}

    def fill(table: pa.Table) -> pa.Table:
        length, hashes = table.column("length")[0].as_py(), table.column("key").to_numpy().view(np.uint64)
        inner = min(bits[length], SEGMENT_BITS)
        blocks = np.zeros(1 << inner, dtype=np.uint64)
        numbers = (hashes >> np.uint64(64 - bits[length]) if bits[length] else np.zeros_like(hashes)) & np.uint64((1 << inner) - 1)
        np.bitwise_or.at(blocks, numbers.astype(np.int64), BLOCK_MASKS[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        return pa.table({"length": pa.array([length], pa.int32()), "segment": table.column("segment")[:1], "blocks": pa.array([blocks.tobytes()], pa.binary())})

    shifts = F.create_map(*(F.lit(x) for length, n in {0: 0, **bits}.items() for x in (length, max(0, n - SEGMENT_BITS))))
    segment = F.when(shifts[F.col("length")] > 0, F.call_function("shiftrightunsigned", "key", F.lit(64) - shifts[F.col("length")])).otherwise(0)
    filled = words.select("length", "key", segment.cast("bigint").alias("segment")).groupBy("length", "segment").applyInArrow(fill, "length int, segment bigint, blocks binary")
    return bits, filled.withColumn("place", F.shiftleft(F.col("length").cast("bigint"), 48) + F.col("segment"))


def edited_words(words: list[bytes], filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of words, of words that may exist one edit away from them, and the place of the edit."""
    for letters in by_length(words):
        terms, places = letter_terms(letters)
        whole, length = terms.sum(axis=1), letters.shape[1]
        keys = finish(whole)
        if min(length, LONGEST) in filters.bits:
            at_once = max(1, EDITS // letters.size * length // len(LETTERS))
            for at in range(0, length, at_once):
                here = slice(at, at + at_once)
                edited = finish((whole[:, None] - terms[:, here])[:, :, None] + LETTER_VALUES[LETTERS] * places[here, None])
                found = np.nonzero(filters.has(min(length, LONGEST), edited) & (LETTERS > letters[:, here, None]))
                yield keys[found[0]], edited[found], at + found[1]
        if min(length - 1, LONGEST) in filters.bits:
            before = np.cumsum(terms, axis=1) - terms
            edited = finish(before + (whole[:, None] - before - terms) * STEP_BACK)
            # Of equal letters in a row only the first is deleted, as the others give the same word.
            first = np.diff(letters, axis=1, prepend=np.uint8(0)) != 0
            found = np.nonzero(filters.has(min(length - 1, LONGEST), edited) & first)
            yield keys[found[0]], edited[found], found[1]


def likely_pairs(words: DataFrame) -> Iterator[DataFrame]:
    """Pairs of keys (``key``, ``near``), with the place of the edit, that the filters let through, as one table for each load of filters."""
    bits, segments = filter_segments(words)
    spark, path = words.sparkSession, scratch_path(words.sparkSession, "word-filters")
    segments.write.parquet(path)
    stored = spark.read.parquet(path)
    loads, held = [[]], 0
    for row in stored.select("place", "length", F.length("blocks").alias("size")).orderBy("place").toLocalIterator():
        if loads[-1] and held + row["size"] > FILTER_BYTES:
            loads.append([])
            held = 0
        loads[-1].append(row)
        held += row["size"]
    for load in filter(None, loads):
        inside = stored.where(F.col("place").between(load[0].place, load[-1].place))
        starts = {length: np.full(1 << max(0, bits[length] - SEGMENT_BITS), -1) for length in {row.length for row in load}}
        blocks, at = [], 0
        for row in inside.toLocalIterator():
            starts[row.length][row.segment] = at
            blocks.append(np.frombuffer(row.blocks, dtype=np.uint64))
            at += len(blocks[-1])
        shipped = spark.sparkContext.broadcast(Filters(SEGMENT_BITS, {length: bits[length] for length in starts}, starts, np.concatenate(blocks)))

        def probe(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in edited_words([word.encode("latin-1") for word in batch.column(0).to_pylist()], shipped.value):
                    if len(pair[0]):
                        yield pa.RecordBatch.from_arrays([pa.array(column.view(np.int64)) for column in pair], names=["key", "near", "at"])

        lengths = sorted(starts)
        yield map_batches(words.where(F.col("length").between(lengths[0], min(lengths[-1] + 1, LONGEST))).select("word"), probe, PAIRS)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round doubles the steps taken.  Forms grow at least tenfold in
    frequency from step to step, so a few rounds reach every end.
    """
    spark, path, turn = forms.sparkSession, scratch_path(forms.sparkSession, "word-roots"), 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{path}/0")
    while True:
        roots = spark.read.parquet(f"{path}/{turn}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{path}/{turn}")


def group_spellings(counts: DataFrame) -> DataFrame:
    """Per word of ``counts`` (columns ``word`` and ``n``) its near words, and the more frequent form that it is led to.

    Only words with at least LEAST_COUNT occurrences take part; ``counts`` has
    each word once, with letters of LETTERS alone.  Near words differ by one
    inserted, deleted or replaced letter.  ``form`` is the most frequent near
    word, then the first in code-point order, if it is at least MORE_FREQUENT
    times as frequent as the word.  ``root`` follows forms to the last.
    """
    spark, path = counts.sparkSession, scratch_path(counts.sparkSession, "vocabulary")
    known = counts.where(F.col("n") >= LEAST_COUNT).select("word", "n")
    map_batches(known, with_keys, "word string, n bigint, key bigint").withColumn("length", F.least(F.length("word"), F.lit(LONGEST))).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    for number, pairs in enumerate(likely_pairs(words)):
        pairs.write.parquet(f"{path}/pairs/{number}")
    nothing = spark.createDataFrame([], PAIRS)
    found = nothing if words.isEmpty() else spark.read.option("recursiveFileLookup", "true").schema(nothing.schema).parquet(f"{path}/pairs")
    one, other = (words.select(F.col("key").alias(key), F.struct("word", "n").alias(side)) for key, side in (("key", "one"), ("near", "other")))
    near = found.join(other, "near").join(one, "key").where(
        """one.word != other.word and length(one.word) - length(other.word) in (0, 1) and left(one.word, int(at)) = left(other.word, int(at))
        and substring(one.word, int(at) + 2) = substring(other.word, int(at) + 2 - length(one.word) + length(other.word))""")
    both = near.select(F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("pair"))
    best = both.groupBy(F.col("pair.one.word").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("pair.other.n")).alias("n"), F.col("pair.other.word").alias("word"))).alias("best"))
    is_form = -F.col("best.n") >= MORE_FREQUENT * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")).write.parquet(f"{path}/forms")
    formed = spark.read.parquet(f"{path}/forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Passages that repeat across documents, also with small changes.

Texts are compared by seeds: hashes of two words and of two more that lie 16 to 35
words further on, so that words in between may have changed.  Each seed ties the
documents that have it to the first of them.  Ordered matches of two documents are
chained, at a cost for gaps, and each chain is aligned word by word to find where
the passage begins and ends and how much of it agrees.

The first document with a seed may have only a part of the passage.  So runs of
as many words as the shortest passage are also tied to the first document that
has the whole run; only runs whose seeds all repeat can occur twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profilelab.llm.batches import in_parts, map_batches
from profilelab.llm.shingles import FINISH, MIX, run_hashes, text_words
from profilelab.session import scratch_path
from profilelab.sources.tables import read_table, store_step

#: Words in each half of a seed, and how far the second half may lie from the first.
HALF_WORDS, NEAREST, FARTHEST = 2, 16, 35
#: Words for which a match counts in a chain, and further words that may part it from the next one at the same distance.
SEED_WORDS, WINDOW = 6, 8
#: Passages shorter than this, or with a smaller share of agreeing words, are not reported.
LEAST_WORDS, LEAST_SIMILARITY = 50, 0.75
#: What a chain loses for each word that it skips on either side; NO_GAPS leaves every stretch alone.
GAP_COST, NO_GAPS = 0.5, 1e9
#: Words on each side of a chain into which an alignment may extend it, and by how many the two sides may shift there.
MARGIN, SHIFT = 200, 12
#: Words that an extension must gain for each changed one.  If the passage gets too short, lower costs are tried, and if too unlike, the last.
CHANGE_COSTS = (3, 2, 1.5, 4)
#: A passage has at least so many agreeing words within LEAST_WORDS of a chain in it; most chance matches have fewer and are not aligned.
LEAST_COMMON = 30
#: An extension ends once it has lost so much against its best.  A replaced word with RESUME agreeing ones after it always pays.
GIVE_UP, RESUME = 24, 4
#: Texts and seeds that are worked on at a time, so that they stay in the processor's cache.
TEXTS, AT_ONCE = 100, 8192
#: Chains that are extended together, and the longest texts whose distance is found without a band.
TOGETHER, BIT_WORDS = 1000, 20_000
#: Repeated seeds are marked in a map of so many bits; seeds that share a bit cost time but lose nothing.
MAP_BITS = 27
#: So many ids may be sent to every executor; beyond that they are joined by shuffling.
BROADCAST_IDS = 1_000_000


def seed_places(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of some texts and the words at which they start, given the hashes of all words and where each text starts.

    Every other pair of words, by its hash, starts a seed.  Of the pairs in
    reach the one with the least joint hash completes it.
    """
    if len(words) < FARTHEST + HALF_WORDS:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    grams = run_hashes(words, HALF_WORDS)
    fits = room_after(starts) >= FARTHEST + HALF_WORDS
    places = np.flatnonzero((grams & np.uint64(1)).astype(bool) & fits[:len(grams)])
    seeds = np.full(len(places), np.iinfo(np.uint64).max)
    for at in range(0, len(places), AT_ONCE):
        some, least = places[at:at + AT_ONCE], seeds[at:at + AT_ONCE]
        first = grams[some] * MIX
        for far in range(NEAREST, FARTHEST + 1):
            joint = grams[some + far]
            joint += first
            joint *= FINISH
            joint ^= joint >> np.uint64(32)
            np.minimum(least, joint, out=least)
    new = changes(seeds, places, starts)  # one word said over and over gives one seed
    return seeds[new], places[new]


def room_after(starts: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there on."""
    return np.repeat(starts[1:], np.diff(starts)) - np.arange(starts[-1])


def changes(hashes: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a hash differs from the one before it in the same text."""
    texts = np.searchsorted(starts, places, side="right")
    return np.append(True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1]))[:len(hashes)]


def document_seeds(docs: DataFrame, seeds_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] = seed_places) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, TEXTS):
            words, starts = text_words(batch.column(1))
            seeds, places = seeds_of(words, starts)
            texts = np.searchsorted(starts, places, side="right") - 1
            columns = [pa.array(seeds.view(np.int64)), batch.column(0).take(pa.array(texts)), pa.array((places - starts[texts]).astype(np.int32))]
            yield from pa.Table.from_arrays(columns, names=["seed", "doc_id", "place"]).to_batches(max_chunksize=100_000)

    return map_batches(docs, find, "seed bigint, doc_id bigint, place int")


def seed_map(repeated: DataFrame) -> np.ndarray:
    """A bit for each of the 2 ** MAP_BITS values that the last bits of a seed can have: whether a repeated seed has it."""
    bit = F.col("seed").bitwiseAND((1 << MAP_BITS) - 1) + 1
    parts = repeated.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros((1 << MAP_BITS) // 8, dtype=np.uint8)
    for row in parts.collect():  # at most 16 MB, whatever the number of seeds
        start = (row["part"] - 1) * len(row["bits"])
        found[start:start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found


def repeatable_runs(words: np.ndarray, starts: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of LEAST_WORDS words that may occur elsewhere, given the map of repeated seeds.

    Wherever a run occurs, it has the same seeds, but for those that reach beyond its end.
    """
    if len(words) < LEAST_WORDS:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    seeds, places = seed_places(words, starts)
    bits = (seeds & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    single = np.zeros(len(words) + 1, dtype=np.int64)
    single[places + 1] = (repeated[bits >> 3] >> (bits & 7) & 1) == 0
    single = single.cumsum()
    runs = np.flatnonzero(room_after(starts) >= LEAST_WORDS)
    runs = runs[single[runs + LEAST_WORDS - FARTHEST - HALF_WORDS + 1] == single[runs]]
    hashes = run_hashes(words, LEAST_WORDS)[runs]
    new = changes(hashes, runs, starts)
    return hashes[new], runs[new]


class PrefixMaximum:
    """A Fenwick tree: the greatest value set so far at any place up to a given one."""

    def __init__(self, size: int):
        self.tree = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: float, owner: int) -> None:
        place += 1
        while place < len(self.tree):
            self.tree[place] = max(self.tree[place], (value, owner))
            place += place & -place

    def best(self, place: int) -> tuple[float, int]:
        found = (float("-inf"), -1)
        while place > 0:
            found = max(found, self.tree[place])
            place &= place - 1
        return found


def stretch_ends(places: np.ndarray, sources: np.ndarray, words: int) -> np.ndarray:
    """Whether the next match has another distance or is too far away, for every match but the last."""
    return (np.diff(places - sources) != 0) | (np.diff(places) > words + WINDOW)


def chains(places: np.ndarray, sources: np.ndarray, words: int = SEED_WORDS, gap_cost: float = GAP_COST) -> list[tuple[int, int, int, int]]:
    """Chains of matches in the order of both texts: first and last word (exclusive) in the one and in the other.

    ``places`` ascend, and each match has so many ``words``.  Neighbouring matches at one distance are a stretch; a
    stretch follows the one before it that gives the best total, where each
    word in between costs ``gap_cost``.
    """
    breaks = np.flatnonzero(stretch_ends(places, sources, words)) + 1
    first, last = np.append(0, breaks), np.append(breaks, len(places)) - 1
    begin, end = places[first].tolist(), (places[last] + words).tolist()
    source, source_end = sources[first].tolist(), (sources[last] + words).tolist()
    ranks = {value: i for i, value in enumerate(sorted({*source, *source_end}))}
    tree, totals, before = PrefixMaximum(len(ranks)), [], []
    waiting = sorted(range(len(begin)), key=end.__getitem__)  # a stretch can be followed once it has ended
    ended = 0
    for i in range(len(begin)):
        while end[waiting[ended]] <= begin[i]:
            j = waiting[ended]
            if j < i:
                tree.put(ranks[source_end[j]], totals[j] + gap_cost * (end[j] + source_end[j]), j)
            ended += 1
        best, j = tree.best(ranks[source[i]] + 1)
        gained = best - gap_cost * (begin[i] + source[i])
        totals.append(end[i] - begin[i] + max(gained, 0))
        before.append(j if gained > 0 else -1)
    found, used = [], set()
    for i in sorted(range(len(totals)), key=totals.__getitem__, reverse=True):
        if i not in used:
            j = i
            while before[j] >= 0 and before[j] not in used:
                used.add(j)
                j = before[j]
            used.add(j)
            found.append((begin[j], end[i], source[j], source_end[i]))
    return found


def find_chains(matches: DataFrame, words: int = SEED_WORDS, gap_cost: float = GAP_COST) -> DataFrame:
    """Chains per document and source; matches stream through in order, and a task holds one pair at a time."""
    names = ["doc_id", "source_id", "first", "last", "source_first", "source_last"]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = np.column_stack([column.to_numpy().astype(np.int64) for column in batch.columns])
            table = table if held is None else np.concatenate([held, table])
            cuts = np.flatnonzero((table[1:, :2] != table[:-1, :2]).any(axis=1)) + 1
            if len(cuts):
                yield from chained(table, cuts)
                table = table[cuts[-1]:]
            held = table
        if held is not None and len(held):
            yield from chained(held, np.array([len(held)]))

    def chained(table: np.ndarray, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.append(0, cuts[:-1])
        breaks = np.append(0, stretch_ends(table[:, 2], table[:, 3], words).cumsum())
        single = breaks[cuts - 1] == breaks[starts]  # most pairs have one stretch, which is their chain
        first, last = table[starts[single]], table[cuts[single] - 1]
        rows = [(*table[start, :2].tolist(), *found) for start, end in zip(starts[~single], cuts[~single], strict=True)
                for found in chains(table[start:end, 2], table[start:end, 3], words, gap_cost)]
        found = np.column_stack([first[:, :3], last[:, 2] + words, first[:, 3], last[:, 3] + words])
        found = np.concatenate([found, np.array(rows, dtype=np.int64).reshape(-1, len(names))])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T.copy()], names=names)

    ordered = matches.select("doc_id", "source_id", "place", "source_place").repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "place", "source_place")
    return map_batches(ordered, chain, ", ".join(f"{name} bigint" for name in names))


def agreeing(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words by which texts agree from their start, and how many replaced ones are among them; RESUME words must agree after each.

    Texts are rows, and what fills up the shorter ones differs from all words and from the other side's filling.
    """
    places = np.arange(own.shape[1])
    differ = own != other
    following = np.where(differ, places, len(places))
    following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1]
    following = np.column_stack([following[:, 1:], np.full(len(own), len(places))])
    same = (differ & (following - places <= RESUME)).argmax(axis=1)
    return same, (differ & (places < same[:, None])).sum(axis=1)


def in_rows(texts: list[np.ndarray], width: int, filling: int) -> np.ndarray:
    rows = np.full((len(texts), width), filling, dtype=np.int64)
    for row, text in zip(rows, texts, strict=True):
        row[:len(text)] = text
    return rows


def extensions(texts: list[tuple[np.ndarray, np.ndarray]]) -> list[list[list[int]]]:
    """How far the two texts of each pair stay similar from their start, in words of each, and the changes up to there, for each of CHANGE_COSTS.

    An alignment in a band around the diagonal; of all places where it could end
    it takes the one with the most words after the cost of changed ones.  All
    pairs are aligned together, a word at a time.
    """
    sizes = np.array([(len(a), len(b)) for a, b in texts])
    longest, width = int(sizes.max()) + 1, 2 * SHIFT + 1
    own, other = in_rows([a for a, _ in texts], longest, -3), in_rows([b for _, b in texts], longest, -2)
    same, replaced_words = agreeing(own, other)
    places = same[:, None] + np.arange(longest + width)
    own = np.take_along_axis(own, np.minimum(places, longest - 1), axis=1)
    other = np.column_stack([np.full((len(texts), SHIFT + 1), -1), np.take_along_axis(other, np.minimum(places, longest - 1), axis=1)])
    left = sizes[:, 1] - same
    steps = np.minimum(sizes[:, 0] - same, left + SHIFT)
    gained, ends = np.zeros((len(texts), len(CHANGE_COSTS))), np.zeros((len(texts), len(CHANGE_COSTS), 3), dtype=np.int64)
    offsets, far = np.arange(width, dtype=np.int32), 4 * longest
    rows = np.tile(np.where(offsets >= SHIFT, offsets - SHIFT, far).astype(np.int32), (len(texts), 1))
    pairs, going = np.arange(len(texts)), np.ones(len(texts), dtype=bool)
    for i in range(1, int(steps.max()) + 1):
        going &= steps >= i
        if 4 * going.sum() < 3 * len(going):
            pairs, rows, own, other, left, steps = (values[going] for values in (pairs, rows, own, other, left, steps))
            going = going[going]
            if not len(pairs):
                break
        replaced = rows + (other[:, i:i + width] != own[:, i - 1:i])
        replaced[:, :-1] = np.minimum(replaced[:, :-1], rows[:, 1:] + 1)
        rows = replaced
        if i <= SHIFT:
            rows[:, :SHIFT - i] = far
            rows[:, SHIFT - i] = i
        rows = np.minimum.accumulate(rows - offsets, axis=1) + offsets
        reach = np.where(offsets <= (left - i + SHIFT)[:, None], rows, far)
        k = reach.argmin(axis=1)
        changes = reach[np.arange(len(k)), k]
        gains, best = i - np.outer(changes, CHANGE_COSTS), gained[pairs]
        at, cost = np.nonzero((gains > best) & going[:, None])
        gained[pairs[at], cost] = gains[at, cost]
        ends[pairs[at], cost] = np.column_stack([np.full(len(at), i), i + k[at] - SHIFT, changes[at]])
        going &= gains[:, 0] >= best[:, 0] - GIVE_UP
    return (ends + np.column_stack([same, same, replaced_words])[:, None]).tolist()


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Words to insert, delete or replace; ends that agree are cut off first.

    A column of the alignment is held as two whole numbers, with a bit for each
    word of ``a`` at which the distance rises or falls.  Texts that differ over
    more than BIT_WORDS words are aligned in a band around the diagonal.
    """
    for _ in range(2):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        cut = int(differ[0]) if len(differ) else n
        a, b = a[cut:][::-1], b[cut:][::-1]
    if not len(a) or not len(b):
        return len(a) + len(b)
    if max(len(a), len(b)) > BIT_WORDS:
        return distance_in_band(a, b)
    places, bit = {}, 1
    for word in a.tolist():
        places[word] = places.get(word, 0) | bit
        bit <<= 1
    every, last, distance = bit - 1, bit >> 1, len(a)
    rises, falls = every, 0
    for word in b.tolist():
        equal = places.get(word, 0)
        level = (((equal & rises) + rises) ^ rises) | equal
        more, less = falls | (every & ~(level | rises)), rises & level
        distance += bool(more & last) - bool(less & last)
        more, less, equal = more << 1 | 1, less << 1, equal | falls
        rises, falls = (less | ~(equal | more)) & every, more & equal & every
    return distance


def distance_in_band(a: np.ndarray, b: np.ndarray) -> int:
    band = abs(len(a) - len(b)) + 32
    width, far = 2 * band + 1, len(a) + len(b)
    offsets = np.arange(width)
    row = np.where(offsets >= band, offsets - band, far)
    padded = np.concatenate([np.full(band + 1, -1), b, np.full(len(a) + width, -2)])
    for i, word in enumerate(a, 1):
        replaced = row + (padded[i:i + width] != word)
        row = np.minimum(replaced, np.append(row[1:], far) + 1)
        row[:max(band - i, 0)] = far
        if i <= band:
            row[band - i] = i
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[band + len(b) - len(a)])


def of_documents(rows: DataFrame, found: DataFrame, path: str) -> DataFrame:
    """The ``rows`` of documents that occur on either side of a chain."""
    wanted = store_step(found.select("doc_id").union(found.select("source_id")).distinct(), path)
    return rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, "doc_id", "left_semi")


def with_surroundings(found: DataFrame, words: DataFrame, margin: int) -> DataFrame:
    """Chains with the word hashes of both texts around them, ``margin`` words on each side."""
    for side, first, last in (("source_id", "source_first", "source_last"), ("doc_id", "first", "last")):
        start = F.greatest(F.col(first) - margin, F.lit(0))
        near = F.substring("words", (4 * start + 1).cast("int"), (4 * (F.col(last) + margin - start)).cast("int"))
        found = found.join(words.withColumnRenamed("doc_id", side), side).withColumn(f"near_{first}", near).drop("words")
    return found


def much_in_common(own: np.ndarray, start: int, end: int, source: np.ndarray, source_start: int, source_end: int) -> bool:
    """Whether enough words around a chain, from ``start`` to ``end`` in one text, also lie around it in the other."""
    around = own[max(start - LEAST_WORDS, 0):end + LEAST_WORDS].tolist()
    others = set(source[max(source_start - LEAST_WORDS - SHIFT, 0):source_end + LEAST_WORDS + SHIFT].tolist())
    return sum(map(others.__contains__, around)) >= LEAST_COMMON


def without_chance_matches(found: DataFrame, words: DataFrame) -> DataFrame:
    """Short chains whose surroundings have much in common, and all long ones.

    Most short chains are chance matches.  Few words tell them apart, so that
    the many words that an alignment may need are only sent for the others.
    """
    margin, names = LEAST_WORDS + SHIFT, found.columns

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first, last, source_first, source_last, *near in zip(*(batch.column(name).to_pylist() for name in (
                    "first", "last", "source_first", "source_last", "near_first", "near_source_first")), strict=True):
                own, source = (np.frombuffer(words, dtype="<u4") for words in near)
                skipped, source_skipped = max(first - margin, 0), max(source_first - margin, 0)
                keep.append(much_in_common(own, first - skipped, last - skipped, source, source_first - source_skipped, source_last - source_skipped))
            yield batch.select(names).filter(pa.array(keep, pa.bool_()))

    short = F.col("last") - F.col("first") < LEAST_WORDS
    return map_batches(with_surroundings(found.where(short), words, margin), check, found.schema).union(found.where(~short))


def pair_passages(chains: list[dict], passages: list[tuple[int, int, int]], rows: list[tuple]) -> Iterator[list[tuple[np.ndarray, np.ndarray]] | None]:
    """Add the passages to which the chains of two documents lead to ``rows``; ``passages`` are those found so far.

    Yields the texts before and after a chain, wants their ``extensions`` in return, and yields None at the end.
    """
    for row in chains:
        # A chain inside a passage and at its distance leads to that passage again.
        if any(a <= row["first"] and row["last"] <= b and abs(row["first"] - row["source_first"] - a + c) <= SHIFT for a, b, c in passages):
            continue
        own, source = (np.frombuffer(row[f"near_{x}"], dtype="<u4").astype(np.int64) for x in ("first", "source_first"))
        skipped, source_skipped = max(row["first"] - MARGIN, 0), max(row["source_first"] - MARGIN, 0)
        start, end = row["first"] - skipped, row["last"] - skipped
        source_start, source_end = row["source_first"] - source_skipped, row["source_last"] - source_skipped
        if not much_in_common(own, start, end, source, source_start, source_end):
            continue
        backward, forward = yield [(own[:start][::-1], source[:source_start][::-1]), (own[end:], source[source_end:])]
        within = None
        for back, source_back, changed_back, on, source_on, changed_on in dict.fromkeys((*a, *b) for a, b in zip(backward, forward, strict=True)):
            begin, stop, source_begin, source_stop = start - back, end + on, source_start - source_back, source_end + source_on
            length = max(stop - begin, source_stop - source_begin)
            if length < LEAST_WORDS:
                continue
            if within is None:
                within = edit_distance(own[start:end], source[source_start:source_end])
            similarity = 1 - (within + changed_back + changed_on) / length
            if similarity >= LEAST_SIMILARITY:
                span = begin + skipped, stop + skipped, source_begin + source_skipped
                within_other = any(a <= span[0] and span[1] <= b for a, b, _ in passages)
                passages.append(span)
                if not within_other:
                    rows.append((row["doc_id"], begin + skipped, stop + skipped, row["source_id"], source_begin + source_skipped, source_stop + source_skipped, similarity))
                break
    yield None


def extend_together(searches: list[Iterator]) -> None:
    """Run ``pair_passages`` for several pairs of documents, each up to its next chain, and extend these chains at once."""
    waiting = [(search, texts) for search in searches if (texts := next(search))]
    while waiting:
        found = [ends for at in range(0, len(waiting), TOGETHER) for ends in extensions([pair for _, texts in waiting[at:at + TOGETHER] for pair in texts])]
        waiting = [(search, texts) for i, (search, _) in enumerate(waiting) if (texts := search.send(found[2 * i:2 * i + 2]))]


def aligned_passages(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Align chains: extend each to where the texts part, and measure how much of the passage agrees."""
    path = scratch_path(docs.sparkSession, "passages")
    found = store_step(found, f"{path}/chains")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, TEXTS):
            words, starts = text_words(batch.column("text"))
            words = run_hashes(words, 1).astype("<u4") if len(words) else words
            parts = [words[start:end].tobytes() for start, end in pairwise(starts.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(parts, pa.binary())], names=["doc_id", "words"])

    hashed = map_batches(of_documents(docs, found, f"{path}/documents"), hashes, "doc_id bigint, words binary")
    words = store_step(hashed, f"{path}/words").dropDuplicates(["doc_id"])
    found = store_step(without_chance_matches(found, words), f"{path}/likely")
    found = with_surroundings(found, of_documents(words, found, f"{path}/likely-documents"), MARGIN)
    # Brings the chains of two documents together, longest first; the join has partitioned them by document already.
    pair = Window.partitionBy("doc_id", "source_id").orderBy(F.col("first") - F.col("last"), "first", "source_first", "source_last")
    found = found.withColumn("number", F.row_number().over(pair))

    names = ["doc_id", "first_word", "last_word", "source_id", "source_first_word", "source_last_word"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = []
        for batch in batches:
            rows, pairs = [], []
            for row in batch.to_pylist():
                if row["number"] == 1:
                    passages = []
                if row["number"] == 1 or not pairs:  # a pair's chains can go on from the batch before
                    pairs.append(([], passages, rows))
                pairs[-1][0].append(row)
            extend_together([pair_passages(*pair) for pair in pairs])
            if rows:
                kinds = [pa.int64()] * 6 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=[*names, "similarity"])

    aligned = store_step(map_batches(found, align, ", ".join(f"{name} bigint" for name in names) + ", similarity double"), f"{path}/aligned")
    # Several chains can lead to one passage; what lies within another passage of the same two documents says nothing new.
    earlier = Window.partitionBy("doc_id", "source_id").orderBy("first_word", F.desc("last_word"), F.desc("similarity"), "source_first_word", "source_last_word")
    reached = F.max("last_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return aligned.withColumn("reached", reached).where("reached is null or last_word > reached").drop("reached")


def tied_to_first(seeds: DataFrame) -> DataFrame:
    """The seeds that an earlier document has too, each with the first such document and the seed's first place there.

    Seeds stream through in order, and a task holds no more than a batch.
    """
    names = ["seed", "doc_id", "source_id", "place", "source_place"]

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                seed, doc_id, place = (column.to_numpy() for column in batch.columns)
                new = np.append(held is None or seed[0] != held[0], seed[1:] != seed[:-1])
                first = np.maximum.accumulate(np.where(new, np.arange(len(seed)), -1))  # -1: the seed began in an earlier batch
                source, source_place = doc_id[first], place[first]
                if first[0] < 0:
                    source[first < 0], source_place[first < 0] = held[1:]
                later = doc_id != source
                yield pa.RecordBatch.from_arrays([pa.array(column[later]) for column in (seed, doc_id, source, place, source_place)], names=names)
                held = seed[-1], source[-1], source_place[-1]

    ordered = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "place")
    return map_batches(ordered, tie, "seed bigint, doc_id bigint, source_id bigint, place int, source_place int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one (by doc_id), changed words included.

    A row gives the passage in both documents, as numbers of its first word and
    of the word after its last (words lie between ASCII white space, letter case
    is ignored).  Null and empty texts have no passages, rows with a null doc_id
    are left out, repetition within one document is not reported, and other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    spark = docs.sparkSession
    path = scratch_path(spark, "seeds")
    repeated = store_step(tied_to_first(document_seeds(docs)), path)
    shipped = spark.sparkContext.broadcast(seed_map(repeated))
    runs = tied_to_first(document_seeds(docs, lambda words, starts: repeatable_runs(words, starts, shipped.value)))
    found = find_chains(repeated).union(find_chains(runs, LEAST_WORDS, NO_GAPS))
    return aligned_passages(found.distinct(), docs)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only in the document that has it first; all rows and columns stay."""
    columns = docs.columns
    extra = "_".join(["spans", *columns])  # none of their names
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "last_word")).alias(extra))  # bounded by the text's length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column(extra).to_pylist(), strict=True):
                if spans:
                    data = text.encode()
                    words = [match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
                    keep = np.ones(len(words), dtype=bool)
                    for span in spans:
                        keep[span["first_word"]:span["last_word"]] = False
                    # A word that stays keeps the white space after it.
                    follow = [*(start for start, _ in words[1:]), len(data)]
                    text = b"".join(data[start:end] for (start, _), end, kept in zip(words, follow, keep, strict=True) if kept).decode()
                texts.append(text)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).select(columns)

    return map_batches(docs.join(spans, "doc_id", "left").select(*columns, extra), cut, docs.schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages that repeat across the documents table."""
    return repeated_passages(read_table(spark, data_dir, "documents"))

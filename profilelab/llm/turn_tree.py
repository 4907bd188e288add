"""The tree of all conversation beginnings: who shares how many first turns, and how many bytes sharing saves.

Conversations are sorted by their turns, so that those with a common beginning
stand side by side.  The common length of two neighbours is an edge; taken from
the longest to the shortest, edges merge ever larger groups (union-find), and
each merge is a place where the tree branches.

Each task does this for its part of the order, piece by piece.  What it can't
finish are the beginnings of its first and its last conversation, since the
neighbouring parts may share them.  These two paths, with all that hangs from
them already summed up, are merged in the same way, many parts at a time, until
one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches
from profilelab.session import scratch_path
from profilelab.sources.tables import broadcast_small

#: Bytes that stand for a turn, conversations merged at a time, and parts merged by one task.
MARK, PIECE, PARTS = 16, 20_000, 500
NO_ENDS = hashlib.sha256(b"").hexdigest()
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


@dataclass
class Node:
    """What is known of a place in the tree: members, the least of them, finished children, their leaves and savings.

    ``ends`` are the members that end here.  A node is ``named`` once rows
    written before refer to it.
    """

    members: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    named: bool = False
    ends: list[int] = field(default_factory=list)
    below: list[dict] = field(default_factory=list)

    def add(self, other: Node) -> None:
        self.members += other.members
        self.least = min((i for i in (self.least, other.least) if i is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.named |= other.named
        self.ends += other.ends
        self.below += other.below


@dataclass
class Path:
    """The turns of one conversation, with what hangs from them by depth."""

    marks: bytes
    sizes: list[int]
    nodes: dict[int, Node]


class Finished:
    """Rows of finished places, and lists of conversations that end at places that several parts share."""

    def __init__(self):
        self.rows: list[dict] = []
        self.ends: list[dict] = []

    def leave_ends(self, place: str, ids: list[int]) -> None:
        if ids:
            self.ends.append({"place": place, "first": min(ids), "ids": ",".join(map(str, sorted(ids)))})

    def close(self, path: Path, depth: int) -> None:
        """Finish all places deeper than ``depth`` on a path that no further conversation can join there."""
        nodes, places = path.nodes, None
        for at in range(max(nodes, default=depth), depth, -1):
            node = nodes.pop(at)
            saved = node.saved + (node.members - 1) * (path.sizes[at - 1] if at else 0)
            row = {"conv_id": node.least, "depth": at, "n_convs": node.members, "n_children": node.children, "n_leaves": node.leaves or 1, "saved_tokens": saved}
            if node.named:
                places = places or place_names(path.marks)
                row["place"] = places[at]
                self.leave_ends(places[at], node.ends)
            else:
                row["ends_sha256"] = hashlib.sha256(",".join(map(str, sorted(node.ends))).encode()).hexdigest()
            for child in node.below:
                child["parent_conv_id"] = node.least
            self.rows.append(row)
            if at:
                nodes.setdefault(at - 1, Node()).add(Node(node.members, node.least, 1, row["n_leaves"], saved, below=[row]))

    def leave_open(self, path: Path) -> None:
        """Write down what refers to the open places of a path by their names, so that the rows can go."""
        places = place_names(path.marks)
        for at, node in path.nodes.items():
            for child in node.below:
                child["parent_place"] = places[at]
            self.leave_ends(places[at], node.ends)
            node.below, node.ends, node.named = [], [], True


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    least, most = 0, min(len(a), len(b)) // MARK
    while least < most:
        middle = (least + most + 1) // 2
        if a[least * MARK:middle * MARK] == b[least * MARK:middle * MARK]:
            least = middle
        else:
            most = middle - 1
    return least


def place_names(marks: bytes) -> list[str]:
    """A name for each place on a path, from the root down, that is the same in every part."""
    state, names = hashlib.md5(), []
    for at in range(0, len(marks) + MARK, MARK):
        names.append(state.hexdigest())
        state.update(marks[at:at + MARK])
    return names


def merge_paths(paths: list[Path], finished: Finished, last: bool = False) -> list[Path]:
    """Merge sorted paths, and return the first and the last with what hangs from them; with ``last``, finish these too."""
    end = len(paths) - 1
    leader, reach = list(range(len(paths))), [(i, i) for i in range(len(paths))]

    def group(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    shared = [shared_turns(a.marks, b.marks) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(end), key=shared.__getitem__, reverse=True):
        a, b, depth = group(i), group(i + 1), shared[i]
        first, final = not last and reach[a][0] == 0, not last and reach[b][1] == end
        for path, is_open in ((paths[a], first), (paths[b], final)):
            if not is_open:
                finished.close(path, depth)
        # The first and the last path lead their groups, since their deeper places stay open.
        stays, goes = (b, a) if final and not first else (a, b)
        for at in [at for at in paths[goes].nodes if at <= depth]:
            paths[stays].nodes.setdefault(at, Node()).add(paths[goes].nodes.pop(at))
        leader[goes], reach[stays] = stays, (reach[a][0], reach[b][1])
    if last:
        for i in {group(i) for i in range(len(paths))}:
            finished.close(paths[i], -1)
        return []
    left = [path for path in (paths[:1] + paths[1:][-1:]) if path.nodes]
    for path in left:
        finished.leave_open(path)
    return left


NODE = pa.struct([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("parent_place", pa.string()), ("place", pa.string()),
                  ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
ENDS = pa.struct([("place", pa.string()), ("first", pa.int64()), ("ids", pa.string())])
OPEN = pa.struct([("part", pa.int64()), ("marks", pa.binary()), ("sizes", pa.list_(pa.int64())), ("nodes", pa.list_(pa.struct([
    ("depth", pa.int64()), ("members", pa.int64()), ("least", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64())])))])
RESULT = pa.schema([("node", NODE), ("ends", ENDS), ("open", OPEN)])
RESULT_DDL = """
    node struct<conv_id: bigint, depth: bigint, parent_conv_id: bigint, parent_place: string, place: string, n_convs: bigint, n_children: bigint,
                n_leaves: bigint, saved_tokens: bigint, ends_sha256: string>,
    ends struct<place: string, first: bigint, ids: string>,
    open struct<part: bigint, marks: binary, sizes: array<bigint>,
                nodes: array<struct<depth: bigint, members: bigint, least: bigint, children: bigint, leaves: bigint, saved: bigint>>>"""


def result(finished: Finished, part: int = 0, left: Iterable[Path] = ()) -> pa.Table:
    """Finished places, endings and open paths as one table, each row filling one of three columns."""
    opened = [{"part": part, "marks": path.marks, "sizes": path.sizes,
               "nodes": [{"depth": at, "members": n.members, "least": n.least, "children": n.children, "leaves": n.leaves, "saved": n.saved}
                         for at, n in path.nodes.items()]} for path in left]
    rows = {"node": finished.rows, "ends": finished.ends, "open": opened}
    return pa.concat_tables([pa.table([pa.array(of if other == name else [None] * len(of), RESULT.field(other).type) for other in rows], schema=RESULT)
                             for name, of in rows.items()])


def merge_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one task's sorted conversations piece by piece."""
    left, part = [], TaskContext.get().partitionId()
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE):
            finished = Finished()
            left = merge_paths(left + [Path(marks, sizes, {len(sizes): Node(1, conv_id, ends=[conv_id])})
                                       for conv_id, marks, sizes in zip(*(column.to_pylist() for column in batch.slice(start, PIECE).columns))], finished)
            yield from result(finished).to_batches()
    if left:
        yield from result(Finished(), part, left).to_batches()


def merge_parts(last: bool):
    """Merge the open paths of neighbouring parts; with ``last``, of all that are left."""
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(table.column("open").to_pylist(), key=lambda row: (row["part"], row["marks"]))
        finished = Finished()
        left = merge_paths([Path(row["marks"], row["sizes"], {n.pop("depth"): Node(**n, named=True) for n in row["nodes"]}) for row in rows], finished, last)
        return result(finished, key[0].as_py(), left)

    return merge


def ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the endings of each place, read in order; a long list is never held whole."""
    place, state = None, None
    for batch in batches:
        done = []
        for next_place, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if next_place == place:
                state.update(b",")
            else:
                if place is not None:
                    done.append((place, state.hexdigest()))
                place, state = next_place, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["place", "digest"])
    if place is not None:
        yield pa.RecordBatch.from_arrays([pa.array([place]), pa.array([state.hexdigest()])], names=["place", "digest"])


def gather_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation with its ``turns`` in order: for each a digest of role and text, and the bytes of the text.

    Turns come by number, null first, and equal numbers by digest.  Null roles
    and texts count as empty.  Rows without a conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = messages.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.struct(
        F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("mark"),
        F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def turn_tree(conversations: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations (columns ``conv_id`` and ``turns``, as ``gather_turns`` gives them).

    A place is named by its least member and its depth.  ``saved_tokens`` are
    the bytes that needn't be processed again if each shared turn below it is
    processed once.  Conversations without turns are members of the root, and
    without any conversation there are no rows.  A conversation must fit in
    the memory of a task with 48 bytes for each turn.
    """
    spark, path = conversations.sparkSession, scratch_path(conversations.sparkSession, "turn-tree")
    marks = F.unhex(F.array_join(F.transform("turns", lambda turn: turn["mark"]), ""))
    rows = conversations.select("conv_id", F.coalesce(marks, F.lit(b"")).alias("marks"),
                                F.coalesce(F.transform("turns", lambda turn: turn["size"]), F.array().cast("array<bigint>")).alias("sizes"))
    in_order = rows.repartitionByRange("marks", "conv_id").sortWithinPartitions("marks", "conv_id")
    map_batches(in_order, merge_conversations, RESULT_DDL).write.parquet(f"{path}/0")
    level, parts = 0, None
    while parts != 1:
        opened = spark.read.parquet(f"{path}/{level}").where("open is not null").select("open")
        parts = (opened.agg(F.max("open.part")).first()[0] or 0) // PARTS + 1
        level += 1
        opened.groupBy((F.col("open.part") / PARTS).cast("bigint").alias("group")).applyInArrow(merge_parts(parts == 1), RESULT_DDL).write.parquet(f"{path}/{level}")
    found = spark.read.parquet(*(f"{path}/{n}" for n in range(level + 1)))
    ends = found.where("ends is not null").select("ends.*").repartition("place").sortWithinPartitions("place", "first").select("place", "ids")
    digests = broadcast_small(map_batches(ends, ends_digests, "place string, digest string"))
    nodes = found.where("node is not null").select("node.*")
    parents = broadcast_small(nodes.where("place is not null").select(F.col("place").alias("parent_place"), F.col("conv_id").alias("parent")))
    shared = nodes.where("place is not null or parent_place is not null").join(parents, "parent_place", "left").join(digests, "place", "left")
    return nodes.where("place is null and parent_place is null").select(*COLUMNS).unionByName(
        shared.withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "parent"), "ends_sha256": F.coalesce("ends_sha256", "digest", F.lit(NO_ENDS))}).select(*COLUMNS))

"""The tree of conversation beginnings against one built from every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from profilelab.llm import turn_tree as module
from profilelab.llm.turn_tree import Finished, Node, Path, gather_turns, merge_paths, turn_tree


def plain_tree(conversations):
    """Rows by place, from the sets of members of all prefixes; ``conversations`` maps ids to tuples of (mark, size)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for place in members:
        if place:
            children[place[:-1]].append(place)
    leaves, saved, rows = {}, {}, set()
    for place in sorted(members, key=len, reverse=True):
        leaves[place] = sum(leaves[child] for child in children[place]) or 1
        saved[place] = sum(saved[child] for child in children[place]) + (len(members[place]) - 1) * (place[-1][1] if place else 0)
        ends = ",".join(str(i) for i in sorted(members[place]) if conversations[i] == place)
        rows.add((min(members[place]), len(place), min(members[place[:-1]]) if place else None, len(members[place]), len(children[place]),
                  leaves[place], saved[place], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, count):
    """Conversations with few different turns, so that many begin alike, some are equal and some empty."""
    drawn = random.Random(seed)
    return {i: tuple((drawn.choice("aab"), 3) if drawn.random() < 0.8 else (drawn.choice("cdefgh"), 5) for _ in range(drawn.choice((0, 1, 2, 3, 5, 9))))
            for i in drawn.sample(range(10 * count), count)}


def as_rows(spark, conversations):
    rows = [(i, turn, "user", mark * size) for i, turns in conversations.items() for turn, (mark, size) in enumerate(turns)]
    filled = gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    empty = spark.createDataFrame([(i,) for i, turns in conversations.items() if not turns], "conv_id bigint")
    return filled.unionByName(empty, allowMissingColumns=True)


@pytest.mark.parametrize("seed, parts", [(1, 500), (7, 2)])
def test_tree_equals_one_of_all_prefixes(spark, monkeypatch, seed, parts):
    """Also where so few parts are merged at a time that it takes several levels."""
    conversations = made_up(seed, 300)
    monkeypatch.setattr(module, "PARTS", parts)
    found = turn_tree(as_rows(spark, conversations).repartition(3)).collect()
    assert len(found) == len({(row.conv_id, row.depth) for row in found})
    assert {tuple(row) for row in found} == plain_tree(conversations)


def test_any_division_gives_the_same_tree():
    drawn = random.Random(3)
    for _ in range(200):
        conversations = made_up(drawn.random(), drawn.randint(1, 40))
        ordered = sorted((b"".join(mark.encode() * 16 for mark, _ in turns), i) for i, turns in conversations.items())
        finished, left = Finished(), []
        while ordered:
            size = drawn.randint(1, 12)
            left = merge_paths(left + [Path(marks, [s for _, s in conversations[i]], {len(marks) // 16: Node(1, i, ends=[i])}) for marks, i in ordered[:size]], finished)
            ordered = ordered[size:]
        merge_paths(left, finished, last=True)
        assert {(r["conv_id"], r["depth"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for r in finished.rows} == {
            (r[0], r[1], *r[3:7]) for r in plain_tree(conversations)}


def test_odd_messages(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "", ""), (None, 0, "user", "nobody's"), (3, 1, "user", "é"), (4, 2, "user", "é")]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumn("marks", F.lit("x"))
    found = {(row.conv_id, row.depth): row for row in turn_tree(gather_turns(messages)).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (2, 1), (3, 1)]
    assert found[3, 1].n_convs == 2 and found[3, 1].saved_tokens == 2 and found[1, 0].n_children == 3
    assert turn_tree(gather_turns(messages.limit(0))).count() == 0

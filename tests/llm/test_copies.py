"""Exact copies, near duplicates and repeated passages against brute force."""

import hashlib
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from profilelab.llm.components import connected_components
from profilelab.llm.exact_copies import bucket_directory, mark_copies
from profilelab.llm.passages import chains, edit_distance, repeated_passages, without_passages
from profilelab.llm.shingles import split_words, text_words
from profilelab.llm.similar_texts import similar_groups
from tests.llm.conftest import prose

import numpy as np
import pyarrow as pa
import pytest


def stripped(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def check_copies(found, texts):
    for row in found:
        same = [i for i, text in texts.items() if stripped(text) == stripped(texts[row.doc_id])]
        keep = min(same, key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same) + (17 in same), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256(stripped(texts[row.doc_id]).encode()).hexdigest()


def test_exact_copies(docs, texts):
    found = mark_copies(docs).collect()
    assert len(found) == len(texts) + 1
    check_copies(found, texts)


def test_texts_with_one_hash_stay_apart(docs, texts):
    check_copies(mark_copies(docs, hash_of=lambda text: F.length(text).cast("bigint") % 2).collect(), texts)


def test_overfull_buckets_are_split(spark):
    rows = spark.range(4000).select(F.shiftrightunsigned(F.xxhash64("id"), 52).alias("slot"))
    directory = rows.join(bucket_directory(rows, bucket_hashes=100), "slot")
    sizes = [row["count"] for row in directory.groupBy("bucket").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 100 and len(sizes) < 200


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, texts):
    sets, group = {i: shingles(text) for i, text in texts.items()}, {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = {i: min(group[a], group[b]) if g in (group[a], group[b]) else g for i, g in group.items()}
    found = similar_groups(docs).collect()
    assert len(found) == len(texts) + 1 and group[4] == 1
    assert all((row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id]) for row in found)


def test_components_of_a_long_path(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(50, 51), (51, 50)], "a bigint, b bigint"))
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50}


def test_passages(docs, texts):
    passages = repeated_passages(docs)
    found = {(row.doc_id, row.source_id): row for row in passages.collect()}
    assert set(found) == {(2, 1), (3, 1), (4, 1), (6, 5)}
    shared = found[6, 5]
    assert (shared.first_word, shared.last_word, shared.source_first_word, shared.similarity) == (20, 90, 90, 1.0)
    assert (found[4, 1].first_word, found[4, 1].last_word) == (0, 120) and found[4, 1].similarity == 1 - 1 / 120
    left = {row.doc_id: row.text for row in without_passages(docs, passages).collect()}
    assert left[2].split() == [] and left[5] == texts[5] and left[7] is None
    assert left[6].split() == texts[6].split()[:20] + texts[6].split()[90:]


def test_passages_whose_parts_occur_earlier(spark):
    rows, whole = [], {}
    for n in range(0, 400, 10):  # made-up passages; two or three earlier documents have parts of each
        words, parts = prose(1000 + n, 60).split(), [(0, 30), (30, 60)] if n % 20 else [(0, 20), (20, 40), (40, 60)]
        parts = [(0, 45), (15, 60)] if n % 30 == 0 else parts
        rows += [(n + i, f"{prose(2000 + n + i, 30)} {' '.join(words[a:b])} {prose(3000 + n + i, 30)}") for i, (a, b) in enumerate(parts)]
        rows += [(n + i, f"{prose(2000 + n + i, 20 + i)} {' '.join(words)} {prose(3000 + n + i, 30)}") for i in (5, 6)]
        whole[n + 6, n + 5] = (26, 86)
    found = {(row.doc_id, row.source_id): (row.first_word, row.last_word) for row in repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == whole


@pytest.mark.parametrize(("share", "least"), [(0.1, 0.98), (0.2, 0.95), (0.24, 0.9)])
def test_changed_passages(spark, share, least):
    rows, edited, drawn = [], {}, random.Random(7)
    for n in range(0, 400, 2):  # made-up passages of 60 words, then the same with words replaced, left out or added
        words, changed = prose(1000 + n, 60).split(), []
        places = set(drawn.sample(range(1, 59), round(60 * share)))
        for i, word in enumerate(words):
            changed += drawn.choice([["changed"], ["other"], ["new"], [], [word, "added"]]) if i in places else [word]
        rows += [(n, f"{prose(5000 + n, 40)} {' '.join(words)} {prose(6000 + n, 40)}"), (n + 1, f"{prose(7000 + n, 30)} {' '.join(changed)} {prose(8000 + n, 50)}")]
        edited[n + 1, n] = (30, 30 + len(changed))
    found = {(row.doc_id, row.source_id): (row.first_word, row.last_word) for row in repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(found.keys() & edited.keys()) >= least * len(edited) and found.keys() <= edited.keys()
    for pair, (first, last) in found.items():
        begin, end = edited[pair]
        assert min(last, end) - max(first, begin) >= 0.75 * (end - begin) and first >= begin - 12 and last <= end + 12


def test_chains_skip_what_is_out_of_order():
    places, sources = np.array([0, 10, 20, 30, 40]), np.array([100, 110, 500, 131, 141])
    assert (0, 46, 100, 147) in chains(places, sources)


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    random = np.random.default_rng(0)
    for _ in range(200):
        a, b = (random.integers(0, 4, random.integers(0, 25)) for _ in range(2))
        assert edit_distance(a, b) == plain(a.tolist(), b.tolist())


def test_edit_distance_of_texts_shifted_far():
    words = np.arange(300)
    assert edit_distance(words[:200], words[60:260]) == 120


def test_words_of_many_texts():
    texts = [None, "", "One two", "  two\x0bONE \n", "\x1cone é", "two"]
    hashes, starts = text_words(pa.array(["left out", *texts]).slice(1))
    assert np.diff(starts).tolist() == [len(split_words(text)) for text in texts]
    one, two = hashes[:2]
    assert hashes[[2, 3, 6]].tolist() == [two, one, two] and len(set(hashes.tolist())) == 4


def test_empty_tables(no_docs):
    for job in (mark_copies, similar_groups, repeated_passages):
        assert job(no_docs).count() == 0

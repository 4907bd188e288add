"""Archives, nearest vectors and the quality classifier."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from profilelab.llm.quality import pooled, score_documents
from profilelab.llm.top_k import at_sites, search, whole_numbers
from profilelab.llm.warc import assemble_captures, page_captures, read_records, write_archives
from tests.llm.conftest import prose


def test_captures(spark, tmp_path):
    # Made-up pages; one payload looks like archive records itself.
    pages = {1: "<p>é</p>", 2: None, 3: "", 4: "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", 5: "<p>é</p>", -6: "<p>é</p>"}
    spark.createDataFrame([(i, f"http://a/{i} b", html, "x") for i, html in pages.items()], "page_id bigint, url string, html string, digest string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row.page_id: row for row in page_captures(spark, str(tmp_path)).collect()}
    assert set(found) == set(pages)
    for i, html in pages.items():
        payload = (html or "").encode()
        first = min(j for j, other in pages.items() if (other or "") == (html or ""))
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_small_payloads_are_stored_again(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "short"), (2, None, "short")], "page_id bigint, url string, html string")
    write_archives(pages, f"{tmp_path}/archives", revisit_bytes=100)
    captures = assemble_captures(read_records(spark, f"{tmp_path}/archives")).collect()
    assert [(c.response.type, c.request.type, c.metadata.type) for c in captures] == [("response", "request", "metadata")] * 2


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = {i: random.normal(size=6).tolist() for i in range(1, 120)} | {i: [1.0, 2.0, 0.5, 0.0, -1.0, 3.0] for i in range(200, 230)}
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    found = search(table.where("vec_id % 10 = 0"), table)
    expected = {(q, rank, i, -score) for q in whole if q % 10 == 0
                for rank, (score, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)}
    assert set(map(tuple, found.collect())) == expected
    assert search(table.limit(0), table).count() == search(table.limit(0), table.limit(0)).count() == 0
    assert search(table.where("vec_id < 3"), table.where("vec_id < 4")).count() == 4


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_among_short_vectors(spark, size):
    """Scores may all be negative, a slice may be empty, and repeated rows count once."""
    random = np.random.default_rng(size)
    whole = {i: (random.integers(1, 9, size) * (-1 if i % 2 else 1)).tolist() for i in range(1, 10)}
    table = spark.createDataFrame([*whole.items(), (4, whole[4]), (4, whole[4])], "vec_id bigint, vector array<bigint>")
    expected = {(q, rank, i, -score) for q in whole
                for rank, (score, i) in enumerate(sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q)[:5], 1)}
    found = search(table, table).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_isotonic_regression_is_monotone_and_keeps_the_mean():
    counts, positives = np.array([2.0, 1, 4, 3]), np.array([1.0, 0, 3, 1])
    assert np.allclose(pooled(counts, positives), [1 / 3, 1 / 3, 4 / 7, 4 / 7])


def test_classifier_tells_unseen_junk_from_prose(spark, no_docs):
    rows = [(i, prose(i, 40 + i % 50) if i % 3 else " | ".join(prose(i, 40).upper().split()), None if i == 1 else int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows], "doc_id bigint, quality int")
    found = {row.doc_id: row for row in score_documents(docs, labels).collect()}
    unseen = [(found[i].predicted, int(i % 3 > 0)) for i, _, _ in rows if found[i].held_out]
    assert len(unseen) > 60 and np.mean([a == b for a, b in unseen]) > 0.97
    assert all(0 <= row.score <= 1 for row in found.values()) and len(found) == 602
    assert abs(score_documents(docs, labels.limit(0)).first().score - 0.5) < 0.01
    assert score_documents(no_docs, labels).count() == 0


def test_only_the_best_pairs_of_a_block_are_sent_on(spark):
    rows = np.random.default_rng(3).integers(-50, 50, size=(400, 6))
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id bigint, vector array<bigint>")
    queries = vectors.where("vec_id < 150").selectExpr("*", "-1000000L as cutoff")
    found = at_sites(queries, vectors, lambda scores, _: np.ones(scores.shape, dtype=bool), 2).collect()
    scores = rows @ rows.T
    want = {(q, v, int(scores[q, v])) for q in range(150) for v in sorted(set(range(400)) - {q}, key=lambda v: (-scores[q, v], v))[:2]}
    assert len(found) == 300 and {tuple(row) for row in found} == want

"""Queries without reference SQL, checked against brute-force Python versions and stated laws."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from profilelab.plans import images as IM
from profilelab.plans import photos as PH
from profilelab.plans import profiling as P
from profilelab.sources.images import decode_png


def split_line(text, sep):
    """Plain-Python reading of one line: quoted fields run to their closing quote."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    closed = True
                    j += 1
                    break
                else:
                    buf.append(text[j])
                    j += 1
            if closed and (j == n or text[j] == sep):
                fields.append("".join(buf) or None)
                if j == n:
                    return fields
                i = j + 1
                continue
        k = text.find(sep, i)
        field = text[i:] if k < 0 else text[i:k]
        fields.append(field or None)
        if k < 0:
            return fields
        i = k + 1


def brute_sources(spark, data_dir):
    sources = [
        (r.location, r.separator, r.header)
        for r in P.validate_profile_requests(spark, data_dir).where("status = 'accepted' and kind = 'delimited'")
        .select("location", "separator", "header").distinct().collect()
    ]
    lines = pq.read_table(os.path.join(data_dir, "source_lines.parquet")).to_pylist()
    by_path = {}
    for r in lines:
        by_path.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    cells, ragged = Counter(), Counter()
    for loc, sep, header in sources:
        texts = []
        for no, line in sorted(by_path[loc]):
            t = line[:-1] if line.endswith("\r") else line
            if t:
                texts.append((no, line, t))
        first = split_line(texts[0][2], sep)
        width = len(first)
        if header:
            named = [f if f is not None else f"_c{i}" for i, f in enumerate(first)]
            names = [f"{n}{i}" if named.count(n) > 1 else n for i, n in enumerate(named)]
            data = texts[1:]
        else:
            names = [f"_c{i}" for i in range(width)]
            data = texts
        for idx, (_, raw, t) in enumerate(data):
            f = split_line(t, sep)
            if len(f) != width:
                ragged[(loc, sep, header, idx, len(f), width, raw)] += 1
            for j in range(width):
                cells[(loc, sep, header, idx, j, names[j], f[j] if j < len(f) else None)] += 1
    return cells, ragged


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_cells_and_ragged_lines_match_plain_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cells, ragged = brute_sources(spark, d)
    got = Counter(tuple(r) for r in P.source_cells(spark, d).collect())
    assert got == cells
    got_r = Counter(tuple(r) for r in P.ragged_source_lines(spark, d).collect())
    assert got_r == ragged


def test_approx_cardinality_within_five_percent(spark, sf001):
    exact = {tuple(r[:4]): r.cardinality for r in P.column_cardinality(spark, sf001).collect()}
    approx = {tuple(r[:4]): r.approx_cardinality for r in P.approx_cardinality(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, c in exact.items():
        assert abs(approx[k] - c) <= 0.05 * c, k


def test_split_counts_add_up(spark, sf001):
    rows = PH.split_label_counts(spark, sf001).collect()
    assert len(rows) == 15
    n = PH.coerce_labels(spark, sf001).count()
    test = math.ceil(n / 5)
    valid = math.ceil((n - test) / 5)
    per_split = Counter()
    for r in rows:
        per_split[r.split] += r.n
    assert per_split == Counter({"test": test, "validation": valid, "train": n - test - valid})
    per_label = Counter()
    for r in rows:
        per_label[r.label] += r.n
    want = Counter(r.label for r in PH.coerce_labels(spark, sf001).collect())
    assert +per_label == want


def test_labelled_images_match_plain_python(spark, sf001, tmp_path):
    files = pq.read_table(os.path.join(sf001, "image_files.parquet")).to_pylist()
    decoded = {f["path"].rsplit("/", 1)[-1]: (f["path"], decode_png(f["content"])) for f in files}
    manifest = [(r.photoid, r.label) for r in PH.coerce_labels(spark, sf001).collect()]
    want = Counter()
    for pid, label in manifest:
        if pid in decoded and decoded[pid][1] is not None:
            path, (w, h, c, _) = decoded[pid]
            want[(pid, label, path, w, h, c)] += 1
    report = str(tmp_path / "missing")
    got = Counter(tuple(r) for r in IM.labelled_images(spark, sf001, missing_report=report).collect())
    assert got == want
    missing = Counter((r.photoid, r.label) for r in spark.read.parquet(report).select("photoid", "label").collect())
    assert missing and missing == Counter(row for row in manifest if row[0] not in decoded)
    with pytest.raises(ValueError, match="do not decode"):
        IM.labelled_images(spark, sf001, fail_on_corrupt=True)
    rgb = {r.path: r.rgb for r in IM.images_to_rgb(spark, sf001).limit(50).collect()}
    by_path = {f["path"]: f["content"] for f in files}
    for path, values in rgb.items():
        assert values == [int(v) for v in decode_png(by_path[path])[3].reshape(-1)]


def test_flip_and_crops_keep_their_laws(spark, sf001):
    flips = IM.random_flip(spark, sf001).collect()
    rgb = {r.path: r.rgb for r in IM.images_to_rgb(spark, sf001).collect()}
    n = len(flips)
    assert abs(sum(r.flipped for r in flips) - n / 2) <= 4 * math.sqrt(n / 4)
    for r in flips[:100]:
        img = np.array(rgb[r.path]).reshape(r.height, r.width, 3)
        want = img[:, ::-1] if r.flipped else img
        assert np.array_equal(np.array(r.rgb).reshape(r.height, r.width, 3), want)
    for r in IM.random_resized_crop(spark, sf001).collect()[:200]:
        assert 0 <= r.crop_x and r.crop_x + r.crop_width <= r.width
        assert 0 <= r.crop_y and r.crop_y + r.crop_height <= r.height
        assert len(r.rgb) == 3 * r.size * r.size

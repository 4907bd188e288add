"""Image decoding and transforms on invented PNG files."""

import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from profilelab.session import ship_package
from profilelab.sources import images as S

from .pngdata import make_png

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
@pytest.mark.parametrize("color,samples", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_decoder_round_trips_every_filter_and_colour_type(filters, color, samples):
    px = RNG.integers(0, 256, size=(7, 9, samples), dtype=np.uint8)
    w, h, c, rgb = S.decode_png(make_png(px, color, filters))
    assert (w, h) == (9, 7)
    assert c == {0: 1, 2: 3, 4: 2, 6: 4}[color]
    if samples in (1, 2):
        expect = np.repeat(px[:, :, :1], 3, axis=2)
    else:
        expect = px[:, :, :3]
    assert np.array_equal(rgb, expect)


def test_decoder_rejects_corrupt_bytes():
    good = make_png(np.zeros((4, 4, 3), dtype=np.uint8), 2)
    assert S.decode_png(good) is not None
    assert S.decode_png(good[:-20]) is None  # truncated
    assert S.decode_png(good[:-12]) is None  # end chunk missing
    assert S.decode_png(bytes(RNG.integers(0, 256, 200, dtype=np.uint8))) is None
    assert S.decode_png(b"") is None and S.decode_png(None) is None
    flipped = bytearray(good)
    flipped[45] ^= 0xFF
    assert S.decode_png(bytes(flipped)) is None


def _files(spark, items):
    ts = datetime.datetime(2016, 1, 1)
    return spark.createDataFrame(
        [(p, ts, len(b), b) for p, b in items], "path string, modified_at timestamp_ntz, n_bytes long, content binary"
    )


def test_decode_images_keeps_underscore_and_hyphen_names(spark):
    ship_package(spark)
    red = make_png(np.array([[[255, 0, 0]]], dtype=np.uint8), 2)
    grey = make_png(np.array([[[77]]], dtype=np.uint8), 0)
    rgba = make_png(np.array([[[255, 0, 0, 128]]], dtype=np.uint8), 6)
    files = _files(spark, [("photos/_a.jpg", red), ("photos/-b.jpg", grey), ("photos/c.jpg", rgba),
                           ("photos/d.jpg", red[:30])])
    got = {r.path: r for r in S.decode_images(files).collect()}
    assert got["photos/_a.jpg"].photo_id == "_a" and got["photos/_a.jpg"].channels == 3
    assert got["photos/-b.jpg"].channels == 1 and got["photos/c.jpg"].channels == 4
    assert got["photos/d.jpg"].valid is False and got["photos/d.jpg"].width is None
    rgb = {r.path: r.rgb for r in S.images_rgb(files).collect()}
    assert rgb == {"photos/_a.jpg": [255, 0, 0], "photos/-b.jpg": [77, 77, 77], "photos/c.jpg": [255, 0, 0]}

"""Photo files, stored as bytes in a table, decoded on the executors.

Spark's image data source reads files from storage and skips names that
start with ``_``; here the bytes already sit in a column, so decoding is a
vectorised (Arrow-batched) pandas UDF over that column.  Only PNG is
produced by the photo service (despite ``.jpg`` names); the decoder below
handles 8-bit grey, grey+alpha, RGB, RGBA and palette images and rejects
anything that does not decode completely (bad signature, bad chunk CRC,
missing end chunk, truncated or corrupt compressed data).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each PNG colour type (grey, RGB, palette, grey+alpha, RGBA).
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Stored channel count reported for each colour type (a palette image is colour).
PNG_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray | None:
    lines = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds, out = lines[:, 0], lines[:, 1:].copy()
    if kinds.max() > 4:
        return None
    # A difference to the pixel on the left is undone for all such lines at once; sums wrap at 256 as they should.
    left = kinds == 1
    out[left] = np.cumsum(out[left].reshape(-1, stride // bpp, bpp), axis=1, dtype=np.uint8).reshape(-1, stride)
    prior = np.zeros(stride, dtype=np.uint8)
    for y in np.flatnonzero(kinds > 1).tolist():
        if y:
            prior = out[y - 1]
        if kinds[y] == 2:
            out[y] += prior
            continue
        cur, above = [0] * bpp + out[y].tolist(), [0] * bpp + prior.tolist()
        for i in range(bpp, stride + bpp):
            near = (cur[i - bpp] + above[i]) >> 1 if kinds[y] == 3 else _paeth(cur[i - bpp], above[i], above[i - bpp])
            cur[i] = (cur[i] + near) & 0xFF
        out[y] = cur[bpp:]
    return out


def decode_png(data: bytes | None):
    """Decode PNG bytes to ``(width, height, channels, rgb)`` or ``None``.

    ``rgb`` is a ``height x width x 3`` uint8 array: grey is repeated, alpha
    dropped without blending, palette entries looked up.
    """
    if data is None or not data.startswith(PNG_SIGNATURE):
        return None
    pos, idat, header, palette, ended = 8, [], None, None, False
    try:
        while pos + 8 <= len(data):
            (length,) = struct.unpack(">I", data[pos:pos + 4])
            ctype = data[pos + 4:pos + 8]
            body = data[pos + 8:pos + 8 + length]
            crc = data[pos + 8 + length:pos + 12 + length]
            if len(body) != length or len(crc) != 4 or struct.unpack(">I", crc)[0] != zlib.crc32(ctype + body):
                return None
            if ctype == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif ctype == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif ctype == b"IDAT":
                idat.append(body)
            elif ctype == b"IEND":
                ended = True
                break
            pos += 12 + length
        if header is None or not ended:
            return None
        width, height, depth, color, _, _, interlace = header
        if depth != 8 or interlace != 0 or color not in PNG_SAMPLES or width == 0 or height == 0:
            return None
        samples = PNG_SAMPLES[color]
        stride = width * samples
        dec = zlib.decompressobj()
        raw = dec.decompress(b"".join(idat))
        if not dec.eof or len(raw) != height * (stride + 1):
            return None
        pixels = _unfilter(raw, height, stride, samples)
        if pixels is None:
            return None
        img = pixels.reshape(height, width, samples)
        if color == 0:
            rgb = np.repeat(img, 3, axis=2)
        elif color == 4:
            rgb = np.repeat(img[:, :, :1], 3, axis=2)
        elif color == 3:
            if palette is None or img.max() >= len(palette):
                return None
            rgb = palette[img[:, :, 0]]
        else:
            rgb = img[:, :, :3]
        return width, height, PNG_CHANNELS[color], rgb
    except (zlib.error, struct.error, ValueError):
        return None


HEADER_TYPE = T.StructType(
    [T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
     T.StructField("channels", T.IntegerType())]
)
RGB_TYPE = T.StructType(HEADER_TYPE.fields + [T.StructField("rgb", T.ArrayType(T.IntegerType()))])


@F.pandas_udf(HEADER_TYPE)
def image_header(content: pd.Series) -> pd.DataFrame:
    """Width, height and stored channels of each image; nulls when it does not decode."""
    out = {"width": [], "height": [], "channels": []}
    for data in content:
        d = decode_png(data)
        for k, v in zip(out, (d[:3] if d else (None, None, None))):
            out[k].append(v)
    return pd.DataFrame(out, dtype="Int32")


#: Photos whose pixels a worker holds and sends on at a time.
SLICE = 128


def in_slices(batches: Iterable[tuple[pd.Series, ...]]) -> Iterator[tuple[pd.Series, ...]]:
    """Batches of columns cut into shorter ones, for results that take much more memory than the files they come from."""
    for columns in batches:
        for start in range(0, len(columns[0]), SLICE):
            yield tuple(column.iloc[start:start + SLICE] for column in columns)


@F.pandas_udf(RGB_TYPE)
def image_rgb(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decoded three-channel pixels (row-major, R, G, B per pixel) of each image."""
    for (content,) in in_slices((batch,) for batch in contents):
        w, h, c, rgb = [], [], [], []
        for data in content:
            d = decode_png(data)
            if d is None:
                w.append(None), h.append(None), c.append(None), rgb.append(None)
            else:
                w.append(d[0]), h.append(d[1]), c.append(d[2]), rgb.append(d[3].reshape(-1).astype(np.int32))
        yield pd.DataFrame(
            {"width": pd.array(w, dtype="Int32"), "height": pd.array(h, dtype="Int32"),
             "channels": pd.array(c, dtype="Int32"), "rgb": rgb}
        )


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def photo_id_of(name: Column) -> Column:
    """File name without one final ``.jpg``."""
    return F.regexp_replace(name, r"\.jpg\z", "")


# Decoding is costly: marked non-deterministic so that filters on the result
# are never pushed below it (which would decode every file twice).
HEADER = image_header.asNondeterministic()
RGB = image_rgb.asNondeterministic()


def decode_images(files: DataFrame) -> DataFrame:
    """One row per file: name, photo id, size and channels, and whether it decodes."""
    h = HEADER(F.col("content"))
    decoded = files.select("path", h.alias("h"))
    name = file_name(F.col("path"))
    return decoded.select(
        "path",
        name.alias("file_name"),
        photo_id_of(name).alias("photo_id"),
        F.col("h.width").alias("width"),
        F.col("h.height").alias("height"),
        F.col("h.channels").alias("channels"),
        F.col("h.width").isNotNull().alias("valid"),
    )


def images_rgb(files: DataFrame) -> DataFrame:
    """Valid images as ``path, width, height, channels, rgb`` (3 values per pixel)."""
    d = files.select("path", RGB(F.col("content")).alias("d"))
    return d.where(F.col("d.width").isNotNull()).select(
        "path", F.col("d.width").alias("width"), F.col("d.height").alias("height"),
        F.col("d.channels").alias("channels"), F.col("d.rgb").alias("rgb"),
    )

"""Build small PNG files for tests (Pillow is not needed)."""

import struct
import zlib

import numpy as np


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _filter_row(ftype: int, row: np.ndarray, prior: np.ndarray, bpp: int) -> bytes:
    r = row.astype(int)
    p = prior.astype(int)
    out = []
    for i in range(len(r)):
        left = r[i - bpp] if i >= bpp else 0
        up = p[i]
        upleft = p[i - bpp] if i >= bpp else 0
        pred = [0, left, up, (left + up) // 2, _paeth(left, up, upleft)][ftype]
        out.append((r[i] - pred) % 256)
    return bytes([ftype]) + bytes(out)


def make_png(pixels: np.ndarray, color_type: int, filters=None) -> bytes:
    """``pixels`` is height x width x samples (uint8); rows use the given filter types (cycled)."""
    h, w = pixels.shape[:2]
    samples = pixels.shape[2] if pixels.ndim == 3 else 1
    flat = pixels.reshape(h, w * samples)
    filters = filters or [0]
    raw = b""
    prior = np.zeros(w * samples, dtype=np.uint8)
    for y in range(h):
        raw += _filter_row(filters[y % len(filters)], flat[y], prior, samples)
        prior = flat[y]
    ihdr = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")

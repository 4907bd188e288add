"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS, KNOWN_WORDS = 5, 400_000
MIX, FINISH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: By byte: whether it is ASCII white space, and a random number, the same for A to Z as for a to z.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([byte]).lower()) for byte in range(256)], dtype=np.uint64)


class WordHashes(dict):
    """Hashes by word; a new word is hashed when it is first looked up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split() if text else []


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order, from the words' own; runs of 1, 2, 4 and so on words are put together."""
    count = len(values) - size + 1
    grams, run, factor, done = np.full(count, size, dtype=np.uint64), values, MIX, 0
    for power in range(size.bit_length()):
        if size >> power & 1:
            grams = grams * factor + run[done:done + count]
            done += 1 << power
        if size >> power > 1:
            run = run[:-(1 << power)] * factor + run[1 << power:]
            factor = np.multiply(factor, factor, dtype=np.uint64)
    grams ^= grams >> np.uint64(32)
    grams *= FINISH
    return grams ^ (grams >> np.uint64(32))


def word_grams(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; a shorter text is one run."""
    values = np.fromiter(map(HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    return run_hashes(values, min(size, len(values))) if len(values) else values


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, one text after the other, and where each text's words begin and the last one's end.

    The words are those of ``split_words``.  A hash is the sum of numbers for the
    letters and their places; these aren't the hashes that ``word_grams`` starts from.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds, inside = bounds - bounds[0], ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = inside[begins]
    letters, starts, first = data[inside], np.flatnonzero(first[inside]), np.flatnonzero(first)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    sizes = np.diff(starts, append=len(letters))
    factors = np.cumprod(np.full(sizes.max(), MIX))
    hashes = np.add.reduceat(LETTERS[letters] * factors[np.arange(len(letters)) - np.repeat(starts, sizes)], starts)
    return (hashes ^ (hashes >> np.uint64(32))) * FINISH, np.searchsorted(first, bounds)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of a text in ascending order; none if it has no words."""
    return np.unique(word_grams(split_words(text), SHINGLE_WORDS))

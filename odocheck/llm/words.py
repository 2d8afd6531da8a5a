"""Words of whole texts as 64-bit hashes, computed for many texts at once in NumPy.

A word is a maximal run of bytes other than space and tab to carriage return;
A-Z count as a-z.  UTF-8 never uses those bytes inside a longer character, so
splitting bytes and splitting characters give the same words.  A word's hash is
a polynomial of random values of its bytes modulo 2^64, scrambled afterwards:
equal words have equal hashes, and two different words among ten million
collide with a probability of about 10^-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The words the jobs count, as a regular expression for Spark's functions.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes hashed at once, so that the working arrays stay in cache and memory.
CHUNK_BYTES = 1 << 20
#: Bytes of the texts whose shingles a task holds at once, unless one text has more.
PIECE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(20250301).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_VALUES[_SEPARATORS] = 0
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table so far is kept."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in a row, and where each starts and the last ends; NULL is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def in_pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in stretches of bounded size, each with the position of its first text."""
    offsets = text_bytes(texts)[1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def _word_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where words start: behind a separator or at the begin of a text."""
    gap = _SEPARATORS[data]
    start = ~gap
    start[1:] &= gap[:-1]
    inside = begins[begins < len(data)]
    start[inside] = ~gap[inside]
    return np.flatnonzero(start)


def _chunk_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The end of the chunk that begins at a byte: behind a separator or at a text's end, so that no word is cut."""
    size = CHUNK_BYTES
    while at + size < len(data):
        gaps = np.flatnonzero(_SEPARATORS[data[at:at + size]])
        text_end = int(offsets[np.searchsorted(offsets, at + size, "right") - 1])
        end = max(at + int(gaps[-1]) + 1 if len(gaps) else at, text_end)
        if end > at:
            return end
        size *= 2
    return len(data)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in a row, and where each text's words start and the last end."""
    data, offsets = text_bytes(texts)
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = _chunk_end(data, offsets, at)
        piece = data[at:end]
        first, last = np.searchsorted(offsets, [at, end])
        starts = _word_starts(piece, offsets[first:last] - at)
        if len(starts):
            sums = np.add.reduceat(_VALUES[piece] * _powers_of(_BASE, len(piece))[:len(piece)], starts)
            hashes.append(scramble(sums * _powers_of(_INVERSE, len(piece))[starts]))
            places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every run of ``size`` words within a text, and where each text's runs start and the last end.

    A text with fewer words has one run, of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    ends = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    first = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], runs)
    factor, total = 1, np.zeros(len(first), np.uint64)
    short = np.repeat(counts < size, runs)
    left = np.repeat(counts, runs)
    for k in range(size):
        factor = factor * _BASE % (1 << 64)
        word = padded[first + k]
        if short.any():
            word = np.where(short & (k >= left), np.uint64(0), word)
        total += word * np.uint64(factor)
    return scramble(total), ends

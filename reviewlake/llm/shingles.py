"""Vectorised hashing of words and word shingles over Arrow string columns.

Words are runs of characters other than ASCII white space; A-Z count as a-z.
A shingle is ``width`` consecutive words. A text of fewer words has one shingle,
its whole word sequence; a null text or one without words has none. All hashes
are 64-bit and depend on the words alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes, which bounds the working
# memory; one longer text is hashed in one piece.
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """The words of a run of texts: ``hashes`` of all words in order; text ``i``
    holds words ``offsets[i]`` to ``offsets[i + 1]``. ``first`` is the place of
    the run's first text in its column; ``starts`` and ``ends`` are byte places
    of each word within ``data``, and ``bounds`` those of the texts."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the byte base and its inverse, computed once per process and
    extended when a longer text comes."""

    up = _powers(_BASE, 0)
    down = _powers(_INVERSE, 0)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > 4 * BLOCK_BYTES:
            return _powers(_BASE, n), _powers(_INVERSE, n)
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return cls.up, cls.down


def _hash_words(first: int, data: np.ndarray, bounds: np.ndarray) -> Words:
    n = len(data)
    solid = np.zeros(n + 2, dtype=np.int8)
    solid[1:-1] = ~_SPACE[data]
    step = np.diff(solid)
    begins, stops = step == 1, step == -1
    # A text's end also ends its last word.
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    joined = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    up, down = _Powers.of(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(first, hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def words_of(texts: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Hash the words of a column of texts, a bounded run of texts at a time."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    done = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, ends, data = chunk.buffers()
        bounds = np.frombuffer(ends, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, side="right")) - 1
            to = min(max(to, at + 1), len(chunk))
            yield _hash_words(done + at, raw[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
            at = to
        done += len(chunk)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of the shingles of each text, in text order, repeats
    included."""
    counts = np.diff(words.offsets)
    n_out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n_out)])
    total = int(offsets[-1])
    if not total:
        return np.zeros(0, np.uint64), offsets
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    text = np.repeat(np.arange(len(counts)), n_out)
    at = words.offsets[text] + np.arange(total) - offsets[text]
    out = np.zeros(total, np.uint64)
    end = words.offsets[text + 1]
    for i in range(width):
        out *= _WORD_BASE
        out += np.where(at + i < end, padded[at + i], np.uint64(0))
    return mixed(out), offsets


def distinct_per_text(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of hashes, ascending, with the offsets of the sets."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(offsets)))

"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space (``\\x20``, ``\\x09``-``\\x0D``), which is how
``bytes.split`` cuts. A batch of texts becomes one array of word hashes plus the offset at which
each text starts, so windows are hashed for the whole batch in a few array operations.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def batches(texts: list[bytes], limit: int = 1 << 24):
    """Index ranges of consecutive texts with about ``limit`` bytes together, to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def hash_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the offset of each text's first word (with a last end)."""
    offsets = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=offsets[1:])
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, offsets[-1]), offsets


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjoining (or overlapping) stretches from their hashes; order matters."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + ((right << np.uint64(31)) | (right >> np.uint64(33)))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` items, found by doubling the window length.

    The result has ``len(hashes) - length + 1`` items; the caller leaves out windows that cross
    from one text into the next.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    size = 1
    while 2 * size <= length:
        hashes = combine(hashes[:-size], hashes[size:])
        size *= 2
    return combine(hashes[: len(hashes) - (length - size)], hashes[length - size :]) if size < length else hashes


def inside(offsets: np.ndarray, length: int) -> np.ndarray:
    """True for each window start whose ``length`` items lie within one text."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    return left[: max(0, offsets[-1] - length + 1)] >= length


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """True for each of ``total`` positions inside a window of ``length`` that begins at a start."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:-1]) > 0


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def anchors(grams: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """For each window start the hash of its anchor: the smallest of the ``width`` grams inside it.

    Equal windows have equal anchors wherever they stand, so comparing anchors, of which there are
    few, finds every window that can be repeated. ``valid`` marks the windows that count.
    """
    return sliding(grams, width, np.minimum)[valid]

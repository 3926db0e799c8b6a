"""Hashes of the words of many texts at once, straight from Arrow's string buffers.

A worker never builds a Python string per word: a batch of texts is one byte
array, words are runs of bytes of one class, and a word's hash is a difference
of prefix sums of a polynomial over its bytes. Memory follows the slice size,
not the batch or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quotelake.llm.memory import hold

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Whitespace-separated words: every other byte belongs to a word.
SPACED = np.ones(256, np.uint8)
SPACED[[9, 10, 11, 12, 13, 32]] = 0

#: Letters, digits and non-ASCII bytes form words; punctuation forms tokens of its own.
LETTERS = np.full(256, 2, np.uint8)
LETTERS[:33] = 0
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

SAME_CASE = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[65:91] += np.uint64(32)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``size``."""
    size = max(SLICE_BYTES, 1 << (size - 1).bit_length())
    if size not in _powers:
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers.clear()
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and its n + 1 offsets; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets.astype(np.int64)


def slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; a longer text stands alone."""
    if not len(texts):
        return
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def word_hashes(
    texts: pa.Array, classes: np.ndarray = SPACED, letters: np.ndarray = SAME_CASE
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and n + 1 offsets of each text's words among them.

    Whole texts are read, in slices cut where a word ends, so a text of any
    length needs memory for its hashes only.
    """
    hold("words", _powers.clear)
    data, offsets = text_buffer(texts)
    first, last = int(offsets[0]), int(offsets[-1])
    hashes, places = [], []
    at, width = first, SLICE_BYTES
    while at < last:
        end = min(at + width, last)
        part = data[at:end]
        kind = classes[part]
        change = np.empty(len(part), bool)
        change[0] = True
        np.not_equal(kind[1:], kind[:-1], out=change[1:])
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        change[inner] = True
        starts = np.flatnonzero(change)
        if end < last:
            if len(starts) == 1:  # one run fills the slice: take a longer one
                width *= 2
                continue
            end = at + int(starts[-1])
            part, starts = part[: starts[-1]], starts[:-1]
        powers, inverses = _power_tables(len(part))
        sums = np.cumsum(letters[part] * powers[: len(part)], dtype=np.uint64)
        stops = np.append(starts[1:], len(part))
        value = sums[stops - 1]
        value[1:] -= sums[starts[1:] - 1]
        value *= inverses[starts]
        wanted = kind[starts] > 0
        hashes.append(mix(value[wanted]))
        places.append(starts[wanted] + at)
        at, width = end, SLICE_BYTES
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)

"""Word shingles of whole texts as 64-bit numbers, for many texts at a time.

Words are maximal runs of characters other than ASCII white space, with A-Z
lower-cased.  All steps are numpy operations over the UTF-8 bytes of a slice of
an Arrow string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one go; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes in slices of whole texts: (bytes, start of each text and the end).  Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number per word, and how many words each text has."""
    n = len(at) - 1
    inside = ~_IS_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    word = np.cumsum(first) - 1
    place = np.arange(len(raw)) - starts[np.maximum(word, 0)]
    place[: starts[0]] = 0
    value = np.where(inside, (_LOWER[raw] + np.uint64(1)) * _powers(int(place.max()) + 1)[place], np.uint64(0))
    counts = np.searchsorted(starts, at[1:]) - np.searchsorted(starts, at[:-1])
    return mix(np.add.reduceat(value, starts)), counts


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of (distinct shingles of all texts in ascending order per text, set sizes).

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for raw, at in text_slices(texts):
        h, counts = word_hashes(raw, at)
        ends = np.cumsum(counts)
        text = np.repeat(np.arange(len(counts)), counts)
        left = np.repeat(ends, counts) - np.arange(len(h))  # words from here to the end of the text
        value = np.zeros(len(h), np.uint64)
        for k in range(words):
            ahead = np.zeros(len(h), np.uint64)
            if k < len(h):
                ahead[: len(h) - k] = h[k:]
            value = np.where(left > k, mix(value + ahead + np.uint64(k + 1)), value)
        short = np.repeat(counts < words, counts)
        is_first = left == np.repeat(counts, counts)
        use = np.where(short, is_first, left >= words)
        value, text = value[use], text[use]
        order = np.lexsort((value, text))
        value, text = value[order], text[order]
        fresh = np.ones(len(value), bool)
        fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        yield value[fresh], np.bincount(text[fresh], minlength=len(counts))

"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and the controls 0x09 to 0x0D, unless the
caller names other bytes that words are made of; A to Z are lower-cased first.  The functions work on the UTF-8 bytes of an
Arrow string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes; one text is never cut.
BLOCK_BYTES = 1 << 17

_BYTE_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Words of the texts ``first .. first + len(counts)`` of a column."""

    first: int
    counts: np.ndarray  # words per text
    hashes: np.ndarray  # uint64, all words in order
    data: np.ndarray  # the bytes of the texts
    starts: np.ndarray  # where each word begins in them
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Word positions where each text begins, and the end of the last."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)

SOLID = np.ones(256, bool)
SOLID[[0x20, *range(0x09, 0x0E)]] = False


def byte_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: first text, its bytes, text offsets in them.

    Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_blocks(texts: pa.Array, inside: np.ndarray = SOLID) -> Iterator[Block]:
    """Hash every word of a string column, block by block.

    ``inside`` tells for each of the 256 bytes whether words are made of it.
    """
    for first, data, offsets in byte_blocks(texts):
        # Only a text longer than a block needs tables of its own, and drops them again.
        fits = len(data) < len(_TABLES[0])
        powers, inverses = _TABLES if fits else (_powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1))
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = inside[data]
        begins = solid[1:] & ~solid[:-1]
        # A text's first byte begins a word even if the text before ends in one.
        edges = offsets[1:-1]
        joined = edges[solid[edges] & solid[edges + 1]]
        begins[joined] = True
        starts = np.flatnonzero(begins[:-1])
        ends = solid[:-1] & ~solid[1:]
        ends[joined] = True
        ends = np.flatnonzero(ends)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
        counts = np.diff(np.searchsorted(starts, offsets))
        yield Block(first, counts, hashes, data, starts, ends)


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """Parts of UTF-8 bytes, which may overlap, as strings."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    chosen = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chosen))


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text with fewer words has one run, its whole word sequence; a text
    without words has none.
    """
    words, bounds = block.hashes, block.bounds
    counts = np.where(block.counts >= size, block.counts - size + 1, np.minimum(block.counts, 1))
    runs = np.zeros(len(words), np.uint64)
    for i in range(min(size, len(words))):
        runs[:len(words) - i] = runs[:len(words) - i] * np.uint64(_BASE) + words[i:]
    runs = mixed(runs)
    inside = np.ones(len(words), bool)
    for i in range(1, size):  # the last size - 1 words of a text begin no run
        inside[(bounds[1:] - i)[block.counts >= i]] = False
    short = np.flatnonzero((block.counts > 0) & (block.counts < size))
    for text in short:
        start = bounds[text]
        run = block.counts[text:text + 1].astype(np.uint64)
        for at in range(start, bounds[text + 1]):
            run = mixed(run * np.uint64(_BASE) + words[at:at + 1])
        runs[start], inside[start] = run[0], True
    return runs[inside], counts


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending within the text, and their number."""
    runs, counts = shingles(block, size)
    ends = np.concatenate(([0], np.cumsum(counts)))
    for start, end in zip(ends[:-1], ends[1:]):
        runs[start:end].sort()
    fresh = np.ones(len(runs), bool)
    fresh[1:] = runs[1:] != runs[:-1]
    fresh[ends[:-1][counts > 0]] = True
    text = np.repeat(np.arange(len(counts)), counts)
    return runs[fresh], np.bincount(text[fresh], minlength=len(counts))

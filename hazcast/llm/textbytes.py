"""Vectorised text helpers for Arrow batches: blocks, words, shingles, hashes.

A text is handled as its UTF-8 bytes. A *word* is a maximal run of ASCII
letters and digits and of characters beyond ASCII, except Latin-1 symbols
and general punctuation (non-breaking spaces, dashes, curly quotes), which
separate words like ASCII punctuation does. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE, WORD, SYMBOL = 0, 1, 2
BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256)
_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[(_BYTES <= 32) | (_BYTES == 127)] = SPACE
_KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = WORD
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# An odd multiplier has an inverse modulo 2**64, so a slice of a prefix sum
# can be shifted back to its own start.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Rows first..last-1 of a column: their bytes and where each row starts."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash and byte range of each word, and where each row's words start."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole rows of about max_bytes.

    A longer text is a block of its own. Null rows count as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, content = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset:column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield Block(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def lowered(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters and accented Latin-1 letters."""
    out = _LOWER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = lead[(data[lead] >= 0x80) & (data[lead] <= 0x9E) & (data[lead] != 0x97)]
    out[upper] += 0x20
    return out


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """SPACE, WORD or SYMBOL for each byte."""
    kinds = _KIND[data]
    latin = np.flatnonzero(data[:-1] == 0xC2)
    mark = np.where(data[latin + 1] == 0xA0, SPACE, SYMBOL)
    kinds[latin] = mark
    kinds[latin + 1] = mark
    general = np.flatnonzero(data[:-2] == 0xE2)
    general = general[(data[general + 1] == 0x80) | (data[general + 1] == 0x81)]
    for k in range(3):
        kinds[general + k] = SYMBOL
    return kinds


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, equal for equal content anywhere."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def words_of(block: Block, symbols: bool = False, lower: bool = True) -> Words:
    """Words of every row; with symbols, runs of symbols are words as well."""
    data = lowered(block.data) if lower else block.data
    kinds = byte_kinds(block.data)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(block.offsets), np.int64))
    edge = np.empty(len(kinds) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:-1])
    edge[block.offsets] = True
    cuts = np.flatnonzero(edge)
    kept = kinds[cuts[:-1]] != SPACE if symbols else kinds[cuts[:-1]] == WORD
    starts, ends = cuts[:-1][kept], cuts[1:][kept]
    return Words(range_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, block.offsets))


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and where each row's begin.

    A row of fewer words has one shingle of all its words; a row without
    words has none.
    """
    hashes, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    numbers = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(numbers)))
    factors = np.array([pow(_BASE, k + 1, 1 << 64) for k in range(size)], np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        sums += padded[k:k + len(hashes)] * factors[k]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[offsets[row]:offsets[row + 1]]
        sums[offsets[row]] = np.sum(own * factors[:len(own)]) ^ np.uint64(len(own))
    begins = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], numbers)
    return mixed(sums[begins]), out_offsets


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row's values; 0 for a row without any."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each place on; none for the last places."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return (sums[size:] - sums[:-size]) * _power_table(_BASE_INVERSE, len(data) + 1)[:len(data) + 1 - size]

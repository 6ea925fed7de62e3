"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes that ``FOLD`` does not map to zero: digits, ASCII
letters (folded to lower case) and every byte of a non-ASCII character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

FOLD = np.zeros(256, np.uint8)
FOLD[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLD[128:] = np.arange(128, 256)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """The words of some consecutive texts.

    data: the texts' bytes, end to end; first: index of the first text in its
    column; bounds: where each text starts in ``data``, then the end;
    start, end: byte range of each word; text: its text, from 0; hashes.
    """

    data: np.ndarray
    first: int
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that each bit depends on all."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd 64-bit base."""
    out = np.full(max(n, 1), _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def rank_in_group(starts: np.ndarray, total: int) -> np.ndarray:
    """For groups that start at ``starts``, each item's place in its group."""
    return np.arange(total) - np.repeat(starts, np.diff(np.append(starts, total)))


def sequence_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash of each group of consecutive values, which depends on their order."""
    if not len(starts):
        return np.empty(0, np.uint64)
    place = rank_in_group(starts, len(values))
    return mixed(np.add.reduceat(values * powers(int(place.max()) + 1)[place], starts))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def words_of(column: pa.Array, fold: np.ndarray = FOLD) -> Iterator[Words]:
    """Split a text column into words, about a megabyte of text at a time.

    Every text falls whole into one piece; a longer text makes a longer piece.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _split(data[offsets[first]:offsets[last]], first, offsets[first:last + 1] - offsets[first], fold)
        first = last


def _split(data: np.ndarray, first: int, bounds: np.ndarray, fold: np.ndarray) -> Words:
    folded = fold[data]
    inside = folded != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    return Words(data, first, bounds, start, end, text, _byte_hashes(folded, start, end))


def _byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of non-zero bytes, taken eight at a time."""
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    hashes, at = np.zeros(len(start), np.uint64), np.arange(len(start))
    while len(at):
        left = end[at] - start[at]
        spare = (64 - 8 * np.minimum(left, 8)).astype(np.uint64)
        hashes[at] = mixed((hashes[at] + (eights[start[at]] << spare >> spare)) * _BASE)
        more = left > 8
        at, start = at[more], start + 8
    return hashes


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of ``width`` consecutive words of one text, with the index of their first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, power in enumerate(powers(width)):
        total += hashes[k:k + n] * power
    at = np.flatnonzero(text[:n] == text[width - 1:])
    return mixed(total[at]), at


_LANE = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of consecutive hashes, how many of them have each of the 64 bits set.

    Eight byte-wide counters share a 64-bit sum, so at most 255 hashes are
    summed before the counters are widened.
    """
    if not len(starts):
        return np.empty((0, 64), np.int64)
    sizes = np.diff(np.append(starts, len(hashes)))
    pieces = -(-sizes // 255)
    first = np.append(0, np.cumsum(pieces)[:-1])
    cuts = np.repeat(starts, pieces) + 255 * rank_in_group(first, int(pieces.sum()))
    lanes = np.stack([np.add.reduceat((hashes >> np.uint64(k)) & _LANE, cuts) for k in range(8)], axis=1)
    # byte j of lane k counts bit 8 * j + k
    counts = lanes.view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1).reshape(-1, 64)
    return np.add.reduceat(counts.astype(np.int64), first, axis=0)


def bit_majority(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of consecutive hashes, the 64 bits that are set in over half of them."""
    sizes = np.diff(np.append(starts, len(hashes)))
    return packed(2 * bit_counts(hashes, starts) > sizes[:, None])


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 64 booleans as numbers, the first one as the lowest bit."""
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()

"""Vectorised word splitting and hashing over Arrow batches of texts.

Words are maximal runs of characters other than the six ASCII white-space characters, with
the letters A to Z lower-cased where a function says so. All work is done on the UTF-8 bytes
of many texts at once with numpy, in blocks of bounded size, so no Python code runs per word.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15  # odd base of the rolling hash


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), differently for each seed."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 7)
_LOWER_CODES = _BYTE_CODES[LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions up to ``n``."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Texts(NamedTuple):
    """A block of texts: their bytes end to end, and where each begins (one more offset than texts)."""
    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte bounds, and for each text the index of its first word (one more than texts)."""
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of a column in blocks of about ``block_bytes``; a longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def find_words(texts: Texts, is_gap: np.ndarray = IS_SPACE) -> Words:
    """Bounds of all words of a block; no word spans two texts. ``is_gap`` tells which bytes part words."""
    n = len(texts.data)
    ink = ~is_gap[texts.data]
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = ink[:-1], ink[1:]
    start = np.flatnonzero(ink & (~before | cut[:-1]))
    end = np.flatnonzero(ink & (~after | cut[1:])) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans: equal spans get equal hashes wherever they stand."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within each text, and each text's first window.

    Texts with fewer words have no window here.
    """
    total = max(len(words) - size + 1, 0)
    out = np.zeros(total, np.uint64)
    for k in range(size):
        out = mix(out + words[k:k + total], k + 1)
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    index = np.repeat(offsets[:-1] - firsts[:-1], counts) + np.arange(firsts[-1])
    return out[index], firsts


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's first one.

    A text with fewer than ``size`` words has its whole sequence as its only shingle; one
    without words has none.
    """
    shingles, firsts = window_hashes(words, offsets, size)
    counts, n_words = np.diff(firsts), np.diff(offsets)
    parts, sizes = [], np.zeros(len(counts), np.int64)
    for t in range(len(counts)):
        if counts[t] or not n_words[t]:
            own = np.unique(shingles[firsts[t]:firsts[t + 1]])
        else:
            own = _fold(words[offsets[t]:offsets[t + 1]])
        parts.append(own)
        sizes[t] = len(own)
    return (np.concatenate(parts) if parts else shingles), np.concatenate([[0], np.cumsum(sizes)])


def _fold(words: np.ndarray) -> np.ndarray:
    """One hash of a whole word sequence."""
    out = np.full(1, len(words), np.uint64)
    for k in range(len(words)):
        out = mix(out + words[k:k + 1], 99)
    return out


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[offsets])

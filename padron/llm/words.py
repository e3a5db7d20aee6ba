"""Words and word-window hashes of whole Arrow text columns, in numpy.

Operators that look at every word of a corpus run inside Spark tasks on Arrow batches. These helpers
find word bounds and 64-bit hashes for a batch at once, in blocks of bounded size, so memory follows
the block and not the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes; a longer text is taken alone.
GROUP_BYTES = 1_000_000
# Positions hashed at once; it only bounds temporary arrays.
BLOCK = 1 << 18
# Longer spans of bytes are hashed by BLAKE2, as some patterned texts of 1,024 letters and more have equal
# Rabin-Karp hashes modulo 2**64, whatever the base.
ROLLING_BYTES = 64

WHITE_SPACE = b" \t\n\r\x0b\x0c"


def byte_class(members: bytes, inverse: bool = False) -> np.ndarray:
    """A 256-entry truth table of the given bytes (``inverse``: of all others)."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return ~table if inverse else table


def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit code per byte; ``fold_case`` gives A-Z the codes of a-z."""
    codes = np.random.default_rng(20240517).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


class TextGroup(NamedTuple):
    """Some consecutive texts of a column: their bytes and each text's start and end in them."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Words of a text group: bounds in its bytes, hashes, and each text's first and end word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[TextGroup]:
    """The column's texts in order, in groups of at most ``group_bytes``; a null has no bytes."""
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    offsets = offsets.astype(np.int64)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + group_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        base = offsets[first]
        yield TextGroup(first, data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    if base not in known or len(known[base]) < n:
        steps = np.full(max(n, BLOCK + 1), base, dtype=np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that all result bits depend on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]`` modulo 2**64, from prefix sums.

    ``starts`` and ``ends`` ascend. With ``codes``, the values are bytes, ``codes[value]`` stands for each,
    and spans of over ``ROLLING_BYTES`` are hashed by BLAKE2. A span's hash depends on its content alone: prefix sums are weighted by powers of an odd base, and the
    power of the span's start is divided out by the inverse base.
    """
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 2**64)
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(int(np.searchsorted(ends, low + BLOCK, side="right")), i + 1)
        high = int(ends[j - 1])
        part = values[low:high] if codes is None else codes[values[low:high]]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(part * _powers(base, high - low)[: high - low], out=sums[1:])
        s = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[s]) * _powers(inverse, high - low + 1)[s]
        i = j
    out = mix(out)
    if codes is not None and len(long := np.flatnonzero(ends - starts > ROLLING_BYTES)):
        same = np.unique(codes, return_inverse=True)[1].astype(np.uint8)
        for k in long.tolist():
            content = same[values[starts[k] : ends[k]]].tobytes()
            out[k] = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little")
    return out


def words_of(group: TextGroup, is_word: np.ndarray, codes: np.ndarray) -> Words:
    """Every maximal run of bytes in ``is_word``, never across texts."""
    inside = is_word[group.data]
    filled = group.ends > group.starts
    heads = group.starts[filled]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = group.ends[filled] - 1
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(
        starts, ends, rolling_hashes(group.data, starts, ends, codes),
        np.searchsorted(starts, group.starts), np.searchsorted(starts, group.ends),
    )


def window_starts(first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, text) of every run of ``length`` consecutive words within one text."""
    counts = np.maximum(last - first - length + 1, 0)
    text = np.repeat(np.arange(len(first)), counts)
    skipped = np.repeat(first - (np.cumsum(counts) - counts), counts)
    return np.arange(len(text)) + skipped, text


def covered(n_words: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``length`` words from one of ``starts``."""
    edges = np.zeros(n_words + 1, dtype=np.int32)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, np.minimum(starts + length, n_words), 1)
    return np.cumsum(edges[:-1]) > 0


def word_blocks(text: bytes, block_bytes: int = 1 << 22) -> Iterator[list[bytes]]:
    """A text's white-space separated words, in lists that each come from a bounded part of it."""
    at = 0
    while at < len(text):
        end = at + block_bytes
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        yield text[at:end].split()
        at = end

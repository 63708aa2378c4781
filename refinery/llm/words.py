"""Word and n-gram hashes of a text, computed over its UTF-8 bytes with numpy.

A hash depends on nothing but the bytes, so every task and every retry agrees.
"""

from __future__ import annotations

import numpy as np

#: ASCII space and the controls tab to carriage return part words; every other byte belongs to one.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII that is neither a letter nor a digit parts words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(4096, 1 << int(n).bit_length())
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        have = _powers[base] = tuple(both)
    return have[0][:n], have[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(data: bytes, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start byte, end byte (exclusive) and 64-bit hash of each word."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(separators[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(BYTE_BASE, len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * down[starts])


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = WORD_BASES[0]) -> np.ndarray:
    """The hash of the words from each start up to its end (exclusive)."""
    up, down = powers(base, len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def ngram_hashes(words: np.ndarray, n: int, base: int = WORD_BASES[0]) -> np.ndarray:
    """The hash of each run of ``n`` words; empty if there are fewer."""
    starts = np.arange(max(0, len(words) - n + 1))
    return span_hashes(words, starts, starts + n, base)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values

"""Texts as numpy arrays: code points, word spans and 64-bit hashes of words.

These run inside Spark tasks, one text at a time, so memory follows the
longest text and not the table.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)


def code_points(text: str) -> np.ndarray:
    """The text's code points as 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@lru_cache(1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(1)
def word_characters() -> np.ndarray:
    """For every code point, whether it belongs to a word: letters, digits and the underscore."""
    table = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)
    table[ord("_")] = True
    return table


@lru_cache(1)
def blanks() -> np.ndarray:
    """For every code point, whether it is a space or one of the controls from tab to carriage return."""
    table = np.zeros(0x110000, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


@lru_cache(1)
def white_space() -> np.ndarray:
    """For every code point, whether it is white space of any script."""
    return np.fromiter((chr(c).isspace() for c in range(0x110000)), bool, 0x110000)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least `length` of them."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        steps = np.full(max(1 << 16, 1 << (length - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 1 << 22:
            _powers[base] = known
    return known


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters of each span; equal strings get equal hashes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    terms = mix(codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(codes))[: len(codes)]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(codes))[starts])


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words of a text, in order."""
    codes = code_points(text.lower())
    return span_hashes(codes, *spans(word_characters()[codes]))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` neighbouring values; one of all values if there are fewer, none if there are none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k : k + len(total)]
    return mix(total + np.uint64(size))

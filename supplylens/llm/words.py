"""Word and shingle hashes of a text, computed with numpy over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(separators: bytes) -> np.ndarray:
    """Maps each byte to itself, A-Z to lower case and ``separators`` (and NUL) to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b"\t\n\x0b\x0c\r ")
#: Byte NUL stands for itself there, so it gets a code that no UTF-8 text holds.
SPACED[0] = 0xFF
#: Words are runs of letters, digits and non-ASCII characters.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(2 * n, 1 << 16) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def word_hashes(text: str | None, table: np.ndarray = SPACED, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of each word, and the words' first and end bytes in the UTF-8 text.

    For each length in ``heads`` follows a hash of the words' first so many bytes.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    code = table[data]
    bounds = np.flatnonzero(np.diff(np.concatenate(([False], code != 0, [False])).astype(np.int8)))
    starts, ends = bounds[::2], bounds[1::2]
    up, down = _power(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code * up[: len(data)], out=total[1:])
    stops = (ends, *(np.minimum(ends, starts + n) for n in heads))
    whole, *parts = (mix((total[stop] - total[starts]) * down[starts]) for stop in stops)
    return whole, starts, ends, *parts


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words; with fewer words, one of the whole sequence."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, none for fewer; for wide runs, this takes fewer steps than shingles."""
    out, have = words, 1
    while have < width:
        step = min(have, width - have)
        out = mix(out[: max(len(out) - step, 0)] * np.uint64(_BASE) + out[step:])
        have += step
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out

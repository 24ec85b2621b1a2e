"""CRC-32C of many byte strings at once, in numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

_WIDTH = 64


def _step(states: np.ndarray, table: np.ndarray) -> np.ndarray:
    """States after one more zero byte."""
    return table[states & 0xFF] ^ (states >> 8)


def _through(tables: np.ndarray, states: np.ndarray) -> np.ndarray:
    """States after the zero bytes that ``tables`` stands for, one table for each byte of a state."""
    return tables[0][states & 0xFF] ^ tables[1][states >> 8 & 0xFF] ^ tables[2][states >> 16 & 0xFF] ^ tables[3][states >> 24]


@cache
def _tables() -> tuple[np.ndarray, list[np.ndarray], int]:
    """Tables for 4 zero bytes and for 1, 2, 4 ... blocks of them, and the state that 4 bytes turn into all ones."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    four = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    block = four.copy()
    for i in range(_WIDTH):
        block = _step(block, table)
        four = block if i == 3 else four
    blocks = [block]
    for _ in range(40):
        blocks.append(np.stack([_through(blocks[-1], part) for part in blocks[-1]]))
    start = 0xFFFFFFFF
    for _ in range(4):
        at = int(np.flatnonzero(table >> 24 == start >> 24)[0])
        start = ((start ^ int(table[at])) << 8 | at) & 0xFFFFFFFF
    return four, blocks, start


def crc32c(parts: list[bytes]) -> np.ndarray:
    """The CRC-32C of each part.

    Each part is padded in front to whole blocks, which are summed side by side. A block's sum
    is then carried over the blocks behind it, and a part's blocks are combined.
    """
    if not parts:
        return np.zeros(0, np.uint32)
    four, blocks, start = _tables()
    rows = np.array([(len(p) + 4 + _WIDTH - 1) // _WIDTH for p in parts])
    ends = np.cumsum(rows)
    data = np.zeros(ends[-1] * _WIDTH, np.uint8)
    lead = np.frombuffer(start.to_bytes(4, "little"), np.uint8)
    for part, end in zip(parts, ends * _WIDTH):
        first = end - len(part)
        data[first:end] = np.frombuffer(part, np.uint8)
        data[first - 4 : first] = lead
    words = data.view("<u4").reshape(-1, _WIDTH // 4)
    sums = np.zeros(len(words), np.uint32)
    for i in range(_WIDTH // 4):
        sums = _through(four, sums ^ words[:, i])
    behind = np.repeat(ends, rows) - 1 - np.arange(ends[-1])
    for bit, tables in enumerate(blocks[: int(behind.max()).bit_length()]):
        chosen = np.flatnonzero(behind >> bit & 1)
        sums[chosen] = _through(tables, sums[chosen])
    return np.bitwise_xor.reduceat(sums, ends - rows) ^ np.uint32(0xFFFFFFFF)


def masked_crc32c(parts: list[bytes]) -> np.ndarray:
    """Rotated and shifted sums, so that data which holds its own sums is still checked well."""
    sums = crc32c(parts)
    return (sums >> 15 | sums << 17) + np.uint32(0xA282EAD8)

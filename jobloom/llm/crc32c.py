"""Vectorized CRC-32C for batches of byte strings.

Because a CRC is linear, each string can be split into blocks that are checksummed in parallel. Each
block's CRC is then shifted past the remaining bytes as if they were zeros.
"""

from collections.abc import Sequence

import numpy as np

from jobloom.llm.arrays import lengths_to_offsets

# The reflected Castagnoli polynomial and the masking constant used by TFRecord and LevelDB.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_BLOCK_BYTES = 64


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    block_counts = lengths // _BLOCK_BYTES + 1
    # Left-padding is safe because leading zeros leave a zero register unchanged.
    widths = (block_counts * _BLOCK_BYTES).tolist()
    padded = b"".join(
        [string.rjust(width, b"\0") for string, width in zip(strings, widths)]
    )
    registers = np.zeros(block_counts.sum(), np.uint32)
    for word in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        registers = _apply_linear_map(_ZERO_SHIFT_TABLES[2], registers ^ word)

    offsets = lengths_to_offsets(block_counts)
    trailing_blocks = (
        np.repeat(offsets[1:], block_counts) - 1 - np.arange(len(registers))
    )
    registers = _shift_by_zero_bytes(registers, trailing_blocks * _BLOCK_BYTES)
    initial = _shift_by_zero_bytes(
        np.full(len(strings), 0xFFFFFFFF, np.uint32), lengths
    )
    return ~(np.bitwise_xor.reduceat(registers, offsets[:-1]) ^ initial)


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return CRCs rotated and offset so that embedded checksums do not weaken an outer checksum."""
    checksums = crc32c(strings)
    return (checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)


def _apply_linear_map(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Apply a linear map to the registers, using one lookup table for each of their four bytes."""
    result = table[0].take(registers & 255)
    for byte_index in range(1, 4):
        result ^= table[byte_index].take((registers >> 8 * byte_index) & 255)
    return result


def _shift_by_zero_bytes(registers: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts & 2**power)
        registers[indices] = _apply_linear_map(
            _ZERO_SHIFT_TABLES[power], registers[indices]
        )
    return registers


def _build_zero_shift_tables() -> list[np.ndarray]:
    """Build :func:`_apply_linear_map` tables that shift a register by 1, 2, 4, ... zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    tables = [table]
    while len(tables) < 32:
        tables.append(_apply_linear_map(tables[-1], tables[-1]))
    return tables


_ZERO_SHIFT_TABLES = _build_zero_shift_tables()

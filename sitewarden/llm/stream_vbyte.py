"""Stream VByte (Lemire, Kurz and Rupp, 2018): a byte-aligned integer codec with lengths in separate control bytes.

Each control byte packs four 2-bit fields, low bits first, each holding one integer's byte length minus one. The data
bytes are the integers' significant bytes in little-endian order.
"""

from __future__ import annotations

import numpy as np

from sitewarden.llm.arrays import RaggedArray, concat_ranges

GROUP_SIZE = 4

# Lookup tables indexed by control byte: the four byte lengths, their sum, and which of the group's 16 bytes are stored.
LENGTH_TABLE = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
GROUP_BYTES = LENGTH_TABLE.sum(axis=1)
STORED_BYTE_MASKS = (np.arange(4) < LENGTH_TABLE[:, :, None]).reshape(
    256, 4 * GROUP_SIZE
)


def count_control_bytes(row_sizes: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each row, given its number of values."""
    return -(-row_sizes // GROUP_SIZE)


def encode(rows: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Encode each row as control bytes and data bytes. Each row's last group is zero-padded so rows can be reordered."""
    pad_positions = np.repeat(rows.offsets[1:], -rows.sizes % GROUP_SIZE)
    padded_values = np.insert(rows.values.astype("<u4", copy=False), pad_positions, 0)
    length_codes = sum(
        (padded_values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, GROUP_SIZE)
    control = RaggedArray.of_sizes(
        sum(length_codes[:, i] << 2 * i for i in range(GROUP_SIZE)),
        count_control_bytes(rows.sizes),
    )
    data = padded_values.view(np.uint8).compress(
        STORED_BYTE_MASKS.take(control.values, axis=0).ravel()
    )
    data_by_group = RaggedArray.of_sizes(data, GROUP_BYTES[control.values])
    return control, RaggedArray(data, data_by_group.offsets[control.offsets])


def decode(control: np.ndarray, data: np.ndarray, row_sizes: np.ndarray) -> RaggedArray:
    """Decode rows of the given sizes, using one table lookup per control byte to position its data bytes."""
    byte_positions = np.flatnonzero(STORED_BYTE_MASKS.take(control, axis=0))
    if len(byte_positions) != len(data):
        raise ValueError(
            f"the control bytes describe {len(byte_positions)} data bytes, but there are {len(data)}"
        )
    padded_values = np.zeros(GROUP_SIZE * len(control), "<u4")
    padded_values.view(np.uint8)[byte_positions] = data
    padding = -row_sizes % GROUP_SIZE
    return RaggedArray.of_sizes(
        np.delete(
            padded_values,
            concat_ranges(np.cumsum(row_sizes + padding) - padding, padding),
        ),
        row_sizes,
    )

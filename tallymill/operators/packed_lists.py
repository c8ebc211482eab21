"""Compact binary encoding for integer lists that are heavily replicated in a shuffle.

Values are delta-encoded and stored as zigzag varints, with seven payload bits per byte. Any list
round-trips losslessly, and sorted lists compress best.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallymill.arguments import ColumnOrName, as_column

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _PAYLOAD_BITS
_BYTE_LIMITS = np.array(
    [1 << bits for bits in range(_PAYLOAD_BITS, 64, _PAYLOAD_BITS)], np.uint64
)


def encode_varints(numbers: ColumnOrName) -> Column:
    """Encode an array of non-null integers as a single binary value."""
    return arrow_udf(pack, "binary")(as_column(numbers).cast("array<long>"))


def pack(lists: pa.Array) -> pa.Array:
    """Encode each list of 64-bit integers as a single binary value."""
    numbers = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    list_offsets = _offsets(lengths)
    deltas = np.diff(numbers, prepend=0)
    list_starts = list_offsets[:-1][lengths > 0]
    deltas[list_starts] = numbers[list_starts]
    # Zigzag encoding puts the sign in the lowest bit, so small deltas of either sign stay small.
    codes = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    byte_offsets = _offsets(1 + np.searchsorted(_BYTE_LIMITS, codes, "right"))
    data = np.empty(byte_offsets[-1], np.uint8)
    write_pos = byte_offsets[:-1]
    while len(codes):
        has_more = codes >= _CONTINUATION_BIT
        data[write_pos] = (codes % _CONTINUATION_BIT).astype(
            np.uint8
        ) + _CONTINUATION_BIT * has_more
        codes = codes[has_more] >> _PAYLOAD_BITS
        write_pos = write_pos[has_more] + 1
    buffers = [None, pa.py_buffer(byte_offsets[list_offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def decode_varints(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists, returning the flattened integers and the length of each list."""
    data = np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8)
    end_pos = np.flatnonzero(data < _CONTINUATION_BIT)
    codes = data[end_pos].astype(np.uint64)
    byte_counts = np.diff(end_pos, prepend=-1)
    for i in range(1, byte_counts.max(initial=0)):
        pending = np.flatnonzero(byte_counts > i)
        codes[pending] = (codes[pending] << _PAYLOAD_BITS) | (
            data[end_pos[pending] - i] - _CONTINUATION_BIT
        )
    prefix_sums = _offsets((codes >> 1).view(np.int64) ^ -(codes & 1).view(np.int64))
    list_offsets = np.searchsorted(
        end_pos, _offsets(pc.binary_length(values).to_numpy())
    )
    lengths = np.diff(list_offsets)
    return prefix_sums[1:] - prefix_sums[list_offsets[:-1]].repeat(lengths), lengths


def _offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets

"""Lists of whole numbers in few bytes, for shuffles that carry many of them.

A number takes seven bits a byte, the lowest first, and its last byte is below 128.
Keys are dealt into buckets by their remainder and kept in order there, so that only
the steps between them are written.
"""

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """The numbers (from 0 on) between each two of ``bounds``, by default all, as one binary."""
    left = values.astype(np.uint64)
    sizes = np.ones(len(left), np.int64)
    for bits in range(7, int(left.max()).bit_length() if len(left) else 0, 7):
        sizes += left >= np.uint64(1 << bits)
    ends = np.append(0, np.cumsum(sizes))
    data, at = np.empty(ends[-1], np.uint8), ends[:-1]
    while len(at):
        more = left > 127
        data[at] = (left & np.uint64(127)).astype(np.uint8) | (more.astype(np.uint8) << 7)
        at, left = at[more] + 1, left[more] >> np.uint64(7)
    offsets = ends[[0, len(values)] if bounds is None else bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    last = data < 128
    at = np.flatnonzero(np.append(True, last[:-1])) if len(data) else np.empty(0, np.int64)
    values, place, shift = (data[at] & 127).astype(np.uint64), np.arange(len(at)), 0
    while len(at := at[more := ~last[at]] + 1):
        place, shift = place[more], shift + 7
        values[place] |= (data[at] & 127).astype(np.uint64) << np.uint64(shift)
    return values


def deal(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Deals 64-bit keys into buckets. Returns the order that puts them by bucket and
    key, the bounds of each bucket in it, the buckets in use, and their packed keys."""
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    own = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))[order]
    by_bucket = np.argsort(own, kind="stable")
    order, own = order[by_bucket], own[by_bucket]
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(keys) else np.empty(0, np.int64)
    bounds, values = np.append(starts, len(keys)), keys[order] // np.uint64(buckets)
    steps = np.diff(values, prepend=np.uint64(0))
    steps[starts] = values[starts]
    return order, bounds, own[starts].astype(np.int64), pack(steps, bounds)


def dealt_keys(packed: bytes, bucket: int, buckets: int) -> np.ndarray:
    """The keys of one bucket in order, as unsigned numbers."""
    return np.cumsum(unpack(packed), dtype=np.uint64) * np.uint64(buckets) + np.uint64(bucket)

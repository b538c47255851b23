"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

Texts stay UTF-8 bytes: a word is a run of bytes of one class, found and hashed
with numpy over many documents at once, so no Python object is made per word.
A-Z count as a-z. Two word rules are offered: ``SPACED`` (anything but white
space) and ``ALNUM`` (ASCII letters and digits, and every non-ASCII character).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

ALNUM = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALNUM[_low:_high + 1] = True

# Text is worked on in slices of about this many bytes (one longer text is one
# slice), which bounds the memory of a task whatever its partition holds.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

_BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (a one-to-one function)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text (one more
    than there are rows). A null is an empty text."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded text size, in order."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), start + SLICE_ROWS, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, rule: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its
    first word (one more than there are texts)."""
    inside = np.append(rule[data], False)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1]
    starts[first] = inside[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, A-Z as a-z."""
    n = len(data)
    back = _power_table(pow(_BASE, -1, 2**64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * back[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE, n)[starts])


def word_hashes(column: pa.Array, rule: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column, and each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets, rule)
    return span_hashes(data, starts, ends), first


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, as ``word_hashes`` gives them."""
    data, offsets = text_bytes(pa.array(words, pa.string()))
    return span_hashes(data, offsets[:-1], offsets[1:])

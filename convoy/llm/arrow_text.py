"""Text columns as numpy bytes, and hashes of words and character n-grams.

The helpers work on whole Arrow columns or whole texts without a Python object
per word, so one core hashes tens of millions of bytes a second.  All hashes
are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20231).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES[LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BLOCK, _GROUP = 1 << 20, 1 << 17
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_rows(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each value of a string or binary column as a uint8 view, or None for null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32, len(column) + 1 + column.offset)[column.offset:] \
        if ends is not None and len(column) else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[ends[i]:ends[i + 1]] if present[i] else None


def matrix_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as one binary column."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def column_matrix(column: pa.Array | pa.ChunkedArray, dtype, width: int) -> np.ndarray:
    """A binary column without nulls, whose values have one length, as a matrix of ``width`` columns."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, width), dtype)
    size = width * np.dtype(dtype).itemsize
    start = np.frombuffer(column.buffers()[1], np.int32, column.offset + 1)[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint8)[start:start + size * len(column)].view(dtype).reshape(-1, width)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, ``n`` at least; only very long words make them grow."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def word_runs(data: np.ndarray, cuts: np.ndarray, gaps: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of bytes outside ``gaps``; runs also end at each of ``cuts``."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = gaps[data]
    first, last = ~gap[1:] & gap[:-1], gap[1:] & ~gap[:-1]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    inner = inner[~gap[inner] & ~gap[inner + 1]]
    first[inner] = last[inner] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverse = _power_tables(max(len(data) + 1, 1 << 18))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * powers[:len(data)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: np.ndarray, gaps: np.ndarray = SPACE, lower: bool = True) -> np.ndarray:
    """One 64-bit hash for each run of bytes outside ``gaps`` (ASCII white space), in order.

    Long texts are cut at gaps into pieces of about a megabyte.
    """
    found, start = [], 0
    while start < len(text):
        end = min(len(text), start + _BLOCK)
        while end < len(text) and not len(after := np.flatnonzero(gaps[text[end:end + _BLOCK]])):
            end = min(len(text), end + _BLOCK)
        end += int(after[0]) if end < len(text) else 0
        found.append(word_runs(text[start:end], np.zeros(0, int), gaps, lower)[1])
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def hashed_rows(column: pa.Array, gaps: np.ndarray = SPACE, lower: bool = True) -> Iterator[np.ndarray | None]:
    """``word_hashes`` of each value, or None for null; short neighbours are hashed in one go."""
    waiting: list[np.ndarray | None] = []
    size = 0

    def flush() -> Iterator[np.ndarray | None]:
        ends = np.cumsum([0 if x is None else len(x) for x in waiting])
        data = np.concatenate([x for x in waiting if x is not None] or [np.zeros(0, np.uint8)])
        starts, hashes = word_runs(data, ends[:-1], gaps, lower)
        places = np.searchsorted(starts, ends)
        for x, i, j in zip(waiting, [0, *places], places):
            yield None if x is None else hashes[i:j]

    for text in byte_rows(column):
        long = text is not None and len(text) > _GROUP
        if waiting and (long or size > _GROUP):
            yield from flush()
            waiting, size = [], 0
        if long:
            yield word_hashes(text, gaps, lower)
        else:
            waiting.append(text)
            size += 0 if text is None else len(text)
    if waiting:
        yield from flush()


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = (total + words[i:len(words) - n + 1 + i]) * _STEP
    return mixed(total + np.uint64(n))


def code_points(text: np.ndarray) -> np.ndarray:
    """The characters of a UTF-8 text in lower case."""
    return np.frombuffer(text.tobytes().decode(errors="replace").lower().encode("utf-32-le"), np.uint32)


def gram_hashes(text: np.ndarray, sizes: Iterable[int]) -> np.ndarray:
    """32-bit hashes of every run of each number of bytes, or of characters if ``text`` holds code points."""
    codes = (_BYTE_CODES >> np.uint64(20)).astype(np.uint32)[text] if text.dtype == np.uint8 else (mixed(text.astype(np.uint64)) >> np.uint64(20)).astype(np.uint32)
    step, found, total = np.uint32(0x9E3779B1), [], codes
    for size in range(1, max(sizes) + 1):
        if size > 1:
            if len(total) < 2:
                break
            total = total[:-1] * step + codes[size - 1:]
        if size in sizes:
            h = total ^ (total >> np.uint32(15))
            found.append((h * np.uint32(0x2C1B3C6D + 2 * size)) >> np.uint32(4))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)

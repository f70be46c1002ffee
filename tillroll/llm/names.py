"""64-bit names for bytes, words and word runs, computed over whole Arrow batches in numpy.

Equal texts always get equal names. Different texts share a name with probability
about 2^-64 per pair, which the operators built on names accept.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20_240_601)
_BYTE = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_BASE = 0x9E3779B97F4A7C15
_STEPS = _SEED.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

#: Texts are named in pieces of about this many bytes, which bounds a task's arrays.
PIECE_BYTES = 1 << 22


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:
        step = min(done, size - done)
        np.multiply(out[:step], np.uint64(pow(base, done, 1 << 64)), out=out[done : done + step])
        done += step
    return out


def _table_size(length: int) -> int:
    """Few different sizes, so that the tables of powers are seldom computed again."""
    return max(1 << 21, 1 << int(length).bit_length())


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Sums from which `span_names` reads the name of any span of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = (_FOLDED if fold_case else _BYTE)[data]
    codes *= _powers(_BASE, _table_size(len(data)))[: len(data)]
    np.cumsum(codes, out=sums[1:])
    return sums


def span_names(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Names of the spans [start, end); equal bytes get equal names wherever they stand."""
    inverse = _powers(pow(_BASE, -1, 1 << 64), _table_size(len(sums) - 1))
    return mixed((sums[end] - sums[start]) * inverse[start])


def gram_names(sums: np.ndarray, length: int) -> np.ndarray:
    """Names of the `length`-byte strings at every position."""
    if len(sums) <= length:
        return np.zeros(0, np.uint64)
    inverse = _powers(pow(_BASE, -1, 1 << 64), _table_size(len(sums) - 1))
    return mixed((sums[length:] - sums[:-length]) * inverse[: len(sums) - length])


def text_pieces(column: pa.Array, size: int = PIECE_BYTES):
    """Yield (first row, bytes, offsets) for runs of whole texts of about `size` bytes each.

    A null text counts as empty; a longer text is a piece of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more at the end).

    A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and return.
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    opens = solid[1:-1] & ~solid[:-2]
    closes = solid[1:-1] & ~solid[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner + 1]
    closes[inner - 1] = solid[inner]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without ASCII punctuation at either end; spans of punctuation alone become empty."""
    starts, ends = starts.copy(), ends.copy()
    left = np.flatnonzero(ends > starts)
    while len(left := left[(ends[left] > starts[left]) & _PUNCTUATION[data[ends[left] - 1]]]):
        ends[left] -= 1
    left = np.flatnonzero(ends > starts)
    while len(left := left[(ends[left] > starts[left]) & _PUNCTUATION[data[np.minimum(starts[left], len(data) - 1)]]]):
        starts[left] += 1
    return starts, ends


def word_names(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words in order, and each text's first word index (one more at the end)."""
    starts, ends, first = word_spans(data, offsets)
    return span_names(prefix_sums(data, fold_case), starts, ends), first


def run_names(words: np.ndarray, length: int) -> np.ndarray:
    """Names of the `length`-word runs starting at every word, text borders ignored."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count] * _STEPS[0]
    for k in range(1, length):
        out += words[k : k + count] * _STEPS[k]
    return mixed(out + np.uint64(length))


def shingle_sets(column: pa.Array, length: int):
    """Yield for each text its distinct `length`-word shingles, sorted.

    A text with fewer words has its whole word sequence as one shingle; a text without words has none.
    """
    for _, data, offsets in text_pieces(column):
        words, first = word_names(data, offsets)
        runs = run_names(words, length)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            else:
                yield run_names(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)

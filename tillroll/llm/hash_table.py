"""Read-only tables from 64-bit names to counts: sorted arrays in a shared folder, mapped by workers.

A table is cut into shards by the leading bits of the names. A shard keeps 32 further bits of each
name, sorted, below an index over the 16 bits between, so a wrong match has probability below 2^-48.
Most counts are small and take one byte; those from LARGE on are listed with their places.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_INDEX = (1 << 16) + 1
LARGE = 255


def _local(path: str) -> str | None:
    parts = urlsplit(path)
    return parts.path if parts.scheme in ("", "file") else None


def _save(path: str, content: bytes) -> None:
    """Write a file so that it appears whole or not at all, also when a task runs twice."""
    if local := _local(path):
        os.makedirs(os.path.dirname(local), exist_ok=True)
        part = f"{local}.{uuid.uuid4().hex}"
        with open(part, "wb") as file:
            file.write(content)
        os.replace(part, local)
        return
    from pyarrow import fs

    system, target = fs.FileSystem.from_uri(path)
    with system.open_output_stream(part := f"{target}.{uuid.uuid4().hex}") as file:
        file.write(content)
    system.move(part, target)


def _load(path: str) -> np.ndarray:
    """A file's bytes: mapped where the shared folder is mounted, read where it is not."""
    if local := _local(path):
        return np.memmap(local, np.uint8, "r")
    from pyarrow import fs

    system, source = fs.FileSystem.from_uri(path)
    with system.open_input_file(source) as file:
        return np.frombuffer(file.read(), np.uint8)


def _sorted_once(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different names, the order that sorts all names, and where each different one begins in it."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.zeros(0, int)
    return names[first], order, first


def merged(names: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different names, with the sums of their rows of values."""
    names, order, first = _sorted_once(names)
    return names, np.add.reduceat(values[order], first, axis=0) if len(first) else values


def packed(names: np.ndarray) -> bytes:
    """Sorted names as their gaps, byte by byte: the leading bytes are zeros, which compress well."""
    return np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(parts: Iterable[bytes]) -> np.ndarray:
    """The names of all parts that `packed` wrote."""
    gaps = (np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(8, -1).T).view(np.uint64) for part in parts)
    return np.concatenate([np.cumsum(gap, dtype=np.uint64) for gap in gaps])


def parts(names: np.ndarray, values: np.ndarray, bits: int) -> list[tuple[int, bytes, bytes]]:
    """Rows (shard, names, values) that `build` gathers, from merged names and float32 values.

    Values lie column by column, as most of a column's are equal and compress well that way.
    """
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    cuts = [0, *np.searchsorted(names, edges).tolist(), len(names)]
    values = values.astype(np.float32)
    return [
        (shard, packed(names[a:b]), values[a:b].T.tobytes())
        for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
        if b > a
    ]


def summed(names: np.ndarray, amounts: Iterable[bytes], columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different names with their whole counts, from the names and values of rows that `parts` wrote.

    Columns are summed one by one; all at once would take several times the memory.
    """
    names, order, first = _sorted_once(names)
    counts = np.zeros((len(names), columns), np.uint64)
    for column in range(columns):
        values = np.concatenate([np.frombuffer(part, np.float32).reshape(columns, -1)[column] for part in amounts])
        counts[:, column] = np.rint(np.add.reduceat(values[order].astype(np.float64), first))
    return names, counts


PARTS = "shard int, names binary, amounts binary"


def build(rows: DataFrame, folder: str, bits: int, columns: int, levels: int = 0) -> DataFrame:
    """Write the table and return per shard its size and how many names have first count 1, 2, 3 and 4."""

    def write(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        names, counts = summed(unpacked(group["names"]), group["amounts"], columns)
        rest = names << np.uint64(bits)
        index = np.searchsorted(rest >> np.uint64(48), np.arange(_INDEX)).astype(np.uint32)
        keys = ((rest >> np.uint64(16)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        large = np.flatnonzero(counts >= LARGE)
        head = np.array([len(large), len(names)], np.uint64)
        small = np.minimum(counts, LARGE).astype(np.uint8)
        body = (head, large, counts.reshape(-1)[large], index[:-1], np.array([len(names)], np.uint32), keys, small)
        _save(f"{folder}/{key[0]}", b"".join(x.tobytes() for x in body))
        level = counts[:, levels]
        found = [len(names), int(level.sum()), *(int((level == n).sum()) for n in (1, 2, 3, 4))]
        return pd.DataFrame([found], columns=["size", "total", "n1", "n2", "n3", "n4"])

    return rows.groupBy("shard").applyInPandas(write, "size long, total long, n1 long, n2 long, n3 long, n4 long")


class HashTable:
    """Looks up names in a table that `build` wrote."""

    def __init__(self, folder: str, bits: int, columns: int):
        self.folder, self.bits, self.columns = folder, bits, columns
        self.shards: dict[int, tuple] = {}

    def _shard(self, number: int) -> tuple:
        if number not in self.shards:
            try:
                data = _load(f"{self.folder}/{number}")
            except FileNotFoundError:  # no name fell into this shard
                self.shards[number] = (np.zeros(_INDEX, np.uint32), np.zeros(0, np.uint32), None)
                return self.shards[number]
            many, size = (int(x) for x in data[:16].view(np.uint64))
            index_at = 16 + 16 * many
            keys_at = index_at + 4 * _INDEX
            places, large = (np.frombuffer(data, np.uint64, many, at) for at in (16, 16 + 8 * many))
            index, keys = (np.frombuffer(data, np.uint32, n, at) for n, at in ((_INDEX, index_at), (size, keys_at)))
            small = np.frombuffer(data, np.uint8, size * self.columns, keys_at + 4 * size).reshape(size, self.columns)
            self.shards[number] = (index, keys, (small, places, large))
        return self.shards[number]

    def find(self, names: np.ndarray) -> np.ndarray:
        """One row of counts per name; zeros where the table lacks it."""
        different, back = np.unique(names, return_inverse=True)
        out = np.zeros((len(different), self.columns), np.float64)
        for shard, a, b in self._runs(different):
            index, keys, values = self._shard(shard)
            rest = different[a:b] << np.uint64(self.bits)
            bucket = (rest >> np.uint64(48)).astype(np.int64)
            wanted = ((rest >> np.uint64(16)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            low, high = index[bucket].astype(np.int64), index[bucket + 1].astype(np.int64)
            end = high.copy()
            while (open_ := low < high).any():
                middle = (low + high) >> 1
                below = open_ & (keys[np.minimum(middle, len(keys) - 1)] < wanted)
                low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
            hit = np.flatnonzero(low < end)
            hit = hit[keys[low[hit]] == wanted[hit]]
            if len(hit):
                out[a + hit] = self._counts(low[hit], *values)
        return out[back]

    def _counts(self, rows: np.ndarray, small: np.ndarray, places: np.ndarray, large: np.ndarray) -> np.ndarray:
        counts = small[rows].astype(np.float64)
        row, column = np.nonzero(counts == LARGE)
        counts[row, column] = large[np.searchsorted(places, (rows[row] * self.columns + column).astype(np.uint64))]
        return counts

    def _runs(self, names: np.ndarray):
        shards = (names >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(names), np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(names)]
        return [(int(shards[a]), a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]

"""Memory of the steps that hold many values at once, on made-up numbers."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tillroll.llm import hash_table, shingle_join


def peak_megabytes(run) -> float:
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak / 1e6


def test_counts_are_summed_column_by_column():
    names = np.tile(np.arange(100_000, dtype=np.uint64), 5)
    amounts = [np.arange(600_000, dtype=np.float32).tobytes()] * 5
    found = []
    assert peak_megabytes(lambda: found.extend(hash_table.summed(names, amounts, 6))) < 40
    assert (found[0] == np.arange(100_000)).all()
    assert (found[1] == 5 * np.arange(600_000).reshape(6, -1).T).all()


def test_few_boxes_are_opened_at_a_time():
    points = np.random.default_rng(1).integers(0, 6, (4_000, shingle_join.GROUPS)).astype(np.uint8)
    size = np.sort(points.sum(1, dtype=np.int64))
    cells = np.zeros(len(points), np.int64)
    assert peak_megabytes(lambda: list(shingle_join.tree_pairs(cells, np.arange(len(points)), size, points))) < 40

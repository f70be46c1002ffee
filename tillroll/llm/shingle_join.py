"""Similarity join of documents on five-word shingles, over R-trees of shingle-count vectors.

A document is a point: its shingles are hashed into GROUPS groups, and the counts per group are its
coordinates. Two documents share at most the sum of their smaller coordinates, and two boxes of
documents at most that of their upper corners. Pairs that these bounds leave are verified on the sets.

Boxes of unrelated texts overlap in so many dimensions, so one tree over all documents would compare
most pairs. The points are dealt first into cells of documents that share one of their rarest
shingles, enough of them that no similar pair is missed, and every cell is a tree of its own.

Counts of many shingles in few groups are much alike for any two texts. So long texts are divided by
shingle into parts, each a point of its own: similar texts have at least one pair of similar parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.names import mixed, shingle_sets
from tillroll.llm.storage import id_filter, may_contain, stored

SHINGLE_WORDS = 5
#: Documents are linked where 100 * shared >= SIMILAR_PERCENT * all of their shingles.
SIMILAR_PERCENT = 75
GROUPS = 256
#: Pairs are checked on points of so many groups before their sets are sent to each other.
FINE_GROUPS = 1024
#: A coordinate of this value stands for any larger one as well.
FULL = 255
FANOUT = 8
#: So many pairs of boxes are opened at a time, which bounds the memory for the pairs of what they hold.
OPEN_BOXES = 256
#: A text with at least so many shingles is divided into FANOUT parts, and they again while they are as large.
PART_SHINGLES = 2_048
#: Keys are searched for repeats in buckets of about so many.
BUCKET_KEYS = 2_000_000
#: Cells of the table that tells rare shingles from common ones; its size doesn't depend on the data.
LEVEL_BITS = 24
SLICES = 64
#: A larger cell is split, and its parts are joined pair by pair.
MAX_CELL = 4_000
TREE_ROWS = 100_000
#: The sets of a component are compared in blocks of about so many sets and shingles.
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 500_000


def _shingle_levels(documents: DataFrame) -> np.ndarray:
    """For each cell of a fixed-size table, the `_level` of how many texts have a shingle there."""
    cells = (1 << LEVEL_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One byte for a cell is enough within a task: more than FULL texts are very many.
        counts = np.zeros(1 << LEVEL_BITS, np.uint8)
        for batch in batches:
            for part in range(0, len(batch), 500):
                sets = list(shingle_sets(batch.column("text")[part : part + 500], SHINGLE_WORDS))
                found, texts = np.unique(_level_cells(np.concatenate(sets)), return_counts=True)
                counts[found] = np.minimum(counts[found] + texts, FULL)
        packed = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(counts, SLICES)]
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array(packed, pa.binary())], ["slice", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(cells, np.int64)
        for part in rows["counts"]:
            total += np.frombuffer(pa.decompress(part, cells, "zstd", asbytes=True), np.uint8)
        return pd.DataFrame({"slice": rows["slice"][:1], "counts": [_level(total).tobytes()]})

    schema = "slice int, counts binary"
    slices = documents.select("text").mapInArrow(count, schema).groupBy("slice").applyInPandas(add, schema).collect()
    levels = np.zeros((SLICES, cells), np.uint8)
    for row in slices:
        levels[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return levels.ravel()


def _level_cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)


def _level(count: np.ndarray) -> np.ndarray:
    """A count on a scale of one byte that never falls as counts grow; small counts all differ."""
    return np.minimum(np.ceil(12 * np.log2(1 + count)), 255).astype(np.uint8)


def _common_level(levels: np.ndarray) -> int:
    """The level from which on a cell holds a common shingle, not just many rare ones."""
    usual = float(np.bincount(levels, minlength=256) @ (2 ** (np.arange(256) / 12) - 1)) / len(levels)
    return int(_level(np.array(usual + 6 * usual**0.5 + 8)))


def _signature(shingles: np.ndarray) -> int:
    """One name for a whole set; negative where the set is empty, which no other set's name is."""
    if not len(shingles):
        return -1
    return int(mixed(np.array([mixed(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0] >> np.uint64(1))


def _point(shingles: np.ndarray, groups: int) -> bytes:
    """How many of the shingles fall into each group."""
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.minimum(counts, FULL).astype(np.uint8).tobytes()


def _parts(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Numbered parts of a text's shingles; similar texts have similar parts of one number.

    Of two similar texts, the shared shingles are a large enough share in at least one part, since they are
    in all parts together. A text near the next division has its parts too, for similar texts beyond it.
    """
    parts = 1
    while len(shingles) >= PART_SHINGLES * parts:
        parts *= FANOUT
    near_next = 100 * len(shingles) >= SIMILAR_PERCENT * PART_SHINGLES * parts
    for count in (parts, parts * FANOUT) if near_next else (parts,):
        place = (shingles >> np.uint64(8)) & np.uint64(count - 1)
        for part in range(count):
            yield count + part, shingles[place == part] if count > 1 else shingles


def _profiles(documents: DataFrame, levels: np.ndarray) -> DataFrame:
    """Each text's set size and name, in a row for each part with its rarest shingles and its point.

    A similar part has at least the shared percentage of a part's shingles. So it shares one of
    the others and one more, whichever order all texts are put in. The rarest come first, since most
    of them are in no other text and need no comparison.
    The first `rare` keys are ordinary shingles. One row of each text is its `head`.
    """
    schema = "doc_id long, n_shingles long, node long, head boolean, part int, size int, rare int, keys array<long>, point binary"
    common = _common_level(levels)
    names = [column.split()[0] for column in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary()]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                texts = batch.slice(at, 500)
                rows = []
                for doc_id, whole in zip(texts.column("doc_id").to_pylist(), shingle_sets(texts.column("text"), SHINGLE_WORDS)):
                    node, head = _signature(whole), True
                    for part, shingles in _parts(whole):
                        size = len(shingles)
                        if not size and not head:
                            continue
                        often = levels[_level_cells(shingles)]
                        length = size - -(-SIMILAR_PERCENT * size // 100) + 1 if size else 0
                        ordered = shingles[np.argsort(often, kind="stable")[:length]]
                        # Parts of another division have other keys.
                        keys = (ordered + np.uint64(part.bit_length() - 1)).view(np.int64)
                        rare = min(length, np.count_nonzero(often <= common))
                        rows.append((doc_id, len(whole), node, head, part, size, rare, keys, _point(shingles, GROUPS)))
                        head = False
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    return documents.mapInArrow(profile, schema)


def _repeated_keys(parts: DataFrame, buckets: int) -> DataFrame:
    """Rows (key, members, node, part, size) for every key that several parts have, from columns node, part, size and keys.

    Most keys occur once. They are sent in arrays and dropped at their bucket, so they never become rows.
    """

    def dealt(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, part, size = (np.concatenate([b.column(name).to_numpy() for b in batches]) for name in ("node", "part", "size"))
        keys = np.concatenate([b.column("keys").flatten().to_numpy() for b in batches])
        counts = np.concatenate([b.column("keys").value_lengths().to_numpy() for b in batches])
        bucket = np.mod(keys, buckets)
        order = np.argsort(bucket, kind="stable")
        bucket, owner = bucket[order], np.repeat(np.arange(len(node)), counts)[order]
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(bucket) != 0) | (np.diff(owner) != 0)]))
        first = np.flatnonzero(np.concatenate([[True], np.diff(bucket) != 0]))
        in_runs = pa.array(np.append(np.searchsorted(runs, first), len(runs)), pa.int32())
        columns = [values[owner[runs]] for values in (node, part, size)] + [np.diff([*runs, len(keys)]).astype(np.int32)]
        lists = [pa.ListArray.from_arrays(in_runs, pa.array(values)) for values in columns]
        own = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), pa.array(keys[order]))
        return pa.record_batch([pa.array(bucket[first]), own, *lists], ["bucket", "keys", "node", "part", "size", "run"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column("keys").flatten())
            if held >= BUCKET_KEYS:
                yield dealt(waiting)
                waiting, held = [], 0
        if held:
            yield dealt(waiting)

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        keys, run = np.concatenate(rows["keys"].to_list()), np.concatenate(rows["run"].to_list())
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        members = np.diff(np.append(first, len(keys)))
        members = np.repeat(members, members)
        repeated = members > 1
        owner = np.repeat(np.arange(len(run)), run)[order[repeated]]
        ends = {name: np.concatenate(rows[name].to_list())[owner] for name in ("node", "part", "size")}
        return pd.DataFrame({"key": keys[repeated], "members": members[repeated], **ends})

    arrays = "bucket long, keys array<long>, node array<long>, part array<int>, size array<int>, run array<int>"
    sent = parts.select("node", "part", "size", "keys").mapInArrow(deal, arrays)
    return sent.groupBy("bucket").applyInPandas(find, "key long, members long, node long, part int, size int")


def _cells(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows (key, members, node, part, size) of all cells with several members, each set standing for its copies."""

    def each_once(rows: DataFrame) -> DataFrame:
        return rows.join(nodes, ["node", "doc_id"]).dropDuplicates(["node", "doc_id", "part"])

    buckets = (profiles.agg(F.sum("rare")).first()[0] or 0) // BUCKET_KEYS + 1
    columns = ["node", "doc_id", "part", "size"]
    ordinary = profiles.where("rare > 0").select(*columns, F.slice("keys", F.lit(1), F.col("rare")).alias("keys"))
    # A common key may be in any share of all texts, so its rows are counted before they are sent.
    common = profiles.where("size(keys) > rare")
    common = common.select(*columns, F.slice("keys", F.col("rare") + 1, F.size("keys")).alias("keys"))
    common = each_once(common).select(F.explode("keys").alias("key"), "node", "part", "size")
    counts = common.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    common = common.join(counts, "key").select("key", "members", "node", "part", "size")
    return _repeated_keys(each_once(ordinary), buckets).unionByName(common)


def _shared_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most shingles that points or boxes can share: the sum of their smaller coordinates."""
    smaller = np.minimum(a, b)
    return smaller.sum(-1, dtype=np.int64) + np.where((smaller == FULL).any(-1), 1 << 40, 0)


def _may_link(shared: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether sets of together `size` shingles can be similar if they share so many."""
    return (100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * size


def tree_pairs(cell: np.ndarray, component: np.ndarray, size: np.ndarray, point: np.ndarray):
    """Join every cell with itself through an R-tree; yields row numbers of pairs that may be similar.

    Rows must be ordered by cell. Pairs within one component are left out: they are in one group already.
    """
    levels = [(cell, component, component, size, size, point, None)]
    while len(np.unique(levels[-1][0])) < len(levels[-1][0]):
        cells, low, high, least, most, upper, _ = levels[-1]
        first = np.concatenate([[0], np.flatnonzero(np.diff(cells)) + 1])
        rank = np.arange(len(cells)) - np.repeat(first, np.diff([*first, len(cells)]))
        start = np.flatnonzero(rank % FANOUT == 0)
        joined = [np.minimum.reduceat(low, start), np.maximum.reduceat(high, start), np.minimum.reduceat(least, start)]
        joined += [np.maximum.reduceat(most, start), np.maximum.reduceat(upper, start, axis=0)]
        levels.append((cells[start], *joined, np.append(start, len(cells))))
    roots = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, roots[at : at + OPEN_BOXES], roots[at : at + OPEN_BOXES]) for at in range(0, len(roots), OPEN_BOXES)]
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            yield a, b
            continue
        start = levels[level][-1]
        steps = np.arange(FANOUT)
        left = np.repeat(start[a][:, None] + steps, FANOUT, 1)
        right = np.tile(start[b][:, None] + steps, FANOUT)
        fits = (left < start[a + 1][:, None]) & (right < start[b + 1][:, None])
        fits &= (left < right) if level == 1 else (left <= right)
        left, right = left[fits], right[fits]
        _, low, high, least, most, upper, _ = levels[level - 1]
        apart = (low[left] != high[left]) | (low[right] != high[right]) | (low[left] != low[right])
        near = (100 * most[left] >= SIMILAR_PERCENT * least[right]) & (100 * most[right] >= SIMILAR_PERCENT * least[left])
        left, right = left[apart & near], right[apart & near]
        keep = _may_link(_shared_bound(upper[left], upper[right]), least[left] + least[right])
        left, right = left[keep], right[keep]
        waiting += [(level - 1, left[at : at + OPEN_BOXES], right[at : at + OPEN_BOXES]) for at in range(0, len(left), OPEN_BOXES)]


def _tree_join(cells: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes of different components in one cell that may be similar."""
    parts = F.ceil(F.col("members") / MAX_CELL).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    rows = cells.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumn("cell", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    buckets = -(-rows.count() // TREE_ROWS) or 1

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "size", "node"], ignore_index=True)
        point = np.frombuffer(b"".join(rows["point"]), np.uint8).reshape(-1, GROUPS)
        node = rows["node"].to_numpy()
        columns = (rows[name].to_numpy() for name in ("cell", "component", "size"))
        found = [np.stack([node[a], node[b]], 1) for a, b in tree_pairs(*columns, point)]
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(np.unique(np.sort(pairs, 1), axis=0), columns=["a", "b"])

    bucket = F.pmod("cell", F.lit(buckets)).alias("bucket")
    dealt = rows.select("cell", "component", "size", "node", "point").groupBy(bucket)
    return dealt.applyInPandas(join, "a long, b long").distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs whose whole shingle sets are similar, and the sets of all nodes in `pairs`."""
    pairs = stored(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = id_filter(ends.join(nodes, "node"), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-1).to_numpy()
            chosen = np.flatnonzero(may_contain(wanted, ids))
            for at in range(0, len(chosen), 200):
                texts = batch.column("text").take(pa.array(chosen[at : at + 200]))
                sets = list(shingle_sets(texts, SHINGLE_WORDS))
                columns = [
                    pa.array([_signature(x) for x in sets], pa.int64()),
                    ids[chosen[at : at + 200]],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([_point(x >> np.uint64(8), FINE_GROUPS) for x in sets], pa.binary()),
                    pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["node", "doc_id", "size", "point", "shingles"])

    schema = "node long, doc_id long, size long, point binary, shingles array<long>"
    sets = documents.mapInArrow(read, schema).join(nodes.join(ends, "node"), ["node", "doc_id"])
    sets = stored(sets.dropDuplicates(["node"]), "sets")
    pairs = _within_bound(pairs, sets)
    left, right = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"{end}_set")) for end in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    similar = (100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * (F.size("a_set") + F.size("b_set"))
    return stored(both.where(similar).select("a", "b"), "similar"), sets.select("node", "shingles")


def similar_counts(sets: list[np.ndarray], side: np.ndarray, across: bool) -> np.ndarray:
    """For each set, how many others are similar to it; with `across`, only those of another side count."""
    count = len(sets)
    size = np.array([len(x) for x in sets])
    names = np.concatenate(sets)
    order = np.argsort(names, kind="stable")
    names, owner = names[order], np.repeat(np.arange(count), size)[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    often = np.diff(np.append(first, len(names)))
    column, often = np.repeat(np.arange(len(first)), often), np.repeat(often, often)

    # A shingle of few sets is added pair by pair, one of many sets as a column of a matrix product.
    shared = np.zeros((count, count), np.float32)
    few = (often > 1) & (16 * often <= count)
    for step in range(1, int(often[few].max(initial=1))):
        same = np.flatnonzero(column[few][step:] == column[few][:-step])
        np.add.at(shared, (owner[few][same], owner[few][same + step]), 1)
    shared += shared.T
    many = (often > 1) & ~few
    columns, place = np.unique(column[many], return_inverse=True)
    for at in range(0, len(columns), 4096):
        a, b = np.searchsorted(place, [at, at + 4096])
        holds = np.zeros((count, min(4096, len(columns) - at)), np.float32)
        holds[owner[many][a:b], place[a:b] - at] = 1
        shared += holds @ holds.T
    similar = _may_link(shared.astype(np.int64), size[:, None] + size)
    return (similar & (side[:, None] != side if across else ~np.eye(count, dtype=bool))).sum(1)


def _link_counts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """How many other sets each node is similar to, given as `node` and `component`.

    Similar sets are in one component, so all pairs within it are compared. Only counts leave a task.
    """
    rows = sets.join(members, "node").select("component", "node", "shingles", F.size("shingles").alias("size"))
    totals = sets.select("node", F.size("shingles").alias("size")).distinct().join(members, "node").groupBy("component")
    totals = totals.agg(F.count("*").alias("members"), F.sum("size").alias("size"))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_SETS), F.ceil(F.col("size") / BLOCK_SHINGLES))
    blocks = totals.select("component", F.least(blocks, "members").cast("int").alias("blocks"), (blocks * F.col("size")).alias("sent"))
    blocks = stored(blocks, "blocks")
    buckets = int((blocks.agg(F.sum("sent")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    rows = rows.join(blocks.drop("sent"), "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    # Rows of a block's own cell have own = other; all rows of another cell have not.
    rows = rows.select(cell.alias("cell"), "node", "own", (F.col("own") != F.col("other")).alias("across"), "shingles")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.drop_duplicates(["cell", "node"]).groupby("cell"):
            links = similar_counts(list(part["shingles"]), part["own"].to_numpy(), bool(part["across"].iloc[0]))
            found.append(pd.DataFrame({"node": part["node"], "n_links": links}))
        return pd.concat(found)

    counts = rows.groupBy(F.pmod("cell", F.lit(buckets)).alias("bucket")).applyInPandas(count, "node long, n_links long")
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def link_similar(documents: DataFrame, count_links: bool = True) -> DataFrame:
    """Return doc_id, n_shingles, component_id and, with `count_links`, n_links for every document.

    A text's set has its distinct SHINGLE_WORDS-word shingles in lower case; a shorter text is one
    shingle, a null or empty text has none and is linked with nothing. component_id is the smallest
    doc_id reachable over links. n_links counts the different other sets that are similar. Rows without doc_id come back with a null component.
    Repeated rows come back each time, and an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = stored(_profiles(texts, _shingle_levels(texts)), "profiles")
    heads = profiles.where("head").select("doc_id", "n_shingles", "node")
    nodes = heads.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(nodes.where("doc_id is not null"), "sets-by-name")
    cells = stored(_cells(profiles, nodes), "cells")
    points = profiles.select("node", "doc_id", "part", "size", "point").join(nodes, ["node", "doc_id"])
    points = points.join(cells.select("node").distinct(), "node", "left_semi").dropDuplicates(["node", "part"])
    points = stored(points.drop("doc_id"), "points")

    # Most members of a group of near copies are similar to the one that has most in common with all.
    centres = cells.groupBy("node").agg(F.sum("members").alias("weight"))
    best = cells.join(centres, "node").groupBy("key").agg(F.max(F.struct("weight", "node", "size")).alias("best"))
    sizes = (F.col("size"), F.col("best.size"))
    near = 100 * F.least(*sizes) >= SIMILAR_PERCENT * F.greatest(*sizes)
    stars = cells.join(best, "key").where(near & (F.col("node") != F.col("best.node")))
    stars = stars.select("part", F.least("node", "best.node").alias("a"), F.greatest("node", "best.node").alias("b")).distinct()
    first, first_sets = _verified(_within_bound(stars, points, "part").distinct(), nodes, texts)

    found = connected_components(first)
    placed = cells.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed, "placed-cells")
    open_cells = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = placed.join(open_cells.where("low != high").select("key"), "key")
    left = left.join(points.select("node", "part", "point"), ["node", "part"])
    others, other_sets = _verified(_tree_join(left), nodes, texts)

    members = connected_components(first.union(others))
    reached = members.join(nodes, "node")
    names = reached.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    reached = reached.join(names, "component").select("node", "component_id")
    own = nodes.join(reached, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    if not count_links:
        return heads.join(own, "node", "left").select("doc_id", "n_shingles", component)
    own = own.join(_link_counts(members, first_sets.union(other_sets)), "node", "left")
    links = F.coalesce("n_links", F.lit(0)).alias("n_links")
    return heads.join(own, "node", "left").select("doc_id", "n_shingles", component, links)


def _within_bound(pairs: DataFrame, points: DataFrame, *same: str) -> DataFrame:
    """The pairs whose points allow similar sets; both points have the pair's values of the columns `same`."""
    ends = [points.select(*same, F.col("node").alias(e), F.struct("size", "point").alias(f"{e}_end")) for e in "ab"]
    pairs = pairs.join(ends[0], ["a", *same]).join(ends[1], ["b", *same])

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            ends = [np.frombuffer(b"".join(frame[f"{e}_point"]), np.uint8).reshape(len(frame), -1) for e in "ab"]
            yield frame.loc[_may_link(_shared_bound(*ends), frame["size"].to_numpy()), ["a", "b"]]

    size = (F.col("a_end.size") + F.col("b_end.size")).alias("size")
    columns = ["a", "b", F.col("a_end.point").alias("a_point"), F.col("b_end.point").alias("b_point"), size]
    return pairs.select(*columns).mapInPandas(check, "a long, b long")

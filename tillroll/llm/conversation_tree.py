"""The tree of all beginnings that conversations share.

Every conversation is rebuilt from the opening turns of its hundred's first conversation and the rest of
its own, as when many chats continue from few shared openings. Conversations with the same turns collapse
into one weighted sequence. Each sequence then adds its weight to all its prefixes, which are the tree's nodes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

#: Conversations with ids from a multiple of GROUP to the next one share openings of up to OPENINGS - 1 turns.
GROUP = 100
OPENINGS = 6
#: Ids that are joined into one text before a sequence's list of ids is hashed.
IDS_PER_CHUNK = 10_000
ROOT = hashlib.md5(b"").digest()

_REBUILT = "conv_id long, sequence binary, prefixes array<binary>, read array<long>"


def _rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild conversations from turns in order of conversation and turn.

    Returns for each the names of its prefixes from the root on, and how many code points they have.
    A prefix is named by the digest of the shorter prefix's name and the last turn's.
    """
    base, opening = None, []
    now, number, wanted, turns = None, 0, 0, []
    found: list[tuple] = []

    def finish() -> None:
        prefixes, read = [ROOT], [0]
        for turn, size in turns:
            prefixes.append(hashlib.md5(prefixes[-1] + turn).digest())
            read.append(read[-1] + size)
        found.append((now, prefixes[-1], prefixes, read))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        return pa.record_batch(columns, ["conv_id", "sequence", "prefixes", "read"])

    for batch in batches:
        for conversation, turn, size in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "name", "size"))):
            if conversation != now:
                if now is not None:
                    finish()
                now, number, wanted = conversation, 0, zlib.crc32(str(conversation).encode()) % OPENINGS
                if conversation - conversation % GROUP != base:
                    base, opening = conversation - conversation % GROUP, []
                turns = [] if conversation == base else opening[:wanted]
            if conversation == base:
                turns.append((turn, size))
                if number < OPENINGS - 1:
                    opening.append((turn, size))
            elif number >= wanted:
                turns.append((turn, size))
            number += 1
        if len(found) >= 1_000:
            yield batch_of(found)
            found = []
    if now is not None:
        finish()
    if found:
        yield batch_of(found)


def _end_lists(rebuilt: DataFrame) -> DataFrame:
    """For each sequence the digest of the ids of its conversations, ascending and joined by commas.

    Ids are sorted and joined in chunks first; only those texts are read in order, never a whole list at once.
    """
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    chunks = rebuilt.groupBy("sequence", chunk).agg(ids)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist()):
                if sequence == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now is not None:
                    done.append((now, digest.digest()))
                now, digest = sequence, hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch([pa.array(x, pa.binary()) for x in zip(*done)], ["sequence", "ends"])
        if now is not None:
            yield pa.record_batch([pa.array([x], pa.binary()) for x in (now, digest.digest())], ["sequence", "ends"])

    ordered = chunks.repartition("sequence").sortWithinPartitions("sequence", "chunk")
    return ordered.select("sequence", "ids").mapInArrow(hashed, "sequence binary, ends binary")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Return one row per different beginning (node) of the rebuilt conversations, the empty one included.

    A conversation's turns are ordered by turn, null first; equal turn numbers in a fixed order of their
    content. Null roles and texts are empty, repeated rows are turns of their own, rows without conv_id are
    ignored. No conversations give no rows. Columns: conv_id, the smallest conversation that begins so; depth
    in turns; parent_conv_id, that of the node one turn shorter; n_convs, conversations that begin so;
    n_children; n_leaves, childless nodes from here on; saved_tokens, code points that need not be read again,
    as all but one of a node's conversations share its last turn, summed from here on; ends_sha256, the digest
    of the ids of conversations that end here.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    # The length keeps apart turns whose role and text only join to the same bytes.
    name = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    conv_id = F.col("conv_id").cast("long")
    turns = conversations.where(conv_id.isNotNull()).select(
        conv_id.alias("conv_id"), F.col("turn").cast("long").alias("turn"), name.alias("name"), F.length(text).alias("size")
    )
    # A group's conversations lie in one task in order, so its opening turns come first.
    ordered = turns.repartition(F.floor(F.col("conv_id") / GROUP)).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "name"
    )
    rebuilt = stored(ordered.select("conv_id", "name", "size").mapInArrow(_rebuilt, _REBUILT), "rebuilt-conversations")

    # Whole conversations collapse first, so a copied one is followed through its prefixes only once.
    sequences = rebuilt.groupBy("sequence").agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("prefixes").alias("prefixes"), F.first("read").alias("read")
    )
    sequences = stored(sequences, "sequences")

    def steps(prefix: Column, depth: Column) -> Column:
        above = F.get("prefixes", depth - 1)
        inner = depth < F.size("prefixes") - 1
        return F.struct(prefix.alias("prefix"), depth.alias("depth"), above.alias("above"), inner.alias("inner"))

    nodes = sequences.select("conv_id", F.inline(F.transform("prefixes", steps))).groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"), F.first("depth").alias("depth"), F.first("above").alias("above")
    )
    nodes = stored(nodes, "nodes")
    leaves = sequences.select("sequence").join(nodes.where("inner"), F.col("sequence") == F.col("prefix"), "left_anti")
    leaves = leaves.select("sequence", F.lit(1).alias("leaf"))

    # From its top on, a sequence has the smallest conversation of all that pass through its nodes.
    # What counts once for a node is counted there, with that sequence.
    tops = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "above")).alias("top"))
    tops = tops.select("conv_id", F.col("top.depth").alias("top"), F.col("top.above").alias("above"))
    parents = nodes.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent"))
    tops = tops.join(parents, "above", "left").select("conv_id", "top", "parent")
    full = sequences.join(leaves, "sequence", "left").join(_end_lists(rebuilt), "sequence").join(tops, "conv_id", "left")

    def from_depth(depth: Column) -> Column:
        return F.element_at("read", -1) - F.coalesce(F.get("read", depth - 1), F.lit(0))

    def shares(prefix: Column, depth: Column) -> Column:
        last = F.size("prefixes") - 1
        once = F.when(F.col("top").isNotNull(), from_depth(F.greatest(depth, "top"))).otherwise(0)
        return F.struct(
            prefix.alias("prefix"),
            depth.alias("depth"),
            F.struct("conv_id", F.when(F.col("top") < depth, F.col("conv_id")).otherwise(F.col("parent")).alias("parent")).alias("first"),
            F.when((depth < last) & (F.col("top") <= depth + 1), 1).otherwise(0).alias("child"),
            (F.col("weight") * from_depth(depth) - once).alias("saved"),
            F.when(depth == last, F.col("ends")).alias("ends"),
        )

    found = full.select("weight", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.inline(F.transform("prefixes", shares)))
    found = found.groupBy("prefix", "depth").agg(
        F.min("first").alias("first"),
        F.sum("weight").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        F.lower(F.hex(F.max("ends"))).alias("ends"),
    )
    return found.select(
        F.col("first.conv_id").alias("conv_id"),
        F.col("depth").cast("long"),
        F.col("first.parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

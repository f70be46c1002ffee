"""Packing documents into fixed-length token sequences with a controlled mixture of sources.

Every bucket of documents is packed by deficit round-robin over one queue per source. A source
earns its share of each token packed and spends what it places; what it is still owed carries over
to the next window, and from each bucket to the next.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.tokens import shared_encoder

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: About so many tokens are packed together by one task.
BUCKET_TOKENS = 4_000_000
#: The most that a source may place at a time beyond what it is owed.
TURN_TOKENS = 1024

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, source string"
)
PIECE_COLUMNS = [column.split()[0] for column in PIECES.split(", ")]


def tokenized(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Return doc_id, source and token ids (16-bit, little-endian, END_TOKEN last) of every whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        end = END_TOKEN.to_bytes(2, "little")
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encoder.ids(text or "") + end for text in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), part.column("source"), pa.array(ids, pa.binary())], SCHEMA)

    SCHEMA = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("ids", pa.binary())])
    columns = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return columns.mapInArrow(encode, "doc_id long, source string, ids binary")


def _sequence_lengths(tokens: int) -> Iterator[int]:
    """Full sequences, then powers of two for the rest, so that nothing is padded."""
    while tokens >= SEQUENCE_TOKENS:
        yield SEQUENCE_TOKENS
        tokens -= SEQUENCE_TOKENS
    for power in reversed(range(SEQUENCE_TOKENS.bit_length() - 1)):
        if tokens >> power & 1:
            yield 1 << power


def pack_bucket(documents: pd.DataFrame, owed: dict[str, float], shares: dict[str, float]) -> Iterator[tuple]:
    """Pack one bucket; yields doc_id, start, length, crc32, document's tokens, sequence, offset and source."""
    queues: dict[str, deque] = {}
    for row in documents.itertuples(index=False):
        queues.setdefault(row.source or "", deque()).append([row.doc_id, row.ids, 0])
    turns = deque(sorted(queues))
    owed = {source: owed.get(source, 0.0) for source in turns}
    total = sum(len(ids) // 2 for ids in documents["ids"])
    for sequence, length in enumerate(_sequence_lengths(total)):
        for source in owed:
            owed[source] += shares.get(source, 0.0) * length
        offset = 0
        while offset < length:
            source = turns[0]
            if owed[source] <= 0 and any(owed[other] > 0 for other in turns):
                turns.rotate(-1)
                continue
            queue = queues[source]
            document = queue[0]
            doc_id, ids, start = document
            size = len(ids) // 2
            count = min(size - start, length - offset, max(TURN_TOKENS, int(owed[source])))
            wide = np.frombuffer(ids, "<u2", count, 2 * start).astype("<u4")
            yield doc_id, start, count, zlib.crc32(wide), size, sequence, offset, source
            document[2] += count
            offset += count
            owed[source] -= count
            turns.rotate(-1)
            if document[2] == size:
                queue.popleft()
                if not queue:
                    turns.remove(source)
                    del owed[source]


def _carried(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each bucket and source, its share and the tokens it is owed from all buckets before."""
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    packed = sizes.groupBy("bucket").agg(F.sum("tokens").alias("all_tokens"))
    packed = packed.select("bucket", F.coalesce(F.sum("all_tokens").over(earlier), F.lit(0)).alias("packed"))
    placed = F.coalesce(F.sum("tokens").over(earlier.partitionBy("source")), F.lit(0))
    return (
        sizes.withColumn("placed", placed)
        .join(packed, "bucket")
        .join(targets, "source")
        .select("bucket", "source", "share", (F.col("share") * F.col("packed") - F.col("placed")).alias("owed"))
    )


def pack_documents(documents: DataFrame, vocabulary: str, targets: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of SEQUENCE_TOKENS tokens; returns one row per piece.

    `targets` weighs the sources; a source it lacks gets no share and is packed where others run
    out. Without it, every sequence follows the sources' shares of all tokens. Documents are cut
    only at a sequence's end or after a turn of at least TURN_TOKENS. The last tokens of a bucket
    fill sequences whose lengths are powers of two, so nothing is padded.

    A null or empty text is a document of one END_TOKEN. A null source counts as "". Repeated rows
    are packed each time. An empty table gives an empty result.
    """
    tokens = tokenized(documents, vocabulary)
    tokens = stored(tokens.withColumn("source", F.coalesce("source", F.lit(""))), "tokens")
    size = (F.octet_length("ids") / 2).cast("long")
    total = tokens.agg(F.sum(size)).first()[0] or 0
    buckets = -(-total // BUCKET_TOKENS) or 1
    bucket = F.pmod(F.xxhash64("doc_id", F.substring("ids", 1, 64)), F.lit(buckets)).alias("bucket")
    sizes = stored(tokens.groupBy(bucket, "source").agg(F.sum(size).alias("tokens")), "source-tokens")
    shares = sizes.groupBy("source").agg(F.sum("tokens").alias("weight"))
    if targets is not None:
        weights = F.coalesce(*(F.when(F.col("source") == k, F.lit(float(v))) for k, v in targets.items()), F.lit(0.0))
        shares = shares.withColumn("weight", weights)
    whole = shares.agg(F.sum("weight")).first()[0] or 1
    carried = _carried(sizes, shares.select("source", (F.col("weight") / float(whole)).alias("share")))

    def pack(key: tuple, rows: pd.DataFrame, carry: pd.DataFrame) -> pd.DataFrame:
        owed, share = (dict(zip(carry["source"], carry[name])) for name in ("owed", "share"))
        pieces = pd.DataFrame(list(pack_bucket(rows, owed, share)), columns=PIECE_COLUMNS)
        pieces["sequence_id"] += int(key[0]) << 32
        return pieces

    queues = tokens.select(bucket, "doc_id", "source", "ids").groupBy("bucket")
    return queues.cogroup(carried.groupBy("bucket")).applyInPandas(pack, PIECES)

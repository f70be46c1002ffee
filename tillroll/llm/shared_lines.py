"""Lines that many documents share: all copies but one are cut out.

Most lines occur once, so sending every line to be counted would be wasted. A first reading builds two
Bloom filters, of lines seen at all and of lines seen in a second document. A second reading sends only
lines that the second filter knows, by a digest; they are counted exactly, and the document that keeps a
line is chosen. The filter lies in the shared folder, in slices that workers map into memory.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hash_table import _load, _save
from tillroll.llm.names import _SPACE, prefix_sums, span_names, text_pieces
from tillroll.llm.storage import shared_folder, stored

#: A line counts as shared from this many code points and documents on.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Bits of a filter for each line of the input, and for each slice of a filter (as a power of two).
BITS_PER_LINE = 16
SLICE_BITS = 23
#: Slices are told by the leading bits of a name; more lines than they hold only send more of them to be counted.
MAX_SLICE_POWER = 14
#: At most so many lines are joined apart from the others as very frequent.
MOST_FREQUENT = 1_000
#: Lines that a task names before it passes them on.
PART_LINES = 2_000_000


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every line, in order; a text has one line more than line feeds."""
    feeds = np.flatnonzero(data == 10)
    texts = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds, side="right") - 1])
    starts = np.concatenate([offsets[:-1], feeds + 1])
    order = np.lexsort((starts, texts))
    starts, texts = starts[order], texts[order]
    ends = np.append(feeds, len(data))[np.searchsorted(feeds, starts)]
    return starts, np.minimum(ends, offsets[texts + 1]), texts


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines start and end without white space, and how many code points lie between."""
    solid = np.flatnonzero(~_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    blank = last < first
    solid = np.append(solid, 0)
    starts, ends = np.where(blank, starts, solid[first]), np.where(blank, starts, solid[last] + 1)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    return starts, ends, points[ends] - points[starts]


def _named_lines(column: pa.Array, min_chars: int):
    """Yield for runs of texts: first row, bytes, all lines, and the number, key span and name of long lines."""
    for row, data, offsets in text_pieces(column):
        starts, ends, texts = _lines(data, offsets)
        key_starts, key_ends, size = _keys(data, starts, ends)
        long = np.flatnonzero(size >= min_chars)
        names = span_names(prefix_sums(data, fold_case=True), key_starts[long], key_ends[long])
        yield row, data, (starts, ends, texts), (long, key_starts[long], key_ends[long], names)


def _once_per_text(texts: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Positions of the first line of each name in each text."""
    order = np.lexsort((names, texts))
    texts, names = texts[order], names[order]
    new = np.ones(len(order), bool)
    new[1:] = (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])
    return order[new]


def _bits(names: np.ndarray) -> np.ndarray:
    """The two bits of each name within its slice."""
    mask = np.uint64((1 << SLICE_BITS) - 1)
    return np.stack([names & mask, (names >> np.uint64(SLICE_BITS)) & mask], 1).astype(np.int64)


def _slices(names: np.ndarray, power: int) -> list[tuple[int, int, int]]:
    """Slice, start and end for each run of sorted names in one slice."""
    if not len(names):
        return []
    number = (names >> np.uint64(64 - power)).astype(np.int64) if power else np.zeros(len(names), np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(names)]
    return [(int(number[a]), a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def _filter_of_repeats(documents: DataFrame, min_chars: int) -> tuple[str, int]:
    """Write the filter of lines that stand in two documents or more; returns its folder and slice power."""
    feeds = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = documents.agg(F.sum(feeds + 1)).first()[0] or 0
    power = min(MAX_SLICE_POWER, max(0, int(lines * BITS_PER_LINE - 1).bit_length() - SLICE_BITS))
    folder = f"{shared_folder(documents.sparkSession)}/repeated-lines-{uuid.uuid4().hex}"

    def part(names: list[np.ndarray]) -> pa.RecordBatch:
        found, often = np.unique(np.concatenate(names), return_counts=True)
        bits = _bits(found).astype(np.uint32)
        rows = [
            (slice_, bits[a:b].tobytes(), bits[a:b][often[a:b] > 1].tobytes())
            for slice_, a, b in _slices(found, power)
        ]
        columns = list(zip(*rows)) or [[], [], []]
        types = (pa.int32(), pa.binary(), pa.binary())
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)], ["slice", "once", "twice"])

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, _, (_, _, texts), (long, _, _, names) in _named_lines(batch.column("text"), min_chars):
                waiting.append(names[_once_per_text(texts[long], names)])
                size += len(waiting[-1])
                if size > PART_LINES:
                    yield part(waiting)
                    waiting, size = [], 0
        if size:
            yield part(waiting)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the parts of each slice one by one; a bit seen in two parts counts as seen twice."""
        now, once, twice = None, None, None

        def done() -> pa.RecordBatch:
            _save(f"{folder}/{now}", np.packbits(twice).tobytes())
            return pa.record_batch([pa.array([now], pa.int32())], ["slice"])

        for batch in batches:
            for slice_, seen, again in zip(*(batch.column(name).to_pylist() for name in ("slice", "once", "twice"))):
                if slice_ != now:
                    if now is not None:
                        yield done()
                    now, once, twice = slice_, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
                seen = np.frombuffer(seen, np.uint32)
                twice[seen[once[seen]]] = True
                twice[np.frombuffer(again, np.uint32)] = True
                once[seen] = True
        if now is not None:
            yield done()

    parts = documents.select("text").mapInArrow(see, "slice int, once binary, twice binary")
    parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int").count()
    return folder, power


def _suspects(documents: DataFrame, folder: str, power: int, min_chars: int) -> DataFrame:
    """Lines that the filter knows: doc_id, name and digest, once for each document."""

    def known(names: np.ndarray, slices: dict) -> np.ndarray:
        order = np.argsort(names)
        found, ordered = np.zeros(len(names), bool), names[order]
        for slice_, a, b in _slices(ordered, power):
            if slice_ not in slices:
                slices[slice_] = _load(f"{folder}/{slice_}")
            bits = _bits(ordered[a:b])
            found[order[a:b]] = ((slices[slice_][bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(1)
        return found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict = {}
        for batch in batches:
            ids = batch.column("doc_id")
            for row, data, (_, _, texts), (long, starts, ends, names) in _named_lines(batch.column("text"), min_chars):
                first = _once_per_text(texts[long], names)
                first = first[known(names[first], slices)]
                folded = data.tobytes().lower()  # of bytes, only A-Z change
                spans = zip(starts[first].tolist(), ends[first].tolist())
                digests = [hashlib.blake2b(folded[a:b], digest_size=16).digest() for a, b in spans]
                rows = pa.array(row + texts[long[first]])
                columns = [ids.take(rows), pa.array(names[first].view(np.int64)), pa.array(digests, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "name", "digest"])

    return documents.mapInArrow(read, "doc_id long, name long, digest binary")


def cut_shared_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return doc_id, text, n_lines and n_dropped for every row, the text without shared lines.

    Texts are split at line feeds. Lines are compared without white space at their ends and with A-Z in
    lower case; those of fewer than `min_chars` code points always stay. A line in at least `min_documents`
    rows stays only in the row with the largest doc_id, there with all its repeats. Other lines stay as they are.
    A null or empty text is one empty line. Rows without doc_id are not counted and keep all lines;
    repeated rows count each time, and those with the largest doc_id all keep the line. No rows give no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")
    suspects = stored(_suspects(known, *_filter_of_repeats(known, min_chars), min_chars), "suspected-lines")
    shared = suspects.groupBy("digest").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    shared = stored(shared.where(F.col("documents") >= min_documents), "shared-lines")
    # Few lines can be this frequent, so they go to all tasks, and no task has to take all rows of one.
    often = F.col("documents") > suspects.count() / MOST_FREQUENT
    frequent, others = F.broadcast(shared.where(often)), shared.where(~often)
    dropped = suspects.join(frequent, "digest").select("doc_id", "name", "keeper")
    rest = suspects.join(frequent, "digest", "left_anti").join(others, "digest").select("doc_id", "name", "keeper")
    dropped = dropped.union(rest).where("doc_id != keeper")
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("name").alias("names"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drops = batch.column("names")
            for row, data, (starts, ends, texts), (long, _, _, names) in _named_lines(batch.column("text"), min_chars):
                count = int(texts[-1]) + 1
                drop, raw = np.zeros(len(starts), bool), data.tobytes()
                first = np.searchsorted(texts, np.arange(count + 1))
                of_text = np.searchsorted(long, first)
                kept = []
                for text in range(count):
                    a, b = first[text], first[text + 1]
                    if drops[row + text].is_valid:
                        wanted = drops[row + text].values.to_numpy().view(np.uint64)
                        own = slice(of_text[text], of_text[text + 1])
                        drop[long[own]] = np.isin(names[own], wanted)
                        left = a + np.flatnonzero(~drop[a:b])
                        kept.append(b"\n".join([raw[x:y] for x, y in zip(starts[left].tolist(), ends[left].tolist())]))
                    else:
                        kept.append(raw[starts[a] : ends[b - 1]])
                columns = [
                    batch.column("doc_id")[row : row + count],
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(first)),
                    pa.array(np.add.reduceat(drop, first[:-1], dtype=np.int64)),
                ]
                yield pa.record_batch(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    return texts.join(dropped, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")

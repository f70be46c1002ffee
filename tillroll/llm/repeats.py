"""Removing byte strings that occur more than once in a corpus, by distributed prefix doubling.

A rank is a 64-bit name of the string at a position; equal strings share it. Positions are ranked
first by half of the threshold length, and only where that rank is shared again by the full length.

Ranking every byte would sort many times the corpus. So the first step ranks anchors: in every string
of threshold length, the half-length string with the smallest name. Equal strings have equal anchors,
so a string whose anchor is unique is unique. Neighbouring strings with one anchor form a run. A run
that recurs as a whole needs no second step; the others are ranked position by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.names import gram_names, prefix_sums, span_names, text_pieces
from tillroll.llm.storage import id_filter, may_contain, stored

THRESHOLD = 200
#: A place is start * PLACE + length: so many neighbouring strings of threshold length begin at start.
PLACE = 1 << 12
_POSITION_BITS = np.uint64(31)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: np.ndarray, offsets: np.ndarray, threshold: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring positions whose strings share an anchor; no string leaves its text.

    Returns each run's text number, start, length, anchor rank, and rank as a whole.
    """
    count = len(data) - threshold + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    half = threshold // 2
    sums = prefix_sums(data)
    names = gram_names(sums, half)
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    placed = (names & ~low) | np.arange(len(names), dtype=np.uint64)
    anchor = (_smallest(placed, threshold - half + 1)[:count] & low).astype(np.int64)
    long = np.diff(offsets) >= threshold
    inside = np.zeros(count + 1, np.int32)
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - threshold + 1, -1)
    inside = np.cumsum(inside)[:count] > 0
    turn = np.ones(count, bool)
    turn[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    text_starts = offsets[:-1][long]
    turn[text_starts] = True
    edges = np.flatnonzero(turn)
    ends = np.append(edges[1:], count)
    start, end = edges[inside[edges]], ends[inside[edges]]
    whole = span_names(sums, start, end - 1 + threshold) + (anchor[start] - start).astype(np.uint64)
    text = np.searchsorted(offsets, start, side="right") - 1
    return text, start - offsets[text], end - start, names[anchor[start]], whole


def _ranked_runs(texts: DataFrame, threshold: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for row, data, offsets in text_pieces(batch.column("text")):
                text, start, length, anchor, whole = anchored_runs(data, offsets, threshold)
                columns = [anchor.view(np.int64), whole.view(np.int64), ids[row + text], start * PLACE + length]
                yield pa.record_batch(columns, ["rank", "whole", "row", "place"])

    return texts.mapInArrow(run, "rank long, whole long, row long, place long")


def _ranked_positions(texts: DataFrame, threshold: int) -> DataFrame:
    """Rank every position of the runs in `places` by its string of full length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            places = batch.column("places").to_pylist()
            for row, data, offsets in text_pieces(batch.column("text")):
                names = gram_names(prefix_sums(data), threshold)
                for text in range(len(offsets) - 1):
                    found = np.array(places[row + text], np.int64)
                    length = found % PLACE
                    first = np.cumsum(length) - length
                    at = np.arange(length.sum()) + np.repeat(found // PLACE - first, length)
                    ranks = names[at + offsets[text]].view(np.int64)
                    yield pa.record_batch(
                        [ranks, np.full(len(at), ids[row + text]), at * PLACE + 1], ["rank", "row", "place"]
                    )

    return texts.mapInArrow(run, "rank long, row long, place long")


def _touched(ids: DataFrame) -> Column:
    """Whether `row` may be among the ids."""
    wanted = id_filter(ids, "row")

    @F.pandas_udf("boolean")
    def touched(rows: pd.Series) -> pd.Series:
        return pd.Series(may_contain(wanted, rows.to_numpy()))

    return touched("row")


def repeated_places(texts: DataFrame, threshold: int) -> DataFrame:
    """For each text given as `row` and `text`, the places of all strings that occur elsewhere too."""
    same_rank = Window.partitionBy("rank")
    neighbours = same_rank.orderBy("whole")
    before, after = F.lag("whole").over(neighbours), F.lead("whole").over(neighbours)
    runs = _ranked_runs(texts, threshold).select(
        "row",
        "place",
        F.coalesce(before == F.col("whole"), F.lit(False)).alias("again"),
        F.coalesce(after == F.col("whole"), F.lit(False)).alias("soon"),
        (F.min("whole").over(same_rank) != F.max("whole").over(same_rank)).alias("several"),
    )
    runs = stored(runs.where("again or soon or several"), "runs")
    # One run of each kind stands for its copies in the second step.
    open_runs = runs.where("several and not again").groupBy("row").agg(F.collect_list("place").alias("places"))
    open_runs = stored(open_runs, "open-runs")
    positions = _ranked_positions(texts.where(_touched(open_runs)).join(open_runs, "row"), threshold)
    shared = positions.select("row", "place", F.count("*").over(same_rank).alias("holders")).where("holders > 1")
    places = runs.where("again or soon").select("row", "place").union(shared.select("row", "place"))
    return places.groupBy("row").agg(F.collect_list("place").alias("places"))


RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _cut(text: bytes, places: list[int] | None, threshold: int) -> tuple[bytes, int, int]:
    """The remaining bytes, and how many bytes and maximal spans were removed."""
    found = np.array([] if places is None else places, np.int64)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, found // PLACE, 1)
    np.add.at(change, found // PLACE + found % PLACE - 1 + threshold, -1)
    removed = np.cumsum(change)[:-1] > 0
    spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), spans


def remove_repeats(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Remove every byte covered by a string of `threshold` bytes that also starts anywhere else.

    Returns the documents with the remaining text and the columns of RESULT, which replace columns of
    those names. kept_sha256 is of the remaining bytes; where a cut splits a character, the rest of
    it is left out of the text. A null text counts as empty and stays null. Strings never cross
    documents. Repeated rows are documents of their own, so each removes the other's long strings.
    """
    if not 2 <= threshold < PLACE:
        raise ValueError(f"threshold must be from 2 to {PLACE - 1}")
    names = [column.split()[0] for column in RESULT.split(", ")]
    kept = [c for c in documents.columns if c not in names]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rest = F.struct(*(c for c in kept if c != "text")).alias("rest")
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row"), text.alias("text"), F.col("text").isNull().alias("absent"), rest)
    places = stored(repeated_places(rows.select("row", "text"), threshold), "places")
    touched = _touched(places)

    @F.pandas_udf(f"text string, {RESULT}")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        sources = [text.encode() for text in texts]
        left, removed, spans = zip(*(_cut(text, places, threshold) for text, places in zip(sources, found)))
        columns = [[x.decode("utf-8", "ignore") for x in left], [len(text) for text in sources], removed, spans]
        columns.append([hashlib.sha256(x).hexdigest() for x in left])
        return pd.DataFrame(dict(zip(["text", *names], columns)))

    counts = [F.octet_length("text").cast("long"), *[F.lit(0).cast("long")] * 2, F.sha2(F.encode("text", "UTF-8"), 256)]
    whole = F.struct(F.col("text"), *(column.alias(name) for column, name in zip(counts, names)))
    untouched = rows.where(~touched).select("rest", "absent", whole.alias("result"))
    shortened = rows.where(touched).join(places, "row", "left").select("rest", "absent", cut("text", "places").alias("result"))
    back = [
        F.when(~F.col("absent"), F.col("result.text")).alias("text") if c == "text" else F.col("rest")[c].alias(c) for c in kept
    ]
    return untouched.union(shortened).select(*back, *(F.col("result")[name].alias(name) for name in names))

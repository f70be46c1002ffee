"""Finding benchmark items in documents, also with other numbers, names or units.

Words become a template in which numbers, names and units are typed placeholders. Five-word template
windows of documents and items are joined on their names. An item counts as leaked where enough of
its windows stand in the item's order and replace each value by one value throughout the item.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.names import mixed, prefix_sums, run_names, span_names, text_pieces, trimmed, word_spans
from tillroll.llm.storage import stored

WINDOW = 5
MIN_COVERAGE = 0.75
#: Items are searched in blocks of at most about so many windows, which bounds what a task is sent.
BLOCK_WINDOWS = 1_000_000

#: Units of measure that a template leaves open.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees"
)

_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:")] = True
_NUMBER, _NAME, _UNIT = np.array([11, 13, 17], np.uint64)

WINDOWS = "doc_id long, window long, words int, position long, was array<string>"


def _folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with Latin capitals in lower case, and where a capital begins."""
    ascii_capital = (data >= 65) & (data <= 90)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    folded = data + 32 * (ascii_capital | accented).astype(np.uint8)
    ascii_capital[:-1] |= accented[1:]
    return folded, ascii_capital


def _unit_names() -> np.ndarray:
    words = [np.frombuffer(unit.encode(), np.uint8) for unit in UNITS.split()]
    return np.sort([span_names(prefix_sums(w), np.array([0]), np.array([len(w)]))[0] for w in words])


def template_words(data: np.ndarray, offsets: np.ndarray):
    """Names of all words; returns them as they are, two template readings, starts, ends and first word per text.

    Punctuation around words is left out. A name is a capitalised word within a sentence; words in
    capitals throughout are ordinary words. A reading has names and is-placeholder. The second also
    takes a capitalised word at the start of a sentence as a name where its text has it within one.
    """
    starts, ends, first = word_spans(data, offsets)
    sentence = np.zeros(len(starts), bool)
    sentence[first[first < len(starts)]] = True
    sentence[1:] |= _STOP[data[ends[:-1] - 1]]
    gap = np.concatenate([[0], np.cumsum(data == 10)])
    sentence[1:] |= gap[starts[1:]] > gap[ends[:-1]]
    starts, ends = trimmed(data, starts, ends)
    filled = ends > starts
    starts, ends, sentence = starts[filled], ends[filled], sentence[filled]
    folded, capital = _folded(data)
    names = span_names(prefix_sums(folded), starts, ends)
    capitals = np.concatenate([[0], np.cumsum(capital)])
    number = _DIGIT[data[starts]]
    unit = np.isin(names, _UNIT_NAMES)
    capitalised = capital[starts] & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1) & ~unit
    name, first = capitalised & ~sentence, np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first)).astype(np.uint64)
    own = mixed(names + text)
    opening = np.flatnonzero(capitalised & sentence)
    also = name.copy()
    also[opening] = np.isin(own[opening], own[name])
    readings = [(np.select([number, n, unit], [_NUMBER, _NAME, _UNIT], names), number | n | unit) for n in (name, also)]
    return names, readings, starts, ends, first


_UNIT_NAMES = _unit_names()


def _named_windows(plain: np.ndarray, readings: list, shorter: Iterable[int]) -> Iterator[tuple]:
    """Length, names and placeholders of all windows, and which of them no earlier reading gave."""
    as_written, earlier = run_names(plain, WINDOW), None
    for names, slots in readings:
        open_ = np.concatenate([[0], np.cumsum(slots)])
        bare = open_[WINDOW:] - open_[:-WINDOW] == WINDOW
        windows = np.where(bare, as_written, run_names(names, WINDOW))
        yield WINDOW, windows, slots, np.ones(len(windows), bool) if earlier is None else windows != earlier
        earlier = windows
    for length in shorter:
        windows = run_names(plain, length)
        yield length, windows, np.zeros(len(plain), bool), np.ones(len(windows), bool)


def template_windows(texts: DataFrame, wanted: np.ndarray | None = None, shorter: Iterable[int] = range(1, WINDOW)) -> DataFrame:
    """Template windows of every whole text: name, length, word position, and the values in its placeholders.

    A window of placeholders alone is named by its values, as its template would fit any table of numbers.
    A text of fewer words than a window is one window, named by its words as they are. With `wanted`, a
    sorted array of names, all windows of these names are returned, those of `shorter` lengths included.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for row, data, offsets in text_pieces(batch.column("text")):
                plain, readings, starts, ends, first = template_words(data, offsets)
                text_of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                for length, windows, slots, inside in _named_windows(plain, readings, shorter):
                    text = text_of_word[: len(windows)]
                    inside &= np.arange(len(windows)) + length <= first[1:][text]
                    if wanted is not None:
                        inside &= wanted[np.searchsorted(wanted, windows).clip(0, len(wanted) - 1)] == windows
                    elif length < WINDOW:
                        inside &= np.diff(first)[text] == length
                    hits = np.flatnonzero(inside & known[row + text])
                    was = [[_value(data, starts[k], ends[k]) for k in i + np.flatnonzero(slots[i : i + length])] for i in hits]
                    columns = [
                        pa.array(ids[row + text[hits]].astype(np.int64)),
                        pa.array(windows[hits].view(np.int64)),
                        pa.array(np.full(len(hits), length, np.int32)),
                        pa.array((hits - first[text[hits]]).astype(np.int64)),
                        pa.array(was, pa.list_(pa.string())),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "window", "words", "position", "was"])

    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, WINDOWS)


def _value(data: np.ndarray, start: int, end: int) -> str:
    return data[start:end].tobytes().decode("utf-8", "replace").lower()


def _agreeing(windows: list[tuple]) -> list[tuple]:
    """The windows that replace each value by its most frequent new value."""
    votes = defaultdict(Counter)
    for _, _, slots in windows:
        for old, new in slots:
            votes[old][new] += 1
    chosen = {old: min(news, key=lambda new: (-news[new], new)) for old, news in votes.items()}
    return sorted(window for window in windows if all(chosen[old] == new for old, new in window[2]))


def _alignment(windows: Iterable[dict]) -> tuple[int, bool]:
    """How many windows of an item one copy of it holds, and whether the copy has other values.

    The distance between item and text at which most windows agree comes first. Windows at other distances,
    as after an inserted word, count where they keep the item's order and the values found so far.
    """
    distances = defaultdict(list)
    for window in windows:
        slots = [(slot["item_was"], slot["was"]) for slot in window["slots"]]
        distances[window["position"] - window["item_position"]].append((window["item_position"], window["position"], slots))
    agreed = {distance: _agreeing(found) for distance, found in distances.items()}
    best = min(agreed, key=lambda distance: (-len(agreed[distance]), distance))
    places, values = [], {}
    for distance in sorted(agreed, key=lambda distance: (abs(distance - best), distance)):
        for item_position, position, slots in agreed[distance]:
            at = bisect_left(places, (item_position,))
            after = at == 0 or places[at - 1][1] < position
            before = at == len(places) or (places[at][0] > item_position and places[at][1] > position)
            if after and before and all(values.get(old, new) == new for old, new in slots):
                places.insert(at, (item_position, position))
                values.update(slots)
    return len(places), any(old != new for old, new in values.items())


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Return doc_id, item_id, coverage and whether values were changed, for each leaked item of a document.

    An item has leaked where a document holds at least `min_coverage` of its template windows in their order.
    Windows whose values do not replace the item's consistently do not count. Items of fewer words than a
    window match only as they are written. Null or empty texts and null ids never match, and without
    documents or items there are no rows. Repeated documents and items give one row per pair of ids.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("doc_id"), "text")
    items = stored(template_windows(items).withColumnRenamed("doc_id", "item_id").distinct(), "item-windows")
    blocks = -(-items.select("window").distinct().count() // BLOCK_WINDOWS)
    shorter = [row.words for row in items.where(F.col("words") < WINDOW).select("words").distinct().collect()]
    found = None
    for block in range(blocks):
        part = items.where(F.pmod("window", F.lit(blocks)) == block).select("window").distinct()
        wanted = np.sort(part.toPandas()["window"].to_numpy(np.int64).view(np.uint64))
        hits = template_windows(documents, wanted, shorter)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double, changed boolean")
    theirs = items.select("item_id", "window", F.col("position").alias("item_position"), F.col("was").alias("item_was"))
    pairs = found.drop("words").distinct().join(theirs, "window")
    window = F.struct("item_position", "position", F.arrays_zip("item_was", "was").alias("slots"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("position").alias("size"))
    shared = pairs.groupBy("doc_id", "item_id").agg(F.collect_set(window).alias("windows")).join(sizes, "item_id")
    # Most pairs share a common phrase only; they are left out before any window is aligned.
    enough = F.size(F.array_distinct("windows.item_position")) / F.col("size") >= min_coverage

    @F.pandas_udf("matched long, changed boolean")
    def alignments(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_alignment(windows) for windows in found], columns=["matched", "changed"])

    coverage = F.col("found.matched") / F.col("size")
    aligned = shared.where(enough).select("doc_id", "item_id", "size", alignments("windows").alias("found"))
    return aligned.where(coverage >= min_coverage).select("doc_id", "item_id", coverage.alias("coverage"), "found.changed")

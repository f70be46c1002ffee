"""The phrases of each language whose words belong together most, found best first.

A phrase scores by how often it occurs against the counts of its two parts. Words and word pairs are counted
for all texts. Longer phrases are only counted where they can matter: no phrase that starts with a pair
scores higher than the pair's count against its first word's. So phrases grow from the pairs with the highest
such bounds first, and from ever more pairs until enough survivors lie above all that is still uncounted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.hash_table import PARTS, HashTable, build, merged, parts, unpacked
from tillroll.llm.names import mixed, prefix_sums, run_names, span_names, text_pieces, word_spans
from tillroll.llm.storage import id_filter, may_contain, shared_folder, stored

NO_LANGUAGE = "und"
MIN_COUNT = 10
TOP = 2_000
SCALE = 1_000_000
#: A phrase gives way to a longer one that has at least this percentage of its occurrences.
COVERED_PERCENT = 50
#: How many pairs the first frontier aims at for each phrase wanted, and by what factor later ones grow.
FIRST_FRONTIER = 2
GROWTH = 8
#: Thresholds are multiples of this score, so that finding them takes few rows.
STEP = 1_000
#: Different phrases that a task gathers before it passes them on.
PART_PHRASES = 500_000
#: Names of pairs that a task gathers before it passes them on, and bytes of names in a part of their table.
PART_NAMES = 4_000_000
SHARD_BYTES = 32_000_000
#: Texts that are named at a time.
ROWS = 500
#: Each language's best phrases are chosen in so many parts first.
RANKING_PARTS = 64

_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORDS = np.arange(256, dtype=np.uint8)
_WORDS[_MARKS] = ord(" ")

COUNTED = "lang string, phrase string, name long, a long"


class _Counts:
    """Counts of different phrases in a task, by name."""

    def __init__(self):
        self.parts: list[tuple] = []
        self.size = 0

    def add(self, names: np.ndarray, counts: np.ndarray, langs: pa.Array, phrases: pa.Array) -> None:
        self.parts.append((names, counts, langs, phrases))
        self.size += len(names)

    def batch(self) -> pa.RecordBatch:
        names, counts = (np.concatenate([part[k] for part in self.parts]) for k in (0, 1))
        langs, phrases = (pa.concat_arrays([part[k] for part in self.parts]) for k in (2, 3))
        names, first, back = np.unique(names, return_index=True, return_inverse=True)
        totals = np.zeros(len(names), np.int64)
        np.add.at(totals, back, counts)
        first = pa.array(first)
        self.parts, self.size = [], 0
        columns = [langs.take(first), phrases.take(first).cast(pa.string()), pa.array(names.view(np.int64)), pa.array(totals)]
        return pa.record_batch(columns, ["lang", "phrase", "name", "a"])


def _named_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield for runs of texts: their bytes, each word's start, end, row and name, and whether the next is in its piece."""
    langs = batch.column("lang").dictionary_encode()
    salts = [hashlib.md5(lang.encode()).digest()[:8] for lang in langs.dictionary.to_pylist()]
    salts = np.frombuffer(b"".join(salts), np.uint64)[langs.indices.to_numpy()]
    for at in range(0, len(batch), ROWS):
        for row, data, offsets in text_pieces(batch.column("text")[at : at + ROWS]):
            starts, ends, first = word_spans(_WORDS[data], offsets)
            rows = np.repeat(np.arange(at + row, at + row + len(first) - 1), np.diff(first))
            names = mixed(span_names(prefix_sums(data, fold_case=True), starts, ends) + salts[rows])
            marks = np.cumsum(_MARKS[data], dtype=np.int32)
            joined = np.zeros(len(starts), bool)
            joined[:-1] = (marks[starts[1:]] == marks[ends[:-1] - 1]) & (rows[1:] == rows[:-1])
            yield data, starts, ends, rows, names, joined


def _starts(wanted: np.ndarray, joined: np.ndarray, length: int) -> np.ndarray:
    """Where phrases of `length` words start that are wanted and lie in one piece."""
    count = max(0, len(joined) - length + 1)
    found = wanted[:count].copy()
    for step in range(length - 1):
        found &= joined[step : step + count]
    return np.flatnonzero(found)


def _count(texts: DataFrame, length: int, wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Count phrases of `length` words per language.

    `wanted` takes the names of all words in a run of texts and tells for each whether a phrase may start there.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for batch in batches:
            for data, starts, ends, rows, words, joined in _named_words(batch):
                at = _starts(wanted(words), joined, length)
                if not len(at):
                    continue
                names = words if length == 1 else run_names(words, length)
                names, one, often = np.unique(names[at], return_index=True, return_counts=True)
                one = at[one]
                spaced = _WORDS[data]
                solid = np.frombuffer(spaced[~_blank(spaced)].tobytes().lower(), np.uint8)
                edges = np.concatenate([[0], np.cumsum(ends - starts)])
                buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(solid)]
                spelled = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
                phrases = [spelled.take(pa.array(one + step)) for step in range(length)]
                phrases = pc.binary_join_element_wise(*phrases, pa.scalar(b" ", pa.large_binary()))
                counts.add(names, often, batch.column("lang").take(pa.array(rows[one])), phrases)
                if counts.size > PART_PHRASES:
                    yield counts.batch()
        if counts.size:
            yield counts.batch()

    found = texts.mapInArrow(read, COUNTED).groupBy("lang", "phrase", "name")
    return found.agg(F.sum("a").alias("a"))


def _common_pairs(texts: DataFrame, common_words: np.ndarray, words: int, min_count: int) -> HashTable:
    """A table of the names of all pairs that occur `min_count` times.

    Most pairs are rare. They are counted by name alone, in sorted arrays, and never written out as text.
    """
    bits = (12 * words // SHARD_BYTES).bit_length()
    folder = f"{shared_folder(texts.sparkSession)}/common-pairs-{uuid.uuid4().hex}"

    def batch_of(names: list[np.ndarray]) -> pa.RecordBatch:
        found, often = np.unique(np.concatenate(names), return_counts=True)
        columns = zip(*parts(found, often, bits))
        types = (pa.int32(), pa.binary(), pa.binary())
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, types)], ["shard", "names", "amounts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for *_, names, joined in _named_words(batch):
                at = _starts(_in_a_row(names, common_words, 2), joined, 2)
                if len(at):
                    waiting.append(run_names(names, 2)[at])
                    size += len(at)
                if size > PART_NAMES:
                    yield batch_of(waiting)
                    waiting, size = [], 0
        if size:
            yield batch_of(waiting)

    def keep(group: pd.DataFrame) -> pd.DataFrame:
        names = unpacked(group["names"])
        names, often = merged(names, np.frombuffer(b"".join(group["amounts"]), np.float32))
        often_enough = often >= min_count
        rows = parts(names[often_enough], often[often_enough], bits)
        return pd.DataFrame(rows, columns=["shard", "names", "amounts"])

    common = texts.mapInArrow(read, PARTS).groupBy("shard").applyInPandas(keep, PARTS)
    build(common, folder, bits, 1).agg(F.sum("size")).collect()
    return HashTable(folder, bits, 1)


def _in_a_row(names: np.ndarray, known: np.ndarray, length: int) -> np.ndarray:
    """Where `length` names in a row may be known; the last places are not to be used."""
    found = may_contain(known, names.view(np.int64))
    out = found.copy()
    for step in range(1, length):
        out[:-step] &= found[step:]
    return out


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data == 9)


def _score(a: str, l: str, r: str) -> Column:
    """SCALE * a * a / (l * r), rounded down, exact for counts of up to 15 digits."""
    a, l, r = (f"cast({count} as decimal(19, 0))" for count in (a, l, r))
    return F.expr(f"({SCALE} * ({a} * {a})) div ({l} * {r})")


def _part(first: int, last: int) -> Column:
    """The words `first` to `last` of the phrase, counted from 0, joined by spaces."""
    return F.array_join(F.slice(F.split("phrase", " "), first + 1, last - first + 1), " ")


def _with_count(phrases: DataFrame, part: Column, counts: DataFrame, name: str) -> DataFrame:
    """Add the count of a part of each phrase."""
    counts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias(name))
    return phrases.withColumn("part", part).join(counts, ["lang", "part"]).drop("part")


def _thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """For each language a score that at least `wanted` pairs reach, or 0 where there are fewer."""
    level = F.floor(F.col("score") / STEP) * STEP
    levels = pairs.groupBy("lang", level.alias("level")).agg(F.count("*").alias("pairs"))
    above = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.desc("level")))
    reached = F.max(F.when(F.col("above") >= wanted, F.col("level")))
    return levels.withColumn("above", above).groupBy("lang").agg(F.coalesce(reached, F.lit(0)).alias("threshold"))


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language by score, count and text, with their rank."""
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    some = phrases.withColumn("part", part)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return some.where(F.col("rank") <= top).withColumn("rank", rank).where(F.col("rank") <= top)


def mine_phrases(documents: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """Return each language's best phrases of two and three words: lang, rank, phrase, a, l, r, n and score.

    Texts in lower case (A-Z only) are cut at punctuation and line ends, then into words at spaces and tabs.
    a is how often the phrase occurs, at least `min_count`; l and r are the counts of its first and second part,
    cut where the score is lowest, and n that of all words. The score is a * a / (l * r) in millionths.
    A pair inside a longer phrase with at least half of its occurrences is left out. Equal scores are ordered
    by a, largest first, then by the phrase's bytes. A null language is `und`; null and empty texts have no
    words; repeated rows count each time. Languages without such phrases, and empty tables, give no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    texts = documents.select(lang, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    all_words = stored(_count(texts, 1, lambda words: np.ones(len(words), bool)), "words")
    totals = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = all_words.where(F.col("a") >= min_count)
    common_words = id_filter(words, "name")

    n = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common_pairs = _common_pairs(texts, common_words, n, min_count)

    def pair_is_common(words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), bool)
        out[:-1] = common_pairs.find(run_names(words, 2))[:, 0] > 0
        return out

    pairs = _count(texts, 2, pair_is_common).where(F.col("a") >= min_count)
    pairs = _with_count(_with_count(pairs, _part(0, 0), words, "l"), _part(1, 1), words, "r")
    bound = F.expr(f"({SCALE} * cast(a as decimal(19, 0))) div l")
    pairs = stored(pairs.withColumns({"score": _score("a", "l", "r"), "bound": bound}), "pairs")

    waiting, frontier, settled = totals.select("lang"), FIRST_FRONTIER * top, []
    while True:
        thresholds = stored(_thresholds(pairs, frontier).join(waiting, "lang"), "thresholds")
        if thresholds.isEmpty():
            break
        near = pairs.join(thresholds, "lang")
        grown = id_filter(near.where("bound >= threshold"), "name")
        # A pair above the threshold may also give way to a phrase that ends with it.
        ended = id_filter(near.where("score >= threshold"), "name")

        def open_at(words: np.ndarray, grown=grown, ended=ended) -> np.ndarray:
            names = run_names(words, 2).view(np.int64)
            out = np.zeros(len(words), bool)
            out[: max(0, len(names) - 1)] = may_contain(grown, names[:-1]) | may_contain(ended, names[1:])
            # All parts of a common phrase are common.
            at = np.flatnonzero(out)
            pairs = common_pairs.find(names.view(np.uint64)[np.concatenate([at, at + 1])])[:, 0] > 0
            out[at] = pairs[: len(at)] & pairs[len(at) :]
            return out

        triples = _count(texts, 3, open_at).where(F.col("a") >= min_count)
        for part, counts, name in ((0, 0), words, "l1"), ((1, 2), pairs, "r1"), ((0, 1), pairs, "l2"), ((2, 2), words, "r2"):
            triples = _with_count(triples, _part(*part), counts, name)
        cuts = [F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
        triples = stored(triples.withColumn("cut", F.array_min(F.array(*cuts))), "triples")

        inside = [triples.select("lang", _part(k, k + 1).alias("phrase"), F.col("a").alias("longer")) for k in (0, 1)]
        inside = inside[0].union(inside[1]).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        columns = ["lang", "phrase", "a", "l", "r", "score", "threshold"]
        covered = F.coalesce(100 * F.col("longer") >= COVERED_PERCENT * F.col("a"), F.lit(False))
        alone = near.where("score >= threshold").join(inside, ["lang", "phrase"], "left").where(~covered).select(columns)
        longer = triples.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").join(thresholds, "lang")
        found = stored(alone.union(longer.where("score >= threshold").select(columns)), "surviving-phrases")

        # All phrases above its threshold are known, so a language with enough of them is settled.
        enough = found.groupBy("lang").agg(F.count("*").alias("phrases"))
        ready = thresholds.join(enough, "lang", "left").where((F.col("threshold") == 0) | (F.col("phrases") >= top))
        settled.append(found.join(ready.select("lang"), "lang"))
        waiting = thresholds.join(ready, "lang", "left_anti").select("lang")
        frontier *= GROWTH
    if not settled:
        return documents.sparkSession.createDataFrame([], RESULT)
    all_found = settled[0]
    for part in settled[1:]:
        all_found = all_found.union(part)
    return _best(all_found, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


RESULT = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"

"""An interpolated modified Kneser-Ney model of word runs, counted in Spark over all training texts.

Each length of runs up to the model's order has a table of sorted hash arrays (`hash_table`) that workers
map into memory. The longest runs have only their count. A shorter run has its count, how many different
words precede it, and as a context of the next longer runs their summed weight and how many of them weigh
1, 2 and more. A longest run weighs its count, a shorter one the number of words that precede it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hash_table import PARTS, HashTable, build, merged, parts
from tillroll.llm.names import mixed, text_pieces, word_names
from tillroll.llm.storage import shared_folder, shuffles_freed

#: Words in the longest runs.
ORDER = 3
#: Names of a text's borders; no word has them but by a collision of 64-bit names.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Texts of about so many bytes share one shard of a table.
SHARD_BYTES = 16_000_000
#: Texts are scored in pieces of about so many bytes. Larger ones are only of use in counting, where runs are merged.
SCORED_BYTES = 1 << 21

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _history(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Names of all tokens (each text's words, then END), of those 1, 2, ... places before, and first token per text."""
    words, first = word_names(data, offsets)
    first = first + np.arange(len(first))
    tokens = np.full(first[-1], END)
    is_word = np.ones(len(tokens), bool)
    is_word[first[1:] - 1] = False
    tokens[is_word] = words
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    return [np.where(place < back, START, np.roll(tokens, back)) for back in range(order)], first


def _runs(history: list[np.ndarray], length: int, back: int = 0) -> np.ndarray:
    """Names of the runs of `length` tokens that end `back` places before each token."""
    name = history[back + length - 1]
    for token in history[back : back + length - 1][::-1]:
        name = mixed(name * np.uint64(0x9E3779B97F4A7C15) + token)
    return name


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from how many names have each count."""
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), n - 0.05) for n, d in enumerate(found, 1))])


def _discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class LanguageModel:
    """Where a model's tables lie, and its corpus totals. Discounts are by length of runs, from 1."""

    folder: str
    bits: int
    order: int
    train_tokens: int
    vocabulary: int
    different_pairs: int
    discounts: tuple[np.ndarray, ...]
    word_levels: tuple[int, int, int]

    def tables(self) -> list[HashTable]:
        return [_table(self.folder, self.bits, length, self.order) for length in range(1, self.order + 1)]

    def log10_probabilities(self, tables: list[HashTable], history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each token, log10 of its probability after those before it, and how often it occurs in training."""
        runs = tables[0].find(history[0])
        counts = runs[:, 0]
        left = float(self.discounts[0][1:] @ np.array(self.word_levels))
        chance = (_discounted(runs[:, 1], self.discounts[0]) + left / (self.vocabulary + 1)) / max(self.different_pairs, 1)
        if not self.different_pairs:
            chance = np.ones(len(history[0]))
        for length in range(2, self.order + 1):
            context = tables[length - 2].find(_runs(history, length - 1, 1))[:, 2:]
            weight = tables[length - 1].find(_runs(history, length))[:, 0 if length == self.order else 1]
            discounts, total = self.discounts[length - 1], np.maximum(context[:, 0], 1)
            longer = (_discounted(weight, discounts) + context[:, 1:] @ discounts[1:] * chance) / total
            chance = np.where(context[:, 0] > 0, longer, chance)
        return np.log10(chance), counts


def _table(folder: str, bits: int, length: int, order: int) -> HashTable:
    return HashTable(f"{folder}/{length}", bits, 1 if length == order else 6)


def _counted(texts: DataFrame, bits: int, length: int, order: int, longer: HashTable | None) -> DataFrame:
    """Rows for `build`: the runs of one length in each piece of the texts, merged."""

    def count(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence of a longer run adds its share, so that every different one adds one in all."""
        if longer is None:
            return _runs(history, length), np.ones((len(history[0]), 1))
        found = longer.find(_runs(history, length + 1))
        share, weight = 1 / np.maximum(found[:, 0], 1), found[:, 0 if length + 1 == order else 1]
        run, context = np.zeros((2, len(share), 6))
        run[:, 0], run[:, 1] = 1, share
        context[:, 2] = weight * share
        context[np.arange(len(share)), 2 + np.clip(weight, 1, 3).astype(int)] = share
        return np.concatenate([_runs(history, length), _runs(history, length, 1)]), np.concatenate([run, context])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_pieces(batch.column("text")):
                rows = parts(*merged(*count(_history(data, offsets, order)[0])), bits)
                yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)

    SCHEMA = pa.schema([("shard", pa.int32()), ("names", pa.binary()), ("amounts", pa.binary())])
    return texts.select(F.col("text").cast("string")).mapInArrow(run, PARTS)


def train(texts: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count all runs of up to `order` words of the column `text` and write the model to the shared folder.

    A null text counts as empty; an empty text is a single END. A table without rows gives a model
    in which every token has the same probability.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    folder = f"{shared_folder(texts.sparkSession)}/language-model-{uuid.uuid4().hex}"
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (int(size) // SHARD_BYTES).bit_length())
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("size", "total", "n1", "n2", "n3", "n4")]
    levels, longer = {}, None
    for length in range(order, 0, -1):
        rows = _counted(texts, bits, length, order, longer)
        longer = _table(folder, bits, length, order)
        built = build(rows, longer.folder, bits, longer.columns, levels=0 if length == order else 1)
        with shuffles_freed(texts.sparkSession):
            levels[length] = built.agg(*totals).first()
    words = levels[1]
    vocabulary = words["size"] - (1 if words["size"] else 0)  # START is in the table as a context
    return LanguageModel(
        folder,
        bits,
        order,
        levels[order]["total"],
        vocabulary,
        words["total"],
        tuple(_discounts(*(levels[length][f"n{i}"] for i in range(1, 5))) for length in range(1, order + 1)),
        (words["n1"], words["n2"], vocabulary - words["n1"] - words["n2"]),
    )


def score(documents: DataFrame, model: LanguageModel, held_out: Column) -> DataFrame:
    """Score every whole text; returns SCORES and the number of training tokens.

    score is the model's log10 probability of the text's tokens, its end included. base_score is that
    of a word model with one added to each count. A null text counts as empty; repeated rows are
    scored each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        divisor = model.train_tokens + model.vocabulary + 1
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text"), SCORED_BYTES):
                history, first = _history(data, offsets, model.order)
                logs, counts = model.log10_probabilities(tables, history)
                sums = [np.add.reduceat(x, first[:-1]) for x in ((counts > 0).astype(np.int64), np.log10((counts + 1) / divisor), logs)]
                part = batch.slice(row, len(offsets) - 1)
                columns = [part.column("doc_id"), part.column("held_out"), np.diff(first), sums[0]]
                yield pa.record_batch([*map(pa.array, columns), *map(pa.array, sums[1:])], NAMES)

    NAMES = [column.split()[0] for column in SCORES.split(", ")]
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    return rows.mapInArrow(run, SCORES).withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))

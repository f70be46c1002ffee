"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.names import mixed, prefix_sums, span_names, text_pieces, trimmed, word_spans
from tillroll.llm.storage import stored

#: Labelled documents that lexicon, trees and calibration are fitted on together, at most.
MAX_LABELLED = 30_000
#: Words are told apart by so many leading bytes, which joins their inflected forms.
STEM_BYTES = 6
#: The lexicon holds at most so many stems, each in at least MIN_TOXIC toxic documents of the sample.
MAX_LEXICON = 2_000
MIN_TOXIC = 6
MIN_LOG_ODDS = 1.5
#: A lexicon word is aimed at somebody if a word of SECOND_PERSON stands within so many words.
NEAR = 5
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu te toi ton ta tes vous votre vos usted ti"

FEATURES = (
    "words lexicon_density lexicon_strength lexicon_most lexicon_share aimed_density "
    "capitals exclamations questions obfuscated symbols digits"
).split()


def _mask(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[ord(c) for c in characters]] = True
    return found


_CAPITAL, _LETTER = _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _mask("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT, _SYMBOL = _mask("0123456789"), _mask("#*$%&|<>@")


def _per_span(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(mask)])
    return sums[ends] - sums[starts]


def _stems(data: np.ndarray, offsets: np.ndarray):
    """Names of the stems of all words, their spans without marks at either end, and first word per text."""
    starts, ends, first = word_spans(data, offsets)
    inner, clean = trimmed(data, starts, ends)
    marks = clean <= inner  # a word of marks alone stays as it is
    starts, clean = np.where(marks, starts, inner), np.where(marks, ends, clean)
    sums = prefix_sums(data, fold_case=True)
    return span_names(sums, starts, np.minimum(clean, starts + STEM_BYTES)), starts, clean, first


def _names_of(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return np.sort(_stems(data, np.array([0, len(data)]))[0])


def _stem_counts(sample: DataFrame) -> DataFrame:
    """Count for each stem the toxic and the other documents that contain it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for row, data, offsets in text_pieces(batch.column("text")):
                stems, _, _, first = _stems(data, offsets)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                _, once = np.unique(mixed(stems + text.astype(np.uint64)), return_index=True)
                label = toxic[row + text[once]]
                names, back = np.unique(stems[once], return_inverse=True)
                ones, zeros = (np.bincount(back, label == k, len(names)).astype(np.int64) for k in (1, 0))
                yield pa.record_batch([names.view(np.int64), ones, zeros], ["stem", "toxic", "other"])

    counts = sample.select("text", "toxic").mapInArrow(run, "stem long, toxic long, other long")
    return counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The stems that tell toxic documents best, as sorted names, with their log odds."""
    sizes = sample.groupBy("toxic").count().collect()
    size = {row["toxic"]: row["count"] for row in sizes}
    odds = F.log((F.col("toxic") + 0.5) / (size.get(1, 0) + 1)) - F.log((F.col("other") + 0.5) / (size.get(0, 0) + 1))
    strongest = _stem_counts(sample).where(F.col("toxic") >= MIN_TOXIC).withColumn("odds", odds)
    rows = strongest.where(F.col("odds") >= MIN_LOG_ODDS).orderBy(F.desc("odds"), "stem").limit(MAX_LEXICON).collect()
    names = np.array([row["stem"] for row in rows], np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], np.array([row["odds"] for row in rows], np.float64)[order]


def text_features(documents: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], *keep: str) -> DataFrame:
    """Compute FEATURES over every whole text; a null or empty text has zeros throughout."""
    names, odds = lexicon

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        second = _names_of(SECOND_PERSON)
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1).drop_columns(["text"])
                stems, starts, ends, first = _stems(data, offsets)
                words = np.maximum(np.diff(first), 1)
                size = np.maximum(np.diff(offsets), 1)

                def total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
                    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
                    return sums[edges[1:]] - sums[edges[:-1]]

                weight = np.zeros(len(stems))
                if len(names):
                    at = np.searchsorted(names, stems).clip(0, len(names) - 1)
                    weight = np.where(names[at] == stems, odds[at], 0.0)
                hit = weight > 0
                you = np.concatenate([[0], np.cumsum(np.isin(stems, second))])
                i = np.arange(len(stems))
                text = np.repeat(np.arange(len(words)), np.diff(first))
                near = you[np.minimum(i + NEAR + 1, first[1:][text])] > you[np.maximum(i - NEAR, first[:-1][text])]
                letters, others = (_per_span(m[data], starts, ends) for m in (_LETTER, _DIGIT | _SYMBOL))
                most = np.zeros(len(words))
                np.maximum.at(most, text[hit], weight[hit])
                hits = total(hit, first)
                columns = [
                    np.log1p(np.diff(first)),
                    hits / words,
                    total(weight, first) / words,
                    most,
                    np.log1p(hits),
                    total(hit & near, first) / words,
                    *(total(m[data], offsets) / size for m in (_CAPITAL, _mask("!"), _mask("?"))),
                    total((letters > 0) & (others > 0), first) / words,
                    *(total(m[data], offsets) / size for m in (_SYMBOL, _DIGIT)),
                ]
                yield pa.record_batch([*part.columns, *map(pa.array, columns)], [*part.schema.names, *FEATURES])

    kept = documents.select(*keep, "text")
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    return kept.mapInArrow(run, ", ".join([*types, *(f"{name} double" for name in FEATURES)]))


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """Score every document from 0 to 1; returns doc_id, held_out, score and predicted.

    Learns from labelled documents that are not held out: at most MAX_LABELLED, chosen by a hash of
    doc_id. Half of them give the lexicon, a third the trees and a sixth the calibration. Rows with a
    null label or doc_id are not learned from. Without labels of both kinds every score is 0.
    Repeated rows are scored each time; null and empty texts are scored by their features.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    marks = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long")).where("toxic in (0, 1)")
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = texts.where("not held_out").join(marks, "doc_id").withColumn("part", F.pmod(order, F.lit(6)))
    share = min(1.0, MAX_LABELLED / max(1, marks.count()))
    sample = stored(chosen.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)), "labelled")
    lexicon = learn_lexicon(sample.where("part < 3"))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fitted = stored(text_features(sample.where("part >= 3"), lexicon, "toxic", "part"), "toxicity-features")
    trees_rows, calibration = fitted.where("part < 5"), fitted.where("part = 5")
    everything = text_features(texts, lexicon, "doc_id", "held_out")
    if min(frame.select("toxic").distinct().count() for frame in (trees_rows, calibration)) < 2:
        return everything.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7)
    model = trees.fit(gather.transform(trees_rows))

    def raw_scores(rows: DataFrame) -> DataFrame:
        scored = model.transform(gather.transform(rows))
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("probability", "rawPrediction", "prediction")

    isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score")
    scored = isotonic.fit(raw_scores(calibration)).transform(raw_scores(everything))
    # The raw score breaks ties between documents on one step of the calibration.
    score = F.least(F.greatest(0.999 * F.col("score") + 0.001 * F.col("raw"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )

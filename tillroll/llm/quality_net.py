"""A byte-level convolutional network, in numpy, that scores the quality of whole texts.

Learned filters look at overlapping chunks of CHUNK bytes, one every STEP bytes, from the first byte
to the last. The strongest response of each filter in a text is kept, and these are combined into
one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.names import text_pieces

STEP = 4
BLOCKS = 3
CHUNK = STEP * BLOCKS
BYTE_VALUES = 8
FILTERS = 32
#: Labelled documents that the network is fitted on, at most, and texts among them by total bytes.
MAX_LABELLED = 5_000
EPOCHS = 6
#: A text is convolved in parts of at most about so many bytes, which bounds a task's memory.
PART_BYTES = 1 << 20


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts on borders of STEP bytes with zeros after each, and the first chunk of each text."""
    sizes = np.diff(offsets)
    steps = np.maximum(-(-sizes // STEP), 1) + BLOCKS - 1
    first = np.concatenate([[0], np.cumsum(steps)])
    out = np.zeros(first[-1] * STEP, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * STEP - offsets[:-1], sizes)] = data
    return out, first


@dataclass
class Network:
    """Byte vectors, filters (one row per value of a chunk) and the weights of the filters' maxima."""

    values: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> Network:
        random = np.random.default_rng(seed)
        shapes = ((256, BYTE_VALUES), (CHUNK * BYTE_VALUES, FILTERS), (FILTERS,), (FILTERS,), (1,))
        scales = (0.5, (2 / (CHUNK * BYTE_VALUES)) ** 0.5, 0.0, 0.3, 0.0)
        return cls(*((random.standard_normal(s) * k).astype(np.float32) for s, k in zip(shapes, scales)))

    def parameters(self) -> list[np.ndarray]:
        return [self.values, self.filters, self.bias, self.weights, self.offset]

    def responses(self, padded: np.ndarray) -> np.ndarray:
        """Responses of all filters to the chunks that begin at every STEP bytes."""
        rows = self.values[padded].reshape(-1, STEP * BYTE_VALUES)
        blocks = self.filters.reshape(BLOCKS, STEP * BYTE_VALUES, FILTERS)
        count = len(rows) - BLOCKS + 1
        out = rows[:count] @ blocks[0]
        for k in range(1, BLOCKS):
            out += rows[k : k + count] @ blocks[k]
        return out

    def strongest(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text the largest response of each filter over the whole text."""
        padded, first = _padded(data, offsets)
        last = first[1:] - (BLOCKS - 1)
        out = np.full((len(offsets) - 1, FILTERS), -np.inf, np.float32)
        step = PART_BYTES // STEP
        for a in range(0, int(last[-1]), step):
            b = min(a + step, int(last[-1]))
            found = self.responses(padded[a * STEP : (b + BLOCKS - 1) * STEP])
            texts = np.arange(np.searchsorted(last, a, side="right"), np.searchsorted(first[:-1], b))
            edges = np.stack([np.maximum(first[texts], a), np.minimum(last[texts], b)], 1)
            texts, edges = texts[edges[:, 0] < edges[:, 1]], edges[edges[:, 0] < edges[:, 1]] - a
            flat = edges.ravel()
            best = np.maximum.reduceat(found, flat[:-1] if flat[-1] == b - a else flat, axis=0)[::2]
            out[texts] = np.maximum(out[texts], best)
        return out

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.strongest(data, offsets) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30).astype(np.float64)))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over a batch."""
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        padded, first = _padded(np.concatenate(texts), offsets)
        found = self.responses(padded)
        best = np.stack([found[a : b - BLOCKS + 1].argmax(0) + a for a, b in zip(first[:-1], first[1:])])
        raw = np.take_along_axis(found, best, 0) + self.bias
        pooled = np.maximum(raw, 0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))
        error = ((score - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights * (raw > 0)
        bytes_ = padded[best[:, :, None] * STEP + np.arange(CHUNK)]
        seen = self.values[bytes_].reshape(len(texts), FILTERS, -1)
        values = np.zeros_like(self.values)
        np.add.at(values, bytes_, (back[:, :, None] * self.filters.T).reshape(*bytes_.shape, BYTE_VALUES))
        return [values, np.einsum("bf,bfk->kf", back, seen), back.sum(0), error @ pooled, error.sum(keepdims=True)]


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 5, batch: int = 32, rate: float = 0.004) -> Network:
    """Fit a network by Adam on whole labelled texts."""
    net, random = Network.fresh(seed), np.random.default_rng(seed)
    arrays = [np.frombuffer(text, np.uint8) for text in texts]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    steps = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(arrays))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            steps += 1
            pace = rate * (1 - epoch / EPOCHS) * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            for p, g, (m, v) in zip(net.parameters(), net.gradients([arrays[i] for i in chosen], labels[chosen]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * m / (np.sqrt(v) + 1e-7)
    return net


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score every document from 0 to 1; returns doc_id, held_out, score and predicted.

    Learns from labelled documents that are not held out: at most about MAX_LABELLED, chosen by a hash
    of doc_id. Rows with a null label or doc_id are not learned from. Without labels every score
    is 0.5. Null texts count as empty; repeated rows are scored each time.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    marks = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("long")).where("quality in (0, 1)")
    marks = marks.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, MAX_LABELLED / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = texts.where("not held_out").join(marks, "doc_id").orderBy("doc_id").select("text", "quality").collect()
    net = None
    if rows:
        net = fit([(row["text"] or "").encode() for row in rows], np.array([row["quality"] for row in rows], np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                score = net.probabilities(data, offsets) if net else np.full(len(part), 0.5)
                columns = [part.column("doc_id"), part.column("held_out"), pa.array(score)]
                yield pa.record_batch(columns, ["doc_id", "held_out", "score"])

    scored = texts.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

"""A quality classifier over random-indexing word vectors.

Every word has a fixed sparse random index vector. A word's own vector adds up the index vectors of
its neighbours over the whole collection, so words used alike get alike vectors. A document is the
mean of its words' vectors, and a small two-layer network turns it into a probability, calibrated
with a temperature. Words share a fixed number of slots, which bounds the table of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.llm.text import SubstringHashes, mix, slices, text_bytes

SLOTS = 1 << 15
DIMENSIONS = 32
#: Non-zero entries of an index vector.
ENTRIES = 4
#: Rows of the word table that travel together.
BLOCK = 512

#: The network learns from at most so many labelled documents, chosen by a hash of their id.
MOST_LABELLED = 20_000

#: Byte classes: white space, letters (with all bytes of non-ASCII characters), digits, other signs.
_KIND = np.full(256, 3, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def _slots(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each token (a run of letters, digits or signs, case kept) and each text's first token.

    Slot 0 stands for a token that repeats the one before it.
    """
    kind = _KIND[raw]
    change = np.ones(len(raw), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(raw))
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    hashes = SubstringHashes(raw).spans(starts, ends)
    slots = (hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    slots[1:][hashes[1:] == hashes[:-1]] = 0
    return slots, np.searchsorted(starts, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For every slot, the positions and the signs of its index vector's non-zero entries."""
    bits = mix(np.arange(SLOTS * ENTRIES, dtype=np.uint64) + np.uint64(1)).reshape(SLOTS, ENTRIES)
    return (bits % np.uint64(DIMENSIONS)).astype(np.int64), np.where(bits >> np.uint64(63), 1, -1)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every slot, learned from the neighbours of each word in all texts.

    Vectors have length 1, times a weight that falls with the word's frequency.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        table = np.zeros((SLOTS, DIMENSIONS + 1), np.int64)
        for batch in batches:
            raw, offsets = text_bytes(batch.column(0))
            for a, b in slices(offsets):
                slots, first = _slots(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                together = np.ones(len(slots), bool)
                together[first[:-1][np.diff(first) > 0]] = False
                right = np.flatnonzero(together)
                left = right - 1
                for word, near in ((slots[left], slots[right]), (slots[right], slots[left])):
                    for e in range(ENTRIES):
                        sums = np.bincount(word * DIMENSIONS + places[near, e], signs[near, e], SLOTS * DIMENSIONS)
                        table[:, :DIMENSIONS] += sums.reshape(SLOTS, DIMENSIONS).astype(np.int64)
                table[:, DIMENSIONS] += np.bincount(slots, minlength=SLOTS)
        blocks = [table[i : i + BLOCK].tobytes() for i in range(0, SLOTS, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array(blocks, pa.binary())], ["block", "sums"])

    def add(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = 0, np.zeros(BLOCK * (DIMENSIONS + 1), np.int64)
        for batch in blocks:
            number = batch.column(0)[0].as_py()
            for sums in batch.column(1):
                total += np.frombuffer(sums.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "sums"])

    parts = docs.select("text").mapInArrow(neighbours, "block int, sums binary")
    rows = parts.groupBy("block").applyInArrow(add, "block int, sums binary").collect()  # the table, whose size is fixed
    table = np.zeros((SLOTS // BLOCK, BLOCK * (DIMENSIONS + 1)))
    for row in rows:
        table[row["block"]] = np.frombuffer(row["sums"], np.int64)
    table = table.reshape(SLOTS, DIMENSIONS + 1)
    vectors, counts = table[:, :DIMENSIONS], table[:, DIMENSIONS:]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    share = counts / max(1, counts.sum())
    return (vectors / np.maximum(length, 1e-9) * 1e-2 / (1e-2 + share)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without a word."""
    raw, offsets = text_bytes(texts)
    out = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    for a, b in slices(offsets):
        slots, first = _slots(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            out[a + filled] = np.add.reduceat(vectors[slots], first[filled], axis=0) / np.diff(first)[filled, None]
    return out


@dataclass
class Network:
    """Two layers, then a temperature: one hidden layer of rectified units and one probability."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float = 1.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.column_stack(((x - self.centre) / self.scale, np.ones(len(x))))
        h = np.column_stack((np.maximum(x @ self.hidden, 0), np.ones(len(x))))
        return x, h, h @ self.out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._forward(x)[2] / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 40, seed: int = 3) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest, by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    n = x.shape[1]
    net = Network(x.mean(0), x.std(0) + 1e-6, rng.normal(0, (2 / n) ** 0.5, (n + 1, units)), rng.normal(0, 0.1, units + 1))
    order = rng.permutation(len(x))
    train, rest = order[: max(1, len(x) * 4 // 5)], order[max(1, len(x) * 4 // 5) :]
    moments, step = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.hidden, net.out)], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(train), -(-len(train) // 128)):
            inputs, h, z = net._forward(x[batch])
            error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - y[batch]) / len(batch)
            back = np.outer(error, net.out[:-1]) * (h[:, :-1] > 0)
            step += 1
            for weights, slope, (m, v) in zip((net.hidden, net.out), (inputs.T @ back, h.T @ error), moments):
                slope = slope + 1e-4 * weights
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weights -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        z = np.clip(net._forward(x[rest])[2], -50, 50)
        loss = lambda t: np.logaddexp(0, np.where(y[rest] > 0, -z, z) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, most: int = MOST_LABELLED) -> Network | None:
    """Learn ``labels`` (doc_id, quality 0 or 1) from the texts of ``docs``; None if no text has a label."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([v.tobytes() for v in pool(batch.column("text"), shared.value)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("quality"), rows], ["quality", "vector"])

    # At most ``most`` labels: sending them to the texts saves shuffling all texts.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = labelled.select("text", "quality").mapInArrow(pooled, "quality double, vector binary").collect()
    if not rows:
        return None
    return fit_network(np.array([np.frombuffer(r["vector"], np.float32) for r in rows], float), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network | None) -> DataFrame:
    """doc_id and score, the probability of label 1, for every row; 0.5 without a network.

    Null and empty texts are scored like any text, as a document without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            x = pool(batch.column("text"), vectors)
            values = network.probability(x) if network else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")

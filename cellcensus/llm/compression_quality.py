"""Text quality from compression: which of two dictionaries packs a text better.

One zstandard dictionary is built from good labelled texts and one from bad ones. A
text that looks like the good ones packs smaller with the first. The difference of
the two sizes over their sum is calibrated to a probability by logistic regression
on labelled texts that neither dictionary has seen; the calibration also sees how
far the text packs without a dictionary, since endless repetition packs well with any.
Texts are packed in short pieces, so the dictionaries matter over the whole length
of a long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.llm.labelled import sampled_ids
from cellcensus.llm.tables import extended, only_column, written

PIECE_BYTES = 2048
LEVEL = 9


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    mean: np.ndarray
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        out = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, **options))
        return [*out, zstandard.ZstdCompressor(level=LEVEL, **options)]

    def score(self, measures: np.ndarray | None) -> float:
        """Probability of good text; a text without measures counts as an average one."""
        inputs = np.append(measures - self.mean if measures is not None else np.zeros(len(self.mean)), 1.0)
        return float(1 / (1 + np.exp(-np.clip(inputs @ self.weights, -50, 50))))


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def packing(compressors: list[zstandard.ZstdCompressor], pieces: list[bytes]) -> np.ndarray | None:
    """The difference of both sizes over their sum, the share of its size that the text packs to by itself, and products of the two."""
    if not pieces:
        return None
    good, bad, plain = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
    difference, share = (bad - good) / (bad + good), plain / sum(map(len, pieces))
    return np.array([difference, share, share**2, difference * share])


def _hashed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
            pieces = _pieces((text.as_py() or "").encode())
            order = [xxhash.xxh64_intdigest(p) >> 1 for p in pieces]
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(pieces), pa.int32()), pa.array(order, pa.int64()), pa.array(pieces, pa.binary())], ["label", "order", "piece"])


def _measured(model: CompressionModel):
    """How each labelled text packs, over its whole length; texts without any bytes have no row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            found = [(label, packing(compressors, _pieces((text.as_py() or "").encode()))) for label, text in zip(batch.column("label").to_pylist(), batch.column("text"))]
            labels, measures = zip(*((label, m.tolist()) for label, m in found if m is not None)) if any(m is not None for _, m in found) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(measures, pa.list_(pa.float64()))], ["label", "measures"])

    return run


def fit(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 1500, dictionary_bytes: int = 400 << 10, id_col: str = "doc_id", text: str = "text", label: str = "quality") -> CompressionModel:
    """Learn from at most ``per_label`` good and as many bad texts among the labels where ``learn`` holds.

    Whole texts count: the dictionaries draw on all pieces of half of them, each piece as likely
    as any other, and the calibration packs the other half from end to end. Only the pieces of
    the dictionaries and a few numbers for each text reach the driver.
    """
    chosen, counts = sampled_ids(labels.where(learn), (F.col(f"`{label}`") == 1).cast("int"), per_label, id_col)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text"))
    # At most 2 * per_label ids.
    rows = written(texts.join(F.broadcast(chosen), "id").select("label", "text", (F.xxhash64("id") % 2 == 0).alias("packed")), "labelled")
    sides = {(r.label, r.packed) for r in rows.select("label", "packed").distinct().collect()}
    if {v for v, _ in sides} != {0, 1}:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return CompressionModel(b"", b"", np.zeros(4), np.array([0.0, 0.0, 0.0, 0.0, math.log(share / (1 - share))]))

    def half(packed: bool) -> DataFrame:
        """One half of each label's texts; all of them where that half is empty."""
        whole = [v for v in (0, 1) if (v, packed) not in sides]
        return rows.where((F.col("packed") == packed) | F.col("label").isin(whole)).select("label", "text")

    pieces = half(True).mapInArrow(_hashed_pieces, "label int, order long, piece binary")
    model = CompressionModel(*(_dictionary(pieces.where(F.col("label") == v), dictionary_bytes) for v in (1, 0)), np.zeros(4), np.zeros(5))
    measured = half(False).mapInArrow(_measured(model), "label int, measures array<double>").orderBy("label", "measures").collect()
    y = np.array([r.label for r in measured], int)
    x = np.array([r.measures for r in measured]).reshape(-1, 4)
    weight = np.array([counts[0], counts[1]])[y] / np.maximum(np.bincount(y, minlength=2), 1)[y]
    model.mean, model.weights = _logistic(x, y, weight)
    return model


def _dictionary(pieces: DataFrame, size: int) -> bytes:
    """Plain text as a dictionary: pieces drawn by hash, the whole size long where there is enough."""
    drawn = pieces.orderBy("order", "piece").limit(2 * size // PIECE_BYTES).collect()
    return b"".join(bytes(r.piece) for r in drawn)[:size]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weighted logistic regression by Newton steps: the means of the inputs, then their weights and the offset."""
    if not len(x):
        return np.zeros(4), np.zeros(5)
    weight = weight / weight.mean()
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-9)
    inputs = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    beta = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(len(beta))
        beta -= np.clip(np.linalg.solve(curve, inputs.T @ (weight * (p - y)) + ridge * beta), -5, 5)
    return mean, beta / np.append(scale, 1)


def with_quality(docs: DataFrame, model: CompressionModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good; null and empty texts get the score of no evidence."""
    only_column(docs, text)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
            scores = [model.score(packing(compressors, _pieces(t.as_py() or b""))) for t in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, extended(docs, "score double"))

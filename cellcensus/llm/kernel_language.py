"""Language of a text by a string kernel: shared n-grams, Nyström landmarks, kernel ridge regression.

A text is the set of its UTF-8 byte n-grams of several lengths (a blended spectrum;
only presence counts). The kernel of two texts is the number of shared n-grams over
the geometric mean of both counts. Landmark texts span the feature space, and one
ridge regression for each language against the rest is solved there. Since the kernel
is linear in the presence vectors, scoring a batch of texts is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.llm import flat
from cellcensus.llm.labelled import sampled_ids
from cellcensus.llm.tables import extended, only_column

SPECTRUM = (1, 2, 3, 4)
#: N-grams are hashed to this many places.
PLACES = 1 << 15
ROWS = 256
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray


def presence(column: pa.Array) -> np.ndarray:
    """One row of zeros and ones for each text: which n-gram places it has. A-Z read as a-z."""
    data, offsets = flat.text_bytes(column)
    data = flat.LOWER[data].astype(np.uint64)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    out = np.zeros((len(column), PLACES), np.uint8)
    grams = np.zeros(len(data), np.uint64)
    for n in range(1, max(SPECTRUM) + 1):
        grams = grams[: len(data) - n + 1] << np.uint64(8) | data[n - 1 :]
        if n not in SPECTRUM:
            continue
        # The byte after each text ends its last n-gram.
        inside = np.flatnonzero(np.arange(len(grams)) + n < offsets[text[: len(grams)] + 1])
        places = (grams[inside] + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)
        out[text[inside], places.astype(np.int64)] = 1
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    """Presence rows over the square root of their size, so that products are kernel values."""
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True, dtype=np.float32), 1))


def _sampled_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            packed = np.packbits(presence(part.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array([r.tobytes() for r in packed], pa.binary())], ["id", "label", "places"])


def fit(docs: DataFrame, learn: Column, per_language: int = 300, landmarks: int = 256, ridge: float = 1e-2, id_col: str = "doc_id", text: str = "text", label: str = "lang") -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language among the rows where ``learn`` holds.

    A sampled text reaches the driver as a bit set of 4 KB, however long it is.
    """
    chosen, _ = sampled_ids(docs.where(learn & F.col(f"`{text}`").isNotNull()), F.col(f"`{label}`"), per_language, id_col)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text"))
    # At most per_language ids for each language.
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
    rows = rows.mapInArrow(_sampled_presence, extended(rows.select("id", "label"), "places binary")).orderBy("label", "id").collect()
    if not rows:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    languages = sorted({r.label for r in rows})
    bits = np.frombuffer(b"".join(bytes(r.places) for r in rows), np.uint8).reshape(len(rows), -1)
    # Rows are sorted by language, so an even choice has landmarks of every language.
    marks = _unit(np.unpackbits(bits[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)], axis=1))
    kernel = np.concatenate([_unit(np.unpackbits(bits[i : i + ROWS], axis=1)) @ marks.T for i in range(0, len(rows), ROWS)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = kernel @ root
    targets = np.array([[1.0 if r.label == name else -1.0 for name in languages] for r in rows])
    share = np.array([1 / (targets[:, languages.index(r.label)] > 0).sum() for r in rows])[:, None]
    solved = np.linalg.solve((features * share).T @ features + ridge * np.eye(features.shape[1]), (features * share).T @ targets)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def _has_letter(column: pa.Array) -> np.ndarray:
    data, offsets = flat.text_bytes(column)
    letters = np.cumsum(np.append(0, (flat.LOWER[data] >= 0x61) & (flat.LOWER[data] <= 0x7A)))[offsets]
    found = letters[1:] > letters[:-1]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in column[i].as_py() or "")
    return found


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, from the margin of the best language).

    Null texts and texts without a letter get ``und`` with score 0, and so does every text
    if nothing was learned. Columns of the two names are replaced.
    """
    only_column(docs, text)
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for slice_ in flat.batches(batch, text):
                for at in range(0, len(slice_), ROWS):
                    part = slice_.slice(at, ROWS)
                    column = part.column(text)
                    values = _unit(presence(column)) @ model.weights if model.languages else np.zeros((len(part), 1))
                    known = _has_letter(column) & bool(model.languages)
                    best = np.where(known, values.argmax(1), len(names) - 1)
                    score = np.where(known, np.clip((values.max(1) + 1) / 2, 0, 1), 0.0)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score.astype(float))], [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, extended(docs, "lang_pred string, score double"))

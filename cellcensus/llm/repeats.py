"""Cut passages that a document shares with an earlier one.

A passage counts as repeated when a window of ``window`` consecutive words also
starts in a document with a smaller id. Comparing all windows would shuffle every
word of the corpus, so the search starts from anchors: shorter runs of words that
are hashed only at positions whose remainder modulo a period lies in a difference
cover. For any two positions there is a shift below the period that puts both on
the cover, so two equal windows always share an aligned anchor. Only the windows
around anchors that several documents hold are then extended to full length and
compared.

Each task first compares the documents it holds itself, and sends on one row for a
key at most. A passage that stands in a third of all documents thus costs one row
for each task, not one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.llm import flat
from cellcensus.llm.tables import extended, fresh, only_column

#: Perfect difference sets by period: every non-zero remainder is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

SIGHTINGS = "key long, doc long, place long"

#: A place packs the first position of a span, its length less one, and whether its answer is known.
WIDTH = 31
KNOWN = 1 << 2 * WIDTH


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each word covered by a window that also starts in a document with a smaller id.

    Words stand between ASCII white space and are compared byte for byte. All windows are
    judged on the texts as given and told apart by 64-bit hashes. A cut word goes with the white space after it; the rest
    of the text stays as it is, and texts without cuts are unchanged. Adds ``n_words`` and
    ``n_removed`` (columns of these names are replaced). Null texts stay null with zero
    words; rows with a null id are kept unchanged and not compared; rows that repeat an id
    count as one document, which should repeat its text. Empty tables give empty tables.
    """
    for name in (id_col, text):
        only_column(docs, name)
    period = max(p for p in COVERS if p <= max(1, window * 2 // 3))
    docs = docs.drop("n_words", "n_removed")
    spans = fresh(docs, "_spans")

    anchors = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    anchors = anchors.mapInArrow(_anchor_sightings(window, period), SIGHTINGS)
    candidates = _with_spans(docs, _held_elsewhere(anchors, "low < high"), id_col, spans)
    windows = candidates.mapInArrow(_window_sightings(window, period, id_col, text, spans), SIGHTINGS)
    repeated = _with_spans(docs, _held_elsewhere(windows, "low < doc"), id_col, spans)

    return repeated.mapInArrow(_cut(window, text, spans), extended(docs, "n_words long, n_removed long"))


def _held_elsewhere(sightings: DataFrame, rule: str) -> DataFrame:
    """Places of each document whose key follows the rule on the smallest and largest holder's id."""
    same = Window.partitionBy("key")
    found = sightings.withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)})
    found = found.where((F.col("place") >= KNOWN) | F.expr(rule))
    return found.groupBy("doc").agg(F.collect_list("place").alias("places"))


def _with_spans(docs: DataFrame, found: DataFrame, id_col: str, spans: str) -> DataFrame:
    found = found.select(F.col("doc").alias(f"{spans}doc"), F.col("places").alias(spans))
    return docs.join(found, F.col(f"`{id_col}`") == F.col(f"{spans}doc"), "left").drop(f"{spans}doc")


def _sightings(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, smaller: bool) -> pa.RecordBatch:
    """Rows for the keys of one batch; ``docs`` ascends, and so do the places in each document.

    ``smaller``: a sighting is settled if a smaller id holds its key, else if any other id does.
    Settled sightings leave as spans of neighbouring places, under their document's id as a key.
    For each key go on the sighting of the smallest id and, if others count too, of the largest.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, docs, places = hashes[order], docs[order], places[order]
    new_key = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    new_pair = new_key | np.append(True, docs[1:] != docs[:-1])[: len(hashes)]
    hashes, docs, places, new_key = (x[new_pair] for x in (hashes, docs, places, new_key))
    heads = np.flatnonzero(new_key)
    tails = np.append(heads[1:], len(docs))[: len(heads)] - 1
    group = np.cumsum(new_key) - 1
    settled = docs > docs[heads][group] if smaller else (heads < tails)[group]
    sent = heads if smaller else np.concatenate([heads, tails[heads < tails]])

    known_doc, known_place = docs[settled], places[settled]
    order = np.lexsort((known_place, known_doc))
    known_doc, known_place = known_doc[order], known_place[order]
    breaks = (np.diff(known_doc) != 0) | (np.diff(known_place) != 1)
    firsts = np.flatnonzero(np.append(True, breaks)[: len(known_doc)])
    lengths = np.diff(np.append(firsts, len(known_doc)))
    columns = [
        np.concatenate([hashes[sent].view(np.int64), known_doc[firsts]]),
        np.concatenate([docs[sent], known_doc[firsts]]),
        np.concatenate([places[sent], known_place[firsts] | (lengths - 1) << WIDTH | KNOWN]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc", "place"])


def _places(words: flat.Words) -> np.ndarray:
    """Position of each word in its text."""
    return np.arange(len(words.start)) - np.repeat(words.first, words.count)


def _room(words: flat.Words) -> np.ndarray:
    """Words from each word to the end of its text, itself included."""
    return np.repeat(words.first + words.count, words.count) - np.arange(len(words.start))


def _anchors(words: flat.Words, hashes: np.ndarray, window: int, period: int) -> tuple[np.ndarray, ...]:
    """Anchors are the runs of words that start on the cover and fit in their text.

    Returns the first word and the hash of each, and the count and first anchor of each text.
    """
    length = window - period + 1
    on_cover = np.isin(np.arange(period), COVERS[period])
    at = np.flatnonzero(on_cover[_places(words) % period] & (_room(words) >= length))
    count = np.bincount(words.texts()[at], minlength=len(words.count))
    return at, flat.range_hashes(hashes, at, at + length), count, np.cumsum(count) - count


def _anchor_sightings(window: int, period: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.batches(batch, "text"):
                part = part.take(pc.sort_indices(part.column("doc")))
                words = flat.split_words(part.column("text"))
                at, keys, count, first = _anchors(words, flat.word_hashes(words), window, period)
                docs = np.repeat(part.column("doc").to_numpy(), count)
                places = np.arange(len(at)) - np.repeat(first, count)
                yield _sightings(keys, docs, places, smaller=False)

    return run


def _marked(column: pa.Array, sizes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True at each place that a text's spans cover; texts have ``sizes`` places from ``offsets`` on."""
    lists = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    places = column.flatten().to_numpy()
    text = np.repeat(np.arange(len(sizes)), lists)
    start, more = places & (1 << WIDTH) - 1, places >> WIDTH & (1 << WIDTH) - 1
    start, stop = (np.minimum(x, sizes[text]) + offsets[text] for x in (start, start + more + 1))
    steps = np.zeros(int(sizes.sum()) + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, stop, -1)
    return np.cumsum(steps[:-1]) > 0


def _and_equals(marked: np.ndarray, hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the other places of a text that hold the hash of a marked one."""
    keys = hashes + flat.mix(texts.astype(np.uint64) + np.uint64(1))
    return np.isin(keys, keys[marked])


def _window_sightings(window: int, period: int, id_col: str, text: str, spans: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select([id_col, text, spans]).rename_columns(["doc", "text", "spans"])
            batch = batch.filter(pc.is_valid(batch.column("spans")))
            for part in flat.batches(batch, "text"):
                part = part.take(pc.sort_indices(part.column("doc")))
                words = flat.split_words(part.column("text"))
                hashes = flat.word_hashes(words)
                at, keys, count, first = _anchors(words, hashes, window, period)
                held = _and_equals(_marked(part.column("spans"), count, first), keys, words.texts()[at])
                # A window is worth comparing if an anchor that others hold starts in its first period.
                seen = np.zeros(len(hashes) + 1, np.int64)
                seen[at[held] + 1] = 1
                seen = np.cumsum(seen)
                start = np.flatnonzero(_room(words) >= window)
                start = start[seen[start + period] > seen[start]]
                keys = flat.range_hashes(hashes, start, start + window)
                docs = part.column("doc").cast(pa.int64()).to_numpy()[words.texts()[start]]
                yield _sightings(keys, docs, _places(words)[start], smaller=True)

    return run


def _cut(window: int, text: str, spans: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.batches(batch, text):
                words = flat.split_words(part.column(text))
                removed = np.zeros(len(words.start), bool)
                if part.column(spans).null_count < len(part):
                    start = np.flatnonzero(_room(words) >= window)
                    keys = flat.range_hashes(flat.word_hashes(words), start, start + window)
                    found = _marked(part.column(spans), words.count, words.first)[start]
                    start = start[_and_equals(found, keys, words.texts()[start])]
                    steps = np.zeros(len(removed) + 1, np.int64)
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + window, -1)
                    removed = np.cumsum(steps[:-1]) > 0
                cut = flat.without_words(part.column(text), words, removed)
                n_removed = np.bincount(words.texts()[removed], minlength=len(part))
                arrays = [cut if n == text else part.column(n) for n in part.schema.names if n != spans]
                names = [n for n in part.schema.names if n != spans]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(words.count), pa.array(n_removed)], [*names, "n_words", "n_removed"])

    return run

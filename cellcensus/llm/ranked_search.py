"""Ranked search for whole query texts, by the no-random-access algorithm (NRA).

Documents are dealt over tasks. A task indexes its documents in segments: for each query
term the documents that hold it, highest impact first. A query reads its terms' lists side
by side, from the top, and keeps two bounds of every document's score: the impacts read so
far, and those plus the last impact read from each list where the document is still to
come. It reads on until no other document can reach the best ones and their two bounds
have met, so members, order and scores are exact. Spark merges the best of all segments.

Term statistics count over all documents first. Queries are searched in blocks of bounded
size, so any number of them can be asked; each block reads the documents twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.llm import flat
from cellcensus.llm.tables import only_column, written

#: Terms are runs of ASCII letters, digits and non-ASCII characters.
BREAKS = np.arange(256) < 0x80
BREAKS[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)] = False

#: Bytes of query text in a block, and postings of a segment; a posting takes about 60 bytes while it is sorted.
QUERY_BYTES, SEGMENT_POSTINGS = 8 << 20, 1_500_000
#: Postings that a query first reads from each list; every further read is as long as all before it.
FIRST_READ = 64

#: Rows of the statistics table that are no terms: documents with a term, and terms of all documents.
DOCUMENTS, LENGTH = -1, -2


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: the columns ``query_id`` and ``id_col``, with ``rank`` (from 1) and ``score``.

    Terms are compared with A-Z read as a-z and told apart by 64-bit hashes. With N documents
    that hold a term, of which df hold this one, a term weighs ln((N + 1) / (df + 1/2)) in
    thousandths. A score adds up weight times tf / (tf + 1.2 (3/4 + length / (4 mean length)))
    over the query's terms, repeats included, in whole numbers. Equal scores go to the smaller
    id, null ids last; only scores above 0 count. Null texts have no terms. Every query row is
    answered, also if ids repeat; repeated documents are ranked each by itself.
    """
    for frame, name in ((docs, id_col), (docs, text), (queries, query_id), (queries, query_text)):
        only_column(frame, name)
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text"))
    asked = written(queries.select(F.monotonically_increasing_id().alias("query"), F.col(f"`{query_id}`").alias("name"), F.col(f"`{query_text}`").alias("text")), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1

    found = None
    for block in range(blocks):
        terms = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").mapInArrow(_query_terms, "query long, term long, n long").toPandas()
        hits = _searched(docs, terms, k)
        hits = written(hits, "hits") if blocks > 1 else hits
        found = hits if found is None else found.union(hits)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.join(asked.select("query", "name"), "query").select(F.col("name").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = flat.split_words(batch.column("text"), BREAKS, lower=True)
        rows = pd.DataFrame({"query": np.asarray(batch.column("query"))[words.texts()], "term": flat.word_hashes(words).view(np.int64)})
        yield pa.RecordBatch.from_pandas(rows.value_counts().reset_index(name="n"), preserve_index=False)


def _postings(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of each query term in each text, and the number of all terms of each text."""
    words = flat.split_words(column, BREAKS, lower=True)
    hashes = flat.word_hashes(words).view(np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs, counts = np.unique(words.texts()[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts, words.count


def _searched(docs: DataFrame, terms: pd.DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents of each segment for each query of a block."""
    schema = f"query long, id {docs.schema['id'].dataType.simpleString()}, score long"
    if terms.empty:
        return docs.sparkSession.createDataFrame([], schema)
    vocabulary = np.unique(terms["term"])
    terms = terms.assign(term=np.searchsorted(vocabulary, terms["term"]))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, length = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for part in flat.batches(batch, "text"):
                _, term, _, sizes = _postings(part.column("text"), shared.value)
                holders += np.bincount(term, minlength=len(holders))
                documents, length = documents + np.count_nonzero(sizes), length + int(sizes.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": np.append(held, [DOCUMENTS, LENGTH]), "n": np.append(holders[held], [documents, length])})

    counts = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"]
    documents, length = int(counts.get(DOCUMENTS, 0)), int(counts.get(LENGTH, 0))
    terms = terms[terms["term"].isin(counts.index)]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in counts[terms["term"]]], np.int64)
    terms = terms.assign(weight=weights * terms["n"])
    terms = terms[terms["weight"] > 0]
    asked = docs.sparkSession.sparkContext.broadcast({q: (t["term"].to_numpy(), t["weight"].to_numpy()) for q, t in terms.groupby("query")})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, doc, term, tf, sizes in _segments(batches, shared.value):
            norm = 75 + 25 * sizes * documents // length
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * norm[doc])
            order = np.lexsort((-impact, term))
            doc, impact = doc[order], impact[order]
            first = np.searchsorted(term[order], np.arange(len(shared.value) + 1))
            place = np.empty(len(ids), np.int64)
            place[np.asarray(pc.sort_indices(ids))] = np.arange(len(ids))
            for query, (wanted, weight) in asked.value.items():
                lists = [(doc[first[t] : first[t + 1]], w * impact[first[t] : first[t + 1]]) for t, w in zip(wanted, weight, strict=True)]
                best, scores = read_lists(lists, place, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query)), ids.take(pa.array(best)), pa.array(scores)], ["query", "id", "score"])

    return docs.mapInArrow(searched, schema)


def _segments(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple]:
    """Ids, postings and sizes of texts, put together until there are enough postings for a segment."""
    held: list[tuple] = []
    postings = texts = 0
    for batch in batches:
        for part in flat.batches(batch, "text"):
            doc, term, tf, sizes = _postings(part.column("text"), vocabulary)
            held.append((part.column("id"), doc + texts, term, tf, sizes))
            postings, texts = postings + len(doc), texts + len(sizes)
            if postings >= SEGMENT_POSTINGS:
                yield pa.concat_arrays([h[0] for h in held]), *(np.concatenate(c) for c in list(zip(*held, strict=True))[1:])
                held, postings, texts = [], 0, 0
    if held:
        yield pa.concat_arrays([h[0] for h in held]), *(np.concatenate(c) for c in list(zip(*held, strict=True))[1:])


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums of impacts, and these sums; equal ones by ``place``.

    Each list holds documents and their impacts, highest first. Nothing is looked up: a
    document's impact in a list is known when the list has been read down to it, or to its end.
    """
    lower = np.zeros(len(place), np.int64)
    read, until = 0, FIRST_READ
    while True:
        unread = [0] * len(lists)
        for i, (docs, impacts) in enumerate(lists):
            lower[docs[read:until]] += impacts[read:until]
            if until < len(docs):
                unread[i] = int(impacts[until - 1])
        # What the lists may still add to each document: nothing where the document was read already.
        more = np.full(len(place), sum(unread))
        for (docs, _), last in zip(lists, unread, strict=True):
            if last:
                more[docs[:until]] -= last
        seen = np.flatnonzero(lower)
        least = int(np.partition(lower[seen], -k)[-k]) if len(seen) >= k else 0
        best = seen[lower[seen] + more[seen] >= least]
        if sum(unread) < max(least, 1) and not more[best].any():
            best = best[np.lexsort((place[best], -lower[best]))[:k]]
            return best, lower[best]
        read, until = until, 2 * until

"""Find and cut benchmark passages in training texts with a suffix automaton.

One automaton holds every run of words of a block of benchmark items. A text streams
through it word by word; the automaton always knows the longest run that ends at the
current word and occurs in some item. A run of ``window`` words, or the whole of a
shorter item, marks its words.

Benchmarks are dealt into blocks of bounded size, each with its own automaton, so a
task never holds more than one block whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.llm import flat
from cellcensus.llm.tables import fresh, only_column

#: ASCII letters, digits and all bytes of other characters make words.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Words of benchmark items in one automaton, about 100 MB.
BLOCK_WORDS = 200_000


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
            ends.append(last)
        #: Items by state: those with a full window there, and short items that end there, with their length.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for (item, words), end in zip(items, ends, strict=True):
            if len(words) < window:
                self.short.setdefault(end, []).append((len(words), item))
                continue
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.windows.setdefault(self._suffix(state), set()).add(item)
        #: The nearest state on the suffix chain, itself included, where a short item ends.
        self.short_at = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            above = self.link[state]
            self.short_at[state] = state if state in self.short else self.short_at[above] if above >= 0 else -1

    def _suffix(self, state: int) -> int:
        """The state of the last ``window`` words of a longer run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _split(self, state: int, word: int) -> int:
        """The state after ``word``, split off if longer runs share it."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def occurrences(self, words: list[int]) -> Iterator[tuple[int, int, object]]:
        """First word, end and item names of every window or short item in a run of words."""
        following, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for i, word in enumerate(words, 1):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(word)
            if step is None:
                continue
            state = step
            matched += 1
            if matched >= window:
                yield i - window, i, self.windows[self._suffix(state)]
            short = self.short_at[state]
            while short >= 0:
                for size, item in self.short.get(short, ()):
                    if size <= matched:
                        yield i - size, i, (item,)
                short = self.short_at[link[short]] if short else -1


def _item_words(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Name, word hashes and first position (over all items) of each item with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = flat.split_words(batch.column("text"), BREAKS, lower=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(words.first, len(words.start)), pa.int32()), pa.array(flat.word_hashes(words).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item"), lists], ["item", "words"])

    items = items.select(F.coalesce(F.col(f"`{item_id}`").cast("string"), F.lit("")).alias("item"), F.col(f"`{text}`").alias("text"))
    return items.mapInArrow(run, "item string, words array<long>").where("size(words) > 0")


def item_blocks(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text", block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """An automaton for each block of about ``block_words`` words; only one block is in memory at a time."""
    block: list[tuple[str, list[int]]] = []
    size = 0
    for row in _item_words(items, item_id, text).toLocalIterator():
        block.append((row.item, row.words))
        size += len(row.words)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    if block:
        yield ItemAutomaton(block, window)


def _found(automaton: ItemAutomaton, column: pa.Array) -> tuple[flat.Words, list[list[dict]], list[list[str]]]:
    """Spans of words that occurrences cover, and the items that occur, for each text."""
    words = flat.split_words(column, BREAKS, lower=True)
    hashes = flat.word_hashes(words).view(np.int64)
    known = np.isin(hashes, np.fromiter(automaton.next[0], np.int64, len(automaton.next[0])))
    # Only unbroken runs of benchmark words that could hold the shortest item or window go through.
    shortest = min([automaton.window, *(n for ends in automaton.short.values() for n, _ in ends)])
    text = words.texts()
    new = np.append(True, (text[1:] != text[:-1]) | (known[1:] != known[:-1]))[: len(text)]
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(text))[: len(starts)]
    long = known[starts] & (stops - starts >= shortest)
    spans: list[list[dict]] = [[] for _ in words.count]
    items: list[set] = [set() for _ in words.count]
    for a, b in zip(starts[long].tolist(), stops[long].tolist(), strict=True):
        for begin, end, names in automaton.occurrences(hashes[a:b].tolist()):
            t = text[a]
            begin, end = (int(x + a - words.first[t]) for x in (begin, end))
            while spans[t] and begin <= spans[t][-1]["stop"]:
                last = spans[t].pop()
                begin, end = min(begin, last["start"]), max(end, last["stop"])
            spans[t].append({"start": begin, "stop": end})
            items[t].update(names)
    return words, spans, [sorted(x) for x in items]


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, item_id: str = "item_id", text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``n_words``, ``matches`` (word spans that benchmark text covers) and ``items`` (names of the items found).

    Texts and items are compared by words of ASCII letters, digits and all non-ASCII
    characters, with A-Z read as a-z. An item occurs with any ``window`` consecutive words,
    a shorter one as a whole; items without words never do. Null texts have no words.
    Items that repeat an id count once, and a null item id reads as an empty name. Columns
    of the three names are replaced. Texts pass once for each block of items.
    """
    return _matched(docs, items, window, item_id, text, block_words)


def _matched(docs: DataFrame, items: DataFrame, window: int, item_id: str, text: str, block_words: int, finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None) -> DataFrame:
    """The matches of ``benchmark_matches``, or what ``finish`` makes of them: rows with the columns of ``docs``.

    It runs in the tasks that find the matches, so an executor needs no second set of Python workers.
    """
    schema = docs.schema
    for frame, name in ((docs, text), (items, text), (items, item_id)):
        only_column(frame, name)
    docs = docs.drop("n_words", "matches", "items")
    none = {"n_words": F.lit(0).cast("long"), "matches": F.array().cast("array<struct<start:int,stop:int>>"), "items": F.array().cast("array<string>")}
    out, session = docs.withColumns(none), docs.sparkSession

    def matcher(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                for part in flat.batches(batch, text):
                    words, spans, names = _found(automaton, part.column(text))
                    for t, old in enumerate(part.column("matches").to_pylist()):
                        if old:
                            spans[t] = _joined(spans[t] + old)
                    names = [sorted({*a, *b}) for a, b in zip(names, part.column("items").to_pylist(), strict=True)]
                    new = {"n_words": pa.array(words.count), "matches": pa.array(spans, part.schema.field("matches").type), "items": pa.array(names, pa.list_(pa.string()))}
                    found = pa.RecordBatch.from_arrays([new.get(n, part.column(n)) for n in part.schema.names], part.schema.names)
                    yield finish(found) if last and finish else found

        return run

    blocks = item_blocks(items, window, item_id, text, block_words)
    automaton = next(blocks, ItemAutomaton([], window))
    while automaton is not None:
        following = next(blocks, None)
        last = following is None
        out = out.mapInArrow(matcher(session.sparkContext.broadcast(automaton), last), schema if last and finish else out.schema)
        automaton = following
    return out


def _joined(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], s["stop"])
        else:
            out.append(dict(s))
    return out


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Cut the benchmark passages out of texts, and drop texts of which more than ``most_covered`` is benchmark.

    Returns the columns of ``docs``, whatever their names. Texts without matches stay as they are.
    """
    own = {c: fresh(docs, f"_{c}") for c in docs.columns if c.lower() in ("n_words", "matches", "items")}
    columns, docs = docs.columns, docs.withColumnsRenamed(own)
    names = docs.columns

    def cut(found: pa.RecordBatch) -> pa.RecordBatch:
        matches = found.column("matches").to_pylist()
        covered = np.array([sum(s["stop"] - s["start"] for s in spans) for spans in matches], np.int64)
        column = found.column(text)
        if covered.any():
            words = flat.split_words(column, BREAKS, lower=True)
            removed = np.zeros(len(words.start), bool)
            for first, spans in zip(words.first, matches, strict=True):
                for s in spans:
                    removed[first + s["start"] : first + s["stop"]] = True
            column = flat.without_words(column, words, removed)
        kept = pa.array(covered <= most_covered * np.asarray(found.column("n_words")))
        return pa.RecordBatch.from_arrays([column if n == text else found.column(n) for n in names], names).filter(kept)

    return _matched(docs, items, window, item_id, text, BLOCK_WORDS, cut).toDF(*columns)

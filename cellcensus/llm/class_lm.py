"""Class-based bigram language model: exchange clustering, smoothed class transitions, word emissions.

The model reads a text as its words and one end token. The most frequent words are
dealt into classes by exchange clustering: word by word moves to the class that raises
the likelihood of the class bigrams most. Every other training word then joins the class
whose neighbours are most like its own, and the end token is a class of its own. Then

    P(word | previous word) = P(class | previous class) * P(word | class)

with transitions and emissions counted over all training words. Each word gives up a share
of its count to words never seen, which stand for all classes in these proportions.

The driver clusters words and holds counts for vocabularies of a size set by parameters.
The classes of all further words are found, kept and looked up in tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.llm import flat
from cellcensus.llm.tables import extended, only_column, written

#: The end token, and words without a class: those not clustered yet, and in the end those never seen.
END, RARE = 0, 1
#: Share of a count that each word gives up to words never seen.
DISCOUNT = 0.6


_CODED = {"n_tokens": "long", "n_known": "long", "base_score": "double", "codes": "binary", "others": "array<long>"}


@dataclass
class Counts:
    """Training counts. Frequent words are held with the most frequent first; the rest stay in a table."""

    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the add-one estimate, where all words never seen count as one."""
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))

    def beyond(self) -> Column:
        """Whether a row with ``word`` and its count ``n`` is none of the frequent words."""
        if not len(self.frequent):
            return F.lit(True)
        last_n, last_word = int(self.frequent_counts[-1]), int(self.frequent[-1])
        return (F.col("n") < last_n) | ((F.col("n") == last_n) & (F.col("word") > last_word))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in flat.batches(batch, "text"):
            words, n = np.unique(flat.word_hashes(flat.split_words(part.column("text"), lower=True)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def count_words(training: DataFrame, frequent: int) -> Counts:
    """Counts of all training words, and of each of the ``frequent`` most frequent ones."""
    words = written(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = training.count()
    top = words.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    return Counts(tokens + texts, distinct + (texts > 0), texts, top["word"].to_numpy(), top["n"].to_numpy())


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each text, from the numbers of all texts and where each text starts."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _numbers(data: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts, and where each text starts (one more at the end)."""
    bounds = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1] // np.dtype(kind).itemsize
    return np.frombuffer(data.buffers()[2] or b"", kind)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _coded(counts: Counts):
    """Codes of each text: the end, frequent words by rank, and ``RARE`` for others, whose hashes are listed beside."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(counts.frequent)
        frequent, frequent_base = counts.frequent[order], counts.base(counts.frequent_counts[order])
        end_base = float(counts.base(np.array(counts.texts)))
        for batch in batches:
            for part in flat.batches(batch, "text"):
                words = flat.split_words(part.column("text"), lower=True)
                hashes = flat.word_hashes(words).view(np.int64)
                distinct, which = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(frequent, distinct), max(len(frequent) - 1, 0))
                known = frequent[at] == distinct if len(frequent) else np.zeros(len(distinct), bool)
                text, n_texts = words.texts(), len(part)
                code, base = np.full(len(distinct), RARE, np.int32), np.zeros(len(distinct))
                code[known], base[known] = order[at[known]] + RARE + 1, frequent_base[at[known]]
                sums = [np.bincount(text, w[which], n_texts).astype(float) for w in (known, base)]
                other = ~known[which]
                other_bounds = np.append(0, np.cumsum(np.bincount(text[other], minlength=n_texts)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("held_out"), pa.array(words.count + 1),
                        pa.array(sums[0].astype(np.int64) + (counts.texts > 0)), pa.array(sums[1] + end_base),
                        _binary(np.insert(code[which], words.first + words.count, END), np.append(0, np.cumsum(words.count + 1))),
                        pa.ListArray.from_arrays(pa.array(other_bounds, pa.int32()), pa.array(hashes[other])),
                    ],
                    ["doc_id", "held_out", *_CODED],
                )

    return run


def _contexts(classes: np.ndarray, n_classes: int):
    """For each word of the class vocabulary, how often each class stands before and after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = (np.zeros(len(classes) * n_classes, np.int64) for _ in range(2))
        for batch in batches:
            for part in flat.batches(batch, "codes"):
                codes = _numbers(part.column("codes"), np.int32)[0].astype(np.int64)
                codes[codes >= len(classes)] = RARE
                # Every text ends with the end token, so each token follows the one before it, the first an end.
                previous = np.append(END, codes[:-1])[: len(codes)]
                before += np.bincount(codes * n_classes + classes[previous], minlength=len(before))
                after += np.bincount(previous * n_classes + classes[codes], minlength=len(after))
        cell = np.flatnonzero(before + after)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(before[cell]), pa.array(after[cell])], ["cell", "before", "after"])

    return run


def _count_contexts(coded: DataFrame, classes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    cells = coded.select("codes").mapInArrow(_contexts(classes, n_classes), "cell long, before long, after long")
    cells = cells.groupBy("cell").agg(F.sum("before").alias("before"), F.sum("after").alias("after")).toArrow()
    out = np.zeros((2, len(classes) * n_classes))
    out[:, cells["cell"].to_numpy()] = cells["before"].to_numpy(), cells["after"].to_numpy()
    return tuple(out.reshape(2, len(classes), n_classes))


def _weight(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def _fit(contexts: np.ndarray) -> np.ndarray:
    """Log likelihood of each row of context counts under its own shares."""
    return _weight(contexts).sum(-1) - _weight(contexts.sum(-1))


def exchange(before: np.ndarray, after: np.ndarray, classes: np.ndarray, n_classes: int, sweeps: int = 3, block: int = 64) -> np.ndarray:
    """Move words to the class that tells most about the classes beside them, frequent words first.

    ``before`` and ``after`` hold each word's neighbours by the classes of the last round. A move
    counts by what it adds to the likelihood of these neighbours given the word's class. The end
    token and rare words stay.
    """
    classes = classes.copy()
    sides = []
    for contexts in (before, after):
        table = np.zeros((n_classes, contexts.shape[1]))
        np.add.at(table, classes, contexts)
        sides.append((contexts, table))
    movable = np.arange(RARE + 1, len(classes))
    # Words of a block move at once, so a block stays a small share of the vocabulary.
    block = max(1, min(block, len(movable) // 100))
    for _ in range(sweeps):
        for at in range(0, len(movable), block):
            words = movable[at : at + block]
            own, k = classes[words], np.arange(len(words))
            gain = np.zeros((len(words), n_classes))
            for contexts, table in sides:
                added, now = contexts[words], _fit(table)
                change = _fit(table + added[:, None]) - now
                change[k, own] = now[own] - _fit(table[own] - added)
                gain += change
            gain[:, : RARE + 1] = -np.inf
            new = gain.argmax(1)
            for contexts, table in sides:
                np.subtract.at(table, own, contexts[words])
                np.add.at(table, new, contexts[words])
            classes[words] = new
    return classes


def _neighbours(frequent: np.ndarray, classes: np.ndarray, n_classes: int):
    """Each occurrence of a word outside the class vocabulary, with the classes before and after it in one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.batches(batch, "codes"):
                codes, _ = _numbers(part.column("codes"), np.int32)
                own = classes[np.where(codes < len(classes), codes, RARE)].astype(np.int64)
                at = np.flatnonzero(own == RARE)
                words, listed = np.zeros(len(at), np.int64), codes[at] == RARE
                words[listed] = part.column("others").flatten().to_numpy()
                words[~listed] = frequent[codes[at[~listed]] - RARE - 1]
                # The end token closes every text, so such a word always has one after it.
                sides = np.append(END, own)[at] * n_classes + own[at + 1]
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(sides)], ["word", "sides"])

    return run


def _best_classes(before: np.ndarray, after: np.ndarray):
    """The class under which the neighbours of each word are most likely.

    Rows come sorted by word, with ``n`` occurrences of the word between the same two classes.
    ``before`` and ``after`` hold, for each neighbouring class, its log likelihood under every class.
    """

    def found(words: np.ndarray, n: np.ndarray, fit: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(fit.argmax(1).astype(np.int32))], ["word", "n", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last word of a batch may go on in the next one.
        last = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, before.shape[1]))
        for batch in batches:
            if not len(batch):
                continue
            words = batch.column("word").to_numpy()
            previous, following = np.divmod(batch.column("sides").to_numpy(), len(before))
            start = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            times = batch.column("n").to_numpy()
            n, fit = np.add.reduceat(times, start), np.add.reduceat((before[previous] + after[following]) * times[:, None], start)
            words = words[start]
            if len(last[0]) and last[0][0] == words[0]:
                n[0] += last[1][0]
                fit[0] += last[2][0]
            else:
                words, n, fit = (np.concatenate(x) for x in zip(last, (words, n, fit)))
            yield found(words[:-1], n[:-1], fit[:-1])
            last = words[-1:], n[-1:], fit[-1:]
        yield found(*last)

    return run


def _shares(pairs: np.ndarray) -> np.ndarray:
    """Each row of counts as shares, smoothed towards the share of each column."""
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * pairs.shape[1])
    return (pairs + 5 * share) / (pairs.sum(1, keepdims=True) + 5)


def cluster(training: DataFrame, counts: Counts, class_words: int, n_classes: int, rounds: int) -> tuple[np.ndarray, DataFrame]:
    """Classes of the end, rare words and the class vocabulary, and a table with the class of every other training word.

    The class vocabulary is clustered in ``rounds`` passes over the coded training texts.
    """
    n_words = min(class_words, len(counts.frequent))
    classes = np.append([END, RARE], np.arange(n_words) % n_classes + RARE + 1)
    total = n_classes + RARE + 1
    for _ in range(rounds):
        classes = exchange(*_count_contexts(training, classes, total), classes, total)
    sides = []
    for contexts in _count_contexts(training, classes, total):
        table = np.zeros((total, total))
        np.add.at(table, classes, contexts)
        fit = np.log(_shares(table)).T.copy()
        fit[:, : RARE + 1] = -np.inf
        sides.append(fit)
    rest = training.select("codes", "others").mapInArrow(_neighbours(counts.frequent, classes, total), "word long, sides long")
    # However frequent a word is, only one row for each pair of classes around it comes together in a task.
    rest = rest.groupBy("word", "sides").agg(F.count("*").alias("n"))
    rest = rest.repartition("word").sortWithinPartitions("word").mapInArrow(_best_classes(*sides), "word long, n long, class int")
    return classes, written(rest, "classes")


@dataclass
class Emissions:
    """Class and log10 P(word | class) of each code, and the tokens and distinct words of each class."""

    classes: np.ndarray
    scores: np.ndarray
    tokens: np.ndarray
    words: np.ndarray


def emissions(counts: Counts, classes: np.ndarray, rest: DataFrame, n_classes: int) -> Emissions:
    """Emissions over all training words; those of words that are not frequent follow from their counts."""
    total = n_classes + RARE + 1
    own, n = classes[RARE + 1 :], counts.frequent_counts[: len(classes) - RARE - 1]
    tokens, words = np.bincount(own, n, total), np.bincount(own, minlength=total).astype(float)
    for row in rest.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[row["class"]] += row["n"]
        words[row["class"]] += row["words"]
    more = rest.where(~counts.beyond()).select("word", "class").toArrow()
    order = np.argsort(counts.frequent)
    every = np.append(classes, np.full(len(counts.frequent) - len(own), RARE)).astype(np.uint16)
    every[order[np.searchsorted(counts.frequent[order], more["word"].to_numpy())] + RARE + 1] = more["class"].to_numpy()
    scores = np.append([0.0, 0.0], np.log10((counts.frequent_counts - DISCOUNT) / tokens[every[RARE + 1 :]]))
    return Emissions(every, scores, tokens, words)


def _classed(model: Emissions):
    """Texts as classes instead of codes, and the sum of their emissions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.batches(batch, "codes"):
                codes, bounds = _numbers(part.column("codes"), np.int32)
                names = [n for n in part.schema.names if n != "codes"]
                sums = np.add.reduceat(model.scores[codes], bounds[:-1])
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), _binary(model.classes[codes], bounds), pa.array(sums)], [*names, "classes", "emissions"])

    return run


def _all_classes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens, those of listed words put in their places, and where each text starts."""
    classes, bounds = _numbers(part.column("classes"), np.uint16)
    classes = classes.copy()
    classes[classes == RARE] = part.column("more_classes").flatten().to_numpy()
    return classes, bounds


def _pairs(n_classes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(n_classes**2, np.int64)
        for batch in batches:
            for part in flat.batches(batch, "classes"):
                classes = _all_classes(part)[0].astype(np.int64)
                pairs += np.bincount(np.append(END, classes[:-1]) * n_classes + classes, minlength=len(pairs))
        cell = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(pairs[cell])], ["cell", "n"])

    return run


def transitions(training: DataFrame, model: Emissions) -> np.ndarray:
    """log10 P(class | previous class) over all training words, where ``RARE`` stands for words never seen.

    Such a word takes what the words of each class gave up, and passes on as these classes do.
    """
    total = len(model.tokens)
    cells = training.select("classes", "more_classes").mapInArrow(_pairs(total), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(total**2)
    pairs[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    shares = _shares(pairs.reshape(total, total))
    given = np.where(model.tokens > 0, DISCOUNT * model.words / np.maximum(model.tokens, 1), 1.0)
    given[END] = 0
    likely = model.words + (np.arange(total) == RARE)
    shares[RARE] = likely @ shares / likely.sum()
    shares[:, RARE] = shares @ given
    return np.log10(shares)


def _scored(steps: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.batches(batch, "classes"):
                classes, bounds = _all_classes(part)
                names = [n for n in part.schema.names if n not in ("classes", "more_classes")]
                score = np.add.reduceat(steps[np.append(END, classes[:-1]), classes], bounds[:-1])
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(score)], [*names, "steps"])

    return run


def score_texts(
    docs: DataFrame, held_out: Column, classes: int = 48, class_words: int = 8192, frequent_words: int = 1 << 18, rounds: int = 5,
    id_col: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Score every text with a model learned from the rows where ``held_out`` is not true.

    Exchange clustering moves the ``class_words`` most frequent words; every other training word
    joins the class that fits its neighbours best, once. ``frequent_words`` sets how many counts
    each task holds, and does not change the result.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score`` (the
    class model), both log10 probabilities of the whole text. Words stand between ASCII white
    space; A-Z read as a-z. Null texts count as empty. Words are told apart by 64-bit hashes.
    Rows are scored by themselves, repeated or null ids included. Without training texts every
    word counts as never seen.
    """
    for name in (id_col, text):
        only_column(docs, name)
    if class_words > (1 << 16) - 2 or class_words > frequent_words:
        raise ValueError("class_words must fit in 16 bits and be at most frequent_words")
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = count_words(docs.where("not held_out").select("text"), frequent_words)
    schema = extended(docs.select("doc_id", "held_out"), ", ".join(map(" ".join, _CODED.items())))
    coded = written(docs.mapInArrow(_coded(counts), schema).withColumn("row", F.monotonically_increasing_id()), "coded")
    clustered, rest = cluster(coded.where("not held_out"), counts, class_words, classes, rounds)
    model = emissions(counts, clustered, rest, classes)

    # Words that are not frequent find their class and count in the table of all such words.
    n, size = F.coalesce("n", F.lit(0)), counts.tokens + counts.distinct + 1
    class_tokens = F.element_at(F.array(*map(F.lit, model.tokens.tolist())), F.col("class") + 1)
    more = coded.select("row", F.posexplode("others").alias("at", "word")).join(rest.where(counts.beyond()), "word", "left")
    more = more.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10((n + 1) / F.lit(size))).alias("more_base"),
        F.sum(F.when(n > 0, F.log10((n - DISCOUNT) / class_tokens)).otherwise(F.lit(0.0))).alias("more_emissions"),
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("class", F.lit(RARE)).alias("class")))).getField("class").alias("more_classes"),
    )
    texts = coded.drop("others")
    texts = texts.mapInArrow(_classed(model), extended(texts.drop("codes"), "classes binary, emissions double"))
    zero = F.lit(0)
    texts = written(texts.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("emissions") + F.coalesce("more_emissions", zero)).alias("emissions"), "classes", "more_classes",
    ), "classed")
    steps = transitions(texts.where("not held_out"), model)
    scored = texts.mapInArrow(_scored(steps), extended(texts.drop("classes", "more_classes"), "steps double"))
    return scored.withColumn("score", F.col("emissions") + F.col("steps")).drop("emissions", "steps")

"""Quality rules for texts: fixed limits, then robust outliers among texts of the same kind.

Each text becomes a small vector of transformed statistics: word length, symbols,
capitals, repeated words and repeated lines. For each language and source the minimum
covariance determinant gives a centre and a covariance that junk cannot drag along, as
long as it is less than half of the texts. The half nearest to a centre is kept and the
moments are estimated anew from it, until the determinant of the covariance stops
falling. Of several starts the one with the smallest determinant counts. Texts whose
Mahalanobis distance is beyond a limit are rejected.

Everything here is DataFrame and SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.llm.tables import fresh, only_column, written
from cellcensus.session import broadcast_if_small

WHITE = r"[\x20\x09-\x0D]+"
MEASURES = ("word_length", "symbols", "capitals", "repeated", "lines")
#: Spread below which a difference means nothing, in the units of the transformed statistics.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.12, "capitals": 0.06, "repeated": 0.15, "lines": 0.2}
#: Share of texts that the moments are estimated from, and the factor that makes their
#: covariance that of all texts if the vectors are normal (5 dimensions).
NEAREST, CONSISTENCY = 0.5, 1.91
#: A determinant has stopped falling when a step takes less than this share of it.
LEAST_FALL = 0.01
#: Language-wide moments count as much as this many texts of a source.
PRIOR_TEXTS = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(docs: DataFrame, text: str = "text", kept: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """The ``kept`` columns and the counts of each text, all zero for null or empty ones.

    ``n_repeat_words`` counts the words that stand in a window of three words found twice or
    more. Windows of a text are told apart by 64-bit hashes. A text of any length is one row of
    one task, which needs about 100 bytes for each of its words.
    """
    only_column(docs, text)
    text_column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), text_column.alias("_text"))
    rows = rows.select(
        *kept,
        F.array_remove(F.split("_text", WHITE), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    rows = rows.select(
        *kept, "n_symbols", "n_capitals", "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    rows = rows.select(
        *kept, "n_symbols", "n_capitals", "n_words", "n_lines", "n_dup_lines",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.expr("""sort_array(if(n_words < 3, array(), transform(sequence(0, int(n_words) - 3),
            i -> named_struct('hash', xxhash64(_words[i], _words[i + 1], _words[i + 2]), 'at', bigint(i)))))""").alias("_keys"),
    )
    # Sorting puts equal windows side by side.
    rows = rows.withColumn("_found", F.expr("""sort_array(transform(filter(_keys, (k, i) ->
            (i > 0 and k.hash = _keys[greatest(i - 1, 0)].hash) or
            (i < size(_keys) - 1 and k.hash = _keys[least(i + 1, size(_keys) - 1)].hash)),
            k -> k.at))"""))
    repeated = F.expr("""aggregate(_found, named_struct('n', 0L, 'stop', 0L),
            (a, at) -> named_struct('n', a.n + at + 3 - greatest(a.stop, at), 'stop', at + 3), a -> a.n)""")
    return rows.select(*kept, *COUNTS[:4], repeated.alias("n_repeat_words"), "n_capitals", "n_lines")


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.sqrt(F.col("n_capitals") / F.greatest("word_chars", F.lit(1))),
        "repeated": F.sqrt(F.col("n_repeat_words") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
    }


def _distance(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``start`` and ``distance``, the squared Mahalanobis distance, by forward substitution with the Cholesky factors."""
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    joined = rows.join(centres.withColumnsRenamed({"lang": "_lang", "source": "_source"}), same)
    for i, name in enumerate(MEASURES):
        rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * F.col(f"z{j}"), range(i), F.col(name) - F.col(f"m{i}"))
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    total = reduce(lambda a, b: a + b, (F.col(f"z{i}") ** 2 for i in range(len(MEASURES))))
    return joined.select(*rows.columns, "start", total.alias("distance"))


def _centres(rows: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and determinant of the covariance for each group and start, from the rows that are ``near``.

    Moments are sums, so those of a language are the sums over its sources. Small sources lean on
    them, and so does a source without a near row.
    """
    pairs = list(combinations_with_replacement(range(len(MEASURES)), 2))
    near = F.col("near").cast("double")
    sums = [F.sum(near * F.col(m)).alias(f"s{i}") for i, m in enumerate(MEASURES)]
    sums += [F.sum(near * F.col(MEASURES[i]) * F.col(MEASURES[j])).alias(f"s{i}{j}") for i, j in pairs]
    moments = rows.groupBy("lang", "source", "start").agg(F.sum(near).alias("n"), *sums).coalesce(1)
    whole = Window.partitionBy("lang", "start")
    keys = [f"{i}" for i in range(len(MEASURES))] + [f"{i}{j}" for i, j in pairs]
    n, prior = F.col("n"), F.lit(PRIOR_TEXTS)
    moments = moments.select("lang", "source", "start", *(((F.col(f"s{k}") + prior * F.sum(f"s{k}").over(whole) / F.sum(n).over(whole)) / (n + prior)).alias(f"m{k}") for k in keys))
    factors = moments
    for j in range(len(MEASURES)):
        for i in range(j, len(MEASURES)):
            value = (F.col(f"m{j}{i}") - F.col(f"m{i}") * F.col(f"m{j}")) * CONSISTENCY
            if i == j:
                value = F.greatest(value, F.lit(0.0)) + LEAST_SPREAD[MEASURES[i]] ** 2
            value = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), value)
            value = F.sqrt(F.greatest(value, F.lit(1e-6))) if i == j else value / F.col(f"l{j}{j}")
            factors = factors.withColumn(f"l{i}{j}", value)
    lower = [f"l{i}{j}" for i in range(len(MEASURES)) for j in range(i + 1)]
    determinant = reduce(lambda a, b: a * b, (F.col(f"l{i}{i}") ** 2 for i in range(len(MEASURES))))
    return factors.select("lang", "source", "start", determinant.alias("determinant"), *(f"m{i}" for i in range(len(MEASURES))), *lower)


def _starts(rows: DataFrame) -> DataFrame:
    """Three first centres for each language and source: medians with the least and with the usual spread, and lower quartiles."""
    quartiles = rows.groupBy("lang", "source").agg(*(F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, m in enumerate(MEASURES)))
    starts = []
    for start, (middle, usual) in enumerate([(1, False), (1, True), (0, True)]):
        columns = {"start": F.lit(start), "determinant": F.lit(float("inf"))}
        for i, name in enumerate(MEASURES):
            q, least = F.col(f"q{i}"), F.lit(2 * LEAST_SPREAD[name])
            columns[f"m{i}"] = q[middle]
            columns |= {f"l{i}{j}": F.lit(0.0) for j in range(i)}
            # The quartiles of a normal distribution are 1.35 standard deviations apart.
            columns[f"l{i}{i}"] = F.greatest((q[2] - q[0]) / 1.35, least) if usual else least
        starts.append(F.struct(*(c.alias(n) for n, c in columns.items())))
    return quartiles.select("lang", "source", F.inline(F.array(*starts)))


def _step(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Centres estimated anew from the nearest texts of each group and start."""
    far = _distance(rows, centres)
    limit = far.groupBy("lang", "source", "start").agg(F.percentile_approx("distance", NEAREST).alias("limit"), F.count("*").alias("n")).coalesce(1)
    usual = F.percentile_approx("limit", 0.5).over(Window.partitionBy("lang", "start"))
    limit = limit.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("start").alias("_start"),
        ((F.col("limit") * F.col("n") + usual * PRIOR_TEXTS) / (F.col("n") + PRIOR_TEXTS)).alias("limit"),
    )
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start"))
    return _centres(far.join(limit, same).withColumn("near", F.col("distance") <= F.col("limit")))


def robust_centres(rows: DataFrame) -> DataFrame:
    """The centre and covariance with the smallest determinant for each language and source.

    Texts are aggregated in parallel. What follows has one short row for each language, source
    and start, and runs in one task, since a shuffle of its own would take longer.
    """
    centres = written(_starts(rows), "centres")
    group = ["lang", "source", "start"]
    state = F.struct(*(c for c in centres.columns if c not in group))
    falling = True
    while falling:
        both = centres.select(*group, state.alias("old")).unionByName(_step(rows, centres).select(*group, state.alias("new")), allowMissingColumns=True).coalesce(1)
        both = both.groupBy(*group).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        falls = F.coalesce(F.col("new.determinant") < (1 - LEAST_FALL) * F.col("old.determinant"), F.lit(False))
        both = written(both.select(*group, falls.alias("falls"), F.when(falls, F.col("new")).otherwise(F.col("old")).alias("state")), "centres")
        centres, falling = both.select(*group, "state.*"), not both.where("falls").isEmpty()
    best = F.min(F.struct("determinant", "start", *(c for c in centres.columns if c not in ("determinant", *group))))
    return written(centres.groupBy("lang", "source").agg(best.alias("best")).select("lang", "source", "best.*"), "centres")


def judged_texts(docs: DataFrame, max_distance: float = 5.0, min_words: int = 50, max_repeated: float = 0.5, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of every text, ``base_failed`` (fixed limits) and ``kept`` (the verdict).

    A text fails the fixed limits with fewer than ``min_words`` words or more than the share
    ``max_repeated`` of repeated ones. Of the others, those farther than ``max_distance`` from
    the centre of their language and source are rejected. Null languages and sources form
    groups of their own; null texts have no words and fail. Repeated rows are judged alike.
    """
    for name in (id_col, "lang", "source"):
        only_column(docs, name)
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), "lang", "source", F.col(f"`{text}`").alias("text"))
    rows = text_statistics(rows)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = written(rows.select("doc_id", "lang", "source", *COUNTS, failed.alias("base_failed"), *(c.alias(n) for n, c in _measures().items())), "statistics")

    passed = rows.where("not base_failed")
    fine = _distance(passed, robust_centres(passed)).select("doc_id", *COUNTS, "base_failed", (F.col("distance") <= max_distance**2).alias("kept"))
    return fine.union(rows.where("base_failed").select("doc_id", *COUNTS, "base_failed", F.lit(False).alias("kept")))


def good_texts(docs: DataFrame, max_distance: float = 5.0, min_words: int = 50, max_repeated: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judged_texts`` keeps, each judged by its own text; ids play no part.

    Rows with the same text, language and source get the same verdict. So rejected ones are known
    by a 128-bit hash of these, and texts are shuffled only if there are too many to broadcast.
    """
    hashed, columns = fresh(docs, "_hash"), ("lang", "source", f"`{text}`")
    seeds = (F.lit(seed) for seed in (1, 2))
    # Nulls do not change a hash, so it also takes which columns are null.
    docs = docs.withColumn(hashed, F.struct(*(F.xxhash64(seed, *columns, *(F.col(c).isNull() for c in columns)).alias(f"h{i}") for i, seed in enumerate(seeds))))
    verdicts = judged_texts(docs, max_distance, min_words, max_repeated, hashed, text)
    rejected = written(verdicts.where("not kept").select(F.col("doc_id").alias(hashed)).distinct(), "rejected")
    return docs.join(broadcast_if_small(rejected, F.lit(24)), hashed, "left_anti").drop(hashed)

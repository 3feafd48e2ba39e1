"""Near-duplicates by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits; two texts are linked if theirs differ in at most
``max_bits`` of them. The search follows the general pigeonhole principle: the bits
are dealt into parts, correlated bits together, and part i gets a threshold t_i so
that the sum of (t_i + 1) is max_bits + 1. Two linked fingerprints then agree on
some part up to its threshold. The thresholds are unequal where that is cheaper:
dynamic programming chooses them from the candidates that each part would bring. What
agrees on a part is probed again by parts of the other bits.

Fingerprints that share no probe with another one end there. For the others, every
fingerprint names itself and its 64 one-bit neighbours; two fingerprints that name
the same value differ in two bits at most, and no value is named by more than 65
of them. So a large group of near-copies is linked through small groups, and its
pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.llm import flat
from cellcensus.llm.components import components
from cellcensus.llm.tables import extended, fresh, only_column, written
from cellcensus.session import broadcast_if_small

BITS = 64
#: Bits set in each byte value, lowest bit first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(words: flat.Words, shingle: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``shingle`` words joined by a space, and the number of runs of each text.

    Shorter texts are one run; texts without words have none.
    """
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    data = words.data.copy()
    data[words.end] = 0x20
    inside[words.end] = True
    data = data[inside].tobytes()
    ends = np.cumsum(words.end - words.start + 1)
    starts = ends - (words.end - words.start + 1)

    runs = np.where(words.count > 0, np.maximum(words.count - shingle + 1, 1), 0)
    begin = np.repeat(words.first - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    last = begin + np.minimum(np.repeat(words.count, runs), shingle) - 1
    digest = xxhash.xxh64_intdigest
    pieces = zip(starts[begin].tolist(), (ends[last] - 1).tolist(), strict=True)
    return np.fromiter((digest(data[a:b], seed) for a, b in pieces), np.uint64, len(begin)), runs


def text_fingerprints(column: pa.Array, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """Fingerprint of each text: a bit is set if more than half of the shingle hashes have it."""
    hashes, runs = shingle_hashes(flat.split_words(column, lower=True), shingle, seed)
    text = np.repeat(np.arange(len(runs)), runs) * 256
    out = np.zeros(len(runs), np.uint64)
    for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(text + values, minlength=len(runs) * 256).reshape(-1, 256) @ _BYTE_BITS
        bits = np.packbits(counts * 2 > runs[:, None], axis=1, bitorder="little")[:, 0]
        out |= bits.astype(np.uint64) << np.uint64(8 * byte)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer with the bits); texts without words have 0."""
    for name in (id_col, text):
        only_column(docs, name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.batches(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text_fingerprints(part.column("text"), shingle, seed).view(np.int64))], ["doc_id", "fingerprint"])

    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return docs.mapInArrow(run, extended(docs.select("doc_id"), "fingerprint long"))


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many of them have each pair of bits set (64 x 64)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy()
            bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.pad(bits.astype(np.float32), ((0, 0), (0, 1)), constant_values=1)
            total += np.rint(bits.T @ bits).astype(np.int64)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros((BITS + 1) ** 2, np.int64)
    for cell, n in cells:
        out[cell] = n
    out = out.reshape(BITS + 1, BITS + 1)
    return int(out[BITS, BITS]), out[:BITS, :BITS]


def correlated_parts(n: int, together: np.ndarray, parts: int, bits: list[int]) -> list[list[int]]:
    """Deal the bits into parts of equal width, each grown from its most correlated neighbours."""
    share = together / max(n, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    free, out = set(bits), []
    for k in range(parts):
        width = len(free) // (parts - k)
        rest = sorted(free)
        part = [max(rest, key=lambda b: (correlation[b, rest].sum(), -b))]
        while len(part) < width:
            rest = sorted(free - set(part))
            part.append(max(rest, key=lambda b: (correlation[b, part].sum(), -b)))
        free -= set(part)
        out.append(sorted(part))
    return out


def part_costs(n: int, equal: np.ndarray, others: float, most: int) -> list[float]:
    """Cost of each threshold from -1 (part unused) to ``most``: index rows plus candidates to probe again.

    ``equal``: chance that two fingerprints agree on each bit of the part; ``others``: how many
    fingerprints each is compared with.
    """
    apart = np.append(1.0, np.zeros(most))
    for p in equal:
        apart = apart * p + np.append(0, apart[:-1]) * (1 - p)
    costs = [0.0]
    for t in range(most + 1):
        candidates = -n * np.expm1(-others * apart[: t + 1].sum())
        costs.append(n * comb(len(equal), t) + (most + 1) * candidates)
    return costs


def thresholds(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Cheapest thresholds whose (t + 1) add up to max_bits + 1, by dynamic programming over the parts."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_bits - used + 1):
                option = (cost + part[t + 1], [*chosen, t])
                if used + t + 1 not in new or option < new[used + t + 1]:
                    new[used + t + 1] = option
        best = new
    return best[max_bits + 1]


def probe_masks(n: int, together: np.ndarray, max_bits: int) -> list[int]:
    """Sets of bits to compare exactly; linked fingerprints agree on all bits of one set at least.

    Fingerprints that agree on a part may still differ in ``max_bits`` of the other bits, so the
    principle holds again for those. Sets are extended that way until fewer than one fingerprint
    in a hundred meets another by chance, which keeps the candidates in proportion to the input.
    """
    # A few made-up even bits keep the plan of a tiny table sensible.
    ones = (np.diag(together) + 50) / (n + 100)
    equal = ones**2 + (1 - ones) ** 2
    n = max(n, 1000)
    sets: list[list[int]] = [[]]
    while True:
        longer = []
        for known in sets:
            rest = [b for b in range(BITS) if b not in known]
            others = n * float(np.prod(equal[known]))
            plans = []
            for count in range(1, max_bits + 3):
                parts = correlated_parts(n, together, count, rest)
                cost, chosen = thresholds([part_costs(n, equal[p], others, max_bits) for p in parts], max_bits)
                plans.append((cost, count, [(p, t) for p, t in zip(parts, chosen, strict=True) if t >= 0]))
            for part, t in min(plans)[2]:
                longer += [sorted({*known, *part} - {*left_out}) for left_out in combinations(part, t)]
        sets = longer
        if n * sum(float(np.prod(equal[s])) for s in sets) < 0.01 or min(map(len, sets)) > BITS - 4 * (max_bits + 1):
            return sorted({sum(1 << b for b in s) for s in sets})


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(docs: DataFrame, max_bits: int = 2, shingle: int = 3, seed: int = 42, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    The component id is the smallest document id reachable over links of at most
    ``max_bits`` (0 to 2) differing bits; a document without links has its own. Words
    stand between ASCII white space, A-Z read as a-z, and shingles have ``shingle`` words
    (a shorter text is one shingle). Null and empty texts have fingerprint 0 and are linked
    like any other. Rows that repeat an id each get the component of their own text; a row
    with a null id gets the smallest id of its component, null if there is none.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = written(fingerprints(docs, shingle, seed, id_col, text), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    if max_bits:
        roots = components(_links(classes, max_bits))
        grouped = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
        firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
        classes = written(grouped.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "component_id"), "classes")
    else:
        classes = classes.withColumnRenamed("first", "component_id")
    found = prints.join(classes, "fingerprint")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, max_bits: int = 2, shingle: int = 3, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any of several with it; null ids come last.

    Rows are numbered and compared each by itself, so repeated and null ids do no harm. Only the
    numbers of dropped rows are joined back; texts are shuffled only if these are too many to broadcast.
    """
    for name in (id_col, text):
        only_column(docs, name)
    number = fresh(docs, "_number")
    docs = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col(f"`{id_col}`").isNull().alias("unnamed"), F.col(f"`{id_col}`").alias("id"), F.col(number).alias("number"))
    groups = near_duplicates(docs.select(key.alias("key"), F.col(f"`{text}`").alias("text")), max_bits, shingle, id_col="key")
    dropped = written(groups.where("doc_id.number != component_id.number").select(F.col("doc_id.number").alias(number)), "dropped")
    return docs.join(broadcast_if_small(dropped, F.lit(8)), number, "left_anti").drop(number)


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits``, without listing all pairs."""
    masks = probe_masks(*bit_agreement(classes), max_bits)
    probes = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value")) for i, m in enumerate(masks))))
    keys = classes.select("fingerprint", probes.alias("key")).select("fingerprint", "key.mask", "key.value")
    shared = keys.groupBy("mask", "value").count().where("count > 1").select("mask", "value")
    mates = written(keys.join(written(shared, "shared"), ["mask", "value"], "left_semi").select("fingerprint").distinct(), "mates")

    flips = [0, *(_signed(1 << b) for b in range(BITS))]
    near = mates.select("fingerprint", F.explode(F.transform(F.lit(flips).cast("array<long>"), lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("near"))
    groups = near.groupBy("near").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    if max_bits == 1:
        # Values that are fingerprints themselves; their neighbours are one bit away.
        groups = groups.where(F.array_contains("members", F.col("near")))
        return groups.select(F.col("near").alias("a"), F.explode("members").alias("b"))
    return groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))

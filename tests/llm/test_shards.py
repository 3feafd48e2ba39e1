"""Shards: sizes, slots and the mixture of sources."""

from __future__ import annotations

from collections import Counter

import pytest

from cellcensus.llm.shards import interleaved_shards, write_shards


@pytest.mark.parametrize("n,shards", [(0, 3), (1, 4), (7, 8), (100, 7), (1003, 8)])
def test_equal_counts_gapless_slots_and_mixture(spark, n, shards):
    sources = ["hot", "hot", "warm", None]
    rows = spark.createDataFrame([(i, sources[i % 4] if i % 10 else "rare", i) for i in range(n)], "doc_id long, source string, slot int")
    got = interleaved_shards(rows, shards).collect()
    assert sorted(r.doc_id for r in got) == list(range(n))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(shards)}
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    for source, count in Counter(r.source for r in got).items():
        for s in range(shards):
            share = sum(r.source == source for r in got if r.shard == s)
            assert abs(share - count / shards) <= 2


def test_same_seed_same_shards_and_other_seed_others(spark):
    rows = spark.range(500).selectExpr("id as doc_id", "cast(id % 3 as string) as source")
    first, again, other = ({r.doc_id: (r.shard, r.slot) for r in interleaved_shards(rows.repartition(p), 4, seed=s).collect()} for p, s in ((2, 1), (5, 1), (2, 9)))
    assert first == again != other


def test_repeated_rows_and_null_keys(spark):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(None, None)] * 4, "doc_id long, source string")
    got = interleaved_shards(rows, 2).collect()
    assert Counter((r.doc_id, r.source) for r in got) == {(1, "a"): 5, (None, None): 4}
    assert sorted((r.shard, r.slot) for r in got) == [(0, i) for i in range(5)] + [(1, i) for i in range(4)]


def test_written_shards_read_back_in_slot_order(spark, workdir):
    rows = spark.range(300).selectExpr("id as doc_id", "cast(id % 3 as string) as source")
    write_shards(interleaved_shards(rows, 3), f"{workdir}/shards")
    back = spark.read.parquet(f"{workdir}/shards")
    assert back.groupBy("shard").count().collect() and back.count() == 300
    assert {r.n for r in back.groupBy("shard").agg({"slot": "max"}).toDF("shard", "n").collect()} == {99}

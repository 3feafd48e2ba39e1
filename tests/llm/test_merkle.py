"""The manifest against plain hashing, and proofs of changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cellcensus.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root of a tree, and for each leaf the digests beside its path, level by level."""
    nodes, at, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for found, i in zip(beside, at, strict=True):
            run = i - i % 3
            found.append((*nodes[run:i], *nodes[i + 1 : run + 3]))
        nodes, at = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [[1], [2, 1], [81, 82, 1], [300, 4, 0, 27], [0]])
def test_same_as_plain_hashing(spark, sizes):
    groups = [None, "a", "ä", "z"]
    rows = [(i, g, f"text {i} é" if i % 7 else None) for g, n in zip(groups, sizes, strict=False) for i in range(n)]
    table = spark.createDataFrame(rows, "id long, kind string, text string").repartition(5)
    table = table.withColumn("leaf", merkle.leaf_hash(F.col("id"), F.col("text")))
    stored = merkle.manifest(table, "leaf", "kind", "id")
    got = {(r.kind, r.id): r for r in merkle.proofs(stored).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()}

    trees = {g: plain_tree([plain_leaf(i, t) for i, k, t in rows if k == g]) for g in groups if any(k == g for _, k, _ in rows)}
    root, above = plain_tree([t[0] for t in trees.values()]) if trees else (None, [])
    assert stored.root == root
    assert len(got) == len(rows)
    for (kind, (subroot, beside)), last in zip(trees.items(), above, strict=True):
        for i, siblings in enumerate(beside):
            row = got[kind, i]
            assert (row.subroot, row.folded) == (subroot, root)
            assert "".join(s.left + s.right for s in row.proof) == "".join(h for level in siblings + last for h in level)


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.range(200).select("id", (F.col("id") % 2).alias("proof"), F.lit("x").alias("text"))
    table = table.withColumn("leaf", merkle.leaf_hash(F.col("id"), F.col("text"))).withColumn("now", merkle.leaf_hash(F.col("id"), F.when(F.col("id") == 7, "y").otherwise("x")))
    stored = merkle.manifest(table, "leaf", "proof", "id")
    found = merkle.proofs(stored).withColumn("root", merkle.folded_root(F.col("now"), F.col("proof")))
    assert [r.id for r in found.where(F.col("root") != stored.root).collect()] == [7]


def test_repeated_rows_and_null_keys_have_proofs(spark):
    table = spark.createDataFrame([(None, "a", "h1"), (None, "a", "h1"), (3, "a", "h2"), (3, "a", "h2"), (3, None, "h0")], "id int, kind string, leaf string")
    stored = merkle.manifest(table, "leaf", "kind", "id")
    found = merkle.proofs(stored).withColumn("root", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 5 and {r.root for r in found} == {stored.root}


def test_same_root_for_any_partitions(spark):
    table = spark.range(1000).select("id", F.lit("all").alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    assert len({merkle.manifest(table.repartition(n), "leaf", "kind", "id").root for n in (1, 7)}) == 1

"""A Merkle manifest of a table: one tree for each group of rows, and a tree over their roots.

Whoever holds the root can check any row by the row's proof: the hashes beside its path
to the root. Trees join three neighbouring nodes into one. Only every fourth level is
stored, in blocks of up to 81 nodes that share an ancestor. Proofs regenerate the levels
between from the stored nodes below them, block by block, and keep nothing but siblings.

Rows are numbered in order by range partitions, so a group that holds most rows is spread
over many tasks, and no task ever holds more than one block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cellcensus.llm.tables import only_column, written

#: Children of a node, and levels from one stored level to the next.
FANOUT, STRIDE = 3, 4
BLOCK = FANOUT**STRIDE

#: Parents of the nodes of one level, each the hash of its children's joined hex digests.
PARENTS = f"transform(sequence(0, int((size(x) - 1) div {FANOUT})), i -> sha2(array_join(slice(x, {FANOUT} * i + 1, {FANOUT}), ''), 256))"

#: All levels of a block, stored nodes first. A tree of ``total`` nodes ends at its first level with one node.
REGENERATED = f"""aggregate(filter(transform(sequence(0, {STRIDE - 1}), s -> bigint(pow({FANOUT}, s))), s -> s < total),
    array(transform(nodes, n -> n.hash)), (levels, s) -> concat(levels, array(transform(array(element_at(levels, -1)), x -> {PARENTS})[0])))"""

#: For node ``i`` of a block, the siblings to its left and right on each level.
SIBLINGS = f"""transform(slice(levels, 1, size(levels) - 1), (x, s) -> transform(array(int(i div bigint(pow({FANOUT}, s)))), at -> named_struct(
    'left', array_join(slice(x, at - at % {FANOUT} + 1, at % {FANOUT}), ''),
    'right', array_join(slice(x, at + 2, {FANOUT - 1} - at % {FANOUT}), '')))[0])"""


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of a row, in lower-case hex: for each column the byte count, a colon and the value as text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))


@dataclass
class Manifest:
    """Stored levels of the trees of all groups, of the tree over their roots, and the root (null for an empty table)."""

    levels: list[DataFrame]
    group_levels: list[DataFrame]
    root: str | None


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> Manifest:
    """Store the trees of a table whose column ``leaf`` holds its rows' hashes.

    Each value of ``group``, null included, has a tree, its leaves in the order of ``order``;
    the trees stand in the order of ``group``. Nulls come first. Rows with equal ``order`` are
    put in the order of their hashes, so repeated rows change nothing but the count.
    The other columns of ``rows`` are kept beside the leaves for ``proofs``; keep them narrow.
    """
    for name in (leaf, group, order):
        only_column(rows, name)
    leaves = rows.select(F.col(f"`{group}`").alias("tree"), F.col(f"`{order}`").alias("key"), F.col(f"`{leaf}`").alias("hash"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    levels, roots = _stored_levels(leaves)
    trees = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree", "hash").alias("row"))
    group_levels, top = _stored_levels(trees)
    root = top.first()
    return Manifest(levels, group_levels, root["hash"] if root else None)


def proofs(stored: Manifest) -> DataFrame:
    """The rows of a manifest with ``subroot``, the root of their group's tree, and ``proof``, from the leaf up to the root.

    ``proof`` is an array with the joined digests ``left`` and ``right`` of the path on each
    level. These two columns replace columns of the same names.
    """
    groups = _proofs(stored.group_levels, None).select(F.col("row.tree").alias("_tree"), F.lit(0).cast("long").alias("_at"), F.col("row.hash").alias("subroot"), "proof")
    found = _proofs(stored.levels, groups)
    kept = [c for c in stored.levels[0].schema["nodes"].dataType.elementType["row"].dataType.names if c not in ("subroot", "proof")]
    return found.select(*(F.col(f"row.`{c}`") for c in kept), "subroot", "proof")


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place of a leaf in its tree from 0, and ``total``, the leaves of its tree."""
    ranged = leaves.repartitionByRange("tree", "key", "hash").sortWithinPartitions("tree", "key", "hash")
    # The id holds the partition above the row's place in it, so it grows along the whole order.
    ranged = written(ranged.withColumn("place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("place", 33)
    runs = ranged.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("_tree")
    runs = runs.select("_tree", "_part", "first", (F.sum("n").over(tree.orderBy("_part")) - F.col("n")).alias("ahead"), F.sum("n").over(tree).alias("total"))
    runs = written(runs, "runs")
    joined = ranged.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    return joined.select("tree", "hash", "row", (F.col("ahead") + F.col("place") - F.col("first")).alias("at"), "total")


def _stored_levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every fourth level of each tree as blocks of neighbouring nodes, lowest first, and the root of each tree."""
    nodes, levels, most = _numbered(leaves), [], None
    while most is None or most > 1:
        fields = [c for c in ("at", "hash", "row") if c in nodes.columns]
        blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block"))
        blocks = written(blocks.agg(F.sort_array(F.collect_list(F.struct("at", F.struct(*fields[1:]).alias("node")))).alias("sorted"), F.max("total").alias("total"))
                         .select("tree", "block", "total", F.col("sorted.node").alias("nodes")), "level")
        levels.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("at"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"), F.expr(f"element_at({REGENERATED}, -1)[0]").alias("hash"))
        most = nodes.agg(F.max("total")).first()[0] or 0
    return levels, nodes.select("tree", "hash")


def _proofs(levels: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """Proofs of the leaves, continued by those of ``above`` (``_tree``, ``_at``, ``proof`` and columns to pass on)."""
    if above is None:
        above = levels[-1].select(F.col("tree").alias("_tree"), F.col("block").alias("_at"), F.expr("array()").cast("array<struct<left:string,right:string>>").alias("proof"))
    passed = [c for c in above.columns if c not in ("_tree", "_at", "proof")]
    for depth, blocks in reversed(list(enumerate(levels))):
        joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_at")))
        joined = joined.withColumn("levels", F.expr(REGENERATED))
        each = F.expr(f"inline(transform(nodes, (n, i) -> named_struct('node', n, '_at', block * {BLOCK} + i, 'whole', concat({SIBLINGS}, proof))))")
        above = joined.select("tree", *passed, each)
        above = above.select(F.col("tree").alias("_tree"), "_at", *passed, F.col("whole").alias("proof"), *(["node.row"] if depth == 0 else []))
    return above

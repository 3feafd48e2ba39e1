"""The search jobs over a folder of tables: columns, ranks and scores."""

from __future__ import annotations

import numpy as np

from cellcensus.llm import queries


def test_neighbours_of_one_vector_in_twenty(spark, data_root):
    base = str(data_root / "odd")
    rows = [r for r in spark.read.parquet(f"{base}/embeddings.parquet").collect() if r.embedding and any(r.embedding)]
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = queries.vector_neighbours(spark, base)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.keys() == {i for i in ids.tolist() if i % 20 == 0}
    for i, near in found.items():
        scores = (matrix * matrix[ids == i]).sum(axis=1)
        order = ids[np.lexsort((ids, -scores))]
        assert near == order[order != i][:20].tolist()


def test_every_item_has_its_best_documents(spark, data_root):
    got = queries.item_documents(spark, str(data_root / "odd"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    ranks = {}
    for r in got.orderBy("item_id", "rank").collect():
        ranks.setdefault(r.item_id, []).append((-r.score, r.doc_id))
    assert ranks and all(len(v) == 20 and v == sorted(v) for v in ranks.values())

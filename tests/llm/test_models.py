"""Language model, quality and language classifiers: exact counts, held-out accuracy and odd rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from cellcensus.llm import class_lm, compression_quality, kernel_language, queries


def test_language_model_counts_and_held_out_gain(spark, data_root, split_words):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    extra = spark.createDataFrame([(90_001, None), (90_002, ""), (90_003, "neverseen")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(extra)
    scored = class_lm.score_texts(docs, queries.in_fold(7, 2), classes=16, class_words=900, frequent_words=3000, rounds=3).collect()
    texts = {r.doc_id: [*split_words(r.text, lower=True), " "] for r in docs.collect()}
    counts = Counter(w for r in scored if not r.held_out for w in texts[r.doc_id])
    tokens, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for r in scored:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), tokens)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / size) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in scored if r.held_out]
    assert len(held) > 100 and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_without_training_texts(spark, documents):
    got = class_lm.score_texts(documents(["a b", None]), F.lit(True), classes=2, class_words=4, frequent_words=8, rounds=1).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0), (3, 0, 0)]
    assert class_lm.score_texts(documents(["a"]).limit(0), F.lit(False), classes=2, class_words=4, frequent_words=8, rounds=1).count() == 0


def test_words_outside_the_class_vocabulary_join_classes(spark, documents):
    # Made-up text: names stand after "mr" and places after "in". Only one of each is frequent.
    lines = [f"mr {'smith' if i % 2 else f'name{i % 600}'} said in {'rome' if i % 2 else f'place{i % 600}'} now" for i in range(1200)]
    docs = documents([*lines, "mr name8 said in place8 now", "mr place8 said in name8 now"])
    for frequent_words in (6, 200, 1000):
        got = class_lm.score_texts(docs, F.col("doc_id") >= len(lines), classes=6, class_words=6, frequent_words=frequent_words, rounds=2)
        right, swapped = (r.score for r in got.where("held_out").orderBy("doc_id").collect())
        assert right > swapped + 2


def test_exchange_separates_words_by_their_neighbours():
    import numpy as np

    # Made-up text: each text has words of one half of the vocabulary only.
    half, n_classes = 40, 10
    rng = np.random.default_rng(0)
    codes = np.concatenate([np.append(rng.integers(low, low + half, 60), class_lm.END) for low in [2, 2 + half] * 400])
    classes = np.append([0, 1], np.arange(2 * half) % (n_classes - 2) + 2)
    for _ in range(6):
        before, after = np.zeros((2, len(classes), n_classes))
        np.add.at(before, (codes[1:], classes[codes[:-1]]), 1)
        np.add.at(after, (codes[:-1], classes[codes[1:]]), 1)
        classes = class_lm.exchange(before, after, classes, n_classes)
    assert not set(classes[2 : 2 + half]) & set(classes[2 + half :])


def test_quality_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.15


def test_quality_of_odd_texts_and_without_labels(spark, documents):
    labels = spark.createDataFrame([(0, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    docs = documents(["good text", "other", None, "", "y" * 300_000])
    model = compression_quality.fit(docs, labels, F.lit(True))
    got = compression_quality.with_quality(docs.withColumn("score", F.lit("old")), model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert compression_quality.with_quality(docs.limit(0), model).count() == 0


def test_language_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = queries.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_language_of_texts_without_letters(spark, documents):
    train = documents(["the cat and the dog", "la casa de la playa"]).withColumn("lang", F.when(F.col("doc_id") == 0, "en").otherwise("es"))
    model = kernel_language.fit(train, F.lit(True))
    texts = [None, "", "123 !?", "é", "the dog", "de la casa", "x" * 300_000]
    got = {r.doc_id: (r.lang_pred, r.score) for r in kernel_language.with_language(documents(texts), model).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert got[3][0] in ("en", "es") and (got[4][0], got[5][0]) == ("en", "es")
    nothing = kernel_language.fit(train.limit(0), F.lit(True))
    assert {r.lang_pred for r in kernel_language.with_language(documents(["abc"]), nothing).collect()} == {"und"}

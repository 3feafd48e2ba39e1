"""Quality rules against plain counts and labels, and the whole pipeline on odd rows."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
from cellcensus.llm import outliers


def plain_counts(text, split):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_odd_texts(documents, split_words):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a a", "a b c a b c a", "x\nx\n \nx\ny", "#é|<>&%$* 😀", "a\x0bb\x0cc\rd\x1fe", "w " * 3000, "\n" * 50 + "z z"]
    got = {r.doc_id: tuple(r[c] for c in outliers.COUNTS) for r in outliers.judged_texts(documents(texts)).collect()}
    assert got == {i: plain_counts(t, split_words) for i, t in enumerate(texts)}


def test_junk_goes_and_clean_texts_stay(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{n}.parquet")) for n in ("documents", "labels"))
    rows = outliers.judged_texts(docs).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.99 and sum(bad) / len(bad) < 0.02


def test_junk_goes_from_a_source_that_has_much_of_it(documents):
    # Made-up texts: two of five are junk full of signs and capitals.
    def text(i):
        words = [f"{'w' * (1 + (i + k) % 5)}{k}" for k in range(60 + i % 30)]
        return " ".join(f"{w}$$#BUY" for w in words) if i % 5 < 2 else " ".join(words)

    got = {r.doc_id: (r.base_failed, r.kept) for r in outliers.judged_texts(documents([text(i) for i in range(400)])).collect()}
    assert got == {i: (False, i % 5 >= 2) for i in range(400)}


def test_rules_with_null_groups_and_empty_tables(spark, documents):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents([text, text, None], lang=None, source=None)
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in outliers.judged_texts(docs).collect()) == [(0, False, True), (1, False, True), (2, True, False)]
    assert outliers.judged_texts(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_removes_planted_ones(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns
    copy = good.limit(1).withColumn("doc_id", good.doc_id + 1_000_000)
    single = stages["near-duplicates"](spark, good.unionByName(copy), folder)
    assert single.where("doc_id >= 1000000").isEmpty() and single.columns == docs.columns
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() <= good.count()
    assert result.where("n_tokens != size(piece_ids) or not restored").isEmpty()


def test_pipeline_takes_an_empty_table(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_stages_judge_each_row_by_itself(spark, data_root):
    # Made-up rows: a good and a bad text share an id, others have none, and own columns have names that operators use.
    good, other = (" ".join(f"{w}{i % 50}{'ab'[i % 2] * (i % 7)}" for i in range(80)) for w in ("word", "term"))
    rows = [(1, good, 5.5, ["a"]), (1, "too short", 6.5, ["b"]), (None, "short", 7.5, None), (None, other, 8.5, None), (None, other, 9.5, None), (2, None, 1.5, None)]
    schema = "doc_id long, text string, n_words double, items array<string>"
    docs = spark.createDataFrame(rows, schema).selectExpr("*", "'en' as lang", "'web' as source", "0L as n_chars", "doc_id as matches", "doc_id as row").repartition(3)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, "")
    assert sorted(r.n_words for r in kept.collect()) == [5.5, 8.5, 9.5]
    kept = stages["near-duplicates"](spark, kept, "")
    assert sorted((r.n_words, r["items"]) for r in kept.collect())[0] == (5.5, ["a"]) and kept.count() == 2
    for name in ("repeated passages", "benchmark passages"):
        kept = stages[name](spark, kept, str(data_root / "odd"))
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert {(r.text, r.matches, r.n_chars) for r in kept.collect()} == {(good, 1, len(good)), (other, None, len(other))}


def test_windows_of_a_long_text_are_told_apart(documents, split_words):
    # A text of 300,000 words in which one window of three words is repeated.
    text = " ".join(str(i) for i in range(300_000)) + " 5 6 7"
    row = outliers.judged_texts(documents([text])).first()
    assert (row.n_words, row.n_repeat_words) == (300_003, 6)


def test_token_budget_by_source_and_language(spark):
    rows = [("web", "en", 6), ("web", "en", 2), ("web", None, 4), ("books", "en", 8)]
    tokens = spark.createDataFrame(rows, "source string, lang string, n_tokens int")
    got = [tuple(r) for r in corpus_pipeline.token_budget(tokens).collect()]
    assert got == [("books", "en", 1, 8, 0.4), ("web", None, 1, 4, 0.2), ("web", "en", 2, 8, 0.4)]
    assert corpus_pipeline.token_budget(tokens.limit(0)).count() == 0

"""From raw documents to training tokens: five stages, each over all that the one before kept.

``STAGES`` names the stages in order. A stage is a function of ``(spark, docs, base_dir)``
that returns documents with the columns it was given, and the last one the tokens. Null and
repeated ids, null texts and further columns of any name are allowed in all of them. ``run``
writes what each stage returns to the shared checkpoint folder, so a later stage never
repeats an earlier one.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm import contamination, outliers, pieces, repeats, simhash
from cellcensus.llm.tables import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    return outliers.good_texts(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Null and empty texts form one group, and repeated rows are copies like any other.
    """
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that a document with a smaller id holds.

    Documents without an id stay whole; rows that repeat an id count as one document.
    """
    return _with_new_texts(docs, repeats.without_repeats)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that are mostly benchmark. Null texts stay null."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _with_new_texts(docs, lambda rows: contamination.without_benchmarks(rows, items))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The piece ids of each text, ended by the end id, and whether they decode to the text again. Null texts count as empty."""
    model = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    coded = pieces.with_pieces(docs.select("doc_id", "lang", "source", "text"), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_tokens"), "piece_ids", restored.alias("restored"))


def _with_new_texts(docs: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an edit of texts and measure them anew; it neither sees nor changes the other columns, whatever their names."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")), F.lit(0).alias("_"))
    edited = edit(docs.select("doc_id", "text", others.alias("others")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return edited.select(*(new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs


def token_budget(tokens: DataFrame) -> DataFrame:
    """``source, lang, document_count, token_count, token_share``: what each source and language adds to the corpus.

    ``tokens`` is the result of ``run``. The share is of all tokens. Rows without a source or a
    language form groups of their own.
    """
    counts = tokens.groupBy("source", "lang").agg(F.count("*").alias("document_count"), F.sum("n_tokens").alias("token_count"))
    total = counts.agg(F.sum("token_count")).first()[0]
    return counts.withColumn("token_share", F.col("token_count") / F.lit(total)).orderBy("source", "lang")


def document_token_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens by source and language after all stages, to plan a training mixture."""
    return token_budget(run(spark, base_dir))

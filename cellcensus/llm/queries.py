"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

``base_dir`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as Parquet. The
operators return texts, spans and files; these jobs reduce them to one short row for each
document or page, with digests to compare runs by.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm import archives, class_lm, compression_quality, contamination, kernel_language, outliers, pieces, projection_forest, ranked_search, repeats, shards, simhash
from cellcensus.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def in_fold(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether the CRC-32 of a row's id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def sharded_documents(spark: SparkSession, base_dir: str, shards_: int = 8) -> DataFrame:
    """Deal all documents into training shards with equal counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "source"
    )
    dealt = shards.interleaved_shards(docs, shards_)
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds, and say what is left of each text."""
    cut = repeats.without_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), outliers.WHITE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_in_pieces(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text with a SentencePiece model and decode it again.

    ``tokenizers`` is the folder of the model, by default the one that TOKENIZER_DIR names.
    """
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    coded = pieces.with_pieces(_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    ids = F.concat_ws(" ", F.col("piece_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked over steps of two differing bits or fewer."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every text with a class-based language model learned from six sevenths of the documents."""
    return class_lm.score_texts(_table(spark, base_dir, "documents"), in_fold(7, 2))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages into web archives in the shared folder, read the archives back and list their records."""
    pages = _table(spark, base_dir, "pages")
    path = scratch_path(spark, "archives")
    archives.write_archives(pages, path)
    read = archives.read_archives(spark, path)
    kind = pages.schema["page_id"].dataType
    return read.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find benchmark passages of ten words and more, or whole shorter items, in every document."""
    found = contamination.benchmark_matches(_table(spark, base_dir, "documents").select("doc_id", "text"), _table(spark, base_dir, "benchmark"))
    hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    found = found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"))
    return found.withColumn("contaminated", F.col("n_hit") > 0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every text by how two dictionaries of labelled text pack it; four fifths of the labels are learned from."""
    docs, held_out = _table(spark, base_dir, "documents").select("doc_id", "text"), in_fold(5, 0)
    model = compression_quality.fit(docs, _table(spark, base_dir, "labels"), ~held_out)
    return compression_quality.with_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every text by fixed limits and by its distance from other texts of its language and source."""
    return outliers.judged_texts(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every text; three quarters of the documents are learned from."""
    docs, held_out = _table(spark, base_dir, "documents"), in_fold(4, 2)
    model = kernel_language.fit(docs, ~held_out)
    return kernel_language.with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def item_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the 20 documents that match each benchmark item best, to see where its text comes from."""
    return ranked_search.best_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the 20 nearest of all vectors for one vector in twenty, to judge how an embedding groups texts."""
    return projection_forest.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)

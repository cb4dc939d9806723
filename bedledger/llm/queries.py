"""Corpus jobs: each applies one operator to a whole table of a data folder.

A folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``benchmark.parquet`` (item_id, text) and ``pages.parquet`` (page_id, url,
html). Tokenizer files lie in the folder named by TOKENIZER_DIR."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.llm import main_text, maxent
from bedledger.llm.byte_pairs import read_ranks, with_round_trip
from bedledger.llm.common import in_fold, shared_folder
from bedledger.llm.decontamination import leaks
from bedledger.llm.language import train, with_language
from bedledger.llm.near_duplicates import duplicate_classes
from bedledger.llm.quality import with_quality
from bedledger.llm.resharding import reshard_files
from bedledger.llm.similarity_join import similar_components
from bedledger.llm.token_counts import with_token_counts

RANKS, TOKENIZER = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"
#: Tokens that fit one model context.
TOKEN_LIMIT = 512
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count of each document and digests of its ids and of the bytes decoded from them."""
    return with_round_trip(docs.select("doc_id", "text"), ranks).select("doc_id", "coded.*").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode the ids again."""
    return digests(_table(spark, folder, "documents"), read_ranks(_tokenizer_file(RANKS)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return with_quality(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, _tokenizer_file(TOKENIZER), TOKEN_LIMIT).drop("text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return duplicate_classes(_table(spark, folder, "documents"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under links of similar shingle sets."""
    return similar_components(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    out = with_language(docs.drop("lang"), train(docs.where(~held_out)))
    return out.select("doc_id", held_out.alias("held_out"), "language.*")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 1)
    scores = maxent.with_scores(docs, maxent.train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = main_text.with_main_text(pages, main_text.train(pages)).drop("html")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes, read from the rewritten shards.

    The present shards are the table's files: the first 24 by name keep their
    number, the rows of all others are dealt out."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    docs = reshard_files(_table(spark, folder, "documents"), SHARDS, size, f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}")
    return docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )

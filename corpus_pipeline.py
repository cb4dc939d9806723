"""From raw documents to token ids in five stages.

Every stage takes the documents that the one before it kept and returns them
with their columns; the last adds the token ids."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.llm.byte_pairs import read_ranks, with_round_trip
from bedledger.llm.common import shared_folder
from bedledger.llm.decontamination import without_leaks
from bedledger.llm.language import UNDETERMINED, train, with_language
from bedledger.llm.near_duplicates import one_per_class
from bedledger.llm.quality import with_quality
from bedledger.llm.queries import RANKS


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return with_quality(docs, to="_quality").where("_quality.kept").drop("_quality")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is recognised."""
    return with_language(docs, train(docs), to="_language").where(F.col("_language.lang_pred") != UNDETERMINED).drop("_language")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text back."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    same = F.col("_coded.decoded") == F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    coded = with_round_trip(docs, ranks, to="_coded")
    return coded.withColumns({"token_ids": F.col("_coded.token_ids"), "round_trip": same}).drop("_coded", "text")


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_per_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

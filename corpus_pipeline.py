"""Prepare a text corpus for training: filter, deduplicate, mix and tokenise.

Each stage takes the documents that the one before it kept, as
``(spark, docs, data_dir)``, and returns a DataFrame. ``run`` applies all of
them to the table ``documents`` of a folder, storing every stage in the shared
folder of the session, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.llm.byte_bpe import RANKS_FILE, encode_texts
from strata.llm.exact_dedup import drop_exact_duplicates
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.quality_rules import keep_quality
from strata.llm.source_mix import take_mix
from strata.sources.store import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``."""
    return keep_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the shares wanted of their sources; one that is taken twice appears twice."""
    return take_mix(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their count and round-trip digests."""
    return encode_texts(docs, f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}", keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("byte-level BPE", byte_bpe),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the tokenised corpus."""
    out = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

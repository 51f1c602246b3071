"""From raw documents to packed training windows, stage by stage.

Each stage reads what the stage before it kept, as a Parquet table in the
cluster's shared folder, so an interrupted run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import read_table
from chunkwise.llm.common import free_name, stage
from chunkwise.llm.exact_dedup import drop_exact_duplicates
from chunkwise.llm.packing import packed_documents
from chunkwise.llm.quality import (
    THRESHOLD,
    document_statistics,
    fit_quality,
    held_out,
    score_documents,
    with_labels,
)
from chunkwise.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    measured = document_statistics(docs.where(~held_out()))
    model = fit_quality(with_labels(measured, read_table(spark, sf_dir, "labels")))
    score = free_name(docs, "score")
    return score_documents(docs, model, score_col=score).where(F.col(score) >= THRESHOLD).drop(score)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack_into_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into windows of 1024."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to token files for training a language model, stage by stage.

Each stage takes the session, its predecessor's documents and the folder of input tables. Its
result is written before the next one starts, so a lost machine costs the current stage's
tasks and no more. All stages but the last return documents with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyback.llm.decontamination import without_tests
from tallyback.llm.mixture import mixed_by_form
from tallyback.llm.near_duplicates import one_of_each_group
from tallyback.llm.quality import good_documents
from tallyback.llm.token_files import write_token_files
from tallyback.sources.store import new_folder, stored


#: Documents count as near copies from this share of common word shingles, in per cent.
NEAR_COPY = 80


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return one_of_each_group(docs, similarity=NEAR_COPY)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain tests of the benchmark."""
    return without_tests(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights; small branches are read more than once."""
    return mixed_by_form(docs, column="_drawn_as").drop("_drawn_as")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, and return where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return write_token_files(docs, tokenizer, new_folder(spark)).documents()


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

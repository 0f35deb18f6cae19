"""From raw documents to token ids, in five stages that each work on all that the stage before kept.

Documents that break the quality rules go; of equal texts and of near duplicates one document
stays; the rest are mixed to the target weights of their sources, some repeatedly; the mixture is
encoded.  Every stage but the last returns the columns of ``documents``.

Defined results: a document without text, or with a blank one, has no words and fails the quality rules; of repeated
rows one stays; an empty table gives an empty result; further columns stay until the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import bpe, exact_dedup, mixing, near_dedup, repetition
from shoplake.llm.rows import stored
from shoplake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repetition.keep_unrepetitive(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.keep_distinct_texts(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.keep_one_of_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixture(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", one_of_equal_texts),
    ("near dedup", one_of_near_duplicates),
    ("mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the corpus made from the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Prepare the document corpus for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last return
the columns of ``documents``.  Rows without a doc_id are left out by the
first stage; repeated rows of a document are one from the second on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wearlytics.llm.mixing import mix_sources
from wearlytics.llm.near_text import near_duplicates
from wearlytics.llm.packing import pack_documents
from wearlytics.llm.private_data import pseudonymize
from wearlytics.llm.queries import TOKENIZER
from wearlytics.llm.resampling import select_quality
from wearlytics.llm.store import written
from wearlytics.tables import read_table


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that a stage keeps, with all of their columns."""
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't look like those labelled good."""
    return _kept(docs, select_quality(docs, read_table(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _kept(docs, near_duplicates(docs)).dropDuplicates(["doc_id"])


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; the key comes from PSEUDONYM_KEY, if set."""
    return pseudonymize(docs, os.environ.get("PSEUDONYM_KEY", "example key"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out sources, languages and topics, with as many documents as that allows."""
    return _kept(docs, mix_sources(docs, keep=None))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", pseudonymous_documents),
    ("source mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

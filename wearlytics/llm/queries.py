"""Named jobs over a corpus folder: ``job(spark, root) -> DataFrame``.

A corpus folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wearlytics.llm.mixing import mix_sources
from wearlytics.llm.near_text import near_duplicates
from wearlytics.llm.near_vectors import near_vectors
from wearlytics.llm.packing import pack_documents
from wearlytics.llm.private_data import pseudonymize
from wearlytics.llm.quality_rules import judge_quality
from wearlytics.llm.repeated_text import remove_repeats
from wearlytics.llm.resampling import select_quality
from wearlytics.llm.spelling import spelling_variants
from wearlytics.llm.text_model import score_texts
from wearlytics.llm.token_counts import count_tokens
from wearlytics.llm.warc import archive_round_trip
from wearlytics.llm.whitening import whiten
from wearlytics.tables import read_table

#: Documents that scoring doesn't learn from: one in seven, by id.
HELD_OUT = "crc32(cast(doc_id as string)) % 7 = 2"
#: File in the tokenizer folder that packing uses.
TOKENIZER = "word_bpe_49k.json"
#: File there that token counts are for.
PIECE_MODEL = "piece_bpe_32k.model"


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages as WARC files and read them back, copies as revisits."""
    return archive_round_trip(read_table(spark, root, "pages"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A half of all tokens, drawn with sources, languages and topics evened out."""
    return mix_sources(read_table(spark, root, "documents"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones, as counts and a digest."""
    return remove_repeats(read_table(spark, root, "documents")).drop("kept_text")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of six in seven of them."""
    return score_texts(read_table(spark, root, "documents"), HELD_OUT)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the classifier's verdict for every document."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=4)


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like those labelled good, by importance resampling."""
    return select_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, linked and grouped."""
    return near_vectors(read_table(spark, root, "embeddings"))


def pseudonymous_documents(spark: SparkSession, root: str, key: str = "example key") -> DataFrame:
    """All documents with pseudonyms for the personal data in their texts.

    Pass a secret ``key``; with the default one anybody can link values.
    """
    return pseudonymize(read_table(spark, root, "documents"), key)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into training sequences.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER))


def spelling_variants_of_words(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of the documents with its more frequent spelling."""
    return spelling_variants(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight leading components, whitened."""
    return whiten(read_table(spark, root, "embeddings"))


def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length of every document in bytes and in tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, root, "documents"), os.path.join(folder, PIECE_MODEL))

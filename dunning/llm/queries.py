"""The operators as jobs over a folder of landed tables.

Each takes a SparkSession and the data folder, applies one operator with its production
settings to the whole table, and returns a DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (alignment, bpe, divergence, language, mixing, near_copies, nearest, quality, repeats,
               surrogates, toxicity, urls)

SHINGLE_WORDS = 4          # SimHash shingles of the near-copy job and the pipeline
RADIUS_BITS = 4


def tokenizer_path() -> str:
    """The tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key() -> str:
    """The secret in SURROGATE_KEY; without one, a new secret that ends with the run.

    Runs that are to give the same entity the same surrogate must share a key.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def top_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector against all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest.exact_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned on two thirds of the labelled ones.

    ``held_out`` marks the third that was not learned from.
    """
    documents = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = language.train(documents, ~held_out)
    found = language.identify(spark, documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return bpe.encode_documents(spark, read_table(spark, root, "documents"), tokenizer_path())


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, against its source's target."""
    taken = mixing.mix_sizes(read_table(spark, root, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def near_copies_by_simhash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies.near_copy_groups(read_table(spark, root, "documents"), SHINGLE_WORDS, RADIUS_BITS)


def surrogate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced by surrogates."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(documents, surrogate_key())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document, learned from the labels table."""
    return quality.judge_quality(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge_urls(spark, read_table(spark, root, "pages"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has."""
    return repeats.without_repeats(read_table(spark, root, "documents"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(spark, read_table(spark, root, "documents"),
                                      os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of a language use other words, and which words set each source apart."""
    return divergence.audit_sources(read_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned on four fifths of the labelled ones.

    ``held_out`` marks the fifth that was not learned from.
    """
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.train(documents, labels, ~held_out)
    return toxicity.score_toxicity(spark, documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

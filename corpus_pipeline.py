"""From raw documents to token ids, in five stages over whole tables.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which ``run`` writes
to the shared work folder and reads back as the next stage's documents. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm import bpe, language, mixing, near_copies, surrogates
from dunning.llm.queries import RADIUS_BITS, SHINGLE_WORDS, surrogate_key, tokenizer_path
from dunning.llm.texts import keeping_columns, saved
from dunning.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language the model rejects, such as those without a letter."""
    model = language.train(docs, F.lit(True))
    return keeping_columns(docs, lambda own: language.identify(spark, own, model, tuple(own.columns)).where(~F.col("rejected")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-copy group."""
    return near_copies.first_of_each_group(docs, SHINGLE_WORDS, RADIUS_BITS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    key = surrogate_key()
    return keeping_columns(docs, lambda own: surrogates.with_surrogates(own, key))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents up to its target; one taken twice comes as two rows."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests that prove the round trip."""
    return bpe.encode_documents(spark, docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("personal data surrogates", replace_personal_data),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

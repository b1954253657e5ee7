"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, lake folder) and returns the documents that go
on, with the columns of ``documents``; the last one returns their tokens.
``run`` writes each stage's result to the shared folder and reads it again, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import bpe, mixing, quality, simhash, toxicity
from barlake.llm.common import read_table
from barlake.sinks.saved import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, lake_path: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    network = quality.train(docs, read_table(spark, lake_path, "labels"))
    return docs.where(quality.quality_score(network) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, lake_path: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.train(docs, read_table(spark, lake_path, "labels"))
    return docs.where(toxicity.toxicity_score(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, lake_path: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    return simhash.first_of_groups(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, lake_path: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target size."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, lake_path: str) -> DataFrame:
    """The token ids of each document, and a digest of the text they decode to.

    The ids are saved in between, so that no task needs two Python workers. The encoder
    gets half its room, as the stages before have left executors with less memory."""
    vocabulary = bpe.load_vocabulary(spark)
    encoded = saved(docs.select("doc_id", "source", bpe.bpe_encode("text", vocabulary, room=0.5).alias("token_ids")), "token_ids")
    decoded = F.sha2(bpe.bpe_decode("token_ids", vocabulary).cast("binary"), 256)
    return encoded.select("*", decoded.alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, lake_path: str) -> DataFrame:
    """All stages over ``documents``; returns the tokens."""
    docs = read_table(spark, lake_path, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, lake_path), name)
    return docs

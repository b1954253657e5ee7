"""The corpus operators applied to whole tables of a lake folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    bpe,
    identifiers,
    licenses,
    mixing,
    page_text,
    quality,
    resampling,
    simhash,
    top_k,
    toxicity,
    transcripts,
    vector_codes,
    vector_dedup,
)
from barlake.llm.common import read_table
from barlake.sinks.saved import saved


def _fold(parts: int) -> Column:
    """A fixed share of the documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _scored(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, lake_path: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out."""
    documents, held_out = read_table(spark, lake_path, "documents"), _fold(3) == 1
    network = quality.train(documents, read_table(spark, lake_path, "labels").where(~held_out))
    return _scored(documents, held_out, quality.quality_score(network))


def toxicity_scores(spark: SparkSession, lake_path: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out."""
    documents, held_out = read_table(spark, lake_path, "documents"), _fold(5) == 0
    model = toxicity.train(documents, read_table(spark, lake_path, "labels").where(~held_out))
    return _scored(documents, held_out, toxicity.toxicity_score(model))


def simhash_near_duplicates(spark: SparkSession, lake_path: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits."""
    groups = simhash.simhash_groups(read_table(spark, lake_path, "documents"), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, lake_path: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix_copies(read_table(spark, lake_path, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_digests(spark: SparkSession, lake_path: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both.

    The ids are saved in between, so that no task needs two Python workers."""
    vocabulary = bpe.load_vocabulary(spark)
    encoded = read_table(spark, lake_path, "documents").select("doc_id", bpe.bpe_encode("text", vocabulary).alias("ids"))
    encoded = saved(encoded, "token_ids")
    decoded = encoded.select("doc_id", "ids", bpe.bpe_decode("ids", vocabulary).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, lake_path: str) -> DataFrame:
    """Group the vectors of each label whose cosine is at least 0.98."""
    return vector_dedup.vector_groups(read_table(spark, lake_path, "embeddings"), cosine=0.98)


def nearest_vectors(spark: SparkSession, lake_path: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k.top_k(read_table(spark, lake_path, "embeddings"), "vec_id % 50 = 0", k=5, scale=256)


def page_main_text(spark: SparkSession, lake_path: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_text.main_text(read_table(spark, lake_path, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def chat_turns(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every conversation as canonical turns with recovered roles."""
    return transcripts.canonical_turns(read_table(spark, lake_path, "conversations"))


def license_scan(spark: SparkSession, lake_path: str) -> DataFrame:
    """All licence notices in the documents."""
    documents = read_table(spark, lake_path, "documents")
    return licenses.license_notices(documents, licenses.train(documents))


def resampled_documents(spark: SparkSession, lake_path: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark first."""
    return resampling.resample(read_table(spark, lake_path, "documents"), read_table(spark, lake_path, "benchmark"))


def personal_data(spark: SparkSession, lake_path: str) -> DataFrame:
    """Where each document holds personal data.

    Counts and ``base_sha256`` are of identifiers written plainly; ``spans`` lists
    disguised ones too, and ``n_disguised`` counts those."""
    found = read_table(spark, lake_path, "documents").select("doc_id", identifiers.personal_data().alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(kind) for kind in identifiers.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def compressed_vectors(spark: SparkSession, lake_path: str) -> DataFrame:
    """A code of 16 hex digits for each embedding, with what it loses by itself and
    over all vectors of its label."""
    codes, books = vector_codes.vector_codes(read_table(spark, lake_path, "embeddings"))
    codes = saved(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

"""Helpers the corpus operators share: components, label samples, slices of batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sinks.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (columns a and b).

    ``component`` is the smallest node that can be reached. Alternating large
    and small stars: each step hangs a node's neighbours below the smallest of
    them, which takes about log(n) steps. Only minima are grouped, so a node
    with very many links is combined per task before the shuffle, and the joins
    back to the links are ones that adaptive execution can split.
    """
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _signature(stars)
    while state[0]:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = saved(small.union(lowest).distinct(), "links")
        before, state = state, _signature(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a step changed anything."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """At most ``per_class`` labelled texts of each class, the same on every run.

    The rows with the smallest hashed ids are taken, so the sample does not
    depend on how the tables are partitioned. It is bounded, hence small enough
    to broadcast to the documents and to fit a model on the driver.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = [
        labels.where(F.col(label) == value).select("doc_id", F.col(label).alias("label")).orderBy(*order).limit(per_class)
        for value in (0, 1)
    ]
    found = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = found.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int"), "doc_id").collect()
    return [(text, value) for text, value, _ in sorted(rows, key=lambda row: (row[2], row[1], row[0]))]


def in_slices(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The batches in slices, so that a Python worker holds few texts or results at a
    time beside the batch itself."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")

"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within ``distance`` bits of each other have a common variant:
some fingerprint within half that distance of both. So every distinct
fingerprint emits all its variants within half the distance, the shuffle brings
equal variants together, and those who meet there are linked after a check of
their real distance. Equal fingerprints are reduced to one before that, so
copies cost nothing, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.common import connected_components
from barlake.sinks.saved import saved

BITS, SEED = 64, 42
#: Shingles hashed at a time, which bounds memory for very long texts.
PIECE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle has one shingle, all its words; one without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest, total = xxhash.xxh64_intdigest, max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, PIECE):
        end = min(start + PIECE, total)
        runs = zip(*(words[start + k : end + k] for k in range(min(shingle, len(words)))))
        hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: str, shingle: int) -> Column:
    """The fingerprint of the text in this column, as a bigint. Null counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(value.as_py() or b"", shingle) for value in batch], pa.int64())

    return hashed(F.col(text).cast("binary"))


def variants(fingerprint: Column, radius: int) -> Column:
    """All fingerprints within ``radius`` bits of this one, itself included."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    return F.transform(F.lit(np.array(signed, np.int64)), lambda mask: fingerprint.bitwiseXOR(mask))


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within
    ``distance`` bits of each other.

    For an even distance all who meet at a variant are that close to each
    other, so linking each to the smallest of them connects them all, and no
    pairs within a group are listed. Members of one variant are few: at most as
    many as there are variants of one fingerprint.
    """
    radius = (distance + 1) // 2
    met = fingerprints.select("fingerprint", F.explode(variants(F.col("fingerprint"), radius)).alias("variant"))
    if distance % 2 == 0:
        first = F.min("fingerprint").over(Window.partitionBy("variant"))
        pairs = met.select(F.col("fingerprint").alias("a"), first.alias("b"))
    else:
        pairs = met.alias("x").join(met.alias("y"), "variant").selectExpr("x.fingerprint a", "y.fingerprint b")
    return pairs.where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def fingerprint_groups(hashed: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, first_id, component) for each distinct fingerprint of
    ``hashed``: its smallest ``doc_id``, and the smallest fingerprint that links
    reach, itself included."""
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(distinct, distance))
    return distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )


def first_of_groups(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group of ``documents``: that with the smallest id.

    Rows count one by one, so different texts that share an id, or have none, all
    stay. The rows are numbered in a saved table, which keeps their numbers. All
    columns come back as they were, whatever their names.
    """
    numbered = documents.select(
        F.struct("*").alias("document"), simhash("text", shingle).alias("fingerprint"), F.monotonically_increasing_id().alias("row")
    )
    hashed = saved(numbered, "numbered")
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), F.xxhash64("document.text").alias("text"), "row")
    first = hashed.groupBy("fingerprint").agg(F.min(place).alias("first"))
    groups = fingerprint_groups(hashed.select("fingerprint", doc_id), distance).select("fingerprint", "component")
    kept = first.join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    return hashed.join(kept.select("first.row"), "row", "left_semi").select("document.*")


def simhash_groups(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row itself
    included. Repeated rows stay repeated; other columns do not matter.
    """
    hashed = saved(documents.select("doc_id", simhash("text", shingle).alias("fingerprint")), "fingerprints")
    grouped = fingerprint_groups(hashed, distance)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

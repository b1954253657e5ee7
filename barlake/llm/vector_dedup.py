"""Embedding near-duplicates by an exact metric range join.

On unit vectors a cosine bound is a distance bound r. Pivots, a few of the
vectors, divide each label's vectors into cells: a vector's home is the nearest
pivot. A partner within r lies at home at another pivot only if the vector is at most
r away from that pivot's side of the border between both, which its distances to the
two pivots tell (and which, by the triangle inequality, never holds for pivots more
than 2r farther away than its own). A vector visits exactly those cells. Each cell
then joins its residents with its members on its own. Cells with many members are cut
into blocks that meet pairwise, so no task grows with a popular label or a dense group.

A label has about as many pivots as the root of its size asks for. Vectors without any
clusters lie near many borders at once; few large cells then copy them less often than
many small ones would.

Equal vectors are joined as one that carries its number of copies, and a block
returns counts and a spanning forest, never a list of pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import connected_components
from barlake.sinks.saved import saved

#: A label of n vectors has about the root of n / ``CELL`` pivots. Members of a cell per
#: block, and most pivots of all labels together, which bounds what tasks are sent.
CELL, BLOCK, MOST_PIVOTS = 32, 8192, 4096
SPACE = ["label", "dims"]


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> list[list[int]]:
    """The cells of each unit vector: its home first, then those where a partner within
    ``radius`` can be at home."""
    away = np.maximum(0, 2 - 2 * vectors @ pivots.T)
    home = away.argmin(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    visits = away - away[np.arange(len(home)), home][:, None] <= 2 * radius * apart + 1e-9
    visits[np.arange(len(home)), home] = False
    return [[int(h), *np.flatnonzero(row).tolist()] for h, row in zip(home, visits)]


def _cells(pivots: dict[str, np.ndarray], radius: float):
    """The cells of vectors, given the name of their space. One without pivots is a cell."""

    @F.arrow_udf("array<int>")
    def cells(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for spaces, vectors in batches:
            out, rows = [[0]] * len(spaces), defaultdict(list)
            for i, space in enumerate(spaces.to_pylist()):
                if space in pivots:
                    rows[space].append(i)
            for space, own in rows.items():
                found = cells_of(_unit(vectors.take(pa.array(own)).to_pylist()), pivots[space], radius)
                for i, visited in zip(own, found):
                    out[i] = visited
            yield pa.array(out, pa.list_(pa.int32()))

    return cells


def _pivots(points: DataFrame) -> dict[str, np.ndarray]:
    """Some vectors of each space, chosen by their ids; the largest spaces first."""
    sizes = points.groupBy(F.col("space").alias("of")).agg(F.count("*").alias("size"))
    wanted = F.ceil(F.sqrt(F.col("size") / CELL))
    chosen = points.join(sizes, F.col("space") == F.col("of")).where((wanted > 1) & (F.pmod(F.xxhash64("id"), "size") < wanted))
    found = defaultdict(list)
    for row in chosen.orderBy(F.desc("size"), "space", "id").limit(MOST_PIVOTS).select("space", "embedding").collect():
        found[row.space].append(row.embedding)
    return {space: _unit(vectors) for space, vectors in found.items()}


def _join_block(cosine: float):
    def join(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block.resident], block[~block.resident]
        ids, place = np.unique(np.concatenate((left.id, right.id)), return_inverse=True)
        a, b = place[: len(left)], place[len(left) :]
        root, links = np.arange(len(ids)), np.zeros(len(left), np.int64)
        if len(left) and len(right):
            x, y, copies = _unit(list(left.vector)), _unit(list(right.vector)), right.copies.to_numpy()
            for start in range(0, len(x), 512):
                near = (x[start : start + 512] @ y.T >= cosine) & (a[start : start + 512, None] != b)
                links[start : start + 512] = near @ copies
                for i in np.flatnonzero(near.any(axis=1)):
                    met = np.unique(np.append(root[b[near[i]]], root[a[start + i]]))
                    if len(met) > 1:
                        root[np.isin(root, met)] = met[0]
        own = pd.DataFrame({"id": ids[a], "links": links, "root": ids[root[a]]})
        other = np.setdiff1d(np.flatnonzero(root != np.arange(len(ids))), a)
        return pd.concat([own, pd.DataFrame({"id": ids[other], "links": 0, "root": ids[root[other]]})])

    return join


def vector_groups(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``embeddings``.

    Vectors link if their labels are equal and their cosine is at least
    ``cosine``. Those without a label, and null, zero or non-finite vectors,
    link with nothing. Vectors of different lengths do not link either.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("vec_id", "label", "embedding", F.size("embedding").alias("dims"))
    points = usable.groupBy(*SPACE, "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    points = saved(points.withColumn("space", F.concat_ws(":", "dims", "label")), "points")
    radius = math.sqrt(max(0.0, 2 - 2 * cosine))
    members = points.select("*", F.posexplode(_cells(_pivots(points), radius)("space", "embedding")).alias("visit", "cell"))
    members = saved(members.drop("space").withColumnRenamed("embedding", "vector"), "members")

    cell = [*SPACE, "cell"]
    blocks = members.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = [*cell, "id", "copies", "vector"]
    residents = placed.where("visit = 0").select(*columns, F.lit(True).alias("resident"), F.col("own").alias("x"), every.alias("y"))
    visitors = placed.select(*columns, F.lit(False).alias("resident"), F.col("own").alias("y"), every.alias("x"))
    joined = residents.unionByName(visitors).groupBy(*cell, "x", "y")
    found = saved(joined.applyInPandas(_join_block(cosine), "id long, links long, root long"), "found")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = points.join(totals, "id").join(components, points.id == components.node, "left")
    named = usable.join(grouped.drop("dims", "space"), ["label", "embedding"]).select(
        F.col("vec_id").alias("linked_id"),
        (F.col("links") + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    out = embeddings.select("vec_id").join(named, F.col("vec_id") == F.col("linked_id"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )

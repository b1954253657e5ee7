"""Compress vectors to short codes: product quantisation with a dual-tree Lloyd.

A vector is cut into parts, and each part is replaced by the number of its nearest
entry in that position's codebook. Codebooks are refined in Lloyd's rounds: parts
go to their nearest entries, entries move to the mean of their parts.

Vectors lie in blocks. In a block, the parts of each position form a tree whose
nodes know their bounding box and the sum of their parts; the entries form another.
A pair of nodes has a least and a greatest distance. Where another pair is surely
nearer, the pair is dropped with all the parts and entries below it; where one
entry is left, the whole node goes to it by its cached sum. Leaves that stay
uncertain compare their parts with the entries in whole numbers, so results are
exact and do not depend on how vectors are dealt into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sinks.saved import saved

#: Vectors per block, and parts in a leaf of their tree.
BLOCK, LEAF = 8192, 32


@dataclass
class Tree:
    """``order`` lists the points so that each node's are next to each other, from
    ``start`` to ``end``. The second child of a node follows the first; leaves have -1."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def grow(points: np.ndarray, leaf: int) -> Tree:
    """A tree over ``points`` (whole numbers, one row each), halved where they spread most."""
    order, spans, child, boxes = np.arange(len(points)), [(0, len(points))], [], []
    for start, end in spans:
        own = points[order[start:end]]
        low, high = own.min(axis=0), own.max(axis=0)
        boxes.append((low, high, own.sum(axis=0)))
        if end - start > leaf:
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own[:, (high - low).argmax()], middle)]
            child.append(len(spans))
            spans += [(start, start + middle), (start + middle, end)]
        else:
            child.append(-1)
    low, high, total = (np.array(values) for values in zip(*boxes))
    return Tree(points, order, *np.array(spans).T, np.array(child), low, high, total)


def assign(parts: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes that go to one entry as a whole, those entries, and the uncertain leaves."""
    other = grow(entries, 1)
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    whole, to, unsure = [], [], []
    while len(node):
        gap = np.maximum(0, np.maximum(parts.low[node] - other.high[entry], other.low[entry] - parts.high[node]))
        reach = np.maximum(parts.high[node] - other.low[entry], other.high[entry] - parts.low[node])
        surest = np.full(len(parts.start), np.iinfo(np.int64).max)
        np.minimum.at(surest, node, (reach**2).sum(axis=1))
        near = (gap**2).sum(axis=1) <= surest[node]
        node, entry = node[near], entry[near]
        inner = other.child[entry] >= 0
        settled = (np.bincount(node, minlength=len(parts.start))[node] == 1) & ~inner
        whole.append(node[settled])
        to.append(other.order[other.start[entry[settled]]])
        node, entry, inner = node[~settled], entry[~settled], inner[~settled]
        if inner.any():
            below = other.child[entry[inner]]
            node = np.concatenate((node[~inner], node[inner], node[inner]))
            entry = np.concatenate((entry[~inner], below, below + 1))
        else:
            leaf = parts.child[node] < 0
            unsure.append(np.unique(node[leaf]))
            below, entry = parts.child[node[~leaf]], np.tile(entry[~leaf], 2)
            node = np.concatenate((below, below + 1))
    return np.concatenate(whole), np.concatenate(to), np.concatenate(unsure) if unsure else np.zeros(0, np.int64)


def _under(tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """The points below these nodes, node by node."""
    return np.concatenate([tree.order[tree.start[n] : tree.end[n]] for n in nodes] or [tree.order[:0]])


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point; the first of several."""
    return np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1).argmin(axis=1)


def entry_sums(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the parts nearest to it, followed by their number."""
    whole, to, unsure = assign(tree, entries)
    out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    np.add.at(out, to, np.column_stack((tree.total[whole], (tree.end - tree.start)[whole])))
    rest = tree.points[_under(tree, unsure)]
    np.add.at(out, nearest(rest, entries), np.column_stack((rest, np.ones(len(rest), np.int64))))
    return out


def codes_of(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """The number of the nearest entry of each part."""
    whole, to, unsure = assign(tree, entries)
    out = np.zeros(len(tree.points), np.int64)
    out[_under(tree, whole)] = np.repeat(to, (tree.end - tree.start)[whole])
    rest = _under(tree, unsure)
    out[rest] = nearest(tree.points[rest], entries)
    return out


NODES = ("order", "start", "end", "child", "low", "high", "total")


def _block_trees(parts: int):
    """Pack each batch of (vec_id, label, vector) rows into blocks with their trees."""
    kind = pa.struct([(name, pa.binary()) for name in NODES])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                ids, labels, vectors = batch.slice(at, BLOCK).columns
                rows = vectors.flatten().to_numpy().reshape(len(ids), -1)
                trees = [grow(part, LEAF) for part in np.split(rows, parts, axis=1)]
                packed = [{name: np.ascontiguousarray(getattr(t, name), np.int64).tobytes() for name in NODES} for t in trees]
                lists = [pa.ListArray.from_arrays([0, len(ids)], column) for column in (ids, labels)]
                columns = [*lists, pa.array([rows.tobytes()], pa.binary()), pa.array([packed], pa.list_(kind))]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "rows", "trees"])

    return pack


def _trees(rows: bytes, trees: list[dict], parts: int, dims: int) -> list[Tree]:
    points = np.split(np.frombuffer(rows, np.int64).reshape(-1, dims), parts, axis=1)
    out = []
    for own, packed in zip(points, trees):
        nodes = {name: np.frombuffer(packed[name], np.int64) for name in NODES}
        boxes = {name: nodes.pop(name).reshape(-1, dims // parts) for name in ("low", "high", "total")}
        out.append(Tree(own, **nodes, **boxes))
    return out


def fit_codebooks(blocks: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """Refine the codebooks ``start`` (position, entry, component) over all blocks.

    A round sends one row of sums per task, and the codebooks are as small at any
    number of vectors. Means go down to whole numbers; an entry without parts stays."""
    books, (parts, _, width) = start, start.shape
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], width + 1), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    trees = _trees(row["rows"], row["trees"], parts, parts * width)
                    total += np.stack([entry_sums(tree, book) for tree, book in zip(trees, books)])
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.int64()))], ["sums"])

        found = blocks.select("rows", "trees").mapInArrow(sums, "sums array<long>").select(F.posexplode("sums"))
        flat = np.zeros(parts * books.shape[1] * (width + 1), np.int64)
        for at, value in found.groupBy("pos").agg(F.sum("col")).collect():
            flat[at] = value
        total = flat.reshape(parts, -1, width + 1)
        counts = total[:, :, -1:]
        books = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def vector_codes(
    embeddings: DataFrame, parts: int = 8, entries: int = 16, scale: int = 4096, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, as (vec_id, label, code, error), and the codebooks.

    ``code`` lists the entry of each part, ``error`` is the squared distance between a
    vector and what its code stands for. Components become whole numbers,
    floor(scale * x), which must stay below 2**28 in size. Codebooks start with the
    vectors of the smallest ids. Vectors that are null, empty or hold null or
    non-finite components have no code and no row, nor have those whose length differs
    from that of the first. Repeated rows are coded one by one; without vectors there
    are no rows and no codebooks.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = embeddings.where(finite & (F.size("embedding") > 0)).select("vec_id", "label", whole.alias("vector"))
    first = [row.vector for row in rows.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    label = rows.schema["label"].dataType.simpleString()
    code = f"vec_id long, label {label}, code array<int>, error long"
    if not first:
        return spark.createDataFrame([], code), np.zeros((parts, 0, 0), np.int64)
    dims = len(first[0])
    if dims % parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} equal parts")
    start = np.array([vector for vector in first if len(vector) == dims], np.int64)
    rows = rows.where(F.size("vector") == dims)
    node = ", ".join(f"{name}: binary" for name in NODES)
    packed = f"ids array<long>, labels array<{label}>, rows binary, trees array<struct<{node}>>"
    blocks = saved(rows.select(F.col("vec_id").cast("long"), "label", "vector").mapInArrow(_block_trees(parts), packed), "blocks")
    books = fit_codebooks(blocks, np.stack(np.split(start, parts, axis=1)), rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                ids, labels, rows, trees = (column[at] for column in batch.columns)
                found = _trees(rows.as_py(), trees.as_py(), parts, dims)
                codes = np.stack([codes_of(tree, book) for tree, book in zip(found, books)], axis=1)
                error = sum(((t.points - book[c]) ** 2).sum(axis=1) for t, book, c in zip(found, books, codes.T))
                ends = np.arange(0, codes.size + 1, parts, np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(codes.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, lists, pa.array(error)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encode, code), books

"""Importance resampling towards a target distribution.

Word n-grams are hashed into buckets. A bucket's gain is how much likelier the
target texts use it than the corpus does; a document's weight is the mean gain of
its n-grams. The documents with the best weights plus Gumbel noise are drawn, which
is sampling without replacement in proportion to the exponentials of the weights.

N-grams are counted and scored in tasks, a piece of a batch at a time. An
open-addressed table in numpy arrays interns the n-grams of a piece: the XXH64 of
an n-gram says where its slot lies, its bytes are compared with those of the slot's
owner, and a taken slot passes the n-gram on to the next one. Slots store bucket
and count. Each occurrence remembers its slot, so a document's gains are gathered
by slot, and each distinct n-gram has its bucket worked out once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.sinks.saved import saved

#: Buckets of n-grams, words in the longest n-gram, and words a drawn document needs.
BUCKETS, LONGEST, LEAST_WORDS = 10_000, 2, 20
#: N-grams interned at a time, which bounds memory for long texts and large batches.
PIECE = 1 << 17
#: Words are digits, letters and all other characters beyond ASCII, with A-Z in lower case.
LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class NgramTable:
    """The distinct n-grams of a piece, each in a slot with its bucket and count."""

    def __init__(self, grams: list[bytes], buckets: int):
        size = 1 << (2 * len(grams)).bit_length()
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        words = np.empty(len(grams), object)
        words[:] = grams
        owner = np.full(size, -1)
        #: The slot of each occurrence.
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            held = owner[at]
            same = keys[held] == keys[waiting]
            same[same] = words[held[same]] == words[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) % size
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        taken = np.flatnonzero(owner >= 0)
        self.buckets[taken] = [zlib.crc32(gram) % buckets for gram in words[owner[taken]]]


def _pieces(texts: list[bytes | None], longest: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The texts' n-grams, about ``PIECE`` at a time, with the index of the text that
    each belongs to. A long text is cut between words; n-grams reach over the cut."""
    grams: list[bytes] = []
    owners: list[tuple[int, int]] = []
    for i, text in enumerate(texts):
        words = (text or b"").translate(LOWERED).split()
        for start in range(0, len(words), PIECE // longest):
            end, before = start + PIECE // longest, len(grams)
            grams += words[start:end]
            for n in range(2, longest + 1):
                grams += map(b" ".join, zip(words[start:end], *(words[start + k : end + k] for k in range(1, n))))
            owners.append((i, len(grams) - before))
            if len(grams) >= PIECE:
                yield grams, np.repeat(*np.array(owners).T)
                grams, owners = [], []
    if grams:
        yield grams, np.repeat(*np.array(owners).T)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How often the n-grams of all ``texts`` (column ``text``) fall into each
    bucket. Each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for grams, _ in _pieces(batch.column(0).to_pylist(), longest):
                table = NgramTable(grams, buckets)
                total += np.bincount(table.buckets, table.counts, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier the target uses each bucket."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def _weigher(gains: np.ndarray, longest: int):
    """Number of n-grams and floored mean gain of each text."""

    @F.arrow_udf("n_features long, weight long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            features, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for grams, owner in _pieces(batch.to_pylist(), longest):
                table = NgramTable(grams, len(gains))
                features += np.bincount(owner, minlength=len(batch))
                total += np.bincount(owner, gains[table.buckets][table.slots], len(batch)).astype(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(features), pa.array(total // np.maximum(features, 1))], ["n_features", "weight"]
            )

    return weigh


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest: int = LONGEST,
    seed: int = 7,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of ``documents``.

    ``percent`` of the documents with at least ``least_words`` words are drawn: those
    with the highest scores, ties to the smaller id. They have a rank from 1 on, all
    others a null one. The noise in the score depends on ``seed`` and the id only, so
    reruns agree. Null and empty texts have no n-grams and weight 0, repeated rows are
    ranked one by one, and without documents there are no rows. ``target`` has a column
    ``text``; without any, all buckets are equally likely in it.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    weighed = documents.select("doc_id", _weigher(gains, longest)(F.col("text").cast("binary")).alias("w"))
    scored = saved(weighed.select("doc_id", "w.*", (F.col("w.weight") + noise).cast("long").alias("score")), "weights")
    # A text of w words has w + (w - 1) + ... n-grams, one term for each length.
    least = sum(max(0, least_words - n) for n in range(longest))
    return _ranked(scored.withColumn("may", F.col("n_features") >= least), percent)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Rank the best documents without bringing them to one task: they are sorted
    over many partitions, and each partition starts where those before it end."""
    n = scored.where("may").count()
    best_first = [F.col("may").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    parts = max(1, math.ceil(n / (1 << 20)), int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_order = scored.repartitionByRange(parts, *best_first).sortWithinPartitions(*best_first)
    placed = saved(in_order.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part, within = F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1)
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    starts = placed.groupBy(part).count().select(F.col("part").alias("of_part"), before.alias("before"))
    rank = F.col("before") + within + 1
    drawn = F.col("may") & (rank <= n * percent // 100)
    return placed.join(F.broadcast(starts), F.shiftright("place", 33) == F.col("of_part")).select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank")
    )

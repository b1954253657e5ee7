"""Mix sources to target weights by pivotal dependent rounding.

A source's target size divided by its real size is the number of copies that
each of its documents should have. Its whole part is taken as it is; the rest is
a probability, rounded to 0 or 1 so that the source still meets its target.
Two documents play against each other: one gains what the other loses, in words,
until one of them is settled, and the gain is drawn so that each probability is
kept on average. At the end of a group one document is left undecided. These
residuals meet in the next round's groups, and so on up a reduction tree, until
one per source is left, which is drawn by its own probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sinks.saved import saved

#: Each word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, TOTAL_SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2
#: Documents that play against each other in one group of the reduction tree.
GROUP = 4096
OPEN = -1


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], total_share: float, most: float) -> dict:
    """Target size of each source. Sources in code-point order, null last, get
    the weights in turn; no target passes ``most`` times its source's size, and
    what that cuts off is shared again among the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, free, left = {}, set(order), total_share * sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in order if s in free)
        full = [s for s in order if s in free and weight[s] * share > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * share for s in free}
        targets |= {s: most * sizes[s] for s in full}
        free -= set(full)
        left -= sum(most * sizes[s] for s in full)
    return targets


def _play(seed: int):
    """Settle all but one document of a group: ``extra`` becomes 0 or 1, and the
    one left open keeps its probability in ``chance``."""

    def play(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        first = int(group.doc_id.min()) if group.doc_id.notna().any() else 0
        draws = np.random.default_rng([seed, first & (2**63 - 1), len(group)]).random(len(group))
        size, chance = group["size"].to_numpy(float), group.chance.to_numpy(float).copy()
        extra = np.full(len(group), OPEN, np.int32)
        held = None
        for i in range(len(group)):
            if chance[i] <= 1e-12 or chance[i] >= 1 - 1e-12:
                extra[i] = round(chance[i])
            elif held is None:
                held = i
            else:
                # Words that can pass from held to i, and from i to held.
                down = min(chance[held] * size[held], (1 - chance[i]) * size[i])
                up = min((1 - chance[held]) * size[held], chance[i] * size[i])
                moved = -down if draws[i] < up / (up + down) else up
                chance[held] += moved / size[held]
                chance[i] -= moved / size[i]
                both, held = (held, i), None
                for k in both:
                    if 1e-9 < chance[k] < 1 - 1e-9 and held is None:
                        held = k
                    else:
                        extra[k] = round(chance[k])
        return group.assign(chance=chance, extra=extra)

    return play


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it; see ``mix_copies``.
    Rows that share an id are taken equally often."""
    taken = mix_copies(documents, **options).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    repeated = taken.where("copies > 0").select("id", F.explode(F.sequence(F.lit(1), "copies")))
    return documents.select(F.struct("*").alias("row")).join(repeated, F.expr("row.doc_id <=> id")).select("row.*")


def mix_copies(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most: int = MOST_COPIES,
    seed: int = 11,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each document.

    ``size`` is the number of words, 0 for null; documents without words are
    never taken. Repeated rows are rounded separately. The number of sources is
    taken to be small enough for the driver; documents never go there. The
    draws depend on the ids and ``seed`` only, so reruns agree.
    """
    spark = documents.sparkSession
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = saved(sized, "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {row.source: row["size"] for row in per_source}
    targets = source_targets(sizes, weights, total_share, most)
    plan = spark.createDataFrame(
        [(s, sizes[s], float(t), min(float(most), t / sizes[s]) if sizes[s] else 0.0) for s, t in targets.items()],
        "name string, source_size long, target double, rate double",
    )
    planned = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    whole = F.when(F.col("size") > 0, F.floor("rate")).otherwise(0).cast("int")
    groups = max(1, math.ceil(max((row.n for row in per_source), default=1) / GROUP))
    players = planned.select(
        "*",
        whole.alias("copies"),
        F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("chance"),
        F.lit(OPEN).alias("extra"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("node"),
       
    )
    settled = []
    while True:
        played = saved(players.groupBy("source", "node").applyInPandas(_play(seed), players.schema), "rounds")
        settled.append(played.where(F.col("extra") != OPEN))
        players = played.where(F.col("extra") == OPEN)
        if groups == 1:
            break
        groups = math.ceil(groups / GROUP)
        players = players.withColumn("node", F.pmod("node", F.lit(groups)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    out = players.withColumn("extra", (draw < F.col("chance")).cast("int"))
    for part in settled:
        out = out.unionByName(part)
    return out.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("extra")).alias("copies")
    )

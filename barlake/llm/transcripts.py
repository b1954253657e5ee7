"""Recover chat roles with a hidden Markov model and render canonical turns.

Rows are cut into lines. What can be seen of a line is who it seems to name (a
speaker marker such as ``User:`` at its start, or the row's role for the first
line; words such as ``Answer:``, which also label things, count only in rows
without a role) and a few features: first line of its row, question, list item or code,
length. The hidden state is the role that speaks. How roles follow each other
from row to row and which features they show is counted over all rows with a
known role. Inside a row the speaker seldom changes without a marker; a marker
is believed, but not blindly. Viterbi decoding then finds the most likely
roles of a whole conversation, so lines without a marker get one from context. A
marker is taken out of the text only where it turns out to name who speaks.

Conversations of any length are decoded in chunks of ``CHUNK`` turns, or of about
``ROWS`` rows where many rows share a turn or have none: each chunk gives the best score from every role before it to every role at its end, those
small matrices are decoded per conversation, and then each chunk is decoded on
its own between its known ends. The result is that of decoding it in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from barlake.sinks.saved import saved

ROLES = ("system", "user", "assistant")
#: Names that speakers go by, per role.
NAMES = {
    "system": ("system", "developer", "instructions?"),
    "user": ("user", "human", "customer", "question", "q", "me", "prompter"),
    "assistant": ("assistant", "ai", "bot", "gpt", "chatbot", "model", "answer", "a", "agent"),
}
#: Names that are hardly ever anything but a speaker's.
PLAIN_NAMES = "system|user|human|assistant|ai|bot|gpt|chatbot"
MARKER = r"(?i)^\s*(?:<\|(?:im_start\|>)?|#{1,4}\s*|\*\*|\[)?(NAMES)(?:\|>|\*\*:|:\*\*|\]:?|\s*:)\s*"
CHUNK, ROWS = 256, 4096
#: Chance that a marker names the role that speaks, and that the next line of a
#: row has another speaker.
TRUST, CHANGE = 0.998, 0.02
#: Number of features; a row's first line has one from ``FIRST_LINE`` on.
FEATURES, FIRST_LINE = 48, 12


def _named(text: Column, pattern: str) -> Column:
    """The index of the role whose name fits, or null."""
    cases = (F.when(text.rlike(pattern.replace("NAMES", "|".join(NAMES[role]))), i) for i, role in enumerate(ROLES))
    return F.coalesce(*cases)


def with_chunk(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Add the ``chunk`` of each row: (block of turns, turn, slice), which sorts like
    (turn, tie). Blocks of up to ``ROWS`` rows are one chunk. In larger ones each turn
    is, and turns of more rows are cut into slices by their ``tie``, which is a hash.

    ``counted`` has the rows to count per conversation and turn."""
    block = F.floor(F.col("turn") / CHUNK)
    sizes = counted.groupBy(F.col("conv_id").alias("of"), F.col("turn").alias("at")).count()
    in_block = F.sum("count").over(Window.partitionBy("of", F.floor(F.col("at") / CHUNK)))
    crowded = sizes.select("of", "at", F.ceil(F.col("count") / ROWS).alias("slices"), in_block.alias("n")).where(F.col("n") > ROWS)
    found = rows.join(crowded, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("at")), "left")
    place = F.floor((F.col("tie") / 2.0**64 + 0.5) * F.col("slices"))
    chunk = F.struct(
        block.alias("block"), F.coalesce("at", F.lit(0)).alias("turn"), F.coalesce(place, F.lit(0)).alias("slice")
    )
    return found.withColumn("chunk", chunk).drop("of", "at", "slices", "n")


def lines_of(turns: DataFrame) -> DataFrame:
    """One row per line: its place, its text, the role it seems to name, the length of
    the marker that does, whether that is a plain name, and its features as one number
    below ``FEATURES``.

    Equal rows give their lines once, with the number of ``copies``: the lines of
    several could not be told apart any more."""
    rows = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    distinct = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    lines = with_chunk(distinct.withColumn("tie", F.xxhash64("role", "text")), rows).select(
        "conv_id",
        "chunk",
        "turn",
        "tie",
        "copies",
        "role",
        F.posexplode(F.split("text", "\n", -1)).alias("line", "text"),
    )
    own = _named(F.trim("role"), "(?i)^(NAMES)$")
    plain = F.col("text").rlike(MARKER.replace("NAMES", PLAIN_NAMES))
    marker = F.when(plain | own.isNull(), _named(F.col("text"), MARKER))
    every = MARKER.replace("NAMES", "|".join(name for names in NAMES.values() for name in names))
    size = F.length("text")
    length = F.when(size < 40, 0).when(size < 160, 1).when(size < 640, 2).otherwise(3)
    shape = F.when(F.trim("text").endswith("?"), 1).when(F.col("text").rlike(r"^\s*(?:[-*]|\d+[.)]|```)"), 2).otherwise(0)
    opening = F.when(F.col("line") > 0, 0).when(F.col("turn") <= 0, 1).when(F.col("turn") % 2 == 0, 2).otherwise(3)
    return lines.select(
        "conv_id",
        "chunk",
        "turn",
        "tie",
        "copies",
        "line",
        "text",
        F.when(marker.isNotNull(), size - F.length(F.regexp_replace("text", every, ""))).otherwise(0).alias("mark"),
        plain.alias("plain"),
        F.coalesce(marker, F.when(F.col("line") == 0, own), F.lit(-1)).alias("named"),
        (opening * FIRST_LINE + shape * 4 + length).cast("int").alias("feature"),
    )


def fit(lines: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log chances of role to role (the last row is the start) and of features
    by role, counted over lines whose speaker is known."""
    order = Window.partitionBy("conv_id", "chunk").orderBy("turn", "tie", "line")
    role = F.last(F.when(F.col("named") >= 0, F.col("named")), ignorenulls=True)
    known = lines.select(
        "*", role.over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("role"), F.row_number().over(order).alias("n")
    )
    starts = (F.col("n") == 1) & (F.col("turn") < CHUNK) & (F.col("chunk.turn") <= 0) & (F.col("chunk.slice") == 0)
    before = F.when(starts, len(ROLES)).otherwise(F.lag("role").over(order))
    counts = known.withColumn("before", before).where("role is not null").groupBy("before", "role", "feature").count()
    moves, shown = np.ones((len(ROLES) + 1, len(ROLES))), np.ones((len(ROLES), FEATURES))
    for previous, now, feature, n in counts.collect():
        shown[now, feature] += n
        if previous is not None and feature >= FIRST_LINE:
            moves[previous, now] += n
    return np.log(moves / moves.sum(1, keepdims=True)), np.log(shown / shown.sum(1, keepdims=True))


def scored(lines: list[dict], moves: np.ndarray, shown: np.ndarray) -> list[np.ndarray]:
    """The log chance of each line with each role, for each role before it."""
    inside = np.full_like(moves, np.log(CHANGE / (len(ROLES) - 1)))
    np.fill_diagonal(inside, np.log(1 - CHANGE))
    out = []
    for line in lines:
        seen = shown[:, line["feature"]]
        if line["named"] >= 0:
            marker = np.full(len(ROLES), np.log((1 - TRUST) / (len(ROLES) - 1)))
            marker[line["named"]] = np.log(TRUST)
            seen = seen + marker
        out.append((moves if line["feature"] >= FIRST_LINE else inside) + seen)
    return out


def span_of(steps: list[np.ndarray]) -> np.ndarray:
    """Best score from each role before the lines to each role at their end."""
    scores = steps[0]
    for step in steps[1:]:
        scores = (scores[:, :, None] + step[: len(ROLES)]).max(axis=1)
    return scores


def viterbi(steps: list[np.ndarray], start: int, end: int | None) -> list[int]:
    """The best role after each step. A step holds the scores from role to role;
    ties go to the earlier role."""
    best, back = steps[0][start], []
    for step in steps[1:]:
        scores = best[:, None] + step[: len(ROLES)]
        back.append(scores.argmax(axis=0))
        best = scores.max(axis=0)
    path = [int(best.argmax()) if end is None else end]
    for came_from in reversed(back):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


def canonical_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, part, role, text, rendered) for conversations given as
    (conv_id, turn, role, text).

    A row gives one turn, or several if its lines have different speakers. A
    null turn counts as -1, a null text as empty; rows that share a turn follow
    each other in a fixed order. Repeated rows stay repeated: each copy has all
    parts of the row, numbered on from those of the copy before.
    """
    lines = lines_of(turns)
    moves, shown = fit(lines)
    parts = F.struct("turn", "tie", "line", "text", "mark", "plain", "named", "feature", "copies")
    chunks = saved(lines.groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list(parts)).alias("lines")), "chunks")
    seen = F.transform("lines", lambda line: F.struct(line["named"].alias("named"), line["feature"].alias("feature")))

    @F.arrow_udf(ArrayType(DoubleType()))
    def span(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [span_of(scored(chunk, moves, shown)).ravel().tolist() for chunk in batch.to_pylist()]
            yield pa.array(found, pa.list_(pa.float64()))

    @F.arrow_udf(ArrayType(IntegerType()))
    def ends(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            shape = moves.shape
            found = [viterbi([np.reshape(x, shape) for x in spans], len(ROLES), None) for spans in batch.to_pylist()]
            yield pa.array(found, pa.list_(pa.int32()))

    @F.arrow_udf(ArrayType(IntegerType()))
    def decoded(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for chunk, start, end in batches:
            rows = zip(chunk.to_pylist(), start.to_pylist(), end.to_pylist())
            found = [viterbi(scored(lines, moves, shown), a, b) for lines, a, b in rows]
            yield pa.array(found, pa.list_(pa.int32()))

    several = chunks.groupBy("conv_id").count().where("count > 1").select("conv_id")
    matrices = chunks.join(several, "conv_id", "left_semi").select("conv_id", "chunk", span(seen).alias("span"))
    paths = matrices.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "span"))).alias("found"))
    paths = paths.select("conv_id", F.col("found.chunk").alias("chunks"), ends("found.span").alias("ends"))
    bounds = paths.select(
        "conv_id",
        F.explode(
            F.transform(
                "ends",
                lambda end, i: F.struct(
                    F.element_at("chunks", i + 1).alias("chunk"),
                    F.when(i == 0, len(ROLES)).otherwise(F.get("ends", i - 1)).alias("start"),
                    end.alias("end"),
                ),
            )
        ).alias("b"),
    ).select("conv_id", "b.*")
    roles = chunks.join(bounds, ["conv_id", "chunk"], "left").select(
        "conv_id", "lines", decoded(seen, F.coalesce("start", F.lit(len(ROLES))), "end").alias("roles")
    )
    return _rendered(roles)


def _rendered(roles: DataFrame) -> DataFrame:
    """Join the lines of a row that one role speaks and write them as a turn, once
    for each copy of the row."""
    line = roles.select("conv_id", F.posexplode(F.arrays_zip("lines", "roles")).alias("at", "x")).select(
        "conv_id", "at", "x.lines.*", F.col("x.roles").alias("speaker")
    )
    row = Window.partitionBy("conv_id", "turn", "tie").orderBy("at")
    changed = (F.col("line") == 0) | (F.col("speaker") != F.lag("speaker").over(row))
    line = line.withColumn("changed", F.coalesce(changed, F.lit(True)))
    names_speaker = (F.col("speaker") == F.col("named")) & (F.col("plain") | F.col("changed"))
    said = F.when(names_speaker, F.expr("substring(text, mark + 1)")).otherwise(F.col("text"))
    part = line.select("*", F.sum(F.col("changed").cast("int")).over(row).alias("part")).withColumn("text", said)
    joined = part.groupBy("conv_id", "turn", "tie", "part", "speaker", "copies").agg(
        F.sort_array(F.collect_list(F.struct("at", "text"))).alias("said")
    )
    parts = F.max("part").over(Window.partitionBy("conv_id", "turn", "tie"))
    text = F.array_join("said.text", "\n")
    role = F.element_at(F.array(*map(F.lit, ROLES)), F.col("speaker") + 1)
    rendered = F.concat(F.lit("<|"), role, F.lit("|>\n"), F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("\n<|end|>\n"))
    written = joined.select(
        "conv_id", "turn", "part", role.alias("role"), text.alias("text"), rendered.alias("rendered"), parts.alias("parts"), "copies"
    )
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return written.select("*", copy).select(
        "conv_id", "turn", (F.col("part") + F.col("copy") * F.col("parts")).alias("part"), "role", "text", "rendered"
    )

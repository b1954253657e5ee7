"""Text quality: a byte-level convolutional network in numpy.

Layers, from the text's UTF-8 bytes to one probability:

1. ``FILTERS`` learned filters look at every window of ``WIDTH`` bytes. A
   filter is one table of weights per window position, so a window's response
   is a sum of looked-up weights.
2. Responses are max-pooled over overlapping chunks of two blocks of ``BLOCK``
   bytes; the chunks cover the whole text.
3. ``UNITS`` learned units combine a chunk's pooled responses, which lets them
   notice chunks where few filters respond, such as one word over and over.
4. Units are max-pooled over all chunks and combined by a logistic output.

A null text counts as an empty one and gets a score like any other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import in_slices, labelled_sample

WIDTH, BLOCK, FILTERS, UNITS = 4, 64, 16, 16
#: Labelled texts per class that the network is fitted on, and fitting steps.
SAMPLE_PER_CLASS, STEPS, BATCH = 3000, 500, 32
#: Blocks convolved at a time; keeps the responses in the processor's cache.
SLAB = 256
#: Texts of a score batch are laid out together up to about this many bytes.
LAYOUT_BYTES = 4_000_000


class QualityNetwork:
    def __init__(self, weights: dict[str, np.ndarray] | None = None, constant: float | None = None):
        self.weights, self.constant = weights, constant

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality of each text."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        out, start = np.empty(len(texts)), 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) < LAYOUT_BYTES):
                size += len(texts[end]) + BLOCK
                end += 1
            data, first = lay_out(texts[start:end])
            chunks = _chunks(_pooled(data, self.weights), first)[0]
            units = np.maximum.reduceat(chunks @ self.weights["mix"] + self.weights["mix_bias"], first)
            out[start:end] = _sigmoid(np.maximum(units, 0) @ self.weights["out"] + self.weights["out_bias"][0])
            start = end
        return out


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each from the start of a block and followed
    by zeros, and the first block of each text."""
    sizes = np.array([(len(t) + WIDTH - 1) // BLOCK + 1 for t in texts])
    first = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, sizes)), np.uint8)
    return data, first[:-1]


def _responses(data: np.ndarray, start: int, end: int, weights: dict) -> np.ndarray:
    """Filter responses to the window that ends at each byte of the blocks from
    start to end. Before each text there are zeros, never another text."""
    part = data[max(0, start * BLOCK - WIDTH + 1) : end * BLOCK]
    part = np.concatenate((np.zeros((end - start) * BLOCK + WIDTH - 1 - len(part), np.uint8), part))
    size = (end - start) * BLOCK
    total = weights["filters"][0].take(part[:size], axis=0)
    for k in range(1, WIDTH):
        total += weights["filters"][k].take(part[k : k + size], axis=0)
    return total.reshape(end - start, BLOCK, FILTERS)


def _pooled(data: np.ndarray, weights: dict) -> np.ndarray:
    """The largest response of each filter in each block."""
    blocks = len(data) // BLOCK
    out = np.empty((blocks, FILTERS), np.float32)
    for start in range(0, blocks, SLAB):
        end = min(start + SLAB, blocks)
        _responses(data, start, end, weights).max(axis=1, out=out[start:end])
    return out


def _chunks(pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Max-pool each block with the next one of the same text. Also returns
    where the next block's response won."""
    following = np.full_like(pooled, -np.inf)
    following[:-1] = pooled[1:]
    following[first[1:] - 1] = -np.inf
    won = following > pooled
    return np.where(won, following, pooled), won


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(sample: list[tuple[str, int]], steps: int = STEPS, seed: int = 7) -> QualityNetwork:
    """Fit the network to (text, 0 or 1) pairs by Adam on the log loss.

    The number of steps is fixed, so fitting takes as long for any corpus.
    Without rows of both classes the score is the only class seen, or 1 without
    any labelled row, so nothing is rejected without evidence.
    """
    classes = {label for _, label in sample}
    if len(classes) < 2:
        return QualityNetwork(constant=float(min(classes, default=1)))
    rng = np.random.default_rng(seed)
    texts = [text.encode() for text, _ in sample]
    truth = np.array([label for _, label in sample], float)
    weights = {
        "filters": rng.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
        "mix": rng.normal(0, FILTERS**-0.5, (FILTERS, UNITS)).astype(np.float32),
        "mix_bias": np.zeros(UNITS, np.float32),
        "out": rng.normal(0, UNITS**-0.5, UNITS).astype(np.float32),
        "out_bias": np.zeros(1, np.float32),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    by_class = [np.flatnonzero(truth == value) for value in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(rows, BATCH // 2) for rows in by_class])
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k, slope in _slopes([texts[i] for i in rows], truth[rows], weights).items():
            m, v = moments[k]
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return QualityNetwork(weights)


def _slopes(texts: list[bytes], truth: np.ndarray, weights: dict) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss. A maximum passes its gradient to the
    place it came from only."""
    data, first = lay_out(texts)
    blocks = len(data) // BLOCK
    responses = _responses(data, 0, blocks, weights)
    at = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, at[:, None], 1)[:, 0]
    chunks, won = _chunks(pooled, first)
    units = chunks @ weights["mix"] + weights["mix_bias"]
    ends = np.append(first[1:], blocks)
    best = np.stack([s + units[s:e].argmax(axis=0) for s, e in zip(first, ends)])
    top = np.take_along_axis(units, best, 0)
    active = np.maximum(top, 0)
    error = (_sigmoid(active @ weights["out"] + weights["out_bias"][0]) - truth) / len(texts)
    to_units = (error[:, None] * weights["out"] * (top > 0)).astype(np.float32)
    from_chunks = chunks[best]
    slopes = {
        "out": active.T @ error,
        "out_bias": error.sum(keepdims=True),
        "mix": np.einsum("tu,tuf->fu", to_units, from_chunks),
        "mix_bias": to_units.sum(axis=0),
    }
    to_chunks = to_units[:, :, None] * weights["mix"].T
    column = np.broadcast_to(np.arange(FILTERS), to_chunks.shape)
    block = best[:, :, None] + won[best]
    place = block * BLOCK + at[block, column]
    padded = np.concatenate((np.zeros(WIDTH - 1, np.uint8), data))
    slopes["filters"] = np.stack(
        [
            np.bincount(
                (padded[place + k].astype(np.int64) * FILTERS + column).ravel(), to_chunks.ravel(), 256 * FILTERS
            ).reshape(256, FILTERS)
            for k in range(WIDTH)
        ]
    )
    return slopes


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityNetwork:
    """Fit to a bounded sample of the labelled ``documents``; see ``fit``."""
    return fit(labelled_sample(documents, labels, "quality", per_class))


def quality_score(network: QualityNetwork, text: str = "text") -> Column:
    """The probability that the text in this column is of good quality."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield pa.array(network.scores([text or b"" for text in texts.to_pylist()]))

    return score(F.col(text).cast("binary"))

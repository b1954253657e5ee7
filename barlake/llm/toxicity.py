"""Toxicity by weak supervision.

1. *Voters* come from a bounded labelled sample: words and word beginnings that
   mark toxic texts far more often than clean ones (lexicon voters), and
   patterns over a whole text, such as two such words next to each other.
2. A *label model* explains the votes by one hidden class per text. Expectation
   maximisation estimates how often each voter fires for either class, that is
   its accuracy; what voters still share once the class is known is their
   correlation, and correlated voters count for less.
3. A *linear classifier* is trained on the label model's posteriors. It weighs
   every word and word beginning of the sample that is common enough, also
   those that no voter looks at, and scores whole texts.

A null text counts as an empty one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import in_slices, labelled_sample

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as terms; "=" marks a whole word.
STEMS = range(3, 8)
#: Labelled texts per class that voters and models are fitted on.
SAMPLE_PER_CLASS = 800
#: Least share of toxic texts among those that hold a term.
PURITY = 0.85
#: Most lexicon voters, and most terms of the linear classifier.
MAX_VOTERS, MAX_TERMS = 60, 500


class ToxicityModel:
    """Weights of terms, most telling terms first. The score is the logistic
    function of their sum over a text's distinct words; a word counts with the
    first of its terms only."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.ranked = {term: (rank, weight) for rank, (term, weight) in enumerate(weights.items())}
        self.bias = bias
        self.heads = {term.lstrip("=")[:3] for term in weights}

    def score(self, text: str) -> float:
        total = self.bias
        for word in set(WORD.findall(text.lower())):
            if word[:3] in self.heads:
                total += min((self.ranked[t] for t in terms(word) if t in self.ranked), default=(0, 0.0))[1]
        return 1 / (1 + math.exp(-min(max(total, -30), 30)))


def terms(word: str) -> tuple[str, ...]:
    return ("=" + word, *(word[:n] for n in STEMS if n <= len(word)))


def _telling(texts: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """Terms that mark toxic texts more surely than chance among so many terms
    would, best first, with the strength of their evidence in nats."""
    marked, every = Counter(), Counter()
    for text, label in zip(texts, toxic):
        every.update(text)
        if label:
            marked.update(text)
    share = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    found = {}
    for term, n in marked.items():
        p = n / every[term]
        if n >= 3 and n / (every[term] + 0.5) > max(PURITY, share):
            other = (1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0.0
            found[term] = every[term] * (p * math.log(p / share) + other)
    least = math.log(1 + len(every))
    return {t: found[t] for t in sorted(found, key=lambda t: (-found[t], t)) if found[t] > least}


def _voters(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """The most telling terms. One that begins another, or goes on from it,
    votes only if it also finds texts that the other does not."""
    telling = _telling(texts, toxic)
    rows: dict[str, set[int]] = {term: set() for term in telling}
    for i, text in enumerate(texts):
        for term in text & telling.keys():
            rows[term].add(i)
    chosen: list[str] = []
    for term in telling:
        plain = term.strip("=")
        nested = (rows[t] for t in chosen if t.strip("=").startswith(plain) or plain.startswith(t.strip("=")))
        if all(len(rows[term] - other) > 0.3 * len(rows[term]) for other in nested):
            chosen.append(term)
        if len(chosen) == MAX_VOTERS:
            break
    return chosen


def _votes(texts: list[str], voters: list[str]) -> np.ndarray:
    """One row of votes per text: a vote per lexicon term, then three patterns:
    voters' words side by side, words of several voters, and none of them."""
    place = {term: i for i, term in enumerate(voters)}
    out = np.zeros((len(texts), len(voters) + 3))
    for row, text in enumerate(texts):
        sequence = WORD.findall(text.lower())
        hit = {w: [place[t] for t in terms(w) if t in place] for w in set(sequence)}
        for found in hit.values():
            out[row, found] = 1
        out[row, -3] = any(hit[a] and hit[b] for a, b in pairwise(sequence))
        out[row, -2] = sum(bool(found) for found in hit.values()) >= 2
        out[row, -1] = not out[row, :-1].any()
    return out


def label_model(votes: np.ndarray, seeds: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of the hidden class per text, each voter's firing rate by class
    (2 x voters) and the voters' correlations given the class.

    A voter that does not fire abstains: texts in one language say nothing
    about the lexicon of another. ``seeds`` are the labels of the same texts;
    how often voters fire for them is the prior of the firing rates, which keeps
    the hidden class from drifting to something else, such as a language.
    """
    posterior, together = seeds.astype(float), np.zeros((votes.shape[1],) * 2)
    known = np.stack([1 - posterior, posterior])
    for _ in range(rounds):
        by_class = np.stack([1 - posterior, posterior])
        rates = ((by_class + known) @ votes + 0.1) / ((by_class + known).sum(axis=1, keepdims=True) + 1)
        rest = votes - by_class.T @ rates
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        share = 1 / (1 + np.clip(together - np.diag(np.diag(together)), 0, 1).sum(axis=1))
        odds = votes * np.log(rates[1] / rates[0])
        prior = np.clip(posterior.mean(), 0.01, 0.99)
        new = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + odds @ share, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior, rates, together


def fit(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fit to (text, 0 or 1) pairs. Without rows of both classes the score is
    that of the only class seen, or 0 without any labelled row, so nothing is
    rejected without evidence."""
    classes = {label for _, label in sample}
    if len(classes) < 2:
        return ToxicityModel({}, 30.0 if classes == {1} else -30.0)
    texts, toxic = [text for text, _ in sample], np.array([label for _, label in sample])
    found = [{t for w in set(WORD.findall(text.lower())) for t in terms(w)} for text in texts]
    votes = _votes(texts, _voters(found, toxic))
    posterior, _, _ = label_model(votes, toxic)
    return _classifier(texts, found, posterior)


def _classifier(texts: list[str], found: list[set[str]], posterior: np.ndarray) -> ToxicityModel:
    """Logistic regression on the posteriors, over the terms that tell them apart."""
    chosen = {t: i for i, t in enumerate(list(_telling(found, posterior > 0.5))[:MAX_TERMS])}
    x = np.zeros((len(texts), len(chosen) + 1))
    x[:, -1] = 1
    for row, text in enumerate(texts):
        for word in set(WORD.findall(text.lower())):
            rank = min((chosen[t] for t in terms(word) if t in chosen), default=None)
            if rank is not None:
                x[row, rank] += 1
    weights, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, 401):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - posterior
        slope = x.T @ error / len(x) + 1e-4 * weights
        m += 0.1 * (slope - m)
        v += 0.01 * (slope**2 - v)
        weights -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({t: float(weights[i]) for t, i in chosen.items()}, float(weights[-1]))


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit to a bounded sample of the labelled ``documents``; see ``fit``."""
    return fit(labelled_sample(documents, labels, "toxic", per_class))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The probability that the text in this column is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield pa.array([model.score(text or "") for text in texts.to_pylist()], pa.float64())

    return score(F.col(text))

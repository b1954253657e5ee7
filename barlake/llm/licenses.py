"""Find licence notices with a trained paragraph classifier, in Spark SQL functions.

A softmax regression over words and word pairs tells licence families apart. It
is fitted on variants of the notices below and, as the class "unknown", on
sentences of the corpus, on notices of other licences and on near misses. The unknown
class is calibrated on sentences and other licences that were not fitted: it gets the
head start that leaves all but few of them unknown. A prediction is confirmed if the
sentence also shares enough word pairs with one notice of its family, among them one
that no other family's notices and no notices of other licences have.

Scanning uses DataFrame functions only, and judges every sentence of every text. Most
hold none of the words that a score above zero takes, as the weights themselves show;
only the others are added up.
"""

from __future__ import annotations

import json
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual notices of each licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the terms of the Apache License 2.0",
        "This project is available under the Apache 2.0 licence",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    ),
    "mit": (
        "Released under the MIT License",
        "This software is licensed under the MIT license",
        "Distributed under the terms of the MIT licence",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GPL v2 or later",
        "Licensed under GPLv3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "This program is covered by the GNU Affero General Public License",
    ),
    "creative_commons": (
        "Licensed under CC BY-NC 4.0",
        "This article is available under CC BY-SA 3.0",
        "Text is dedicated to the public domain under CC0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution-ShareAlike license",
    ),
    "bsd": (
        "Released under the BSD License",
        "Licensed under the 3-clause BSD license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "mozilla": (
        "Licensed under the Mozilla Public License, version 2.0",
        "This software is released under the MPL 2.0",
        "Under the Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
}
# Licences of other families, which are unknown here.
OTHERS = (
    "ISC License", "Open Database License", "Eclipse Public License 2.0", "Boost Software License 1.0", "zlib License",
    "Artistic License 2.0", "Academic Free License", "Common Development and Distribution License", "Microsoft Public License",
    "SIL Open Font License", "European Union Public Licence", "Open Software License 3.0", "Python Software Foundation License",
    "PostgreSQL Licence", "Unlicense", "Server Side Public License", "Elastic License 2.0", "Business Source License 1.1",
    "Community Data License Agreement", "Open Government Licence v3.0", "PHP License 3.01", "Ruby License", "Vim License",
    "Universal Permissive License", "NCSA Open Source License", "Educational Community License, Version 2.0",
)
# How a notice names its licence.
FRAMES = (
    "Licensed under the {}", "Released under the {}", "This software is licensed under the {}",
    "Distributed under the terms of the {}", "This project is available under the {}", "This work is licensed under the {}",
    "This program is covered by the {}", "Text is available under the {}", "{}",
)
# Sentences that share words with notices but grant nothing.
NEAR_MISSES = (
    "The driver lost the licence after the accident",
    "You need a fishing license to fish in this river",
    "The software was released under the old name in version 2.0",
    "All rights reserved",
    "The terms of the agreement were not public",
    "Members of the general public may use the source free of charge",
    "This work is available in the creative section",
    "He studied at MIT and works with Apache helicopters",
    "The common attribution of this work is wrong",
    "Under the new terms the project is distributed to any person",
)
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
#: Documents whose sentences are examples of the unknown class, and the share of
#: unknown sentences that may be taken for a licence.
SAMPLE, FALSE_ALARMS = 300, 0.001
#: Share of word pairs that a sentence must have in common with a notice.
ALIKE = 0.5
NOT_WORD, SENTENCE_END = r"[^a-z0-9]+", r"(?<=[.!?;])\s+"


def _grams(sentence: str) -> set[str]:
    words = [w for w in re.split(NOT_WORD, sentence.lower()) if w]
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


#: The word pairs of each notice.
NOTICE_PAIRS = [{g for g in _grams(n) if " " in g} for notices in NOTICES.values() for n in notices]


def other_notices(licences: tuple[str, ...] = OTHERS) -> list[str]:
    """Notices of licences that belong to none of the families."""
    return [frame.format(name) for name in licences for frame in FRAMES]


def own_grams(family: str) -> list[str]:
    """Words and word pairs of a family's notices that no other licence's have."""
    others = [n for f, notices in NOTICES.items() if f != family for n in notices]
    shared = {g for notice in (*others, *other_notices()) for g in _grams(notice)}
    return sorted({g for notice in NOTICES[family] for g in _grams(notice)} - shared)


class LicenseModel:
    """Weight of each word or word pair for each family, less that for unknown,
    and the words of which a sentence with a score above zero has at least one."""

    def __init__(self, weights: dict[str, dict[str, float]], bias: dict[str, float], common: Counter[str]):
        self.weights, self.bias = weights, bias
        self.needed = needed_words(weights, bias, common)


def needed_words(weights: dict[str, dict[str, float]], bias: dict[str, float], common: Counter[str]) -> list[str]:
    """All words with a weight but those that cannot lift any family above zero, even
    if a sentence holds them all in every order. The most ``common`` ones go first."""
    words = sorted({w for known in weights.values() for gram in known for w in gram.split()})
    spare: set[str] = set()
    for word in sorted(words, key=lambda w: -common[w]):
        more = {*spare, word}
        most = (bias[f] + sum(max(0, w) for gram, w in known.items() if more.issuperset(gram.split())) for f, known in weights.items())
        if max(most) < -0.001:
            spare = more
    return [w for w in words if w not in spare]


def resembles_notice(sentence: str) -> bool:
    """Whether the sentence shares as many word pairs with a notice as confirm one."""
    pairs = {g for g in _grams(sentence) if " " in g}
    return any(len(pairs & own) >= ALIKE * min(len(pairs), len(own)) for own in NOTICE_PAIRS if pairs & own)


def fit(sentences: list[str], seed: int = 5) -> LicenseModel:
    """Fit to the notices and to those of the ``sentences`` that are none."""
    rng = random.Random(seed)
    plain = [s for s in sentences if not re.search(r"(?i)licen[cs]|copyright|creative commons|\bGPL|\bCC.?(BY|0)", s)]
    plain = [s for s in plain if not resembles_notice(s)]
    rng.shuffle(plain)
    held_out, plain = plain[: len(plain) // 3], plain[len(plain) // 3 :][:3000]
    examples = [(s, UNKNOWN) for s in (*plain, *NEAR_MISSES * 5, *other_notices(OTHERS[::2]))]
    for family, notices in NOTICES.items():
        for notice in notices:
            words = notice.split()
            for _ in range(180 // len(notices)):
                kept = [w for w in words if rng.random() > 0.08]
                around = rng.choice(held_out or NEAR_MISSES).split()[: rng.randrange(6)] if rng.random() < 0.4 else []
                examples.append((" ".join([*kept, *around]), family))
    found = [_grams(sentence) for sentence, _ in examples]
    terms = {g: i for i, g in enumerate(sorted({g for notices in NOTICES.values() for n in notices for g in _grams(n)}))}
    x = np.zeros((len(examples), len(terms) + 1), np.float32)
    x[:, -1] = 1
    for row, grams in enumerate(found):
        x[row, [terms[g] for g in grams if g in terms]] = 1
    truth = np.eye(len(FAMILIES), dtype=np.float32)[[FAMILIES.index(family) for _, family in examples]]
    w = np.zeros((x.shape[1], len(FAMILIES)), np.float32)
    for _ in range(300):
        scores = x @ w
        scores = np.exp(scores - scores.max(1, keepdims=True))
        w -= 1.0 * (x.T @ (scores / scores.sum(1, keepdims=True) - truth) / len(x) * 4 + 2e-4 * w)
    w -= w[:, :1]

    def head_start_over(strange: list[str]) -> np.ndarray:
        """By family, as a licence may be close to one and far from the others."""
        scores = [w[-1] + sum(w[terms[g]] for g in _grams(s) if g in terms) for s in strange]
        return np.quantile(scores or [w[-1] * 0], 1 - FALSE_ALARMS, axis=0)

    head_start = np.maximum(0, np.maximum(head_start_over(held_out), head_start_over(other_notices(OTHERS[1::2]))))
    weights = {f: {g: round(float(w[i, k]), 4) for g, i in terms.items() if abs(w[i, k]) > 0.02} for k, f in enumerate(FAMILIES) if k}
    common = Counter(word for s in sentences for word in _grams(s) if " " not in word)
    return LicenseModel(weights, {f: float(w[-1, k] - head_start[k]) for k, f in enumerate(FAMILIES) if k}, common)


def train(documents: DataFrame, sample: int = SAMPLE) -> LicenseModel:
    """Fit with the sentences of at most ``sample`` documents as unknown class."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    sentences = (s for row in rows for line in (row.text or "").split("\n") for s in re.split(SENTENCE_END, line))
    return fit(sorted({s for s in sentences if s.strip()}))


def _constant(value: object, kind: str) -> Column:
    """One literal for a list or dictionary, rather than one for each entry."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def _pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.array_compact(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))))


def _scores(sentence: Column, model: LicenseModel) -> Column:
    """The sentence's score for each family, in the model's order.

    The words are split once, as the only element of an array."""
    terms = sorted({gram for weights in model.weights.values() for gram in weights})
    table = _constant({g: [weights.get(g, 0.0) for weights in model.weights.values()] for g in terms}, "map<string,array<double>>")
    start = _constant([model.bias[family] for family in model.weights], "array<double>")
    known = F.transform(F.array(_words(sentence)), lambda words: F.array_intersect(_constant(terms, "array<string>"), F.concat(words, _pairs(words))))
    return F.aggregate(known[0], start, lambda total, gram: F.zip_with(total, F.element_at(table, gram), lambda a, b: a + b))


def license_notices(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """(doc_id, line, sentence, notice, family, probability, similarity, confirmed):
    one row for each sentence that the model takes for a licence notice.

    ``line`` and ``sentence`` count from 0. Null and empty texts have none, and
    repeated rows give repeated notices.
    """
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
    sentences = lines.select("doc_id", "line", F.posexplode(F.split("paragraph", SENTENCE_END)).alias("sentence", "notice"))
    possible = F.arrays_overlap(_constant(model.needed, "array<string>"), _words(F.col("notice"))) | F.lit(max(model.bias.values()) > 0)
    scored = sentences.where(possible).withColumn("scores", _scores(F.col("notice"), model)).where(F.array_max("scores") > 0)
    families = _constant(list(model.weights), "array<string>")
    named_scores = F.zip_with("scores", families, lambda score, family: F.struct(score.alias("score"), family.alias("family")))
    scored = scored.withColumn("best", F.array_max(named_scores)).withColumn("words", _words(F.col("notice")))
    scored = scored.withColumn("pairs", _pairs(F.col("words"))).withColumn("grams", F.concat(F.array_distinct("words"), "pairs"))
    total = F.aggregate("scores", F.lit(1.0), lambda total, score: total + F.exp(score))

    def shared(notice: str) -> Column:
        own = sorted(g for g in _grams(notice) if " " in g)
        fewest = F.least(F.size("pairs"), F.lit(len(own)))
        return F.size(F.array_intersect("pairs", _constant(own, "array<string>"))) / F.greatest(fewest, F.lit(1))

    alike = F.coalesce(*(F.when(F.col("best.family") == f, F.greatest(*map(shared, n), F.lit(0.0))) for f, n in NOTICES.items()))
    named = F.coalesce(*(F.when(F.col("best.family") == f, F.arrays_overlap("grams", _constant(own_grams(f), "array<string>"))) for f in NOTICES))
    return scored.select(
        "doc_id",
        "line",
        "sentence",
        "notice",
        F.col("best.family").alias("family"),
        (F.exp("best.score") / total).alias("probability"),
        alike.alias("similarity"),
        ((alike >= ALIKE) & named).alias("confirmed"),
    )

"""Vector codes, resampling and personal data against plain versions.

All texts, vectors and identifiers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from barlake.llm import identifiers, resampling, vector_codes

ODD = [None, "", " \n", "one", "Two words", "ÀB c's 日本語 x", "word " * 30_000, "a" * 9_000]
CLASHING = ["place", "count", "rank", "may", "weight", "part", "ids", "rows", "code"]


def ngrams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(rows, target):
    def count(texts):
        return Counter(zlib.crc32(g.encode()) % 10000 for text in texts for g in ngrams(text))

    corpus, wanted = count(text for _, text in rows), count(target)
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in range(10000)]
    out = {}
    for i, text in rows:
        gains = [gain[zlib.crc32(g.encode()) % 10000] for g in ngrams(text)]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out[i] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-v[2], i) for i, v in out.items() if v[0] >= 39)
    for rank, (_, i) in enumerate(able[: 25 * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_resampling_equals_the_plain_version(spark, documents, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé", k=rng.randrange(1, 4))) for _ in range(60)]
    rows = list(enumerate(ODD + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)] + ["a b " * 20] * 40))
    target = spark.createDataFrame([(" ".join(words[:20] * 3),), (None,)], "text string")
    df = documents(rows).selectExpr("*", *(f"7 as {name}" for name in CLASHING)).repartition(5)
    expected = plain_resample(rows, [" ".join(words[:20] * 3), None])
    found = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resampling.resample(df, target).collect()}
    assert found == expected
    monkeypatch.setattr(resampling, "PIECE", 64)
    assert resampling.bucket_counts(df).sum() == sum(v[0] for v in expected.values())
    assert resampling.resample(documents([]), target.limit(0)).count() == 0


def test_ngrams_with_equal_hashes_keep_their_own_slots(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"a", b"b", b"a", b"cc", b"c", b"b", b"a"]
    table = resampling.NgramTable(grams, 10000)
    assert table.counts[table.slots].tolist() == [3, 2, 3, 1, 1, 2, 3]
    assert table.buckets[table.slots].tolist() == [zlib.crc32(g) % 10000 for g in grams]


def plain_codes(rows, parts=8):
    """Lloyd's rounds part by part, comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    points = np.array([v for _, v in kept], np.int64).reshape(len(kept), parts, -1)
    books = points[:16].transpose(1, 0, 2).copy()

    def nearest():
        return ((points[:, :, None] - books[None]) ** 2).sum(-1)

    for _ in range(6):
        codes = nearest().argmin(-1)
        for p in range(parts):
            for e in range(books.shape[1]):
                own = points[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    return books, {i: (c.tolist(), int(d)) for (i, _), c, d in zip(kept, nearest().argmin(-1), nearest().min(-1).sum(-1))}


@pytest.mark.parametrize("n,spread", [(700, 0.02), (300, 1.0), (9, 0.5)])
def test_vector_codes_equal_the_plain_version(spark, monkeypatch, n, spread):
    monkeypatch.setattr(vector_codes, "BLOCK", 128)
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[rng.integers(12)] + spread * rng.normal(size=16)).tolist() for _ in range(n)]
    vectors[3:6] = [vectors[0]] * 3
    rows = list(enumerate(vectors))
    odd = [(-3, None), (-2, [math.nan] * 16), (-1, [None] * 16), (n, []), (n + 1, [1.0])]
    schema = "vec_id long, embedding array<double>, label int, code string, ids int"
    df = spark.createDataFrame([(i, v, i % 3 or None, "x", 1) for i, v in rows + odd], schema).repartition(3)
    codes, books = vector_codes.vector_codes(df)
    expected_books, expected = plain_codes(rows)
    assert (books == expected_books).all()
    found = codes.collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == n
    assert all(r.label == (r.vec_id % 3 or None) for r in found)


def test_tight_clusters_are_assigned_as_whole_nodes():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (16, 8))
    points = (centres[:, None] + rng.integers(-5, 5, (16, 200, 8))).reshape(-1, 8)
    whole, _, unsure = vector_codes.assign(vector_codes.grow(points, 32), centres)
    tree = vector_codes.grow(points, 32)
    assert (tree.end - tree.start)[whole].sum() > 0.5 * len(points) and len(unsure) < 40


def test_no_vectors_have_no_codes(spark):
    df = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.vector_codes(df)
    assert codes.count() == 0 and books.size == 0


def plain_identifiers(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [("ip", *m.span()) for m in ips if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        if 13 <= len(digits) <= 19 and check % 10 == 0:
            found.append(("card", *m.span()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [("phone", *m.span()) for m in phones if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(1)
    parts = ["a", "b", "@", ".", "1", "25", "0", "+", "-", " ", "(", ")", "x.y", "4111111111111111", "é", "_", "256"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert list(identifiers.scan(text)) == plain_identifiers(text)


DISGUISED = {
    "mail john.smith at example dot com now": ("email", "john.smith at example dot com"),
    "é 😀 x (at) y [dot] org": ("email", "x (at) y [dot] org"),
    "to info@beispiel punkt de": ("email", "info@beispiel punkt de"),
    "аnna@exаmple.com": ("email", "аnna@exаmple.com"),
    "me@exam​ple.com": ("email", "me@exam​ple.com"),
    "ring Plus four nine three zero one two three four five six": ("phone", "Plus four nine three zero one two three four five six"),
    "host one nine two dot one six eight dot one dot one two": ("ip", "one nine two dot one six eight dot one dot one two"),
    "card ４１１１ 1111 1111 1111": ("card", "４１１１ 1111 1111 1111"),
}


def test_disguised_identifiers_map_back_to_the_source():
    for text, (kind, written) in DISGUISED.items():
        assert [(k, text[a:b], disguised) for k, a, b, disguised in identifiers.identifiers(text)] == [(kind, written, True)]
    for text in ("looked at the dot com bubble", "look at example.com", "at one point of view", "one two three", "İ at x"):
        assert identifiers.identifiers(text) == []


def test_personal_data_covers_odd_rows_and_can_be_masked(documents):
    texts = [*ODD, "İ a@b.co, x (at) y (dot) org; +1 (017) 555-7713", "1" * 100_000, "@" * 50_000]
    df = documents(list(enumerate(texts)) + [(0, None)]).selectExpr("*", "1 as kind", "2 as start")
    found = df.select("doc_id", "text", identifiers.personal_data().alias("found"))
    rows = {r.doc_id: r for r in found.select("*", identifiers.masked("text", "found").alias("masked")).collect()}
    assert len(rows) == len(texts) and found.count() == len(texts) + 1
    assert rows[8].masked == "İ [email], [email]; [phone]"
    assert all(not r.found and r.masked == r.text for i, r in rows.items() if i != 8)

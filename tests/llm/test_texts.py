"""Text operators against brute force, round trips and known cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash

from barlake.llm import bpe, licenses, mixing, quality, simhash, toxicity

ODD = [None, "", " \n\t ", "one", "two words", "日本語 ½ ² 😀 é", "it's 'll\r\n  x", "word " * 30_000, "a" * 9_000]


def test_bpe_gives_the_library_s_tokens_and_the_text_back(spark, documents):
    vocabulary = bpe.load_vocabulary(spark)
    ranks = {token: rank for rank, token in bpe.read_tokens(vocabulary.value).items()}
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", "th", "ing", " ", "  ", "\n", "é", "ß", "日本", "😀", "'s", "'", "12", "²", "Ⅷ", "_", "...", "\x1c", "\x85", "\xa0", "ा"]
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    encoded = documents(list(enumerate(texts))).select("doc_id", bpe.bpe_encode("text", vocabulary).alias("ids"))
    for i, ids, text in encoded.select("doc_id", "ids", bpe.bpe_decode("ids", vocabulary)).collect():
        assert ids == expected.encode_ordinary(texts[i] or "") and text == (texts[i] or "")


def test_bpe_forgets_states_without_harm(spark, monkeypatch):
    tokens = bpe.read_tokens(bpe.load_vocabulary(spark).value)
    for limit in ("MOST_PIECES", "MOST_STATES", "MOST_PAIRS", "PENDING"):
        monkeypatch.setattr(bpe, limit, 40)
    small = bpe.Transducer(tokens)
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=small.ranks, special_tokens={})
    rng = random.Random(9)
    for length in range(0, 1200, 7):
        text = "".join(rng.choices("aeinrst", k=length)) + " the end"
        assert np.frombuffer(small.encode(text), "i4").tolist() == expected.encode_ordinary(text)


def plain_fingerprint(text, shingle):
    words = [w for w in (text or "").encode().lower().split()]
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [1, 2])
def test_simhash_groups_equal_all_pairs(documents, distance):
    rng = random.Random(1)
    base = ["".join(rng.choices("abcdef", k=4)) for _ in range(300)]
    texts = ODD + [" ".join(base)] * 40 + [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 300, 10)]
    rows = list(enumerate(texts))
    prints = [plain_fingerprint(text, 3) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance) for p in prints]
    for i, fingerprint, component in simhash.simhash_groups(documents(rows + rows[:3]), 3, distance).collect():
        assert fingerprint % (1 << 64) == prints[i] and component == group[i]
    assert simhash.simhash_groups(documents([])).count() == 0


def test_mix_meets_targets_and_is_the_same_on_every_run(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(200), rng.choice("aaaaab") if i % 50 else None) for i in range(9000)] + [(9001, None, "c")]
    first, again = (mixing.mix_copies(documents(part)).collect() for part in (rows, rows[::-1]))
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 200
    assert all(0 <= r.copies <= 2 for r in first)
    assert mixing.mix_copies(documents([])).count() == 0


def test_targets_share_out_what_full_sources_leave():
    found = mixing.source_targets({"b": 100, "a": 10, None: 90}, (5, 2, 1), 1.5, 2)
    assert found == {"a": 20, "b": pytest.approx(280 * 2 / 3), None: pytest.approx(280 / 3)}


def test_quality_network_tells_repeated_words_apart():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400)]
    good = [" ".join(rng.choices(words, k=120)) for _ in range(300)]
    bad = [" ".join(w for w in rng.choices(words, k=8) for _ in range(15)) for _ in range(300)]
    network = quality.fit([(t, 1) for t in good[:200]] + [(t, 0) for t in bad[:200]], steps=150)
    scores = network.scores([t.encode() for t in good[200:] + bad[200:]])
    assert ((scores >= 0.5) == np.repeat([True, False], 100)).mean() > 0.95
    assert all(0 <= s <= 1 for s in network.scores([(t or "").encode() for t in ODD]))
    assert quality.fit([]).scores([b"x"]) == [1.0]


def test_quality_of_a_text_does_not_depend_on_its_batch():
    network = quality.fit([("good words here", 1), ("bad bad bad bad", 0)], steps=3)
    texts = [(t or "").encode() for t in ODD]
    assert np.allclose(network.scores(texts), [network.scores([t])[0] for t in texts])


def test_toxicity_learns_words_that_voters_share():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400)]
    insults = ["zorgling", "zorgle", "zorgs", "quimp", "vexon"]  # made up for the test
    clean = [rng.choices(words, k=60) for _ in range(300)]
    toxic = [rng.choices(words, k=60) + rng.choices(insults, k=3) for _ in range(300)]
    sample = [(" ".join(t), 0) for t in clean[:200]] + [(" ".join(t), 1) for t in toxic[:200]]
    model = toxicity.fit(sample)
    assert np.mean([model.score(" ".join(t)) < 0.5 for t in clean[200:]]) > 0.97
    assert np.mean([model.score(" ".join(t)) >= 0.5 for t in toxic[200:]]) > 0.97
    assert toxicity.fit([]).score("anything") < 0.01 and 0 <= model.score("") <= 1


def test_scores_cover_null_and_repeated_rows(documents):
    rows = list(enumerate(ODD)) + [(0, None)]
    df, network, model = documents(rows), quality.fit([]), toxicity.fit([])
    found = df.select("doc_id", quality.quality_score(network), toxicity.toxicity_score(model)).collect()
    assert len(found) == len(rows) and all(None not in row for row in found)


def test_license_notices_are_found_inside_texts(documents):
    model = licenses.fit([f"The {a} and the {b} of it." for a in ("cat", "dog", "sun") for b in ("moon", "sea", "text")] * 20)
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0. More text follows here."),
            (3, "The driver lost his license."), (4, None), (5, ""), (6, "Licensed under the Apache License, Version 2.0."),
            (6, "Licensed under the Apache License, Version 2.0.")]
    found = licenses.license_notices(documents(rows), model).where("confirmed").collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1, 1, "mit"), (2, 0, "creative_commons"), (6, 0, "apache"), (6, 0, "apache")]


def test_license_notices_that_the_sample_holds_are_found(documents):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"
    plain = [f"The {a} and the {b} of it." for a in ("cat", "dog", "sun") for b in ("moon", "sea", "text")] * 20
    model = licenses.fit(plain + [*mit.split("\n"), *bsd.split("\n")] * 9)
    found = licenses.license_notices(documents([(1, mit), (2, bsd), (3, "The cat and the sea of it.")]), model).where("confirmed")
    assert {(1, 0, "mit"), (1, 1, "mit"), (2, 0, "bsd")} <= {(r.doc_id, r.line, r.family) for r in found.collect()}


def test_notices_in_unusual_words_are_scored(documents):
    model = licenses.fit([f"The {a} and the {b} of it." for a in ("cat", "dog", "sun") for b in ("moon", "sea", "text")] * 20)
    rows = [(1, "This software is available under the MPL 2.0"), (2, "The software and the text are under the sea.")]
    assert [(r.doc_id, r.family, r.confirmed) for r in licenses.license_notices(documents(rows), model).collect()] == [(1, "mozilla", True)]
    # Without the words that a positive score needs, even all others together stay below zero.
    rest = {g for known in model.weights.values() for g in known if not set(g.split()) & set(model.needed)}
    assert rest and all(bias + sum(max(0, model.weights[f].get(g, 0)) for g in rest) < 0 for f, bias in model.bias.items())


def test_notices_of_other_licences_are_unknown(documents):
    model = licenses.fit([f"The {a} and the {b} of it." for a in ("cat", "dog", "sun") for b in ("moon", "sea", "text")] * 20)
    strange = ["licensed under the ISC license", "released under the Open Database License", "Available under the Eclipse Public License",
               "This code is released under the Boost Software License", "Licensed under the Zlib licence.", None, "", "word " * 50_000]
    known = {"mit": "This code is released under the MIT license.", "apache": "Licensed under the Apache License 2.0 by us",
             "gpl": "It is licensed under the GNU General Public License", "bsd": "released under a BSD license", "mozilla": "Under the Mozilla Public License 2.0"}
    rows = list(enumerate([*strange, *known.values()]))
    df = documents(rows).selectExpr("*", "1 as line", "2 as notice", "3 as words")
    found = {r.doc_id: (r.family, r.confirmed) for r in licenses.license_notices(df, model).collect()}
    assert found == {len(strange) + i: (family, True) for i, family in enumerate(known)}
    assert licenses.license_notices(documents([]), model).count() == 0


def test_pipeline_runs_on_a_small_folder(spark, documents, tmp_path):
    import corpus_pipeline

    text = "some words that are all different from each other in this text"
    df = documents([(1, text), (2, text), (3, None), (4, "another text about quite other things than the first one")])
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("quality", "toxicity"):  # without labels nothing is rejected
        assert stages[name](spark, df, str(tmp_path)).count() == 4
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tokens) >= 1 and {row.doc_id for row in tokens} <= {1, 4} and os.environ["TOKENIZER_DIR"]


def test_stages_keep_columns_whose_names_clash(spark, documents, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ["row", "fingerprint", "copies", "taken_id", "label", "document", "component", "first"]
    df = documents([(i, f"text number {i} has these words " * 9) for i in range(6)]).selectExpr("*", *(f"{i} as {n}" for i, n in enumerate(names)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, df, str(tmp_path)).columns == df.columns, name


def test_near_duplicates_go_by_row_not_by_id(spark, documents):
    import corpus_pipeline

    texts = [" ".join(random.Random(i).choices(["".join(p) for p in zip("abcdefgh", "hgfedcba")], k=60)) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (7, texts[3]), (None, texts[2])]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("None", texts[0]), ("None", texts[1]), ("7", texts[2]), ("7", texts[3])])


def test_tokens_come_with_the_digest_of_their_text(spark, documents):
    import corpus_pipeline

    tokens = corpus_pipeline.encode_tokens(spark, documents(list(enumerate(ODD))), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in tokens} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD)}

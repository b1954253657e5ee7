"""Vector, page and chat operators against brute force and known cases.

All vectors, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from barlake.llm import page_text, top_k, transcripts, vector_dedup


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    near = [(centres[i % 12] + rng.normal(size=8) * 0.08).tolist() for i in range(400)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0], [float("inf")] * 8]
    rows = near + near[:30] + odd
    rows = [(i * 5, vector, i % 3 if i % 17 else None) for i, vector in enumerate(rows)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize("cell,block", [(32, 8192), (1, 30)])
def test_range_join_equals_all_pairs(vectors, monkeypatch, cell, block):
    monkeypatch.setattr(vector_dedup, "CELL", cell)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows, df = vectors
    group, links = {i: i for i, *_ in rows}, {i: set() for i, *_ in rows}
    good = [(i, np.float32(v).astype(float), k) for i, v, k in rows if usable(v) and any(v) and k is not None]
    for i, a, k in good:
        for j, b, other in good:
            if i != j and k == other and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in group}
    found = vector_dedup.vector_groups(df).collect()
    assert {tuple(r) for r in found} == {(i, len(links[i]), group[i], group[i] == i) for i in group}
    assert vector_dedup.vector_groups(df.limit(0)).count() == 0


def test_cells_leave_out_pairs_but_no_partner():
    rng = np.random.default_rng(2)
    points = vector_dedup._unit(list(rng.normal(size=(20, 1, 16)) .repeat(30, 1).reshape(-1, 16) + 0.1 * rng.normal(size=(600, 16))))
    radius = 0.2
    cells = vector_dedup.cells_of(points, points[::50], radius)
    near = np.linalg.norm(points[:, None] - points[None], axis=2) <= radius
    assert all(cells[i][0] in cells[j] for i, j in zip(*np.nonzero(near)))
    assert sum(cells[i][0] in cells[j] for i in range(600) for j in range(600)) < 0.5 * 600**2


def test_top_k_equals_scoring_every_row(vectors, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 100)
    monkeypatch.setattr(top_k, "DEPTH", 4)
    rows, df = vectors
    whole = {i: np.floor(256 * np.float32(v).astype(float)) for i, v, _ in rows if usable(v)}
    expected = []
    for i, query in whole.items():
        if i % 50 == 0:
            scores = sorted((-int(v @ query), j) for j, v in whole.items() if j != i and len(v) == len(query))[:5]
            expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)]
    assert sorted(map(tuple, top_k.top_k(df, "vec_id % 50 = 0").collect())) == sorted(expected)
    assert top_k.top_k(df.limit(0), "vec_id % 50 = 0").count() == 0


def test_main_text_of_settled_and_open_pages(spark):
    menu = "<div>Home News Sport Weather Travel Money Health Science Music</div>"
    rows = [
        (1, "http://a.org/1", "<nav>Menu</nav><article><h1>T &amp; U</h1><p>One  <b>two</b><p>Three<aside>x</aside></article><footer>f</footer>"),
        (2, "http://a.org/2", f"<body>{menu}<div>The first page has its own words and they are kept as they are</div></body>"),
        (3, "http://a.org/3", f"<body>{menu}<div class='cookie-notice'>Accept</div><p>Another text with words of its own to keep</body>"),
        (4, "http://b.org/1", f"{menu}"),
        (5, None, None),
        (6, "http://a.org/6", "<main><script>var a='<p>no</p>'</script>Only<form>Name</form><div id=comments><p>hi</div></main>"),
        (6, "http://a.org/6", ""),
    ]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "T & U\nOne two\nThree"),
        (2, "The first page has its own words and they are kept as they are"),
        (3, "Another text with words of its own to keep"),
        (4, "Home News Sport Weather Travel Money Health Science Music"),
        (5, ""),
        (6, ""),
        (6, "Only"),
    ]


def main_texts(spark, bodies):
    rows = [(i, f"http://a.org/{i}", body) for i, body in enumerate(bodies)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_repeated_blocks_and_marked_layouts_of_article_pages(spark):
    follow = "Follow our channel to read more stories like this one every day"
    own = [" ".join(f"{word}{i}" for word in "this page tells a long story of its own with many words".split()) for i in range(15)]
    pages = [f"<article><p>{text}</p><p>{follow}</p></article>" for text in own[:12]]
    pages.append(f"<div class='has-sidebar'><article>{own[12]}</article></div>")
    pages.append(f"<article class='post has-comments'>{own[13]}</article>")
    pages.append(f"<div class='sidebar-left'><article>{own[14]}</article></div>")
    assert main_texts(spark, pages) == own


def test_articles_lose_repeated_sentences_and_nothing_else(spark):
    follow = "Follow our channel to read more stories like this one every day."
    own = [" ".join(f"{word}{i}" for word in "this page tells a long story of its own with many words".split()) + "." for i in range(12)]
    pages = [f"<article><p>{text} {follow}</p><p>{text}</p></article>" for text in own]
    assert main_texts(spark, pages) == [f"{text}\n{text}" for text in own]
    kept = (
        '<article><p class="share-price">12</p><div id="search-methods">how</div><figure><img><figcaption>A map</figcaption></figure>'
        '<math><mi>x</mi><mo>=</mo><mn>1</mn></math><div class="comment-list">c</div><p class="related posts">r</p></article>'
    )
    extra = spark.createDataFrame([(1, "http://a.org/1", kept, 2, 3), (2, None, "<p>" + "word " * 99_999, 2, 3)], "page_id int, url string, html string, text int, page int")
    assert [r.text for r in page_text.main_text(extra).orderBy("page_id").collect()] == ["12\nhow\nA map\nx=1", ("word " * 99_999).strip()]
    assert page_text.main_text(extra.limit(0)).count() == 0


def test_articles_lose_repeated_passages_of_short_sentences(spark):
    follow = "Follow our channel. Tell your friends about it. Write to us."
    own = [" ".join(f"{word}{i}" for word in "this page tells a long story of its own with many words".split()) + "." for i in range(12)]
    pages = [f"<article><p>{text}</p><p>{follow}</p></article>" for text in own[:11]]
    pages.append(f"<article><p>{own[11]}</p><p>Tell your friends about it.</p></article>")
    assert main_texts(spark, pages) == [*own[:11], f"{own[11]}\nTell your friends about it."]


def test_copies_and_quotes_are_no_boilerplate(spark):
    quote = "we shall meet again where the river bends to the sea"
    first = f"The old captain wrote in his very last letter home that {quote} and nobody ever knew what he meant by it"
    second = f"On the wall of the small museum by the harbour visitors can read {quote} in large blue letters"
    copy = "This page was stored twice and both copies have to keep all of their words"
    assert main_texts(spark, [f"<p>{text}</p>" for text in (first, second, copy, copy)]) == [first, second, copy, copy]


def chats(spark):
    rows = []
    for conv in range(40):
        for turn in range(12):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], "What is it?" if turn % 2 == 0 else "It is a thing. " * 9))
    hidden = [(c, t, None if (c + t) % 5 == 0 else role, text) for c, t, role, text in rows]
    hidden += [(90, 0, None, "User: Hi?\nAssistant: Hello.\nMore."), (91, None, None, None), (92, 0, "user", ""), (92, 0, "user", "")]
    return rows, spark.createDataFrame(hidden, "conv_id long, turn long, role string, text string")


def test_hidden_roles_come_back_whatever_the_chunks(spark, monkeypatch):
    rows, df = chats(spark)
    found = {}
    for size in (256, 5):
        monkeypatch.setattr(transcripts, "CHUNK", size)
        turns = transcripts.canonical_turns(df).collect()
        found[size] = sorted((r.conv_id, r.turn, r.part, r.role, r.text) for r in turns)
        roles = {(c, t): role for c, t, _, role, _ in found[size]}
        assert all(roles[c, t] == role for c, t, role, _ in rows)
        inside = [x[2:] for x in found[size] if x[0] == 90]
        assert inside == [(1, "user", "Hi?"), (2, "assistant", "Hello.\nMore.")]
    assert [x[:2] for x in found[256] if x[0] == 91] == [(91, -1)]


def test_rows_that_share_a_turn_are_cut_into_small_chunks(spark, monkeypatch):
    """All turns are made up for the test."""
    rows = [(1, None, ("user", "assistant")[i % 2], f"made-up remark {i}\nsecond line") for i in range(300)]
    rows += [(1, t, ("user", "assistant")[t % 2], f"made-up answer {t}") for t in range(40)] + [(None, 3, "user", "alone")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = transcripts.canonical_turns(df).collect()
    monkeypatch.setattr(transcripts, "ROWS", 20)
    lines = transcripts.lines_of(df)
    largest = lines.groupBy("conv_id", "chunk").count().agg({"count": "max"}).first()[0]
    assert largest <= 100
    order = [(r.turn, r.tie) for r in lines.where("conv_id = 1").orderBy("chunk", "turn", "tie", "line").collect()]
    assert order == sorted(order)
    assert sorted(map(repr, transcripts.canonical_turns(df).collect())) == sorted(map(repr, whole))
    assert len(whole) == len(rows)


def test_repeated_rows_keep_all_their_lines(spark):
    text = "First line.\nSecond line.\nThird line."
    rows = [(1, 0, "user", text)] * 3 + [(1, 1, "assistant", "One answer.")]
    rows += [(2, 0, None, "User: Hi?\nAssistant: Hello.\nMore.")] * 2
    turns = transcripts.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.turn, r.part, r.text) for r in turns.collect()) == [
        *((1, 0, copy, text) for copy in (1, 2, 3)),
        (1, 1, 1, "One answer."),
        *((2, 0, part, said) for part, said in enumerate(["Hi?", "Hello.\nMore."] * 2, 1)),
    ]


def test_labels_inside_a_turn_stay_and_speaker_markers_go(spark):
    answer = "Assistant: Here it is.\nModel: X200\nAnswer: choose the second\nA: first option"
    rows = [(1, 0, "user", "Which one?\nA: first option\nB: second"), (1, 1, "assistant", answer), (2, 0, None, "Q: Why?\nA: Because.")]
    turns = transcripts.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.turn, r.role, r.text) for r in turns.collect()) == [
        (1, 0, "user", rows[0][3]),
        (1, 1, "assistant", answer.removeprefix("Assistant: ")),
        (2, 0, "assistant", "Because."),
        (2, 0, "user", "Why?"),
    ]


def test_chunked_decoding_equals_one_piece():
    rng = np.random.default_rng(8)
    steps = [rng.normal(size=(4, 3)) for _ in range(40)]
    whole = transcripts.viterbi(steps, 3, None)
    cuts = [steps[:7], steps[7:20], steps[20:]]
    ends = transcripts.viterbi([transcripts.span_of(cut) for cut in cuts], 3, None)
    assert whole == [r for cut, a, b in zip(cuts, [3, *ends], ends) for r in transcripts.viterbi(cut, a, b)]

"""Main text of web pages, with boilerplate found by a suffix array per host.

Navigation, asides, forms, adverts, comments and the like say what they are and
are left out. Of the rest, passages that many of the host's pages share are
boilerplate. The page's own elements check that: if ``article`` or ``main``
elements hold text, only that is kept, and it loses no more than whole sentences
that many pages repeat. Pages without such text keep all that is their own.

For that, the token streams of a host's pages form one suffix array. Suffixes
that share their first ``RUN`` tokens stand next to each other in it. The array
is built by Spark: suffixes cut to ``RUN`` tokens are grouped, which finds the
same neighbours as sorting them, and a run that a third of all pages share is
combined before it is shuffled. Pages with the same main text count as one, so
copies of a page do not make its text boilerplate.

The suffixes of all article text would take more room than the pages. Only runs that
half of a host's articles share matter there, and these also share each run's anchor,
the triple of its tokens with the smallest hash. So anchors, which neighbouring runs
have in common, are counted first, and runs only where the anchor is common.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from barlake.sinks.saved import saved

#: Tokens that pages must share in a row to count as boilerplate.
RUN = 8
#: Pages of a host that must share them: this part of its pages, but at least two
#: and at most ``MANY``. Articles also share lines and quotes of their own, so
#: their text needs ``MANY`` pages and half of the host's.
PART, MANY, ARTICLE_PART = 1 / 3, 10, 1 / 2
WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(RUN)], np.uint64)
#: Elements without text of their own to read, and elements that are boilerplate.
HIDDEN = "script style noscript template title svg iframe textarea select object canvas audio video".split()
CHROME = "nav header footer aside menu dialog form button".split()
#: Elements that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr mfrac mi mn mo mroot mrow msqrt msub msubsup msup mtext".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark boilerplate, and words about layout that may
#: stand beside them. Names with any other word, such as "share-price" or
#: "has-sidebar", say nothing.
MARKS = (
    "ads?|advert\\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|header|login|masthead|menu|modal|"
    "nav\\w*|newsletter|notices?|pagination|popup|promo\\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|social|"
    "sponsor\\w*|subscribe|toolbar|widgets?"
)
LAYOUT = (
    "area|articles?|bar|block|blog|bottom|box|buttons?|col|column|container|content|entry|form|global|group|icons?|inner|"
    "items?|left|links?|list|main|mobile|outer|page|panel|posts?|primary|right|row|secondary|section|sign|signup|site|slot|"
    "stories|sticky|thread|top|unit|up|user|wrap|wrapper|[0-9]+"
)
MARKED = re.compile(
    rf"(?<![^\s])(?:(?:{LAYOUT})[_-]+)*(?:{MARKS})(?:[_-]+(?:{MARKS}|{LAYOUT}))*(?![^\s])", re.IGNORECASE
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>" + "|".join(HIDDEN) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
SENTENCE_END = re.compile(r"(?<=[.!?]) ")
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Kinds of text. Boilerplate is so by its element, marked text by a name only;
#: an article that is marked or inside a marked element is doubtful.
PLAIN, TEXT, BOILERPLATE, NAMED_SO, DOUBTFUL = range(5)


def blocks(page: str) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each as (kind, text). White space
    in a block is one space."""
    out: list[tuple[int, str]] = []
    held: list[str] = []
    stack: list[list] = []  # [tag, kind, elements of the same tag open inside]
    kind, at = PLAIN, 0

    def close() -> None:
        text = " ".join(entities.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((kind, text))

    for token in TOKEN.finditer(page):
        held.append(page[at : token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if not tag or tag in EMPTY and tag in INLINE:
            continue
        same = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
        if token["end"]:
            ends = same is not None and not stack[same][2]
            if tag not in INLINE or ends:
                close()
            if ends:
                del stack[same:]
            elif same is not None:
                stack[same][2] -= 1
        else:
            named = kind_of(tag, token["rest"])
            if named == TEXT and kind in (NAMED_SO, DOUBTFUL):
                named = DOUBTFUL
            if tag not in INLINE or named is not None:
                close()
            if tag in EMPTY or token["rest"].endswith("/"):
                continue
            if named is not None and kind != BOILERPLATE:
                stack.append([tag, named, 0])
            elif same is not None:
                stack[same][2] += 1
        kind = stack[-1][1] if stack else PLAIN
    held.append(page[at:])
    close()
    return out


def kind_of(tag: str, attributes: str) -> int | None:
    """What an element's name, class, id and role say about its text."""
    if tag in CHROME:
        return BOILERPLATE
    names = {name.lower(): a or b or c for name, a, b, c in NAMED.findall(attributes)} if attributes else {}
    if tag in ("article", "main") or names.get("role", "").lower() in ("main", "article"):
        return DOUBTFUL if MARKED.search(names.get("class", "")) else TEXT
    if tag not in ("html", "body") and any(MARKED.search(value) for value in names.values()):
        return NAMED_SO
    return None


def sentences(text: str) -> list[str]:
    return SENTENCE_END.split(text)


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def grams(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each ``length`` hashed words in a row."""
    if len(words) < length:
        return words[:0]
    return np.lib.stride_tricks.sliding_window_view(words, length) @ WEIGHTS[:length]


def hashed(texts: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, " ".join(texts).split())), np.uint64)


def runs(words: np.ndarray) -> np.ndarray:
    """The hashed first ``RUN`` tokens of each suffix that is long enough."""
    return grams(words, RUN).view(np.int64)


def anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each run."""
    triples = grams(words, 3)
    if len(words) < RUN:
        return triples[:0].astype(np.int32)
    smallest = np.lib.stride_tricks.sliding_window_view(triples, RUN - 2).min(axis=1)
    return (smallest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def own_blocks(found: list[tuple[int, str]]) -> tuple[bool, list[str]]:
    """Whether articles settle the page's text, and the blocks it can consist of."""
    article = [text for kind, text in found if kind == TEXT]
    return bool(article), article or [text for kind, text in found if kind in (PLAIN, DOUBTFUL)]


def suffixes_of(page: str) -> dict:
    """The digest of the page's text, its runs outside articles, those of them that
    decide about its text unless articles do, and the anchors of its articles' runs."""
    found = blocks(page)
    settled, own = own_blocks(found)
    outside = hashed([text for kind, text in found if kind != TEXT])
    return {
        "text": digest("\n".join(own)),
        "decisive": [] if settled else np.unique(runs(hashed(own))).tolist(),
        "runs": np.unique(runs(outside)).tolist(),
        "anchors": np.unique(anchors(hashed(own))).tolist() if settled else [],
    }


RUNS = ArrayType(LongType())
ARTICLE = StructType().add("text", LongType()).add("runs", RUNS)
SUFFIXES = StructType().add("text", LongType()).add("decisive", RUNS).add("runs", RUNS).add("anchors", ArrayType(IntegerType()))


@F.arrow_udf(SUFFIXES)
def page_suffixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    many = pa.list_(pa.int64())
    kind = pa.struct([("text", pa.int64()), ("decisive", many), ("runs", many), ("anchors", pa.list_(pa.int32()))])
    for batch in batches:
        yield pa.array([suffixes_of(page.as_py()) for page in batch], kind)


@F.arrow_udf(ARTICLE)
def article_suffixes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The digest of the page's text and the runs of its articles that have one of the
    given anchors."""
    kind = pa.struct([("text", pa.int64()), ("runs", pa.list_(pa.int64()))])
    for pages, common in batches:
        yield pa.array([article_runs(page.as_py(), c.values.to_numpy()) for page, c in zip(pages, common)], kind)


def article_runs(page: str, common: np.ndarray) -> dict:
    _, own = own_blocks(blocks(page))
    words = hashed(own)
    return {"text": digest("\n".join(own)), "runs": np.unique(runs(words)[np.isin(anchors(words), common)]).tolist()}


@F.arrow_udf(StringType())
def text_left(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The page's text without the given boilerplate."""
    for pages, shared in batches:
        yield pa.array([left_of(page.as_py(), set(s.as_py() or ())) for page, s in zip(pages, shared)], pa.string())


def left_of(page: str, shared: set[int]) -> str:
    settled, own = own_blocks(blocks(page))
    if not shared:
        return "\n".join(own)
    keep = uncovered(own, shared)
    if not settled:
        return without_runs(own, keep)
    left = [text for text in without_sentences(own, keep) if text]
    # An article that is repeated for the most part is a copy, not boilerplate.
    return "\n".join(left if 2 * sum(map(len, left)) >= sum(map(len, own)) else own)


def uncovered(texts: list[str], shared: set[int]) -> np.ndarray:
    """For each token of the texts, whether none of the given runs covers it."""
    words = hashed(texts)
    keep = np.ones(len(words), bool)
    for start in np.flatnonzero(np.isin(runs(words), list(shared))):
        keep[start : start + RUN] = False
    return keep


def without_sentences(texts: list[str], keep: np.ndarray) -> Iterator[str]:
    """Each text without the sentences of which no token is to be kept."""
    at = 0
    for text in texts:
        left = []
        for part in sentences(text):
            end = at + len(part.split())
            if keep[at:end].any():
                left.append(part)
            at = end
        yield " ".join(left)


def without_runs(texts: list[str], keep: np.ndarray) -> str:
    """The blocks without the tokens that runs cover. A block that they cover by less
    than half quotes them, and stays whole."""
    out, at = [], 0
    for block in map(str.split, texts):
        kept = keep[at : at + len(block)]
        at += len(block)
        left = block if 2 * kept.sum() > len(block) else [w for w, own in zip(block, kept) if own]
        if left:
            out.append(" ".join(left))
    return "\n".join(out)


def repeated_runs(suffixes: DataFrame, sizes: DataFrame, enough: Column) -> DataFrame:
    """(page, run) for the decisive runs of each page that ``enough`` different texts of
    its host have."""
    texts = suffixes.groupBy("host", "text").agg(F.min("runs").alias("runs"))
    counts = texts.select("host", F.explode("runs").alias("run")).groupBy("host", "run").agg(F.count("*").alias("n"))
    common = counts.where("n > 1").join(sizes, "host").where(F.col("n") >= enough).select("host", "run")
    decisive = suffixes.select("page", "host", F.explode("decisive").alias("run")).distinct()
    return decisive.join(common, ["host", "run"]).select("page", "run")


def article_runs_by_anchor(rows: DataFrame, found: DataFrame, sizes: DataFrame, enough: Column) -> DataFrame:
    """The runs of articles whose anchor ``enough`` pages of the host have. Copies of a
    page count here, which lets more runs through and loses none."""
    counts = found.select("host", F.explode("anchors").alias("anchor")).groupBy("host", "anchor").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") >= MANY).join(sizes, "host").where(F.col("n") >= enough)
    common = saved(common.groupBy("host").agg(F.collect_list("anchor").alias("common")), "common_anchors")
    own = found.join(common, "host").select("page", F.array_intersect("anchors", "common").alias("own"))
    own = saved(own.where(F.size("own") > 0).dropDuplicates(["page"]), "anchored_pages")
    runs = rows.join(own, "page").select("page", "host", article_suffixes("html", "own").alias("s"))
    return saved(runs.select("page", "host", "s.text", "s.runs", F.col("s.runs").alias("decisive")), "article_suffixes")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages``.

    The text is empty for null or empty pages and those without main text.
    Repeated rows are one page to the suffix array and stay repeated.
    """
    page, host = F.coalesce("html", F.lit("")), F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)
    rows = pages.select("page_id", "url", page.alias("html"), host.alias("host")).withColumn("page", F.xxhash64("host", "html"))
    found = saved(rows.select("page", "host", page_suffixes("html").alias("s")).select("page", "host", "s.*"), "suffixes")

    sizes = found.groupBy("host").agg(F.count_distinct("text").alias("texts"))
    enough = F.least(F.lit(MANY), F.greatest(F.lit(2), F.ceil(F.col("texts") * PART)))
    usual = F.greatest(F.lit(MANY), F.col("texts") * ARTICLE_PART)
    articles = article_runs_by_anchor(rows, found, sizes, usual)
    repeated = repeated_runs(found, sizes, enough).unionByName(repeated_runs(articles, sizes, usual))
    covered = saved(repeated.groupBy(F.col("page").alias("covered")).agg(F.collect_set("run").alias("shared")), "covered")
    return rows.join(covered, F.col("page") == F.col("covered"), "left").select(
        "page_id", "url", text_left("html", "shared").alias("text")
    )

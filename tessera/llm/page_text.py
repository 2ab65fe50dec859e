"""Extract the main text of web pages by deducing each site's template.

Pages of one host are filled into a common template, so the template's tokens
occur equally often on each of them:

1. Each page counts its tokens: tags with their class and id, and pieces of text
   between tags, told apart by the tags around them. A token's counts over all
   pages of its host are its occurrence vector, kept as a sum of hashes, which
   adds up across the cluster whatever the number of pages.
2. Tokens of a host that share an occurrence vector form an equivalence class. A
   class is valid if it has a tag and its tokens stand once on most pages. The
   valid classes, nested as their tags are, make up the template.
3. What stands between the template's tokens are slots. Article slots are those
   in the host's article or main tag, or all of them if it has none, without
   menus, adverts and the like and without lists of links.
4. A page's main text is what it has in its article slots. Blocks that hold text
   of the template and nothing else are left out; a heading that recurs among an
   article's own text stays.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textbytes import MULTIPLIER
from tessera.sources import warehouse

# Elements that never hold article text, whatever their size.
SILENT_TAGS = {
    "head", "script", "style", "noscript", "template", "svg", "iframe", "button", "select", "textarea",
}
ASIDE_TAGS = SILENT_TAGS | {"nav", "footer", "aside", "form", "dialog", "menu"}
# Words of a class, id or role that name such a part, alone or together with words for its place and form.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "consent", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
PLACE_WORDS = {
    "", "area", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "item", "items", "left", "link",
    "links", "list", "main", "page", "post", "posts", "right", "section", "signup", "site", "slot", "top", "unit", "wrap",
    "wrapper",
}
# Tags whose text belongs to the block around them.
FLOW_TAGS = {"p", "li", "h2", "h3", "h4", "h5", "h6"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE_TAGS = {"article", "main"}
# Their names tell what a page has besides them, such as "has-sidebar".
FRAME_TAGS = ARTICLE_TAGS | {"html", "body"}
MOST = 0.5
# Pages that must share a text before it can be the template's, and links that make a list.
LEAST_PAGES = 3
LEAST_LINKS = 3
# Kinds of tokens.
PAGE, TAG, ARTICLE, TEXT = range(4)

PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|noscript)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s>/]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[a-z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An open tag of a page.

    ``path`` stands for the tags around its content; ``said`` and ``linked``
    are the sizes of the text right in it, outside links and within them.
    """

    parent: int
    tag: str
    name: str
    path: int = 0
    aside: bool = False
    said: int = 0
    linked: int = 0
    links: int = 0


def names_aside(name: str) -> bool:
    """Whether a class, id or role names a part beside the article: "share-buttons" does, "social-history" doesn't."""
    words = set(re.split(r"[^a-z]+", name))
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


def read_page(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its text in order as (place of the element, text).

    The first element stands for the page. Tags that part words give a space.
    An element that its tag or names call an aside is one with all that is in
    it, unless it holds most of the page's text: then a menu or comments merely
    gave a name to the frame around the article. Links don't count for that.
    """
    elements, pieces = [Element(0, "", "")], []
    # Places of the open elements, and how many were open when the current link began.
    opened, link = [0], 0
    for m in PIECES.finditer(page):
        text = m["text"]
        if text is not None:
            pieces.append((opened[-1], text))
            if link:
                elements[opened[-1]].linked += len(text.strip())
            else:
                elements[opened[-1]].said += len(text.strip())
            continue
        tag = (m["tag"] or "").lower()
        if tag == "a":
            link = 0 if m["end"] else len(opened)
            elements[opened[-1]].links += link > 0
        if not tag or tag in INLINE_TAGS:
            continue
        pieces.append((opened[-1], " "))
        if m["end"]:
            at = next((i for i in range(len(opened) - 1, 0, -1) if elements[opened[i]].tag == tag), None)
            if at is not None:
                del opened[at:]
                link = link if link <= at else 0
        elif tag not in EMPTY_TAGS and tag not in FLOW_TAGS and not m["rest"].endswith("/"):
            named = " ".join(a or b or c for a, b, c in NAMES.findall(m["rest"])).lower()
            aside = tag in ASIDE_TAGS or (tag == "header" and not any(elements[i].tag in ARTICLE_TAGS for i in opened))
            if not aside and tag not in FRAME_TAGS:
                aside = any(map(names_aside, named.split()))
            # Frames often name the page's topics, which differ.
            name = tag if tag in FRAME_TAGS else f"{tag} {re.sub(r'[0-9]+', '0', named)}"
            path = zlib.crc32(f"/{tag}".encode("utf-8", "replace"), elements[opened[-1]].path)
            elements.append(Element(opened[-1], tag, name, path, aside))
            opened.append(len(elements) - 1)

    held = [0 if e.tag in SILENT_TAGS else e.said for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        if elements[i].tag not in SILENT_TAGS:
            held[elements[i].parent] += held[i]
    for e, size in zip(elements[1:], held[1:]):
        e.aside = elements[e.parent].aside or (e.aside and size <= MOST * held[0])
    return elements, pieces


def token_of(path: int, said: str) -> int:
    digest = hashlib.blake2b(f"{path} {said}".encode("utf-8", "replace"), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True)


def tag_token(elements: list[Element], e: Element) -> int:
    return token_of(elements[e.parent].path, f"<{e.name}>")


def text_token(e: Element, text: str) -> int | None:
    """The token of a piece of text; None for white space and for titles, which are the article's even if they recur."""
    text = text.strip()
    return token_of(e.path, text) if text and e.tag != "h1" else None


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host and token: pages that have it once, a hash of its counts, and the text in it."""
    names = ["host", "token", "kind", "depth", "once", "vector", "size", "listed"]
    for batch in batches:
        found: dict[tuple[str, int, int, int], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for host, mark, page in zip(*(c.to_pylist() for c in batch.columns)):
            seen: dict[tuple[int, int, int], list[int]] = defaultdict(lambda: [0, 0, 0])
            elements, pieces = read_page(page)
            held = [(0, 0, 0) if e.aside else (e.said + e.linked, e.linked, e.links) for e in elements]
            depths = [0] * len(elements)
            for i in range(len(elements) - 1, 0, -1):
                up = elements[i].parent
                held[up] = tuple(a + b for a, b in zip(held[up], held[i]))
            for i, e in enumerate(elements):
                depths[i] = depths[e.parent] + (i > 0)
                if not e.aside:
                    kind = PAGE if i == 0 else ARTICLE if e.tag in ARTICLE_TAGS else TAG
                    row = seen[tag_token(elements, e) if i else 0, kind, depths[i]]
                    row[0] += 1
                    row[1] += held[i][0]
                    row[2] += held[i][1] if held[i][2] >= LEAST_LINKS else 0
            for i, text in pieces:
                token = None if elements[i].aside else text_token(elements[i], text)
                if token is not None:
                    row = seen[token, TEXT, 0]
                    row[0] += 1
                    row[1] += len(text.strip())
            for token, (count, size, listed) in seen.items():
                row = found[host, *token]
                row[0] += count == 1
                row[1] = (row[1] + (mark ^ count * MULTIPLIER) * MULTIPLIER) % (1 << 61)
                row[2] += size
                row[3] += listed
        columns = zip(*(k + tuple(v) for k, v in found.items())) if found else [[] for _ in names]
        yield pa.record_batch([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)], names)


def choose_template(tokens: pd.DataFrame) -> pd.DataFrame:
    """From the tokens that stand once on most pages of a host: its article tag, if any, and the tokens to leave out."""
    whole = tokens[tokens["kind"] == PAGE].iloc[0]
    tags, texts = tokens[tokens["kind"] != TEXT], tokens[tokens["kind"] == TEXT]
    articles = tags[(tags["kind"] == ARTICLE) & (tags["size"] >= MOST * whole["size"])].sort_values(["depth", "token"])
    article = int(articles["token"].iloc[0]) if len(articles) else None
    left_out = []
    texts = texts[texts["vector"].isin(tags["vector"])]
    # Pages that share most of their text are copies of one article.
    if texts["size"].sum() < MOST * whole["size"]:
        left_out += texts["token"].tolist()
    if article is None:
        lists = tags[(tags["kind"] == TAG) & (tags["listed"] > MOST * tags["size"]) & (tags["size"] <= MOST * whole["size"])]
        left_out += lists["token"].tolist()
    return pd.DataFrame({"host": [whole["host"]], "article": pd.array([article], "Int64"), "left_out": [left_out]})


def slot_text(page: str, article: int | None, left_out: set[int]) -> str:
    """The text of a page's article slots without markup; of all its slots if it has nothing in the host's article tag."""
    elements, pieces = read_page(page)
    inside, without, own = ([False] * len(elements) for _ in range(3))
    for i, e in enumerate(elements[1:], 1):
        token = tag_token(elements, e) if left_out or article is not None else None
        inside[i] = inside[e.parent] or (article is not None and token == article)
        without[i] = without[e.parent] or e.aside or token in left_out
    for i, text in pieces:
        own[i] = own[i] or (bool(text.strip()) and not (left_out and text_token(elements[i], text) in left_out))
    # A reference can't reach over a tag, so each piece is decoded by itself.
    kept = [(i, html.unescape(text)) for i, text in pieces if not without[i] and (own[i] or text == " ")]
    parts = [text for i, text in kept if inside[i]]
    if not any(map(str.strip, parts)):
        parts = [text for _, text in kept]
    return " ".join("".join(parts).split())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("page", "article", "left_out"))
        texts = [slot_text(page, article, set(left_out or ())) for page, article, left_out in zip(*columns)]
        yield pa.record_batch({"row": batch["row"], "text": pa.array(texts, pa.string())})


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))


def extract_main_text(pages: DataFrame, *, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns ``row`` (a struct of all columns but the html) and ``text``: the
    blocks of the article in page order, joined by one space, with character
    references decoded and white space as single spaces. It is empty for a null
    html and for pages without text of their own. Pages without a usable url count as one host.
    """
    page = F.coalesce(F.col(html_col), F.lit(""))
    others = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    hosted = pages.select(host_of(F.col(url_col)).alias("host"), page.alias("page"), F.struct(*others).alias("row"))
    mark = F.shiftrightunsigned(F.xxhash64("row"), 4)
    counted = hosted.select("host", mark.alias("mark"), "page").mapInArrow(
        count_tokens, "host string, token long, kind long, depth long, once long, vector long, size long, listed long"
    ).groupBy("host", "token", "kind", "depth").agg(
        *[F.sum(c).alias(c) for c in ("once", "size", "listed")],
        # Sums of vectors wrap around; a decimal keeps them whole.
        F.pmod(F.sum(F.col("vector").cast("decimal(20,0)")), F.lit(1 << 61)).cast("long").alias("vector"),
    ).where((F.col("kind") != TEXT) | (F.col("once") >= LEAST_PAGES))
    # Only tokens on most pages can belong to the template, and a page has few of those.
    pages_of = hosted.groupBy("host").agg(F.count("*").alias("all_pages"))
    common = counted.join(pages_of, "host").where(F.col("once") >= MOST * F.col("all_pages")).drop("all_pages")
    template = common.groupBy("host").applyInPandas(choose_template, "host string, article long, left_out array<long>")
    row = hosted.schema["row"].dataType.simpleString()
    return hosted.join(template, "host", "left").select("row", "page", "article", "left_out").mapInArrow(
        _extract, f"row {row}, text string"
    )


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    return extract_main_text(warehouse.table(spark, folder, "pages")).select(
        "row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars")
    )

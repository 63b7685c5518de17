"""Main text of web pages by rules on blocks, in two passes.

A page is cut into blocks at its block-level tags. The first pass decides what
it can from each block alone: many stop words in a long block mean text, mostly
links mean navigation. In languages without known stop words, length and few
links mean text. Blocks that are too short to tell take the label of the nearest
decided neighbour in the second pass. Tags for articles are a hint there: the
edges of an article count as text, the edges of the rest as furniture, and links
among the paragraphs of an article stay with them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import per_value

# A tag ends before the next "<" outside quotation marks, so a text of many
# tags that never close is still read once.
ATTRIBUTES = r"""(?:[^<>"']|"[^"]*+"|'[^']*+')*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|button)\b"
    rf"(?:{ATTRIBUTES}|[^<>]*+)>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][a-z0-9]*+)({ATTRIBUTES})>"
    r"|<[!?/][^<>]*+>", re.S | re.I)

BLOCK_TAGS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul").split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog head".split())
TEXT_TAGS = frozenset("article main".split())
VOID_TAGS = frozenset("area br col embed hr img input link meta source wbr".split())
SELF_CLOSING_BLOCKS = frozenset("p li dd dt td th tr option".split())

# Names in class, id and role that mark a part of the page beside its text. A
# name counts as a whole: its other words may only say what kind of box it is.
NAMES = re.compile(r"""(?i)(?<![\w-])(?:class|id|role|aria-label)\s*=\s*("[^"]*+"|'[^']*+'|[^\s"'>]++)""")
# These may hold articles of their own, such as single comments.
LIST_NAMES = frozenset("comment comments replies disqus related recommended".split())
FURNITURE_NAMES = LIST_NAMES | frozenset((
    "nav navbar navigation menu sidebar footer masthead banner ad ads advert adverts advertisement sponsor sponsored "
    "promo cookie cookies consent notice notices alert popup modal share sharing social breadcrumb breadcrumbs "
    "subscribe newsletter login signup widget pagination search").split())
BOX_NAMES = frozenset((
    "area bar block body bottom box button buttons div form item items link links list main message panel post posts "
    "primary secondary section site slot text top unit").split())

STOP_WORDS = frozenset((
    "the of and to in a is that for it was on with as be by at this from are or an not have he his they but "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er "
    "de la le et les des en un du une que est pour qui dans par sur pas au plus ne se ce il sont avec "
    "el los y las del se por con una su para al lo como más pero sus le ha o este sí").split())

LONG, VERY_SHORT = 200, 40
SENTENCE_ENDS = tuple(".!?…。！？।؟۔")
TEXT, UNSURE, FURNITURE = 1, 0, -1


@lru_cache(maxsize=4096)
def furniture_name(attributes: str) -> str:
    """The first word in a tag's names that marks it as furniture, or nothing."""
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = [word for word in re.split(r"[-_\d]+", name) if word]
            marks = [word for word in words if word in FURNITURE_NAMES]
            if marks and all(word in FURNITURE_NAMES or word in BOX_NAMES for word in words):
                return min(marks, key=lambda word: word not in LIST_NAMES)
    return ""


def blocks_of(html: str) -> list[tuple[str, int, str]]:
    """Blocks in page order: text, characters inside links, and where it stands:
    ``article``, ``page``, or ``furniture``."""
    blocks, parts = [], []
    linked = in_link = 0
    texts: list[str] = []
    # The tag whose content is furniture, how deep it and text tags are nested
    # there, and whether an article may still begin inside.
    skipped, depth, nested, wraps = "", 0, 0, False
    last = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, linked, "furniture" if skipped else "article" if texts else "page"))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text.strip())

    for token in TOKEN.finditer(html):
        add(html[last:token.start()])
        last = token.end()
        if not token[3]:
            continue
        tag, ends, attributes = token[3].lower(), bool(token[2]), token[4]
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = int(not ends)
        if tag in BLOCK_TAGS:
            close()
            in_link = 0 if ends else in_link
        if skipped and not ends and (tag == "main" or tag == "article" and wraps):
            skipped = ""
        if skipped:
            if tag == skipped and tag not in VOID_TAGS:
                depth += -1 if ends else int(tag not in SELF_CLOSING_BLOCKS)
            if tag in TEXT_TAGS:
                nested += -1 if ends else 1
            if depth <= 0 or nested < 0 or tag == "body":
                close()
                skipped = ""
            if skipped or ends:
                if nested < 0 and texts:
                    texts.pop()
                continue
        if tag in TEXT_TAGS:
            if not ends:
                texts.append(tag)
            elif texts:
                texts.pop()
        if ends or tag in VOID_TAGS or tag in TEXT_TAGS or tag in ("html", "body"):
            continue
        name = furniture_name(attributes) if attributes else ""
        if name or tag in FURNITURE_TAGS or tag == "header" and not texts:
            if tag not in BLOCK_TAGS:
                close()
            skipped, depth, nested = tag, 1, 0
            wraps = "article" not in texts and name not in LIST_NAMES and (tag == "form" or tag not in FURNITURE_TAGS)
    add(html[last:])
    close()
    return blocks


def stop_density(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)


def first_label(text: str, linked: int, density: float, known: bool) -> int:
    """What a block's own text tells; ``known`` if the page's language has stop
    words here. Otherwise size counts in bytes, as scripts that say more in a
    character take more of them."""
    if linked > 0.5 * len(text):
        return FURNITURE
    if len(text) >= VERY_SHORT and density >= 0.25 or len(text) >= LONG and density >= 0.1:
        return TEXT
    size = len(text.encode("utf-8", "replace"))
    if (not known or not density) and linked <= 0.2 * len(text) and (
            size >= LONG or not known and size >= 2 * VERY_SHORT and text.endswith(SENTENCE_ENDS)):
        return TEXT
    return UNSURE


def second_labels(labels: list[int], edge: int) -> list[int]:
    """Labels with that of the nearest decided neighbour where unsure."""
    before, distance = [], (edge, 0)
    for label in labels:
        distance = (label, 0) if label else (distance[0], distance[1] + 1)
        before.append(distance)
    final, distance = [], (edge, 0)
    for label, left in zip(reversed(labels), reversed(before)):
        distance = (label, 0) if label else (distance[0], distance[1] + 1)
        final.append(min(left, distance, key=lambda d: (d[1], -d[0]))[0])
    return final[::-1]


def main_text(html: str | None) -> str:
    """Text of the page's main part, its blocks joined by one space."""
    blocks = [b for b in blocks_of(html or "") if b[2] != "furniture"]
    densities = [stop_density(text) for text, _, _ in blocks]
    size = sum(len(text) for text, _, _ in blocks)
    known = sum(d * len(text) for d, (text, _, _) in zip(densities, blocks)) >= 0.1 * size
    kept = []
    for place, part in groupby(zip(blocks, densities), key=lambda b: b[0][2]):
        part = list(part)
        labels = [first_label(text, linked, density, known) for (text, linked, _), density in part]
        if place == "article" and TEXT in labels:
            # Links between an article's paragraphs, such as its sources, belong to it.
            labels = [label if label == TEXT else UNSURE for label in labels]
        final = second_labels(labels, TEXT if place == "article" else FURNITURE)
        kept += [text for ((text, _, _), _), label in zip(part, final) if label == TEXT]
    return " ".join(kept)


def extract_text(pages: DataFrame, *, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with their main text in the column ``into``, which is replaced if
    it exists: articles and other running text, in any language, without menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments.
    Character references are decoded. Pages without a main text, NULL and empty
    ones included, get an empty string."""
    return pages.withColumn(into, per_value(lambda: main_text, "string")(html_col))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each of the ``pages``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

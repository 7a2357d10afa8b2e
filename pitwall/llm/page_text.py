"""Main text of web pages, by wrappers inferred from pages of one host.

Pages of a host are written from a template.  Their streams of tags, with a
slot for each text, are aligned one after another: what only some pages have
becomes an optional group, what recurs side by side becomes a repeated group.
The result is a regular expression without alternatives, the host's wrapper.
Each of its places collects what the pages show there.  A place that says the
same on every page, or holds mostly links, is furniture, even if the article
stands in a container of the same kind elsewhere on the page.
"""

from __future__ import annotations

import difflib
import html
import json
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.url_filter import host_and_path
from pitwall.llm.words import prepare_python, read_table
from pitwall.session import new_run_dir

# Elements whose content is no text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button")
# Elements, and words in class, id or role, that mark furniture.
FURNITURE = {
    "head", "nav", "header", "footer", "aside", "form", "dialog", "menu",
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "cookie", "cookies", "consent", "disclaimer", "masthead", "modal", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "reply", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
ARTICLE = {"article", "main"}
# Containers nest; other blocks only end a piece of text.
CONTAINERS = {"head", "body", "div", "section", "table", "ul", "ol", "dl", "figure", "blockquote"} | {
    "nav", "header", "footer", "aside", "form", "dialog", "menu", "article", "main"}
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "tr", "td", "th", "caption", "figcaption",
    "hr", "address", "details", "summary", "title", "html", "thead", "tbody", "tfoot", "fieldset", "legend", "center"}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<silent>" + "|".join(SILENT) + r")\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Different pages that must show the same text in a place before it counts as furniture.
CONSTANT_PAGES = 3
# A place with more than this share of its characters in links is a menu.
LINK_SHARE = 0.5


class Block(NamedTuple):
    slot: str
    text: str
    # Characters of the text that lie in links, as written.
    linked: int


def read_blocks(page: str | None) -> Iterator[Block]:
    """Every text block, in page order.

    A slot is the path of containers, with their class words, and the block's
    own tag.  Unclosed and wrongly nested tags are taken as browsers do: an end
    tag closes the nearest open container of its name, or nothing.
    """
    path, leaf, held, link, linked = [], "", [], False, 0

    def flush() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield Block("/".join([*(name for name, _ in path), leaf]), text, min(linked, len(text)))

    for token in TOKEN.finditer(page or ""):
        if token["text"]:
            held.append(token["text"])
            linked += link * len(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            link = not token["end"]
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        yield from flush()
        linked = 0
        leaf = "" if token["end"] else tag
        if tag in CONTAINERS:
            leaf = ""
            if not token["end"]:
                marks = " ".join("".join(m) for m in MARKS.findall(token["rest"])).lower()
                words = [w for w in re.split(r"[^a-z]+", marks) if w in FURNITURE or w in ARTICLE]
                path.append((".".join([tag, *sorted(set(words))]), tag))
            elif any(t == tag for _, t in path):
                while path.pop()[1] != tag:
                    pass
    yield from flush()


class Place(NamedTuple):
    """One item of a wrapper, and what pages show there.

    ``item`` is a slot, or a repeated group of items in the form ``(a b)+``.
    ``low`` and ``high`` are the least and greatest checksum of its texts.
    ``pages`` has the least checksums of the different pages that fill it, no
    more than are needed to tell whether it is on enough of them.
    """

    item: str
    optional: bool
    low: int
    high: int
    pages: list[int]
    linked: int
    chars: int

    def joined(self, other: Place) -> Place:
        """Both places taken as one."""
        return Place(self.item, self.optional or other.optional, min(self.low, other.low), max(self.high, other.high),
                     sorted({*self.pages, *other.pages})[:CONSTANT_PAGES], self.linked + other.linked, self.chars + other.chars)

    def holds_text(self) -> bool:
        constant = self.low == self.high and len(self.pages) >= CONSTANT_PAGES
        return not constant and self.linked <= LINK_SHARE * self.chars


def fold(slots: list[str]) -> tuple[list[str], list[int]]:
    """Items of a page's stream, and how many blocks each one covers.

    Neighbouring copies of a group of up to four items become one repeated group.
    """
    items, sizes = [], []
    for slot in slots:
        items.append(slot)
        sizes.append(1)
        again = True
        while again:
            again = False
            for size in range(1, 5):
                last = items[-size:]
                if len(items) >= 2 * size and last == items[-2 * size:-size]:
                    start = len(items) - 2 * size
                elif len(items) > size and items[-size - 1] == repeated(last):
                    start = len(items) - size - 1
                else:
                    continue
                items[start:], sizes[start:] = [repeated(last)], [sum(sizes[start:])]
                again = True
    return items, sizes


def repeated(items: list[str]) -> str:
    return items[0] if len(items) == 1 and items[0].endswith(")+") else f"({' '.join(items)})+"


def single(item: str) -> str:
    """An item without its outer repetition, so that one copy and several can meet."""
    return item[1:-2] if item.endswith(")+") else item


def matching(wrapper: list[str], page: list[str]) -> list[tuple[str, int, int, int, int]]:
    """Stretches in which two lists of items agree or differ, as difflib's opcodes."""
    return difflib.SequenceMatcher(None, [single(i) for i in wrapper], [single(i) for i in page], autojunk=False).get_opcodes()


def align(wrapper: list[Place], page: list[Place]) -> list[Place]:
    """A wrapper that fits whatever either of two wrappers fits.

    Places that meet become one, repeated if either is; all others are optional.
    """
    out = []
    for kind, a, b, c, d in matching([p.item for p in wrapper], [p.item for p in page]):
        if kind == "equal":
            out += [x.joined(y)._replace(item=max(x.item, y.item, key=len)) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            out += [place._replace(optional=True) for place in wrapper[a:b] + page[c:d]]
    return out


def expression(wrapper: list[Place]) -> str:
    """The wrapper as a regular expression over slots."""
    return " ".join(f"({p.item})?" if p.optional else p.item for p in wrapper)


def is_article(slot: str) -> bool:
    return any(ARTICLE & set(part.split(".")) for part in slot.split("/"))


def is_furniture(slot: str) -> bool:
    return any(FURNITURE & set(part.split(".")) for part in slot.split("/"))


def page_places(page: str | None) -> list[Place]:
    """A page's own stream as a wrapper that only this page fits."""
    blocks = list(read_blocks(page))
    code = crc32((page or "").encode("utf-8", "surrogatepass"))
    places, at = [], 0
    for item, size in zip(*fold([b.slot for b in blocks])):
        part = blocks[at:at + size]
        text = crc32("\n".join(b.text for b in part).encode("utf-8", "surrogatepass"))
        places.append(Place(item, False, text, text, [code], sum(b.linked for b in part), sum(len(b.text) for b in part)))
        at += size
    return places


def article_text(page: str | None, wrapper: list[str], holds: list[bool]) -> str:
    """The text of those blocks that stand in the wrapper's text places.

    A page with an article container has its text there.  On any other page it
    is what stands outside menus, forms and the like in places that hold text;
    if nothing does, as on a site of one repeated notice, in all places.
    """
    blocks = list(read_blocks(page))
    items, sizes = fold([b.slot for b in blocks])
    text_items = [True] * len(items)
    for kind, a, b, c, d in matching(wrapper, items):
        if kind == "equal":
            text_items[c:d] = holds[a:b]
    kept = [flag for flag, size in zip(text_items, sizes) for _ in range(size)]
    open_blocks = [(b, flag) for b, flag in zip(blocks, kept) if not is_furniture(b.slot)]
    main = ([b for b, _ in open_blocks if is_article(b.slot)] or [b for b, flag in open_blocks if flag]
            or [b for b, _ in open_blocks])
    return "\n".join(b.text for b in main)


def wrappers(pages: DataFrame) -> DataFrame:
    """host, expression, and the wrapper's items with whether each holds text, from all pages (host, html).

    Pages with equal streams are joined first, so that a host brings as many
    rows as it has layouts.  Layouts are aligned in 256 shares per host, then
    the shares with each other, the most frequent first.
    """
    schema = "host string, layout string, n long, places string"

    def layouts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, str], tuple[int, list[Place]]] = {}
            for host, page in zip(batch.host, batch.html):
                places = page_places(page)
                key = host, " ".join(p.item for p in places)
                n, known = found.get(key, (0, places))
                found[key] = n + 1, [x.joined(y) for x, y in zip(known, places)] if n else places
            yield pd.DataFrame([(*key, n, json.dumps(places)) for key, (n, places) in found.items()],
                               columns=["host", "layout", "n", "places"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows.groupby("layout").n.transform("sum")
        rows = rows.assign(total=counts).sort_values(["total", "layout", "places"], ascending=[False, True, True])
        wrapper: list[Place] | None = None
        for text in rows.places:
            places = [Place(*values) for values in json.loads(text)]
            wrapper = places if wrapper is None else align(wrapper, places)
        return pd.DataFrame({"host": [rows.host.iloc[0]], "layout": [" ".join(p.item for p in wrapper)],
                             "n": [int(rows.n.sum())], "places": [json.dumps(wrapper)]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = [Place(*values) for values in json.loads(merge(rows).places.iloc[0])]
        return pd.DataFrame({"host": [rows.host.iloc[0]], "expression": [expression(wrapper)],
                             "wrapper": [json.dumps([[p.item for p in wrapper], [p.holds_text() for p in wrapper]])]})

    return (pages.mapInPandas(layouts, schema)
            .groupBy("host", F.pmod(F.xxhash64("layout"), F.lit(256)).alias("share")).applyInPandas(merge, schema)
            .groupBy("host").applyInPandas(finish, "host string, expression string, wrapper string"))


def main_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the article's text in ``out``, one line per block.

    A null or empty page has an empty text, and equal pages of a host have
    equal texts.  Pages without a host form a group of their own.  A column
    already named ``out`` is replaced.
    """
    spark = pages.sparkSession
    prepare_python(spark)
    host = host_and_path(F.col(url))[0]
    # Read back from files, the wrappers have a known size: Spark sends them to
    # all tasks if they are small, and otherwise splits hosts with many pages.
    path = new_run_dir(spark, "wrappers")
    wrappers(pages.select(host.alias("host"), F.col(page).alias("html"))).write.parquet(path)
    found = spark.read.parquet(path).select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))

    def read(html_pages: pd.Series, found_wrappers: pd.Series) -> pd.Series:
        known = {text: json.loads(text) for text in found_wrappers.unique()}
        return pd.Series([article_text(content, *known[text]) for content, text in zip(html_pages, found_wrappers)], dtype=object)

    joined = pages.withColumn("_host", host).join(found, "_host")
    return joined.withColumn(out, F.pandas_udf(read, "string")(F.col(page), F.col("_wrapper"))).drop("_host", "_wrapper")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    texts = main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

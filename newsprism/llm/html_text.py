"""Main text of web pages, with boilerplate found by comparing the pages of a host.

Markup tells the article and obvious surroundings apart. What it leaves open is decided
by the host's other pages: the word streams of a group of pages are put into one suffix
order, which shows how many of them have each run of words. These counts are added up
over the host, and runs on a clear share of its pages are taken out as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import join_summary, settled, written

#: Words in a row that must recur on other pages to count as boilerplate; a power of 2.
RUN = 8
#: Boilerplate is on this share of a host's different pages, and on so many at least: less
#: can be a quotation.
SHARE, LEAST_PAGES = 0.25, 3
#: Pages of a host that are put into one suffix order.
GROUP_PAGES = 256
_MIX = (0x1E3779B97F4A7C15, 0x3F58476D1CE4E5B9, 0x14D049BB133111EB)

#: Elements whose content is never text of the page.
SILENT = "script style noscript template svg textarea select button iframe object head title".split()
#: Elements that surround an article, and those that hold it.
AROUND = {"nav", "footer", "aside", "dialog", "menu"}
MAIN = {"article", "main"}
#: Elements that end a block of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
#: Elements that hold one piece of text. A layout mark on one names what it says, not what it is.
TEXTS = set("p h1 h2 h3 h4 h5 h6 blockquote figcaption caption pre td th dt dd".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark surroundings of an article: other content, which
#: stays apart even where it holds articles of its own, and parts of the layout, which can
#: also name a wrapper of the whole page.
OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|promo\w*|related|respond|sponsor\w*)(?:$|[\s_-])", re.I)
LAYOUT = re.compile(
    r"(?:^|[\s_-])(?:banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|menu|modal|nav\w*|newsletter|notices?|"
    r"notification|popup|search|share|sharing|sidebar|social|subscribe|widget)(?:$|[\s_-])", re.I)
#: Names that tell what an element has or allows, and what an article is filed under.
STATES = re.compile(r"(?<!\S)(?:(?:has|with)-\S+|comments?-(?:open|closed))(?!\S)", re.I)
TOPICS = re.compile(r"(?<!\S)(?:category|tag)-\S+", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<silent>" + "|".join(SILENT) + r")(?=[\s/>])[^>]*+>.*?(?:</(?P=silent)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>", re.S | re.I)


class Element(NamedTuple):
    """An open element: what it is, and the article (0: none, -1: set apart) its text counts for."""

    name: str
    parent: int
    main: bool
    around: bool
    layout: bool
    article: int


def page_blocks(html: str) -> Iterator[tuple[str, str]]:
    """The text blocks of a page in order, each ``main``, ``around`` or ``open``.

    A layout mark does not count on the page's article and on what encloses it. That is
    the article with the most running text, if no more of it stands outside all articles.
    On a page without an article, a part with a layout mark can be it.
    """
    elements = [Element("", 0, False, False, False, 0)]
    stack = [0]
    pieces: list[str] = []
    blocks: list[tuple[int, str]] = []
    at = 0

    def block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1], text))

    for tag in TAGS.finditer(html):
        pieces.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name in BLOCKS:
            block()
        if not name or name in VOID:
            continue
        inside = elements[stack[-1]]
        if tag["end"]:
            if any(name == elements[i].name for i in stack):
                if name not in BLOCKS and (inside.around or inside.layout):
                    block()
                while elements[stack.pop()].name != name:
                    pass
            continue
        other = layout = False
        if tag["more"] and name not in ("html", "body", "main"):
            named = STATES.sub("", " ".join(filter(None, (x for m in NAMES.findall(tag["more"]) for x in m))))
            if name in MAIN:
                named = TOPICS.sub("", named)
            other, layout = bool(OTHER.search(named)), bool(LAYOUT.search(named))
        around = inside.around or other or name in AROUND or name == "header" and not inside.main
        layout = not around and (layout and name not in TEXTS or name == "form")
        main = not around and (inside.main or name in MAIN)
        if (around and not inside.around) or layout or name in MAIN or (
                name in BLOCKS and name not in ("p", "li", "dt", "dd", "tr", "td", "th", "html", "body")):
            if name not in BLOCKS:
                block()
            article = -1 if around else len(elements) if name in MAIN or layout and not inside.main else -1 if layout else inside.article
            elements.append(Element(name, stack[-1], main, around, layout, article))
            stack.append(len(elements) - 1)
    pieces.append(html[at:])
    block()

    enclosing = set()
    if any(e.layout for e in elements):
        size = {e.article: (0, 0) for e in elements if e.article >= 0}
        for i, text in blocks:
            if (article := elements[i].article) >= 0:
                words = len(text.split())
                size[article] = size[article][0] + words * (words >= RUN), size[article][1] + words
        outside = size.pop(0)
        marked = [i for i in size if elements[i].main and size[i][1]]
        i = max(marked or size, key=size.get, default=0)
        if i and size[i][0] >= outside[0]:
            while i:
                enclosing.add(i)
                i = elements[i].parent
    zones: list[str] = []
    for i, e in enumerate(elements):
        hidden = e.around or e.layout and i not in enclosing or i and zones[e.parent] == "around"
        zones.append("around" if hidden else "main" if e.main else "open")
    for i, text in blocks:
        yield zones[i], text


@lru_cache(1 << 17)
def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def run_numbers(words: list[str]) -> np.ndarray:
    """A number for each run of the words, in order; equal runs have equal numbers on all machines."""
    numbers = np.fromiter(map(_number, words), np.int64, len(words))
    for step, factor in enumerate(_MIX):
        numbers = numbers[:-1 << step] * factor + numbers[1 << step:]
    return numbers


def run_pages(pages: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all different runs in the pages' blocks, and how many pages have each.

    All words are laid out in one stream, with a mark of its own after every page. The
    suffixes are ranked by their first word, then by two, four and eight words; suffixes
    of one rank begin with the same run. A block shorter than a run counts as a whole.
    """
    places: dict = {}
    stream: list[int] = []
    owners: list[int] = []
    numbers: list[np.ndarray] = []
    whole: list[bool] = []
    short: Counter[int] = Counter()
    for page, blocks in enumerate(pages):
        words = [w for block in blocks for w in block]
        stream += [places.setdefault(w, len(places)) for w in (*words, *((page, i) for i in range(RUN)))]
        owners += [page] * (len(words) + RUN)
        runs = run_numbers(words)
        numbers += [runs, np.zeros(len(words) + RUN - len(runs), np.int64)]
        whole += [True] * len(runs) + [False] * (len(words) + RUN - len(runs))
        short.update({_number(" ".join(block)) for block in blocks if len(block) < RUN})
    rank, length = np.array(stream, np.int64), 1
    while length < RUN:
        following = np.r_[rank[length:], np.zeros(length, np.int64)]
        rank = np.unique(rank * (rank.max() + 1) + following, return_inverse=True)[1]
        length *= 2
    order = np.argsort(rank, kind="stable")
    new_run = np.r_[True, np.diff(rank[order]) > 0]
    new_page = new_run | np.r_[True, np.diff(np.array(owners)[order]) > 0]
    first = np.flatnonzero(new_run)
    counts, real = np.add.reduceat(new_page.astype(np.int64), first), np.array(whole)[order[first]]
    return (np.r_[np.concatenate(numbers)[order[first]][real], np.array([*short], np.int64)],
            np.r_[counts[real], np.array([*short.values()], np.int64)])


def shared_words(pages: list[list[list[str]]], shared: np.ndarray | None = None) -> list[np.ndarray]:
    """For each block of each page, which words lie in one of the ``shared`` runs.

    Without them, those are the runs that another of the pages has too. A block shorter
    than a run counts if it is shared as a whole.
    """
    if shared is None:
        runs, counts = run_pages(pages)
        shared = runs[counts > 1]
    found = []
    for blocks in pages:
        words = [w for block in blocks for w in block]
        starts = np.flatnonzero(np.isin(run_numbers(words), shared))
        inside = np.zeros(len(words) + 1, np.int64)
        inside[starts] += 1
        inside[starts + RUN] -= 1
        covered, at = np.cumsum(inside) > 0, 0
        for block in blocks:
            found.append(np.full(len(block), _number(" ".join(block)) in shared) if len(block) < RUN
                         else covered[at:at + len(block)])
            at += len(block)
    return found


def _boilerplate(rows: DataFrame) -> DataFrame:
    """The runs (``runs``) that a clear share of the different pages of a host (``name``) have."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [list(page_blocks(page.as_py() or "")) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([_number("\n".join(text for _, text in page)) for page in pages], pa.int64()),
                 pa.array([[text for zone, text in page if zone != "main"] for page in pages], pa.list_(pa.string()))],
                names=["host", "content", "texts"])

    pages = written(rows.select("host", "html").mapInArrow(compared, "host string, content long, texts array<string>")
                    .dropDuplicates(["host", "content"]))
    hosts = settled(pages.groupBy(F.col("host").alias("name")).agg(F.count("*").alias("pages")))
    least = F.greatest(F.lit(LEAST_PAGES), F.col("pages") * SHARE)
    groups = (F.col("pages") / GROUP_PAGES + 1).cast("int")

    def counted(table: pa.Table) -> pa.Table:
        runs, counts = run_pages([[text.split() for text in texts] for texts in table.column("texts").to_pylist()])
        kept = counts >= table.column("least")[0].as_py()
        return pa.table({"host": pa.array([table.column("host")[0].as_py()] * int(kept.sum()), pa.string()),
                         "run": runs[kept], "n": counts[kept]})

    # A host's only group knows the final counts; of other groups every run is needed.
    runs = join_summary(pages, hosts, F.col("host") == F.col("name")).select(
        "host", F.pmod("content", groups).cast("int").alias("part"), "texts",
        F.when(groups == 1, least).otherwise(1).cast("double").alias("least")).groupBy("host", "part").applyInArrow(
        counted, "host string, run long, n long").groupBy("host", "run").agg(F.sum("n").alias("n"))
    return settled(join_summary(runs, hosts, F.col("host") == F.col("name")).where(F.col("n") >= least)
                   .groupBy("name").agg(F.collect_list("run").alias("runs")))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: its blocks in order, one per line.

    A page's article is kept whole, also where other pages repeat it. Blocks that markup
    does not set apart are kept beside it, but for the runs that a clear share of the
    host's different pages have. Null and empty pages have an empty text. Repeated rows
    each get a row; columns other than the three named are not read.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).withColumn(
        "host", F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    kind = rows.schema["page_id"].dataType.simpleString()

    def text_of(page: str, runs: pa.Scalar) -> str:
        blocks = list(page_blocks(page))
        if runs.is_valid and any(zone == "open" for zone, _ in blocks):
            rest = [text.split() for zone, text in blocks if zone != "main"]
            shared = iter(shared_words([rest], runs.values.to_numpy()))
            blocks = [(zone, text if zone == "main" else " ".join(w for w, s in zip(text.split(), next(shared), strict=True) if not s))
                      for zone, text in blocks]
        return "\n".join(text for zone, text in blocks if text and zone != "around")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_of(page.as_py() or "", runs) for page, runs in zip(batch.column("html"), batch.column("runs"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    found = join_summary(rows, _boilerplate(rows), F.col("host") == F.col("name"), values=F.size("runs"))
    return found.select("page_id", "url", "html", "runs").mapInArrow(
        cleaned, f"page_id {kind}, url string, text string, n_chars long")

"""Main text of web pages, with what a site repeats on its pages removed."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr img br".split())
# Elements that never hold main text, wherever they stand.
DROPPED = frozenset("head title script style noscript template iframe object svg canvas nav aside footer form button select "
                    "textarea menu dialog".split())
# Words in class, id or role that mark the same kinds of content.
DROPPED_NAMES = frozenset("ad ads advert advertisement banner sponsored promo nav navigation menu breadcrumb breadcrumbs "
                          "sidebar footer cookie cookies consent notice popup modal newsletter subscribe share social "
                          "related comment comments disqus search contentinfo complementary".split())
MAIN = frozenset(("article", "main"))
# Text elements of an article may recur (quotes, copies of an article), so they are never taken for a template.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# Parts of lists and tables recur by chance ("Salt", "Yes"); only a whole list or table can be a template.
PARTS = frozenset("li dt dd caption thead tbody tfoot tr td th".split())
# A start tag on the left ends an open element on the right, up to the given container.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
          "option": ({"option"}, {"select"})}
# A template is on so many pages of its host, and on this share of them.
MIN_PAGES = 10
MIN_SHARE = 0.25


class _Page(HTMLParser):
    """Lays the text of a page out as pieces; elements are ranges of pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []  # None stands for a block's edge
        self.open: list[list] = []  # tag, first piece, what it holds, dropped, main, holds a main element
        self.dropped: list[tuple[int, int]] = []
        self.main: list[tuple[int, int]] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.in_main = 0
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_implied({"p"}, {"button", "table", "td", "th", "object"})
        if tag in CLOSES:
            self._end_implied(*CLOSES[tag])
        if tag == "body":
            self._end_implied({"head"}, set())
        if tag in VOID:
            self.pieces.append(" " if tag in INLINE else None)
            return
        if tag not in INLINE:
            self.pieces.append(None)
        names = {w for k, v in attrs if v and k in ("class", "id", "role") for w in v.lower().replace("_", "-").split()}
        dropped = tag in DROPPED or (tag not in ("html", "body") and not DROPPED_NAMES.isdisjoint(names)) or (
            tag == "header" and not self.in_main)
        main = tag in MAIN and not dropped
        if main:
            self.in_main += 1
            for element in self.open:
                element[5] = True
        self.open.append([tag, len(self.pieces), [tag], dropped, main, main])

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif any(element[0] == tag for element in self.open):
            while self._end() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.open:
            self.open[-1][2].append(data)

    def _end_implied(self, tags: set[str], container: set[str]) -> None:
        for element in reversed(self.open):
            if element[0] in tags:
                while self._end() not in tags:
                    pass
                return
            if element[0] in container or element[4]:
                return

    def _end(self) -> str:
        tag, first, holds, dropped, main, holds_main = self.open.pop()
        span = (first, len(self.pieces))
        digest = xxhash.xxh64_intdigest("\0".join(holds)) - 2**63
        if self.open:
            self.open[-1][2].append(str(digest))
        if main:
            self.in_main -= 1
            self.main.append(span)
        if dropped:
            self.dropped.append(span)
        elif (tag not in INLINE and tag not in PARTS and tag not in ("html", "body") and not holds_main
              and not (self.in_main and tag in PROSE)):
            self.subtrees.append((digest, *span))
        if tag not in INLINE:
            self.pieces.append(None)
        return tag

    def text(self, templates: set[int]) -> str:
        keep = bytearray(len(self.pieces)) if self.main else bytearray(b"\1") * len(self.pieces)
        for a, b in self.main:
            keep[a:b] = b"\1" * (b - a)
        for a, b in [*self.dropped, *((a, b) for digest, a, b in self.subtrees if digest in templates)]:
            keep[a:b] = bytes(b - a)
        blocks: list[list[str]] = [[]]
        for piece, kept in zip(self.pieces, keep):
            if piece is None:
                blocks.append([])
            elif kept:
                blocks[-1].append(piece)
        return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def host(url: Column) -> Column:
    """Lower-case host of a URL without user name and port; "" if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text",
              min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Add the main text of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and
    scripts are left out, and so is every element subtree that recurs, with the
    same content, on ``min_pages`` or more different pages of its host and on
    ``min_share`` of them.  What a page marks as article or main text is never a
    template as a whole, nor are its paragraphs.  Items of lists and cells of tables
    are none by themselves on any page.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by an empty line.
    Null or empty pages, and pages without text, give "".  Pages without a host share one.
    Repeated rows each get their text; ``into`` must not name a column.
    """
    if into in pages.columns:
        raise ValueError(f"column {into} exists already")
    site, page, columns = "__site", "__page", pages.columns
    keyed = pages.withColumn(site, host(F.col(url))).withColumn(page, F.xxhash64(site, html))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s, p, d) for s, p, h in zip(*(c.to_pylist() for c in batch.columns))
                    for d in {d for d, _, _ in _Page(h or "").subtrees}]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.int64(), pa.int64()))],
                names=["site", "page", "subtree"])

    found = keyed.select(site, page, html).mapInArrow(subtrees, "site string, page long, subtree long").distinct()
    sizes = keyed.select(F.col(site).alias("site"), page).distinct().groupBy("site").agg(F.count("*").alias("pages"))
    templates = (found.groupBy("site", "subtree").count().where(F.col("count") >= min_pages).join(sizes, "site")
                 .where(F.col("count") >= min_share * F.col("pages")).select("site", "subtree"))
    of_page = (found.join(templates, ["site", "subtree"]).groupBy("page")
               .agg(F.collect_list("subtree").alias("__templates")).withColumnRenamed("page", page))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index
            found = [_Page(h or "").text(set(t or ())) for h, t in
                     zip(batch.column(at(html)).to_pylist(), batch.column(at("__templates")).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(at(c)) for c in columns), pa.array(found, pa.string())],
                                             names=[*columns, into])

    return keyed.join(of_page, page, "left").mapInArrow(texts, pages.withColumn(into, F.lit("")).schema)

"""Extract the main text of web pages by comparing neighbouring pages.

Pages of a host are sorted by URL path, and each is laid beside its nearest
neighbour. Lines that a longest common subsequence finds in both belong to the
site's template and are deleted. A menu, advert or footer has the same place
in the template whatever it says, so such lines are compared by the element
that holds them; lines of a marked article are the page's own and are kept,
even if the neighbour is a copy of it or quotes the same passage.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style noscript template svg math iframe object canvas audio video select textarea button".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the page's own text.
OWN = frozenset(["article", "main"])
#: Elements, and words in class, id or role, that mark parts of a template.
TEMPLATE = frozenset("nav footer aside form menu dialog".split())
TEMPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form "
    "masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)


class _Lines(HTMLParser):
    """Collects (kind, text) lines; the kind is "own", "" or the place in the
    template. Class words of the ``plain`` elements, given by their number in
    the page, mark nothing."""

    def __init__(self, plain: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.plain = plain
        self.elements = 0
        #: Elements marked by words alone that hold the first article, or are it.
        self.around: frozenset[int] | None = None
        self.open: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
        self.found: list[tuple[str, str]] = []
        self.parts: list[str] = []

    def line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.found.append((self.open[-1][1], text))

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.line()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.elements += 1
        _, kind, hidden, _ = self.open[-1]
        worded = 0
        if kind in ("", "own"):
            named = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z0-9]+", v.lower())}
            # The words of the whole page's element describe its layout.
            marked = set() if tag in ("html", "body") or self.elements in self.plain else named & TEMPLATE_WORDS
            if marked and tag not in TEMPLATE and tag != "header":
                worded = self.elements
            if marked or tag in TEMPLATE or tag == "header" and not kind:
                kind = f"{tag} {' '.join(sorted(marked))}"
            elif tag in OWN:
                kind = "own"
        self.open.append((tag, kind, hidden or tag in HIDDEN, worded))
        if tag in OWN and self.around is None:
            self.around = frozenset(number for *_, number in self.open if number)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, str]]:
    """The page's lines of text in order, each with its kind. If class words
    around the article would take it for a part of the template, and it says
    more than the unmarked rest of the page, they are passed over."""

    def parsed(plain: frozenset[int] = frozenset()) -> _Lines:
        parser = _Lines(plain)
        parser.feed(html or "")
        parser.close()
        parser.line()
        return parser

    def size(lines: list[tuple[str, str]], wanted: str) -> int:
        return sum(len(text) for kind, text in lines if kind == wanted)

    first = parsed()
    if first.around and not size(first.found, "own"):
        again = parsed(first.around).found
        if size(again, "own") > size(first.found, ""):
            return again
    return first.found


def shared_places(left: list, right: list) -> set[int]:
    """Indices in ``left`` of a longest common subsequence with ``right``."""
    places: dict = {}
    for i, value in enumerate(right):
        places.setdefault(value, []).append(i)
    ends: list[int] = []  # of the common subsequences of each length, the earliest end in right
    chains: list[tuple] = []
    for i, value in enumerate(left):
        for j in reversed(places.get(value, ())):
            length = bisect_left(ends, j)
            chain = (i, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                chains.append(chain)
            elif j < ends[length]:
                ends[length], chains[length] = j, chain
    out, chain = set(), chains[-1] if chains else None
    while chain:
        out.add(chain[0])
        chain = chain[1]
    return out


def own_text(lines: list[tuple[str, str]], neighbour: list[tuple[str, str]] | None) -> str:
    """The page's lines without those it shares with its neighbour. Parts of a
    template that the neighbour lacks are deleted as well."""
    def compared(page):
        return [(kind, "" if kind else text) for kind, text in page if kind != "own"]

    rest = iter(range(len(lines)))
    shared = shared_places(compared(lines), compared(neighbour or []))
    kept = [text for kind, text in lines if kind == "own" or next(rest) not in shared and not kind]
    return "\n\n".join(kept)


def beside_neighbours(pages: DataFrame) -> DataFrame:
    """``pages`` with ``part`` and ``halo``, in parts that hold consecutive
    pages by ``place``, each sorted. The pages before and after a part are
    added to it with ``halo`` true."""
    spark = pages.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = pages.select("place")
    # About 20 places per part reach the driver to set the bounds.
    every = max(1, places.count() // (20 * parts))
    drawn = sorted(r[0] for r in places.filter(F.pmod(F.xxhash64("place"), F.lit(every)) == 0).collect())
    bounds = sorted({drawn[i * len(drawn) // parts] for i in range(1, parts)}) if drawn else []

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, p) for p in place], dtype=np.int32)

    ends = (
        places.groupBy(part_of("place").alias("part")).agg(F.min("place").alias("first"), F.max("place").alias("last")).orderBy("part").collect()
    )
    also: dict[str, list[int]] = {}
    for left, right in zip(ends, ends[1:]):
        also.setdefault(left["last"], []).append(right["part"])
        also.setdefault(right["first"], []).append(left["part"])

    @F.pandas_udf("array<int>")
    def parts_of(place: pd.Series) -> pd.Series:
        return pd.Series([[bisect_right(bounds, p), *also.get(p, ())] for p in place], dtype=object)

    return (
        pages.select("*", F.posexplode(parts_of("place")).alias("copy", "part"))
        .withColumn("halo", F.col("copy") > 0)
        .drop("copy")
        .repartition("part")
        .sortWithinPartitions("part", "place")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Pages are sorted by host and path and cut into parts, so a host of
    any size spreads over many tasks; each part also sees the pages next to it.
    A page alone on its host, or without a URL's host, only loses marked parts
    of a template. A NULL or empty page gives an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    number = F.coalesce(F.lpad(F.col("page_id").cast("string"), 20, "0"), F.lit(""))
    ordered = beside_neighbours(
        pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"), F.concat_ws("\t", host, path, number).alias("place"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            (row.page_id, row.url, (row.part, row.host), row.path, page_lines(row.html), row.halo, row.host)
            for batch in batches
            for row in batch.itertuples(index=False)
        )
        before, this, out = None, next(rows, None), []
        while this:
            after = next(rows, None)
            if not this[5]:
                near = [x for x in (before, after) if x and this[6] and x[2] == this[2]]
                nearest = max(near, key=lambda x: len(os.path.commonprefix([x[3], this[3]])), default=None)
                text = own_text(this[4], nearest and nearest[4])
                out.append((this[0], this[1], text, len(text)))
            if len(out) == 1000 or not after:
                yield pd.DataFrame(out, columns=["page_id", "url", "text", "n_chars"])
                out = []
            before, this = this, after

    return ordered.mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(tables.pages(spark, sf_dir))

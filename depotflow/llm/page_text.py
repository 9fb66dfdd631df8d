"""Extract the main text of web pages by comparing neighbouring pages of a site.

What a page declares itself counts first: elements for menus, headers, footers, forms,
adverts, comments and the like are dropped, and where there is an ``article`` or ``main``
element, the text is looked for in such elements only.

Pages are then sorted by host and URL path, so that neighbours come from the same section and
template.  Each page's text lines are aligned with those of the two nearest neighbours by
longest common subsequence; what both share belongs to the template.  In a page without a main
element such lines go.  An ``article`` is judged as a whole, so that a story keeps the
sentences it shares with others: one that both neighbours have too is a teaser or a notice,
and goes if the page has an article of its own.  Neighbours have other paths and other lines than
the page, so neither a copy nor another capture of it takes text away.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.stored import stored
from depotflow.operators.ordering import index_within_groups

EMPTY_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr img".split()
)
MAIN_TAGS = {"article", "main"}
DROPPED_TAGS = set(
    "head title script style noscript template svg iframe object nav aside footer form button select textarea "
    "dialog menu".split()
)
SECTION_TAGS = MAIN_TAGS | DROPPED_TAGS | {"header", "section", "div", "table", "body", "html"}
DROPPED_ROLES = set("navigation banner complementary contentinfo search alert dialog menu".split())
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo|promotion|related|share|sharing|sidebar|social|"
    r"sponsor(?:ed)?|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
STEPS = (-2, -1, 1, 2)  # places of the neighbours that a page may be compared with


class _Lines(HTMLParser):
    """Collects (line, part of the page), one line per block of text.  Part 0 is outside of main elements, 1 in
    them but in no article; each article has a number of its own, with the articles inside it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._text: list[str] = []
        self._open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, dropped, part
        self._last_part = 1

    def end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        if line:
            self.lines.append((line, self._open[-1][2]))
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        if tag in EMPTY_TAGS:
            return
        _, dropped, part = self._open[-1]
        if not dropped:
            given = dict(attrs)
            role = (given.get("role") or "").lower()
            dropped = tag in DROPPED_TAGS or role in DROPPED_ROLES or "hidden" in given or tag == "header" and not part
            if tag in MAIN_TAGS or role == "main":
                if tag == "article" and part < 2:
                    self._last_part += 1
                    part = self._last_part
                part = part or 1
            elif tag not in ("html", "body"):
                dropped |= any(DROPPED_NAMES.search(given.get(name) or "") is not None for name in ("class", "id"))
        self._open.append((tag, dropped, part))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break
            if self._open[i][0] in SECTION_TAGS and tag not in SECTION_TAGS:
                break  # a stray end tag does not close the section around it

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)


def text_lines(html: str | None) -> list[tuple[str, int]]:
    """The lines of a page outside dropped elements, each with the part it stands in; only those in
    main elements if there are any."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return [line for line in parser.lines if line[1]] or parser.lines


def numbered(lines: Iterable[int]) -> list[tuple[int, int]]:
    """Each line with the number of equal lines before it, so that none occurs twice."""
    seen: Counter = Counter()
    result = []
    for line in lines:
        result.append((line, seen[line]))
        seen[line] += 1
    return result


def common_lines(page: Sequence[int], other: Sequence[int]) -> set[int]:
    """Places in ``page`` of a longest common subsequence of both lists.  The first of several equal lines is
    matched with the first one in the other list, and so on."""
    places = {line: j for j, line in enumerate(numbered(other))}
    ends: list[int] = []  # the least place in other at which a common run of each length ends
    runs: list[tuple] = []  # (place in page, the run before)
    for i, line in enumerate(numbered(page)):
        j = places.get(line)
        if j is None:
            continue
        k = bisect_left(ends, j)
        run = (i, runs[k - 1] if k else None)
        if k == len(ends):
            ends.append(j)
            runs.append(run)
        else:
            ends[k], runs[k] = j, run
    found, run = set(), runs[-1] if runs else None
    while run:
        found.add(run[0])
        run = run[1]
    return found


def lines_to_keep(parts: Sequence[int], template: set[int]) -> list[bool]:
    """Whether each line of a page is its text, by the ``parts`` that lines stand in and the places of
    those in the ``template``."""
    if not any(parts):
        return [i not in template for i in range(len(parts))]
    own = {part for i, part in enumerate(parts) if part > 1 and i not in template}
    return [part == 1 or not own or part in own for part in parts]


def parse_pages(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text lines of each page with their hashes and parts, and a digest of both if it can be compared."""
    for batch in batches:
        found = [text_lines(html) for html in batch.pop("html")]
        lines = [[line for line, _ in page] for page in found]
        parts = [[part for _, part in page] for page in found]
        hashes = [np.array([xxhash.xxh3_64_intdigest(line) for line in page], np.uint64).view(np.int64) for page in lines]
        marked = [any(page) for page in parts]
        digests = [
            xxhash.xxh3_128_hexdigest("\n".join([*page, *map(str, part * is_marked)])) if host and page else None
            for host, page, part, is_marked in zip(batch["host"], lines, parts, marked, strict=True)
        ]
        yield batch.assign(marked=marked, lines=lines, hashes=hashes, parts=parts, digest=digests)


def compare_pages(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which lines to keep of the pages that lose any.  The template is what the two neighbours with the longest
    beginnings of the path in common both have; it is empty if there is only one neighbour."""

    def keep(page: dict) -> list[bool]:
        near = [(page[f"path_{i}"], page[f"hashes_{i}"]) for i in range(len(STEPS)) if page[f"hashes_{i}"] is not None]
        near.sort(key=lambda other: -len(os.path.commonprefix([other[0], page["path"]])))
        shared = [common_lines(page["hashes"].tolist(), hashes.tolist()) for _, hashes in near[:2]]
        return lines_to_keep(page["parts"].tolist(), set.intersection(*shared) if len(shared) == 2 else set())

    for batch in batches:
        kept = batch[["host", "digest"]].assign(keep=[keep(page) for page in batch.to_dict("records")])
        yield kept[[not all(lines) for lines in kept["keep"]]]


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of
    ``pages`` (page_id, url, html).

    Each page is compared with the two nearest pages of other paths on its host that have a main element too, or
    have none either.  It keeps all lines if there are not two; copies of a page get the same text.  NULL html gives
    an empty text; a page whose URL has no host is not compared; other columns are ignored."""
    url = F.col("url")
    placed = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*([^?#]*)", 1).alias("path"),
        "html",
    )
    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, host string, path string, marked boolean"
    schema += ", lines array<string>, hashes array<long>, parts array<int>, digest string"
    parsed = stored(placed.mapInPandas(parse_pages, schema))

    # only hashes of lines are moved to the neighbours
    different = parsed.where("digest is not null").groupBy("host", "marked", "digest")
    different = different.agg(F.min(F.struct("path", "hashes", "parts")).alias("page"))
    different = stored(different.select("host", "marked", "digest", "page.*"))
    paths = different.groupBy("host", "marked", "path").agg(F.min_by("hashes", "digest").alias("hashes"))
    ordered = stored(index_within_groups(paths, ["host", "marked"], ["path"], "place"))
    compared = different.join(ordered.select("host", "marked", "path", "place"), ["host", "marked", "path"])
    for i, step in enumerate(STEPS):
        near = ordered.select(
            "host", "marked", (F.col("place") - step).alias("place"),
            F.col("path").alias(f"path_{i}"), F.col("hashes").alias(f"hashes_{i}"),
        )
        compared = compared.join(near, ["host", "marked", "place"], "left")
    changed = stored(compared.mapInPandas(compare_pages, "host string, digest string, keep array<boolean>"))

    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, i: F.get("keep", i)))
    rows = parsed.select("page_id", "url", "host", "digest", "lines").join(changed, ["host", "digest"], "left")
    rows = rows.select("page_id", "url", F.array_join(kept, " ").alias("text"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))

"""Hyperlinks of stored web pages, extracted by an HTML parser in Python workers.

Markup inside comments and script content is not an element, character
references are decoded, and an element's text includes nested elements.
Pages are parsed in Arrow batches with ``mapInPandas``; the parser is the
standard library's, one page at a time, so no page is ever combined with
another.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Python workers receive this module's code by value, so they need only the
# standard library and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_SCHEMA = StructType([
    StructField("page_id", LongType(), False),
    StructField("pos", IntegerType(), False),
    StructField("href", StringType(), True),
    StructField("text", StringType(), True),
    StructField("url", StringType(), True),
])


def resolved(base: str, href: str) -> str | None:
    """The absolute address, or None if the link's own address is malformed."""
    try:
        return urljoin(base, href)
    except ValueError:
        return None


class _LinkCollector(HTMLParser):
    """Collects ``<a href>`` elements in document order with their full text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.links: list[list] = []
        self._open: list[int | None] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        # Links do not nest: a link that was never closed ends where the next one starts.
        self._open.clear()
        href = next((v for k, v in attrs if k == "href"), False)
        if href is False:
            self._open.append(None)
            return
        self.links.append([href if href is not None else "", []])
        self._open.append(len(self.links) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "a":
            self._open.pop()

    def handle_endtag(self, tag):
        if tag == "a" and self._open:
            self._open.pop()

    def handle_data(self, data):
        for idx in self._open:
            if idx is not None:
                self.links[idx][1].append(data)


def page_links(html: str, base: str) -> list[tuple[int, str, str, str]]:
    """(pos, href, text, url) of every ``<a href>`` of one page."""
    parser = _LinkCollector()
    parser.feed(html or "")
    parser.close()
    return [(pos, href, "".join(parts).strip(), resolved(base, href))
            for pos, (href, parts) in enumerate(parser.links)]


def extract_links(pages: DataFrame, base: str) -> DataFrame:
    """One row per hyperlink: ``page_id, pos, href, text, url`` (resolved against ``base``)."""

    def parse(batches):
        for batch in batches:
            rows = [(pid, *link) for pid, html in zip(batch["page_id"], batch["html"])
                    for link in page_links(html, base)]
            yield pd.DataFrame(rows, columns=["page_id", "pos", "href", "text", "url"]).astype(
                {"page_id": "int64", "pos": "int32"})

    return pages.select("page_id", "html").mapInPandas(parse, LINK_SCHEMA)

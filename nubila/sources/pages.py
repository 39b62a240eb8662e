"""Fetched station pages: the paragraph texts of the observation block.

A station page shows its readings as ``<p>`` elements inside the element
whose id is ``tempoinatto-dati``.  Extraction runs in ``mapInPandas`` with
the standard library's HTML parser; everything after it (integer parsing,
the visibility slice, upper-casing) is done with Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nubila.shipping import ship_package

BLOCK_ID = "tempoinatto-dati"

# Elements that never have an end tag.
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}


# Elements whose start ends an open paragraph.
_ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}


class _BlockParagraphs(HTMLParser):
    """Collects the text of every ``p`` inside the first element with the block id."""

    def __init__(self, block_id: str):
        super().__init__(convert_charrefs=True)
        self.block_id = block_id
        self.found = False
        self.done = False
        # Open elements from the block inwards: tag and, for a paragraph, its number.
        self.open: list[tuple[str, int | None]] = []
        self.texts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if not self.found:
            if any(name == "id" and value == self.block_id for name, value in attrs):
                self.found = True
                self.done = tag in _VOID
                self.open.append((tag, None))
            return
        if tag in _ENDS_PARAGRAPH:  # such an element cannot stand inside a paragraph
            self._close("p")
        if tag == "p":
            self.open.append((tag, len(self.texts)))
            self.texts.append("")
        elif tag not in _VOID:
            self.open.append((tag, None))

    def _close(self, tag: str) -> None:
        """Ends the innermost open element of that name with all it holds; a stray end tag does nothing."""
        for i in reversed(range(len(self.open))):
            if self.open[i][0] == tag:
                if i or tag != "p":
                    del self.open[i:]
                return

    def handle_startendtag(self, tag, attrs):
        if self.done:
            return
        if not self.found:
            if any(name == "id" and value == self.block_id for name, value in attrs):
                self.found = True
                self.done = True
            return
        if tag == "p":
            self.texts.append("")

    def handle_endtag(self, tag):
        if not self.found or self.done or tag in _VOID:
            return
        self._close(tag)
        self.done = not self.open

    def handle_data(self, data):
        if self.found and not self.done:
            for _, index in self.open:
                if index is not None:
                    self.texts[index] += data


def block_paragraphs(html: str | None, block_id: str = BLOCK_ID) -> tuple[bool, list[str]]:
    """``(found, texts)`` for one page."""
    parser = _BlockParagraphs(block_id)
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:
        pass
    if not parser.found:
        return False, []
    return True, parser.texts


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, texts = [], []
        for html in batch["html"]:
            f, t = block_paragraphs(html)
            found.append(f)
            texts.append(t)
        out = batch.drop(columns=["html"])
        out["found"] = found
        out["texts"] = texts
        yield out


def extract_station_pages(pages: DataFrame) -> DataFrame:
    """``page_id, City, fetched_at, found, texts`` for every page fetched with status 200."""
    ship_package(pages.sparkSession)
    ok = pages.where(F.col("http_status") == 200).select("page_id", "City", "fetched_at", "html")
    return ok.mapInPandas(
        _extract,
        "page_id bigint, City string, fetched_at timestamp, found boolean, texts array<string>",
    )

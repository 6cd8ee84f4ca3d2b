"""Ratings read from stored match-analysis pages.

The pages are ordinary, not well-formed HTML, so XPath over XML does not
apply. Each partition of pages is parsed with the standard library's
tolerant HTML tokenizer inside `mapInPandas` (Arrow batches; the html column is
never shuffled). Only small rows leave the parser.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.select import pick_latest
from touchline.session import ship_package

BLOCK_ID = "mod_team_analysis"
_CELLS = ("td", "th")


class _RatingBlockParser(HTMLParser):
    """Finds the element with id BLOCK_ID, its first table, that table's second
    row, and the text of the span in the row's first and third cells.

    Tolerates unclosed cells and rows (a new cell or row closes the previous
    one) and missing tbody; script and style content is text, not markup.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.block_tag: str | None = None
        self.block_depth = 0
        self.done = False
        self.table_depth = 0
        self.row = 0
        self.cell = 0
        self.span_depth = 0
        self.span_text: list[str] | None = None
        self.values: dict[int, str] = {}

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.block_tag is None:
            if dict(attrs).get("id") == BLOCK_ID:
                self.block_tag, self.block_depth = tag, 1
            return
        if tag == self.block_tag and self.table_depth == 0:
            self.block_depth += 1
        if tag == "table":
            self.table_depth += 1
            return
        if self.table_depth != 1:
            if self.span_depth:
                self.span_depth += tag == "span"
            return
        if tag == "tr":
            self._close_span()
            if self.row == 2:
                self.done = True
                return
            self.row += 1
            self.cell = 0
        elif tag in _CELLS and self.row == 2:
            self._close_span()
            self.cell += 1
        elif tag == "span" and self.row == 2 and self.cell in (1, 3):
            if self.span_text is None and self.cell not in self.values:
                self.span_text, self.span_depth = [], 1
            elif self.span_depth:
                self.span_depth += 1

    def handle_endtag(self, tag):
        if self.done or self.block_tag is None:
            return
        if tag == "span" and self.span_depth:
            self.span_depth -= 1
            if self.span_depth == 0:
                self._close_span()
            return
        if tag == "table" and self.table_depth:
            self.table_depth -= 1
            if self.table_depth == 0:
                self._close_span()
                self.done = True
            return
        if tag == self.block_tag and self.table_depth == 0:
            self.block_depth -= 1
            if self.block_depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.span_text is not None and not self.done:
            self.span_text.append(data)

    def _close_span(self):
        if self.span_text is not None:
            self.values[self.cell] = "".join(self.span_text).strip()
            self.span_text, self.span_depth = None, 0


def read_ratings(html: str | None) -> tuple[str | None, str | None]:
    """(home, away) rating text shown on one page; None where absent."""
    if html is None:
        return None, None
    parser = _RatingBlockParser()
    try:
        parser.feed(html)
        parser.close()
    except Exception:  # malformed beyond what the tokenizer tolerates
        pass
    parser._close_span()
    return parser.values.get(1), parser.values.get(3)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pairs = [read_ratings(h) for h in pdf["html"]]
        yield pd.DataFrame({
            "page_id": pdf["page_id"],
            "url": pdf["url"],
            "fetched_at": pdf["fetched_at"],
            "Home_ELO": [p[0] for p in pairs],
            "Away_ELO": [p[1] for p in pairs],
        })


PAGE_RATING_SCHEMA = "page_id bigint, url string, fetched_at timestamp, Home_ELO string, Away_ELO string"


def extract_page_ratings(pages: DataFrame) -> DataFrame:
    """Home and away rating text of every stored page (one row per page)."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "fetched_at", "html").mapInPandas(_extract, PAGE_RATING_SCHEMA)


def rating_page_urls(match_info: DataFrame, base_url: str) -> DataFrame:
    """Absolute page URL of every distinct match link."""
    links = match_info.select("Link").distinct()
    return links.select("Link", F.concat(F.lit(base_url), F.col("Link")).alias("Url"))


def scraped_ratings(match_info: DataFrame, pages: DataFrame, base_url: str) -> DataFrame:
    """Per distinct match link: page URL and the ratings of its latest stored page.

    Pages are parsed where they lie; only the small extracted rows are
    shuffled to keep the latest fetch per URL (ties by greatest page_id).
    """
    extracted = extract_page_ratings(pages)
    latest = pick_latest(extracted, ["url"], ["fetched_at", "page_id"])
    urls = rating_page_urls(match_info, base_url)
    latest = latest.withColumnRenamed("url", "_page_url")
    joined = urls.join(latest, F.col("Url") == F.col("_page_url"), "left")
    return joined.select("Link", "Url", "Home_ELO", "Away_ELO")

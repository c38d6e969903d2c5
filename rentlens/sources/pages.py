"""Extractors over stored web pages.

Each extractor runs ``mapInArrow`` over ``(keys..., html)`` rows: Spark
splits the page table into Arrow batches and every task parses its own
pages, so parsing scales with the number of executors.  Only the columns a
parser needs cross into Python; ordering, numbering and joins happen in
Spark afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.functions.html import Element, parse_html, tag_is, with_class

# Message blocks of a post, in the order the collector tries them.
MESSAGE_BLOCKS = [
    ("data-ad-comet-preview", "message"),
    ("data-ad-preview", "message"),
    ("data-ad-rendering-role", "story_message"),
]


# Pages that a task holds as Python objects at a time.
PAGES_AT_ONCE = 64


def parse_in_slices(batches: Iterable[pa.RecordBatch], parse: Callable[[dict], Iterable[dict]], schema: pa.Schema):
    """The rows that ``parse`` makes of each page, a few pages at a time.

    An Arrow batch can hold thousands of pages; as Python objects they would
    take many times its memory.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = [row for page in batch.slice(start, PAGES_AT_ONCE).to_pylist() for row in parse(page)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _parse_pages(pages: DataFrame, parse: Callable[[dict], Iterable[dict]], schema: pa.Schema) -> DataFrame:
    return pages.mapInArrow(lambda batches: parse_in_slices(batches, parse, schema),
                            from_arrow_schema(schema, prefer_timestamp_ntz=True))


def _attr_is(name: str, value: str):
    return lambda e: e.tag == "div" and e.attrs.get(name) == value


def _link_with(fragment: str):
    return lambda e: e.tag == "a" and e.get("role") == "link" and fragment in (e.get("href") or "")


def message_text(scope: Element) -> str:
    """Text of the first non-empty message block, else ''."""
    for name, value in MESSAGE_BLOCKS:
        block = scope.find(_attr_is(name, value))
        if block is not None:
            text = block.text()
            if text:
                return text
    return ""


# --- feed snapshots -----------------------------------------------------------

ARTICLE_FIELDS = ["post_id", "author", "shared_author", "date_label", "content", "post_link"]


def parse_articles(html: str | None) -> list[dict]:
    """One dict per div[role=article], in document order."""
    root = parse_html(html)
    rows = []
    for article in root.find_all(tag_is("div", role="article")):
        profiles = article.find_all(_attr_is("data-ad-rendering-role", "profile_name"))
        author = "Unknown"
        if profiles:
            link = profiles[0].find(_link_with("/groups/"))
            if link is not None:
                author = link.text()
        post = article.find(_link_with("/posts/"))
        rows.append({
            "post_id": article.get("aria-describedby"),
            "author": author,
            "shared_author": profiles[1].text() if len(profiles) >= 2 else None,
            "date_label": post.get("aria-label") if post is not None else None,
            "content": message_text(article),
            "post_link": post.get("href") if post is not None else None,
        })
    return rows


ARTICLE_SCHEMA = pa.schema([
    ("run_id", pa.string()), ("group_id", pa.string()), ("snapshot_no", pa.int32()), ("captured_at", pa.timestamp("us")),
    ("pos", pa.int32()), ("n_articles", pa.int32()), *[(name, pa.string()) for name in ARTICLE_FIELDS]])


def _article_rows(page: dict) -> list[dict]:
    articles = parse_articles(page.pop("html"))
    base = {**page, "n_articles": len(articles)}
    # A page-level row (pos null) records the article count, so pages
    # without articles are still seen downstream.
    return [base, *({**base, "pos": i, **a} for i, a in enumerate(articles))]


def feed_articles(feed_pages: DataFrame) -> DataFrame:
    """Page rows (``pos`` null) and article rows of each feed snapshot."""
    return _parse_pages(feed_pages.select("run_id", "group_id", "snapshot_no", "captured_at", "html"),
                        _article_rows, ARTICLE_SCHEMA)


# --- permalink pages ------------------------------------------------------------

MEDIA_SCHEMA = pa.schema([("url", pa.string()), ("has_dialog", pa.bool_()), ("content", pa.string()),
                          ("image_srcs", pa.list_(pa.string()))])


def parse_post_media(html: str | None) -> dict:
    root = parse_html(html)
    dialog = root.find(tag_is("div", role="dialog"))
    if dialog is None:
        return {"has_dialog": False, "content": None, "image_srcs": None}
    srcs = [img.attrs["src"] for img in dialog.find_all(lambda e: e.tag == "img") if "src" in img.attrs]
    return {"has_dialog": True, "content": message_text(dialog), "image_srcs": srcs}


def post_media(post_pages: DataFrame) -> DataFrame:
    return _parse_pages(post_pages.select("url", "html"),
                        lambda page: [{"url": page["url"], **parse_post_media(page["html"])}], MEDIA_SCHEMA)


# --- portal search pages ----------------------------------------------------------

SEARCH_SCHEMA = pa.schema([
    ("start_url", pa.string()), ("page_no", pa.int32()), ("page_url", pa.string()), ("card_no", pa.int32()),
    ("url", pa.string()), ("next_text", pa.string()), ("next_url", pa.string())])


def parse_search_page(html: str | None) -> tuple[list[str | None], str | None, str | None]:
    """Card links in order, and the text and href of the last pagination link."""
    root = parse_html(html)
    cards = []
    for card in root.find_all(with_class("div", "padding_topic")):
        link = card.find(with_class("a", "image-ratio-4-3"))
        cards.append(link.get("href") if link is not None else None)
    last = None
    for ul in root.find_all(with_class("ul", "pagination")):
        for a in ul.find_all(with_class("a", "loading_page")):
            last = a
    if last is None:
        return cards, None, None
    return cards, last.text(), last.get("href")


def _search_rows(page: dict) -> list[dict]:
    cards, next_text, next_url = parse_search_page(page["html"])
    base = {"start_url": page["start_url"], "page_no": page["page_no"], "page_url": page["url"],
            "next_text": next_text, "next_url": next_url}
    # card_no null marks the page itself, so pages without cards still count.
    return [base, *({**base, "card_no": i, "url": url} for i, url in enumerate(cards))]


def search_page_rows(search_pages: DataFrame) -> DataFrame:
    """Page rows (``card_no`` null) and card rows of each stored search page."""
    return _parse_pages(search_pages.select("start_url", "page_no", "url", "html"), _search_rows, SEARCH_SCHEMA)


# --- listing detail pages -----------------------------------------------------------

LISTING_FIELDS = ["title", "owner", "content", "condo_name", "price_text", "properties", "onclick", "error"]
LISTING_SCHEMA = pa.schema([
    ("url", pa.string()), ("fetched_at", pa.timestamp("us")),
    *[(name, pa.list_(pa.string()) if name == "properties" else pa.string()) for name in LISTING_FIELDS]])


def _text_or_none(e: Element | None) -> str | None:
    return e.text() if e is not None else None


def parse_listing(html: str | None) -> dict:
    root = parse_html(html)
    star = root.find(with_class("div", "box-star-detail"))
    scope = root.find(with_class("div", "main-detail-content"))
    if scope is None:
        return {**{k: None for k in LISTING_FIELDS}, "error": "no_detail"}
    price_box = scope.find(with_class("div", "price-detail"))
    row = scope.find(with_class("div", "detail-row"))
    props = []
    if row is not None:
        props = [s.text().replace("\n", "").replace(" ", "")
                 for s in row.find_all(with_class("span", "detail-property-list-text"))]
    return {
        "title": _text_or_none(scope.find(with_class("h1", "show-title"))),
        "owner": _text_or_none(scope.find(lambda e: e.tag == "label")),
        "content": _text_or_none(scope.find(with_class("p", "wordwrap"))),
        "condo_name": _text_or_none(scope.find(with_class("span", "text_project_detail_green"))),
        "price_text": _text_or_none(price_box.find(lambda e: e.tag == "b")) if price_box is not None else None,
        "properties": props,
        "onclick": star.get("onclick") if star is not None else None,
        "error": None,
    }


def listing_details(detail_pages: DataFrame) -> DataFrame:
    return _parse_pages(detail_pages.select("url", "fetched_at", "html"),
                        lambda page: [{**page, **parse_listing(page["html"])}], LISTING_SCHEMA)


# --- member profile pages --------------------------------------------------------------

def parse_profile_text(html: str | None) -> str | None:
    return _text_or_none(parse_html(html).find(with_class("div", "text-body-info-profile")))


PROFILE_SCHEMA = pa.schema([("url", pa.string()), ("profile_text", pa.string())])


def profile_texts(profile_pages: DataFrame) -> DataFrame:
    parsed = _parse_pages(profile_pages.select("url", "html"),
                          lambda page: [{"url": page["url"], "profile_text": parse_profile_text(page["html"])}],
                          PROFILE_SCHEMA)
    return parsed.select(
        F.nullif(F.regexp_extract("url", r"/profile/([0-9]+)/", 1), F.lit("")).alias("profile_id"),
        "profile_text")

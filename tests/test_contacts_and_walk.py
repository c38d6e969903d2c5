"""Contact ids on made-up texts, and the next-page walk against a plain loop over stored pages.

The phone numbers and chat ids below are made up for the test.
"""

from __future__ import annotations

import pytest

from rentlens.plans import listings, offers
from rentlens.sources.pages import parse_search_page
from rentlens.sources.tables import read_table
from tests.conftest import data_root


def test_contact_ids(spark):
    rows = [("post", "a", "โทร 081-234-5678 หรือ Line: @Room_12 ค่ะ"),
            ("post", "b", "call +66 81 234 5678 / 02 123 4567, line id : abc.def"),
            ("post", "c", "ไลน์: somchai99 โทร ๐๘๑๒๓๔๕๖๗๘"),
            ("listing", "d", "no contact here 12345678901234"),
            ("listing", "e", None)]
    df = spark.createDataFrame(rows, "source string, record_key string, text string")
    got = {r["record_key"]: (r["phone"], r["line_id"], list(r["phones"]), list(r["line_ids"]))
           for r in offers.contact_ids(df).collect()}
    assert got == {"a": ("0812345678", "@room_12", ["0812345678"], ["@room_12"]),
                   "b": ("0812345678", "abc.def", ["0812345678", "021234567"], ["abc.def"]),
                   "c": ("0812345678", "somchai99", ["0812345678"], ["somchai99"])}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_walk_against_loop(spark, scale):
    base = str(data_root() / scale)
    stored = read_table(spark, base, "search_pages", ["start_url", "page_no", "url", "html"]).collect()
    pages = {}
    for r in stored:
        _, text, href = parse_search_page(r["html"])
        pages.setdefault(r["start_url"], []).append((r["page_no"], r["url"], text, href))
    expected = []
    for start, plist in pages.items():
        by_url = {}
        for page_no, url, _, _ in sorted(plist):
            by_url.setdefault(url, page_no)
        info = {p[0]: p for p in plist}
        current = by_url.get(start)
        seen = set()
        hop = 1
        while current is not None and current not in seen and hop <= 50:
            seen.add(current)
            page_no, url, text, href = info[current]
            expected.append((start, hop, url, page_no))
            current = by_url.get(href) if text == " Next ›" else None
            hop += 1
    got = sorted(tuple(r) for r in listings.follow_next_pages(spark, base).collect())
    assert got == sorted(expected)

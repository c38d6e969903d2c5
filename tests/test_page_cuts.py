"""Text at the end of a truncated page, and chat ids among words that only look like them."""

from __future__ import annotations

import pytest

from rentlens.functions.html import parse_html
from rentlens.plans.offers import contact_ids


@pytest.mark.parametrize(("html", "text"), [
    ("<p>A long text about R&D", "A long text about R&D"),
    ("<p>fish &amp", "fish &"),
    ("<p>fish &am", "fish &am"),
    ("<p>whole <b>part</b> end <a hre", "whole part end "),
    ("<p>R&D <a hre", "R&D "),
])
def test_text_up_to_the_cut(html, text):
    def all_text(node):
        return "".join(c if isinstance(c, str) else all_text(c) for c in node.children)

    assert all_text(parse_html(html)) == text


def test_chat_ids(spark):
    # Invented offers and ids.
    texts = ["Condo near BTS Green Line station, book online today", "Line: room.owner1", "line id roomy99",
             "LINE @condo_bkk", "ไลน์: abc123", "our line ideal for you", None]
    rows = spark.createDataFrame([("post", str(i), t) for i, t in enumerate(texts)], "source string, record_key string, text string")
    assert {r["record_key"]: r["line_id"] for r in contact_ids(rows).collect()} == {
        "1": "room.owner1", "2": "roomy99", "3": "@condo_bkk", "4": "abc123"}

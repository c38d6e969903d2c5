"""Listing screening order, prices, the owner-volume split, page limits and the next-page walk.

Listings, owners, profiles and pages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rentlens.operators import listings as L
from rentlens.plans.listings import walk_next_pages
from rentlens.sources.lexicon import LexiconRules

RULES = LexiconRules.of_lists(
    agent_name=["broker 1"], name_fragment=["prime estate"], owner_phrase=["owner post"],
    agent_phrase=["commission"], profile_phrase=["building"], welcome_short=["co agent welcome"])

LISTING = "url string, title string, owner string, content string, onclick string"


def test_screen_order(spark):
    listings = spark.createDataFrame([
        ("u1", "owner post", "Broker 1", "commission", "gotoReviewpage('1')"),
        ("u2", "Owner Post", "Broker 1", "nice", None),
        ("u3", "Condo", "Ann", "Commission applies", None),
        ("u4", "Condo", "Ann", "Owner post, no commission", "gotoReviewpage('1')"),
        ("u5", "Condo", "Ann", "nice", "gotoReviewpage('2')"),
        ("u6", "Condo", "Ann", "nice", "gotoReviewpage('3')"),
        ("u7", "Condo", "The PrimeEstate", "nice", None),
    ], LISTING)
    profiles = spark.createDataFrame([("1", "Building manager"), ("2", ""), ("3", None)],
                                     "profile_id string, profile_text string")
    got = {r["url"]: (r["reason"], r["keep"]) for r in L.screen(listings, profiles, RULES).collect()}
    assert got == {"u1": ("owner_title", True), "u2": ("name", False), "u3": ("content", False),
                   "u4": ("profile", False), "u5": ("clean", True), "u6": ("clean", True), "u7": ("name", False)}


def test_prices(spark):
    df = spark.createDataFrame([("฿12,000/ด.",), ("1.5",), ("9,000-12,000",), ("ask",), (None,), ("๑๒,๐๐๐",)],
                               "p string")
    got = [tuple(r) for r in df.select(L.clean_price(F.col("p")).alias("c"))
           .select("c", L.price_value(F.col("c"))).collect()]
    assert got == [("12000", 12000), ("15", 15), ("9000-12000", None), ("", None), (None, None),
                   ("๑๒๐๐๐", 12000)]


def test_record_positions(spark):
    df = spark.createDataFrame([("u", dt.datetime(2024, 3, 5, 10), ["28sqm", "5", "1"], "1,000")],
                               "url string, fetched_at timestamp_ntz, properties array<string>, price_text string")
    r = L.rental_record(df).first()
    assert (r["date"], r["area"], r["floor"], r["bedroom"], r["bathroom"], r["price"]) == \
        ("05/03/2024", "28sqm", "5", "1", None, "1000")


def test_owner_volume(spark):
    rows = [("a", f"u{i}") for i in range(3)] + [("b", f"v{i}") for i in range(4)] + [(None, "w")]
    df = spark.createDataFrame(rows, "owner string, url string")
    got = {(r["owner"], r["likely_agent"]) for r in L.split_by_owner_volume(df).collect()}
    assert got == {("a", False), ("b", True), (None, None)}


def test_page_limits(spark):
    pages = spark.createDataFrame([
        ("s1", 1, " Next ›"), ("s1", 2, "Next ›"), ("s1", 3, " Next ›"),
        ("s2", 1, " Next ›"), ("s2", 3, None),
        ("s3", 1, " Next ›"), ("s3", 70, " Next ›"),
    ], "start_url string, page_no int, next_text string")
    got = {r[0]: r[1] for r in L.page_limits(pages).collect()}
    assert got == {"s1": 2, "s2": 3, "s3": 50}


def test_next_page_walk(spark):
    nxt = " Next ›"
    pages = spark.createDataFrame([
        # s1: 1 -> 2 -> 3 -> back to 2 (already visited).
        ("s1", 1, "s1", nxt, "p2"), ("s1", 2, "p2", nxt, "p3"), ("s1", 3, "p3", nxt, "p2"),
        # s2: 1 -> missing page.
        ("s2", 1, "s2", nxt, "gone"),
        # s3: no stored first page.
        ("s3", 2, "q2", nxt, "q3"),
        # s4: a long chain, cut at hop 50.
    ] + [("s4", i, "s4" if i == 1 else f"r{i}", nxt, f"r{i + 1}") for i in range(1, 61)],
        "start_url string, page_no int, page_url string, next_text string, next_url string")
    got = sorted((r[0], r[1], r[3]) for r in walk_next_pages(pages).collect())
    s1 = [x for x in got if x[0] == "s1"]
    assert s1 == [("s1", 1, 1), ("s1", 2, 2), ("s1", 3, 3)]
    assert [x for x in got if x[0] == "s2"] == [("s2", 1, 1)]
    assert not [x for x in got if x[0] == "s3"]
    s4 = [x for x in got if x[0] == "s4"]
    assert len(s4) == 50 and s4[-1] == ("s4", 50, 50)

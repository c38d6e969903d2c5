"""Thousands of terms are matched like a few, compared with plain Python.

Terms and texts are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlens.operators.matching import with_agent_name_flag, with_post_status
from rentlens.plans.rules import term_hits
from rentlens.sources.lexicon import LexiconRules

RULES = LexiconRules.of_lists(
    agent_name=[f"name {i}" for i in range(6000)], name_fragment=[f"hom es{i}x" for i in range(6000)],
    owner_phrase=[f"owner \"{i}\"" for i in range(6000)], agent_phrase=[f"ค่าคอม {i}." for i in range(6000)],
    welcome=["welcome agent"])
NAMES = ["Name 5999", "name 6000", "The Homes 5998X", "homes6000x", "", None]
TEXTS = ["an OWNER-\"5999\" offer", "ค่าคอม-5999.", "ค่าคอม 6000.", "owner \"7\" ค่าคอม 7.", "Welcome-Agent", "", None]


def status(text):
    text = (text or "").replace("-", " ").lower()
    for label, kind in (("agent", "welcome"), ("owner", "owner_phrase"), ("agent", "agent_phrase")):
        if any(t in text for t in RULES.of(kind)):
            return label
    return "not sure"


def listed(name):
    key = (name or "").replace(" ", "").lower()
    return (name or "").lower() in RULES.of("agent_name") or any(
        t.replace(" ", "") in key for t in RULES.of("name_fragment"))


def test_flags(spark):
    rows = with_agent_name_flag(spark.createDataFrame([(n,) for n in NAMES], "author string"), RULES, "hit", ["author"])
    assert {r["author"]: r["hit"] for r in rows.collect()} == {n: listed(n) for n in NAMES}
    rows = with_post_status(spark.createDataFrame([(t,) for t in TEXTS], "content string"), RULES)
    assert {r["content"]: r["_phrase_status"] for r in rows.collect()} == {t: status(t) for t in TEXTS}


def test_hits_count_repeated_posts_once(spark):
    posts = [("r", "g", 1, "Name 5", "name 5", None), ("r", "g", 1, "Name 5", "name 5", None),
             ("r", "g", 2, "Homes 5x", None, "ค่าคอม 5." + " " * 150), ("r", "g", 3, "name 5", None, "ค่าคอม 5.")]
    posts = spark.createDataFrame(posts, "run_id string, group_id string, seq int, author string, "
                                         "shared_author string, content string")
    listings = spark.createDataFrame([("name 5", "owner \"5\"")], "owner string, content string")
    profiles = spark.createDataFrame([("text",)], "profile_text string")
    hits = term_hits(posts, listings, profiles, RULES)
    assert hits.count() == 24001
    assert {tuple(r) for r in hits.where(F.col("post_hits") + F.col("listing_hits") > 0).collect()} == {
        ("agent_name", "name 5", 2, 1), ("name_fragment", "hom es5x", 1, 0),
        ("agent_phrase", "ค่าคอม 5.", 1, 0), ("owner_phrase", "owner \"5\"", 0, 1)}

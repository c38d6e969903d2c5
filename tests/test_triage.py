"""Seeker / renter split and the owner / agent phrase rules.

Post texts below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlens.operators import posts as P
from rentlens.operators.matching import agent_flag_of, agent_flag_tests, with_rule_flags
from rentlens.sources.lexicon import LexiconRules

RULES = LexiconRules.of_lists(
    owner_phrase=["owner post", "เจ้าของปล่อยเอง", "owner-post"], agent_phrase=["commission"],
    profile_phrase=["building"],
    welcome=["welcome agent", "agent welcome", "welcome co agent", "welcome, agent"],
    welcome_short=["co agent welcome"])

PAD = "ก" * 200


def status_of(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    return [(r["segment"], r["status"]) for r in P.triage(df, RULES).collect()]


def test_length_boundary_counts_code_points(spark):
    thai_150 = "กิ" * 75  # 150 code points, 75 visible letters with a vowel mark
    got = status_of(spark, [None, "", "a" * 150, "a" * 151, thai_150, thai_150 + "x"])
    assert [g[0] for g in got] == ["seeker", "seeker", "seeker", "renter", "seeker", "renter"]
    assert [g[1] for g in got[:3]] == [None, None, None]


def test_status_rules(spark):
    got = status_of(spark, [
        "Owner post, Co-Agent Welcome " + PAD,
        "OWNER-POST, no commission " + PAD,
        "Commission applies " + PAD,
        "Nice view " + PAD,
        "Welcome agent " + PAD,
    ])
    assert [g[1] for g in got] == ["agent", "owner", "agent", "not sure", "agent"]


def test_portal_flag_uses_short_welcome(spark):
    df = spark.createDataFrame([("Welcome agent",), ("co-agent welcome",), ("owner post building",),
                                ("big building",), (None,)], "t string")
    flagged = with_rule_flags(df, RULES, agent_flag_tests("_p", F.col("t"), "profile_phrase"))
    got = [r[0] for r in flagged.select(agent_flag_of("_p", F.col("t"))).collect()]
    assert got == [False, True, False, True, False]

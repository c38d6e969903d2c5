"""The rule sheet as a long (kind, term) table.

Sheet cells below are made up for the test.
"""

from __future__ import annotations

from rentlens.sources.lexicon import LexiconRules, load_lexicon

SHEET = "agent_name string, prefix_name string, owner_pharses string, agent_pharses string, portal_profiles string"


def test_load_lexicon(spark):
    sheet = spark.createDataFrame([
        ("Amber Homes ", "Lotus Es tate", "Owner-Post", "COMMISSION", " "),
        ("amber homes ", None, "", None, " "),
        (None, "Realty", None, None, "ตัวแทน"),
    ], SHEET)
    got = sorted(tuple(r) for r in load_lexicon(sheet).collect())
    assert ("agent_name", "amber homes ") in got and got.count(("agent_name", "amber homes ")) == 2
    assert ("name_fragment", "lotus es tate") in got and ("owner_phrase", "owner-post") in got
    assert ("profile_phrase", "ตัวแทน") in got
    assert not [g for g in got if g[1].strip() == ""]
    assert ("welcome_short", "co agent welcome") in got
    assert len([g for g in got if g[0] == "welcome"]) == 4


def test_rules_hold_distinct_terms(spark):
    cells = spark.createDataFrame([("agent_name", f"name {i % 50:02}") for i in range(100)], "kind string, term string")
    rules = LexiconRules.collect(cells)
    assert rules.of("agent_name") == tuple(f"name {i:02}" for i in range(50)) and rules.of("welcome") == ()

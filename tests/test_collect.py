"""The collector's rules on small feeds, and against a sequential model on the odd tables.

Feeds, names and links built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from rentlens.operators import posts as P
from rentlens.sources.lexicon import LexiconRules
from tests.conftest import data_root

RULES = LexiconRules.of_lists(
    agent_name=["broker 1", "broker 11"], name_fragment=["prime estate"], owner_phrase=["owner post"],
    agent_phrase=["commission"], welcome=["welcome agent", "agent welcome", "welcome co agent", "welcome, agent"])

AS_OF = dt.datetime(2024, 2, 2, 12, 0, 0)
SCHEMA = ("run_id string, group_id string, seq long, observed_at timestamp_ntz, date_label string, author string, "
          "shared_author string, content string, post_link string, post_id string, review_label string")


def feed(rows, group="g1", run="r1"):
    """rows: (seq, age_days, link, author) tuples; age 0 is fresh, 10 is stale."""
    out = []
    for seq, age, link, author in rows:
        out.append((run, group, seq, AS_OF, f"{age}วัน", author, None, "x", link, None, None))
    return out


def collect(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((r["group_id"], r["seq"]) for r in P.collect_posts(df, RULES, **kw).collect())


def test_stale_rows_one_to_four_stay(spark):
    rows = feed([(1, 0, "a", "u"), (2, 10, "b", "u"), (3, 10, "c", "u"), (4, 10, "d", "u"), (5, 10, "e", "u"),
                 (6, 0, "f", "u"), (7, 10, "g", "u"), (8, 0, "h", "u")])
    assert collect(spark, rows) == [("g1", s) for s in [1, 2, 3, 4, 5, 6]]


def test_one_stale_link_seen_five_times(spark):
    rows = feed([(1, 10, "a", "u"), (2, 10, "a", "u"), (3, 10, "a", "u"), (4, 10, "a", "u"), (5, 10, "a", "u"),
                 (6, 0, "b", "u")])
    assert collect(spark, rows) == [("g1", 1)]


def test_linkless_and_agent_rows(spark):
    rows = feed([(1, 10, None, "u"), (2, 10, "", "u"), (3, 10, "c", "BROKER 1"), (4, 10, "d", "The PrimeEstate Co"),
                 (5, 10, "e", "u"), (6, 10, "f", "u"), (7, 10, "g", "Prime-Estate")])
    # Agent rows do not count toward the cut; linkless stale rows do: 1, 2, 5, 6 are stale 1-4, 7 is the 5th.
    assert collect(spark, rows) == [("g1", 5), ("g1", 6)]


def test_same_link_in_two_groups_and_copies(spark):
    rows = feed([(1, 0, "a", "u"), (2, 0, "a", "u")], group="g1") + feed([(1, 0, "a", "u")], group="g2")
    rows = rows + rows[:1]
    assert collect(spark, rows) == [("g1", 1), ("g2", 1)]


def test_cap(spark):
    rows = feed([(i, 0, f"l{i}", "u") for i in range(250, 0, -1)])
    got = collect(spark, rows, max_posts=100)
    assert got == [("g1", s) for s in range(1, 101)]


def sequential_model(obs: pd.DataFrame, rules: LexiconRules, stale: dict, tolerance=5, cap=100):
    """The collector as a loop over each feed in seq order (identical rows once)."""
    names = set(rules.of("agent_name"))
    frags = [f.replace(" ", "").lower() for f in rules.of("name_fragment")]

    def agent(n):
        if n is None:
            return False
        return n.lower() in names or any(f in n.replace(" ", "").lower() for f in frags)

    kept = []
    obs = obs.drop_duplicates()
    for (run, grp), rows in obs.groupby(["run_id", "group_id"]):
        n_stale, seen, posts = 0, set(), []
        for r in rows.sort_values("seq").itertuples():
            if agent(r.author) or agent(r.shared_author):
                continue
            if stale[(r.run_id, r.group_id, r.seq)]:
                n_stale += 1
                if n_stale >= tolerance:
                    break
            if r.post_link is None or r.post_link == "" or r.post_link in seen:
                continue
            seen.add(r.post_link)
            posts.append((run, grp, int(r.seq)))
            if len(posts) >= cap:
                break
        kept += posts
    return sorted(kept)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_against_sequential_model(spark, scale):
    from rentlens.plans import posts as jobs

    base = str(data_root() / scale)
    rules = jobs.lexicon_rules(spark, base)
    obs = jobs.observations(spark, base)
    flagged = P.flag_stale(P.with_post_dates(obs)).select("run_id", "group_id", "seq", "is_stale").collect()
    stale = {(r[0], r[1], r[2]): r[3] for r in flagged}
    expected = sequential_model(obs.toPandas().astype(object).where(lambda d: d.notna(), None), rules, stale)
    got = sorted((r[0], r[1], r[2]) for r in jobs.collect_group_posts(spark, base)
                 .select("run_id", "group_id", "seq").collect())
    assert got == expected


def outcome_model(obs: pd.DataFrame, rules: LexiconRules, stale: dict, tolerance=5, cap=100):
    """Each distinct observation's fate in a loop over its feed in seq order."""
    names = set(rules.of("agent_name"))
    frags = [f.replace(" ", "").lower() for f in rules.of("name_fragment")]

    def agent(n):
        return n is not None and (n.lower() in names or any(f in n.replace(" ", "").lower() for f in frags))

    counts = {}
    for (run, grp), rows in obs.drop_duplicates().groupby(["run_id", "group_id"]):
        n_stale, seen, kept, stop = 0, set(), 0, None
        for r in rows.sort_values("seq").itertuples():
            if stop is not None:
                out = stop
            elif agent(r.author) or agent(r.shared_author):
                out = "agent"
            elif stale[(r.run_id, r.group_id, r.seq)] and n_stale + 1 >= tolerance:
                out = stop = "stale_cut"
            else:
                n_stale += int(stale[(r.run_id, r.group_id, r.seq)])
                if r.post_link is None or r.post_link == "":
                    out = "no_link"
                elif r.post_link in seen:
                    out = "repeated_link"
                else:
                    seen.add(r.post_link)
                    kept += 1
                    out = "kept"
                    if kept >= cap:
                        stop = "after_cap"
            counts[(run, grp, out)] = counts.get((run, grp, out), 0) + 1
    return counts


def test_collection_outcomes_against_loop(spark):
    from rentlens.plans import posts as jobs

    base = str(data_root() / "odd")
    rules = jobs.lexicon_rules(spark, base)
    obs = jobs.observations(spark, base)
    flagged = P.flag_stale(P.with_post_dates(obs)).select("run_id", "group_id", "seq", "is_stale").collect()
    stale = {(r[0], r[1], r[2]): r[3] for r in flagged}
    expected = outcome_model(obs.toPandas().astype(object).where(lambda d: d.notna(), None), rules, stale)
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.collection_outcomes(spark, base).collect()}
    assert got == expected


def test_split_observations_keeps_every_row_once(spark):
    from pyspark.sql import functions as F

    from rentlens.plans import posts as jobs

    base = str(data_root() / "odd")
    obs = jobs.observations(spark, base)
    clean, quarantined = jobs.split_observations(obs)
    assert clean.count() + quarantined.count() == obs.count()
    assert clean.groupBy(*P.KEY).count().where(F.col("count") > 1).count() == 0
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"missing_key", "conflict", "repeated", "invalid_date"}
    problems = jobs.validate_observations(spark, base)
    bad_keys = problems.where(F.col("reason").isin("conflict", "invalid_date")).select(*P.KEY)
    assert clean.join(bad_keys, P.KEY, "left_semi").count() == 0


def test_copies_that_differ_in_microseconds_conflict(spark):
    """Made-up copies of one observation: equal ones are repeated, and the least difference is a conflict."""
    from rentlens.plans.posts import split_observations

    rows = [("r", "g", 1, "2024-05-01 10:00:00.000001", None), ("r", "g", 1, "2024-05-01 10:00:00.000002", None),
            ("r", "g", 2, "2024-05-01 10:00:00", ""), ("r", "g", 2, "2024-05-01 10:00:00", None),
            ("r", "g", 3, "2024-05-01 10:00:00", "x"), ("r", "g", 3, "2024-05-01 10:00:00", "x")]
    df = spark.createDataFrame(rows, "run_id string, group_id string, seq long, t string, content string").selectExpr(
        "run_id", "group_id", "seq", "cast(t as timestamp_ntz) observed_at", "'Just now' date_label", "content")
    clean, quarantined = split_observations(df)
    assert [r.seq for r in clean.collect()] == [3]
    assert sorted((r.seq, r.reason) for r in quarantined.collect()) == [
        (1, "conflict"), (1, "conflict"), (2, "conflict"), (2, "conflict"), (3, "repeated")]

"""Room photos, positional pairing with ad texts, and attempt outcomes.

Campaigns, rooms, files and attempts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from rentlens.plans.placements import latest_outcomes_of, placement_plan, room_images

FILES = "campaign_id string, room string, path string, size_bytes long"


def test_room_images(spark):
    files = spark.createDataFrame([
        ("c", "10", "/c/10/b.jpg", 5), ("c", "10", "/c/10/a.jpg", 5), ("c", "10", "/c/10/.DS_Store", 1),
        ("c", "10", "/c/10/z.jpg", None), ("c", "9", None, None), ("c", None, "/c/notes.txt", 3),
    ], FILES)
    got = {r["room"]: (list(r["images"]), list(r["missing"]), r["hidden"], r["n_images"])
           for r in room_images(files).collect()}
    assert got == {"10": (["/c/10/a.jpg", "/c/10/b.jpg"], ["/c/10/z.jpg"], 1, 2), "9": ([], [], 0, 0)}


def test_pairing_by_code_point_order(spark):
    files = spark.createDataFrame([("c", "10", "/c/10/a.jpg", 1), ("c", "9", "/c/9/a.jpg", 1),
                                   ("c", "8", "/c/8/a.jpg", 1)], FILES)
    messages = spark.createDataFrame([("c", "9.b"), ("c", "10.a")], "campaign_id string, message string")
    targets = spark.createDataFrame([("c", 0, "g1"), ("c", 1, "g2")], "campaign_id string, target_no int, group_id string")
    plan = placement_plan(files, messages, targets, footer=" call")
    got = {(r["room"], r["target_no"]): (r["room_pos"], r["message"], r["group_url"]) for r in plan.collect()}
    assert got[("10", 0)] == (0, "10.a call", "https://social.example.com/groups/g1")
    assert got[("8", 1)] == (1, "9.b call", "https://social.example.com/groups/g2")
    assert got[("9", 0)] == (2, None, "https://social.example.com/groups/g1")
    assert len(got) == 6


def test_latest_outcome_is_highest_seq(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(3, "c", "u", t, None), (1, "c", "u", t, True), (2, "c", "u", t, False), (5, "c", "u/", t, True)]
    df = spark.createDataFrame(rows, "seq long, campaign_id string, group_url string, attempted_at timestamp_ntz, "
                                     "success boolean")
    got = {r["group_url"]: (r["success"], r["attempts"]) for r in latest_outcomes_of(df).collect()}
    assert got == {"u": (None, 3), "u/": (True, 1)}

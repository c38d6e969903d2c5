"""Permalink media against plain Python over the stored pages, and the repost plan's fan-out."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlens.plans import feeds, placements
from rentlens.sources.pages import parse_post_media
from rentlens.sources.tables import read_table
from tests.conftest import data_root


def test_media_against_python(spark):
    base = str(data_root() / "odd")
    expected = {}
    for r in read_table(spark, base, "post_pages", ["url", "html"]).collect():
        m = parse_post_media(r["html"])
        if m["has_dialog"]:
            imgs = [s for s in m["image_srcs"] if s.startswith("http") and "emoji" not in s and "profile" not in s]
            expected[r["url"]] = (m["content"], m["image_srcs"], imgs, len(imgs))
    got = {r["url"]: (r["content"], list(r["image_srcs"]), list(r["images"]), r["n_images"])
           for r in feeds.extract_post_media(spark, base).collect()}
    assert got == expected


def test_repost_plan_fans_out_to_one_campaign(spark):
    base = str(data_root() / "odd")
    targets = read_table(spark, base, "target_groups")
    first = targets.select(F.min("campaign_id")).first()[0]
    n_targets = targets.where(F.col("campaign_id") == first).count()
    plan = placements.plan_repost(spark, base)
    assert plan.count() == feeds.extract_post_media(spark, base).count() * n_targets
    assert plan.where(~F.col("group_url").startswith("https://social.example.com/groups/")).count() == 0

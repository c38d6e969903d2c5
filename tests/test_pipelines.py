"""End-to-end flows write products whose sizes match the jobs that define them."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rentlens.operators import posts as P
from rentlens.plans import feeds, listings, pipelines, placements
from rentlens.plans import posts as post_jobs
from rentlens.plans.outputs import read_log
from rentlens.sources.tables import read_table
from tests.conftest import data_root


def sizes(df):
    return {r["output"]: r["n_rows"] for r in df.collect()}


def test_post_and_feed_flows(spark):
    base = str(data_root() / "odd")
    got = sizes(pipelines.run_post_flow(spark, base, tempfile.mkdtemp(prefix="flow-")))
    tri = post_jobs.triage_posts(spark, base)
    assert got["raw_post_log"] == post_jobs.collect_group_posts(spark, base).count()
    assert got["seekers"] == tri.where(F.col("segment") == "seeker").count()
    assert got["quarantined_observations"] > 0
    got = sizes(pipelines.run_feed_flow(spark, base, tempfile.mkdtemp(prefix="flow-")))
    assert got["extracted_posts"] == feeds.extract_posts(spark, base).count()
    assert got["seekers"] + got["renters"] == feeds.triage_from_feed_pages(spark, base).count()


def test_listing_placement_media_flows(spark):
    base = str(data_root() / "odd")
    got = sizes(pipelines.run_listing_flow(spark, base, tempfile.mkdtemp(prefix="flow-")))
    owners = listings.find_owner_listings(spark, base)
    assert got["owner_listings"] == owners.where(~F.col("likely_agent")).count()
    assert got["screened_listings"] == listings.screen_listings(spark, base).count()
    got = sizes(pipelines.run_placement_flow(spark, base, tempfile.mkdtemp(prefix="flow-")))
    assert got["placement_plan"] == placements.plan_placements(spark, base).count()
    got = sizes(pipelines.run_media_flow(spark, base, tempfile.mkdtemp(prefix="flow-")))
    assert got["post_media"] == feeds.extract_post_media(spark, base).count()


def same(a, b):
    assert a.schema.names == b.schema.names
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jobs_store_what_belongs_to_their_result(spark):
    base = str(data_root() / "odd")
    new = lambda: tempfile.mkdtemp(prefix="job-")
    rules, obs = post_jobs.lexicon_rules(spark, base), post_jobs.observations(spark, base)

    out = new()
    same(pipelines.store_validation(spark, base, out), post_jobs.validate_observations(spark, base))
    clean, quarantined = post_jobs.split_observations(obs)
    same(spark.read.parquet(f"{out}/clean_observations"), clean)
    same(spark.read.parquet(f"{out}/quarantined_observations"), quarantined)

    out = new()
    collected = post_jobs.collect_group_posts(spark, base)
    same(pipelines.store_group_posts(spark, base, out), collected)
    same(read_log(spark, f"{out}/raw_post_log"), collected.select(*P.RAW_LOG_COLUMNS))

    out = new()
    triaged = post_jobs.triage_posts(spark, base)
    same(pipelines.store_triage(spark, base, out), triaged)
    for name, segment in (("seekers", "seeker"), ("renters", "renter")):
        same(spark.read.parquet(f"{out}/{name}").select(*triaged.columns), triaged.where(F.col("segment") == segment))
    same(spark.read.parquet(f"{out}/agent_authors"), post_jobs.agent_authors(spark, base))


def test_page_and_plan_jobs_store_what_belongs_to_their_result(spark):
    base = str(data_root() / "odd")
    new = lambda: tempfile.mkdtemp(prefix="job-")
    out = new()
    same(pipelines.store_feed_triage(spark, base, out), feeds.triage_from_feed_pages(spark, base))
    same(spark.read.parquet(f"{out}/extracted_posts").drop("captured_at"), feeds.extract_posts(spark, base))
    seen = feeds.extract_posts(spark, base).select("run_id", "group_id", "snapshot_no")
    stored = read_table(spark, base, "feed_pages", ["run_id", "group_id", "snapshot_no"])
    same(spark.read.parquet(f"{out}/empty_snapshots").select(*seen.columns).distinct(), stored.subtract(seen))
    same(pipelines.store_extracted_posts(spark, base, new()), feeds.extract_posts(spark, base))

    out = new()
    media = pipelines.store_post_media(spark, base, out)
    same(media, feeds.extract_post_media(spark, base))
    urls = read_table(spark, base, "post_pages", ["url"])
    same(spark.read.parquet(f"{out}/no_dialog_pages").select("url").distinct(), urls.subtract(media.select("url")))

    out = new()
    same(pipelines.store_placements(spark, base, out), placements.plan_placements(spark, base))
    same(spark.read.parquet(f"{out}/room_photo_check"), placements.room_images(read_table(spark, base, "room_files")))


def test_snapshot_offsets_across_blocks(spark):
    # Made-up page rows: one feed with 10 snapshots of 0..9 articles, in blocks of 3.
    rows = [("r", "g", s, s) for s in range(10)]
    pages = spark.createDataFrame(rows, "run_id string, group_id string, snapshot_no int, n_articles int")
    got = {r["snapshot_no"]: r["_offset"] for r in feeds.snapshot_offsets(pages, block=3).collect()}
    assert got == {s: sum(range(s)) for s in range(10)}

"""End-to-end flows that write their tables, quarantines and reports to one folder.

Each flow computes its shared intermediate once (as a table in the output
folder) and writes every product from it:

* ``run_post_flow``: clean and quarantined observations, the raw post log
  (each run replaced, never duplicated), seekers, renters and agent authors.
* ``run_feed_flow``: the same from stored feed snapshots, plus the snapshots
  that hold no article.
* ``run_listing_flow``: parsed listings, pages without a listing, screening
  decisions, the rental record and the owner / likely-agent reports.
* ``run_placement_flow``: per-room photo checks (missing, unreadable and
  hidden files) and the placement plan.
* ``run_media_flow``: permalink text and photos, and pages without a post dialog.

Every flow returns a small table of (output, n_rows) as read back.

The functions below the flows are single jobs that store the tables that belong
to a result (quarantine, log, reports) and return the result as it was written.
``out_dir`` should be a new folder: a flow never replaces existing tables,
except the raw post log, where rewriting a run replaces that run's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import listings as L
from rentlens.operators import posts as P
from rentlens.plans import feeds, listings, placements
from rentlens.plans import posts as post_jobs
from rentlens.plans.outputs import append_runs, read_log
from rentlens.session import scratch_dir
from rentlens.sources import pages
from rentlens.sources.tables import read_table


def _write(df: DataFrame, out_dir: str, name: str) -> str:
    """Write a new table; an existing one is an error, so nothing already there is removed."""
    path = f"{out_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _sizes(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    read = lambda path: read_log(spark, path) if path.endswith("/raw_post_log") else spark.read.parquet(path)
    parts = [read(f"{out_dir.rstrip('/')}/{n}").select(
        F.lit(n).alias("output"), F.count(F.lit(1)).alias("n_rows")) for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _write_validated(spark: SparkSession, base_dir: str, out_dir: str) -> list[str]:
    clean, quarantined = post_jobs.split_observations(post_jobs.observations(spark, base_dir))
    _write(quarantined, out_dir, "quarantined_observations")
    _write(clean, out_dir, "clean_observations")
    return ["clean_observations", "quarantined_observations"]


def _write_collected(spark: SparkSession, obs: DataFrame, rules, out_dir: str) -> DataFrame:
    """Store the accepted posts, log them for every run of ``obs``, and read them back."""
    collected = P.collect_posts(obs, rules).select(*P.COLLECTED_COLUMNS)
    posts = spark.read.parquet(_write(collected, out_dir, "collected_posts"))
    append_runs(posts, f"{out_dir.rstrip('/')}/raw_post_log", obs.select("run_id"))
    return posts


def _write_triaged(spark: SparkSession, obs: DataFrame, rules, out_dir: str) -> list[str]:
    """Store and log the accepted posts, then triage them and write the three reports."""
    posts = _write_collected(spark, obs, rules, out_dir)
    tri = spark.read.parquet(_write(P.triage(posts, rules), out_dir, "triaged"))
    _write(tri.where(F.col("segment") == "seeker"), out_dir, "seekers")
    _write(tri.where(F.col("segment") == "renter"), out_dir, "renters")
    _write(P.agent_author_counts(tri), out_dir, "agent_authors")
    return ["raw_post_log", "seekers", "renters", "agent_authors"]


def _write_extracted(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the articles of all snapshots and the snapshots that hold none; read the articles back."""
    raw = read_table(spark, base_dir, "feed_pages", ["run_id", "group_id", "snapshot_no", "captured_at", "html"])
    parsed = spark.read.parquet(_write(pages.feed_articles(raw), out_dir, "parsed_snapshots"))
    articles, page_rows = feeds.number_articles(parsed)
    _write(feeds.empty_snapshots(page_rows), out_dir, "empty_snapshots")
    return spark.read.parquet(_write(articles.select(*feeds.EXTRACTED_COLUMNS, "captured_at"), out_dir,
                                     "extracted_posts"))


def run_post_flow(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Validate observations, collect posts, log them and write the triage reports.

    Validation is a side product: the collector reads every observation (it
    collapses copies itself and keeps posts whose date cannot be resolved),
    so the log equals the collector's result.
    """
    names = _write_validated(spark, base_dir, out_dir)
    names += _write_triaged(spark, post_jobs.observations(spark, base_dir), post_jobs.lexicon_rules(spark, base_dir),
                            out_dir)
    return _sizes(spark, out_dir, names)


def run_feed_flow(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Extract posts from stored snapshots, quarantine empty snapshots, then collect and triage."""
    extracted = _write_extracted(spark, base_dir, out_dir)
    names = _write_triaged(spark, feeds.as_observations(extracted), post_jobs.lexicon_rules(spark, base_dir), out_dir)
    return _sizes(spark, out_dir, ["extracted_posts", "empty_snapshots"] + names)


def run_listing_flow(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse, screen and shape listings; write pages without a listing and the owner reports."""
    rules = post_jobs.lexicon_rules(spark, base_dir)
    parsed = spark.read.parquet(_write(listings.extract_listings(spark, base_dir), out_dir, "parsed_listings"))
    _write(parsed.where(F.col("error").isNotNull()).select("url", "fetched_at", "error"), out_dir, "no_listing_pages")
    screened = spark.read.parquet(_write(
        L.screen(parsed.where(F.col("error").isNull()), listings.extract_profiles(spark, base_dir), rules),
        out_dir, "screened_listings"))
    records = L.rental_record(screened.where("keep")).select(*L.RECORD_COLUMNS)
    _write(records, out_dir, "rental_records")
    cards = listings.limited_cards(spark, base_dir).select("start_url", "page_no", "card_no", "url")
    kept_cards = spark.read.parquet(_write(cards.join(records, "url"), out_dir, "kept_cards"))
    owners = L.split_by_owner_volume(kept_cards)
    _write(owners.where(F.col("likely_agent") == F.lit(False)), out_dir, "owner_listings")
    likely = owners.where("likely_agent")
    _write(likely, out_dir, "likely_agent_listings")
    _write(likely.groupBy("owner").agg(F.count(F.lit(1)).alias("count")), out_dir, "likely_agent_counts")
    return _sizes(spark, out_dir, ["no_listing_pages", "screened_listings", "rental_records", "owner_listings",
                                   "likely_agent_listings", "likely_agent_counts"])


def run_placement_flow(spark: SparkSession, base_dir: str, out_dir: str, footer: str = "") -> DataFrame:
    """Write each room's photo check and the placement plan."""
    files = read_table(spark, base_dir, "room_files")
    _write(placements.room_images(files), out_dir, "room_photo_check")
    plan = placements.placement_plan(files, read_table(spark, base_dir, "ad_messages"),
                                     read_table(spark, base_dir, "target_groups"), footer)
    _write(plan, out_dir, "placement_plan")
    return _sizes(spark, out_dir, ["room_photo_check", "placement_plan"])


def run_media_flow(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write permalink text and photos, and the pages that show no post dialog."""
    media = spark.read.parquet(_write(feeds.media_rows(spark, base_dir), out_dir, "parsed_media"))
    _write(feeds.with_images(media), out_dir, "post_media")
    _write(feeds.pages_without_dialog(media), out_dir, "no_dialog_pages")
    return _sizes(spark, out_dir, ["post_media", "no_dialog_pages"])


# --- single jobs that store what belongs to their result ------------------------------------

def store_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined observations; return the keys that have a problem.

    This and the jobs below write to ``out_dir``, by default a new folder below the shared checkpoint folder.
    """
    out_dir = out_dir or scratch_dir(spark, "validation")
    _write_validated(spark, base_dir, out_dir)
    return spark.read.parquet(_write(post_jobs.validate_observations(spark, base_dir), out_dir, "problems"))


def store_group_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collect posts from every feed, append them to the raw post log, and return them."""
    return _write_collected(spark, post_jobs.observations(spark, base_dir), post_jobs.lexicon_rules(spark, base_dir),
                            out_dir or scratch_dir(spark, "group-posts"))


def store_triage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Triage the collected posts, write the seeker, renter and author reports, and return all posts."""
    out_dir = out_dir or scratch_dir(spark, "triage")
    _write_triaged(spark, post_jobs.observations(spark, base_dir), post_jobs.lexicon_rules(spark, base_dir), out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/triaged").select(*post_jobs.TRIAGE_COLUMNS)


def store_feed_triage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole flow from stored snapshots, with quarantine, log and reports; returns the triaged posts."""
    out_dir = out_dir or scratch_dir(spark, "feed-triage")
    extracted = _write_extracted(spark, base_dir, out_dir)
    _write_triaged(spark, feeds.as_observations(extracted), post_jobs.lexicon_rules(spark, base_dir), out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/triaged").select(*feeds.FEED_TRIAGE_COLUMNS)


def store_extracted_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The articles of all stored snapshots; snapshots without one are written as quarantine."""
    return _write_extracted(spark, base_dir, out_dir or scratch_dir(spark, "extracted")).select(*feeds.EXTRACTED_COLUMNS)


def store_post_media(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text and photos of stored permalink posts; pages without a post dialog are written as quarantine."""
    out_dir = out_dir or scratch_dir(spark, "post-media")
    run_media_flow(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/post_media").select(*feeds.MEDIA_COLUMNS)


def store_placements(spark: SparkSession, base_dir: str, out_dir: str | None = None, footer: str = "") -> DataFrame:
    """Write each room's missing and unreadable photos and the placement plan; return the plan."""
    out_dir = out_dir or scratch_dir(spark, "placements")
    run_placement_flow(spark, base_dir, out_dir, footer)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/placement_plan").select(*placements.PLAN_COLUMNS)

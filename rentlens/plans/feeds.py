"""Feed-snapshot and permalink jobs: stored HTML to post rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators import posts as P
from rentlens.plans.posts import lexicon_rules
from rentlens.session import materialize
from rentlens.sources import pages
from rentlens.sources.tables import read_table

EXTRACTED_COLUMNS = ["run_id", "group_id", "snapshot_no", "seq", "post_id", "author", "shared_author",
                     "date_label", "content", "post_link"]


SNAPSHOT_BLOCK = 1024


def snapshot_offsets(page_rows: DataFrame, block: int = SNAPSHOT_BLOCK) -> DataFrame:
    """Per snapshot, how many articles the earlier snapshots of its feed hold.

    A two-level running total: snapshots are grouped into blocks of
    ``block`` numbers; block totals are summed per feed (one row per block)
    and totals within a block are summed per block.  No window ever holds
    more than ``block`` rows or one row per block of a feed, so a feed with
    very many snapshots is still spread over many tasks.
    """
    paged = page_rows.select("run_id", "group_id", "snapshot_no", "n_articles",
                             F.floor(F.col("snapshot_no") / block).alias("_block"))
    blocks = paged.groupBy("run_id", "group_id", "_block").agg(F.sum("n_articles").alias("_block_total"))
    before_block = Window.partitionBy("run_id", "group_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    block_offsets = blocks.select("run_id", "group_id", "_block",
                                  F.coalesce(F.sum("_block_total").over(before_block), F.lit(0)).alias("_base"))
    within = Window.partitionBy("run_id", "group_id", "_block").orderBy("snapshot_no").rowsBetween(
        Window.unboundedPreceding, -1)
    local = paged.select("run_id", "group_id", "snapshot_no", "_block",
                         F.coalesce(F.sum("n_articles").over(within), F.lit(0)).alias("_local"))
    return (local.join(block_offsets, ["run_id", "group_id", "_block"])
            .select("run_id", "group_id", "snapshot_no", (F.col("_base") + F.col("_local")).alias("_offset")))


def number_articles(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Articles numbered from 0 per feed by (snapshot_no, position), and the page rows.

    ``seq`` is the number of articles in earlier snapshots of the feed plus
    the article's position.  Offsets come from the page rows alone (one small
    row per snapshot) and articles pick them up by an equi-join on the page
    key, so no window ever holds a feed's articles.
    """
    page_rows = rows.where(F.col("pos").isNull()).select(
        "run_id", "group_id", "snapshot_no", "captured_at", "n_articles")
    articles = (rows.where(F.col("pos").isNotNull())
                .join(snapshot_offsets(page_rows), ["run_id", "group_id", "snapshot_no"])
                .withColumn("seq", (F.col("_offset") + F.col("pos")).cast("long")))
    return articles, page_rows


def extracted_articles(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, base_dir, "feed_pages", ["run_id", "group_id", "snapshot_no", "captured_at", "html"])
    # Page rows and article rows both come from one parse.
    return number_articles(materialize(pages.feed_articles(raw)))


def extract_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw post row per article of every stored feed snapshot, numbered in feed order."""
    articles, _ = extracted_articles(spark, base_dir)
    return articles.select(*EXTRACTED_COLUMNS)


def empty_snapshots(page_rows: DataFrame) -> DataFrame:
    """Snapshots that hold no article, for quarantine."""
    return (page_rows.where(F.col("n_articles") == 0)
            .select("run_id", "group_id", "snapshot_no", "captured_at", F.lit("no_article").alias("reason")))


def as_observations(articles: DataFrame) -> DataFrame:
    """Extracted articles in the shape of observed rows; the snapshot time is the read time."""
    return articles.select("run_id", "group_id", "seq", F.col("captured_at").alias("observed_at"),
                           "date_label", "author", "shared_author", "content", "post_link", "post_id")


FEED_TRIAGE_COLUMNS = ["run_id", "group_id", "seq", "post_date", "is_stale", "author", "content",
                       "post_link", "segment", "status"]


def triage_from_feed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole post flow from stored snapshots: extract, collect per feed, triage."""
    rules = lexicon_rules(spark, base_dir)
    articles, _ = extracted_articles(spark, base_dir)
    posts = P.collect_posts(as_observations(articles), rules)
    return P.triage(posts, rules).select(*FEED_TRIAGE_COLUMNS)


# --- permalink posts ----------------------------------------------------------------

def usable_images(srcs) -> F.Column:
    """Photo URLs: start with 'http' and mention neither 'emoji' nor 'profile' (case-sensitive)."""
    return F.filter(srcs, lambda s: s.startswith("http") & ~s.contains("emoji") & ~s.contains("profile"))


MEDIA_COLUMNS = ["url", "content", "image_srcs", "images", "n_images"]


def media_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.post_media(read_table(spark, base_dir, "post_pages", ["url", "html"]))


def with_images(media: DataFrame) -> DataFrame:
    imgs = usable_images(F.col("image_srcs"))
    return media.where("has_dialog").select("url", "content", "image_srcs", imgs.alias("images"),
                                            F.size(imgs).alias("n_images"))


def extract_post_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text and usable photo URLs of each stored permalink post that shows a post dialog."""
    return with_images(media_rows(spark, base_dir)).select(*MEDIA_COLUMNS)


def pages_without_dialog(media: DataFrame) -> DataFrame:
    return media.where(~F.col("has_dialog")).select("url", F.lit("no_dialog").alias("reason"))

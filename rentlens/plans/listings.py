"""Listing-flow jobs over stored portal pages: each reads ``base_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import listings as L
from rentlens.plans.posts import lexicon_rules
from rentlens.session import materialize
from rentlens.sources import pages
from rentlens.sources.tables import read_table

CARD_COLUMNS = ["start_url", "page_no", "card_no", "url", "next_text", "next_url"]


def search_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed search pages: one page row (card_no null) and one row per card."""
    raw = read_table(spark, base_dir, "search_pages", ["start_url", "page_no", "url", "html"])
    return pages.search_page_rows(raw)


def extract_search_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing link on every stored search page, with the page's last pagination link."""
    return search_rows(spark, base_dir).where(F.col("card_no").isNotNull()).select(*CARD_COLUMNS)


def limited_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    # Page rows give the limits and card rows are filtered by them: parse once.
    rows = materialize(search_rows(spark, base_dir))
    limits = L.page_limits(rows.where(F.col("card_no").isNull()))
    return L.within_limits(rows.where(F.col("card_no").isNotNull()), limits)


def limit_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards of the result pages the crawler walks: up to the last page, at most 50."""
    return limited_cards(spark, base_dir).select("start_url", "page_no", "card_no", "url")


def extract_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored listing page parsed into its fields; pages without a listing get error no_detail."""
    return pages.listing_details(read_table(spark, base_dir, "detail_pages", ["url", "fetched_at", "html"]))


def extract_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member number and self-description of each stored member page."""
    return pages.profile_texts(read_table(spark, base_dir, "profile_pages", ["url", "html"]))


def screened(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = extract_listings(spark, base_dir).where(F.col("error").isNull())
    return L.screen(listings, extract_profiles(spark, base_dir), lexicon_rules(spark, base_dir))


def screen_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep or drop each parsed listing, with the rule that decided."""
    return screened(spark, base_dir).select("url", "owner", "profile_id", "keep", "reason")


def screening_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed listings kept or dropped per screening rule, and pages without a listing."""
    parsed = extract_listings(spark, base_dir)
    screened_ = L.screen(parsed, extract_profiles(spark, base_dir), lexicon_rules(spark, base_dir))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).otherwise(F.col("reason"))
    keep = F.when(F.col("error").isNull(), F.col("keep")).otherwise(F.lit(False))
    return screened_.groupBy(reason.alias("reason"), keep.alias("keep")).agg(F.count(F.lit(1)).alias("n"))


def project_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept listings as the 13-column rental record with cleaned price."""
    return L.rental_record(screened(spark, base_dir).where("keep")).select(*L.RECORD_COLUMNS)


OWNER_LISTING_COLUMNS = L.RECORD_COLUMNS + ["start_url", "page_no", "card_no", "owner_listings", "likely_agent"]


def find_owner_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept cards of the walked search pages, screened, as rental records split by owner volume.

    A listing shown on several cards counts once per card, as the crawler
    visits it once per card.
    """
    cards = limited_cards(spark, base_dir).select("start_url", "page_no", "card_no", "url")
    kept = screened(spark, base_dir).where("keep")
    records = L.rental_record(kept).select(*L.RECORD_COLUMNS)
    # Owner volumes are counted from, and joined back to, the same rows: parse once.
    joined = materialize(cards.join(records, "url", "inner"))
    return L.split_by_owner_volume(joined).select(*OWNER_LISTING_COLUMNS)


def owner_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_owner_listings(spark, base_dir).where(F.col("likely_agent") == F.lit(False))


def likely_agent_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_owner_listings(spark, base_dir).where("likely_agent")


def likely_agent_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept cards per likely-agent owner, largest first, ties by owner."""
    return (likely_agent_listings(spark, base_dir).groupBy("owner")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "owner"))


def _priced(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = find_owner_listings(spark, base_dir).where(
        F.col("price_value").isNotNull() & F.col("condo_name").isNotNull())
    # Repeated cards of a url carry the same values; count each url once.
    return rows.select("url", "condo_name", "price_value").dropDuplicates(["url"])


def price_by_condo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings, lowest, highest and mean asking rent per condo project."""
    return (_priced(spark, base_dir).groupBy("condo_name")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.min("price_value").alias("min_price"),
                 F.max("price_value").alias("max_price"), F.avg("price_value").alias("avg_price")))


def approx_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of asking rent per condo from mergeable quantile sketches (rank error n / accuracy)."""
    q = F.percentile_approx("price_value", [0.25, 0.5, 0.75], accuracy)
    return (_priced(spark, base_dir).groupBy("condo_name")
            .agg(F.count(F.lit(1)).alias("n_listings"), q.alias("_q"))
            .select("condo_name", "n_listings", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


# --- walking the next-page chain -----------------------------------------------------

MAX_HOPS = 50


def walk_next_pages(pages: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """(start_url, hop, url, page_no) of each page reached from a start page.

    Pages are nodes ``(start_url, page_no)``; a page links to the stored page
    of the same start_url whose url is its next-page href.  Instead of
    ``max_hops`` dependent joins, pointer jumping builds the 1, 2, 4, ...
    step successor tables (a handful of self-joins) and resolves every hop
    number of every start page at once; the walk then ends at the first
    missing step or the first page seen twice.
    """
    node = F.struct("start_url", "page_no")
    by_url = (pages.groupBy("start_url", F.col("page_url").alias("url"))
              .agg(F.min("page_no").alias("page_no")))
    follows = F.col("next_text") == F.lit(L.NEXT_PAGE_TEXT)
    linked = (pages.where(follows & F.col("next_url").isNotNull())
              .join(by_url.select("start_url", F.col("url").alias("next_url"), F.col("page_no").alias("_to_no")),
                    ["start_url", "next_url"]))
    steps = [materialize(linked.select(node.alias("node"),
                                       F.struct("start_url", F.col("_to_no").alias("page_no")).alias("to")))]
    bits = max(1, (max_hops - 1).bit_length())
    for _ in range(1, bits):
        prev = steps[-1]
        twice = (prev.alias("x").join(prev.alias("y"), F.col("x.to") == F.col("y.node"))
                 .select(F.col("x.node").alias("node"), F.col("y.to").alias("to")))
        steps.append(materialize(twice))
    starts = (by_url.where(F.col("url") == F.col("start_url"))
              .select("start_url", F.struct("start_url", "page_no").alias("cur")))
    walk = starts.select("start_url", "cur", F.explode(F.sequence(F.lit(0), F.lit(max_hops - 1))).alias("d"))
    for j, step in enumerate(steps):
        # Rows whose hop number has bit j set move 2**j steps; a missing step gives null.
        moves = F.col("d").bitwiseAND(1 << j) != 0
        walk = (walk.join(step, F.col("cur") == F.col("node"), "left")
                .select("start_url", "d", F.when(moves, F.col("to")).otherwise(F.col("cur")).alias("cur")))
    reached = walk.where(F.col("cur").isNotNull())
    # A missing step stays missing for every later hop, so only revisits need a cut.
    first_seen = reached.groupBy("start_url", "cur").agg(F.min("d").alias("_first"))
    revisits = (reached.join(first_seen, ["start_url", "cur"])
                .where(F.col("d") > F.col("_first"))
                .groupBy("start_url").agg(F.min("d").alias("_stop")))
    urls = pages.groupBy("start_url", "page_no").agg(F.min("page_url").alias("url"))
    return (reached.join(revisits, "start_url", "left")
            .where(F.col("_stop").isNull() | (F.col("d") < F.col("_stop")))
            .select("start_url", (F.col("d") + 1).cast("int").alias("hop"), F.col("cur.page_no").alias("page_no"))
            .join(urls, ["start_url", "page_no"])
            .select("start_url", "hop", "url", "page_no"))


def follow_next_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages the crawler reaches from each start page by following next-page links, up to hop 50."""
    rows = search_rows(spark, base_dir).where(F.col("card_no").isNull())
    pages_ = materialize(rows.select("start_url", "page_no", "page_url", "next_text", "next_url"))
    return walk_next_pages(pages_)

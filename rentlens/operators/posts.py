"""Post collection and triage over observed feed rows.

Observations are the rows a collector read from group feeds, one per post
element, ordered by ``seq`` within a ``(run_id, group_id)`` feed.  The
collector keeps a post when it is not by an agent, is recent enough, has a
link, is the first with that link in the feed, and is among the first 100.

Every step is a filter or a window whose result is a prefix or a per-key
first row, so Spark can cut each window's input with a partial top-k before
the shuffle (``WindowGroupLimit``).  A feed that holds a large share of all
rows therefore never has to be gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import report_date, resolve_date_label
from rentlens.operators.matching import segment, with_agent_name_flag, with_post_status
from rentlens.sources.lexicon import LexiconRules

FEED = ["run_id", "group_id"]
KEY = ["run_id", "group_id", "seq"]  # rows equal in these are copies, so seq alone orders a feed

OBSERVATION_COLUMNS = ["run_id", "group_id", "seq", "observed_at", "date_label", "author",
                       "shared_author", "content", "post_link", "post_id", "review_label"]


def with_post_dates(obs: DataFrame, as_of: str = "observed_at", spaced_days: bool = False) -> DataFrame:
    """Add ``post_date`` and ``date_rule`` from the Thai age label, read at ``as_of``."""
    resolved = resolve_date_label(F.col("date_label"), F.col(as_of), spaced_days)
    return obs.withColumn("_d", resolved).select(
        "*", F.col("_d.post_date").alias("post_date"), F.col("_d.date_rule").alias("date_rule")
    ).drop("_d")


def exclude_agent_posts(df: DataFrame, rules: LexiconRules) -> DataFrame:
    """Drop rows whose author or shared author is a listed agent name."""
    flagged = with_agent_name_flag(df, rules, "_agent", ["author", "shared_author"])
    return flagged.where(~F.col("_agent")).drop("_agent")


def flag_stale(df: DataFrame, days_limit: int = 5, as_of: str = "observed_at") -> DataFrame:
    """``is_stale``: the post date at midnight is before ``as_of`` minus the limit."""
    limit = F.col(as_of) - F.make_dt_interval(F.lit(days_limit))
    stale = F.coalesce(F.col("post_date").cast("timestamp_ntz") < limit.cast("timestamp_ntz"), F.lit(False))
    return df.withColumn("is_stale", stale)


def stale_cuts(df: DataFrame, tolerance: int = 5) -> DataFrame:
    """Per feed with at least ``tolerance`` stale rows: the ``seq`` of that stale row.

    A top-k per feed: Spark keeps at most ``tolerance`` stale rows per feed in
    each map task before the shuffle, so the result is one row per feed and
    the shuffle stays small even for a feed holding most of the data.
    Identical rows share a rank, so a row delivered twice counts once.
    """
    k = max(tolerance, 1)
    order = Window.partitionBy(*FEED).orderBy("seq")
    return (df.where("is_stale")
            .withColumn("_stale_no", F.dense_rank().over(order))
            .where(F.col("_stale_no") <= k)
            .groupBy(*FEED)
            .agg(F.max("_stale_no").alias("_n"), F.max("seq").alias("_cut_seq"))
            .where(F.col("_n") == k)
            .select(*FEED, "_cut_seq"))


def apply_cuts(df: DataFrame, cuts: DataFrame) -> DataFrame:
    """Keep the rows of each feed that come before its stale cut."""
    return (df.join(cuts, FEED, "left")
            .where(F.col("_cut_seq").isNull() | (F.col("seq") < F.col("_cut_seq")))
            .drop("_cut_seq"))


def first_per_link(df: DataFrame) -> DataFrame:
    """Keep the first row (by ``seq``) of each exact ``post_link`` within a feed.

    Identical rows are ordered next to each other, so a row read twice counts once.
    """
    order = Window.partitionBy(*FEED, "post_link").orderBy("seq")
    return df.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def cap_per_feed(df: DataFrame, n: int = 100) -> DataFrame:
    """Keep the first ``n`` rows of each feed in ``seq`` order."""
    order = Window.partitionBy(*FEED).orderBy("seq")
    return df.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n).drop("_rn")


def screened_observations(obs: DataFrame, rules: LexiconRules, days_limit: int = 5,
                          spaced_days: bool = False) -> DataFrame:
    """Observations with post dates and staleness, agent-written rows removed."""
    cols = [c for c in OBSERVATION_COLUMNS if c in obs.columns]
    df = with_post_dates(obs.select(*cols), spaced_days=spaced_days)
    df = exclude_agent_posts(df, rules)
    return flag_stale(df, days_limit)


def accept_posts(df: DataFrame, tolerance: int = 5, max_posts: int = 100) -> DataFrame:
    """Of screened rows with ``is_stale``, those that the collector keeps; see ``collect_posts``."""
    cuts = stale_cuts(df, tolerance)
    linked = df.where(F.col("post_link").isNotNull() & (F.col("post_link") != ""))
    return apply_cuts(cap_per_feed(first_per_link(linked), max_posts), cuts)


def collect_posts(obs: DataFrame, rules: LexiconRules, *, days_limit: int = 5, tolerance: int = 5,
                  max_posts: int = 100, spaced_days: bool = False) -> DataFrame:
    """Replay the collector over every feed: the accepted posts with dates and staleness.

    The collector's order is: drop agents, stop at the ``tolerance``-th stale
    row, drop linkless rows, keep the first row per link, keep the first
    ``max_posts``.  The stale cut keeps a prefix of the feed, and a prefix
    commutes with "first row per link" and with "first n rows", so the cut is
    computed from the stale rows alone and applied last, to at most
    ``max_posts`` rows per feed.  Linkless and repeated-link rows still count
    toward the cut, as the collector counts them.
    """
    kept = accept_posts(screened_observations(obs, rules, days_limit, spaced_days), tolerance, max_posts)
    return kept.withColumn("date", report_date(F.col("post_date")))


COLLECTED_COLUMNS = ["run_id", "group_id", "seq", "post_date", "date", "author", "shared_author",
                     "content", "post_link", "post_id", "is_stale"]

RAW_LOG_COLUMNS = ["run_id", "group_id", "seq", "date", "author", "shared_author", "content",
                   "post_link", "post_id"]


def triage(posts: DataFrame, rules: LexiconRules, min_offer_length: int = 150) -> DataFrame:
    """Add ``segment`` (seeker or renter) and, for renters, ``status``."""
    seg = segment(F.col("content"), min_offer_length)
    return (with_post_status(posts, rules).withColumn("segment", seg)
            .withColumn("status", F.when(seg == "renter", F.col("_phrase_status"))).drop("_phrase_status"))


def agent_author_counts(triaged: DataFrame) -> DataFrame:
    """Agent-labelled offers per non-null author, largest first, ties by author."""
    return (triaged.where((F.col("segment") == "renter") & (F.col("status") == "agent")
                          & F.col("author").isNotNull())
            .groupBy("author").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("author")))

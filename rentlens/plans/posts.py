"""Post-flow jobs: each reads the stored tables below ``base_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import resolve_date_label
from rentlens.operators import posts as P
from rentlens.operators.matching import segment, with_agent_name_flag, with_post_status
from rentlens.sources.lexicon import LexiconRules, read_lexicon
from rentlens.sources.tables import read_table


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations", P.OBSERVATION_COLUMNS)


def lexicon_rules(spark: SparkSession, base_dir: str) -> LexiconRules:
    return LexiconRules.collect(read_lexicon(spark, base_dir))


def distinct_keys(obs: DataFrame) -> DataFrame:
    """One row per (run_id, group_id, seq); rows sharing a key are re-delivered copies."""
    return obs.dropDuplicates(P.KEY)


# --- collection and triage -------------------------------------------------

def collected(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Accepted posts with every observation column kept (``observed_at`` included)."""
    return P.collect_posts(observations(spark, base_dir), lexicon_rules(spark, base_dir), **params)


def collect_group_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts the collector accepts from every run's feed of every group."""
    return collected(spark, base_dir).select(*P.COLLECTED_COLUMNS)


TRIAGE_COLUMNS = ["run_id", "group_id", "seq", "author", "content", "post_link", "segment", "status"]


def triaged(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = lexicon_rules(spark, base_dir)
    return P.triage(P.collect_posts(observations(spark, base_dir), rules), rules)


def triage_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collected posts split into seekers and offers, offers labelled owner / agent / not sure."""
    return triaged(spark, base_dir).select(*TRIAGE_COLUMNS)


def agent_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agent-labelled offers per author, largest first."""
    return P.agent_author_counts(triaged(spark, base_dir))


def count_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seekers and renters per run, plus an overall row with a null run_id."""
    return segment_counts(triaged(spark, base_dir))


def segment_counts(triaged_df: DataFrame) -> DataFrame:
    spark = triaged_df.sparkSession
    per_run = (triaged_df.rollup("run_id")
               .agg(F.count_if(F.col("segment") == "seeker").alias("seekers"),
                    F.count_if(F.col("segment") == "renter").alias("renters"),
                    F.grouping_id().alias("_overall")))
    # An empty input still reports the overall row, with zero counts.
    zero = spark.createDataFrame([(None, 0, 0, 1)], "run_id string, seekers bigint, renters bigint, _overall int")
    return (per_run.unionByName(zero)
            .groupBy("_overall", "run_id")
            .agg(F.sum("seekers").alias("seekers"), F.sum("renters").alias("renters"))
            .select("run_id", "seekers", "renters", (F.col("seekers") + F.col("renters")).alias("total")))


def classify_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeker / renter and owner / agent labels for every distinct observation.

    Labels are computed row by row before the rows are reduced to one per
    key (copies are identical), so the shuffle carries labels, not post text.
    """
    rules = lexicon_rules(spark, base_dir)
    obs = read_table(spark, base_dir, "observations", ["run_id", "group_id", "seq", "author", "post_link", "content"])
    seg = segment(F.col("content"))
    labelled = with_post_status(obs, rules).select(
        "run_id", "group_id", "seq", "author", "post_link", seg.alias("segment"),
        F.when(seg == "renter", F.col("_phrase_status")).alias("status"))
    return distinct_keys(labelled)


def review_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the phrase labels compare with manual review labels."""
    rules = lexicon_rules(spark, base_dir)
    obs = (read_table(spark, base_dir, "observations", ["run_id", "group_id", "seq", "content", "review_label"])
           .where(F.col("review_label").isNotNull()))
    seg = segment(F.col("content"))
    status = F.when(seg == "renter", F.col("_phrase_status")).otherwise("seeker")
    labelled = with_post_status(obs, rules).select("run_id", "group_id", "seq", "review_label",
                                                   status.alias("status"))
    return (distinct_keys(labelled)
            .groupBy("review_label", "status").agg(F.count(F.lit(1)).alias("n")))


# --- dates and validation -----------------------------------------------------

def resolve_post_dates(spark: SparkSession, base_dir: str, spaced_days: bool = False) -> DataFrame:
    """Calendar date of every distinct observation's age label, with the rule used.

    With ``spaced_days``, '3 วัน' is three days back, like '3วัน'.
    """
    obs = distinct_keys(read_table(spark, base_dir, "observations",
                                   ["run_id", "group_id", "seq", "observed_at", "date_label"]))
    d = resolve_date_label(F.col("date_label"), F.col("observed_at"), spaced_days)
    return obs.select("run_id", "group_id", "seq", "date_label",
                      d["post_date"].alias("post_date"), d["date_rule"].alias("date_rule"))


def _key_problems(obs: DataFrame) -> DataFrame:
    """Per key: copies, whether the copies differ, and whether the date is impossible."""
    others = [c for c in obs.columns if c not in P.KEY]
    # A digest, so that no text is shuffled; of strings, since JSON cuts times to milliseconds.
    row = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in others])), 256)
    rule = resolve_date_label(F.col("date_label"), F.col("observed_at"))["date_rule"]
    has_key = F.col("run_id").isNotNull() & F.col("group_id").isNotNull() & F.col("seq").isNotNull()
    keyed = (obs.where(has_key)
             .groupBy(*P.KEY)
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                  F.max((rule == "invalid").cast("int")).alias("_invalid")))
    reason = (F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), "conflict")
              .when(F.col("copies") > 1, "repeated")
              .when(F.col("_invalid") == 1, "invalid_date"))
    keyed = keyed.select(*P.KEY, "copies", reason.alias("reason"))
    missing = obs.where(~has_key).select(*P.KEY, F.lit(1).cast("long").alias("copies"),
                                         F.lit("missing_key").alias("reason"))
    return keyed.unionByName(missing)


def validate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that have a problem: missing key field, conflicting or repeated copies, impossible date."""
    problems = _key_problems(observations(spark, base_dir))
    return problems.where(F.col("reason").isNotNull())


def split_observations(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (one per key) and quarantined rows with their reason.

    Repeated keys keep one clean row and quarantine the surplus copies; keys
    with conflicting copies, impossible dates or a missing key field are
    quarantined whole.
    """
    problems = _key_problems(obs).where(F.col("reason") != "missing_key")
    has_key = F.col("run_id").isNotNull() & F.col("group_id").isNotNull() & F.col("seq").isNotNull()
    keyed = obs.where(has_key).join(problems, P.KEY, "left")
    order = Window.partitionBy(*P.KEY).orderBy(*[F.col(c).asc_nulls_first() for c in obs.columns])
    keyed = keyed.withColumn("_copy_no", F.row_number().over(order))
    good = F.col("reason").isNull() | ((F.col("reason") == "repeated") & (F.col("_copy_no") == 1))
    clean = keyed.where(good).select(*obs.columns)
    quarantined = (keyed.where(~good)
                   .select(*obs.columns, "reason")
                   .unionByName(obs.where(~has_key).withColumn("reason", F.lit("missing_key"))))
    return clean, quarantined


# --- table-wide activity reports --------------------------------------------

def _nonempty(col: str):
    return F.when(F.col(col) != "", F.col(col))


def distinct_observations(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """One row per (run_id, group_id, seq) with only ``columns`` read.

    Rows sharing a key are re-delivered copies of one observation, so
    counting keys counts identical rows once, while the scan and the shuffle
    carry only the key and the needed columns, never the post text.
    """
    return distinct_keys(read_table(spark, base_dir, "observations", P.KEY + columns))


def audit_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: rows, rows without a link, rows left after dropping them."""
    obs = distinct_observations(spark, base_dir, ["post_link"])
    return (obs.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("post_link").isNull()).alias("null_links"))
            .select("run_id", "total", "null_links", (F.col("total") - F.col("null_links")).alias("remaining")))


def group_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group across all runs: runs, rows, distinct links and authors, time span."""
    obs = distinct_observations(spark, base_dir, ["post_link", "author", "observed_at"])
    return obs.groupBy("group_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("observed"),
        F.count_distinct(_nonempty("post_link")).alias("distinct_links"),
        F.count_distinct("author").alias("distinct_authors"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"))


def approx_distinct_authors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct authors and links per group and month.

    Each task keeps one fixed-size sketch per (group, month), so the shuffle
    carries sketches, not authors, however large a group is.
    """
    obs = read_table(spark, base_dir, "observations", ["group_id", "observed_at", "author", "post_link"])
    return (obs.groupBy("group_id", F.date_format("observed_at", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("author", rsd).alias("authors"),
                 F.approx_count_distinct(_nonempty("post_link"), rsd).alias("links")))


def reposted_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links the collector accepted in two or more runs, with the span they were seen over."""
    posts = collected(spark, base_dir)
    return (posts.groupBy("post_link")
            .agg(F.count_distinct("run_id").alias("n_runs"),
                 F.count_distinct("group_id").alias("n_groups"),
                 F.min("observed_at").alias("first_seen"),
                 F.max("observed_at").alias("last_seen"))
            .where(F.col("n_runs") >= 2))


def collection_outcomes_of(obs: DataFrame, rules: LexiconRules, *, days_limit: int = 5, tolerance: int = 5,
                           max_posts: int = 100) -> DataFrame:
    """Per feed and outcome, how many distinct observations ended that way.

    Outcomes follow the collector's order: ``agent`` (skipped), ``stale_cut``
    (the stale row that ends the feed and every row after it), ``after_cap``
    (after the last of ``max_posts`` kept posts), ``no_link``,
    ``repeated_link`` and ``kept``.  The kept set and the stale cut come
    from the collector itself and are joined back on the feed key.  Post text
    plays no part and is not read.
    """
    obs = obs.drop("content", "review_label")
    rows = P.with_post_dates(obs.distinct())
    rows = P.flag_stale(with_agent_name_flag(rows, rules, "_agent", ["author", "shared_author"]), days_limit)
    cuts = P.stale_cuts(rows.where(~F.col("_agent")).drop("_agent"), tolerance)
    kept = P.collect_posts(obs, rules, days_limit=days_limit, tolerance=tolerance, max_posts=max_posts)
    kept_keys = kept.select(*P.KEY, F.lit(True).alias("_kept"))
    full_feeds = (kept.groupBy(*P.FEED).agg(F.count(F.lit(1)).alias("_n"), F.max("seq").alias("_cap_seq"))
                  .where(F.col("_n") >= max_posts).drop("_n"))
    labelled = (rows.join(cuts, P.FEED, "left").join(full_feeds, P.FEED, "left").join(kept_keys, P.KEY, "left"))
    outcome = (F.when(F.col("_cap_seq").isNotNull() & (F.col("seq") > F.col("_cap_seq")), "after_cap")
               .when(F.col("_cut_seq").isNotNull() & (F.col("seq") >= F.col("_cut_seq")), "stale_cut")
               .when(F.col("_agent"), "agent")
               .when(F.col("post_link").isNull() | (F.col("post_link") == ""), "no_link")
               .when(F.col("_kept"), "kept")
               .otherwise("repeated_link"))
    return labelled.groupBy("run_id", "group_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def collection_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every observation of every feed fared in the collector, counted per feed."""
    return collection_outcomes_of(observations(spark, base_dir), lexicon_rules(spark, base_dir))

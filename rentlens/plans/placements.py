"""Ad placement jobs: room photos, ad texts, target groups and the attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.dates import clock_text, whole_seconds
from rentlens.operators.ranking import with_position
from rentlens.plans.feeds import extract_post_media
from rentlens.sources.tables import read_table

GROUP_URL_PREFIX = "https://social.example.com/groups/"
SALTS = 64


def group_url(group_id) -> F.Column:
    return F.concat(F.lit(GROUP_URL_PREFIX), group_id)


def _last_segment(path) -> F.Column:
    return F.element_at(F.split(path, "/"), -1)


def room_images(room_files: DataFrame) -> DataFrame:
    """Per (campaign, room): usable photos and missing files sorted by code point, hidden count.

    A usable photo has a size and a last path segment not starting with '.'.
    Rows with a null room are stray files and belong to no room; an empty
    folder (null path) still makes a room.
    """
    hidden = _last_segment(F.col("path")).startswith(".")
    usable = F.col("path").isNotNull() & ~hidden & F.col("size_bytes").isNotNull()
    missing = F.col("path").isNotNull() & F.col("size_bytes").isNull()
    imgs = F.array_sort(F.collect_list(F.when(usable, F.col("path"))))
    return (room_files.where(F.col("room").isNotNull())
            .groupBy("campaign_id", "room")
            .agg(imgs.alias("images"),
                 F.array_sort(F.collect_list(F.when(missing, F.col("path")))).alias("missing"),
                 F.count_if(F.coalesce(hidden, F.lit(False))).alias("hidden"))
            .withColumn("n_images", F.size("images")))


def room_image_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign room's usable photos and its missing, unreadable or hidden files."""
    files = read_table(spark, base_dir, "room_files", ["campaign_id", "room", "path", "size_bytes"])
    return room_images(files).select("campaign_id", "room", "images", "n_images", "missing", "hidden")


def pair_rooms_messages(rooms: DataFrame, messages: DataFrame, footer: str = "") -> DataFrame:
    """The i-th room of a campaign (code-point order) gets its i-th message plus the footer.

    Rooms without a message get null; spare messages are ignored.  Positions are
    found on narrow rows, by many tasks where a campaign is large.
    """
    place = lambda rows, order: with_position(rows, ["campaign_id"], [order], "room_pos").withColumn(
        "room_pos", F.col("room_pos").cast("int"))
    rooms = rooms.join(place(rooms.select("campaign_id", "room"), "room"), ["campaign_id", "room"])
    texts = place(messages.select("campaign_id", "message"), "message")
    paired = rooms.join(texts, ["campaign_id", "room_pos"], "left")
    return paired.withColumn("message", F.when(F.col("message").isNotNull(),
                                               F.concat(F.col("message"), F.lit(footer))))


PLAN_COLUMNS = ["campaign_id", "room_pos", "room", "target_no", "group_id", "group_url", "message",
                "images", "n_images"]


def placement_plan(room_files: DataFrame, messages: DataFrame, targets: DataFrame, footer: str = "") -> DataFrame:
    rooms = room_images(room_files)
    ads = pair_rooms_messages(rooms, messages.select("campaign_id", "message"), footer)
    return (ads.join(targets.select("campaign_id", "target_no", "group_id"), "campaign_id")
            .withColumn("group_url", group_url(F.col("group_id")))
            .select(*PLAN_COLUMNS))


def plan_placements(spark: SparkSession, base_dir: str, footer: str = "") -> DataFrame:
    """Every room's ad, fanned out to every target group of its campaign; nothing is posted."""
    return placement_plan(read_table(spark, base_dir, "room_files"),
                          read_table(spark, base_dir, "ad_messages"),
                          read_table(spark, base_dir, "target_groups"), footer)


def resume_placements(spark: SparkSession, base_dir: str, footer: str = "") -> DataFrame:
    """Planned ads that no attempt has posted yet, with their attempts and whether one may be online unnoticed.

    Attempts are counted per campaign, room and group before they meet the plan.
    """
    address = lambda url: F.regexp_replace(url, r"/\z", "").alias("_url")
    tried = (read_table(spark, base_dir, "post_attempts", ["campaign_id", "room", "group_url", "success"])
             .groupBy("campaign_id", "room", address(F.col("group_url")))
             .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success")).alias("_posted"),
                  (F.count_if(F.col("success").isNull()) > 0).alias("uncertain")))
    plan = plan_placements(spark, base_dir, footer).select("*", address(F.col("group_url")))
    return (plan.join(tried, ["campaign_id", "room", "_url"], "left").where(F.coalesce("_posted", F.lit(0)) == 0)
            .select(*PLAN_COLUMNS, F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.coalesce("uncertain", F.lit(False)).alias("uncertain")))


def plan_repost(spark: SparkSession, base_dir: str, campaign: str | None = None) -> DataFrame:
    """Each stored permalink post planned for every target group of one campaign.

    All rows meet on one campaign, so posts are dealt over ``SALTS`` join keys
    and the narrow target list is repeated for each.  Spark turns the join into
    a broadcast where it measures that list to be small.
    """
    targets = read_table(spark, base_dir, "target_groups", ["campaign_id", "target_no", "group_id"])
    if campaign is None:
        campaign = targets.select(F.min("campaign_id")).first()[0]
    mine = targets.where(F.col("campaign_id") == F.lit(campaign)).select(
        "target_no", "group_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    posts = extract_post_media(spark, base_dir).withColumn(
        "_salt", F.pmod(F.xxhash64("url", "content"), F.lit(SALTS)).cast("int"))
    return posts.join(mine, "_salt").select(
        "url", "target_no", "group_id", group_url(F.col("group_id")).alias("group_url"), "content", "images", "n_images")


def campaign_summary(spark: SparkSession, base_dir: str, footer: str = "") -> DataFrame:
    """Per campaign: rooms, photos, texts, targets, planned posts and attempt outcomes.

    Room counts and planned posts come from the plan table, so a campaign
    without target groups plans nothing and counts no rooms.
    """
    files = read_table(spark, base_dir, "room_files")
    messages = read_table(spark, base_dir, "ad_messages")
    targets = read_table(spark, base_dir, "target_groups")
    plan = placement_plan(files, messages, targets, footer).groupBy("campaign_id").agg(
        F.count_distinct("room").alias("rooms"),
        F.count_distinct(F.when(F.col("n_images") == 0, F.col("room"))).alias("rooms_without_images"),
        F.count(F.lit(1)).alias("planned"))
    msgs = messages.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("messages"))
    tgts = targets.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("targets"))
    att = read_table(spark, base_dir, "post_attempts", ["campaign_id", "success"]).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"), F.count_if(F.col("success").isNull()).alias("unknown"))
    metrics = ["rooms", "rooms_without_images", "planned", "messages", "targets", "attempts", "successes",
               "failures", "unknown"]
    # One row per campaign and part, summed per campaign: a missing part counts 0.
    stacked = None
    for part in [plan, msgs, tgts, att]:
        filled = part.select("campaign_id", *[(F.col(m) if m in part.columns else F.lit(0)).cast("long").alias(m)
                                               for m in metrics])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    files_only = files.select("campaign_id").distinct().select(
        "campaign_id", *[F.lit(0).cast("long").alias(m) for m in metrics])
    totals = stacked.unionByName(files_only).groupBy("campaign_id").agg(*[F.sum(m).alias(m) for m in metrics])
    return totals.select(
        "campaign_id", "rooms", "rooms_without_images", "messages",
        F.greatest(F.col("messages") - F.col("rooms"), F.lit(0)).alias("spare_messages"),
        "targets", "planned", "attempts", "successes", "failures", "unknown")


def latest_outcomes_of(attempts: DataFrame) -> DataFrame:
    """Per (campaign, group_url): the outcome of the highest-seq attempt, arrival order aside."""
    last = F.max(F.struct("seq", "success", "attempted_at"))
    return (attempts.groupBy("campaign_id", "group_url")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("attempts"))
            .select("campaign_id", "group_url", F.col("_last.success").alias("success"), "attempts",
                    F.col("_last.attempted_at").alias("last_attempt_at")))


def latest_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current posting outcome per campaign and exact group URL."""
    return latest_outcomes_of(read_table(spark, base_dir, "post_attempts",
                                         ["seq", "campaign_id", "group_url", "attempted_at", "success"]))


def group_post_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and success rate per target group, URLs with and without a trailing slash joined."""
    att = read_table(spark, base_dir, "post_attempts", ["campaign_id", "group_url", "success"])
    gid = F.regexp_replace(F.col("group_url"), "^" + GROUP_URL_PREFIX.replace(".", r"\."), "")
    gid = F.regexp_replace(gid, "/$", "")
    decided = F.col("successes") + F.col("failures")
    return (att.groupBy(gid.alias("group_id"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success")).alias("successes"),
                 F.count_if(~F.col("success")).alias("failures"),
                 F.count_if(F.col("success").isNull()).alias("unknown"),
                 F.count_distinct("campaign_id").alias("campaigns"))
            .withColumn("success_rate", F.when(decided > 0, F.col("successes") / decided)))


def run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's length in whole seconds and as H:MM:SS."""
    runs = read_table(spark, base_dir, "runs", ["run_id", "kind", "started", "ended"])
    secs = whole_seconds(F.col("started"), F.col("ended"))
    return runs.select("run_id", "kind", secs.alias("seconds"), clock_text(secs).alias("elapsed"))

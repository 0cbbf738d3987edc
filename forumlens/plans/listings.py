"""Jobs over the landed listings: top sets, movement, overlap, history, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.timefmt import (instant, utc_date, utc_offset_minutes,
                                         wall_clock, wall_clock_ntz)
from forumlens.functions.urls import host
from forumlens.operators import landings as L
from forumlens.session import new_work_dir
from forumlens.sources.collections import rebalanced
from forumlens.sources.tables import listings as load_listings

TOP_N = 25


LANDING = ["feed", "snapshot_date", "fetched_at", "landed_at"]


def _current(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The current landings, projected first so the scan reads only ``cols``.

    Rows equal in feed, id, landed_at and snapshot_date are copies, so
    de-duplicating the projection equals de-duplicating whole rows.
    """
    return L.current_landing(load_listings(spark, data_dir).select(*LANDING, "id", *cols))


def top_posts(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """First ``n`` posts of each feed-day's current landing, in listing order."""
    current = _current(spark, data_dir, "listing_pos", "score")
    return L.top_of_listing(current, n).select(
        "feed", "snapshot_date", "rank", "id", "listing_pos", "score")


def _top_sets(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    return top_posts(spark, data_dir, n).select("feed", "snapshot_date", "id", "rank")


def listing_overlap(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Day-over-day overlap of each feed's top set (Jaccard of the id sets)."""
    top = _top_sets(spark, data_dir, n)
    sizes = top.groupBy("feed", "snapshot_date").agg(F.count(F.lit(1)).alias("n_today"))
    before = sizes.select("feed", F.date_add("snapshot_date", 1).alias("snapshot_date"),
                          F.col("n_today").alias("n_yesterday"))
    prev = top.select("feed", F.date_add("snapshot_date", 1).alias("snapshot_date"), "id")
    common = top.join(prev, ["feed", "snapshot_date", "id"]).groupBy(
        "feed", "snapshot_date").agg(F.count(F.lit(1)).alias("n_common"))
    out = (sizes.join(before, ["feed", "snapshot_date"])
                .join(common, ["feed", "snapshot_date"], "left")
                .withColumn("n_common", F.coalesce("n_common", F.lit(0)).cast("bigint")))
    union = F.col("n_today") + F.col("n_yesterday") - F.col("n_common")
    return out.select("feed", "snapshot_date", "n_today", "n_yesterday", "n_common",
                      (F.col("n_common") / union).alias("jaccard"))


def post_persistence(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """How long each post stays in each feed's top set, and its longest run."""
    top = _top_sets(spark, data_dir, n)
    day_num = F.datediff("snapshot_date", F.lit("1970-01-01"))
    island = day_num - F.row_number().over(
        Window.partitionBy("id", "feed").orderBy("snapshot_date"))
    runs = (top.withColumn("island", island)
               .groupBy("id", "feed", "island").agg(F.count(F.lit(1)).alias("run")))
    longest = runs.groupBy("id", "feed").agg(F.max("run").cast("bigint").alias("longest_run"))
    stats = top.groupBy("id", "feed").agg(
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"), F.min("rank").cast("int").alias("best_rank"))
    return stats.join(longest, ["id", "feed"]).select(
        "id", "feed", "first_day", "last_day", "n_days", "longest_run", "best_rank")


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each post's rank in a feed's whole listing since the day before."""
    current = _current(spark, data_dir, "listing_pos", "score")
    ranks = L.top_of_listing(current, None).select("feed", "snapshot_date", "id", "rank", "score")
    prev = ranks.select("feed", F.date_add("snapshot_date", 1).alias("snapshot_date"), "id",
                        F.col("rank").alias("previous_rank"), F.col("score").alias("prev_score"))
    return ranks.join(prev, ["feed", "snapshot_date", "id"]).select(
        "feed", "snapshot_date", "id", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("movement"),
        (F.col("score") - F.col("prev_score")).alias("score_delta"))


def cross_feed_posts(spark: SparkSession, data_dir: str, front: str = "all") -> DataFrame:
    """Posts listed in the front feed and in another feed on the same day."""
    current = _current(spark, data_dir, "listing_pos", "subreddit").select(
        "feed", "snapshot_date", "id", "listing_pos", "subreddit")
    main = current.where(F.col("feed") == front).select(
        "snapshot_date", "id", F.col("listing_pos").alias("rank_all"))
    other = current.where(F.col("feed") != front)
    both = main.join(other, ["snapshot_date", "id"])
    return both.groupBy("snapshot_date", "id", "rank_all").agg(
        F.min("listing_pos").alias("best_other_pos"),
        F.count_distinct("feed").alias("n_other_feeds"),
        F.max(F.col("feed") == F.col("subreddit")).alias("in_own_feed"),
    ).select("snapshot_date", "id", "rank_all", "best_other_pos", "n_other_feeds", "in_own_feed")


def link_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites that each feed's posts link to, counting a post once per feed."""
    posts = load_listings(spark, data_dir).select("feed", "id", host("url").alias("domain"))
    per_post = posts.dropDuplicates(["feed", "id", "domain"])
    counts = per_post.groupBy("feed", "domain").agg(F.count_distinct("id").alias("n_posts"))
    totals = posts.groupBy("feed").agg(F.count_distinct("id").alias("feed_posts"))
    return counts.join(totals, "feed").select(
        "feed", "domain", "n_posts", (F.col("n_posts") / F.col("feed_posts")).alias("share"))


def posts_per_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New posts per US/Pacific calendar day and hour of creation."""
    posts = load_listings(spark, data_dir).groupBy("id").agg(F.min("created").alias("created"))
    local = wall_clock_ntz(instant("created"))
    return (posts.select(F.to_date(local).alias("local_day"),
                         F.hour(local).cast("int").alias("local_hour"))
                 .groupBy("local_day", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's score, comments and position across its fetches, per feed."""
    rows = load_listings(spark, data_dir)
    one = L.latest_by(rows, ["id", "feed", "fetched_at"], [F.col("landed_at")],
                      ["snapshot_date", "listing_pos", "score", "num_comments", "created"])
    prev = F.lag("score").over(Window.partitionBy("id", "feed").orderBy("fetched_at"))
    age = (F.unix_micros("fetched_at") - F.col("created") * 1e6) / 3.6e9
    return one.select(
        "id", "feed", "fetched_at", "snapshot_date", "listing_pos", "score", "num_comments",
        age.alias("age_hours"), (F.col("score") - prev).alias("score_change"))


def posts_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post records shaped into the posts table, with Pacific wall clock."""
    rows = load_listings(spark, data_dir)
    ts = instant("created")
    return rows.select(
        "title", "score", "id", "subreddit", "url", "num_comments",
        F.col("selftext").alias("body"), ts.alias("created_utc"),
        wall_clock(ts).alias("created_local"), utc_offset_minutes(ts).alias("utc_offset_minutes"),
        "feed", "snapshot_date")


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside each feed's collected range with no landed listing."""
    days = load_listings(spark, data_dir).select("feed", "snapshot_date").distinct()
    nxt = F.lead("snapshot_date").over(Window.partitionBy("feed").orderBy("snapshot_date"))
    gaps = (days.withColumn("next_day", nxt)
                .where(F.datediff("next_day", "snapshot_date") > 1)
                .select("feed",
                        (F.datediff("next_day", "snapshot_date") - 1).cast("int").alias("gap_length"),
                        F.explode(F.sequence(F.date_add("snapshot_date", 1),
                                             F.date_sub("next_day", 1))).alias("missing_date")))
    return gaps.select("feed", "missing_date", "gap_length")


def listing_position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listings whose positions are not the unbroken run 1..n."""
    rows = L.exact_distinct(load_listings(spark, data_dir).select(
        "feed", "snapshot_date", "landed_at", "id", "listing_pos"))
    key = ["feed", "snapshot_date", "landed_at"]
    per_pos = rows.groupBy(*key, "listing_pos").agg(F.count_distinct("id").alias("ids"))
    repeated = per_pos.groupBy(*key).agg(
        F.count_if(F.col("ids") > 1).alias("repeated_pos"),
        F.count_if(F.col("listing_pos") >= 1).alias("present"))
    stats = rows.groupBy(*key).agg(F.count_distinct("id").alias("n_posts"),
                                   F.max("listing_pos").alias("max_pos"))
    out = stats.join(repeated, key).withColumn(
        "missing", F.greatest(F.col("max_pos") - F.col("present"), F.lit(0)).cast("bigint"))
    return out.where((F.col("missing") > 0) | (F.col("repeated_pos") > 0)).select(
        *key, "n_posts", "max_pos", "missing", F.col("repeated_pos").cast("bigint"))


def _rules() -> dict[str, F.Column]:
    c = F.col
    expected_file = F.concat(c("feed"), F.lit("_posts_"),
                             F.date_format("snapshot_date", "yyyy-MM-dd"), F.lit(".csv"))
    fetched_day = utc_date(c("fetched_at"))
    return {
        "R1": c("id").rlike("^[0-9a-z]{5,8}$"),
        "R2": c("num_comments") >= 0,
        "R3": c("listing_pos") >= 1,
        "R4": instant("created") <= c("fetched_at"),
        "R5": c("url").startswith("http://") | c("url").startswith("https://"),
        "R6": c("source_file") == expected_file,
        "R7": (fetched_day == c("snapshot_date"))
              | (fetched_day == F.date_add("snapshot_date", 1)),
    }


def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed post row against the rules; quarantine the failures.

    A null in a checked column fails that rule. Valid rows go to the posts
    table, failing rows (one per broken rule) to the quarantine table.
    """
    rows = load_listings(spark, data_dir)
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _rules().items()
    ]))
    checked = rows.withColumn("failed_rules", failed)
    work = new_work_dir(spark, "listing_validation")
    rebalanced(checked.where(F.size("failed_rules") == 0).drop("failed_rules"), L.FEED_DAY).write.partitionBy(
        "snapshot_date", "feed").parquet(f"{work}/posts")
    (checked.where(F.size("failed_rules") > 0)
        .select("*", F.explode("failed_rules").alias("rule")).drop("failed_rules")
        .write.parquet(f"{work}/quarantine"))
    return spark.read.parquet(f"{work}/quarantine").select(
        "id", "feed", "snapshot_date", "landed_at", "listing_pos", "rule")

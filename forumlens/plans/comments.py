"""Jobs over fetched comment nodes, alone or matched to their listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.text import tokens, without_stop_words
from forumlens.functions.timefmt import (instant, utc_offset_minutes, wall_clock_ntz,
                                         wall_clock_text, week_start)
from forumlens.operators import landings as L
from forumlens.sources.tables import comment_nodes as load_comments
from forumlens.sources.tables import listings as load_listings

GONE = ["[deleted]", "[removed]"]
KEY = ["feed", "snapshot_date"]


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_comments(spark, data_dir).where(F.col("kind") == "comment")


def _latest_comment(spark: SparkSession, data_dir: str, payload: list[str]) -> DataFrame:
    """Per comment_id, the version with the greatest fetched_at (then landed_at)."""
    return L.latest_by(_comments(spark, data_dir), ["comment_id"],
                       [F.col("fetched_at"), F.col("landed_at")], payload)


def comments_flatten(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Every fetched comment of each feed-day's top ``n`` posts, any depth.

    Placeholders are dropped; equal bodies of distinct comments all stay.
    """
    current = L.current_landing(load_listings(spark, data_dir).select(
        *KEY, "fetched_at", "landed_at", "id", "listing_pos"))
    top = L.top_of_listing(current, n).select(*KEY, F.col("id").alias("post_id"), "fetched_at")
    picked = _comments(spark, data_dir).join(top, [*KEY, "post_id", "fetched_at"], "left_semi")
    return picked.select(*KEY, "post_id", "comment_id", F.col("body").alias("comment")).distinct()


def posts_comments_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment with the fields of the post it was fetched with (left join)."""
    posts = L.latest_by(load_listings(spark, data_dir), ["id", *KEY, "fetched_at"],
                        [F.col("landed_at")], ["title", "subreddit", "score", "listing_pos"])
    comments = _comments(spark, data_dir).select(
        "comment_id", *KEY, "fetched_at", "post_id", "body").distinct()
    joined = comments.join(posts.withColumnRenamed("id", "post_id"),
                           ["post_id", *KEY, "fetched_at"], "left")
    return joined.select("comment_id", *KEY, "fetched_at", "post_id", "body", "title",
                         "subreddit", F.col("score").alias("post_score"), "listing_pos")


def feed_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed-day current landing: posts, scores, comments, gone and placeholders.

    Copies of a comment row are told by its key, so text never shuffles.
    """
    listings = load_listings(spark, data_dir).select(*KEY, "fetched_at", "landed_at", "id",
                                                     "score")
    posts = L.current_landing(listings).groupBy(*KEY).agg(
        F.count_distinct("id").alias("n_posts"), F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"))
    raw = load_comments(spark, data_dir)
    nodes = raw.select(*KEY, "fetched_at", "kind",
                       F.coalesce(F.col("body").isin(GONE), F.lit(False)).alias("gone"),
                       "comment_id", "landed_at")
    comments = L.current_comments(nodes, listings).groupBy(*KEY).agg(
        F.count_if(F.col("kind") == "comment").alias("n_comments"),
        F.count_if((F.col("kind") == "comment") & F.col("gone")).alias("n_gone"),
        F.count_if(F.col("kind") == "more").alias("n_placeholders"))
    out = posts.join(comments, KEY, "left")
    return out.select(*KEY, "n_posts", "mean_score", "max_score",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_comments", "n_gone", "n_placeholders")])


def community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts created per community and Pacific month, and their distinct comments."""
    posts = load_listings(spark, data_dir).groupBy("id").agg(
        F.min("subreddit").alias("subreddit"), F.min("created").alias("created"))
    month = F.date_format(wall_clock_ntz(instant("created")), "yyyy-MM")
    posts = posts.select("id", "subreddit", month.alias("month"))
    per_post = (_comments(spark, data_dir).select("post_id", "comment_id").distinct()
                .groupBy("post_id").agg(F.count(F.lit(1)).alias("n")))
    joined = posts.join(per_post, posts.id == per_post.post_id, "left")
    out = joined.groupBy("subreddit", "month").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_comments"))
    return out.withColumn("mean_comments", F.col("n_comments") / F.col("n_posts"))


def deleted_comment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of comments gone (deleted or removed) per community and week."""
    # Only the removal state of a body matters here, so it is computed before
    # the latest version is chosen and no comment text is shuffled.
    rows = _comments(spark, data_dir).withColumns({
        "deleted": F.coalesce(F.col("body") == "[deleted]", F.lit(False)),
        "removed": F.coalesce(F.col("body") == "[removed]", F.lit(False))})
    latest = L.latest_by(rows, ["comment_id"], [F.col("fetched_at"), F.col("landed_at")],
                         ["post_id", "deleted", "removed", "snapshot_date"])
    posts = load_listings(spark, data_dir).groupBy("id").agg(F.min("subreddit").alias("subreddit"))
    joined = latest.join(posts, latest.post_id == posts.id, "left")
    out = joined.groupBy("subreddit", week_start(F.col("snapshot_date")).alias("week")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if("deleted").alias("n_deleted"),
        F.count_if("removed").alias("n_removed"))
    return out.withColumn(
        "gone_share", (F.col("n_deleted") + F.col("n_removed")) / F.col("n_comments"))


def _versions(spark: SparkSession, data_dir: str, payload: list[str]) -> DataFrame:
    """One row per comment_id and fetched_at (the latest landing of that fetch)."""
    return L.latest_by(_comments(spark, data_dir), ["comment_id", "fetched_at"],
                       [F.col("landed_at")], payload)


def edited_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive fetches of a comment whose bodies differ."""
    versions = _versions(spark, data_dir, ["post_id", "body"])
    w = Window.partitionBy("comment_id").orderBy("fetched_at")
    paired = versions.select(
        "comment_id", "post_id",
        F.lag("fetched_at").over(w).alias("from_fetched_at"),
        F.col("fetched_at").alias("to_fetched_at"),
        F.lag("body").over(w).alias("old_body"), F.col("body").alias("new_body"))
    changed = paired.where(F.col("from_fetched_at").isNotNull()
                           & ~F.col("old_body").eqNullSafe(F.col("new_body")))
    change = (F.when(F.col("new_body") == "[deleted]", "deleted")
              .when(F.col("new_body") == "[removed]", "removed").otherwise("edited"))
    return changed.select("comment_id", "from_fetched_at", "to_fetched_at", "post_id",
                          "old_body", "new_body", change.alias("change"))


def comment_score_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score change between first and last fetch, by age at first fetch."""
    rows = _comments(spark, data_dir)
    per = rows.groupBy("comment_id").agg(
        F.min(F.struct("fetched_at", "score", "created")).alias("first"),
        F.max(F.struct("fetched_at", "score")).alias("last"),
        F.count_distinct("fetched_at").alias("n_fetches"))
    per = per.where(F.col("n_fetches") >= 2)
    age = (F.unix_micros("first.fetched_at") - F.col("first.created") * 1e6) / 3.6e9
    # least() skips nulls; comments without a creation time have a bucket of their own, null.
    bucket = F.when(age.isNotNull(), F.least(F.floor(age / 6) * 6, F.lit(48))).cast("int")
    change = F.col("last.score") - F.col("first.score")
    return per.select(bucket.alias("age_bucket"), change.alias("change")).groupBy(
        "age_bucket").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.avg("change").alias("mean_change"),
        (F.count_if(F.col("change") < 0) / F.count(F.lit(1))).alias("share_dropped"))


def duplicate_comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment texts posted by two or more distinct comments."""
    latest = _latest_comment(spark, data_dir, ["post_id", "body", "created"])
    kept = latest.where(F.col("body").isNotNull() & ~F.col("body").isin(GONE))
    out = kept.groupBy("body").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct("post_id").alias("n_posts"),
        F.min(instant("created")).alias("first_created"))
    return out.where(F.col("n_comments") >= 2)


def created_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment creation instants with their US/Pacific wall clock and offset."""
    per = (load_comments(spark, data_dir).where(F.col("created").isNotNull())
           .groupBy("comment_id").agg(F.min("created").alias("created")))
    ts = instant("created")
    return per.select("comment_id", ts.alias("created_utc"), wall_clock_text(ts).alias("local_wall"),
                      utc_offset_minutes(ts).alias("utc_offset_minutes"))


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched nodes whose post is missing from the listing they were fetched with.

    Copies of a row are told by its key, so comment text is never read.
    """
    key = [*KEY, "fetched_at"]
    posts = load_listings(spark, data_dir).select(F.col("id").alias("post_id"), *key)
    raw = load_comments(spark, data_dir)
    nodes = raw.select("post_id", *key, "kind", "comment_id", "landed_at").distinct()
    orphans = nodes.join(posts, ["post_id", *key], "left_anti")
    return orphans.groupBy("post_id", *key).agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("kind") == "comment").alias("n_comments"))


def comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported comment counts of listed posts against the comments fetched.

    Copies of a comment row are told by its key, so its text is never read.
    """
    key = [*KEY, "fetched_at"]
    posts = L.latest_by(load_listings(spark, data_dir), ["id", *key], [F.col("landed_at")],
                        ["num_comments"])
    raw = load_comments(spark, data_dir)
    distinct = raw.select("post_id", *key, "kind", "comment_id", "landed_at").distinct()
    nodes = distinct.groupBy(F.col("post_id").alias("id"), *key).agg(
        F.count_if(F.col("kind") == "comment").alias("fetched"),
        F.count_if(F.col("kind") == "more").alias("placeholders"))
    out = posts.join(nodes, ["id", *key], "left")
    fetched = F.coalesce("fetched", F.lit(0)).cast("bigint")
    return out.select("id", *key, F.col("num_comments").alias("reported"), fetched.alias("fetched"),
                      F.coalesce("placeholders", F.lit(0)).cast("bigint").alias("placeholders"),
                      (F.col("num_comments") - fetched).alias("gap"))


def top_terms_by_feed(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Most frequent non-stop words of each feed-day's latest thread fetches."""
    rows = _comments(spark, data_dir).where(F.col("body").isNotNull()).select(
        *KEY, "landed_at", "comment_id", "post_id", "fetched_at", "body").dropDuplicates(
        [*KEY, "landed_at", "comment_id"])
    latest = rows.groupBy(*KEY, "post_id").agg(F.max("fetched_at").alias("fetched_at"))
    kept = rows.join(latest, [*KEY, "post_id", "fetched_at"], "left_semi")
    terms = kept.select(*KEY, F.explode(without_stop_words(tokens("body"))).alias("term"))
    counts = terms.groupBy(*KEY, "term").agg(F.count(F.lit(1)).alias("n"))
    ranked = L.ranked(counts, KEY, [F.desc("n"), F.asc("term")])
    return ranked.where(F.col("rank") <= n).select(*KEY, "rank", "term", "n")


def thread_velocity(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """How fast threads fill up: comments per hour over each post's first day.

    A post's creation instant and community come from its listings rows; each
    distinct comment counts once, at the creation instant of its latest
    version, in hour offset floor((comment - post) / 1 h) when that falls in
    0..hours-1. One row per community and hour offset with at least one
    comment: n_comments, n_posts (posts with a comment in that hour) and
    comments_per_post (n_comments over all listed posts of the community).
    """
    posts = load_listings(spark, data_dir).groupBy("id").agg(
        F.min("subreddit").alias("subreddit"), F.min("created").alias("post_created"))
    sizes = posts.groupBy("subreddit").agg(F.count(F.lit(1)).alias("listed_posts"))
    latest = _latest_comment(spark, data_dir, ["post_id", "created"])
    joined = latest.join(posts, latest.post_id == posts.id)
    offset = F.floor((F.col("created") - F.col("post_created")) / 3600).cast("int")
    timed = joined.select("subreddit", "post_id", offset.alias("hour_offset")).where(
        (F.col("hour_offset") >= 0) & (F.col("hour_offset") < hours))
    out = timed.groupBy("subreddit", "hour_offset").agg(
        F.count(F.lit(1)).alias("n_comments"), F.count_distinct("post_id").alias("n_posts"))
    return out.join(sizes, "subreddit").select(
        "subreddit", "hour_offset", "n_comments", "n_posts",
        (F.col("n_comments") / F.col("listed_posts")).alias("comments_per_post"))

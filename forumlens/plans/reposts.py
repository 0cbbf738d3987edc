"""Jobs on posts that repeat each other across communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.timefmt import instant
from forumlens.operators.landings import newest_first
from forumlens.sources.tables import listings, load_table

WEEK = 7 * 86_400
_DAY = 86_400


def _day(at):
    return F.floor(F.col(at) / _DAY).alias("day")


def current_posts(rows: DataFrame) -> DataFrame:
    """One row per post with its latest fields and its best listing position by feed."""
    fields = ["title", "url", "subreddit", "created"]
    latest = F.struct(newest_first("fetched_at").alias("o1"), newest_first("landed_at").alias("o2"), "feed", *fields)
    by_feed = rows.groupBy("id", "feed").agg(F.min(latest).alias("latest"), F.min("listing_pos").alias("pos"))
    # A post stands in few feeds, so their positions fit one row.
    posts = by_feed.groupBy("id").agg(F.min("latest").alias("latest"), F.map_from_entries(
        F.collect_list(F.struct("feed", "pos"))).alias("positions"))
    return posts.select("id", *[f"latest.{f}" for f in fields], "positions")


def communities_near(posts: DataFrame, key: list[str], near: int = WEEK) -> DataFrame:
    """Add ``n_communities``: how many communities posted the same within ``near`` seconds.

    Posts are (``key``, subreddit, created). A community's posts of a day cover one stretch of
    time each side of them; stretches that touch become one. Then as many communities are near
    as stretches have started less those that have ended. The running count goes over whole days
    first and then within each day, so that what is posted very often is no single task's work.
    """
    daily = posts.groupBy(*key, "subreddit", _day("created")).agg(F.min("created").alias("first"),
                                                                  F.max("created").alias("last"))
    of_community = Window.partitionBy(*key, "subreddit").orderBy("day")
    ends = daily.withColumns({"before": F.lag("last").over(of_community), "after": F.lead("first").over(of_community)})
    starts_here = F.coalesce(F.col("first") - F.col("before") > 2 * near, F.lit(True))
    ends_here = F.coalesce(F.col("after") - F.col("last") > 2 * near, F.lit(True))
    # At one instant starts come first, then posts, then ends: the limits belong to the stretch.
    events = ends.select(*key, F.inline(F.array(
        F.struct((F.col("first") - near).alias("at"), F.lit(0).alias("turn"), starts_here.cast("int").alias("step")),
        F.struct((F.col("last") + near).alias("at"), F.lit(2).alias("turn"), (-ends_here.cast("int")).alias("step")))))
    events = events.where("step != 0").unionByName(
        posts.withColumns({"at": F.col("created"), "turn": F.lit(1), "step": F.lit(0)}), allowMissingColumns=True)
    events = events.withColumn("day", _day("at"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*key, "day").agg(F.sum("step").alias("steps")).withColumn(
        "open", F.coalesce(F.sum("steps").over(earlier), F.lit(0))).drop("steps")
    within = Window.partitionBy(*key, "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("so_far", F.sum("step").over(within)).where("turn = 1")
    return counted.join(days, [*key, "day"]).withColumn("n_communities", F.col("open") + F.col("so_far")).drop(
        "at", "turn", "step", "day", "open", "so_far")


def earliest_near(posts: DataFrame, key: list[str], near: int = WEEK) -> DataFrame:
    """Add ``earliest``: when the first of the same posts within ``near`` seconds before was created.

    That is the next post after a point ``near`` seconds earlier: one of the same day, or
    the first one of the next day with posts.
    """
    points = posts.withColumn("at", F.col("created") - near)
    events = points.withColumn("turn", F.lit(0)).unionByName(
        posts.select(*key, F.col("created").alias("at"), F.lit(1).alias("turn"), F.col("created").alias("found"))
        .distinct(), allowMissingColumns=True).withColumn("day", _day("at"))
    ahead = Window.partitionBy(*key, "day").orderBy(F.desc("at"), F.desc("turn")).rowsBetween(
        Window.unboundedPreceding, 0)
    later = Window.partitionBy(*key).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*key, "day").agg(F.min("found").alias("first")).withColumn(
        "next", F.last("first", ignorenulls=True).over(later)).drop("first")
    return events.withColumn("found", F.last("found", ignorenulls=True).over(ahead)).where("turn = 0").join(
        days, [*key, "day"]).withColumn("earliest", F.coalesce("found", "next")).drop("at", "turn", "day", "found", "next")


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose title or link also stood in another community within a week.

    Titles compare in lower case with single spaces, links as they are; blank ones match
    nothing. ``lag_hours`` is the time since the first such post, ``best_pos`` and
    ``best_all_pos`` the post's best places in its own and in the front feed.
    """
    rows = listings(spark, data_dir).unionByName(load_table(spark, data_dir, "sharing_listings"), True)
    title = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " "))
    posts = current_posts(rows)
    matches = posts.select(
        "id", "subreddit", "created", F.col("positions")[F.col("subreddit")].alias("best_pos"),
        F.col("positions")["all"].alias("best_all_pos"),
        F.inline(F.array(F.struct(F.lit("title").alias("match_kind"), title.alias("match_value")),
                         F.struct(F.lit("link").alias("match_kind"), F.col("url").alias("match_value"))))
    ).where(F.col("match_value").rlike(r"\S"))
    key = ["match_kind", "match_value"]
    shared = matches.groupBy(*key).agg(F.min("subreddit").alias("a"), F.max("subreddit").alias("b")).where("a != b")
    shared = matches.join(shared, key, "left_semi")
    # The first of a post's near posts may be in one community only, so it is sought among all of them.
    near = earliest_near(communities_near(shared, key), key).where("n_communities >= 2")
    return near.select("match_kind", "id", "match_value", "subreddit", instant("created").alias("created_utc"),
                       F.col("n_communities").cast("bigint").alias("n_communities"),
                       ((F.col("created") - F.col("earliest")) / 3600).alias("lag_hours"), "best_pos", "best_all_pos")

"""Jobs on the document collections and the snapshot tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import landings as L
from forumlens.session import new_work_dir
from forumlens.sources import csv_files, snapshots
from forumlens.sources.collections import (Store, export_json_lines, rows_to_documents,
                                           scan_documents)
from forumlens.sources.tables import annotated_tweets, comment_nodes, listings

GONE = ["[deleted]", "[removed]"]


class MissingFeedDay(LookupError):
    """No landed rows exist for the requested feed and day."""


def _store(spark: SparkSession, job: str) -> Store:
    return Store(spark, new_work_dir(spark, job))


def latest_day(df: DataFrame, feed: str | None = None) -> dt.date:
    """The most recent snapshot day (of one feed, when given)."""
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    day = df.agg(F.max("snapshot_date")).first()[0]
    if day is None:
        raise MissingFeedDay(f"no landed rows for feed {feed!r}")
    return day


def collection_append(spark: SparkSession, data_dir: str,
                      day: dt.date | None = None) -> DataFrame:
    """Append every post row, then day ``day``'s rows again: repeats stay."""
    rows = listings(spark, data_dir)
    day = day or latest_day(rows)
    store = _store(spark, "collection_append")
    store.append("posts", rows)
    store.append("posts", rows.where(F.col("snapshot_date") == F.lit(day)))
    return store.read("posts").groupBy("feed", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"))


def collection_drop(spark: SparkSession, data_dir: str, feed: str = "all",
                    day: dt.date | None = None) -> DataFrame:
    """Fill the posts collection, drop it, and start it again from one feed-day."""
    rows = listings(spark, data_dir)
    day = day or latest_day(rows, feed)
    store = _store(spark, "collection_drop")
    store.append("posts", rows)
    store.drop("posts")
    store.append("posts", rows.where((F.col("feed") == feed)
                                     & (F.col("snapshot_date") == F.lit(day))))
    return store.read("posts").select("id", "feed", "snapshot_date", "listing_pos", "landed_at")


def collection_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank the text of moderated posts and mark them, into a new collection."""
    store = _store(spark, "collection_update")
    store.append("posts", listings(spark, data_dir))
    updated = store.update("posts", "posts_moderated", F.col("selftext").isin(GONE), {
        "selftext": F.lit(None).cast("string"),
        "moderated": F.lit(True),
    })
    return updated.select("id", "feed", "snapshot_date", "landed_at", "selftext", "moderated")


def collection_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair collections filled with copies: one of each identical row stays."""
    store = _store(spark, "collection_dedup")
    out = None
    for name, df in (("listings", listings(spark, data_dir)),
                     ("comment_nodes", comment_nodes(spark, data_dir))):
        store.append(name, df)
        repaired = store.dedup(name, f"{name}_repaired")
        before = store.read(name).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_before"))
        after = repaired.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_after"))
        part = before.join(after, "snapshot_date", "left").select(
            F.lit(name).alias("table_name"), "snapshot_date", "n_before",
            F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"))
        out = part if out is None else out.unionByName(part)
    return out


def collection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment documents that are present (not gone) per snapshot day."""
    rows = comment_nodes(spark, data_dir)
    match = ((F.col("kind") == "comment") & F.col("body").isNotNull()
             & ~F.col("body").isin(GONE))
    return rows.groupBy("snapshot_date").agg(
        F.count_if(F.coalesce(match, F.lit(False))).alias("n_matching"))


def collection_find(spark: SparkSession, data_dir: str, post_id: str = "x2qxvk",
                    min_score: int = 100) -> DataFrame:
    """High-scoring comments of one thread, chosen fields only."""
    match = ((F.col("kind") == "comment") & (F.col("score") >= min_score)
             & (F.col("post_id") == post_id))
    return comment_nodes(spark, data_dir).where(match).select(
        "comment_id", "body", "score", "snapshot_date")


def collection_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export comments as JSON lines per snapshot day and read them back."""
    cols = ["comment_id", "post_id", "parent_id", "kind", "body", "score", "created", "feed",
            "source_file"]
    path = f"{new_work_dir(spark, 'comments_export')}/json"
    export_json_lines(comment_nodes(spark, data_dir).select(*cols, "snapshot_date"), path,
                      "snapshot_date")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in schemas.COMMENT_NODES.fields if f.name in cols)
    return spark.read.schema(f"{schema}, snapshot_date date").json(path).select(
        *cols, "snapshot_date")


def rows_to_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row as a JSON document keyed by column name."""
    return rows_to_documents(annotated_tweets(spark, data_dir), "id")


def scan_collection(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Load a schemaless collection of JSON documents, one string column per key."""
    docs = scan_documents(spark, path)
    return docs.select(*columns) if columns else docs


def labelled_texts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled file into its collection, keyed on id: a reload adds nothing."""
    store = _store(spark, "labelled_texts")
    rows = annotated_tweets(spark, data_dir)
    for _ in range(2):
        load_once(store, "labelled_texts", rows, "id")
    return store.read("labelled_texts").select("id", "tweet", "class")


def load_once(store: Store, collection: str, df: DataFrame, key: str) -> None:
    """Append only the rows whose key the collection does not hold yet."""
    if store.exists(collection):
        df = df.join(store.read(collection).select(key), key, "left_anti")
    store.append(collection, df)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish comments as header CSV, in place of an earlier version, and read them back."""
    rows = comment_nodes(spark, data_dir).select("comment_id", "post_id", "kind", "body")
    path = f"{new_work_dir(spark, 'csv_sink')}/comments"
    csv_files.publish_csv(rows, path)
    return csv_files.read_published(spark, path)


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each feed-day's last landing in a table partitioned by day and feed.

    The last landing (latest landed_at, then fetched_at) of every feed-day is
    chosen in one pass and written with dynamic partition overwrite, which is
    what writing the landings one after another leaves behind.
    """
    rows = listings(spark, data_dir)
    last = L.latest_by(rows, L.FEED_DAY, [F.col("landed_at"), F.col("fetched_at")],
                       ["landed_at", "fetched_at"], prefix="last_")
    kept = L.exact_distinct(rows.join(
        last.withColumnsRenamed({"last_landed_at": "landed_at", "last_fetched_at": "fetched_at"}),
        [*L.FEED_DAY, "landed_at", "fetched_at"], "left_semi"))
    store = _store(spark, "snapshot_sink")
    snapshots.create_snapshot_table(store, "posts", schemas.LISTINGS)
    snapshots.write_feed_days(store, "posts", kept)
    return store.read("posts").select("id", "feed", "snapshot_date", "listing_pos", "score",
                                      "landed_at")


def _feed_day(spark: SparkSession, data_dir: str, feed: str, day: dt.date | None):
    rows = listings(spark, data_dir)
    day = day or latest_day(rows, feed)
    chosen = rows.where((F.col("feed") == feed) & (F.col("snapshot_date") == F.lit(day)))
    if chosen.isEmpty():
        raise MissingFeedDay(f"no landed listing for feed {feed!r} on {day}")
    posts = L.current_landing(chosen)
    fetched = posts.select("fetched_at").distinct()
    nodes = comment_nodes(spark, data_dir).where(
        (F.col("feed") == feed) & (F.col("snapshot_date") == F.lit(day)))
    nodes = L.exact_distinct(nodes.join(fetched, "fetched_at", "left_semi"))
    return day, posts, nodes


def snapshot_scan(spark: SparkSession, data_dir: str, feed: str = "all",
                  day: dt.date | None = None) -> DataFrame:
    """Posts and comments landed for one feed and day; a missing day is an error."""
    _, posts, nodes = _feed_day(spark, data_dir, feed, day)
    p = posts.select(F.lit("post").alias("row_kind"), F.col("id").alias("post_id"),
                     F.lit(None).cast("string").alias("comment_id"), "listing_pos",
                     F.lit(None).cast("string").alias("kind"))
    c = nodes.select(F.lit("comment").alias("row_kind"), "post_id", "comment_id",
                     F.lit(None).cast("bigint").alias("listing_pos"), "kind")
    return p.unionByName(c)


def _typed(df: DataFrame, schema) -> DataFrame:
    """Bring landed columns to the declared types.

    Columns already of their type are kept; text (as CSV landings hold) is
    read with ``try_cast``, so an unreadable value becomes null instead of
    failing the load; missing columns are null.
    """
    have = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType.simpleString():
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast("string").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


POST_TABLE = ["post_id", "title", "score", "subreddit", "url", "num_comments", "body",
              "created", "feed", "snapshot_date"]
COMMENT_TABLE = ["post_id", "comment_id", "comment", "feed", "snapshot_date"]


def daily_snapshot_ingest(spark: SparkSession, data_dir: str, feed: str = "all",
                          day: dt.date | None = None, n: int = 25) -> DataFrame:
    """Load one feed-day's top posts and their comments into snapshot tables.

    Rerunning replaces only that feed-day, also when the new landing is empty.
    """
    day, posts, nodes = _feed_day(spark, data_dir, feed, day)
    posts = _typed(posts, schemas.LISTINGS)
    top = L.top_of_listing(posts, n)
    post_rows = top.select(
        F.col("id").alias("post_id"), "title", "score", "subreddit", "url", "num_comments",
        F.col("selftext").alias("body"), F.timestamp_seconds("created").alias("created"),
        "feed", "snapshot_date")
    comments = _typed(nodes, schemas.COMMENT_NODES).where(F.col("kind") == "comment")
    comments = comments.join(top.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    comment_rows = L.latest_by(comments, ["comment_id"], [F.col("landed_at")],
                               ["post_id", "body", "feed", "snapshot_date"]).select(
        "post_id", "comment_id", F.col("body").alias("comment"), "feed", "snapshot_date")

    store = _store(spark, "daily_snapshot")
    post_schema = post_rows.schema
    comment_schema = comment_rows.schema
    snapshots.create_snapshot_table(store, "posts", post_schema)
    snapshots.create_snapshot_table(store, "comments", comment_schema)
    for _ in range(2):
        snapshots.replace_feed_day(store, "posts", post_rows, feed, day)
        snapshots.replace_feed_day(store, "comments", comment_rows, feed, day)

    stored_posts = store.read("posts").where(
        (F.col("feed") == feed) & (F.col("snapshot_date") == F.lit(day)))
    stored_comments = store.read("comments").where(
        (F.col("feed") == feed) & (F.col("snapshot_date") == F.lit(day)))
    none = F.lit(None)
    p = stored_posts.select(
        F.lit("post").alias("row_kind"), "feed", "snapshot_date", "post_id",
        none.cast("string").alias("comment_id"), "title", "score", "subreddit", "url",
        "num_comments", "body", "created", none.cast("string").alias("comment"))
    c = stored_comments.select(
        F.lit("comment").alias("row_kind"), "feed", "snapshot_date", "post_id", "comment_id",
        *[none.cast(t).alias(n) for n, t in (("title", "string"), ("score", "bigint"),
                                             ("subreddit", "string"), ("url", "string"),
                                             ("num_comments", "bigint"), ("body", "string"),
                                             ("created", "timestamp"))],
        "comment")
    return p.unionByName(c)

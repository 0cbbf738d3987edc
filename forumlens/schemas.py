"""Declared schemas of the landed tables and of the stored collections."""

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("created", T.DoubleType()),
    T.StructField("feed", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("listing_pos", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

COMMENT_NODES = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created", T.DoubleType()),
    T.StructField("feed", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

ANNOTATED_TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("class", T.StringType()),
])

RAW_TABLES = {
    "listings": LISTINGS,
    "comment_nodes": COMMENT_NODES,
    "annotated_tweets": ANNOTATED_TWEETS,
}

"""Streaming counts of comments per creation hour and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.functions.timefmt import utc_date
from forumlens.sources.collections import Store
from forumlens.streaming.runner import landed_stream, on_days_of, run_available

SEEN_KEY = ["feed", "comment_id"]


def hour_start(epoch_seconds: str) -> F.Column:
    """The UTC hour an epoch-seconds instant falls in, whatever the session zone."""
    return F.timestamp_seconds((F.floor(F.col(epoch_seconds) / 3600) * 3600).cast("bigint"))


def record_new_comments(store: Store, table: str):
    """foreachBatch sink: remember each (feed, comment_id) once, with its hour.

    A comment's creation hour never changes, so the seen table is partitioned
    by the UTC day of that hour and a micro-batch only reads the days it
    touches; refetches, repeats and late rows never count twice.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.where((F.col("kind") == "comment") & F.col("created").isNotNull())
                  .select("feed", "comment_id", "post_id", hour_start("created").alias("hour_start"))
                  .dropDuplicates(SEEN_KEY)
                  .withColumn("created_day", utc_date(F.col("hour_start"))))
        if store.exists(table):
            seen = on_days_of(store.read(table), rows, "created_day").select(*SEEN_KEY)
            rows = rows.join(seen, SEEN_KEY, "left_anti")
        store.append(table, rows, partition_by=["created_day"])

    return batch


def hourly_comment_volume(store: Store, comments_folder: str, checkpoint_dir: str,
                          table: str = "seen_comments") -> DataFrame:
    """Comments and posts per creation hour and feed, late arrivals included."""
    run_available(landed_stream(store.spark, comments_folder, schemas.COMMENT_NODES),
                  record_new_comments(store, table), f"{checkpoint_dir}/{table}")
    return store.read(table).groupBy("feed", "hour_start").agg(
        F.count_distinct("comment_id").alias("n_comments"),
        F.count_distinct("post_id").alias("n_posts"))

"""Streaming loads of landed listings and comment files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import landings as L
from forumlens.operators.components import stored
from forumlens.session import new_work_dir
from forumlens.sources import snapshots
from forumlens.sources.collections import Store
from forumlens.streaming.runner import landed_stream, on_days_of, run_available

#: Rows equal in these columns are copies of one landed row.
POST_KEY = ["id", "feed", "landed_at", "snapshot_date"]
COMMENT_KEY = ["comment_id", "feed", "landed_at", "snapshot_date"]


def add_new_rows(store: Store, collection: str, key: list[str]):
    """foreachBatch sink: add each landed row once.

    A landing may be stored as several files and spread over micro-batches, so
    rows are recognised by ``key``. What the collection already holds adds
    nothing: replaying a micro-batch or landing a file again is harmless. The
    collection is partitioned by snapshot day, and only the days of the
    micro-batch are read.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.dropDuplicates(key)
        if store.exists(collection):
            known = on_days_of(store.read(collection), df).select(*key)
            rows = rows.join(known, key, "left_anti")
        store.append(collection, rows, partition_by=["snapshot_date"])

    return batch


def incremental_collection_load(store: Store, posts_folder: str, comments_folder: str,
                                checkpoint_dir: str, fmt: str = "parquet") -> DataFrame:
    """Add newly landed post and comment files to their collections, once each.

    Call again after more files land, or after a stop: it resumes from the
    checkpoints. Landed files are Parquet or header CSV (``fmt``). Returns the
    stored rows per collection and snapshot day.
    """
    spark = store.spark
    run_available(landed_stream(spark, posts_folder, schemas.LISTINGS, fmt=fmt),
                  add_new_rows(store, "posts", POST_KEY), f"{checkpoint_dir}/posts")
    run_available(landed_stream(spark, comments_folder, schemas.COMMENT_NODES, fmt=fmt),
                  add_new_rows(store, "comments", COMMENT_KEY), f"{checkpoint_dir}/comments")
    parts = [store.read(name).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("collection"), "snapshot_date", "n_rows")
             for name in ("posts", "comments") if store.exists(name)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_current_landing(store: Store, table: str):
    """foreachBatch sink: keep each feed-day's current landing.

    The current landing has the latest fetched_at, ties broken by landed_at. A
    micro-batch may bring a newer one, an older one that came late, or further
    rows of the stored one. So the feed-days it touches are settled anew from
    its rows and the stored ones, and written to their own partitions. A
    replayed micro-batch comes to the same rows.

    Every use of a micro-batch reads its files again, with all columns. So its
    newest landing of each feed-day is found first and written, one short row
    each, and the files are read only once more, for the rows to keep.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        folder = new_work_dir(df.sparkSession, f"{table}-batch")
        newest = stored(L.current_landing_keys(df), f"{folder}/newest")
        known = on_days_of(store.read(table), newest).join(newest, L.FEED_DAY, "left_semi")
        current = L.current_landing_keys(newest.unionByName(known.select(*newest.columns)))
        rows = L.current_landing(df.unionByName(known.select(*df.columns)), current)
        # Partitions can't be read and overwritten in one job.
        snapshots.write_feed_days(store, table, stored(rows, f"{folder}/rows"))

    return batch


def streaming_snapshot_ingest(store: Store, listings_folder: str, checkpoint_dir: str,
                              table: str = "posts") -> DataFrame:
    """Keep a table partitioned by snapshot day and feed with each feed-day's
    current landing, as listing files land (late ones included)."""
    snapshots.create_snapshot_table(store, table, schemas.LISTINGS)
    run_available(landed_stream(store.spark, listings_folder, schemas.LISTINGS),
                  keep_current_landing(store, table), f"{checkpoint_dir}/{table}")
    return store.read(table)

"""Snapshot tables partitioned by snapshot day and feed.

A run writes whole feed-days. Writing several feed-days replaces exactly
those partitions (dynamic partition overwrite); replacing one named feed-day
uses a static partition spec, which also empties the partition when the new
landing has no rows. Other days are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumlens.sources.collections import Store, rebalanced

PARTITIONS = ["snapshot_date", "feed"]


def create_snapshot_table(store: Store, name: str, schema: StructType) -> str:
    """Create (if needed) a Parquet table partitioned by snapshot_date, feed."""
    cols = [f for f in schema.fields if f.name not in PARTITIONS]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.table(name)} ({ddl}, snapshot_date date, "
        f"feed string) USING parquet PARTITIONED BY (snapshot_date, feed)")
    return store.table(name)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_feed_days(store: Store, name: str, df: DataFrame) -> None:
    """Replace every feed-day present in ``df``; leave the others alone."""
    table = store.table(name)
    cols = store.spark.table(table).columns
    with dynamic_partition_overwrite(df.sparkSession):
        rebalanced(df.select(*cols), PARTITIONS).write.insertInto(table, overwrite=True)


def replace_feed_day(store: Store, name: str, df: DataFrame, feed: str,
                     day: dt.date) -> None:
    """Replace one feed-day with the rows of ``df`` (possibly none)."""
    table = store.table(name)
    cols = [c for c in store.spark.table(table).columns if c not in PARTITIONS]
    view = f"fl_batch_{uuid.uuid4().hex[:12]}"
    df.select(*cols).createOrReplaceTempView(view)
    feed_literal = feed.replace("\\", "\\\\").replace("'", "\\'")
    store.spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (snapshot_date = DATE'{day.isoformat()}', "
        f"feed = '{feed_literal}') SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
    store.spark.catalog.dropTempView(view)

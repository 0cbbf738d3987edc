"""Landings: exact repeats, the current landing of a feed-day, latest versions.

Every helper is a grouped aggregation (partial on the map side, then one
shuffle) or a join with a table of one row per feed-day. None of them puts a
whole feed-day, post or group of copies into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_DAY = ["feed", "snapshot_date"]


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once (copies collapse map-side)."""
    return df.dropDuplicates()


def current_landing_keys(listings: DataFrame) -> DataFrame:
    """One row per feed-day: the fetched_at and landed_at of its current landing.

    The current landing is the one with the latest fetched_at, ties broken by
    the latest landed_at.
    """
    latest = F.max(F.struct("fetched_at", "landed_at")).alias("cur")
    return listings.groupBy(*FEED_DAY).agg(latest).select(
        *FEED_DAY, F.col("cur.fetched_at").alias("fetched_at"),
        F.col("cur.landed_at").alias("landed_at"))


def current_landing(listings: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Listings rows of each feed-day's current landing, exact repeats once.

    ``keys`` is the result of :func:`current_landing_keys` for these listings,
    where it is known already. It has one row per feed-day; adaptive execution
    broadcasts it when its measured size allows and shuffles it otherwise.
    """
    if keys is None:
        keys = current_landing_keys(listings)
    return exact_distinct(
        listings.join(keys, [*FEED_DAY, "fetched_at", "landed_at"], "left_semi"))


def current_comments(comments: DataFrame, listings: DataFrame) -> DataFrame:
    """Comment rows fetched with each feed-day's current landing, repeats once."""
    keys = current_landing_keys(listings).select(*FEED_DAY, "fetched_at")
    return exact_distinct(comments.join(keys, [*FEED_DAY, "fetched_at"], "left_semi"))


def ranked(df: DataFrame, partition: list[str], order: list[Column | str],
           name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(
        Window.partitionBy(*partition).orderBy(*order)).cast("int"))


def top_of_listing(current: DataFrame, n: int | None = 25) -> DataFrame:
    """Rank each feed-day's current landing by listing_pos, ties by id.

    With a cut (``n``), Spark plans a per-partition group limit before the
    shuffle, so a long listing never travels whole.
    """
    out = ranked(current, FEED_DAY, [F.col("listing_pos"), F.col("id")])
    return out.where(F.col("rank") <= n) if n is not None else out


def latest_by(df: DataFrame, key: list[str], order: list[Column], payload: list[str],
              prefix: str = "", largest: bool = True) -> DataFrame:
    """One row per key: the payload of the row that sorts last by ``order``
    (first, when ``largest`` is false).

    A ``max`` over a struct whose leading fields are the ordering: a grouped
    aggregation, combined map-side, so one hot key or many copies of one row
    do not pile up in a single task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(f"{prefix}{p}") for p in payload]
    pick = F.max if largest else F.min
    best = df.groupBy(*key).agg(pick(F.struct(*fields)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{prefix}{p}").alias(f"{prefix}{p}")
                               for p in payload])


def newest_first(col: str) -> Column:
    """An ordering field that makes a later instant sort first under min()."""
    return -F.unix_micros(F.col(col))

"""Jobs about landed files: names, repeats, lateness, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.files import parse_file_name
from forumlens.operators import landings as L
from forumlens.sources.tables import load_table

#: Landed tables and the column that, with feed, day and landing, tells a row from its copies.
LANDED = {"listings": "id", "comment_nodes": "comment_id"}


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of each raw table, repeats and nulls included."""
    parts = [load_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows")
             for t in ("listings", "comment_nodes", "annotated_tweets")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_name_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed, kind and day recovered from every distinct landed file name."""
    names = None
    for t in LANDED:
        part = load_table(spark, data_dir, t).select("source_file")
        names = part if names is None else names.unionByName(part)
    parsed = names.distinct().select("source_file", parse_file_name("source_file").alias("p"))
    return parsed.select("source_file", "p.feed", "p.kind", "p.file_date")


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-days with more than one landing, or with exactly repeated rows.

    Copies of a row are told by its key, so no text is read.
    """
    out = None
    for t, key in LANDED.items():
        rows = load_table(spark, data_dir, t)
        stats = rows.groupBy(*L.FEED_DAY).agg(
            F.count_distinct("landed_at").alias("n_landings"), F.count(F.lit(1)).alias("n_rows"))
        keys = rows.select(*L.FEED_DAY, "landed_at", key).distinct()
        distinct = keys.groupBy(*L.FEED_DAY).agg(F.count(F.lit(1)).alias("n_distinct_rows"))
        part = stats.join(distinct, L.FEED_DAY).select(
            F.lit(t).alias("table_name"), *L.FEED_DAY, "n_landings", "n_rows", "n_distinct_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_repeats"))
        out = part if out is None else out.unionByName(part)
    return out.where((F.col("n_landings") > 1) | (F.col("n_exact_repeats") > 0))


def late_landings(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Landed files whose landing came more than ``hours`` after their fetch."""
    out = None
    for t in LANDED:
        files = load_table(spark, data_dir, t).groupBy("source_file", "landed_at").agg(
            F.min("feed").alias("feed"), F.min("snapshot_date").alias("snapshot_date"),
            F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("n_rows"))
        late = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 3.6e9
        part = files.select(F.lit(t).alias("table_name"), "source_file", "landed_at", "feed",
                            "snapshot_date", late.alias("late_hours"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("late_hours") > hours)

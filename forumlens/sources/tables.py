"""Loading the raw landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table as stored, with its declared schema if it has one.

    Declaring the schema skips inference; column pruning and filter push-down
    reach the Parquet scan.
    """
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listings")


def comment_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "comment_nodes")


def annotated_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "annotated_tweets")

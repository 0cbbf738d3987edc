"""Streaming scoring of landed comments with the saved classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import classify
from forumlens.sources.collections import Store
from forumlens.streaming.runner import landed_stream, on_days_of, run_available

VERSION_KEY = ["comment_id", "fetched_at"]
KEEP = ["comment_id", "fetched_at", "post_id", "feed", "snapshot_date"]


def score_new_versions(store: Store, table: str, model: PipelineModel):
    """foreachBatch sink: score each comment version (comment_id, fetched_at) once.

    Versions already stored are skipped, looking only at the snapshot days the
    micro-batch touches (the table is partitioned by snapshot day).
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.where((F.col("kind") == "comment") & F.col("body").isNotNull())
                  .dropDuplicates(VERSION_KEY))
        if store.exists(table):
            done = on_days_of(store.read(table), df).select(*VERSION_KEY).distinct()
            rows = rows.join(done, VERSION_KEY, "left_anti")
        scored = classify.score(model, rows, "body", KEEP).select(
            *KEEP, "target", "prediction", "probability", "log_odds")
        store.append(table, scored, partition_by=["snapshot_date"])

    return batch


def streaming_comment_scoring(store: Store, comments_folder: str, model_path: str,
                              checkpoint_dir: str, table: str = "scored_comments") -> DataFrame:
    """Score comments as their files land, with the saved pipeline."""
    model = PipelineModel.load(model_path)
    run_available(landed_stream(store.spark, comments_folder, schemas.COMMENT_NODES),
                  score_new_versions(store, table, model), f"{checkpoint_dir}/{table}")
    return store.read(table)


def streaming_flag_rate(store: Store, scored_table: str, checkpoint_dir: str,
                        table: str = "flag_rate") -> DataFrame:
    """Running share of flagged comments per feed, snapshot day and classifier.

    Reads the scored-comments table's files as a stream and keeps the counts
    in the stream's checkpointed state (one row per feed-day and target), so
    late files update their own day. Each micro-batch rewrites the small
    result table.
    """
    spark = store.spark
    source = store.read(scored_table)
    location = spark.sql(f"DESCRIBE FORMATTED {store.table(scored_table)}").where(
        F.col("col_name") == "Location").first()["data_type"]
    stream = spark.readStream.schema(source.schema).parquet(location)
    counts = stream.groupBy("feed", "snapshot_date", "target").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"))

    def batch(df: DataFrame, batch_id: int) -> None:
        out = df.withColumn("flag_rate", F.col("n_flagged") / F.col("n_comments"))
        out.write.mode("overwrite").format("parquet").saveAsTable(store.table(table))

    run_available(counts, batch, f"{checkpoint_dir}/{table}", output_mode="complete")
    return store.read(table)

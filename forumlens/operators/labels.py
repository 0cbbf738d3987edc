"""Labelled texts: null handling, 0/1 flags from class codes, split assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.split import split_bucket, split_name

# Class code that sets each flag: '1' marks hate speech, '2' offensive language.
# Codes compare as exact strings; any other value, null included, sets neither.
TARGETS: dict[str, str] = {"hate_speech": "1", "offensive_language": "2"}


def drop_null_text(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Keep rows whose text is present; empty and blank texts stay."""
    return df.where(F.col(text_col).isNotNull())


def binary_labels(df: DataFrame, class_col: str = "class",
                  targets: dict[str, str] = TARGETS) -> DataFrame:
    """Add one 0/1 int flag per target; null-safe equality never yields null."""
    return df.withColumns({
        name: F.col(class_col).eqNullSafe(F.lit(code)).cast("int")
        for name, code in targets.items()
    })


def with_split(df: DataFrame, key_col: str = "id") -> DataFrame:
    return df.withColumn("bucket", split_bucket(key_col)).withColumn("split", split_name("bucket"))


def task_projection(df: DataFrame, text_col: str = "tweet", key_col: str = "id",
                    targets: dict[str, str] = TARGETS) -> DataFrame:
    """Long form of the model inputs: one row per key and target with its label."""
    flagged = binary_labels(drop_null_text(df, text_col), targets=targets)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("target"), F.col(name).alias("label"))
        for name in targets
    ]))
    return flagged.select(key_col, text_col, stacked).select(key_col, "target", text_col, "label")


def label_distribution(df: DataFrame, class_col: str = "class", text_col: str = "tweet",
                       targets: dict[str, str] = TARGETS) -> DataFrame:
    total = F.sum("n_rows").over(_whole())
    grouped = df.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(text_col).isNull()).alias("n_null_tweet"),
    )
    return binary_labels(
        grouped.withColumn("share", F.col("n_rows") / total), class_col, targets
    ).select(class_col, "n_rows", "n_null_tweet", "share", *targets)


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def quarantine_reasons(df: DataFrame, class_col: str = "class", text_col: str = "tweet",
                       codes: tuple[str, ...] = ("0", "1", "2")) -> DataFrame:
    """Add ``reasons`` (sorted) and ``status``; clean rows have no reason."""
    reasons = F.array_compact(F.array(
        F.when(~F.coalesce(F.col(class_col).isin(list(codes)), F.lit(False)), F.lit("bad_class")),
        F.when(F.col(text_col).isNull(), F.lit("null_tweet")),
    ))
    return (df.withColumn("reasons", F.array_sort(reasons))
              .withColumn("status", F.when(F.size("reasons") == 0, F.lit("clean"))
                          .otherwise(F.lit("quarantined"))))


def tweet_label_conflicts(df: DataFrame, text_col: str = "tweet", class_col: str = "class",
                          key_col: str = "id") -> DataFrame:
    """Texts held by two or more rows, with their distinct class codes."""
    grouped = (df.where(F.col(text_col).isNotNull())
                 .groupBy(text_col)
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.array_sort(F.collect_set(class_col)).alias("classes"),
                      F.count_if(F.col(class_col).isNull()).alias("n_null_class"),
                      F.min(key_col).alias("min_id")))
    return (grouped.where(F.col("n_rows") >= 2)
                   .withColumn("conflict", F.size("classes") >= 2)
                   .select(text_col, "n_rows", "classes", "n_null_class", "conflict", "min_id"))

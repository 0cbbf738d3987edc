"""Header CSV files, as the daily landing writes and reads them, and published tables of them."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV as nullable strings, with no type inference.

    Quoted fields may hold line breaks and doubled quotes. A multi-line file is
    read by one task, so parallelism comes from the number of landed files.
    """
    return (spark.read.option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("inferSchema", False).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV with no index column to a new folder.

    An existing folder is refused. Quotes inside fields are doubled and surrounding
    spaces are kept as they are (Spark's writer trims them by default).
    """
    (df.write.mode("errorifexists").option("header", True)
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def _newest(spark: SparkSession, target: str) -> Row | None:
    """Number and folder of the version that was published last."""
    try:
        versions = spark.read.schema("number long, folder string").json(f"{target.rstrip('/')}/versions")
    except AnalysisException:  # nothing was published there yet
        return None
    return versions.orderBy(F.desc("number"), F.desc("folder")).first()


def publish_csv(df: DataFrame, target: str) -> None:
    """Make ``df`` the content of ``target``, in place of whatever was there.

    Each call writes a folder of its own below ``target`` and then adds it to the list of
    versions, of which readers take the newest. So any process can replace the content,
    readers never see half of it, and nothing is removed, neither earlier versions nor
    files that others put there.
    """
    spark, root = df.sparkSession, target.rstrip("/")
    before = _newest(spark, target)
    folder = f"data-{uuid.uuid4().hex[:12]}"
    write_csv(df, f"{root}/{folder}")
    spark.createDataFrame([(before["number"] + 1 if before else 1, folder)], "number long, folder string").coalesce(
        1).write.mode("append").json(f"{root}/versions")


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The newest content published at ``target``, as nullable strings."""
    newest = _newest(spark, target)
    if newest is None:
        raise FileNotFoundError(f"nothing was published at {target}")
    return read_csv_strings(spark, f"{target.rstrip('/')}/{newest['folder']}")

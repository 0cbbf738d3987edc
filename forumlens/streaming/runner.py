"""Running a stream over everything that has landed so far."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def landed_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int = 1000, fmt: str = "parquet") -> DataFrame:
    """Files landing in ``folder`` as a stream, oldest file first.

    ``fmt`` is ``"parquet"`` or ``"csv"``; CSV files have a header and may hold
    quoted line breaks and doubled quotes, and are parsed to the declared
    schema (a value that does not parse becomes null).
    """
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if fmt == "csv":
        reader = (reader.option("header", True).option("multiLine", True)
                  .option("quote", '"').option("escape", '"'))
    elif fmt != "parquet":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    return reader.format(fmt).load(folder)


def on_days_of(stored: DataFrame, rows: DataFrame, day: str = "snapshot_date") -> DataFrame:
    """The part of a stored table on the days that ``rows`` touch.

    The days are put into the filter as values, at most one per calendar day,
    so that only those partitions of the table are read.
    """
    return stored.where(F.col(day).isin([r[0] for r in rows.select(day).distinct().collect()]))


def run_available(stream: DataFrame, batch: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process every file landed so far, one micro-batch at a time, then stop.

    Progress is kept in ``checkpoint``; the next run resumes after the last
    committed micro-batch.
    """
    query = (stream.writeStream.foreachBatch(batch).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")

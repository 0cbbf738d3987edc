"""Document collections stored as Spark tables.

A :class:`Store` is one catalog database whose tables live under one folder on
shared storage. Each collection is a table: appends add files, a drop is
Spark's own ``DROP TABLE``, and an update or a repair writes a new table
(copy on write) because Parquet files are never changed in place. Filters,
projections and counts take Spark ``Column`` expressions, with SQL null
semantics: a row whose filter is null does not match.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a stored partition together, so that it gets one file unless it is large.

    Adaptive execution joins small partitions in a task and splits those above its
    advisory size.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


class Store:
    """A database of collection and snapshot tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name or f"forumlens_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{self.location}'")

    def table(self, collection: str) -> str:
        return f"{self.name}.{collection}"

    def exists(self, collection: str) -> bool:
        return self.spark.catalog.tableExists(self.table(collection))

    def attach(self, collection: str) -> None:
        """Register a collection that an earlier session left in the store's folder.

        Does nothing if the catalog knows it or the folder doesn't hold it.
        """
        folder = f"{self.location}/{collection}"
        if self.exists(collection):
            return
        try:
            self.spark.read.parquet(folder)
        except AnalysisException:
            return
        self.spark.catalog.createTable(self.table(collection), path=folder, source="parquet")
        self.spark.catalog.recoverPartitions(self.table(collection))

    def append(self, collection: str, df: DataFrame,
               partition_by: list[str] | None = None) -> None:
        """Append rows as they are: no key, no de-duplication.

        Columns the collection has but the batch lacks are filled with nulls;
        columns the batch brings that the collection lacks are added to the
        collection first (older rows read them as null). The write runs on
        the executors.
        """
        if self.exists(collection):
            table = self.table(collection)
            current = self.spark.table(table).schema
            extra = [f for f in df.schema.fields if f.name not in current.fieldNames()]
            if extra:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
                self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
                self.spark.catalog.refreshTable(table)
                current = self.spark.table(table).schema
            missing = [f for f in current.fields if f.name not in df.columns]
            df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
            df = df.select(*current.fieldNames())
        writer = (rebalanced(df, partition_by) if partition_by else df).write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(collection))

    def read(self, collection: str) -> DataFrame:
        """The collection as stored now (file listings cached by the session,
        possibly by another session of a stream, are refreshed first)."""
        self.spark.catalog.refreshTable(self.table(collection))
        return self.spark.table(self.table(collection))

    def drop(self, collection: str) -> None:
        """Remove a collection and its rows; a missing collection is no error."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(collection)}")

    def find(self, collection: str, where: Column, fields: list[str]) -> DataFrame:
        return self.read(collection).where(where).select(*fields)

    def count(self, collection: str, where: Column, by: list[str]) -> DataFrame:
        """Matching rows per group; groups with rows but no match give 0."""
        return self.read(collection).groupBy(*by).agg(
            F.count_if(F.coalesce(where, F.lit(False))).alias("n_matching"))

    def update(self, collection: str, target: str, where: Column,
               assignments: dict[str, Column]) -> DataFrame:
        """Set fields on every matching row and write the result as ``target``.

        New fields are null on rows that do not match; no row is added or
        removed, and the source collection is left as it was.
        """
        src = self.read(collection)
        hit = F.coalesce(where, F.lit(False))
        out = src.withColumns({
            name: F.when(hit, value).otherwise(F.col(name) if name in src.columns else F.lit(None))
            for name, value in assignments.items()
        })
        out.write.format("parquet").saveAsTable(self.table(target))
        return self.read(target)

    def dedup(self, collection: str, target: str) -> DataFrame:
        """Keep one of each set of rows equal in every column, as ``target``."""
        self.read(collection).dropDuplicates().write.format("parquet").saveAsTable(
            self.table(target))
        return self.read(target)


def rows_to_documents(df: DataFrame, key_col: str) -> DataFrame:
    """Each row as a JSON object keyed by column name; nulls are kept as null."""
    doc = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(key_col, doc.alias("doc"))


def export_json_lines(df: DataFrame, path: str, partition_col: str) -> None:
    """Write JSON lines, one folder per value of ``partition_col``, keeping nulls."""
    rebalanced(df, [partition_col]).write.option("ignoreNullFields", False).partitionBy(partition_col).json(path)


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON documents, inferring one column per key.

    Values are read as strings; a key that is null in every document still
    becomes a column.
    """
    return (spark.read.option("primitivesAsString", True)
            .option("dropFieldIfAllNull", False).json(path))

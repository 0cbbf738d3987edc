"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import new_work_dir

#: Links that a task merges at a time.
CHUNK = 1 << 18


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a folder of the shared storage and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, sorted, and for each the smallest node these links lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[label]


def _merged(links: DataFrame) -> DataFrame:
    """Fewer and shorter links with the same components: each chunk's nodes point to its smallest."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def merged() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            nodes, least = smallest_linked(*[c.to_numpy() for c in table.columns])
            rest = nodes != least
            return pa.RecordBatch.from_arrays(
                [pa.array(part[rest], table.schema.field(0).type) for part in (nodes, least)], ["id", "other"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK:
                yield merged()
                held.clear()
        if held:
            yield merged()

    kind = links.schema[0].dataType.simpleString()
    return links.mapInArrow(merge, f"id {kind}, other {kind}")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that links lead to.

    ``links`` has two columns of one type, integers or strings, and one row per
    undirected link; repeated links, loops and nulls do no harm. Returns (id,
    component), one row per node of a link between two different nodes.

    Tasks first merge the links they hold, chunk by chunk. Then each round
    takes the smallest label among a node and its neighbours, then that label's
    own label, so chains shrink by more than half; the labels of a round are
    written to shared storage. Only whether a label moved reaches the driver.
    """
    work = new_work_dir(spark, "components")
    a, b = links.columns
    pairs = stored(_merged(links.where(F.col(a) != F.col(b))), f"{work}/merged")
    edges = stored(pairs.union(pairs.select("other", "id")).distinct(), f"{work}/edges")
    labels = stored(edges.groupBy("id").agg(F.min("other").alias("component"))
                    .select("id", F.least("id", "component").alias("component")), f"{work}/labels-0")
    turn = 0
    while True:
        turn += 1
        known = labels.select(F.col("id").alias("other"), F.col("component").alias("near"))
        own = labels.select("id", F.col("component").alias("near"), F.col("component").alias("before"))
        near = edges.join(known, "other").select("id", "near", F.lit(None).alias("before")).union(own).groupBy(
            "id").agg(F.min("near").alias("near"), F.min("before").alias("before"))
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        after = stored(near.join(jump, "near").select("id", F.least("near", "far").alias("component"), "before"),
                       f"{work}/labels-{turn}")
        labels = after.select("id", "component")
        if after.where("before != component").isEmpty():
            return labels

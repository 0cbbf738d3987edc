"""Approximate nearest neighbours by inner product.

Vectors are projected to a few dimensions by Gaussian (2-stable) directions and
indexed by a kd-tree. A search takes the tree's leaves in order of their
projected distance from the query and verifies their vectors exactly. For a
vector at true distance ``d``, the squared projected distance over ``d`` squared
follows a chi-square distribution; the search stops once a vector nearer than
the k-th one found would have turned up already with the required confidence.

A largest inner product is a smallest distance after one more component lifts
all indexed vectors to the same length. The queries are searched in blocks
against blocks of all vectors, and each block has its own tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.sources.tables import load_table

DIMENSIONS = 8
CONFIDENCE = 0.98
BLOCK_ROWS = 16384
_LEAF = 64
#: Queries that are searched side by side.
TOGETHER = 128


def chi_square_share(x: np.ndarray) -> np.ndarray:
    """Chi-square distribution function for ``DIMENSIONS`` (even) degrees of freedom."""
    term, total = 1.0, 1.0
    for i in range(1, DIMENSIONS // 2):
        term = term * (x / 2 / i)
        total = total + term
    return 1 - np.exp(-np.minimum(x / 2, 700.0)) * total


def _kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest dimension."""
    leaves, open_parts = [], [np.arange(len(points))]
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= _LEAF:
            leaves.append(rows)
            continue
        part = points[rows]
        along = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        order = np.argpartition(part[:, along], len(rows) // 2)
        open_parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


class ProjectedIndex:
    """A kd-tree over the projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int = 5):
        # Of equal vectors only the first k + 1 ids can be among k neighbours of another row.
        order = _by_vector(ids, vectors)
        ids, vectors = ids[order], vectors[order].astype(np.float64)
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        first = np.flatnonzero(fresh)
        rank = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
        ids, vectors = ids[rank <= k], vectors[rank <= k]
        norms = (vectors ** 2).sum(axis=1)
        self.longest = norms.max()
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
        lifted = np.column_stack([vectors, np.sqrt(self.longest - norms)])
        points = lifted @ self.axes
        leaves = _kd_leaves(points)
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])
        order = np.concatenate(leaves)
        self.ends = np.cumsum([len(rows) for rows in leaves])
        self.ids, self.vectors, self.k = ids[order], vectors[order], k

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query numbers, ids, inner products) of the k nearest found for each query, nearest first.

        A query's own row is left out. Each query takes the leaves in its own
        order, and stops by itself; a leaf is compared at once with all queries
        whose turn it is.
        """
        # Queries are scaled to the common length, which changes no order.
        scale = np.sqrt(self.longest / (queries ** 2).sum(axis=1))
        points = (queries * scale[:, None]) @ self.axes[:-1]
        reach = np.zeros((len(queries), len(self.ends)))
        for low, high, at in zip(self.low.T, self.high.T, points.T[:, :, None], strict=True):
            reach += np.maximum(np.maximum(low - at, at - high), 0) ** 2
        order = np.argsort(reach, axis=1, kind="stable")
        asked, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        last = np.full(len(queries), -np.inf)  # score of the k-th found
        rounding = 1e-12 * np.sqrt((queries ** 2).sum(axis=1) * self.longest)
        searching, done, take = np.arange(len(queries)), 0, 4
        while len(searching) and done < len(self.ends):
            turn = np.zeros(reach.shape, bool)
            turn[searching[:, None], order[searching, done:done + take]] = True
            found = [(asked, ids, scores)]
            for leaf in np.flatnonzero(turn.any(axis=0)):
                rows = slice(self.ends[leaf - 1] if leaf else 0, self.ends[leaf])
                here = np.flatnonzero(turn[:, leaf])
                products = queries[here] @ self.vectors[rows].T
                near = products >= (last - rounding)[here, None]
                query, row = np.nonzero(near & (self.ids[rows] != query_ids[here, None]))
                # A matrix product rounds by a row's place. Computed one by one, equal vectors tie.
                exact = np.einsum("ij,ij->i", queries[here[query]], self.vectors[rows][row])
                found.append((here[query], self.ids[rows][row], exact))
            asked, ids, scores = map(np.concatenate, zip(*found, strict=True))
            best = np.lexsort((ids, -scores, asked))
            rank = np.arange(len(best)) - np.searchsorted(asked[best], asked[best])
            best, rank = best[rank < self.k], rank[rank < self.k]
            asked, ids, scores = asked[best], ids[best], scores[best]
            last[asked[rank == self.k - 1]] = scores[rank == self.k - 1]
            done, take = done + take, take * 2
            if done < len(self.ends):
                distance = np.maximum(2 * self.longest - 2 * (last * scale)[searching], 1e-12)
                next_reach = reach[searching, order[searching, done]]
                searching = searching[chi_square_share(next_reach / distance) < CONFIDENCE]
        return asked, ids, scores


def _by_vector(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Order that puts equal vectors side by side, smaller ids first."""
    by_id = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors[by_id])
    return by_id[np.argsort(rows.view([("", rows.dtype)] * rows.shape[1]).ravel(), kind="stable")]


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows (id, vector) fit for a search: no null or non-finite component, not all
    zero, and of the table's most common length."""
    vector = F.col(vector_column)
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def _packed(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Blocks of about ``BLOCK_ROWS`` vectors, each in one row of bytes."""
    blocks = max(1, -(-count // BLOCK_ROWS))

    def pack(table: pa.Table) -> pa.Table:
        flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        return pa.table({f"{name}_ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                         f"{name}_vectors": pa.array([flat.tobytes()], pa.binary())})

    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).applyInArrow(
        pack, f"{name}_ids binary, {name}_vectors binary")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query.

    Both frames hold (id, vector) as :func:`usable_vectors` gives them. Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller id. A row is
    no neighbour of the query with the same id.
    """
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["all_ids"], np.int64)
                wanted = np.frombuffer(row["query_ids"], np.int64)
                index = ProjectedIndex(ids, np.frombuffer(row["all_vectors"]).reshape(len(ids), -1), k)
                asked = np.frombuffer(row["query_vectors"]).reshape(len(wanted), -1)
                for start in range(0, len(wanted), TOGETHER):
                    part = wanted[start:start + TOGETHER]
                    queries, found, scores = index.search(part, asked[start:start + TOGETHER])
                    yield pa.RecordBatch.from_arrays([pa.array(part[queries]), pa.array(found), pa.array(scores)],
                                                     ["query_id", "vec_id", "score"])

    pairs = _packed(vectors, vectors.count(), "all").crossJoin(_packed(queries, queries.count(), "query"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of the table ``embeddings`` for every twentieth vec_id."""
    vectors = usable_vectors(load_table(spark, data_dir, "embeddings"))
    return nearest(vectors.where(F.col("id") % 20 == 0), vectors)

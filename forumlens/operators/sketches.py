"""Bounded-memory summaries: heavy hitters and MinHash near-duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries(df: DataFrame, col: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``col`` with at most ``k`` counters.

    Each Arrow batch is counted exactly (vectorised), merged into the running
    summary, and the summary is cut back to ``k`` counters by subtracting the
    (k+1)-th largest count. A counter undercounts its item by at most N/(k+1)
    for a partition of N items, and summaries merge by adding counters, so the
    sum over partitions undercounts by at most T/(k+1) for T items in all.
    Output: (term, count) rows, plus one row per partition with a null term
    holding the partition's item total.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf[col].value_counts()
            total += int(counts.sum())
            summary = pd.concat([summary, counts]).groupby(level=0).sum()
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"term": summary.index.astype(object), "count": summary.values})
        yield pd.concat([out, pd.DataFrame({"term": [None], "count": [total]})],
                        ignore_index=True)

    return df.select(col).mapInPandas(summarize, "term string, count long")


def minhash_buckets(sets: DataFrame, key: str, words: str, bands: int, rows: int) -> DataFrame:
    """(key, size, bucket): the ``bands`` buckets of each key's array of distinct words.

    Two sets share a band's bucket if ``rows`` MinHash values agree, so with probability
    ``similarity ** rows``. Sets without words have no bucket.
    """
    factors = np.random.default_rng(20230511).integers(1, 1 << 63, (2, bands, rows), dtype=np.uint64) * 2 + 1

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch.columns
            sizes = hashes.value_lengths()
            first = np.cumsum(sizes.to_numpy()) - sizes.to_numpy()
            values = hashes.flatten().to_numpy().view(np.uint64)
            for band in range(bands if len(keys) else 0):
                bucket = np.full(len(keys), band, np.uint64)
                for order, weight in factors[:, band].T:
                    bucket += np.minimum.reduceat(values * order, first) * weight
                yield pa.RecordBatch.from_arrays([keys, sizes, pa.array(bucket.view(np.int64))],
                                                 [key, "size", "bucket"])

    hashed = sets.where(F.size(words) > 0).select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.mapInArrow(buckets, f"{key} {sets.schema[key].dataType.simpleString()}, size int, bucket long")


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))

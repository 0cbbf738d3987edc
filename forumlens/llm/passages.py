"""Remove word passages that an earlier document already holds.

A passage repeats if ``n`` consecutive words also stand in a document with a
smaller key. Few windows of ``n`` words do, so they are found in two steps. Each
window is first represented by the smallest hash among its shorter runs, which
neighbouring windows mostly share; windows whose representative occurs only once
in the corpus cannot repeat. The others are counted by a hash of all their words,
and the smallest document key of each is brought back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.keyfilter import filter_of, may_be_in, repeated_keys
from forumlens.llm.textarrays import blocks, runs
from forumlens.operators.components import stored
from forumlens.session import new_work_dir
from forumlens.sources.tables import load_table


def _windows(column: pa.Array, n: int):
    """Yield (row, word position, representative, word hashes) of all windows."""
    short = max(1, n - 5)
    for rows, block in blocks(column):
        block.words()
        words = block.word_hashes()
        if len(words) < n:
            continue
        small = runs(words, short)
        lowest = small[:len(words) - n + 1].copy()
        for i in range(1, n - short + 1):
            np.minimum(lowest, small[i:i + len(lowest)], out=lowest)
        text = np.searchsorted(block.first, np.arange(len(lowest)), "right") - 1
        at = np.flatnonzero(np.arange(len(lowest)) + n <= block.first[text + 1])
        yield text[at] + rows.start, at - block.first[text[at]], lowest[at], words, at


def _candidates(docs: DataFrame, n: int) -> DataFrame:
    """Windows that may repeat: (doc_id, start, key)."""
    def representatives(batches):
        for batch in batches:
            for row, _, lowest, _, _ in _windows(batch.column(0), n):
                fresh = np.ones(len(row), bool)
                fresh[1:] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(lowest[fresh].view(np.int64))], ["key"])

    shared = filter_of(repeated_keys(docs.select("text").mapInArrow(representatives, "key long")))

    def windows(batches):
        for batch in batches:
            for row, start, lowest, words, at in _windows(batch.column(1), n):
                kept = np.flatnonzero(shared.may_hold(lowest))
                keys = runs(words, n)[at[kept]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[kept])), pa.array(start[kept].astype(np.int32)),
                     pa.array(keys.view(np.int64))], ["doc_id", "start", "key"])

    return docs.select("doc_id", "text").mapInArrow(windows, "doc_id long, start int, key long")


def repeated_windows(docs: DataFrame, n: int) -> DataFrame:
    """Per document the start words of its windows that an earlier one holds: (doc_id, starts)."""
    work = new_work_dir(docs.sparkSession, "passages")
    windows = stored(_candidates(docs.where("doc_id is not null"), n), f"{work}/windows")
    owners = stored(windows.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where(
        "owner < last").select("key", "owner"), f"{work}/owners")
    return windows.join(owners, "key").where("doc_id > owner").groupBy("doc_id").agg(
        F.collect_set("start").alias("starts"))


def _rest(n: int):
    @F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                               T.StructField("kept", T.StringType())]))
    def rest(texts: pa.Array, starts: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for rows, block in blocks(texts):
            block.words()
            for i in range(block.texts):
                first, last = block.first[i], block.first[i + 1]
                gone = np.zeros(last - first + 1, np.int64)
                found = starts[rows.start + i]
                if found.is_valid and len(found):
                    at = found.values.to_numpy()
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + n, -1)
                stays = np.cumsum(gone)[:-1] == 0
                data = block.data.tobytes() if i == 0 else data
                kept.append(b" ".join(data[a:b] for a, b in zip(
                    block.starts[first:last][stays].tolist(), block.ends[first:last][stays].tolist(),
                    strict=True)).decode())
                total.append(last - first)
                removed.append(last - first - int(stays.sum()))
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"])
    return rest


def remove_repeated_passages(docs: DataFrame, n: int = 50) -> DataFrame:
    """Take out every word covered by an ``n``-word window that an earlier document holds.

    ``docs`` needs ``doc_id`` (long) and ``text``. Windows are judged on the
    texts as given. Returns one row per input row: doc_id, n_words, n_removed
    and kept, the words left, joined by one blank. Null and blank texts have no
    words; rows without a doc_id lose nothing; rows that share one are one
    document and don't repeat each other.
    """
    folder = new_work_dir(docs.sparkSession, "passages")
    starts = stored(repeated_windows(docs, n).toDF("_id", "starts"), f"{folder}/starts")
    # Only texts that may lose something are shuffled to their windows.
    touched = may_be_in(filter_of(starts.select("_id")))("doc_id")
    docs = docs.select("doc_id", "text")
    joined = docs.where(touched).join(starts, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "text", "starts")
    whole = docs.where(~touched).withColumn("starts", F.lit(None).cast("array<int>"))
    return joined.union(whole).select("doc_id", _rest(n)("text", "starts").alias("rest")).select(
        "doc_id", "rest.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` without repeated passages of 13 words.

    Returns doc_id, n_words, n_removed and the SHA-256 digest of the words kept.
    """
    left = remove_repeated_passages(load_table(spark, data_dir, "documents"), n=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))

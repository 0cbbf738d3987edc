"""Quality of documents: what a text says about itself, and what its site adds.

A logistic model on the words and the style of a text, fitted on labelled texts,
gives each document a probability of being bad (of low quality, or toxic). The
documents of a host, and of each path below it, then tell how much of what comes
from there is bad. With few documents that says little, so a path's share is
drawn towards its host's and a host's towards the overall one, as strongly as
the spread between hosts or paths suggests (empirical Bayes). The final odds are
the text's own, times the path's odds over the overall odds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.textarrays import LOWER, NOT_WORDLIKE, blocks
from forumlens.operators.components import stored
from forumlens.session import new_work_dir
from forumlens.sources.tables import load_table

#: Labelled texts the model is fitted on, on average, if there are more.
LABELLED_TEXTS = 10_000
_BUCKETS = 1 << 18
#: A feature must occur in one of so many labelled texts, and in three at least.
_ONE_TEXT_IN = 500


def _features(column: pa.Array):
    """Yield per text the distinct ids of its words and style."""
    for _, block in blocks(column):
        block.words(NOT_WORDLIKE)
        capital = np.concatenate([[0], np.cumsum((block.data >= 65) & (block.data <= 90))])
        sign = np.concatenate([[0], np.cumsum((block.data > 32) & NOT_WORDLIKE[block.data])])
        block.data = LOWER[block.data]
        words = (block.word_hashes() >> np.uint64(46)).astype(np.int64)
        for i in range(block.texts):
            own = words[block.first[i]:block.first[i + 1]]
            ids = np.unique(own)
            a, b = block.offsets[i], block.offsets[i + 1]
            size = max(b - a, 1)
            levels = [len(own) / max(len(ids), 1) * 4, (capital[b] - capital[a]) / size * 64,
                      (sign[b] - sign[a]) / size * 64]
            style = [_BUCKETS + 16 * k + min(int(np.log2(x + 1) * 2), 15) for k, x in enumerate(levels)]
            yield np.concatenate([ids, style])


def fit_logistic(texts: pa.Array, bad: np.ndarray, epochs: int = 8, rate: float = 0.5, seed: int = 3) -> np.ndarray:
    """Weights by feature id, the last one being the constant.

    Each feature enters with the log ratio of its shares among bad and other
    texts, so telling words count at once and common ones hardly; adaptive
    gradient descent then weighs them. Features of very few texts are
    left out: they would only be learned by heart.
    """
    constant = _BUCKETS + 48
    features = list(_features(texts))
    seen, seen_bad = np.zeros(constant + 1), np.zeros(constant + 1)
    for ids, label in zip(features, bad, strict=True):
        seen[ids] += 1
        seen_bad[ids] += label
    n, n_bad = len(bad), bad.sum()
    ratio = np.log((seen_bad + 1) / (n_bad + 2)) - np.log((seen - seen_bad + 1) / (n - n_bad + 2))
    ratio[seen < max(3, n / _ONE_TEXT_IN)] = 0
    ratio[constant] = 1
    features = [np.append(ids[ratio[ids] != 0], constant) for ids in features]
    factor, squares = np.zeros(constant + 1), np.full(constant + 1, 1e-6)
    order = np.arange(n)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        rng.shuffle(order)
        for i in order:
            ids = features[i]
            scale = ratio[ids]
            slope = scale * (1 / (1 + np.exp(-np.clip((factor[ids] * scale).sum(), -30, 30))) - bad[i])
            squares[ids] += slope * slope
            factor[ids] -= rate * slope / np.sqrt(squares[ids] * len(ids))
    return factor * ratio


def shrunk_shares(sums: DataFrame, group: list[str], prior) -> DataFrame:
    """Share of bad documents per group, drawn towards ``prior``.

    ``sums`` holds one row per group: its columns, ``n`` and ``bad``, the number
    of documents and the sum of their probabilities; ``prior`` is a column.

    Returns the group's columns, ``share`` and ``strength``. The prior counts as much as
    ``s`` documents, where ``s`` fits the spread that shares show between groups
    beyond what their numbers of documents explain.
    """
    sums = sums.select(*group, "n", "bad", prior.alias("prior"))
    mean = F.col("bad") / F.col("n")
    noise = F.col("prior") * (1 - F.col("prior"))
    spread = sums.agg(F.sum(F.col("n") * F.pow(mean - F.col("prior"), 2)).alias("seen"),
                      F.sum(noise).alias("chance"), F.sum(F.col("n") * noise).alias("whole")).first()
    beyond = max((spread["seen"] or 0) - (spread["chance"] or 0), 1e-9)
    strength = min(max((spread["whole"] or 0) / beyond, 1.0), 1e6)
    return sums.select(*group, ((F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).alias("share"),
                       F.lit(strength).alias("strength"))


def site_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """Judge documents by text and site.

    ``docs`` holds doc_id, text, host and path; null and empty hosts and paths
    count as one. Repeated rows are documents of their own. Returns doc_id, text_bad (from the text alone), site_bad (the
    share of the path's other documents), bad (both combined) and keep (bad under ``threshold``). Null
    and empty texts are judged by their style: no words.
    """
    @F.arrow_udf(T.DoubleType())
    def judge(texts: pa.Array) -> pa.Array:
        sums = np.array([weights[f].sum() + weights[-1] for f in _features(texts)] or [0.0])[:len(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    work = new_work_dir(docs.sparkSession, "quality")
    rows = stored(docs.select("doc_id", F.coalesce("host", F.lit("")).alias("host"),
                              F.coalesce("path", F.lit("")).alias("path"), judge("text").alias("bad")), f"{work}/text")
    overall = min(max(rows.agg(F.avg("bad")).first()[0] or 0.5, 1e-6), 1 - 1e-6)
    sums = stored(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")), f"{work}/sums")
    host_sums = sums.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    hosts = stored(host_sums.join(shrunk_shares(host_sums, ["host"], F.lit(overall)), "host").select(
        "host", F.struct("n", "bad", "share", "strength").alias("of_host")), f"{work}/hosts")
    known = sums.join(hosts, "host")
    paths = stored(known.join(shrunk_shares(known, ["host", "path"], F.col("of_host.share")), ["host", "path"]).select(
        "host", "path", "of_host", F.struct("n", "bad", "strength").alias("of_path")), f"{work}/paths")

    def of_others(group: str, prior):
        """The group's share without the document itself, whose own evidence counts once."""
        n, bad, strength = (F.col(f"{group}.{x}") for x in ("n", "bad", "strength"))
        return (F.greatest(bad - F.col("bad"), F.lit(0.0)) + strength * prior) / (n - 1 + strength)

    def odds(p):
        p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return p / (1 - p)

    joint = odds(F.col("bad")) * odds(F.col("share")) / odds(F.lit(overall))
    judged = rows.join(paths, ["host", "path"]).withColumn(
        "share", of_others("of_path", of_others("of_host", F.lit(overall)))).select(
        "doc_id", F.col("bad").alias("text_bad"), F.col("share").alias("site_bad"), (joint / (1 + joint)).alias("bad"))
    return judged.withColumn("keep", F.col("bad") < threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the table ``documents``; its source is the host, its language the path.

    The text model learns from the table ``labels``: bad is quality 0 or toxic 1.
    """
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").where("quality is not null or toxic is not null").select(
        "doc_id", F.expr("coalesce(quality = 0, false) or coalesce(toxic = 1, false)").alias("bad"))
    share = min(1.0, LABELLED_TEXTS / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    weights = fit_logistic(sample.column("text").combine_chunks(), sample["bad"].to_numpy().astype(float))
    return site_quality(docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")),
                        weights)

"""Language identification: averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams, taken at every
letter of the lower-cased text; a linear layer and a softmax turn the mean into
language probabilities. Embeddings and layer are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled texts. Since both
are linear, scoring uses their product: one small row of scores per n-gram.

A fifth of the sample is kept out of training to calibrate the model: it sets
the softmax temperature and the confidence below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.textarrays import blocks
from forumlens.sources.tables import load_table

#: Labelled texts sampled per language, on average, to train and calibrate.
TEXTS_PER_LANGUAGE = 1500
#: Share of calibration texts that the confidence threshold may reject.
REJECTED_SHARE = 0.001
UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"

_BUCKET_BITS = 15
_SIZES = (2, 3, 4)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` holds a row per n-gram bucket and a column per language."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row of language probabilities per text."""
        logits = np.zeros((len(column), len(self.languages)))
        for rows, grams, texts in _subwords(column):
            count = np.bincount(texts, minlength=rows.stop - rows.start)
            for k in range(len(self.languages)):
                weight = np.zeros(len(texts))
                for ids in grams:
                    weight += self.scores[:, k][ids]
                logits[rows, k] = (np.bincount(texts, weight, rows.stop - rows.start)
                                   / np.maximum(count * len(grams), 1))
        return _softmax(logits + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _subwords(column: pa.Array):
    """Yield (rows, bucket ids by n-gram size, text of each id) block by block.

    There is one n-gram of each size ending at every letter; other characters
    count as a blank.
    """
    for rows, block in blocks(column, lower=True):
        letter = _LETTER[block.data]
        plain = np.where(letter, block.data, np.uint8(32)).astype(np.uint32)
        at = np.flatnonzero(letter)
        code, grams = plain.copy(), []
        for back in range(1, max(_SIZES)):
            earlier = np.full(len(plain), 32, np.uint32)
            earlier[back:] = plain[:-back]
            code = code * np.uint32(257) + earlier
            if back + 1 in _SIZES:
                mixed = (code[at] + np.uint32(back)) * np.uint32(2654435761)
                grams.append((mixed >> np.uint32(32 - _BUCKET_BITS)).astype(np.int32))
        yield rows, grams, np.searchsorted(block.offsets, at, "right") - 1


def fit_language_model(texts: pa.Array, languages: list[str], dimensions: int = 16,
                       epochs: int = 8, batch: int = 32, rate: float = 8.0,
                       seed: int = 11) -> LanguageModel:
    """Train on labelled texts with gradient descent; every fifth text calibrates."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((1 << _BUCKET_BITS, 0)), np.zeros(0), 0.0)
    truth = np.array([names.index(x) for x in languages])
    documents = []
    for rows, grams, owner in _subwords(texts):
        ids = np.concatenate(grams).astype(np.uint16)  # all texts are held at once
        order = np.argsort(np.tile(owner, len(grams)), kind="stable")
        cuts = np.cumsum(np.bincount(owner, minlength=rows.stop - rows.start) * len(grams))
        documents += np.split(ids[order], cuts[:-1])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(documents))
    held, train = order[::5], np.delete(order, np.s_[::5])
    buckets = 1 << _BUCKET_BITS
    embed = np.zeros((buckets, dimensions), np.float32)
    layer = rng.normal(0, 1, (dimensions, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(train)
        for i in range(0, len(train), batch):
            chosen = train[i:i + batch]
            mean = np.stack([np.bincount(documents[d], minlength=buckets) / max(len(documents[d]), 1)
                             for d in chosen]).astype(np.float32)
            error = _softmax((mean @ embed) @ layer + bias)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            error = (error / len(chosen)).astype(np.float32)
            hidden = error @ layer.T
            layer -= 0.1 * step * (mean @ embed).T @ error
            embed -= 10 * step * (mean.T @ hidden)
            bias -= 0.01 * step * error.sum(axis=0)
    model = LanguageModel(names, embed @ layer, bias, 0.0)
    return _calibrate(model, texts.take(pa.array(held)), truth[held]) if len(held) else model


def _calibrate(model: LanguageModel, texts: pa.Array, truth: np.ndarray) -> LanguageModel:
    """Choose the softmax temperature of least log loss, then the threshold that
    rejects at most ``REJECTED_SHARE`` of the texts, and none above one half."""
    logits = np.log(np.maximum(model.probabilities(texts), 1e-300))
    rows = np.arange(len(truth))
    scales = np.geomspace(0.1, 10, 41)
    loss = [-np.log(np.maximum(_softmax(logits * s)[rows, truth], 1e-12)).mean() for s in scales]
    scale = scales[int(np.argmin(loss))]
    surest = _softmax(logits * scale).max(axis=1)
    threshold = min(0.5, float(np.quantile(surest, REJECTED_SHARE, method="lower")))
    return LanguageModel(model.languages, model.scores * scale, model.bias * scale, threshold)


def train_language_model(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang).

    About ``per_language`` texts of each language are chosen by a hash of their
    key; rows without a language or a letter are left out.
    """
    counts = {r["lang"]: r["n"] for r in labelled.where(F.col("lang").isNotNull())
              .groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fit_language_model(pa.array([], pa.string()), [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(F.col("lang").isNotNull() & (place < share[F.col("lang")])
                            & F.col("text").rlike(HAS_LETTER)).select("doc_id", "text", "lang")
    rows = sample.toArrow().sort_by("doc_id").combine_chunks()
    texts = rows.column("text").combine_chunks()
    return fit_language_model(texts, rows.column("lang").to_pylist())


def identify_language(text, model: LanguageModel):
    """Column with the struct (lang, score, rejected) for a text column.

    ``lang`` is the likeliest learned language and ``score`` its calibrated
    probability. Texts that are null or have no letter get ``und``, score 0 and
    are rejected, as are texts whose score is below the model's threshold.
    """
    @F.arrow_udf("lang string, score double")
    def likeliest(texts: pa.Array) -> pa.Array:
        chances = model.probabilities(texts)
        best = chances.argmax(axis=1) if len(texts) else np.zeros(0, int)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[best], pa.string()),
             pa.array(chances[np.arange(len(best)), best], pa.float64())], ["lang", "score"])

    missing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("rejected"))
    if not model.languages:
        return missing
    known = likeliest(text)
    return F.when(F.coalesce(text.rlike(HAS_LETTER), F.lit(False)), F.struct(
        known["lang"].alias("lang"), known["score"].alias("score"),
        (known["score"] < model.threshold).alias("rejected"))).otherwise(missing)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model does not reject, columns unchanged."""
    return docs.where(~identify_language(F.col("text"), model)["rejected"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Documents whose crc32 of the key leaves 2 modulo 4 are held out. Returns
    doc_id, held_out, lang_pred, score and rejected.
    """
    docs = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")

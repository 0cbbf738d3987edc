"""Naive Bayes text classifiers: training, saved models, scoring and F1.

Features are built once and shared by every target. The fitted stages form one
MLlib ``PipelineModel`` (tokens, stop words, count vectors, one Naive Bayes
model per target) that is saved and reloaded for scoring, so scoring is a
map-only pass: each task holds the bounded model and no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.text import TOKEN_PATTERN
from forumlens.operators.features import VOCAB_SIZE, vocabulary
from forumlens.operators.labels import TARGETS, binary_labels, drop_null_text, with_split

SMOOTHING = 1.0
TEXT = "fl_text"
WORDS = "fl_words"
TERMS = "fl_terms"
FEATURES = "fl_features"


class SingleClassError(ValueError):
    """A target's training rows hold one class only, so no model can be fitted."""


@dataclass
class TrainedClassifiers:
    """Where the saved pipeline and vocabulary live, and the training summary."""

    model_path: str
    vocab_path: str
    features_path: str
    terms_path: str
    targets: tuple[str, ...]
    n_train: int
    n_terms: int
    fitted: PipelineModel | None = None

    def load(self) -> PipelineModel:
        """The pipeline as saved, read back from storage."""
        return PipelineModel.load(self.model_path)

    def model(self) -> PipelineModel:
        """The fitted pipeline of this run (read back when not in memory)."""
        return self.fitted if self.fitted is not None else self.load()


def token_stages_for_text() -> list:
    """Pipeline stages that turn ``fl_text`` into word tokens and then terms.

    Tokens are lower-cased maximal runs of ASCII letters, digits and
    underscore; terms are the tokens left after Spark's English stop words.
    """
    tokenizer = SQLTransformer(statement=(
        f"SELECT *, regexp_extract_all(lower({TEXT}), '{TOKEN_PATTERN}', 0) AS {WORDS} "
        "FROM __THIS__"))
    remover = StopWordsRemover(inputCol=WORDS, outputCol=TERMS)
    return [tokenizer, remover]


def vectorizer_for(vocab: DataFrame, vocab_size: int = VOCAB_SIZE):
    """A count vectorizer holding exactly the terms of ``vocab``.

    It is fitted on the vocabulary table itself (one row per term), so the
    executors build the term list instead of Python sending it to the JVM term
    by term. Index order inside the model plays no part in the scores.
    """
    return CountVectorizer(inputCol=TERMS, outputCol=FEATURES, vocabSize=vocab_size,
                           minDF=1.0, minTF=1.0).fit(vocab.select(F.array("term").alias(TERMS)))


def labelled_texts(tweets: DataFrame, text_col: str = "tweet", key_col: str = "id",
                   targets: dict[str, str] = TARGETS) -> DataFrame:
    """Non-null texts with their flags and split, text renamed for the pipeline."""
    flagged = with_split(binary_labels(drop_null_text(tweets, text_col), targets=targets), key_col)
    return flagged.select(key_col, F.col(text_col).alias(TEXT), "bucket", "split", *targets)


def train_classifiers(spark: SparkSession, tweets: DataFrame, work_dir: str,
                      vocab_scope: str = "train", targets: dict[str, str] = TARGETS,
                      key_col: str = "id", text_col: str = "tweet",
                      vocab_size: int = VOCAB_SIZE) -> TrainedClassifiers:
    """Fit one multinomial Naive Bayes model per target on the training split.

    ``vocab_scope`` is ``"train"`` (terms of training rows only) or ``"all"``
    (terms of every row, as the original evaluation did). The terms, the
    vocabulary, the shared feature table and the fitted pipeline are written
    under ``work_dir``. Raises :class:`SingleClassError` when a target's training
    rows hold one class only.
    """
    if vocab_scope not in ("train", "all"):
        raise ValueError("vocab_scope must be 'train' or 'all'")
    texts = labelled_texts(tweets, text_col, key_col, targets)
    token_stages = token_stages_for_text()
    # Texts are tokenized once; the vocabulary and the features both read
    # the written terms.
    terms_path = f"{work_dir}/terms"
    (PipelineModel(stages=token_stages).transform(texts)
        .select(key_col, "bucket", "split", *targets, TERMS)
        .write.mode("overwrite").parquet(terms_path))
    tokenized = spark.read.parquet(terms_path)

    vocab_source = tokenized if vocab_scope == "all" else tokenized.where(F.col("split") == "train")
    vocab_path = f"{work_dir}/vocabulary"
    vocabulary(vocab_source, TERMS, vocab_size, work_dir).write.mode("overwrite").parquet(
        vocab_path)
    vocab_df = spark.read.parquet(vocab_path)
    n_terms = vocab_df.count()
    if n_terms == 0:
        raise SingleClassError("the training texts hold no term")
    vectorizer = vectorizer_for(vocab_df, vocab_size)

    features_path = f"{work_dir}/features"
    (vectorizer.transform(tokenized)
        .select(key_col, "bucket", "split", *targets, FEATURES)
        .write.mode("overwrite").parquet(features_path))
    train = spark.read.parquet(features_path).where(F.col("split") == "train")

    counts = train.agg(F.count(F.lit(1)).alias("n"),
                       *[F.sum(t).alias(t) for t in targets]).first()
    n_train = int(counts["n"])
    for t in targets:
        positives = int(counts[t] or 0)
        if positives == 0 or positives == n_train:
            raise SingleClassError(f"training rows for {t} hold one class only")

    models = []
    for t in targets:
        nb = NaiveBayes(smoothing=SMOOTHING, modelType="multinomial", labelCol=t,
                        featuresCol=FEATURES, predictionCol=f"pred_{t}",
                        rawPredictionCol=f"raw_{t}", probabilityCol=f"prob_{t}")
        models.append(nb.fit(train))

    model_path = f"{work_dir}/model"
    model = PipelineModel(stages=[*token_stages, vectorizer, *models])
    model.write().overwrite().save(model_path)
    return TrainedClassifiers(model_path, vocab_path, features_path, terms_path,
                              tuple(targets), n_train, n_terms, model)


def score(model: PipelineModel, df: DataFrame, text_col: str, keep: list[str],
          targets: tuple[str, ...] = tuple(TARGETS)) -> DataFrame:
    """Score texts in long form: one row per input row and target.

    Adds ``raw_0``, ``raw_1`` (class scores), ``probability`` of class 1,
    ``log_odds`` = raw_1 - raw_0 and ``prediction`` (ties go to 0).
    """
    scored = model.transform(df.withColumnRenamed(text_col, TEXT) if text_col != TEXT else df)
    per_target = []
    for t in targets:
        raw = vector_to_array(F.col(f"raw_{t}"))
        prob = vector_to_array(F.col(f"prob_{t}"))
        per_target.append(F.struct(
            F.lit(t).alias("target"),
            raw[0].alias("raw_0"),
            raw[1].alias("raw_1"),
            prob[1].alias("probability"),
            F.col(f"pred_{t}").cast("int").alias("prediction"),
        ))
    keep_cols = [c if c != text_col else TEXT for c in keep]
    out = scored.select(*keep_cols, F.inline(F.array(*per_target)))
    if text_col in keep and text_col != TEXT:
        out = out.withColumnRenamed(TEXT, text_col)
    return out.withColumn("log_odds", F.col("raw_1") - F.col("raw_0"))


def score_labelled(spark: SparkSession, trained: TrainedClassifiers, tweets: DataFrame,
                   key_col: str = "id", text_col: str = "tweet",
                   targets: dict[str, str] = TARGETS,
                   splits: tuple[str, ...] | None = None) -> DataFrame:
    """Score non-null labelled texts: key, split, target, label and scores.

    ``splits`` restricts the rows before scoring (all splits when None).
    """
    texts = labelled_texts(tweets, text_col, key_col, targets)
    if splits:
        texts = texts.where(F.col("split").isin(list(splits)))
    scored = score(trained.model(), texts, TEXT, [key_col, "split", *targets], tuple(targets))
    label = F.coalesce(*[F.when(F.col("target") == t, F.col(t)) for t in targets])
    return scored.withColumn("label", label.cast("int")).drop(*targets)


def f1_by(pred: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per-class confusion counts, precision, recall and F1 over 0/1 labels."""
    c = F.col
    counts = pred.groupBy(*group_cols).agg(
        F.count_if((c("label") == 1) & (c("prediction") == 1)).alias("tp1"),
        F.count_if((c("label") == 0) & (c("prediction") == 1)).alias("fp1"),
        F.count_if((c("label") == 1) & (c("prediction") == 0)).alias("fn1"),
        F.count_if((c("label") == 0) & (c("prediction") == 0)).alias("tp0"),
    )

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    per_class = []
    for label, tp, fp, fn in ((0, "tp0", "fn1", "fp1"), (1, "tp1", "fp1", "fn1")):
        per_class.append(F.struct(
            F.lit(label).alias("label"),
            (c(tp) + c(fn)).alias("support"),
            c(tp).alias("tp"), c(fp).alias("fp"), c(fn).alias("fn"),
            ratio(c(tp), c(tp) + c(fp)).alias("precision"),
            ratio(c(tp), c(tp) + c(fn)).alias("recall"),
            ratio(2 * c(tp), 2 * c(tp) + c(fp) + c(fn)).alias("f1"),
        ))
    return counts.select(*group_cols, F.inline(F.array(*per_class)))


def weighted_f1_by(pred: DataFrame, group_cols: list[str]) -> DataFrame:
    """Support-weighted F1 over classes 0 and 1, with the row count."""
    per_class = f1_by(pred, group_cols)
    return per_class.groupBy(*group_cols).agg(
        F.sum("support").alias("n_rows"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
    )


def naive_bayes_weights(spark: SparkSession, trained: TrainedClassifiers) -> DataFrame:
    """Log priors and per-term log weights of each target's model, as a table.

    Columns: target, label, term, idx, log_prior, log_prob and n, the term's
    count in training rows of that class. It is the closed form of multinomial
    Naive Bayes with add-one smoothing, computed by grouped counts over the
    shared training terms, so the weights are produced by the executors.
    """
    targets = trained.targets
    vocab = spark.read.parquet(trained.vocab_path)
    train = spark.read.parquet(trained.terms_path).where(F.col("split") == "train")
    by_class = F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).cast("int").alias("label")) for t in targets
    ]))
    term_class = (train.select(by_class, F.explode(TERMS).alias("term"))
                  .groupBy("target", "label", "term").agg(F.count(F.lit(1)).alias("n"))
                  .join(vocab.select("term"), "term"))
    class_rows = train.select(by_class).groupBy("target", "label").agg(
        F.count(F.lit(1)).alias("n_rows"))
    totals = term_class.groupBy("target", "label").agg(F.sum("n").alias("total"))
    n_all = F.sum("n_rows").over(Window.partitionBy("target"))
    classes = (class_rows.join(totals, ["target", "label"], "left")
               .withColumn("log_prior",
                           F.log((F.col("n_rows") + SMOOTHING) / (n_all + 2 * SMOOTHING))))
    every_class = F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(c).alias("label"))
        for t in targets for c in (0, 1)
    ]))
    # The class table has two rows per target, so broadcasting it is bounded.
    grid = vocab.select("term", "idx", every_class).join(
        F.broadcast(classes), ["target", "label"])
    n_terms = float(trained.n_terms)
    n = F.coalesce(F.col("n"), F.lit(0))
    return grid.join(term_class, ["target", "label", "term"], "left").select(
        "target", "label", "term", "idx", "log_prior",
        F.log((n + SMOOTHING) / (F.coalesce(F.col("total"), F.lit(0)) + n_terms * SMOOTHING))
        .alias("log_prob"),
        n.cast("bigint").alias("n"),
    )

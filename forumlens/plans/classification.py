"""Jobs around the labelled texts and the two Naive Bayes classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators import classify, features, labels
from forumlens.session import new_work_dir
from forumlens.sources.tables import annotated_tweets

TARGET_NAMES = tuple(labels.TARGETS)


def _train(spark: SparkSession, data_dir: str, vocab_scope: str = "train"):
    tweets = annotated_tweets(spark, data_dir)
    trained = classify.train_classifiers(
        spark, tweets, new_work_dir(spark, "classifiers"), vocab_scope=vocab_scope)
    return tweets, trained


def _holdout(spark: SparkSession, data_dir: str, vocab_scope: str) -> DataFrame:
    tweets, trained = _train(spark, data_dir, vocab_scope)
    scored = classify.score_labelled(spark, trained, tweets, splits=("test",))
    f1 = classify.weighted_f1_by(scored, ["target"])
    return f1.select(
        "target", F.lit(trained.n_train).cast("bigint").alias("n_train"),
        F.col("n_rows").cast("bigint").alias("n_test"),
        F.lit(trained.n_terms).cast("bigint").alias("n_terms"), "weighted_f1")


def classifier_holdout_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of both classifiers on the held-out test split.

    Vocabulary from training rows only; features built once and shared; the
    vocabulary and both fitted models are saved with the pipeline.
    """
    return _holdout(spark, data_dir, "train").drop("n_terms")


def classifier_holdout_f1_all_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same evaluation with the vocabulary fitted on every row, for parity."""
    return _holdout(spark, data_dir, "all")


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class confusion counts, precision, recall and F1 on the test split."""
    tweets, trained = _train(spark, data_dir)
    scored = classify.score_labelled(spark, trained, tweets, splits=("test",))
    return classify.f1_by(scored, ["target"]).select(
        "target", F.col("label").cast("int").alias("label"),
        *[F.col(c).cast("bigint").alias(c) for c in ("support", "tp", "fp", "fn")],
        "precision", "recall", "f1")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 on every split, the unused validation split included."""
    tweets, trained = _train(spark, data_dir)
    scored = classify.score_labelled(spark, trained, tweets)
    return classify.weighted_f1_by(scored, ["target", "split"]).select(
        "target", "split", F.col("n_rows").cast("bigint").alias("n_rows"), "weighted_f1")


def classifier_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of the predicted probabilities on held-out texts.

    Test texts are binned by the probability of class 1 (bin b holds
    [b/bins, (b+1)/bins), the last bin includes 1); per target and bin: the
    number of texts, their mean predicted probability and the observed share
    of positives. A well-calibrated model has the two close in every bin.
    """
    tweets, trained = _train(spark, data_dir)
    scored = classify.score_labelled(spark, trained, tweets, splits=("test",))
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy("target", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"))


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and term weights of both fitted models, one row per term."""
    _, trained = _train(spark, data_dir)
    return classify.naive_bayes_weights(spark, trained).select(
        "target", "label", "term", "log_prior", "log_prob")


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class scores, probability and prediction for each held-out text."""
    tweets, trained = _train(spark, data_dir)
    scored = classify.score_labelled(spark, trained, tweets, splits=("test",))
    return scored.select("id", "target", "label", "raw_0", "raw_1", "probability", "prediction")


def tweet_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers applied to every labelled text, in every split."""
    tweets, trained = _train(spark, data_dir)
    scored = classify.score_labelled(spark, trained, tweets)
    return scored.select("id", "target", "split", "label", "prediction", "probability",
                         "log_odds")


def indicative_terms(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The terms that push each model hardest towards class 1."""
    _, trained = _train(spark, data_dir)
    w = classify.naive_bayes_weights(spark, trained)
    pos = w.where(F.col("label") == 1).select("target", "term", F.col("log_prob").alias("lp1"),
                                              F.col("n").alias("n_pos"))
    neg = w.where(F.col("label") == 0).select("target", "term", F.col("log_prob").alias("lp0"),
                                              F.col("n").alias("n_neg"))
    both = pos.join(neg, ["target", "term"]).withColumn("weight", F.col("lp1") - F.col("lp0"))
    rank = F.row_number().over(
        Window.partitionBy("target").orderBy(F.desc("weight"), F.asc("term")))
    return (both.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
                .select("target", "rank", "term", "weight", "n_pos", "n_neg"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training vocabulary: term, 0-based index and training count."""
    _, trained = _train(spark, data_dir)
    return spark.read.parquet(trained.vocab_path).select(
        "term", F.col("idx").cast("int").alias("idx"), F.col("n").cast("bigint").alias("n"))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vocabulary-term counts of every text, in long form."""
    tweets, trained = _train(spark, data_dir)
    vocab = spark.read.parquet(trained.vocab_path)
    texts = features.with_tokens(labels.drop_null_text(tweets), "tweet")
    return features.count_vector_rows(texts, vocab, "id").select(
        "id", "term", F.col("idx").cast("int").alias("idx"), F.col("n").cast("bigint").alias("n"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every labelled text, one row per token position."""
    texts = features.with_tokens(labels.drop_null_text(annotated_tweets(spark, data_dir)),
                                 "tweet", terms_col=None)
    return features.token_rows(texts, "id", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens left after stop-word removal, positions renumbered."""
    texts = features.with_tokens(labels.drop_null_text(annotated_tweets(spark, data_dir)),
                                 "tweet")
    return features.token_rows(texts, "id", "terms")


def stop_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tokens that stop-word removal discards, per stored class code."""
    return features.stop_word_share(annotated_tweets(spark, data_dir)).select(
        "class", "n_texts", "n_tokens", "n_removed", "removed_share")


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-based split of every labelled row, null texts included."""
    return labels.with_split(annotated_tweets(spark, data_dir)).select("id", "bucket", "split")


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two 0/1 flags of every labelled row."""
    return labels.binary_labels(annotated_tweets(spark, data_dir)).select(
        "id", "class", *TARGET_NAMES)


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows whose text is present."""
    return labels.drop_null_text(annotated_tweets(spark, data_dir)).select("id", "tweet", "class")


def task_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs in long form: text and one target's label per row."""
    return labels.task_projection(annotated_tweets(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored class code, with the flags it yields and missing texts."""
    return labels.label_distribution(annotated_tweets(spark, data_dir))


def tweet_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held by several rows, and whether their class codes disagree."""
    return labels.tweet_label_conflicts(annotated_tweets(spark, data_dir))


def label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training rows and a quarantine of rows with missing text or bad codes.

    Both parts are written as tables; the result lists every id with its status.
    """
    marked = labels.quarantine_reasons(annotated_tweets(spark, data_dir))
    work = new_work_dir(spark, "label_quarantine")
    marked.where(F.col("status") == "clean").select("id", "tweet", "class").write.parquet(
        f"{work}/clean")
    marked.where(F.col("status") != "clean").select("id", "tweet", "class", "reasons").write.parquet(
        f"{work}/quarantine")
    clean = spark.read.parquet(f"{work}/clean").select(
        "id", F.lit("clean").alias("status"), F.array().cast("array<string>").alias("reasons"))
    held = spark.read.parquet(f"{work}/quarantine").select(
        "id", F.lit("quarantined").alias("status"), "reasons")
    return clean.unionByName(held)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` labelled rows by id, ranked."""
    top = annotated_tweets(spark, data_dir).orderBy("id").limit(n)
    rank = F.row_number().over(Window.orderBy("id")).cast("int")
    return top.select(rank.alias("rank"), "id", "tweet", "class")


def reference_random_split_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original evaluation: seeded random 80/20 splits done twice.

    Vocabulary from all non-null rows (ties broken by term), features built
    once, the validation part left unused, and MLlib's weighted F1 on the test
    part. Unlike the hash split, a seeded random split depends on how the rows
    are partitioned, so its figures move with the data layout.
    """
    tweets = annotated_tweets(spark, data_dir)
    texts = classify.labelled_texts(tweets)
    tokenized = PipelineModel(stages=classify.token_stages_for_text()).transform(texts)
    work = new_work_dir(spark, "random_split")
    features.vocabulary(tokenized, classify.TERMS).write.parquet(f"{work}/vocabulary")
    vocab = spark.read.parquet(f"{work}/vocabulary")
    n_terms = vocab.count()
    cv = classify.vectorizer_for(vocab)
    data = cv.transform(tokenized).select("id", *TARGET_NAMES, classify.FEATURES)
    data.write.parquet(f"{work}/features")
    data = spark.read.parquet(f"{work}/features")
    rows = []
    for t in TARGET_NAMES:
        train_val, test = data.randomSplit([0.8, 0.2], seed=42)
        train, _ = train_val.randomSplit([0.8, 0.2], seed=42)
        model = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol=t,
                           featuresCol=classify.FEATURES).fit(train)
        evaluator = MulticlassClassificationEvaluator(
            predictionCol="prediction", labelCol=t, metricName="f1")
        pred = model.transform(test)
        rows.append((t, train.count(), test.count(), n_terms, evaluator.evaluate(pred)))
    return spark.createDataFrame(
        rows, "target string, n_train bigint, n_test bigint, n_terms bigint, weighted_f1 double")

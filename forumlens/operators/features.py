"""Bag-of-words features: tokens, stop-word removal, vocabulary, count vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import is_stop_word, tokens, without_stop_words

# CountVectorizer's default vocabulary size; the vocabulary is capped here.
VOCAB_SIZE = 262_144


def with_tokens(df: DataFrame, text_col: str, words_col: str = "words",
                terms_col: str | None = "terms") -> DataFrame:
    out = df.withColumn(words_col, tokens(text_col))
    if terms_col:
        out = out.withColumn(terms_col, without_stop_words(words_col))
    return out


def token_rows(df: DataFrame, key_col: str, array_col: str, token_name: str = "token") -> DataFrame:
    """Long form (key, pos, token); positions are 0-based within the array."""
    return df.select(key_col, F.posexplode(array_col).alias("pos", token_name)).withColumn(
        "pos", F.col("pos").cast("int"))


def term_counts(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Occurrences of every term: map-side partial counts, then one shuffle."""
    return df.select(F.explode(terms_col).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))


def count_cutoff(counts: DataFrame, size: int) -> int:
    """The term count of the ``size``-th most frequent term (1 if there are fewer).

    Found from the histogram of counts (one row per distinct count value, far
    fewer than terms) with a running sum from the top; only that one number
    reaches the driver.
    """
    hist = counts.groupBy("n").agg(F.count(F.lit(1)).alias("terms"))
    running = F.sum("terms").over(Window.orderBy(F.desc("n")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    cut = hist.withColumn("covered", running).where(F.col("covered") >= size).agg(
        F.max("n")).first()[0]
    return int(cut) if cut is not None else 1


def vocabulary(df: DataFrame, terms_col: str = "terms", size: int = VOCAB_SIZE,
               work_dir: str | None = None) -> DataFrame:
    """Top ``size`` terms by count, ties by term; ``idx`` is the 0-based rank.

    Terms below the count of the ``size``-th term can never be kept, so they
    are dropped before the top-k, whose single merge task then receives at
    most the terms at or above that count. With ``work_dir`` the term counts
    are written once and read by both steps.
    """
    counts = term_counts(df, terms_col)
    if work_dir is not None:
        counts.write.parquet(f"{work_dir}/term_counts")
        counts = df.sparkSession.read.parquet(f"{work_dir}/term_counts")
    cut = count_cutoff(counts, size)
    top = counts.where(F.col("n") >= cut).orderBy(F.desc("n"), F.asc("term")).limit(size)
    order = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select("term", (F.row_number().over(order) - 1).cast("int").alias("idx"), "n")


def count_vector_rows(df: DataFrame, vocab: DataFrame, key_col: str,
                      terms_col: str = "terms") -> DataFrame:
    """Long form of the count vectors: (key, term, idx, n) for n >= 1.

    The vocabulary is at most ``VOCAB_SIZE`` rows, a bounded build side that
    adaptive execution broadcasts once it has measured it.
    """
    exploded = df.select(key_col, F.explode(terms_col).alias("term"))
    counted = exploded.groupBy(key_col, "term").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(vocab.select("term", "idx"), "term").select(key_col, "term", "idx", "n")


def stop_word_share(df: DataFrame, text_col: str = "tweet", class_col: str = "class") -> DataFrame:
    words = df.where(F.col(text_col).isNotNull()).withColumn("words", tokens(text_col))
    per_row = words.select(
        class_col,
        F.size("words").alias("n_tok"),
        F.size(F.filter("words", lambda t: is_stop_word(t))).alias("n_stop"),
    )
    out = per_row.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.sum("n_stop").cast("bigint").alias("n_removed"),
    )
    return out.withColumn(
        "removed_share",
        F.when(F.col("n_tokens") > 0, F.col("n_removed") / F.col("n_tokens")))

"""Tokens and stop words, exactly as the classifiers see them."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore, taken after
# lower-casing; every other character (accents, apostrophes, emoji) separates.
TOKEN_PATTERN = "[a-z0-9_]+"


def tokens(text: Column | str) -> Column:
    """Lower-case the text and cut it into word tokens; null stays null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark's default English stop-word list (181 words), read from MLlib."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def without_stop_words(token_array: Column | str,
                       stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words (case-insensitively), keeping order and repeats.

    The list becomes an ``InSet`` hash lookup, so the cost per token does not
    grow with the length of the list.
    """
    col = F.col(token_array) if isinstance(token_array, str) else token_array
    words = [w.lower() for w in (stop_words or english_stop_words())]
    return F.filter(col, lambda t: ~F.lower(t).isin(words))


def is_stop_word(token: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    words = [w.lower() for w in (stop_words or english_stop_words())]
    return F.lower(token).isin(words)

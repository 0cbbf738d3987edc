"""Group spelling variants: words that differ by one letter from a much more frequent one.

Near words are found with a bit-sliced position index. For every position and letter
it holds a bitset of the words that have that letter there. A word is looked up letter by
letter against all indexed words at once: one bitset follows those equal so far, others
those with one letter replaced, inserted or left out; the latter compare with the bitsets
of shifted positions.

Two words that differ by one letter agree in their first or in their second half, so a
word only meets the words that share a half with it. No pair is found twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.components import stored
from forumlens.session import new_work_dir

#: Words are maximal runs of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words indexed together, at least; those that share a half are never parted.
TOGETHER = 4096
#: 64-bit words of a bitset matrix handled at a time, so that it fits a processor's cache.
_BLOCK = 1 << 15


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of all whole texts with their number, A-Z lower-cased (null texts: none)."""
    upper = "".join(map(chr, range(65, 91)))
    words = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(LETTERS), 0)
    counts = docs.select(F.explode(words).alias("word")).where(F.length("word") >= shortest)
    return counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def halves(words: DataFrame) -> DataFrame:
    """Each word with the halves by which it can meet words as long, one longer or one shorter.

    ``size`` is the length of the shorter word of such a pair, ``side`` tells which
    half of it the pair has in common: 0 the first, 1 the second.
    """
    length = F.length("word")
    sizes = F.explode(F.array(length, length - 1)).alias("size")
    sides = words.select("word", "n", sizes).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    half = F.floor(F.col("size") / 2).cast("int")
    return sides.withColumn("half", F.when(F.col("side") == 0, F.substring("word", F.lit(1), half))
                            .otherwise(F.expr("right(word, size - div(size, 2))")))


class PositionIndex:
    """Words of length ``size`` and ``size + 1``, the most frequent first.

    ``codes`` holds their letters, a row per word, with 0 behind the shorter ones.
    """

    def __init__(self, codes: np.ndarray, size: int):
        self.codes, self.size = codes, size
        count, width = codes.shape
        places = codes + np.arange(width) * 0x110000
        self.slices, row = np.unique(places, return_inverse=True)
        self.width = -(-count // 64)
        bits = np.zeros((len(self.slices) + 1, self.width * 64), bool)  # the last slice stays empty
        bits[row.reshape(places.shape), np.arange(count)[:, None]] = True
        self.bits = np.packbits(bits, axis=1, bitorder="little").view("<u8")
        self.longer = self._packed(codes[:, size] != 0)

    @staticmethod
    def _packed(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros(-(-len(flags) // 64) * 64, bool)
        padded[:len(flags)] = flags
        return np.packbits(padded, bitorder="little").view("<u8")

    def _slice(self, letters: np.ndarray, position: int) -> np.ndarray:
        """For each letter the bitset of words that have it at a position."""
        place = letters + position * 0x110000
        at = np.minimum(np.searchsorted(self.slices, place), len(self.slices) - 1)
        return self.bits[np.where((self.slices[at] == place) & (position >= 0), at, len(self.slices))]

    def near(self, queries: np.ndarray, longer: bool, side: int) -> np.ndarray:
        """A bitset for each query word of the words one letter away that share its ``side``.

        Queries are all of length ``size``, or all one letter longer.
        """
        letters = self.codes[queries]
        equal = np.broadcast_to(self._packed(np.ones(len(self.codes), bool)), (len(queries), self.width))
        replaced, inserted, left_out = np.zeros((3, *equal.shape), np.uint64)
        same_half = None
        for i in range(self.size + longer):
            if i == self.size // 2:
                same_half = equal
                if side == 0:  # what differed before doesn't share the first half
                    replaced, inserted, left_out = np.zeros((3, *equal.shape), np.uint64)
            here = self._slice(letters[:, i], i)
            if longer:
                left_out = left_out & self._slice(letters[:, i], i - 1) | equal
            else:
                replaced = replaced & here | equal & ~here
                inserted = (inserted | equal) & self._slice(letters[:, i], i + 1)
            equal = equal & here
        found = left_out & ~self.longer if longer else replaced & ~self.longer | (inserted | equal) & self.longer
        return found if side == 0 else found & ~same_half


def _near_words(words: list[str], counts: np.ndarray, size: int, side: int) -> pa.RecordBatch:
    """Number of near words, and the best of them, for the words that share a size and side."""
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    words, counts = [words[i] for i in order], counts[order]
    lengths = np.array([len(w) for w in words])
    codes = np.zeros((len(words), size + 1), np.int64)
    codes[np.arange(size + 1) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    index = PositionIndex(codes, size)
    number, best = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    step = max(1, _BLOCK // index.width)
    for longer in (False, True):
        queries = np.flatnonzero((lengths > size) == longer)
        for at in range(0, len(queries), step):
            some = queries[at:at + step]
            found = index.near(some, longer, side)
            number[some] = np.bitwise_count(found).sum(axis=1)
            first = (found != 0).argmax(axis=1)
            lowest = found[np.arange(len(some)), first]
            lowest &= ~lowest + np.uint64(1)
            best[some] = first * 64 + np.bitwise_count(lowest - np.uint64(1)) * (number[some] > 0)
    hit = np.flatnonzero(number)
    names = pa.array(words, pa.string())
    return pa.RecordBatch.from_arrays([names.take(pa.array(hit)), pa.array(number[hit]),
                                       pa.array(counts[best[hit]]), names.take(pa.array(best[hit]))],
                                      ["word", "n_near", "form_n", "form"])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect words up to the end of a half, and look each up among the others."""
    words: list[str] = []
    counts: list[int] = []
    before = None
    for batch in batches:
        for word, n, *place in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if before and place != before and (place[:2] != before[:2] or len(words) >= TOGETHER):
                if len(words) > 1:
                    yield _near_words(words, np.array(counts), *before[:2])
                words, counts = [], []
            words.append(word)
            counts.append(n)
            before = place
    if len(words) > 1:
        yield _near_words(words, np.array(counts), *before[:2])


def near_words(words: DataFrame) -> DataFrame:
    """For each (word, n) that has near words: their number and the most frequent (ties: the least)."""
    place = ["size", "side", "half"]
    parts = halves(words).repartition(*place).sortWithinPartitions(*place)
    found = parts.select("word", "n", *place).mapInArrow(_found, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: where a word's ``form``, that word's own form and so on lead in the end.

    A form is at least twice as frequent as its word, so chains are short; each round
    doubles how far a word has looked.
    """
    spark = words.sparkSession
    work, turn = new_work_dir(spark, "forms"), 0
    links = stored(words.where("form is not null").select("word", F.col("form").alias("root")), f"{work}/0")
    while True:
        turn += 1
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")),
                       f"{work}/{turn}")
        if links.where("moved").isEmpty():
            return words.join(links.select("word", "root"), "word", "left").withColumn(
                "root", F.coalesce("root", "word"))
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Words of a corpus with the more frequent word that each seems to be a variant of.

    Words have at least ``shortest`` letters and ``least`` occurrences ``n``. Near words
    differ by one inserted, deleted or replaced letter; ``n_near`` counts them. ``form`` is
    the most frequent one (ties: the least), if it is ``ratio`` times as frequent as the
    word, ``form_n`` its count, and ``root`` what the forms lead to. Null, empty and
    repeated texts are counted as they are; without words there are no rows.
    """
    spark = docs.sparkSession
    words = stored(word_counts(docs, text, shortest, least), f"{new_work_dir(spark, 'spelling')}/words")
    usual = F.col("form_n") >= ratio * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"),
        F.when(usual, F.col("form_n")).alias("form_n"))
    forms = stored(forms, f"{new_work_dir(spark, 'spelling')}/forms")
    return follow_forms(forms).select("word", "form", "root", "n", "n_near", "form_n")

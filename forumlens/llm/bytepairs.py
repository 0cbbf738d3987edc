"""Byte-level BPE: texts to token ids and back, by the ranks of a published tokenizer.

A text is cut into words by the tokenizer's split pattern, and each word's bytes
are merged pair by pair, lowest rank first, leftmost on ties. Much of a corpus
consists of few distinct words. Those are merged once, by a fold of Spark's
higher-order functions over their bytes with the ranks as a literal map. Tasks
look them up, and merge only the remaining rare or very long words themselves.
Which words are merged ahead decides about speed alone, never about ids.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.sources.tables import load_table

#: How the tokenizer cuts a text into words; white space is Unicode's.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Unicode's white space, for Python's own expressions, which cut texts faster.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Spaces before which a word always starts: all but those between other white space.
_CUT = rf" (?:(?=[^{_WHITE}])|(?<![{_WHITE}] ))"

#: Space-separated strings whose words are merged ahead, at most; their table goes to every task.
KNOWN_STRINGS = 1 << 17
#: Longer strings are left to the tasks: a fold over an array takes the square of its length.
LONGEST_FOLDED = 64
#: A task forgets the strings it has merged itself once they are this many.
REMEMBERED = 1 << 17
#: Characters of text whose strings a task merges side by side.
TOGETHER = 1 << 19
#: Stands above every rank.
_NO_RANK = 1 << 32
#: Words of more bytes are merged with a heap.
_LONG = 256
#: Parts of the literal rank map, so that a lookup reads few entries.
_PARTS = 1 << 14


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The tokenizer's byte strings with their ranks, from its published file.

    Each line holds a base64 byte string and its rank. ``path`` may name any
    storage that Spark reads.
    """
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(piece): int(rank) for piece, rank in (r["value"].split() for r in lines)}


def rank_of(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a column of hexadecimal byte strings to their ranks (null: no rank)."""
    parts: list[dict[str, int]] = [{} for _ in range(_PARTS)]
    for piece, rank in ranks.items():
        key = piece.hex().upper()
        parts[zlib.crc32(key.encode()) % _PARTS][key] = rank
    literal = F.from_json(F.lit(json.dumps(parts)), "array<map<string,int>>")
    return lambda key: F.get(literal, (F.crc32(key.cast("binary")) % _PARTS).cast("int"))[key]


def folded_ids(word: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a word: a fold that merges the best pair of neighbours at each step."""
    rank = rank_of(ranks)
    pieces = F.regexp_extract_all(F.hex(F.encode(word, "utf-8")), F.lit(".."), 0)

    def merge_at(parts: Column, place: Column) -> Column:
        pair = F.concat(F.element_at(parts, place), F.element_at(parts, place + 1))
        return F.concat(F.slice(parts, 1, place - 1), F.array(pair), F.slice(parts, place + 2, F.size(parts)))

    def step(parts: Column, _: Column) -> Column:
        pair_ranks = F.transform(parts, lambda part, i: rank(F.concat(part, F.get(parts, i + 1))))
        # The fold over a single element gives the pairs' ranks a name, so that they are looked up once.
        return F.aggregate(F.array(pair_ranks), parts, lambda kept, r: F.when(
            F.array_min(r).isNull(), kept).otherwise(
            merge_at(kept, F.array_position(r, F.array_min(r)).cast("int"))))

    return F.transform(F.aggregate(pieces, pieces, step), rank)


class Merger:
    """Merges the bytes of many words side by side.

    ``pairs`` holds every pair of ids whose bytes together have a rank, as
    ``first * size + second``, in order, and ``made`` that rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        found = [(ranks[piece[:cut]] * self.size + ranks[piece[cut:]], rank) for piece, rank in ranks.items()
                 for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks]
        self.pairs, self.made = np.array(sorted(found), np.int64).reshape(-1, 2).T.copy()
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])

    def _ranks_at(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at some places."""
        keys = ids[places] * self.size + ids[places + 1]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.made[at], _NO_RANK)

    def ids(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, 4 bytes each; a turn merges the best pair of every word that has one."""
        out = [_packed([self.ranks[w]]) if w in self.ranks else
               _packed(_merged_by_heap(w, self.ranks)) if len(w) > _LONG else b"" for w in words]
        left = np.array([i for i, ids in enumerate(out) if not ids and words[i]], np.int64)
        sizes = np.array([len(words[i]) for i in left], np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(words[i] for i in left), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        inner = np.ones(len(ids), bool)
        inner[starts + sizes - 1] = False  # a word's last part has no neighbour in it
        ranks = np.full(len(ids), _NO_RANK)
        ranks[inner] = self._ranks_at(ids, np.flatnonzero(inner))
        while len(left):
            best = np.minimum.reduceat((ranks << 24) + np.arange(len(ids)), starts)
            done = best >= _NO_RANK << 24
            packed, ends = _packed(ids), starts + sizes
            for i, a, b in zip(left[done].tolist(), starts[done].tolist(), ends[done].tolist(), strict=True):
                out[i] = packed[4 * a:4 * b]
            places = best[~done] & (1 << 24) - 1
            ids[places] = best[~done] >> 24
            keep = np.repeat(~done, sizes)
            keep[places + 1] = False
            places = (np.cumsum(keep) - 1)[places]
            ids, ranks, left, sizes = ids[keep], ranks[keep], left[~done], sizes[~done] - 1
            starts = np.cumsum(sizes) - sizes
            last = places == starts + sizes - 1
            ranks[places[last]] = _NO_RANK
            changed = np.concatenate([places[~last], places[places > starts] - 1])
            ranks[changed] = self._ranks_at(ids, changed)
        return out


def _packed(ids: list[int] | np.ndarray) -> bytes:
    return np.asarray(ids, "<i4").tobytes()


def _merged_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a long word, in a time that grows little faster than their length.

    Neighbours wait in a heap by rank and place; a merge leaves a gap, and what
    it made obsolete is passed over when its turn comes.
    """
    size = len(word)
    end = list(range(1, size + 1))  # of the part that starts here; 0: merged into the one before
    before = list(range(-1, size - 1))

    def pair(at: int) -> tuple[int, int, int] | None:
        middle = end[at]
        rank = ranks.get(word[at:end[middle]]) if middle < size else None
        return None if rank is None else (rank, at, end[middle])

    heap = [p for at in range(size) if (p := pair(at))]
    heapq.heapify(heap)
    while heap:
        _, at, stop = heapq.heappop(heap)
        middle = end[at]
        if not middle or middle >= size or end[middle] != stop:
            continue
        end[at], end[middle] = stop, 0
        if stop < size:
            before[stop] = at
        for start in (at, before[at]):
            if start >= 0 and (fresh := pair(start)):
                heapq.heappush(heap, fresh)
    return [ranks[word[at:stop]] for at, stop in enumerate(end) if stop]


def known_strings(texts: DataFrame, ranks: dict[bytes, int], size: int = KNOWN_STRINGS) -> dict[str, bytes]:
    """Ids of the ``size`` most frequent space-separated strings of a frame with one text
    column, each taken with the space before it."""
    counts = texts.select(F.explode(F.split(texts.columns[0], " ")).alias("string")).groupBy("string").agg(
        F.count("*").alias("n"))
    usual = F.octet_length("string").between(1, LONGEST_FOLDED) & ~F.col("string").rlike(r"\p{IsWhite_Space}")
    top = counts.where(usual).orderBy(F.desc("n"), "string").limit(size).select("string")
    words = F.regexp_extract_all(F.concat(F.lit(" "), F.col("string")),
                                 F.lit(WORD_PATTERN.replace("White_Space", "IsWhite_Space")), 0)
    spread = top.repartition(texts.sparkSession.sparkContext.defaultParallelism)
    held = spread.select("string", F.flatten(F.transform(words, lambda w: folded_ids(w, ranks))).alias("ids")).toArrow()
    return {r["string"]: _packed(r["ids"]) for r in held.to_pylist()}


def token_encoder(ranks: dict[bytes, int], known: dict[str, bytes]):
    """A function from a text column to its packed token ids (null and empty: none)."""
    words, cut, merger = regex.compile(WORD_PATTERN), re.compile(_CUT), Merger(ranks)
    held = dict(known)  # ids of strings with a space before them

    def ids_of(strings: list[str]) -> Iterator[bytes]:
        parts = [words.findall(string) for string in strings]
        distinct = set(chain.from_iterable(parts))
        # A rare string is often a word that stood alone before, now with a comma or a full stop.
        ids = {word: held[word[1:]] for word in distinct if word[0] == " " and word[1:] in held}
        new = list(distinct.difference(ids))
        ids.update(zip(new, merger.ids([word.encode() for word in new]), strict=True))
        return (b"".join(map(ids.__getitem__, part)) for part in parts)

    def encoded(texts: list[str]) -> Iterator[bytes]:
        if len(held) >= len(known) + REMEMBERED:
            held.clear()
            held.update(known)
        cuts = [cut.split(text) for text in texts]
        starts = ids_of([strings.pop(0) for strings in cuts])
        new = list(set(chain.from_iterable(cuts)).difference(held))
        held.update(zip(new, ids_of([" " + string for string in new]), strict=True))
        return (start + b"".join(map(held.__getitem__, strings)) for start, strings in zip(starts, cuts, strict=True))

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        ids: list[bytes] = []
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size >= TOGETHER:
                ids += encoded(waiting)
                waiting, size = [], 0
        return pa.array([*ids, *encoded(waiting)], pa.binary())

    return encode


def token_decoder(ranks: dict[bytes, int]):
    """A function from a column of packed token ids to the bytes they stand for, piece after piece."""
    pieces: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        table = pa.array(pieces, pa.binary())
        out = []
        for packed in ids:
            taken = table.take(pa.array(np.frombuffer(packed.as_py() or b"", "<i4")))
            out.append(b"".join(buffer for buffer in taken.buffers()[2:] if buffer))
        return pa.array(out, pa.binary())

    return decode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as column ``ids``; null and empty texts have none.

    Ids are packed one after another as little-endian unsigned 32-bit integers.
    """
    # Declared non-deterministic, so that Spark encodes a text once, however often its ids are used.
    encoder = token_encoder(ranks, known_strings(docs.select(text), ranks)).asNondeterministic()
    return docs.withColumn(ids, encoder(F.col(text)))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every text of the table ``documents`` and decode it again.

    ``ranks_path`` is the tokenizer's rank file, by default ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names. Returns doc_id,
    the number of tokens, and digests of the ids and of the decoded bytes.
    """
    ranks = read_ranks(spark, ranks_path or f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoded = encode_texts(load_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(token_decoder(ranks)("ids"), 256).alias("decoded_sha256"))

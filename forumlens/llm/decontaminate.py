"""Find benchmark items inside documents, small edits included.

An item of ``m`` characters that occurs with at most ``e`` edits shares at least
``m + 1 - q * (e + 1)`` q-grams with the place, all on diagonals (position in
the text minus position in the item) no further than ``e`` apart. So shared
q-grams are counted in overlapping diagonal bands, bands with enough of them are
kept, and a banded alignment of the whole item decides.

Texts are compared as UTF-8 bytes after lower-casing ASCII and Latin-1 letters
and turning every run of blanks and ASCII punctuation into one blank.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.textarrays import TextBlock, blocks
from forumlens.sources.tables import load_table

Q = 8
#: Edits allowed per character of an item.
EDIT_SHARE = 0.1
#: Characters of benchmark text that one search holds; more are searched in turns.
ITEM_CHARS = 20_000_000

_WORDLIKE = np.zeros(256, bool)
_WORDLIKE[48:58] = _WORDLIKE[97:123] = _WORDLIKE[128:] = True


@dataclass
class _Normal:
    """Normalised bytes of a block; ``source`` is each one's place in the block."""

    data: np.ndarray
    source: np.ndarray
    offsets: np.ndarray


def _normalise(block: TextBlock) -> _Normal:
    data = block.data.copy()
    after_c3 = np.zeros(len(data), bool)
    after_c3[1:] = data[:-1] == 0xC3
    data[after_c3 & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)] += 32
    wordlike = _WORDLIKE[data]
    starts = np.zeros(len(data), bool)
    starts[block.offsets[(block.offsets < len(data))]] = True
    before = np.ones(len(data), bool)
    before[1:] = wordlike[:-1]
    kept = wordlike | (before & ~starts)
    data[~wordlike] = 32
    place = np.concatenate([[0], np.cumsum(kept)])
    return _Normal(data[kept], np.flatnonzero(kept), place[block.offsets])


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, Q)).view(np.uint64).ravel()


def banded_edits(item: np.ndarray, text: np.ndarray, limit: int) -> tuple[int, int] | None:
    """Fewest edits that turn the item into a part of ``text``, and the part's end.

    ``text`` starts up to ``2 * limit`` characters before the part; cells
    further right of the diagonal are not looked at. None above ``limit``.
    """
    width = 3 * limit + 1
    step = np.arange(width)
    padded = np.full(len(item) + width + 1, -1, np.int64)
    padded[:min(len(text), len(padded))] = text[:len(padded)]
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        change = row + (padded[i:i + width] != letter)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - step) + step
        if row.min() > limit:
            return None
    best = int(row.argmin())
    return int(row[best]), len(item) + best


class BenchmarkIndex:
    """Items and their q-grams, small enough for every task to hold."""

    def __init__(self, items: list[tuple[int, str]]):
        block = TextBlock(pa.array([text for _, text in items], pa.string()), lower=True)
        normal = _normalise(block)
        self.ids = np.array([i for i, _ in items], np.int64)
        self.texts = [normal.data[a:b] for a, b in zip(normal.offsets, normal.offsets[1:], strict=False)]
        self.texts = [t[:-1] if len(t) and t[-1] == 32 else t for t in self.texts]
        size = np.array([len(t) for t in self.texts], np.int64)
        # At least one shared q-gram must be required, so very short items allow fewer edits.
        self.edits = np.maximum(np.minimum((size * EDIT_SHARE).astype(np.int64), (size - Q) // Q), 0)
        self.needed = size + 1 - Q * (self.edits + 1)
        self.grams = grams = [_grams(t) for t in self.texts]
        codes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(codes, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self._mark(self.codes)] = True

    @staticmethod
    def _mark(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def regions(self, data: np.ndarray) -> list[tuple[int, int]]:
        """(item, first text position) of the diagonal bands with enough q-grams."""
        codes = _grams(data)
        at = np.flatnonzero(self.marks[self._mark(codes)])
        if not len(at) or not len(self.codes):
            return []
        entry = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[entry] == codes[at]
        at, entry = at[same], entry[same]
        count = self.count[entry]
        hits = np.repeat(self.first[entry] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.owner[hits]
        diagonal = np.repeat(at, count) - self.place[hits] + (1 << 20)
        step = np.maximum(self.edits[item], 1)
        band = np.concatenate([diagonal // step, diagonal // step - 1])
        keys, shared = np.unique(np.tile(item, 2) << np.int64(40) | band, return_counts=True)
        keys = keys[shared >= self.needed[keys >> 40]]
        item = keys >> 40
        start = (keys & np.int64((1 << 40) - 1)) * np.maximum(self.edits[item], 1) - (1 << 20)
        return list(zip(item.tolist(), start.tolist(), strict=True))

    def search(self, column: pa.Array) -> list[list[dict]]:
        """Per text the items found: item_id, start, end (code points) and edits."""
        found: list[dict[int, dict]] = [{} for _ in range(len(column))]
        for rows, block in blocks(column, lower=True):
            normal = _normalise(block)
            for item, start in self.regions(normal.data):
                wanted, limit = self.texts[item], int(self.edits[item])
                middle = min(max(start + len(wanted) // 2, 0), len(normal.data) - 1)
                row = int(np.searchsorted(normal.offsets, middle, "right")) - 1
                low, high = max(start - limit, normal.offsets[row]), normal.offsets[row + 1]
                part = normal.data[low:min(high, start + len(wanted) + 4 * limit + 1)]
                # Bands count a q-gram of the item once per occurrence in the text; here it counts once.
                if np.isin(self.grams[item], _grams(part)).sum() < self.needed[item]:
                    continue
                exact = part.tobytes().find(wanted.tobytes())
                match = (0, exact + len(wanted)) if exact >= 0 else banded_edits(wanted, part, limit)
                best = found[rows.start + row].get(item)
                if match is None or best and best["edits"] <= match[0]:
                    continue
                end = min(low + match[1], high)
                begin = max(end - len(wanted), low)
                a, b = normal.source[begin], normal.source[end - 1] + 1
                text = block.data[block.offsets[row]:b]
                letters = np.cumsum((text & 0xC0) != 0x80)
                found[rows.start + row][item] = {
                    "item_id": int(self.ids[item]), "start": int(letters[a - block.offsets[row]]) - 1,
                    "end": int(letters[-1]), "edits": match[0]}
        return [sorted(f.values(), key=lambda m: (m["start"], m["item_id"])) for f in found]


_MATCHES = T.ArrayType(T.StructType([T.StructField(name, T.LongType())
                                     for name in ("item_id", "start", "end", "edits")]))


def _searcher(index: BenchmarkIndex):
    @F.arrow_udf(_MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.search(texts), pa.list_(pa.struct(
            [(name, pa.int64()) for name in ("item_id", "start", "end", "edits")])))
    return search


def benchmark_matches(text, benchmark: DataFrame):
    """Column with the benchmark items found in a text column.

    ``benchmark`` has item_id (long) and text. Each match is a struct (item_id,
    start, end, edits) with positions in code points; an item counts once per
    text, at its best place. Null and empty texts have no matches. Items that
    are null or shorter than eight normalised characters are never found.
    """
    items = benchmark.where("text is not null and item_id is not null").select(
        F.col("item_id").cast("long"), "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    turns = chars // ITEM_CHARS + 1
    columns = []
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        index = BenchmarkIndex([tuple(r) for r in part.orderBy("item_id", "text").collect()])
        columns.append(_searcher(index)(text))
    return columns[0] if turns == 1 else F.flatten(F.array(*columns))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, columns unchanged."""
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark)) == 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the table ``documents``: doc_id, item_id, start, end, edits."""
    docs = load_table(spark, data_dir, "documents")
    matches = benchmark_matches(F.col("text"), load_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(matches).alias("match")).select("doc_id", "match.*")

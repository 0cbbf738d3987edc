"""Byte-level BPE against the tokenizer's own library, and back to the texts."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from forumlens.llm import bytepairs

#: The split pattern as published with the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks(spark):
    return bytepairs.read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(13)
    texts = ["".join(rng.choice("abest'zéß 01.,  \n\t\x1c\x85　字👍") for _ in range(rng.randrange(40)))
             for _ in range(3000)]
    texts += [" ".join(rng.choice(["the", "river", "don't", "größe,", "2024", ""]) for _ in range(50)) for _ in range(300)]
    return [*texts, "", " ", "<|endoftext|>", *("".join(rng.choice("abcdefghij") for _ in range(n)) for n in (200, 300, 5000))]


def test_ids_equal_those_of_the_library(spark, ranks, library):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    encoded = bytepairs.encode_texts(docs.repartition(4), ranks)
    rows = encoded.select("doc_id", "ids", bytepairs.token_decoder(ranks)("ids").alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.back) == texts[r.doc_id].encode()


def test_a_text_is_encoded_once_for_all_uses_of_its_ids(spark, ranks):
    docs = spark.createDataFrame([(1, "the river"), (1, "the river"), (None, None)], "doc_id long, text string")
    ids = bytepairs.encode_texts(docs, ranks)
    used = ids.select("doc_id", F.octet_length("ids").alias("size"), bytepairs.token_decoder(ranks)("ids").alias("back"))
    nodes = re.findall(r"ArrowEvalPython \[(.*?)\], \[", used._jdf.queryExecution().executedPlan().toString())
    assert sum(node.count("encode(") for node in nodes) == 1
    assert sorted((r.doc_id or 0, r.size, bytes(r.back)) for r in used.collect()) == [
        (0, 0, b""), (1, 8, b"the river"), (1, 8, b"the river")]


def test_words_met_before_are_not_merged_again(ranks, library, monkeypatch):
    merged, merge = [], bytepairs.Merger.ids
    monkeypatch.setattr(bytepairs.Merger, "ids", lambda self, words: merged.extend(words) or merge(self, words))
    known = {"xqzjk": np.array(library.encode_ordinary(" xqzjk"), "<i4").tobytes()}
    text = "xqzjk xqzjk, (xqzjk) xqzjk."
    ids = bytepairs.token_encoder(ranks, known).func(pa.array([text, None, ""])).to_pylist()
    assert [np.frombuffer(i, "<i4").tolist() for i in ids] == [library.encode_ordinary(text), [], []]
    assert merged and b" xqzjk" not in merged


def test_texts_are_cut_at_all_white_space_of_unicode():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert re.findall(f"[{bytepairs._WHITE}]", every) == regex.findall(r"\p{White_Space}", every)


def test_fold_over_bytes_equals_the_library(spark, ranks, library):
    words = [" the", "größe", "xqzjk", "unbelievably", "字字", "a"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    rows = frame.select("word", bytepairs.folded_ids(F.col("word"), ranks).alias("ids")).collect()
    assert {r.word: r.ids for r in rows} == {w: library.encode_ordinary(w) for w in words}


def test_null_texts_and_empty_tables(spark, ranks):
    docs = spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string")
    assert [r.ids for r in bytepairs.encode_texts(docs, ranks).collect()] == [b"", b""]
    assert bytepairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_a_very_long_word(ranks):
    ids = np.frombuffer(bytepairs.Merger(ranks).ids([b"7" * 200_000])[0], "<i4").tolist()
    pieces = {rank: piece for piece, rank in ranks.items()}
    assert b"".join(map(pieces.__getitem__, ids)) == b"7" * 200_000

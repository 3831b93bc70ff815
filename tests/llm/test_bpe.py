"""Encoding and decoding against the tokenizers library. Odd texts are made up to reach rare paths."""

import random

import numpy as np
import pytest

from voltarc.llm.bpe import Vocabulary, decode, default_vocabulary, encode

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(default_vocabulary())


def odd_texts():
    r = random.Random(8)
    parts = ["the ", "Straße", "don't", " 'LL", "\n\n", "  ", "\t", "aaaa", "ab" * 9, "é", "é", "日本", "🎉👩‍👩‍👧", "\x00", "\x1c", "\x85", " ", "　", "12٣", "½",
             "<|endoftext|>", "<|endof", "()[]", "token=", "​", "ǅ", "_x_", "\r\n", "﻿", "\U0010ffff"]
    parts += ["plain ascii  text's\n", "\x1f \x1c\x0b x"]
    return ["", " ", *map(chr, range(256)), "".join(map(chr, range(128))), *parts, *("".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(400)), "ha" * 20000, "word " * 20000]


def test_same_as_library(library):
    own = Vocabulary(open(default_vocabulary(), encoding="utf-8").read())
    texts = odd_texts()
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, text[:100]


def test_round_trip_in_tables(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-1, None)], "doc_id long, text string")
    tokens = encode(docs, default_vocabulary(), ["doc_id"])
    got = {r.doc_id: r.text for r in decode(tokens, default_vocabulary()).collect()}
    assert got == dict(enumerate(texts)) | {-1: ""}
    restored = encode(docs, default_vocabulary(), ["doc_id"], restore=True).select("doc_id", "restored").collect()
    assert dict(map(tuple, restored)) == got
    assert encode(docs.limit(0), default_vocabulary(), ["doc_id"], restore=True).count() == 0
    cut = spark.createDataFrame([([1] + library.encode("🎉").ids[:1],), (None,)], "ids array<int>")
    assert [r.text for r in decode(cut, default_vocabulary()).collect()] == [library.decode([1] + library.encode("🎉").ids[:1]), ""]

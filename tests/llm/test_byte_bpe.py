"""Byte-level BPE against the tokenizer library on small, made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tessera.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.token_ranks(ranks), special_tokens={}
    )


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    signs = ["ab", "é", "人", "\U0001f600", "1", "22", " ", "  ", "\n\n", "\t", "'", "'re", "'ll", "!", "<|endoftext|>", " "]
    texts: list[str | None] = ["".join(rng.choices(signs, k=rng.randint(1, 400))) for _ in range(120)]
    # Runs longer than a chunk, between ordinary words.
    texts += [f"it's {sign * n} they've {sign} gone" for sign in "a .1'" for n in (30, 95, 400)]
    return texts + ["", None, None, "twice", "twice", " ", "'"]


@pytest.mark.parametrize("chunk, overlap", [(40, 12), (41, 3), (50_000, 1_000)])
def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, ranks, library, chunk, overlap):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row int").repartition(3)
    encoded = byte_bpe.encode_documents(docs, ranks, chunk=chunk, overlap=overlap)
    got = byte_bpe.decode_documents(encoded, ranks).collect()
    want = Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in got) == want


def test_a_very_long_run_of_one_sign(spark, ranks):
    texts = [" " * 400_000 + "a", "a" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == dict(enumerate(texts))


def test_empty_table_and_unknown_id(spark, ranks):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(none, ranks), ranks).collect() == []
    unknown = spark.createDataFrame([(b"\xff\xff\xff\x7f",)], "ids binary")
    with pytest.raises(Exception, match="not in the vocabulary"):
        byte_bpe.decode_documents(unknown, ranks).collect()

"""Packed ids come back as they were, and equal the tokenizer's on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellflow.llm import token_files

ODD = [None, "", " ", "\n\n", "a", "It's WE'LL 12 34a", "ß é 語 😀 é x", "x" * 30_000, "a b\x1cc\x85d ΑΣ ΑΣ. İ", "<|endoftext|>, (éa) «b»"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(0, (1 << 64) - 1), st.integers(1, 90)), max_size=40))
def test_any_ids_survive_packing(parts):
    ids = np.array([value >> (64 - bits) for bits, value, times in parts for _ in range(times)], np.uint64)
    words, sizes = token_files.pack(ids)
    assert sizes.sum() == len(words) and (token_files.unpack(words, sizes, len(ids)) == ids).all()


def test_small_ids_share_words():
    words, _ = token_files.pack(np.ones(token_files.BLOCK, np.uint64))
    assert len(words) == -(-token_files.BLOCK // 60)


def test_files_hold_what_the_tokenizer_gives(spark, documents, prose, path, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "READ_WORDS", 100)
    texts = [prose(40, k, 3, "abcdéü'") for k in range(60)] + ODD
    docs = documents(texts).withColumnRenamed("source", "start").orderBy("text")
    manifest = token_files.write(docs, f"file://{tmp_path}/ids", path, 1)
    found = sorted(token_files.read(spark, manifest).collect())
    at, tokenizer = 0, Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for row, coded in zip(found, tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False), strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, coded.ids + [1]), row.doc_id
        at += len(coded.ids) + 1
    file = token_files.IdFile(manifest.first().path)
    whole = file.ids(0, file.n)
    assert (file.ids(7, 23) == whole[7:23]).all()
    assert token_files.read(spark, token_files.write(docs.limit(0), f"file://{tmp_path}/none", path, 1)).count() == 0


def test_frequent_words_are_encoded_once(path, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 20)
    coder, tokenizer, learned = token_files.WordTokenizer(path, 1), Tokenizer.from_file(path), []
    learn = coder._learn
    monkeypatch.setattr(coder, "_learn", lambda words: learned.extend(words) or learn(words))
    for k in range(12):  # made-up texts of three frequent words and ten that occur once
        text = "often, Often über often, Often über " + " ".join(f"rare{k}x{i}" for i in range(10))
        ids, lengths = coder.encode([text, ""])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1, 1] and lengths.tolist() == [len(ids) - 1, 1]
    assert [learned.count(word) for word in ("often,", "Often", "über")] == [1, 1, 1]
    assert len(coder.words.numbers) < 40

"""Word tokens against the tokenizers library itself."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from orderlens.llm.token_files import tokenizer_file
from orderlens.llm.word_tokens import SHORT_WORD, decode_ids, encode_texts, shared_tokenizer, word_token_digest

# Made up for the test: blanks of all kinds, special tokens, composed and decomposed letters, long runs.
TEXTS = ["", " ", "The Cats' café isn't 12345 OPEN!!", "a<|endoftext|>b <|startoftext|> c<|endoftext|>", "x\ty\r\nz w v\x1cu\x85t",
         "é é İstanbul İ ΣΟΣ ﬁn 中文 \U0001f44d\U0001f3fd", "-" * 5000, "ab" * 3000 + "'s" * 70,
         "<|endoftext|", "\x00\x01 ͸ Ɤ", "Donau" * 13, "we'll we'LL ''s 's"]


def _library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_ids_and_text_equal_the_library(spark):
    library, path = _library(), tokenizer_file("word_bpe_49k.json")
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(99, None, "x"), (None, "no id", "x"), (0, TEXTS[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, path), path).collect()
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text(text):
    tokenizer = shared_tokenizer(tokenizer_file("word_bpe_49k.json"))
    assert tokenizer.encode([text])[0].tolist() == _shared.encode(text, add_special_tokens=False).ids


_shared = _library()


def test_short_and_long_words_merge_alike():
    tokenizer = shared_tokenizer(tokenizer_file("word_bpe_49k.json"))
    words = np.random.default_rng(1).integers(ord("a"), ord("f"), (200, SHORT_WORD))
    parts = tokenizer.symbols[0][words]
    parts[:, -1] = tokenizer.symbols[1][words[:, -1]]
    for which, ids in tokenizer.merge_short(parts.copy()):
        assert [tokenizer.merge_long(parts[i]) for i in which] == ids.tolist()


def test_digest_of_a_folder(spark, data_root):
    library = _library()
    texts = dict(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    found = word_token_digest(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()

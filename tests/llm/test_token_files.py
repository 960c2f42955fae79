"""Token files: exact round trips against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import orderlens.llm.token_files as T
from orderlens.llm.grammar import compress
from orderlens.llm.tokens import Encoder

ODD = ["", None, " ", "\n", " a  b\n\n c ", "é x  y  z　 w", "a \n b", "x" * 5000, "don't  stop 12 34\t5",
       "日本 語 文", "<|endoftext|> a <|endoftext|>", "a <|endoftext|> b", "x<|endoftext|><|endoftext|>y", "<|endof", "text|>",
       "\x1c a\x1d b\x85 c", "### 2", "the cat sat " * 4000]


def test_ids_equal_the_tokenizers_own():
    encoder = Encoder(T.tokenizer_file())
    rng = random.Random(6)
    pieces = ["the", " cat", "  ", "\n", "é", " ", "ß ", "1 2", "'s", "\t", "€ ", "x,", "   y"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(2000)]
    got = [ids[a:b].tolist() for ids, at in encoder.encode(pa.array(texts)) for a, b in zip(at[:-1], at[1:])]
    want = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert got == [e.ids for e in want]


@pytest.mark.parametrize("base", [300, 100_000])
def test_grammar_round_trip(base):
    rng = np.random.default_rng(base)
    lengths = rng.integers(0, 400, 300)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    ids = np.minimum(rng.geometric(0.2, offsets[-1]), base - 1).astype(np.uint32)
    ids[:200] = 7
    grammar, symbols, at = compress(ids, offsets, base)
    assert len(symbols) < 0.7 * len(ids)
    assert (grammar.expand(symbols) == ids).all()
    for i in range(300):
        assert (grammar.expand(symbols[at[i]:at[i + 1]]) == ids[offsets[i]:offsets[i + 1]]).all()
    assert len(compress(ids[:0], np.array([0, 0]), base)[1]) == 0


def test_file_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "SHARD_IDS", 3000)
    rows = [(i * 7 % 50 if i else None, t, "clash") for i, t in enumerate(ODD * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    T.write_tokens(docs, f"{tmp_path}/a", T.tokenizer_file())
    got = T.read_tokens(spark, f"{tmp_path}/a").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(T.tokenizer_file())
    want = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in got) == want
    assert [r.doc_id for r in got] == [None if i < 0 else i for i, _ in want]
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.ids)) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += len(r.ids)
    T.write_tokens(docs.limit(0), f"{tmp_path}/b", T.tokenizer_file())
    assert T.read_tokens(spark, f"{tmp_path}/b").count() == 0

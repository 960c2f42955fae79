"""Token counts against the tokenizers library's own unigram model."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from orderlens.llm.piece_counts import SPACE, Counter, count_pieces, ranked_pieces
from orderlens.llm.token_files import tokenizer_file


def library(pieces):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    return tokenizer


@pytest.mark.parametrize("seed", [1, 2])
def test_ties_go_as_in_the_library(seed):
    rng = random.Random(seed)
    pieces = {SPACE: -2.0, "a": -1.0, "b": -1.0} | {"".join(rng.choices("abc" + SPACE * (k == 0), k=rng.randint(2, 4))): -float(rng.randint(1, 3))
                                                    for k in range(12)}
    # The library scores unknown characters against the lowest score, that of <unk> included.
    pieces = [(p, s) for p, s in pieces.items() if SPACE not in p[1:]]
    texts = ["".join(rng.choices("abcd é", k=rng.randint(1, 14))).lstrip() or "a" for _ in range(800)]
    got = Counter(pieces).totals(pa.array(texts))[0].tolist()
    assert got == [len(e.ids) for e in library(pieces).encode_batch(texts, add_special_tokens=False)]


def test_counts_of_texts(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    texts = ["The cat sat on the mat.", "naïve café\nnext line", "x" * 300, "日本 語", "a  b", "two words " * 2000, "a  b"]
    rows = [(i, t, 0.5) for i, t in enumerate([*texts, None, ""])]
    got = [r.n_tokens for r in count_pieces(spark.createDataFrame(rows, "doc_id long, text string, score double"), path)
           .orderBy("doc_id").collect()]
    assert got == [len(e.ids) for e in library(ranked_pieces(path)).encode_batch(texts, add_special_tokens=False)] + [0, 0]

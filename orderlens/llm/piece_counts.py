"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character.
The best score up to there, and its number of pieces, follow from the places where
those pieces start. Ties go as in the tokenizers library: of equal paths the one
whose last piece is longest wins, and unknown characters in a row are one token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import inf, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.token_files import tokenizer_file
from orderlens.llm.words import Words, slices

# An unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
SPACE = "▁"
SLOTS = 1 << 21


def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece file, scored by Zipf's law from their rank: the file has ranks, not frequencies."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(piece, -log(rank + 2)) for rank, piece in enumerate(pieces)]


class Counter:
    """(score, pieces) of words; distinct words are worked out once and remembered by hash."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known = np.zeros(SLOTS, np.uint64)
        self.counts = np.zeros(SLOTS, np.int64)
        self.scores = np.zeros(SLOTS)

    def best(self, word: str) -> tuple[float, int]:
        """Score and number of pieces of the best path through ``word``."""
        n = len(word)
        score, count, open_end = [0.0] + [-inf] * n, [0] * (n + 1), [False] * (n + 1)
        matches = self.automaton.iter(word)
        last, piece = next(matches, (n, None))
        for end in range(1, n + 1):
            best, start, single = -inf, 0, False
            while last == end - 1:       # longest piece first
                length, own = piece
                single |= length == 1
                if score[end - length] + own > best:
                    best, start = score[end - length] + own, end - length
                last, piece = next(matches, (n, None))
            unknown = not single and score[end - 1] + self.unknown > best
            if unknown:
                best, start = score[end - 1] + self.unknown, end - 1
            score[end], open_end[end] = best, unknown
            count[end] = count[start] + (not (unknown and open_end[start]))
        return score[n], count[n]

    def totals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(pieces, score) per text. Each space starts a word, and so does the text."""
        counts, scores = [np.empty(0, np.int64)], [np.empty(0)]
        for _, data, offsets in slices(texts):
            first = data == 0x20
            filled = offsets[1:] > offsets[:-1]
            first[offsets[:-1][filled]] = True
            starts = np.flatnonzero(first)
            found = Words(data, offsets, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))
            hashes = found.hashes() if len(starts) else np.empty(0, np.uint64)
            slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
            count, score = self.counts[slot], self.scores[slot]
            new = np.flatnonzero((self.known[slot] != hashes) | (count == 0))
            if len(new):
                _, example, same = np.unique(hashes[new], return_index=True, return_inverse=True)
                made = [self.best(SPACE + found.text(w).removeprefix(" ")) for w in new[example].tolist()]
                own_score, own_count = np.array([m[0] for m in made]), np.array([m[1] for m in made])
                count[new], score[new] = own_count[same], own_score[same]
                self.known[slot[new]], self.counts[slot[new]], self.scores[slot[new]] = hashes[new], count[new], score[new]
            for values, out, kind in ((count, counts, np.int64), (score, scores, float)):
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.owners))
                out.append(np.bincount(owner, values, len(offsets) - 1).astype(kind))
        return np.concatenate(counts), np.concatenate(scores)


@cache
def _counter(path: str) -> Counter:
    return Counter(ranked_pieces(path))


def count_pieces(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, score) per row of ``docs``: tokens of the whole text, and the log-probability of that split.

    Null and empty texts have no tokens. Repeated rows are counted each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, _counter(path).totals(batch.column(1)))],
                                             ["doc_id", "n_tokens", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, score double"))


def token_counts(spark, folder: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary."""
    return count_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))

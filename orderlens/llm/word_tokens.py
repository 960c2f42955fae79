"""Token ids of whole texts for vocabularies with word ends, and back.

A word's merges run on contiguous arrays: its parts, and the rank of each neighbouring
pair. The smallest rank is looked for, the border between its parts deleted and the two
ranks beside it refreshed, until no pair has a rank. Scanning a short word costs less
than keeping its pairs in order, and words of one length are scanned together, one per
row. Long words keep their pairs in a heap.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from orderlens.llm.token_files import tokenizer_file

# Words of more symbols keep their pairs in a heap.
SHORT_WORD = 64

# Stretches of text remembered before the memory starts anew.
REMEMBERED = 1 << 19

# Texts of so many characters are encoded together; a longer text stands alone and is never cut.
SLICE_CHARS = 1 << 20

# Rows whose texts are decoded together.
DECODED_ROWS = 256

NO_RANK = 1 << 30


def _gathered(ids: np.ndarray, begins: np.ndarray, counts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the chosen runs of ``ids`` in a row, the end of each)."""
    own = counts[which]
    ends = np.cumsum(own)
    return ids[np.repeat(begins[which] - ends + own, own) + np.arange(ends[-1] if len(ends) else 0)], ends


class WordTokenizer:
    """A BPE tokenizer file whose words end in a suffix and whose splitter drops blanks.

    The file's own normaliser and splitter are used, so its Unicode rules hold. Strings of
    added tokens in a text are those tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        # Single characters of the vocabulary inside words (row 0) and at their ends (row 1).
        self.symbols = np.full((2, 1 << 10), -1, np.int64)
        for character in (name for name in vocabulary if len(name) == 1):
            self.symbols[:, ord(character)] = vocabulary[character], vocabulary[character + suffix]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        self.ranked = np.argsort(keys)
        self.keys = keys[self.ranked]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.added = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        # For plain ASCII, this engine splits as the library does; a blank parts the stretches.
        self.split = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self._forget()

    def _forget(self) -> None:
        """Remember nothing but the empty stretch and the added tokens."""
        self.ids = np.array([0, *self.added.values()], np.int32)
        # Per stretch: where its ids begin among the remembered ones, and their number in the lowest 31 bits.
        self.known = {name: i << 31 | 1 for i, name in enumerate(self.added, 1)} | {"": 0}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring parts, NO_RANK where they don't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranked[at], NO_RANK)

    def merge_short(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(words, their ids) for words of one length, one per row of ``parts``, as they are done."""
        words, ranks = np.arange(len(parts)), self._ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1 and len(words):
            best = ranks.argmin(axis=1)
            least = ranks[np.arange(len(words)), best]
            if (done := least == NO_RANK).any():
                yield words[done], parts[done]
                words, parts, ranks, best, least = (x[~done] for x in (words, parts, ranks, best, least))
            rows, width = np.arange(len(words)), parts.shape[1] - 1
            parts[rows, best] = self.merged[least]
            keep = np.ones(parts.shape, bool)
            keep[rows, best + 1] = False
            parts = parts[keep].reshape(len(words), width)
            keep = np.ones(ranks.shape, bool)
            keep[rows, best] = False
            ranks = ranks[keep].reshape(len(words), width - 1)
            for border in (best - 1, best):
                own = np.flatnonzero((border >= 0) & (border < width - 1))
                ranks[own, border[own]] = self._ranks(parts[own, border[own]], parts[own, border[own] + 1])
        yield words, parts

    def merge_long(self, parts: np.ndarray) -> list[int]:
        """The ids of one word by the same merges, with its pairs in a heap."""
        ids, after = parts.tolist(), list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(rank, i, a, b) for i, (rank, a, b) in enumerate(zip(self._ranks(parts[:-1], parts[1:]).tolist(), ids, ids[1:]))
                if rank < NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue                              # one of its parts has been merged since
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids):
                    new = int(self._ranks(np.array([ids[left]]), np.array([ids[right]]))[0])
                    if new < NO_RANK:
                        heapq.heappush(heap, (new, left, ids[left], ids[right]))
        return [i for i in ids if i >= 0]

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids in a row, number of ids per word) of words given in the vocabulary's own characters."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        begins, found = np.cumsum(sizes) - sizes, []
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            characters = letters[begins[own][:, None] + np.arange(size)]
            parts = self.symbols[0][characters]
            parts[:, -1] = self.symbols[1][characters[:, -1]]
            if size > SHORT_WORD:
                found += [(own[i:i + 1], np.array([self.merge_long(row)])) for i, row in enumerate(parts)]
            else:
                found += [(own[which], ids) for which, ids in self.merge_short(parts)]
        counts = np.zeros(len(words), np.int64)
        for which, ids in found:
            counts[which] = ids.shape[1]
        begins, out = np.cumsum(counts) - counts, np.empty(int(counts.sum()), np.int32)
        for which, ids in found:
            out[begins[which][:, None] + np.arange(ids.shape[1])] = ids
        return out, counts

    def _learn(self, stretches: set[str]) -> None:
        """Remember the ids of stretches without spaces."""
        plain = [s for s in stretches if s.isascii() and s.isprintable()]
        words = self.split.findall(" ".join(plain).lower()) if plain else []
        for s in (others := list(stretches.difference(plain))):
            normal = self.tokenizer.normalizer.normalize_str(s)
            words += [" ", *(word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))]
        if not plain:
            words = words[1:]
        # Blanks part the stretches; they have no ids.
        numbers = {word: i for i, word in enumerate(set(words) - {" "}, 1)} | {" ": 0}
        new, counts = self.word_ids([word for word in numbers if word != " "])
        counts = np.concatenate([[0], counts])
        which = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        ids, ends = _gathered(new, np.cumsum(counts) - counts, counts, which)
        edges = np.concatenate([[0], ends[np.flatnonzero(which == 0)], ends[-1:]]) if len(ends) else np.zeros(2, np.int64)
        places = (edges[:-1] + len(self.ids)) << 31 | np.diff(edges)
        self.known.update(zip(plain + others, places.tolist()))
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offsets of the texts among them)."""
        if len(self.known) > REMEMBERED:
            self._forget()
        # No word reaches over a space, nor does any normalisation.
        stretches = [text.split(" ") if not self.cut or not self.cut.search(text) else
                     [s for part in self.cut.split(text) for s in ([part] if part in self.added else part.split(" "))]
                     for text in texts]
        if new := set(chain.from_iterable(stretches)).difference(self.known):
            self._learn(new)
        sizes = np.fromiter(map(len, stretches), np.int64, len(texts))
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(stretches)), np.int64, int(sizes.sum()))
        ids, ends = _gathered(self.ids, places >> 31, places & (1 << 31) - 1, np.arange(len(places)))
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, joined by spaces; ids outside the vocabulary have none."""
        own = ids[(ids >= 0) & (ids < len(self.names))].tolist()
        return " ".join(filter(None, map(self.names.__getitem__, own)))


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) of about SLICE_CHARS together; null texts count as empty."""
    begin, part, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if part and size + len(text) > SLICE_CHARS:
            yield begin, part
            begin, part, size = i, [], 0
        part.append(text)
        size += len(text)
    if part:
        yield begin, part


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; later tasks go on with what it remembers."""
    return WordTokenizer(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every row; a null or empty text has no ids.

    Rows without doc_id and repeated rows are kept as they come, other columns ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer)
        for batch in batches:
            for begin, texts in _slices(batch.column(1)):
                ids, offsets = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)),
                                                  pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text) of encoded rows; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = shared_tokenizer(tokenizer)
        for batch in batches:
            for a in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(a, DECODED_ROWS)
                texts = [decoder.decode(np.array([] if ids.values is None else ids.values, np.int64)) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def word_token_digest(spark, folder: str) -> DataFrame:
    """Length and checksums of every document's ids and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json")
    found = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))

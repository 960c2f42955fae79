"""Token ids of whole text batches, with each distinct stretch of text encoded once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlens.llm.words import Words, slices

# Slots of the table of known stretches; a new stretch takes the slot of an older one with the same place.
SLOTS = 1 << 21

# Ids remembered before the table starts anew.
REMEMBERED_IDS = 1 << 24


# Bytes as a byte-level vocabulary writes them: visible characters stand for themselves, others for code points from 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_WRITTEN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def stretches(data: np.ndarray, texts: np.ndarray, special: re.Pattern | None = None) -> Words:
    """Cut texts before blanks that follow a visible character, and after ASCII letters.

    A byte-level tokenizer always splits there, so the ids of a text are those of
    its stretches in a row. Where the character before a blank is not surely visible
    (several code points of three bytes are blanks), there is no cut. A match of ``special``
    is a stretch of its own.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, texts, none, none, np.zeros(len(texts), np.int64))
    before = np.concatenate([np.zeros(2, np.uint8), data])[:len(data) + 1]
    last, earlier = before[1:], before[:-1]
    visible = ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (earlier >= 0xC3) & (earlier <= 0xDF))
    first = ((data == 0x20) | (data == 0x0A)) & visible | _LETTER[last] & ~_LETTER[data] & (data < 0x80)
    edges = texts[:-1][texts[1:] > texts[:-1]]
    first[edges] = True
    for match in special.finditer(data.tobytes()) if special else ():
        a, b = match.span()
        if b <= texts[np.searchsorted(texts, a, "right")]:
            first[a + 1:b] = False
            first[[a, *[b] * (b < len(data))]] = True
    starts = np.flatnonzero(first)
    return Words(data, texts, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, texts))


class Encoder:
    """Ids of texts by a byte-level tokenizer file; the strings of its special tokens in a text are those tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        names = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, names))) if names else None
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(SLOTS, np.uint64)
        self.places = np.zeros(SLOTS, np.int64)
        self.filled = 0
        self.ids = np.empty(1 << 16, np.uint32)

    def _ids(self, text: str) -> list[int]:
        if not (text[1:] if text[0] == " " else text).isalpha():
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        # The tokenizer doesn't split a word any further, so its vocabulary model can read it at once.
        return [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(_WRITTEN))]

    def _learn(self, found: Words, which: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(begin among the remembered ids, length) of the given stretches, now remembered."""
        _, example, same = np.unique(hashes, return_index=True, return_inverse=True)
        raw, which = found.data.tobytes(), which[example]
        texts = [raw[a:b].decode() for a, b in zip(found.starts[which].tolist(), found.ends[which].tolist())]
        new = [self._ids(text) for text in texts]
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        total = int(lengths.sum())
        while self.filled + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.filled:self.filled + total] = np.fromiter(chain.from_iterable(new), np.uint32, total)
        begins = self.filled + np.cumsum(lengths) - lengths
        self.filled += total
        slot = (hashes[example] % np.uint64(SLOTS)).astype(np.int64)
        self.known[slot], self.places[slot] = hashes[example], begins << 24 | lengths
        return begins[same], lengths[same]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets of the texts among them) per slice of ``texts``; null texts have no ids."""
        for _, data, offsets in slices(texts):
            found = stretches(data, offsets, self.special)
            if not len(found.starts):
                yield np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
                continue
            if self.filled > REMEMBERED_IDS:
                self._forget()
            hashes = found.hashes()
            slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
            place = self.places[slot]
            begins, lengths = place >> 24, place & 0xFFFFFF
            new = np.flatnonzero((self.known[slot] != hashes) | (lengths == 0))
            if len(new):
                begins[new], lengths[new] = self._learn(found, new, hashes[new])
            ends = np.cumsum(lengths)
            ids = self.ids[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])]
            yield ids, np.concatenate([[0], ends])[found.owners]


@cache
def shared_encoder(path: str) -> Encoder:
    """The encoder of this process; later tasks go on with what it remembers."""
    return Encoder(path)

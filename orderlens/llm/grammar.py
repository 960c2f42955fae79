"""Re-Pair compression of id sequences: frequent pairs become nonterminals, again and again.

Each round counts neighbouring pairs and gives the frequent ones a symbol of their
own. Pairs never reach over the end of a document, so each document can be
decoded alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Rules made from one count of all pairs; the next count sees what they changed.
RULES_A_ROUND = 1 << 14
# A pair must save more than its rule costs.
LEAST_COUNT = 8

# Slots of the table that finds a pair's rule.
SLOT_BITS = 17


def symbol_type(symbols: int) -> type:
    """The smallest type for symbols below ``symbols``."""
    return np.uint16 if symbols <= 1 << 16 else np.uint32


def _slot(pairs: np.ndarray) -> np.ndarray:
    bits = pairs.dtype.itemsize * 8
    return (pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)) >> pairs.dtype.type(bits - SLOT_BITS)


def _frequent(pairs: np.ndarray) -> np.ndarray:
    """The most frequent pairs, at most one per slot of the lookup table."""
    ordered = np.sort(pairs)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(first, len(ordered)))
    enough = counts >= LEAST_COUNT
    first, counts = first[enough], counts[enough]
    best = ordered[first[np.argsort(-counts, kind="stable")[:RULES_A_ROUND]]]
    return best[np.sort(np.unique(_slot(best), return_index=True)[1])]


@dataclass
class Grammar:
    """Rules by nonterminal: symbol ``base + k`` stands for the pair ``left[k]``, ``right[k]``."""

    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray      # ids in each nonterminal's expansion

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Ids that each symbol stands for."""
        return np.concatenate([np.ones(self.base, np.int64), self.lengths])[symbols]

    def _expansions(self) -> np.ndarray:
        """The ids of all nonterminals in a row."""
        symbols = np.arange(self.base, self.base + len(self.left), dtype=np.uint32)
        while (rule := symbols >= self.base).any():
            at = np.arange(len(symbols)) + np.cumsum(rule) - rule
            out = np.empty(len(symbols) + int(rule.sum()), np.uint32)
            out[at] = symbols
            which = symbols[rule] - self.base
            out[at[rule]], out[at[rule] + 1] = self.left[which], self.right[which]
            symbols = out
        return symbols

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of ``symbols``; any slice of a document's symbols can be given."""
        if not len(symbols):
            return np.empty(0, np.uint32)
        flat = np.concatenate([np.arange(self.base, dtype=np.uint32), self._expansions()])
        begins = np.concatenate([np.arange(self.base), self.base + np.cumsum(self.lengths) - self.lengths])
        lengths = self.sizes(symbols)
        ends = np.cumsum(lengths)
        return flat[np.repeat(begins[symbols] - ends + lengths, lengths) + np.arange(ends[-1])]


def compress(ids: np.ndarray, offsets: np.ndarray, base: int) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """(grammar, symbols, offsets of the documents among them) of documents' ids; all ids are below ``base``."""
    kind, wide, half = np.uint32, np.uint64, np.uint64(32)
    symbols = ids.astype(kind)
    last = np.zeros(len(ids), bool)
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    grammar, top = Grammar(base, np.empty(0, kind), np.empty(0, kind), np.empty(0, np.int64)), base
    while len(symbols) > 1:
        pairs = (symbols[:-1].astype(wide) << half) | symbols[1:]
        best = _frequent(pairs[~last[:-1]])
        if not len(best):
            break
        # Empty slots name the first rule; the comparison with its pair sorts them out.
        table = np.zeros(1 << SLOT_BITS, np.uint32)
        table[_slot(best)] = np.arange(len(best))
        rule = table[_slot(pairs)]
        hit = np.flatnonzero((best[rule] == pairs) & ~last[:-1])
        # In a run of overlapping pairs, the first, third, ... are replaced.
        number = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, number, 0))
        hit = hit[(number - run) % 2 == 0]
        symbols[hit] = (rule[hit].astype(np.int64) + top).astype(kind)
        last[hit] = last[hit + 1]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols, last = symbols[keep], last[keep]
        a, b = (best >> half).astype(kind), best.astype(kind)
        grammar = Grammar(base, np.concatenate([grammar.left, a]), np.concatenate([grammar.right, b]),
                          np.concatenate([grammar.lengths, grammar.sizes(a) + grammar.sizes(b)]))
        top += len(best)
    small = symbol_type(top)
    grammar.left, grammar.right, symbols = grammar.left.astype(small), grammar.right.astype(small), symbols.astype(small)
    ends = np.zeros(len(offsets), np.int64)
    ends[1:][np.diff(offsets) > 0] = np.flatnonzero(last) + 1
    return grammar, symbols, np.maximum.accumulate(ends)

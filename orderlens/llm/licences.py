"""Licence notices and licence identifiers in texts.

One Aho-Corasick automaton reads a text's words, each coded as one character,
and finds notice phrases and identifier tags together. What follows a tag is a licence
expression; a shunting-yard parser turns it into the labels it names and
whether it lets a reader choose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.words import NOT_ALPHANUMERIC, words

# Notice phrases that label a text by themselves.
NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Further phrases of common licences, with labels of their own.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd", "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person": "mit", "all rights reserved": "reserved",
    "public domain": "public-domain", "cc0": "cc0",
}

# The words of an identifier tag; a licence expression follows it.
TAG = "spdx license identifier"

_TOKEN = re.compile(r"(?:[^\S\n]|[:\"'])*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_RANK = {"or": 1, "and": 2, "with": 3}

# Identifiers of one word.
SINGLE = ("0bsd", "aal", "afmparse", "antlr-pd", "beerware", "bittorrent", "bzip2", "caldera", "cc0", "cube", "curl", "doc", "dotseqn", "dsdp", "eudatagrid",
          "fair", "ftl", "giftware", "glide", "glulxe", "hpnd", "icu", "ijg", "imagemagick", "info-zip", "intel", "ipa", "isc", "jasper", "json",
          "latex2e", "libpng", "libtiff", "linux-openib", "miros", "mit", "mitnfa", "motosoto", "mup", "naumen", "ncsa", "net-snmp", "netcdf",
          "ngpl", "nokia", "noweb", "ntp", "openssl", "php", "plexus", "postgresql", "psfrag", "psutils", "python", "qhull", "ruby", "sendmail",
          "sleepycat", "tcl", "unlicense", "vim", "w3c", "wtfpl", "x11", "xnet", "xerox", "xpp", "zed", "zlib")
# Longer identifiers start with a family, end with a version such as 2.0, or are exceptions or names of a project's own.
FAMILIES = ("agpl", "apache", "artistic", "bsd", "cc", "cddl", "cecill", "epl", "eupl", "gfdl", "gpl", "lgpl", "mit", "mpl", "ofl", "osl")
_IDENTIFIER = re.compile(rf"(?:{'|'.join(map(re.escape, SINGLE))})\+?|(?:{'|'.join(FAMILIES)})-[a-z0-9.+-]+|(?:licenseref|documentref|additionref)-[a-z0-9.-]+"
                         r"|[a-z][a-z0-9.-]*-v?[0-9]+\.[0-9]+[a-z0-9.+-]*|[a-z0-9][a-z0-9.-]*-(?:exception|note)[a-z0-9.-]*")


def parse_expression(text: str, at: int = 0) -> tuple[frozenset[str], float] | None:
    """(identifiers, freedom) of the licence expression that starts at ``at`` and ends with its line at the latest; None if there is none.

    AND binds tighter than OR, WITH tightest. Freedom is 1 where a reader may
    choose between licences, else 0.9; an exception after WITH belongs to the
    licence before it. A tail that does not continue the expression ends it, and so does a word
    that has not the form of an identifier.
    """
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append((frozenset(f"{x}-with-{y}" for x in left[0] for y in right[0]), left[1]))
        else:
            values.append((left[0] | right[0], 1.0 if operator == "or" else min(left[1], right[1])))

    operand_next = True
    while found := _TOKEN.match(text, at):
        token = found[1].lower().rstrip(".")
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif not _IDENTIFIER.fullmatch(token):
                break
            else:
                values.append((frozenset([token]), 0.9))
                operand_next = False
        elif token == ")":
            if "(" not in waiting:
                break
            while (operator := waiting.pop()) != "(":
                apply(operator)
        elif token in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            break
        at = found.end()
    # A cut-off expression keeps what was complete: an operator without its right side is dropped.
    while waiting:
        operator = waiting.pop()
        if operator != "(" and operand_next:
            operand_next = False
        elif operator != "(":
            apply(operator)
    return values[-1] if values else None


class Notices:
    """The automaton over coded words, built once per task."""

    def __init__(self) -> None:
        self.phrases = {**{p: (label, True) for p, label in NOTICES.items()},
                        **{p: (label, False) for p, label in MORE_NOTICES.items()}, TAG: (None, False)}
        vocabulary = sorted({w for p in self.phrases for w in p.split()})
        _, found = next(words(pa.array([" ".join(vocabulary)]), NOT_ALPHANUMERIC))
        hashes = found.hashes()
        self.order = np.argsort(hashes)
        self.known = hashes[self.order]
        code = {w: chr(i + 1) for i, w in enumerate(vocabulary)}
        self.automaton = ahocorasick.Automaton()
        for phrase, (label, base) in self.phrases.items():
            coded = "".join(code[w] for w in phrase.split())
            self.automaton.add_word(coded, (len(coded), label, base))
        self.automaton.make_automaton()

    def coded(self, hashes: np.ndarray) -> np.ndarray:
        """One byte per word: its number in the phrases' vocabulary, 0 for any other word."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.order[at] + 1, 0).astype(np.uint8)


FIELDS = "doc_id long, n_words long, notices array<struct<word: bigint, label: string, base: boolean>>, score double"


def find_licences(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, notices (start word, label, base) and score.

    Words are runs of letters and digits, A-Z lower-cased; base notices are
    places of NOTICES. Identifiers found after a tag are labels too, at the tag's
    word. score tells how surely the text carries a licence: 0 without a notice,
    0.5 for a phrase, more for several, 0.9 or 1 for an identifier. Null texts are
    empty. Every row gives one row; other columns are ignored.
    """
    notice = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string()), ("base", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Notices()
        for batch in batches:
            counts, notices, scores = [], [], []
            for _, found in words(batch.column(1), NOT_ALPHANUMERIC):
                coded = search.coded(found.hashes())
                counts += np.diff(found.owners).tolist()
                hits = np.concatenate([[0], np.cumsum(coded > 0)])[found.owners]
                for t, any_hit in enumerate(hits[1:] > hits[:-1]):
                    rows, certain, a, b = [], 0.0, int(found.owners[t]), int(found.owners[t + 1])
                    if any_hit:
                        text, read, at = None, found.texts[t], 0
                        for last, (n, label, base) in search.automaton.iter(coded[a:b].tobytes().decode("latin-1")):
                            if label:
                                rows.append({"word": last - n + 1, "label": label, "base": base})
                                continue
                            # The tag's expression is read from the text itself, which keeps its punctuation.
                            if text is None:
                                text = found.data[read:found.texts[t + 1]].tobytes().decode("utf-8", "ignore")
                            at += len(found.data[read:found.ends[a + last]].tobytes().decode("utf-8", "ignore"))
                            read = found.ends[a + last]
                            if parsed := parse_expression(text, at):
                                certain = max(certain, parsed[1])
                                rows += [{"word": last - n + 1, "label": x, "base": False} for x in sorted(parsed[0])]
                    notices.append(rows)
                    scores.append(max(certain, 1 - 0.5 ** len(rows)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(notices, notice),
                                              pa.array(scores, pa.float64())], ["doc_id", "n_words", "notices", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, FIELDS))


def licence_report(spark, folder: str) -> DataFrame:
    """Licence labels of all documents, with the number and extent of their base notices."""
    found = find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("notices", lambda n: n["base"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    places = F.transform(base, lambda n: n["word"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"), "score")

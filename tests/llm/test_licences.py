"""Licence notices against a plain word scan, and licence expressions."""

from __future__ import annotations

import random
import re

from orderlens.llm.licences import NOTICES, find_licences, licence_report, parse_expression


def plain(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in NOTICES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_report_equals_plain_scan(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["GNU", "General", "public", "License", "apache", "license,", "cc", "by-nc", "MIT", "mit", "é", "\u00a0x", "\n", "--", "İ", "4.0"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(500)]
    texts += [None, "", "...", "MIT License", "MIT License", "mit license " * 30_000, "SPDX-License-Identifier: (MIT OR Apache-2.0) AND X11"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licence_report(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        n, places = plain(text)
        r = got[i]
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[len(texts) - 1].labels == "apache-2.0,mit,x11" and got[len(texts) - 1].score == 0.9
    assert find_licences(docs.limit(0)).count() == 0


def test_expressions():
    assert parse_expression(" MIT") == ({"mit"}, 0.9)
    assert parse_expression("MIT OR Apache-2.0") == ({"mit", "apache-2.0"}, 1.0)
    assert parse_expression("ISC AND MIT OR Zlib")[1] == 1.0 and parse_expression("ISC AND (MIT OR Zlib)")[1] == 0.9
    assert parse_expression("GPL-2.0 WITH Classpath-exception-2.0 AND MIT") == ({"gpl-2.0-with-classpath-exception-2.0", "mit"}, 0.9)
    assert parse_expression("MIT AND") == ({"mit"}, 0.9) and parse_expression("((MIT") == ({"mit"}, 0.9)
    assert parse_expression("BSD-3-Clause OR LicenseRef-Own OR GPL-3.0-or-later")[0] == {"bsd-3-clause", "licenseref-own", "gpl-3.0-or-later"}
    for tail in ("and then more text", "and other files are free", "and 3 files", "or state-of-the-art tools", "with covid-19 data", "and (see below)"):
        assert parse_expression("MIT " + tail) == ({"mit"}, 0.9), tail
    assert parse_expression("is a tag") is None
    assert parse_expression("") is None and parse_expression("OR MIT") is None and parse_expression(") x") is None


def test_long_expressions_are_read_to_the_end_of_their_line(spark):
    names = [f"LicenseRef-{i}" for i in range(500)]
    text = "é SPDX-License-Identifier: " + " AND ".join(names) + "\nAND ISC\nü SPDX-License-Identifier: Zlib\n"
    row = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [n["label"] for n in row.notices] == sorted(name.lower() for name in names) + ["zlib"]

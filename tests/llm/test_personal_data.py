"""Personal data spans against plain patterns. All personal data here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import orderlens.llm.personal_data as P
from orderlens.llm.personal_data import find_personal_data, personal_data_report


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """The fixed forms, straight from their definitions."""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(number(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(p, text) if ok(m)] for kind, (p, ok) in tests.items()}


def test_report_equals_plain_patterns(spark, tmp_path):
    rng = random.Random(9)
    pieces = ["a.b@c.de", "@", "x@y", ".com", "10.0.0.255", "1.2.3.4", ".", "300", "0007", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999",
              "+", "-", " ", " ", "é", "😀", "12", "(", ")", "\n", "+49 30 123456789", "x", "%", "_"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += [None, "", "5" * 60_000, "a" * 60_000 + "@b", "1.2.3.4 " * 900, "( " * 3000, "a@b.c+d@e.f", "a@b.c+d@e.f"]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        want, r = plain(text or ""), got[doc_id]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, want.values())), text
        spans = sorted((s, rank, e, kind) for rank, (kind, found) in enumerate(want.items()) for s, e in found)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, e, k in spans).encode()).hexdigest(), text


def test_voters_agree_on_announced_numbers(spark):
    rows = [(i, f"Please call 555-010-{1000 + i} today") for i in range(40)]
    rows += [(100 + i, f"built {i} of 1200 300{i % 10} 55 parts, v2.0 ({i}) 17 33 99 12") for i in range(200)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == ["number"] for i in range(40)) and not any(found[100 + i] for i in range(200))
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_time_follows_the_length_of_a_text(spark):
    """16 times the numbers take far less than 256 times as long; places far into a text are right."""
    def seconds(n):
        text = "1.2.3.4 x 5550101234 " * n + "+1 555 010 9999"
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        find_personal_data(docs).collect()
        begin = time.monotonic()
        spans = [(s.kind, text[s.start:s.end]) for s in find_personal_data(docs).first().spans]
        assert spans.count(("ip", "1.2.3.4")) == n and spans.count(("phone", "+1 555 010 9999")) == 1
        assert {s for k, s in spans if k == "number"} <= {"5550101234"}
        return time.monotonic() - begin

    assert seconds(32_000) < 40 * seconds(2_000)


def test_numbers_apart_from_fixed_forms(spark, monkeypatch):
    monkeypatch.setattr(P, "SURE", 0.0)  # so that every candidate is reported
    rng = random.Random(4)
    pieces = ["5550 1012 34", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999", "5550101234@b.c", " ", " ", "x", ",", "\n", "(030) 555 0101"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for doc_id, spans in find_personal_data(docs).collect():
        base = [span for found in plain(texts[doc_id]).values() for span in found]
        numbers = [m.span() for m in re.finditer(P.NUMBER, texts[doc_id])]
        assert sorted((s.start, s.end) for s in spans if s.kind == "number") == [
            (a, b) for a, b in numbers if not any(c < b and a < d for c, d in base)]

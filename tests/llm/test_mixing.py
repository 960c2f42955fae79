"""Mixes against a plain version of the sharing rule."""

from __future__ import annotations

import random

from orderlens.llm.mixing import mix_documents, source_mix


def plain_targets(sizes):
    """Share 150% of all words by weight; cap at twice the size and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        out |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return out


def test_sources_come_near_their_targets(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        source = rng.choice(["b", "a", "é", "Z", "tiny", None, "hot", "hot", "hot"]) if i > 8 else "tiny"
        n = 3000 if i % 200 == 0 else rng.choice((0, 1, 5, 30, 60, 200))
        rows.append((i, "w x \n" * n if i % 50 else None, source, "clash"))
    rows += [(None, "a b c", "empty id", "x"), (None, "a b c", "empty id", "x"), (9000, "", "none", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mix(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(source_mix(spark, str(tmp_path)).collect(), key=str)
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    want = plain_targets(sizes)
    for source in sizes:
        assert abs(target[source] - want[source]) <= 1e-6 * max(1, want[source])
        if source != "empty id":
            assert abs(taken[source] - target[source]) <= 0.01 * target[source] + 30, source
    copies = mix_documents(docs)
    assert copies.columns == docs.columns
    assert sum(len((r.text or "").split(" ")) - 1 for r in copies.where("source = 'hot'").collect()) > 0
    assert mix_documents(docs.limit(0)).count() == 0

"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    draw = lambda n: " ".join(rng.choices([f"w{i}" for i in range(3000)], k=n))
    item = draw(30)
    rows = [(i, draw(80) + (" vile scum" if i % 6 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(300)]
    rows += [(1000, rows[1][1] + " end", "en", "s0", 0), (1001, draw(20) + " " + item + " " + draw(20), "en", "s0", 0), (None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        ids.append([r.doc_id for r in docs.select("doc_id").collect()])
        if name != "token_file":
            assert docs.columns == [f.split()[0] for f in schema.split(", ")]
    clean = {i for i in range(300) if i % 6}
    assert set(ids[0]) == clean | {1000, 1001, None} and set(ids[1]) == clean | {1001, None} and set(ids[2]) == clean | {None}
    assert len(ids[2]) == len(set(ids[2])) and set(ids[3]) <= set(ids[2]) and max(map(ids[3].count, ids[3])) == 2
    assert sorted(map(str, ids[4])) == sorted(map(str, ids[3]))

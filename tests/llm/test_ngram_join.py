"""Near-duplicate groups against a brute-force join of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.llm.components import components
from orderlens.llm.ngram_join import keep_one_of_each, ngram_join
from orderlens.llm.prefix_tree import PrefixTree

SCHEMA = "doc_id long, text string, keys string"


def grams(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, num, den):
    sets = {i: grams(t, size) for i, t, _ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows(seed):
    """Random texts with chains of edited copies around the threshold, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    common = rng.choices(vocabulary, k=12)
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice((4, 9, 30, 80, 200))) + common
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [None, "", " \t ", "one", "One", "one two", "one two", "é É x", "x " * 3000]
    rng.shuffle(texts)
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,size,num", [(1, 3, 90), (2, 5, 80), (3, 2, 70)])
def test_groups_equal_brute_force(spark, seed, size, num):
    rows = made_up_rows(seed)
    got = {r.row_id: (r.n_shingles, r.component_id)
           for r in ngram_join(spark.createDataFrame(rows, SCHEMA), size, num, 100).collect()}
    assert got == brute_force(rows, size, num, 100)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "b"), (9, None, None), (10, "", None),
            (None, "no id here at all", None), (11, "something else entirely", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 9, 10, 11]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one, "one"), (1, two, "two"), (2, two + " end", "copy"), (4, three, "three"), (4, three + " end", "three"),
            (None, three, "copy"), (None, None, "empty"), (None, None, "empty"), (7, "", "empty"), (7, None, "empty")]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["keys"] for r in kept) == ["empty"] * 4 + ["one", "three", "two"]


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40)).astype(np.uint64)) for _ in range(80)]
    tree = PrefixTree(sets, 60, 100)
    for query in sets:
        want = [i for i, s in enumerate(sets)
                if 100 * len(np.intersect1d(query, s)) >= 60 * len(np.union1d(query, s))]
        assert sorted(tree.similar(query)) == want


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    links = chain + [(100 + i, 100) for i in range(20)] + [(7, 7), (300, 300), (None, 1)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{100 + i: 100 for i in range(20)}, 300: 300}

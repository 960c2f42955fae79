"""Near-duplicate texts: a Jaccard self-join on word n-gram sets with prefix trees.

1. Every text becomes its set of n-gram hashes in one global order. The order is
   cut into ranges, more of them than two similar sets can differ in, so similar
   sets agree on the whole content of at least one range. Hashes of the ranges'
   contents are the block keys.
2. Each block's smallest set searches a prefix tree of the block's other sets.
   That settles whole groups of near copies in one pass, however large.
3. Blocks that still hold sets of different components are searched in full,
   tree by tree. Links inside one component are not looked for again.

Before sets are sent to a tree, the parities of their elements per bin are compared.
They bound the sets' difference from below, so only sets without any possible
partner stay out. No pair is skipped: a link between two components is always
found by step 3.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.components import components
from orderlens.llm.prefix_tree import PrefixTree
from orderlens.llm.runs import runs
from orderlens.llm.words import mix, shingles, words
from orderlens.session import materialize

# Sets in one prefix tree; a larger block is dealt over several trees.
TREE_SETS = 256

# Sizes within one class differ by this factor at most; wider classes need more ranges, narrower ones more double keys.
CLASS_WIDTH = 1.4

# Ranges beyond those in which similar sets can differ.
SPARE = 5

# Up to so many 8-byte ids are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

# Rows without an id get one from their text, above every real id.
NO_ID = 1 << 62


def row_ids() -> F.Column:
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 60) - 1)).bitwiseOR(F.lit(NO_ID))
    return F.coalesce(F.col("doc_id").cast("long"), made)


class Blocks:
    """Block keys of n-gram sets for a Jaccard threshold of num / den.

    Sizes fall into classes. A set has keys for its own class, and for the next one
    if a set there can be similar to it. In a class two similar sets differ in at
    most ``differ`` elements. With ``SPARE`` and a share of ``differ`` more ranges than that,
    at least so many are equal, and two of them have content unless both sets have as many
    empty ranges; only such sets' empty ranges are keys too, because many sets share those.
    So similar sets share at least two keys.
    """

    def __init__(self, num: int, den: int):
        self.num, self.den = num, den
        self.firsts = [1, 2]

    def _class_of(self, size: int) -> int:
        while self.firsts[-3:][0] <= size:
            self.firsts.append(int(self.firsts[-1] * CLASS_WIDTH) + 1)
        return int(np.searchsorted(self.firsts, size, "right")) - 1

    def keys(self, ordered: np.ndarray) -> np.ndarray:
        own = self._class_of(len(ordered))
        levels = [own]
        if self.den * len(ordered) >= self.num * self.firsts[own + 1]:
            levels.append(own + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ordered), dtype=np.uint64)])
        out = []
        for level in levels:
            largest = self.firsts[level + 1] - 1
            differ = 2 * largest * (self.den - self.num) // (self.den + self.num)
            spare = SPARE + differ // 16
            ranges = differ + spare if differ else 1
            step = ((1 << 64) - 1) // ranges + 1 if ranges > 1 else 0
            cuts = np.arange(1, ranges, dtype=np.uint64) * np.uint64(step)
            edges = np.concatenate([[0], np.searchsorted(ordered, cuts), [len(ordered)]])
            filled = edges[1:] > edges[:-1]
            if ranges - np.count_nonzero(filled) > spare - 2:
                filled[:] = True
            part = np.flatnonzero(filled)
            content = sums[edges[part + 1]] - sums[edges[part]]
            out.append(mix(content + mix((part + (level << 40)).astype(np.uint64))))
        return np.concatenate(out).view(np.int64)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, found in words(texts):
        grams, own = shingles(found, size)
        for a, b in zip(own[:-1], own[1:]):
            yield np.unique(grams[a:b])


def _set_id(ordered: np.ndarray) -> int:
    if not len(ordered):
        return 0
    total = np.array([mix(ordered).sum(dtype=np.uint64) + np.uint64(len(ordered))], np.uint64)
    return int(mix(total).view(np.int64)[0])


def parities(one: np.ndarray) -> np.ndarray:
    """For each of at least len(one) bins, whether it holds an odd number of elements; 64 bins a word."""
    bins = 64 << max(0, (len(one) - 1).bit_length() - 6)
    odd = np.bincount((one % np.uint64(bins)).view(np.int64), minlength=bins).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def folded(bins: list[bytes]) -> np.ndarray:
    """Parities of several sets with equally many bins: halves of the longer ones are put together."""
    shortest = min(map(len, bins)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, shortest)) for b in bins])


def signatures(docs: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """(row_id, n_shingles, set_id, bins, keys) per document: bin parities and block keys of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(num, den)
        for batch in batches:
            counts, ids, bins, keys = [], [], [], []
            for one in _sets(batch.column(1), size):
                counts.append(len(one))
                ids.append(_set_id(one))
                bins.append(parities(one).tobytes())
                keys.append(blocks.keys(one) if len(one) else np.empty(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()), pa.array(bins, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))],
                ["row_id", "n_shingles", "set_id", "bins", "keys"])

    return (docs.select(row_ids().alias("row_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "row_id long, n_shingles long, set_id long, bins binary, keys array<long>"))


def _id_list(ids: DataFrame) -> DataFrame:
    """``ids``, one column of 8-byte numbers, written and marked for broadcast if their number allows it."""
    ids = materialize(ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _grams_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, grams) of the documents in ``wanted`` (row_id), one row per set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column(0), size))
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["set_id", "grams"])

    texts = docs.select(row_ids().alias("row_id"), F.col("text").cast("string").alias("text"))
    return (texts.join(_id_list(wanted), "row_id", "left_semi").select("text")
            .mapInArrow(run, "set_id long, grams binary").dropDuplicates(["set_id"]))


def with_partner(rows: DataFrame, counts: DataFrame, num: int, den: int) -> DataFrame:
    """The rows (block, asks, set_id, component) whose bin parities allow a link to another component in their block.

    ``counts``: n_shingles and bins per set_id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            asks = block.column("asks").to_numpy()
            group, size = block.column("component").to_numpy(), block.column("n_shingles").to_numpy()
            bins = folded(block.column("bins").to_pylist())
            stored = np.flatnonzero(~asks)
            keep = np.zeros(len(asks), bool)
            for a in np.flatnonzero(asks):
                least = np.bitwise_count(bins[stored] ^ bins[a]).sum(axis=1, dtype=np.int64)
                both = size[stored] + size[a]
                hit = stored[(den * (both - least) >= num * (both + least)) & (group[stored] != group[a])]
                keep[hit] = True
                keep[a] = len(hit) > 0
            if keep.any():
                yield from (block.select(["block", "asks", "set_id", "component"]).filter(pa.array(keep)).combine_chunks()
                            .to_batches())

    return (rows.join(counts, "set_id").select("block", "asks", "set_id", "component", "n_shingles", "bins")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, "block long, asks boolean, set_id long, component long"))


def tree_links(rows: DataFrame, grams: DataFrame, num: int, den: int) -> DataFrame:
    """Links (a, b) between the sets that ask and the sets stored in each block.

    ``rows``: block, asks (else stored), set_id, component. Each asking set gets one link
    to every other component in which the tree finds a similar set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            sets = [(i, group, np.frombuffer(g, np.uint64)) for i, group, g in
                    zip(*(block.column(c).to_pylist() for c in ("set_id", "component", "grams")))]
            asks = block.column("asks").to_pylist()
            stored = [one for one, asking in zip(sets, asks) if not asking]
            tree = PrefixTree([one[2] for one in stored], num, den)
            links = []
            for (a, group, own), asking in zip(sets, asks):
                if asking:
                    near = {stored[i][1]: stored[i][0] for i in tree.similar(own)}
                    links += [(a, b) for other, b in near.items() if other != group]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (rows.join(grams, "set_id").select("block", "asks", "set_id", "component", "grams").repartition("block")
            .sortWithinPartitions("block").mapInArrow(run, "a long, b long"))


def _leader_rows(pairs: DataFrame) -> DataFrame:
    """Rows that let each leader search its members, dealt over trees of about TREE_SETS."""
    sizes = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / TREE_SETS).alias("trees"))
    dealt = pairs.join(sizes, "leader").withColumn("tree", F.pmod(F.xxhash64("member"), "trees"))
    block = F.xxhash64("leader", "tree").alias("block")
    asks = (sizes.withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
            .select(block, F.lit(True).alias("asks"), F.col("leader").alias("set_id")))
    stored = dealt.select(block, F.lit(False).alias("asks"), F.col("member").alias("set_id"))
    return asks.union(stored).withColumn("component", F.col("set_id"))


def _open_rows(members: DataFrame) -> DataFrame:
    """Tree rows for a full search of blocks (key, set_id, component), each pair of their trees once."""
    sizes = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TREE_SETS).alias("trees"))
    dealt = members.join(sizes, "key").withColumn("tree", F.pmod(F.xxhash64("set_id"), "trees"))
    upto = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tree")))
    onward = F.explode(F.sequence(F.col("tree"), F.col("trees") - 1))
    asks = dealt.withColumn("other", upto).select(F.xxhash64("key", "other", "tree").alias("block"),
                                                  F.lit(True).alias("asks"), "set_id", "component")
    stored = dealt.withColumn("other", onward).select(F.xxhash64("key", "tree", "other").alias("block"),
                                                      F.lit(False).alias("asks"), "set_id", "component")
    return asks.union(stored)


def _often_met(members: DataFrame) -> DataFrame:
    """The rows (key, set_id, component) of sets that can still have a partner in another component.

    Similar sets share at least two keys. Texts with a common passage mostly share one, so
    they go here, and blocks left with one component go with them.
    """
    for _ in range(2):
        often = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        members = members.join(often.select("set_id"), "set_id", "left_semi")
        mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        members = materialize(members.join(mixed.select("key"), "key", "left_semi"), "open")
    return members


def ngram_join(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Per document: row_id, n_shingles (size of its set) and component_id.

    Two documents link when the Jaccard similarity of their distinct
    ``size``-word shingles is at least num / den. Words are runs of non-blank
    characters with A-Z lower-cased. A text with fewer words has one shingle; a null, empty
    or blank text has none and links with nothing. component_id is the smallest
    row_id reachable by links. row_id is doc_id, or an id made from the text where
    doc_id is null. Repeated rows are returned as often as they came. Other
    columns of ``docs`` are ignored.
    """
    marks = materialize(signatures(docs, size, num, den), "sets")
    filled = marks.where("n_shingles > 0")
    keyed = filled.select(F.explode("keys").alias("key"), "set_id")
    # Few keys are shared. Written alone, they let the first shuffle's files go before all keys are shuffled again.
    shared = materialize(keyed.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
                         .where("leader < last"), "keys")
    members = materialize(keyed.join(shared.select("key", "leader"), "key").distinct(), "blocks")

    involved = members.select("set_id").distinct()
    candidates = materialize(filled.select("set_id", "n_shingles", "bins", "row_id").join(involved, "set_id", "left_semi")
                             .dropDuplicates(["set_id"]), "candidates")

    def search(rows: DataFrame) -> DataFrame:
        # Few sets get here, so only their elements are read.
        wanted = candidates.join(rows.select("set_id").distinct(), "set_id", "left_semi").select("row_id")
        return tree_links(rows, _grams_of(docs, wanted, size), num, den)

    pairs = members.where("leader <> set_id").select("leader", F.col("set_id").alias("member"))
    nearest = pairs.groupBy("member").agg(F.min("leader").alias("leader")).select("leader", "member")
    close = lambda rows: materialize(with_partner(rows, candidates.drop("row_id"), num, den), "close")
    links = materialize(search(close(_leader_rows(nearest))), "links")
    found = materialize(components(links), "components")

    def labelled(df: DataFrame, column: str, name: str) -> DataFrame:
        groups = found.select(F.col("node").alias(column), F.col("component").alias(name))
        return df.join(groups, column, "left").withColumn(name, F.coalesce(name, column))

    open_pairs = labelled(labelled(pairs.distinct(), "member", "_m"), "leader", "_l").where("_m <> _l")
    more = search(close(_leader_rows(open_pairs.select("leader", "member"))))
    links = materialize(links.union(more), "links")
    found = materialize(components(links), "components")

    grouped = labelled(members.select("key", "set_id"), "set_id", "component")
    still_open = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.count(F.lit(1)).alias("sets")).where("low < high and sets > 2"))
    left = close(_open_rows(_often_met(grouped.join(still_open.select("key"), "key"))))
    # The same few sets are left in many blocks, so blocks that share sets are searched as one.
    lowest = left.groupBy("block").agg(F.min("set_id").alias("b"))
    joined = components(left.join(lowest, "block").select(F.col("set_id").alias("a"), "b"))
    regrouped = (left.select("set_id", "component").distinct()
                 .join(joined.select(F.col("node").alias("set_id"), F.col("component").alias("key")), "set_id"))
    more = search(_open_rows(regrouped))
    found = components(links.union(more))

    # A component is named after its smallest row, which also holds for texts with equal sets.
    rows = (marks.select("row_id", "n_shingles", "set_id").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    rows = materialize(rows, "rows")
    names = rows.where("n_shingles > 0").groupBy("component").agg(F.min("row_id").alias("component_id"))
    return (rows.join(names, "component", "left")
            .select("row_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("row_id")).alias("component_id")))


def ngram_components(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 0.9 or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (ngram_join(docs, size=3, num=90, den=100)
            .select(F.when(F.col("row_id") < NO_ID, F.col("row_id")).alias("doc_id"), "n_shingles",
                    F.when(F.col("component_id") < NO_ID, F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    Similarity is 0.8 or more on five-word shingles. Rows are judged by their own texts,
    also where they share a doc_id; one without doc_id stays only if no other of its group
    has one. Rows without text or words are no duplicates of each other and all stay.
    """
    # Rows with one doc_id can have different texts, so both name a row.
    named = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_id"))
    groups = (ngram_join(named.select(F.col("row_id").alias("doc_id"), "row.text")).where("n_shingles > 0")
              .groupBy("row_id").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("component_id")))
    ids = named.groupBy("row_id").agg(F.min(F.col("row.doc_id").cast("long")).alias("doc_id"))
    groups = materialize(groups.join(ids, "row_id"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_id"))["row_id"].alias("row_id"))
    rows = groups.join(first.select("row_id", F.lit(True).alias("stays")), "row_id", "left")
    rows = materialize(rows.where("n > 1 or stays is null"), "duplicates")
    # Only rows that occur several times are shuffled; the others stay where they are.
    single = named.join(_id_list(rows.select("row_id")), "row_id", "left_anti")
    repeated = named.join(_id_list(rows.where("stays").select("row_id")), "row_id", "left_semi").dropDuplicates(["row_id"])
    return single.union(repeated.select(*single.columns)).select("row.*")

"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words. A document's expected number of copies is its
source's target over the source's size. The whole part is certain. The rest is an
inclusion probability: documents are ranked by random odds over inclusion odds, and
the lowest ranks are taken until the target is reached. Large documents are drawn
first and small ones last, so what a large one misses or exceeds is made up for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.session import materialize

SHARE, MOST = 1.5, 2.0
WEIGHTS = (3.0, 1.0, 2.0)
# Documents are drawn in three classes by size: above 8 times the source's mean, above the mean, the rest.
CLASS_BOUNDS = (8.0, 1.0)
# Ranks are first counted in this many bins a source; only the bin where the target is reached is sorted.
BINS = 1 << 16

_WORDS = "size(regexp_extract_all(coalesce(cast(text as string), ''), '[^ \\\\t-\\\\r]+', 0))"


def targets(sizes: DataFrame, share: float = SHARE, most: float = MOST, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, docs, target) from one row per source with its size and number of documents.

    Sources by code point, null last, take the weights in turn and share ``share`` times all
    sizes. No target exceeds ``most`` times its source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of cap over weight. Below the level at which the budget is spent, they are full.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * share
    level = (budget - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = ranked.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())["level"]
    return levels.select("source", "source_size", "docs", F.least("cap", F.coalesce(reached * F.col("weight"), "cap")).alias("target"))


def _random() -> Column:
    """A number above 0 and below 1 from the document's id and text, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")), 12)
    return (bits + 0.5) / F.lit(float(1 << 52))


def _place(left: Column, random: Column) -> Column:
    """Random odds over inclusion odds, brought to 0..1; ``left`` is the inclusion probability."""
    odds = random / (1 - random)
    return F.when(left >= 1, 0.0).when(left <= 0, 1.0).otherwise(odds / (odds + left / (1 - left)))


def _class(size: Column, mean: Column) -> Column:
    out = F.lit(len(CLASS_BOUNDS))
    for k, bound in reversed(list(enumerate(CLASS_BOUNDS))):
        out = F.when(size > mean * bound, k).otherwise(out)
    return out


def _cuts(rows: DataFrame, sources: DataFrame, kind: int) -> DataFrame:
    """(source, left, cut, drawn) of one size class: documents placed up to ``cut`` are taken, ``drawn`` words in all.

    ``sources`` has the words still to be drawn per source as ``open``.
    """
    own = rows.where(F.col("class") == kind)
    words = own.groupBy("source").agg(F.sum("size").alias("words"))
    later = rows.where(F.col("class") >= kind).groupBy("source").agg(F.sum("size").alias("ahead"))
    # The class takes its share of what is still open.
    left = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.try_divide("open", "ahead"), F.lit(0.0))))
    goals = (sources.alias("s").join(later.alias("l"), F.expr("s.source <=> l.source")).select("s.source", left.alias("left"))
             .alias("g").join(words.alias("w"), F.expr("g.source <=> w.source"))
             .select("g.source", "left", (F.col("left") * F.col("words")).alias("goal")))
    goals = materialize(goals, "goals")
    placed = (own.alias("o").join(goals.alias("g"), F.expr("o.source <=> g.source"))
              .select("g.source", "left", "goal", "size", _place(F.col("left"), F.col("random")).alias("place"))
              .withColumn("bin", F.least((F.col("place") * BINS).cast("long"), F.lit(BINS - 1))))
    upto = Window.partitionBy("source").orderBy("bin")
    bins = (placed.groupBy("source", "bin").agg(F.sum("size").alias("n"), F.first("goal").alias("goal"))
            .withColumn("before", F.sum("n").over(upto) - F.col("n")).where("before < goal or goal = 0"))
    last = bins.groupBy("source").agg(F.max_by(F.struct("bin", "before"), "bin").alias("b")).select("source", "b.*")
    inside = (placed.alias("p").join(last.alias("b"), F.expr("p.source <=> b.source and p.bin = b.bin"))
              .groupBy("p.source", "left", "goal", "before", "place").agg(F.sum("size").alias("n")))
    total = F.col("before") + F.sum("n").over(Window.partitionBy("source").orderBy("place"))
    # A document is taken if that brings the sum nearer to the goal.
    taken = inside.withColumn("total", total).withColumn("take", F.col("total") - F.col("n") / 2 < F.col("goal"))
    # No document of the last bin may be near enough; then the cut lies before it.
    return materialize(taken.groupBy("source", "left").agg(
        F.coalesce(F.max(F.when(F.col("take"), F.col("place"))), F.min("place") - 1e-15).alias("cut"),
        F.coalesce(F.max(F.when(F.col("take"), F.col("total"))), F.first("before")).alias("drawn")), "cuts")


def mixed(docs: DataFrame, share: float = SHARE, most: float = MOST, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with one more column ``mix``: size, source_size, target and copies.

    size is the number of words, runs of non-blank characters, and copies says how often the mix takes
    the document. A null text has size 0. Rows that repeat both id and text are taken alike. Each
    source's words come as near its target as its small documents allow.
    """
    rows = materialize(docs.select(F.col("source").cast("string").alias("source"), F.expr(_WORDS).cast("long").alias("size"),
                                   _random().alias("random")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    sources = materialize(targets(sizes, share, most, weights), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("certain", F.floor(ratio + 1e-12))
               .withColumn("open", F.greatest(F.lit(0.0), F.col("target") - F.col("certain") * F.col("source_size")))
               .withColumn("mean", F.col("source_size") / F.col("docs")))
    known = rows.alias("r").join(sources.select("source", "mean").alias("s"), F.expr("r.source <=> s.source"))
    classed = materialize(known.select("r.source", "size", "random", _class(F.col("size"), F.col("mean")).alias("class")), "classes")
    for kind in range(len(CLASS_BOUNDS) + 1):
        cuts = _cuts(classed, sources.select("source", "open"), kind)
        sources = materialize(
            sources.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left")
            .select("s.*", F.struct("c.left", "c.cut").alias(f"cut{kind}"), F.coalesce("c.drawn", F.lit(0)).alias("drawn"))
            .withColumn("open", F.col("open") - F.col("drawn")).drop("drawn"), "sources")
    plan = sources.select(F.struct("*").alias("plan"))
    sized = docs.withColumn("mix", F.struct(F.expr(_WORDS).cast("long").alias("size"), _random().alias("random")))
    size, random = F.col("mix.size"), F.col("mix.random")
    cut = F.element_at(F.array(*[F.col(f"plan.cut{k}") for k in range(len(CLASS_BOUNDS) + 1)]), _class(size, F.col("plan.mean")) + 1)
    drawn = F.coalesce((_place(cut["left"], random) <= cut["cut"]) & (cut["left"] > 0), F.lit(False))
    return (sized.join(plan, sized["source"].cast("string").eqNullSafe(F.col("plan.source")))
            .withColumn("mix", F.struct(size.alias("size"), F.col("plan.source_size").alias("source_size"),
                                        F.col("plan.target").alias("target"),
                                        (F.col("plan.certain") + drawn.cast("long")).alias("copies")))
            .select(*[c for c in docs.columns if c != "mix"], "mix"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its own columns."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    return (mixed(rows).where("mix.copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies"))))
            .select("row.*"))


def source_mix(spark, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    found = mixed(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
                        "source")

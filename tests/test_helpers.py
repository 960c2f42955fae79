"""Hand-made cases for shared expressions, ranking and series helpers."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.functions.periods import DayRange, local_date
from orderlens.operators.ranking import ordered_rank, top_n_with_others
from orderlens.operators.series import daily_counts, rebucket


def test_wildcard_pattern():
    assert C.wildcard_pattern(" aarav* ") == "aarav%"
    assert C.wildcard_pattern("kala") == "%kala%"
    assert C.wildcard_pattern("a?c") == "a_c"
    # A literal underscore counts as a wildcard, so the value must match whole.
    assert C.wildcard_pattern("a_b") == "a_b"
    assert C.wildcard_pattern("x\\y") == "%xy%"


def test_ist_day_boundary(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1, 18, 29, 59, tzinfo=timezone.utc),),
                                (datetime(2026, 1, 1, 18, 30, 0, tzinfo=timezone.utc),)], "ts timestamp")
    days = [r.d for r in df.select(local_date(F.col("ts")).alias("d")).collect()]
    assert days == [date(2026, 1, 1), date(2026, 1, 2)]
    year = DayRange.year(2026)
    assert year.start == datetime(2025, 12, 31, 18, 30, tzinfo=timezone.utc)
    assert year.end == datetime(2026, 12, 31, 18, 30, tzinfo=timezone.utc)
    assert year.n_days == 365


def test_labels_and_thickness(spark):
    df = spark.createDataFrame([(" 1 MM",), ("2mm ",), (None,), ("  ",), ("4mm",), ("1.5mm",)], "thickness string")
    got = [r.l for r in df.select(C.thickness_label().alias("l")).collect()]
    assert got == ["1 mm", "2 mm", "Not set", "Not set", "4mm", "1.5 mm"]
    rates = spark.createDataFrame([(1, 0), (1, 4)], "a int, b int").select(C.rate("a", "b").alias("r")).collect()
    assert [r.r for r in rates] == [0.0, 25.0]


def test_ordered_rank_matches_a_sort(spark):
    rnd = random.Random(7)
    # Skewed keys: one value holds a third of the rows; ties are broken by the unique id.
    data = [(i, "hot" if i % 3 == 0 else f"k{rnd.randint(0, 50)}", rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(data, "id int, k string, v double").repartition(7)
    ranked = ordered_rank(df, [F.col("k").asc(), F.col("v").desc(), F.col("id").asc()], partitions=5)
    got = {r.id: r["rank"] for r in ranked.collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(data, key=lambda x: (x[1], -x[2], x[0])))}
    assert got == want


def test_top_n_with_others_keeps_the_total(spark):
    slices = spark.createDataFrame([(f"s{i}", i) for i in range(1, 11)], "label string, n long")
    out = top_n_with_others(slices, "label", "n", 3).orderBy("rank").collect()
    assert [r.label for r in out] == ["s10", "s9", "s8", "Others"]
    assert sum(r.n for r in out) == 55
    assert len(top_n_with_others(slices, "label", "n", 0).collect()) == 10
    small = top_n_with_others(slices.where("n > 7"), "label", "n", 3).collect()
    assert "Others" not in [r.label for r in small]


def test_rebucket_keeps_totals_and_weeks_start_monday(spark):
    rng = DayRange(date(2026, 1, 1), date(2026, 1, 31))
    events = spark.createDataFrame([(date(2026, 1, d),) for d in (1, 2, 4, 5, 5, 31)], "d date")
    daily = daily_counts(spark, events, rng, "d", {"n": F.count(F.lit(1))})
    weeks = rebucket(daily, "week", ["n"]).collect()
    assert weeks[0].week == "2025-12-29" and weeks[0].n == 3
    assert sum(w.n for w in weeks) == 6
    assert rebucket(daily, "month", ["n"]).collect()[0].label == "Jan 2026"


def test_repeat_groups_rank_a_hot_key_across_buckets(spark):
    from orderlens.operators.customers import repeat_by_phone

    # One made-up phone carries most orders, spread over many days; ties in time go to the higher id.
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(f"A{i:04d}", "+91 90000 11111", base + timedelta(hours=7 * (i // 2))) for i in range(600)]
    rows += [("B1", "7000000001", base), ("B2", "7000000001", base), ("B3", "7000000001", None), ("C1", "", base)]
    orders = spark.createDataFrame(rows, "order_id string, phone string, date_confirmed timestamp").withColumn(
        "date_add", F.col("date_confirmed"))
    lines = spark.createDataFrame([], "order_id string, sku string, name string, is_discount_line boolean, "
                                      "return_initiated boolean")
    out = repeat_by_phone(orders, lines).collect()
    hot = sorted((r for r in out if r.key == "919000011111"), key=lambda r: r.member_rank)
    assert [r.member_rank for r in hot] == list(range(1, 601))
    want = sorted(rows[:600], key=lambda x: (x[2], x[0]), reverse=True)
    assert [r.order_id for r in hot] == [w[0] for w in want]
    assert {r.group_rank for r in hot} == {1} and hot[0].display_name == "+91 90000 11111"
    small = [r for r in out if r.key == "7000000001"]
    assert {r.order_id: r.member_rank for r in small} == {"B2": 1, "B1": 2, "B3": 3} and small[0].group_size == 3


def test_broadcast_only_under_the_limit(spark):
    from orderlens.operators.joins import broadcast_if_small

    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(50).withColumnRenamed("id", "k")
    facts = spark.range(100).withColumnRenamed("id", "k")
    plan_small = facts.join(broadcast_if_small(small, 10), "k")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan_big = facts.join(broadcast_if_small(big, 10), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan_small
    assert "BroadcastHashJoin" not in plan_big

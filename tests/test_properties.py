"""Properties: merges are idempotent, splits add up, and partitioning does not change results."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.plans import ingest, lists, reporting
from orderlens.plans.settings import DEFAULT
from orderlens.sources.tables import Tables

from .conftest import rows


def test_importing_twice_equals_importing_once(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    once = ingest.import_tables(t, t.feed_envelopes, t.mp_orders, t.mp_lines, DEFAULT.as_of)
    o1, l1 = once["mp_orders"].drop("inserted"), once["mp_lines"]
    twice = ingest.import_tables(t, t.feed_envelopes, o1, l1, DEFAULT.as_of)
    assert rows(twice["mp_orders"].drop("inserted").collect()) == rows(o1.collect())
    assert rows(twice["mp_lines"].collect()) == rows(l1.collect())
    assert twice["mp_orders"].where(F.col("inserted")).count() == 0


def test_issue_split_adds_up_to_the_order_total(spark, data_root):
    folder = f"{data_root}/sf0.01"
    total = reporting.executive_summary(spark, folder).first().total_orders
    assert sum(r.orders for r in reporting.issue_distribution(spark, folder).collect()) == total
    flagged = reporting.returns_summary(spark, folder).first().flagged
    assert sum(r.orders for r in reporting.compromised_breakdown(spark, folder).collect()) == flagged


def test_partitioning_does_not_change_results(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs = [reporting.claim_order_details, lists.review_queue, lists.repeat_customers_by_phone]
    before = [rows(job(spark, folder).collect()) for job in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [rows(job(spark, folder).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after

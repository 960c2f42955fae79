"""Line log, order history, sizes and the live board against plain replays of the same pages."""

from __future__ import annotations

import json
import shutil
from collections import defaultdict

import pytest
from orderlens.plans.edits import replay_line_log
from orderlens.plans.ingest import import_order_sizes, order_version_history
from orderlens.streaming.board import current_board, start_board
from tests.plain import LOCAL, epoch, pages, sku_key, unique, utc

FOLDERS = ["sf0.001", "odd"]
FLAG_TIMES = {"return_initiated": "return_initiated_updated_at", "safety_claimed": "safety_claimed_updated_at"}


@pytest.mark.parametrize("name", FOLDERS)
def test_order_history(spark, data_root, name):
    folder, shown = f"{data_root}/{name}", defaultdict(dict)
    for page, orders in pages(folder):
        for o in orders:
            if o.get("external_order_id"):
                shown[o["external_order_id"]][utc(page["fetched_at"])] = (
                    o.get("order_status_id") or 0, bool(o.get("confirmed")), epoch(o.get("date_confirmed")),
                    float(o.get("payment_done") or 0), o.get("phone") or None)
    expected = set()
    for order_id, versions in shown.items():
        starts = []
        for at, values in sorted(versions.items()):
            if not starts or starts[-1][1] != values:
                starts.append((at, values))
        for n, (at, values) in enumerate(starts, 1):
            expected.add((order_id, n, at, starts[n][0] if n < len(starts) else None, *values))
    rows = order_version_history(spark, folder).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def plain_board(folder: str) -> dict:
    newest, board = {}, defaultdict(lambda: [0, 0.0])
    for _, orders in pages(folder):
        newest.update({o["external_order_id"]: o for o in orders if o.get("external_order_id")})
    for o in newest.values():
        placed = epoch(o.get("date_confirmed") or o.get("date_add"))
        row = board[(placed and (placed + LOCAL.utcoffset(None)).date(), o.get("order_status_id") or 0)]
        row[0] += 1
        row[1] += o.get("payment_done") or 0
    return {key: (n, pytest.approx(paid, abs=1e-6)) for key, (n, paid) in board.items()}


def board_rows(board) -> dict:
    return {(r.order_day, r.order_status_id): (r.orders, r.paid) for r in board.collect()}


def test_board_over_stops_late_and_replayed_pages(spark, data_root, tmp_path):
    folder, feed, work = f"{data_root}/sf0.001", tmp_path / "feed", str(tmp_path / "work")
    feed.mkdir()
    envelopes = spark.read.parquet(f"{folder}/feed_envelopes.parquet")
    ids = sorted((r.envelope_id for r in envelopes.select("envelope_id").collect()), reverse=True)
    # The newest page arrives first, every page twice, and the stream stops after each batch of files.
    for step, envelope in enumerate([*ids, *ids]):
        part = tmp_path / f"part{step}"
        envelopes.where(f"envelope_id = {envelope}").coalesce(1).write.parquet(str(part))
        shutil.copy(next(part.glob("*.parquet")), feed / f"{step}.parquet")
        if step % 3 == 2 or step == 2 * len(ids) - 1:
            start_board(spark, str(feed), work).awaitTermination()
    assert board_rows(current_board(spark, work)) == plain_board(folder)

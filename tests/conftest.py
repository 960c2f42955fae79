"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from orderlens.session import build_session

TABLES = ("feed_envelopes", "mp_orders", "mp_lines", "review_intents", "sku_sheet", "priority_rules",
          "state_followups", "direct_orders", "direct_items", "edit_requests", "courier_replies", "pickup_pages")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # ORDERLENS_TEST_PARTITIONS runs the suite with another shuffle partition count.
    partitions = int(os.environ.get("ORDERLENS_TEST_PARTITIONS", "8"))
    session = build_session("local[4]", app_name="orderlens-tests", shuffle_partitions=partitions,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-test-ckpt-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows(values) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in values), key=repr)

"""The direct-order CSV export round-trips: one file, a header, 35 columns, values as written."""

from __future__ import annotations

import glob

from orderlens.operators import direct as D
from orderlens.plans import direct


def test_export_csv_round_trip(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "export")
    direct.export_direct_orders(spark, folder, out_path=out)
    files = glob.glob(f"{out}/part-*.csv")
    assert len(files) == 1
    back = spark.read.option("header", True).option("escape", '"').csv(out)
    assert back.columns == list(D.EXPORT_COLUMNS)
    rows = spark.read.parquet(f"{folder}/direct_orders.parquet").where("deleted_at IS NULL")
    t = direct.Tables(spark, folder)
    want = D.export_frame(D.with_items(D.live(t.direct_orders), t.direct_items)).drop("_created")

    def norm(df):
        return sorted(tuple("" if v is None else v for v in r) for r in df.collect())

    assert back.count() == rows.count()
    assert norm(back) == norm(want)
    # Newest first.
    created = [r.created_at for r in back.select("created_at").collect()]
    assert created == sorted(created, reverse=True)

"""The five purchase workflows on a small shop, and the skip-if-empty job log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from shoplake import schemas
from shoplake.plans import purchases as P
from shoplake.plans import workflows as W
from shoplake.session import run_folder

# A made-up shop: five customers of three towns, of whom one has never bought anything.
PURCHASES = [
    ("901", "7001", "Lumo Slate", "2031-05-02 08:15:00"), ("902", "7001", "Lumo Phone", "2031-05-02 19:40:00"),
    ("903", "7001", "Lumo Buds", "2031-05-03 07:40:00"), ("904", "7001", "Lumo Phone", "2031-06-10"),
    ("905", "7001", "Lumo Buds", "2031-06-12"), ("906", "7002", "Lumo Buds", "2031-05-20"),
    ("907", "7002", "Lumo Phone", "2031-05-20"), ("908", "7003", "Lumo Phone", "2031-07-01T10:00:00Z"),
    ("909", "7003", "Gift Card", "2031-07-01T10:00:01Z"), ("910", "7003", "Lumo Buds", "2031-07-05T10:00:00Z"),
    ("911", "7004", "Lumo Book", "2031-08-08"), ("912", "7004", None, "2031-08-09"), ("913", "7002", "Lumo Buds", "sometime"),
]
SHOPPERS = [("7001", "Imke", dt.date(2030, 3, 9), "Tromsø"), ("7002", "Tariq", None, "Leeds"), ("7003", "Wen", dt.date(2031, 6, 30), "Leeds"),
            ("7004", "Odalys", dt.date(2029, 12, 1), None), ("7005", "Bram", dt.date(2031, 1, 1), "Gent")]
PRODUCTS = [(5, "Lumo Phone", "phone", "640.50"), (6, "Lumo Buds", "audio", "89.90"), (7, "Lumo Book", "laptop", "1210.00"),
            (8, "Lumo Slate", "tablet", "415.25")]


@pytest.fixture(scope="module")
def shop(spark: SparkSession):
    from decimal import Decimal
    folder = run_folder(spark, "shop")
    spark.createDataFrame(PURCHASES, schemas.PURCHASES_RAW).write.parquet(f"{folder}/purchases.parquet")
    spark.createDataFrame(SHOPPERS, schemas.SHOPPERS).write.parquet(f"{folder}/shoppers.parquet")
    spark.createDataFrame([(i, n, c, Decimal(p)) for i, n, c, p in PRODUCTS], schemas.PRODUCTS) \
        .write.parquet(f"{folder}/products.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_phone_then_buds(spark, shop):
    assert _rows(W.phone_then_buds_buyers_query(spark, shop)) == [("7001", "Imke", "Tromsø")] * 2


def test_only_phone_and_buds(spark, shop):
    assert _rows(W.only_phone_and_buds_buyers_query(spark, shop)) == [("7002", "Tariq", "Leeds")]


def test_products_after_first(spark, shop):
    got = {r[0]: r[3:] for r in _rows(W.products_after_first_purchase_query(spark, shop))}
    assert got["7001"] == ("Lumo Slate", ["Lumo Buds", "Lumo Phone"])
    assert got["7002"] == ("Lumo Buds", ["Lumo Phone"])
    assert got["7003"] == ("Lumo Phone", ["Gift Card", "Lumo Buds"])
    assert "7005" not in got


def test_avg_gap(spark, shop):
    half_a_day, two_days, four_days = 43_200, 172_800, 345_600
    mean = (half_a_day + two_days) / 2
    assert _rows(W.avg_gap_phone_to_buds_query(spark, shop)) == [
        ("7001", "Imke", "Tromsø", mean, 1.25), ("7003", "Wen", "Leeds", float(four_days), 4.0)]


def test_top3(spark, shop):
    got = [(c, n, str(v)) for c, n, v in _rows(W.top3_revenue_per_category_query(spark, shop))]
    assert got == [("audio", "Lumo Buds", "449.50"), ("laptop", "Lumo Book", "1210.00"), ("phone", "Lumo Phone", "2562.00"), ("tablet", "Lumo Slate", "415.25")]


def test_empty_result_is_skipped_and_writes_nothing(spark, shop):
    out = run_folder(spark, "skip")
    log, outcomes = W.run_purchase_workflows(spark, shop, ["phone_then_buds_buyers"], out_root=out,
                                             params={"item_a": "Gift Card", "item_b": "Lumo Phone (refurb)"})
    row = log.first()
    assert (row.job_name, row.status, row.record_count) == ("phone_then_buds_buyers", "Skipped", 0)
    assert row.remarks
    assert not os.path.exists(out.removeprefix("file:") + "/phone_then_buds_buyers")
    assert spark.read.parquet(f"{out}/job_log").count() == 1


def test_unknown_workflow_is_rejected_before_running(spark, shop):
    with pytest.raises(ValueError):
        W.run_purchase_workflows(spark, shop, ["phone_then_buds_buyers", "nope"])


def test_run_logs_every_workflow(spark, shop):
    log = W.purchase_analysis_run_query(spark, shop)
    assert [(r.job_name, r.status) for r in log.collect()] == [(n, "Complete") for n in W.RUN_ORDER]


def test_same_day_ties_follow_transaction_number(spark):
    rows = [("9", "1", "Lumo Phone", "2024-01-01"), ("10", "1", "Lumo Buds", "2024-01-01"),
            ("100", "1", "Lumo Phone", "2024-01-01"), ("2", "1", "Lumo Book", "2024-01-01T00:00:00Z")]
    raw = spark.createDataFrame(rows, schemas.PURCHASES_RAW)
    got = {r.transaction_id: r.next_product_name for r in P.next_item_per_purchase(raw).collect()}
    assert got == {"2": "Lumo Phone", "9": "Lumo Buds", "10": "Lumo Phone", "100": None}

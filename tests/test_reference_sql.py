"""Each query with reference SQL gives the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import shoplake
from shoplake.plans import chats, incremental, merges, purchases, reports, workflows
from shoplake.sources import landed
from tests.compare import assert_same, duck

QUERIES = {
    "typed_purchases": purchases.typed_purchases_query,
    "purchase_quarantine": purchases.purchase_quarantine_query,
    "next_item_per_purchase": purchases.next_item_per_purchase_query,
    "first_purchase_per_customer": purchases.first_purchase_per_customer_query,
    "distinct_items_per_customer": purchases.distinct_items_per_customer_query,
    "phone_buds_pairs": purchases.phone_buds_pairs_query,
    "revenue_by_product": purchases.revenue_by_product_query,
    "product_id_mapping": purchases.product_id_mapping_query,
    "products_bought_together": purchases.products_bought_together_query,
    "return_after_first_product": purchases.return_after_first_product_query,
    "first_question_report": reports.first_question_report_query,
    "csv_purchases_roundtrip": purchases.csv_purchases_roundtrip_query,
    "top3_revenue_per_category": workflows.top3_revenue_per_category_query,
    "phone_then_buds_buyers": workflows.phone_then_buds_buyers_query,
    "only_phone_and_buds_buyers": workflows.only_phone_and_buds_buyers_query,
    "products_after_first_purchase": workflows.products_after_first_purchase_query,
    "avg_gap_phone_to_buds": workflows.avg_gap_phone_to_buds_query,
    "daily_flag_rates": reports.daily_flag_rates_query,
    "closer_counts_by_os": reports.closer_counts_by_os_query,
    "tag_counts_by_day": reports.tag_counts_by_day_query,
    "conversation_with_tags": reports.conversation_with_tags_query,
    "lagos_date_label": reports.lagos_date_label_query,
    "missing_payloads": reports.missing_payloads_query,
    "clean_html": chats.clean_html_query,
    "high_water_mark": incremental.high_water_mark_query,
    "incremental_window": incremental.incremental_window_query,
    "listed_chat_ids": incremental.listed_chat_ids_query,
    "listed_chats_per_day": incremental.listed_chats_per_day_query,
    "closed_window_listing": incremental.closed_window_listing_query,
    "retention_30d": merges.retention_30d_query,
    "dated_read": merges.dated_read_query,
    "run_counters": landed.run_counters_query,
    "payload_quarantine": landed.payload_quarantine_query,
}

SQL_FILES = {p.stem: p for p in Path(shoplake.__file__).parent.rglob("*.sql")}


def test_every_sql_file_has_a_query():
    assert set(SQL_FILES) <= set(QUERIES)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = QUERIES[name](spark, folder)
    con = duck(folder)
    expected = con.execute(SQL_FILES[name].read_text()).fetchall()
    assert_same(got.collect(), expected, got.columns)

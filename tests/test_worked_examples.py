"""Tests for rankings, geography, pacing and audits against hand-calculated results."""

from datetime import date, datetime

import pytest

from stallbook.plans import analytics, audits, mart, reports
from tests.comparing import assert_rows_equal
from tests.tables import build_records, write_input_tables

_MARCH = datetime(2026, 3, 2)
_MAY = datetime(2026, 5, 2)
_JUNE = datetime(2026, 6, 20)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    """Write a small sales dataset and return its directory.

    SKUs A, B and the unmapped X tie on Amazon, the TikTok sale is refunded, and most Temu
    orders ship to Massachusetts.
    """
    input_tables = {
        "amazon_settlement": build_records(
            "source_path exported_at order_id date_time order_state sku quantity product_sales"
            " shipping_credits",
            ("march.csv", _MARCH, "1", "2026-02-01", "NY", "A", "1", "10", None),
            ("march.csv", _MARCH, "1", "2026-02-01", "NY", "B", "2", "10", None),
            ("march.csv", _MARCH, "2", "2026-02-07", "NY", "X", "3", "10", None),
            ("may.csv", _MAY, "3", "2026-02-14", "NY", "C", "4", "4", "6"),
        ),
        "tiktok_orders": build_records(
            "exported_at order_id created_time recipient_state seller_sku subtotal_after_discount",
            (_MARCH, "1", "2026-02-03", "New York", "A", "5"),
            (_MARCH, "1", "2026-02-04", "New York", "A", "-5"),
        ),
        "temu_settlement": build_records(
            "source_path exported_at po_order_id platform_sku sales_payout",
            ("unsettled 1.csv", _MAY, "paid", "A", "8"),
            ("settled.csv", _JUNE, "paid", "A", "8"),
            ("unsettled 1.csv", _MAY, "waiting", "A", "4"),
            ("unsettled 2.csv", _JUNE, "waiting", "A", "12"),
            ("unsettled 2.csv", _JUNE, "recent", "A", "16"),
        ),
        "temu_order_info": build_records(
            "po_order_id recipient_state",
            ("paid", "MA"),
            ("waiting", "MA"),
            ("recent", "TX"),
        ),
        "sku_master_sheet": build_records(
            "erp_sku master_sku flavor pack_size",
            ("A", "MA", "sea_salt", "90g"),
            ("B", "MB", "lime", "90g"),
            ("C", "MC", "lime", None),
        ),
        "sku_mapping_sheet": build_records(
            "platform platform_sku erp_sku master_sku",
            ("Amazon", "X", "A", None),
            ("amazon", "X-FBA", "B", None),
            ("Amazon", "X", "A", None),
            ("Amazon", "UNSOLD", "A", None),
            ("Amazon", "UNSOLD", "B", None),
        ),
        "bundle_mapping_sheet": build_records(
            "platform platform_sku", ("Amazon", "UNSOLD")
        ),
        "target_sheet": build_records(
            "target_month platform target_gmv", ("2026-2", "Amazon", "40")
        ),
    }
    return write_input_tables(tmp_path_factory.mktemp("shop"), input_tables)


@pytest.fixture(scope="module")
def report(spark, shop_dir, tmp_path_factory):
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    mart.build_mart(spark, shop_dir, mart_dir)
    return lambda name, **filters: reports.stored_report(
        spark, shop_dir, mart_dir, name, **filters
    )


def test_leaderboard_breaks_ties_by_master_sku_with_nulls_last(report):
    assert_rows_equal(
        report("sku_leaderboard", platforms=["Amazon"]).drop(
            "platform", "flavor", "pack_size"
        ),
        [
            (1, "MA", "Sea Salt 90g", 10, 10, 1),
            (2, "MB", "Lime 90g", 10, 10, 2),
            (3, "MC", "Unmapped SKU", 10, 4, 4),
        ],
    )


def test_product_mix_groups_unmapped_skus_and_has_null_share_for_zero_total(report):
    titles_df = (
        report("platform_product_mix")
        .filter("dimension = 'sku_title'")
        .drop("dimension")
    )
    assert_rows_equal(
        titles_df,
        [
            ("Amazon", 1, "Unmapped SKU", 20, 0.5),
            ("Amazon", 2, "Lime 90g", 10, 0.25),
            ("Amazon", 3, "Sea Salt 90g", 10, 0.25),
            ("Temu", 1, "Sea Salt 90g", 60, 1.0),
            ("TikTok", 1, "Sea Salt 90g", 0, None),
        ],
    )


def test_bundle_performance_ranks_listings_across_platforms(report):
    assert_rows_equal(
        report("bundle_performance")[
            "rank", "platform", "platform_sku", "gmv", "orders", "aov"
        ],
        [
            (1, "Temu", "A", 60, 3, 20.0),
            *(
                (rank, "Amazon", sku, 10, 1, 10.0)
                for rank, sku in enumerate("ABCX", start=2)
            ),
            (6, "TikTok", "A", 0, 1, 0.0),
        ],
    )


def test_state_summary_deduplicates_order_ids_across_platforms_and_excludes_temu_massachusetts(
    report,
):
    assert_rows_equal(
        report("state_summary"),
        [
            ("All", "NY", 40, 3, 40 / 3),
            ("All", "TX", 20, 1, 20.0),
            ("Amazon", "NY", 40, 3, 40 / 3),
            ("Temu", "TX", 20, 1, 20.0),
            ("TikTok", "NY", 0, 1, 0.0),
        ],
    )


def test_state_top_skus_and_flavors_rank_by_sales_excluding_shipping(report):
    def get_new_york_report(name: str):
        return (
            report(name).filter("scope = 'All' AND state = 'NY'").drop("scope", "state")
        )

    expected_skus = [(1, "MA", 10, 3), (2, "MB", 10, 2), (3, None, 10, 3)]
    expected_flavors = [(1, "lime", 14, 6), (2, "", 10, 3), (3, "sea_salt", 10, 3)]
    assert_rows_equal(get_new_york_report("state_top_sku"), expected_skus)
    assert_rows_equal(get_new_york_report("state_top_flavor"), expected_flavors)


def test_pace_is_month_to_date_sales_over_prorated_target(spark, shop_dir):
    pacing_df = analytics.daily_target_pacing(spark, shop_dir)
    assert_rows_equal(
        pacing_df.filter("day(order_day) IN (7, 14, 28)"),
        [
            ("Amazon", date(2026, 2, 7), 10, 30, 40, 3.0, False),
            ("Amazon", date(2026, 2, 14), 10, 40, 40, 2.0, True),
            ("Amazon", date(2026, 2, 28), 0, 40, 40, 1.0, True),
            *(
                ("TikTok", date(2026, 2, day), 0, 0, 0, None, False)
                for day in (7, 14, 28)
            ),
        ],
    )


def test_mapping_conflicts_include_only_overridden_rows_of_sold_listings(
    spark, shop_dir
):
    conflicts_df = audits.mapping_conflicts(spark, shop_dir)
    assert_rows_equal(conflicts_df, [("Amazon", "X", "A", "", 2, "B", "", 1, 10)])


def test_month_close_progress_includes_late_arriving_export(spark, shop_dir):
    assert_rows_equal(
        audits.month_close_progress(spark, shop_dir),
        [
            ("Amazon", "2026-02", "2026-03", 3, 30, 30, 0.75),
            ("Amazon", "2026-02", "2026-05", 1, 10, 40, 1.0),
            ("TikTok", "2026-02", "2026-03", 2, 0, 0, None),
        ],
    )


def test_unsettled_aging_uses_first_seen_date_and_latest_amount(spark, shop_dir):
    aging_df = audits.temu_unsettled_aging(spark, shop_dir, today=date(2026, 7, 1))
    assert_rows_equal(aging_df, [(0, 1, 20, _JUNE.date()), (60, 1, 15, _MAY.date())])

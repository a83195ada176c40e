"""Tests for jobs with no reference SQL, checked against brute-force results or error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from stallbook.analytics.nested_bundles import (
    flatten_bundles,
    compute_item_demand,
    compute_units_sold,
)
from stallbook.plans import analytics, audits
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.tables import create_df


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return [
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "expected")
    ]


def test_linked_order_groups(spark, data):
    data_dir, expected = data
    edges = expected.need("temu_order_batches", "warehouse_links").rows(
        "SELECT 'order ' || order_id,"
        " unnest(['order ' || order_id, 'batch ' || batch_no, 'parcel ' || warehouse_order_id])"
        " FROM temu_order_batches LEFT JOIN warehouse_links ON order_reference_no = batch_no"
    )
    groups = [
        [node.removeprefix("order ") for node in component if node.startswith("order ")]
        for component in brute_force.components(edge for edge in edges if edge[1])
    ]
    assert_rows_equal(
        audits.linked_order_groups(spark, data_dir),
        [(order, min(group), len(group)) for group in groups for order in group],
    )


def test_sku_match_suggestions(spark, awkward_dir, awkward_expected):
    expected = awkward_expected.need("sku_not_in_master")
    master_rows = expected.rows("SELECT erp_sku, master_sku FROM sku_master")
    suggestions = []
    for unknown_sku, line_count in expected.rows(
        "SELECT unknown_sku, sum(line_count) FROM sku_not_in_master WHERE unknown_sku <> ''"
        " GROUP BY ALL"
    ):
        candidates = sorted(
            (brute_force.edit_distance(unknown_sku, item[0]), item)
            for item in master_rows
        )
        for rank, (distance, item) in enumerate(candidates[:3], start=1):
            if distance <= 2:
                suggestions.append((unknown_sku, rank, *item, distance, line_count))
    assert suggestions
    assert_rows_equal(audits.sku_match_suggestions(spark, awkward_dir), suggestions)


def test_frequent_baskets(spark, data):
    data_dir, expected = data
    baskets = expected.need("fact_product").rows(
        "SELECT list(DISTINCT master_sku) FROM fact_product WHERE master_sku <> ''"
        " GROUP BY platform, order_id"
    )
    counts = brute_force.subset_counts((basket for (basket,) in baskets), 4)
    num_baskets = len(baskets)
    assert_rows_equal(
        analytics.frequent_baskets(spark, data_dir),
        [
            (
                " + ".join(itemset),
                len(itemset),
                count,
                count / num_baskets,
                count
                / num_baskets
                / math.prod(counts[item,] / num_baskets for item in itemset),
            )
            for itemset, count in counts.items()
            if len(itemset) > 1 and count >= max(3, num_baskets / 5000)
        ],
    )


def test_nested_bundle_explosion(spark, data):
    data_dir, expected = data
    bundle_components = defaultdict(list)
    for platform, sku, *component in expected.need(
        "bundle_mapping", "fact_product"
    ).rows(
        "SELECT platform, erp_sku, component_erp_sku, component_qty FROM bundle_mapping"
        " WHERE erp_sku <> '' AND component_erp_sku <> ''"
    ):
        bundle_components[platform, sku].append(component)

    def expand_bundle(platform, sku, visited=()):
        """Return (leaf item, units, depth) for each path. The item is None if the path has a cycle."""
        if sku in visited or (platform, sku) not in bundle_components:
            return [(None if sku in visited else sku, 1, 0)]
        return [
            (item, units * component_qty, depth + 1)
            for component_sku, component_qty in bundle_components[platform, sku]
            for item, units, depth in expand_bundle(
                platform, component_sku, (*visited, sku)
            )
        ]

    demand = defaultdict(list)
    for platform, sku, units_sold in expected.rows(
        "SELECT platform, erp_sku, sum(quantity) FROM fact_product WHERE erp_sku <> '' GROUP BY ALL"
    ):
        leaves = expand_bundle(platform, sku)
        has_cycle = any(item is None for item, _, _ in leaves)
        for item, units, depth in [(sku, 1, 0)] if has_cycle else leaves:
            demand[platform, item, has_cycle].append((units_sold * units, depth))
    assert_rows_equal(
        analytics.nested_bundle_explosion(spark, data_dir),
        [
            (
                platform,
                item,
                float(sum(units for units, _ in entries)),
                max(depth for _, depth in entries),
                has_cycle,
            )
            for (platform, item, has_cycle), entries in demand.items()
        ],
    )


def test_flatten_bundles_handles_deep_nesting_with_exponential_path_count(spark):
    half = Decimal("0.5")
    nested_edges = [
        ("Temu", f"{parent}{level}", f"{child}{level + 1}", half)
        for level in range(70)
        for parent in "LR"
        for child in "LR"
    ]
    cycle_edges = [
        ("Temu", "into", "x", half),
        ("Temu", "x", "y", half),
        ("Temu", "y", "x", half),
    ]
    bundles_df = create_df(
        spark,
        "platform string, erp_sku string, component_erp_sku string, component_qty decimal(28,6)",
        [*nested_edges, *cycle_edges, ("Temu", "into", "L70", half)],
    )
    sales_rows = [("Temu", "L0", 8), ("Temu", "into", 3), ("Amazon", "L0", 1)]
    lines_df = create_df(
        spark, "platform string, erp_sku string, quantity long", sales_rows
    )
    assert collect_sorted_rows(
        compute_item_demand(compute_units_sold(lines_df), flatten_bundles(bundles_df))
    ) == [
        ("Amazon", "L0", 1.0, 0, False),
        ("Temu", "L70", 4.0, 70, False),
        ("Temu", "R70", 4.0, 70, False),
        ("Temu", "into", 3.0, 0, True),
    ]


def test_approx_distinct_orders_within_tolerance_at_every_grouping_level(
    spark, sample_dir, sample_expected
):
    exact_rows = sample_expected.need("product_expanded").rows(
        "SELECT ['sku_month', 'sku', 'month', 'total'][1 + grouping(master_sku, month)],"
        " coalesce(master_sku, ''), coalesce(month, ''), count(*), count(DISTINCT order_id)"
        " FROM product_expanded WHERE master_sku IS NOT NULL AND month IS NOT NULL"
        " GROUP BY CUBE (master_sku, month)"
    )
    approx_rows = collect_sorted_rows(
        analytics.approx_distinct_orders(spark, sample_dir)
    )
    for (*group, estimate), (*expected_group, exact_count) in zip(
        approx_rows, collect_sorted_rows(exact_rows), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_order_value_quantiles_within_rank_error(spark, data):
    data_dir, expected = data
    sales_by_group = {
        (platform, month): sorted(sales)
        for platform, month, sales in expected.need("fact_order").rows(
            "SELECT platform, month, list(gmv_incl_shipping_tax) FROM fact_order GROUP BY ALL"
        )
    }
    for platform, month, order_count, *estimates in collect_sorted_rows(
        analytics.order_value_quantiles(spark, data_dir)
    ):
        sales = sales_by_group.pop((platform, month))
        assert order_count == len(sales)
        assert [sales[0], *estimates, sales[-1]] == sorted(
            [sales[0], *estimates, sales[-1]]
        )
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), estimates, strict=True):
            assert bisect_left(sales, estimate) <= (quantile + 0.005) * order_count + 1
            assert bisect_right(sales, estimate) >= (quantile - 0.005) * order_count - 1
    assert not sales_by_group

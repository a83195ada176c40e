"""Models beat their baselines on held-out data, avoid data leakage, and are deterministic."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.mart.graph import Mart
from stallbook.mart.tables import GMV
from stallbook.models import demand, month_end, refund_hazard, taste
from stallbook.plans import models
from stallbook.storage.store import Store
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.tables import create_df


def _triple_values_since(start_date: str, fact_df: DataFrame, column: str) -> DataFrame:
    return fact_df.withColumn(
        column, F.expr(f"{column} * if(date(order_date) >= '{start_date}', 3, 1)")
    )


def test_demand_forecast_beats_naive_baseline_without_leakage(
    spark, sample_dir, sample_expected
):
    forecast = collect_sorted_rows(models.sku_demand_forecast(spark, sample_dir))
    expected = sample_expected.need("product_expanded").rows(
        "SELECT master_sku, start, sum(if(week = start, analysis_quantity, 0)),"
        " greatest(0, sum(if(week = '2026-05-25', analysis_quantity, 0)))"
        " FROM (SELECT *, date_trunc('week', order_date) AS week,"
        "       DATE '2026-06-01' + unnest([0, 7, 14, 21]) AS start FROM product_expanded)"
        " WHERE master_sku IS NOT NULL GROUP BY ALL HAVING min(week) < '2026-06-01'"
    )
    assert_rows_equal([row[:4] for row in forecast], expected)
    assert all(row[4] >= 0 for row in forecast)
    naive_error = sum(abs(actual - naive) for *_, actual, naive, _ in forecast)
    assert (
        sum(abs(float(actual) - predicted) for *_, actual, _, predicted in forecast)
        < naive_error
    )

    expanded_df = Mart.read(spark, sample_dir).product_expanded
    perturbed_df = _triple_values_since("2026-06-01", expanded_df, "analysis_quantity")
    perturbed_forecast = collect_sorted_rows(
        demand.forecast_demand(perturbed_df, date(2026, 6, 1))
    )
    assert [row[4] for row in perturbed_forecast] == [row[4] for row in forecast]


def test_month_end_forecast_is_within_tolerance_without_leakage(
    spark, sample_dir, sample_expected
):
    forecast = collect_sorted_rows(models.month_end_forecast(spark, sample_dir))
    expected = sample_expected.need("fact_order", "monthly_targets").rows(
        f"SELECT platform, month, sum(if(day(order_date) <= 15, {GMV}, 0)) AS early, sum({GMV}),"
        " coalesce(min(target_gmv), 0), early * day(last_day(min(order_date))) / 15"
        " FROM fact_order LEFT JOIN monthly_targets USING (platform, month)"
        " WHERE month BETWEEN '2026-01' AND '2026-06' GROUP BY platform, month"
    )
    assert_rows_equal([row[:6] for row in forecast], expected)
    actual, target, run_rate, predicted = np.array(
        [row[3:7] for row in forecast], float
    ).T
    max_error = max(1.25 * abs(run_rate - actual).sum(), 0.1 * actual.sum())
    assert abs(predicted - actual).sum() <= max_error
    assert [row[7] for row in forecast] == list(
        np.where(target != 0, predicted >= target, None)
    )

    mart = Mart.read(spark, sample_dir)
    perturbed_df = _triple_values_since("2026-03-16", mart.fact_order, GMV)
    perturbed_forecast = collect_sorted_rows(
        month_end.forecast_month_end(perturbed_df, mart.target_table, ["2026-03"])
    )
    assert [row[6] for row in perturbed_forecast] == [
        row[6] for row in forecast if row[1] == "2026-03"
    ]


def test_refund_risk_ranks_held_out_orders_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = collect_sorted_rows(models.refund_risk(spark, sample_dir, str(tmp_path)))
    positive_scores = [risk for *_, was_refunded, risk in scored if was_refunded]
    negative_scores = sorted(
        risk for *_, was_refunded, risk in scored if not was_refunded
    )
    u_statistic = (
        sum(
            bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)
            for risk in positive_scores
        )
        / 2
    )
    assert u_statistic / len(positive_scores) / len(negative_scores) >= 0.6
    assert (
        len(positive_scores) / 2
        <= sum(positive_scores) + sum(negative_scores)
        <= len(positive_scores) * 2
    )

    sales_df = Mart.read(spark, sample_dir).amazon_transactions.filter(
        "transaction_type != 'Refund'"
    )
    model_df = Store(spark, str(tmp_path)).read(refund_hazard.REFUND_MODEL)
    rescored_df = refund_hazard.score(
        refund_hazard.build_order_features(sales_df), model_df, date(2026, 1, 1)
    )
    assert collect_sorted_rows(rescored_df) == [
        (*row[:3], False, row[4]) for row in scored
    ]


def test_models_handle_edge_case_rows(spark, awkward_dir, awkward_expected):
    scored = collect_sorted_rows(models.refund_risk(spark, awkward_dir))
    expected_orders = awkward_expected.need("amazon_fact").rows(
        f"SELECT order_id, min(order_date) FILTER (sale) AS day, sum({GMV}) FILTER (sale),"
        " bool_or(refund) FROM ("
        "  SELECT amazon_fact.*, trim(transaction_type) = 'Order' AND order_date NOT NULL AS sale,"
        "  transaction_type IS NOT DISTINCT FROM 'Refund' AS refund"
        "  FROM amazon_fact JOIN amazon_settlement USING (source_path, row_no))"
        " GROUP BY order_id HAVING day >= '2026-01-01'"
    )
    assert_rows_equal([row[:4] for row in scored], expected_orders)
    assert all(0 < row[4] < 1 for row in scored)
    weekly_forecast = collect_sorted_rows(
        models.sku_demand_forecast(spark, awkward_dir)
    )
    assert weekly_forecast and all(0 <= row[4] < math.inf for row in weekly_forecast)
    monthly_forecast = collect_sorted_rows(
        models.month_end_forecast(spark, awkward_dir)
    )
    assert len(monthly_forecast) == 18 and all(
        math.isfinite(row[6]) for row in monthly_forecast
    )


def test_each_state_is_assigned_to_nearest_centroid(spark, sample_dir, sample_expected):
    counts = defaultdict(lambda: defaultdict(int))
    for state, flavor, flavor_lines in sample_expected.need("mapped_lines").rows(
        "SELECT state, flavor, count(*) FROM mapped_lines WHERE scope = 'All' AND flavor <> ''"
        " GROUP BY state, flavor QUALIFY sum(count(*)) OVER (PARTITION BY state) >= 20"
    ):
        counts[state][flavor] = flavor_lines
    flavors = sorted(
        {flavor for flavor_counts in counts.values() for flavor in flavor_counts}
    )
    flavor_lines = np.array(
        [[counts[state][flavor] for flavor in flavors] for state in sorted(counts)]
    )
    profiles = flavor_lines / flavor_lines.sum(axis=1, keepdims=True)

    clustered = collect_sorted_rows(models.state_taste_clusters(spark, sample_dir))
    states, line_counts, clusters, distances = map(
        np.array, zip(*clustered, strict=True)
    )
    assert list(states) == sorted(counts) and list(line_counts) == list(
        flavor_lines.sum(axis=1)
    )
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(states)), clusters]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (
        collect_sorted_rows(models.state_taste_clusters(spark, sample_dir)) == clustered
    )


def test_few_distinct_flavor_profiles_get_one_cluster_each(spark):
    flavors_by_state = {
        "CA": ["lime"] * 20,
        "TX": ["lime"] * 30,
        "NY": ["lime", "plum"] * 10,
        "VT": ["plum"],
    }
    rows = [
        ("Amazon", state, flavor)
        for state, flavors in flavors_by_state.items()
        for flavor in flavors
    ]
    lines_df = create_df(spark, "platform string, state string, flavor string", rows)
    assert collect_sorted_rows(taste.cluster_states_by_flavor(lines_df)) == [
        ("CA", 20, 1, 0.0),
        ("NY", 20, 0, 0.0),
        ("TX", 30, 1, 0.0),
    ]

"""Check the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from stallbook.mart.tables import FACT_ORDER
from stallbook.operators.joins import look_up
from stallbook.operators.ordering import forward_fill
from stallbook.operators.sizing import broadcast_if_small
from stallbook.plans import analytics, audits, mart, reports
from stallbook.reports.selection import apply_report_filter
from stallbook.storage.store import Store
from tests.comparing import collect_sorted_rows


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def cluster_like(spark):
    """Return a session configured to plan small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session


@pytest.mark.parametrize(
    "job",
    [
        mart.product_expanded,
        reports.business_overview,
        reports.platform_pillars,
        reports.bundle_performance,
        reports.product_quadrant,
        analytics.daily_target_pacing,
        audits.sku_match_suggestions,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_use_only_equi_joins_and_no_python_udfs(spark, sample_dir, plan, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Arrow", plan(job(spark, sample_dir))
    )


def test_report_prunes_unused_columns(spark, sample_dir, plan):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan(reports.platform_pillars(spark, sample_dir))
    )
    scanned_cols = set(re.findall(r"(\w+):", " ".join(read_schemas)))
    assert "product_sales" in scanned_cols
    assert not scanned_cols & {
        "description",
        "order_state",
        "po_order_id",
        "master_sku",
    }


def test_lookup_tables_are_broadcast_only_within_size_limit(
    cluster_like, sample_dir, plan
):
    assert plan(mart.amazon_fact(cluster_like, sample_dir)).count("BuildRight") == 2
    large_df = broadcast_if_small(cluster_like.range(10**9))
    assert "Broadcast" not in plan(cluster_like.range(10**10).join(large_df, "id"))


def test_date_range_filter_prunes_month_partitions(spark, awkward_dir, tmp_path, plan):
    with Store(spark, str(tmp_path)).change() as txn:
        orders_df = txn.overwrite(FACT_ORDER, mart.fact_order(spark, awkward_dir))
    may_df = apply_report_filter(
        orders_df, first_day=date(2026, 5, 1), last_day=date(2026, 5, 31)
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2026-05.*month#\d+ <= 2026-05", plan(may_df)
    )


def test_lookup_against_aggregate_uses_skew_join(cluster_like, plan):
    skewed_df = cluster_like.range(0, 90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS payload"
    )
    joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan(joined_df)


def test_forward_fill_splits_large_group_across_partitions(cluster_like):
    df = cluster_like.range(1_000_000).selectExpr(
        "'one file' AS file", "id", "if(id % 400000 = 0, id, NULL) AS value"
    )
    filled_df = forward_fill(df, ["value"], ["file"], "id").filter(
        "value = id - id % 400000"
    )
    counts_df = (
        filled_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in collect_sorted_rows(counts_df)]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 300_000

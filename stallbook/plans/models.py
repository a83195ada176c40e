"""Jobs that fit models to historical sales and compare their predictions with actuals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.mart.graph import Mart
from stallbook.models import demand, month_end, refund_hazard, taste
from stallbook.plans.common import load_validated_inputs, open_store
from stallbook.storage.scratch import materialize


def sku_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2026, 6, 1)
) -> DataFrame:
    """Return forecast and actual units per product for the four weeks from `first_week`."""
    return demand.forecast_demand(
        Mart.read(spark, data_dir).product_expanded, first_week
    )


def month_end_forecast(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = (
        "2026-01",
        "2026-02",
        "2026-03",
        "2026-04",
        "2026-05",
        "2026-06",
    ),
) -> DataFrame:
    """Forecast each marketplace's monthly sales as of the 15th and compare them with the target."""
    mart = Mart.read(spark, data_dir)
    return month_end.forecast_month_end(mart.fact_order, mart.target_table, months)


def refund_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Fit and save a refund model on Amazon orders before `cutoff`, and score the later orders."""
    required_tables = ["amazon_settlement", "sku_master_sheet", "sku_mapping_sheet"]
    mart = Mart(load_validated_inputs(spark, data_dir, required_tables))
    features = materialize(
        refund_hazard.build_order_features(mart.amazon_transactions), "order-features"
    )
    store = open_store(spark, output_dir, "refund-model")
    with store.change() as transaction:
        transaction.overwrite(
            refund_hazard.REFUND_MODEL, refund_hazard.fit(features, before=cutoff)
        )
    return refund_hazard.score(
        features, store.read(refund_hazard.REFUND_MODEL), since=cutoff
    )


def state_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster states into four groups by the mix of flavors they buy."""
    return taste.cluster_states_by_flavor(Mart.read(spark, data_dir).product_expanded)

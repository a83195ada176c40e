"""Forecast month-end sales from month-to-date orders.

A few very large orders make month-to-date sales a noisy predictor, while the order count is
stable. The model therefore adds a second estimate of daily sales: the daily order rate, blended
from the current and previous months, times the median monthly average order value over the past
year. The remaining days are forecast at the mean of that estimate and the run rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.amounts import or_zero, ratio, total
from stallbook.functions.times import to_calendar_date, to_month_index
from stallbook.mart.tables import GMV
from stallbook.reports.overview import with_targets

_LAST_MONTH_WEIGHT = 0.25


def forecast_month_end(
    fact_order: DataFrame,
    targets: DataFrame,
    months: Sequence[str],
    known_days: int = 15,
) -> DataFrame:
    """Forecast GMV per platform and month after `known_days`, alongside run-rate and actual GMV."""
    month_window = Window.partitionBy("platform").orderBy(to_month_index("month"))
    days_in_month = F.dayofmonth(F.last_day(to_calendar_date("month")))
    elapsed_days = F.least(days_in_month, F.lit(known_days))
    run_rate = ratio("gmv_to_date", elapsed_days)

    current_order_rate = ratio("orders_to_date", elapsed_days)
    prev_order_rate = F.max(ratio("orders", days_in_month)).over(
        month_window.rangeBetween(-1, -1)
    )
    daily_orders = current_order_rate + _LAST_MONTH_WEIGHT * or_zero(
        prev_order_rate - current_order_rate
    )
    past_year_window = month_window.rangeBetween(-12, -1)
    median_aov = F.percentile(ratio("actual_gmv", "orders"), 0.5).over(past_year_window)
    order_based_daily_gmv = F.coalesce(daily_orders * median_aov, run_rate)
    remaining_gmv = (
        (days_in_month - elapsed_days) * (order_based_daily_gmv + run_rate) / 2
    )

    forecasts = (
        _aggregate_month_to_date(fact_order, months, known_days)
        .withColumn("forecast_gmv", F.col("gmv_to_date") + remaining_gmv)
        .filter(F.col("month").isin(*months))
    )
    return with_targets(forecasts, targets, ["platform", "month"]).select(
        "platform",
        "month",
        "gmv_to_date",
        "actual_gmv",
        "target_gmv",
        (run_rate * days_in_month).alias("run_rate_gmv"),
        "forecast_gmv",
        F.expr("if(target_gmv = 0, NULL, forecast_gmv >= target_gmv) AS on_course"),
    )


def _aggregate_month_to_date(
    fact_order: DataFrame, months: Sequence[str], known_days: int
) -> DataFrame:
    """Sum month-to-date and full-month GMV and orders per platform, zero-filling `months`."""
    is_within_cutoff = F.dayofmonth("order_date") <= known_days
    measures = {
        "gmv_to_date": total(F.when(is_within_cutoff, F.col(GMV))),
        "actual_gmv": total(GMV),
        "orders_to_date": F.count_if(is_within_cutoff),
        "orders": F.count("*"),
    }
    monthly_sales = (
        fact_order.filter("order_date IS NOT NULL")
        .groupBy("platform", F.col("month").alias("sold_in"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        monthly_sales.withColumn(
            "month", F.explode(F.array_union(F.array("sold_in"), F.lit(list(months))))
        )
        .groupBy("platform", "month")
        .agg(
            *(
                total(F.expr(f"if(month = sold_in, {name}, 0)")).alias(name)
                for name in measures
            )
        )
    )

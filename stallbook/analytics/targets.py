"""Sales time series: monthly target attainment, daily pacing and anomaly detection.

Orders are pre-aggregated per platform and day or month, so window sizes are bounded by the
number of calendar days regardless of order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, or_zero, ratio, total, sum_columns
from stallbook.functions.times import to_calendar_date, to_month_index, month_of
from stallbook.mart.tables import GMV
from stallbook.reports.overview import monthly_sales, with_targets


def compute_monthly_attainment(fact_order: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date target attainment and month-over-month growth.

    Returns one row per channel and month that has sales or a target.
    """
    monthly_df = (
        monthly_sales(fact_order)
        .unionByName(targets, allowMissingColumns=True)
        .filter("month IS NOT NULL")
        .groupBy("platform", "month")
        .agg(
            *sum_columns("gmv"),
            or_zero(F.sum("orders")).alias("orders"),
            *sum_columns("target_gmv")
        )
    )
    month_window = Window.partitionBy("platform").orderBy(to_month_index("month"))
    prev_month_gmv = F.sum("gmv").over(month_window.rangeBetween(-1, -1))
    ytd_window = Window.partitionBy(
        "platform", F.year(to_calendar_date("month"))
    ).orderBy("month")
    return monthly_df.withColumns(
        {
            "achievement": ratio("gmv", "target_gmv"),
            "growth": ratio(F.col("gmv") - prev_month_gmv, prev_month_gmv),
            "ytd_achievement": ratio(
                F.sum("gmv").over(ytd_window), F.sum("target_gmv").over(ytd_window)
            ),
        }
    )


def aggregate_daily_sales(fact_order: DataFrame) -> DataFrame:
    """Sum GMV per platform and `order_day`. Days without orders are omitted."""
    return (
        fact_order.filter("order_date IS NOT NULL")
        .groupBy("platform", to_calendar_date("order_date").alias("order_day"))
        .agg(total(GMV).alias("gmv"))
    )


def fill_missing_days(
    daily_sales: DataFrame, *, whole_months: bool = False
) -> DataFrame:
    """Zero-fill missing days in `aggregate_daily_sales` output.

    Fills the gaps between sales days or, with `whole_months`, all of each month that has sales.
    """
    day = F.col("order_day")
    period_cols = [F.trunc(day, "month")] if whole_months else []
    day_window = Window.partitionBy("platform", *period_cols).orderBy(day)
    start, end = (
        (F.trunc(day, "month"), F.last_day(day)) if whole_months else (day, day)
    )
    date_range = F.sequence(
        F.when(F.lag(day).over(day_window).isNull(), start).otherwise(day),
        F.coalesce(F.date_sub(F.lead(day).over(day_window), 1), end),
    )
    return (
        daily_sales.withColumn("covered", date_range)
        .withColumn("day", F.explode("covered"))
        .selectExpr(
            "platform", "day AS order_day", "if(day = order_day, gmv, 0) AS gmv"
        )
    )


def compute_daily_pacing(fact_order: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare month-to-date GMV with the prorated target for each day of months with orders."""
    mtd_window = Window.partitionBy("platform", "month").orderBy("order_day")
    daily_df = (
        fill_missing_days(aggregate_daily_sales(fact_order), whole_months=True)
        .withColumn("month", month_of("order_day"))
        .withColumn("gmv_to_date", to_amount(F.sum("gmv").over(mtd_window)))
    )
    prorated_target = F.expr(
        "double(target_gmv) * day(order_day) / day(last_day(order_day))"
    )
    return with_targets(daily_df, targets, ["platform", "month"]).select(
        "platform",
        "order_day",
        "gmv",
        "gmv_to_date",
        "target_gmv",
        ratio("gmv_to_date", prorated_target).alias("pace"),
        F.expr("target_gmv > 0 AND gmv_to_date >= target_gmv AS target_reached"),
    )


def flag_daily_anomalies(
    fact_order: DataFrame, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Flag days whose GMV is more than `z_threshold` standard deviations from the trailing mean."""
    day_window = Window.partitionBy("platform").orderBy("order_day")
    baseline_window = day_window.rowsBetween(-baseline_days, -1)

    def require_full_window(value: Column) -> Column:
        return F.when(F.count("*").over(baseline_window) == baseline_days, value)

    # Use decimal arithmetic until the last step so a constant series equals its baseline exactly.
    baseline_total = F.sum("gmv").over(baseline_window)
    window_size = F.lit(baseline_days)
    residual = ratio(F.col("gmv") * window_size - baseline_total, window_size)
    tolerance = F.col("deviation") * z_threshold
    return (
        fill_missing_days(aggregate_daily_sales(fact_order))
        .withColumns(
            {
                "gmv_7d": to_amount(F.sum("gmv").over(day_window.rowsBetween(-6, 0))),
                "baseline": require_full_window(ratio(baseline_total, window_size)),
                "deviation": require_full_window(
                    F.stddev_samp("gmv").over(baseline_window)
                ),
            }
        )
        .withColumn(
            "flag",
            F.when(residual > tolerance, "high")
            .when(-residual > tolerance, "low")
            .otherwise("normal"),
        )
    )

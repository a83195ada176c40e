"""Forecast weekly demand per product using exponential smoothing tuned on a holdout period.

A product's level is the weighted mean of its weekly units since its first sale, with weights of
`decay ** age`. Most products have intermittent demand, so a typical week falls below that mean and
the forecast is the level minus a `discount`. All products share one decay and one discount, chosen
by grid search to minimize absolute error on the last weeks of the history.

Forecasts therefore estimate a typical week rather than the mean. Summed over slow-moving products
they substantially underestimate total demand, so don't use their sum to plan total inventory.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, total
from stallbook.storage.scratch import materialize

_DECAY_RATES = (0.5, 0.7, 0.85, 0.95)
_DISCOUNTS = (0.0, 0.25, 0.5, 1.0)


def forecast_demand(
    expanded: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Forecast `horizon` weeks starting at `first_week` (a Monday), using only earlier sales.

    Each row also includes actual units and a naive baseline: the units sold in the last known week.
    """
    if first_week.weekday() != 0:
        raise ValueError(
            f"Weeks start on Monday, and {first_week} is a {first_week:%A}"
        )
    week = F.floor(F.datediff(F.col("order_date").cast("date"), F.lit(first_week)) / 7)
    weekly_units = materialize(
        expanded.groupBy("master_sku", week.alias("week")).agg(
            total("analysis_quantity").alias("units")
        ),
        "weekly-units",
    ).dropna()
    decay, discount = _tune_hyperparameters(weekly_units, horizon)
    return (
        _build_features_as_of(weekly_units, 0, horizon)
        .select("*", F.posexplode("coming_units").alias("ahead", "actual_units"))
        .select(
            "master_sku",
            F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"),
            "actual_units",
            F.greatest("last_units", F.lit(0)).alias("naive_units"),
            _forecast_column(decay, discount).alias("forecast_units"),
        )
    )


def _build_features_as_of(
    weekly_units: DataFrame, origin: int, horizon: int
) -> DataFrame:
    """Compute levels per decay and lag/lead units for each product sold before week `origin`."""
    week, units = F.col("week"), F.col("units")
    age = F.when(week < origin, origin - 1 - week)

    def smoothed_level(decay: float) -> Column:
        # Sum as decimals so that the result is deterministic regardless of row order.
        weighted_sum = total(to_amount(units * F.pow(decay, age)))
        return weighted_sum * (1 - decay) / (1 - F.pow(decay, F.max(age) + 1))

    def units_in_week(week_index: int) -> Column:
        return total(F.when(week == week_index, units))

    return (
        weekly_units.groupBy("master_sku")
        .agg(
            F.array(*map(smoothed_level, _DECAY_RATES)).alias("levels"),
            units_in_week(origin - 1).alias("last_units"),
            F.array(*map(units_in_week, range(origin, origin + horizon))).alias(
                "coming_units"
            ),
            F.count(age).alias("weeks_sold"),
        )
        .filter("weeks_sold > 0")
    )


def _forecast_column(decay: float, discount: float) -> Column:
    return F.greatest(F.get("levels", _DECAY_RATES.index(decay)) - discount, F.lit(0.0))


def _tune_hyperparameters(weekly_units: DataFrame, horizon: int) -> tuple[float, float]:
    param_grid = list(product(_DECAY_RATES, _DISCOUNTS))
    holdout = _build_features_as_of(weekly_units, -horizon, horizon).withColumn(
        "actual", F.explode("coming_units")
    )
    errors = holdout.select(
        *(
            total(to_amount(F.abs(_forecast_column(*params) - F.col("actual"))))
            for params in param_grid
        )
    ).first()
    return min(zip(errors, param_grid, strict=True))[1]

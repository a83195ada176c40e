"""Fixed-precision parsing, aggregation and allocation of monetary amounts and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.columns import ColumnOrName, as_column, reusable
from stallbook.functions.text import extract_and_convert, full_match_pattern

AMOUNT_TYPE = "decimal(28,6)"
ONE_CENT = Decimal("0.01")

_PLAIN_DECIMAL_PATTERN = r"^[+-]?\d{1,10}(?:\.\d*)?\z"
_NUMBER_PATTERN = full_match_pattern(r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)")
_ROUNDS_TO_ZERO, _TOO_LARGE = 1e-7, 1e10


def to_amount(value: ColumnOrName) -> Column:
    """Cast to `AMOUNT_TYPE`, rounding to six decimal places with ties away from zero."""
    return as_column(value).cast(AMOUNT_TYPE)


def _cast_numeric_string(digits: Column) -> Column:
    """Cast a numeric string to an amount, or return null if it is too large.

    The magnitude is checked as a double first: casting '1e-99999999' to decimal takes minutes.
    """
    magnitude = F.abs(digits.cast("double"))
    return F.when(magnitude < _ROUNDS_TO_ZERO, 0).when(
        magnitude < _TOO_LARGE, to_amount(digits)
    )


def _parse_with_fast_path(cell: ColumnOrName, cleaned: ColumnOrName) -> Column:
    """Cast plain decimal strings directly, evaluating `cleaned` only as a fallback."""
    fast_path = F.when(F.rlike(cell, F.lit(_PLAIN_DECIMAL_PATTERN)), to_amount(cell))
    return F.coalesce(
        fast_path, extract_and_convert(cleaned, _NUMBER_PATTERN, _cast_numeric_string)
    )


@reusable
def try_number(cell: ColumnOrName) -> Column:
    """Parse a number, returning null if it is invalid or its magnitude is 10^10 or more.

    Accepts ASCII digits with an optional sign, decimal point and exponent.
    """
    return _parse_with_fast_path(cell, cell)


@reusable
def try_money(cell: ColumnOrName) -> Column:
    """Like `try_number`, but ignore commas and currency symbols, and parse '(5)' as -5."""
    return _parse_with_fast_path(cell, F.translate(cell, "(),$¥￥", "-"))


@reusable
def money(cell: ColumnOrName) -> Column:
    """Parse a monetary amount, defaulting to 0 if it is invalid."""
    return or_zero(try_money(cell))


@reusable
def quantity(cell: ColumnOrName) -> Column:
    """Parse a quantity, defaulting to 1 if it is invalid, since the line still records a sale."""
    return F.coalesce(try_number(cell), F.lit(1))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


@reusable
def zero_small(value: ColumnOrName, threshold: Decimal = ONE_CENT) -> Column:
    """Replace nulls and magnitudes below `threshold` with 0. Other values are not rounded.

    `value` is evaluated twice, so compute an expensive expression in its own column first.
    """
    return or_zero(F.when(F.abs(value) >= threshold, as_column(value)))


@reusable
def total(value: ColumnOrName) -> Column:
    """Return the exact sum aggregate as an amount, or 0 if there are no non-null values."""
    return to_amount(or_zero(F.sum(value)))


def sum_columns(*columns: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


@reusable
def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles without rounding, returning null if the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


@reusable
def share_of(
    whole: ColumnOrName,
    weight: ColumnOrName,
    total_weight: ColumnOrName,
    parts: ColumnOrName,
) -> Column:
    """Allocate `whole` pro rata by weight, or evenly across `parts` if `total_weight` <= 0.

    Rounding remainders are not redistributed. Weights are scaled to integer millionths so that
    the product is exact and the share is rounded only once.
    """
    whole, parts = as_column(whole), as_column(parts)
    weighted_share = whole * _to_millionths(weight) / _to_millionths(total_weight)
    return (
        F.when(parts == 1, whole)
        .when(as_column(total_weight) > 0, to_amount(weighted_share))
        .otherwise(to_amount(whole / parts))
    )


def _to_millionths(value: ColumnOrName) -> Column:
    return (as_column(value) * 1_000_000).cast("decimal(28,0)")

"""Numeric parsing, safe division and monetary aggregates that do not depend on row order."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PADDED_NUMBER_PATTERN = (
    rf"^\p{{IsWhite_Space}}*+({_NUMBER_PATTERN})\p{{IsWhite_Space}}*+\z"
)
DECIMAL_NUMBER_PATTERN = rf"^{_NUMBER_PATTERN}\z"

_UNITS_PER_RUPEE = 10_000.0


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``12d``.
    """
    number = F.regexp_extract(text, _PADDED_NUMBER_PATTERN, 1).try_cast("double")
    # Map overflow to null: the cast yields infinity, and infinity times 0 is NaN.
    return F.nanvl(number + number * 0, F.lit(None))


def parse_exact(text: Column) -> Column:
    """Parse like ``parse_decimal``, but as ``decimal(38,18)`` to keep large integers exact."""
    return F.regexp_extract(text, _PADDED_NUMBER_PATTERN, 1).try_cast("decimal(38,18)")


def parse_float(text: Column) -> Column:
    """Parse like ``parse_decimal``, but also accept infinity literals."""
    infinity = F.when(text.rlike(r"(?i)^[+-]?inf(inity)?\z"), text.try_cast("double"))
    return F.coalesce(parse_decimal(text), infinity)


def parse_amount(text: Column, symbol: str) -> Column:
    """Parse a decimal number after removing ``symbol``, such as ``,`` or ``Rs.``."""
    return parse_decimal(F.replace(text, F.lit(symbol)))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for null input or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null for division by zero."""
    return F.try_divide(numerator * 100, denominator)


def money_sum(amount: Column, weight: Column | None = None) -> Column:
    """Return the exact sum of amounts, each optionally multiplied by ``weight``.

    Floating-point error depends on row order, which can flip a threshold check such as "above
    5000". Amounts are scaled to whole ten-thousandths, which sum exactly up to about 9e11 rupees
    at the speed of plain doubles. Remainders are summed separately, so nothing is rounded away,
    and larger totals lose precision gradually instead of overflowing. Results can be re-aggregated.
    """
    units, remainder = _split_amount(amount)
    if weight is not None:
        units = units * weight
        remainder = remainder * weight
    return F.sum(units) / _UNITS_PER_RUPEE + F.sum(remainder)


def running_money_sum(amount: Column, window: WindowSpec) -> Column:
    """Compute ``money_sum`` over a window."""
    units, remainder = _split_amount(amount)
    return F.sum(units).over(window) / _UNITS_PER_RUPEE + F.sum(remainder).over(window)


def money_share(total: Column, count: Column) -> Column:
    """Return ``total / count``, rounding only once so equal quotients give identical doubles."""
    units, remainder = _split_amount(total)
    return F.try_divide(units, count * _UNITS_PER_RUPEE) + F.try_divide(
        remainder, count
    )


def money_mean(amount: Column) -> Column:
    """Return the exact mean of the non-null amounts."""
    return money_share(money_sum(amount), F.count(amount))


def _split_amount(amount: Column) -> tuple[Column, Column]:
    units = F.rint(amount * _UNITS_PER_RUPEE)
    return units, F.nanvl(amount - units / _UNITS_PER_RUPEE, F.lit(0.0))

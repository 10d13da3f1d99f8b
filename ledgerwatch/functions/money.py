"""Exact money arithmetic. Uses integer cents because decimal division loses precision."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.schema import MONEY, MONEY_TOTAL

Amount = Decimal | int

CENT = Decimal("0.01")
MAX_AMOUNT = Decimal("9999999999.99")

_INTEGER_DECIMAL_TYPE = "decimal(30,0)"


def cents(amount: Column) -> Column:
    """Convert an amount to cents. Use `total_to_cents` for totals, which can overflow a bigint."""
    return (amount * 100).cast("bigint")


def from_cents(amount_cents: Column) -> Column:
    """Convert cents to a decimal amount."""
    return (amount_cents * CENT).cast(MONEY)


def total_to_cents(total_amount: Column) -> Column:
    """Convert a sum of amounts to cents."""
    return (total_amount * 100).cast("decimal(24,0)")


def total(amount: Column | str) -> Column:
    """Sum amounts, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount))


def coalesce_zero(total_amount: Column | str) -> Column:
    """Replace a null total with 0 and cast to `MONEY_TOTAL`."""
    return F.coalesce(total_amount, F.lit(0)).cast(MONEY_TOTAL)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact floor of an integer divided by a positive integer."""
    return ((dividend - F.pmod(dividend, divisor)) / divisor).cast(
        _INTEGER_DECIMAL_TYPE
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator for integer columns, to 2 decimal places.

    The exact quotient is rounded once, half away from zero. Returns null when `denominator` is 0.
    """
    dividend, divisor = (
        F.abs(col).cast("decimal(24,0)") for col in (numerator, denominator)
    )
    basis_points = floor_divide(dividend * 20_000 + divisor, divisor * 2)
    signed_pct = basis_points * F.when(
        (numerator < 0) == (denominator < 0), CENT
    ).otherwise(-CENT)
    return F.when(denominator != 0, signed_pct).cast(MONEY_TOTAL)

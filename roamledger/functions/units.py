"""Unit conversions for prices and volumes. The base units are minutes, messages and KB."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, try_divide, try_element_at

from roamledger.domain import QUOTED_SIZES, UNITS, Unit


def _unit_map_sql(to_literal: Callable[[Unit], str]) -> str:
    entries = ", ".join(f"'{name}', {to_literal(unit)}" for name, unit in UNITS.items())
    return f"map({entries})"


UNIT_FAMILIES_SQL = _unit_map_sql(lambda unit: f"'{unit.quoted_per}'")
_SIZES_SQL = _unit_map_sql(lambda unit: f"{unit.size!r}D")
_PER_QUOTED_UNIT_SQL = _unit_map_sql(
    lambda unit: f"{QUOTED_SIZES[unit.quoted_per] / unit.size!r}D"
)


def unit_size(unit: Column) -> Column:
    """Return the size of ``unit`` in base units, or null for an unknown unit."""
    return try_element_at(expr(_SIZES_SQL), unit)


def quoted_unit(unit: Column) -> Column:
    """Return the unit that price lists use for the family of ``unit``: minute, sms or MB."""
    return try_element_at(expr(UNIT_FAMILIES_SQL), unit)


def base_price(terms: Column, prefix: str = "") -> Column:
    """Compute the price per base unit from a struct's rate, rate_unit and rate_type; null if they are invalid."""
    unit_price = try_divide(terms[f"{prefix}rate"], terms[f"{prefix}rate_unit"])
    return unit_price / unit_size(terms[f"{prefix}rate_type"])


def quoted_price(terms: Column) -> Column:
    """Compute the price per minute, message or MB from a struct's rate, rate_unit and rate_type."""
    factor = try_element_at(expr(_PER_QUOTED_UNIT_SQL), terms["rate_type"])
    return try_divide(terms["rate"], terms["rate_unit"]) * factor


def round_volume(volume: Column) -> Column:
    """Round a volume to four decimals so that floating-point summation order cannot push it across a threshold."""
    return F.round(volume, 4)


def round_up_to_step(volume: Column, step: Column) -> Column:
    """Round ``volume`` up to a multiple of ``step``, with a small tolerance for floating-point error."""
    steps = try_divide(volume - 0.00001, step)
    # ceil() returns a bigint, which would turn NaN into 0.
    rounded = rint(steps)
    return (rounded + (rounded < steps).cast("double")) * step


def is_finite_positive(value: Column) -> Column:
    """Check that a value is positive and finite. False for zero, negatives, infinity and NaN."""
    return (value > 0) & (value < float("inf"))

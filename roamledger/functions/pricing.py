"""Pricing expressions for a single deal entry. Results are null if a required unit or price is invalid."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from roamledger.functions.units import (
    base_price,
    round_volume,
    unit_size,
    round_up_to_step,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Also works inside higher-order array functions."""
    return transform(array(value), func)[0]


def total(values: Column) -> Column:
    """Sum an array. Returns 0 if it is empty and null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def compute_tier_results(tariff: Column, volume: Column) -> Column:
    """Allocate a volume across tariff tiers, returning a struct of ``tier_achieved``, ``tier_volumes`` and ``charge``.

    Returns null if any threshold has an unknown unit. With ``back_to_first``, the entire volume is priced at the
    highest tier reached; otherwise, each tier's volume is priced at that tier's rate.
    """
    tiers = tariff["tiers"]

    def get_lower_bound(tier: Column) -> Column:
        threshold = round_volume(tier["threshold"] * unit_size(tier["threshold_type"]))
        return when(tier["threshold_type"].isNull(), 0.0).otherwise(threshold)

    def allocate_volume(bounds: Column) -> Column:
        def allocate(bound: Column, tier_idx: Column) -> Column:
            upper_bound = array_min(F.slice(bounds, tier_idx + 2, size(bounds)))
            return greatest(least(volume, upper_bound) - bound, lit(0.0))

        reached = transform(
            bounds,
            lambda bound, idx: when((volume > 0) & (bound <= volume), idx).otherwise(
                -1
            ),
        )
        alloc = struct(
            array_max(reached).alias("tier_achieved"),
            transform(bounds, allocate).alias("tier_volumes"),
        )
        return when(forall(bounds, isnotnull), alloc)

    def add_charge(alloc: Column) -> Column:
        tier_charges = zip_with(
            alloc["tier_volumes"],
            tiers,
            lambda vol, tier: when(vol > 0, vol * base_price(tier)).otherwise(0.0),
        )
        charge = (
            when(alloc["tier_achieved"] == -1, 0.0)
            .when(
                tariff["back_to_first"],
                volume * base_price(get(tiers, alloc["tier_achieved"])),
            )
            .otherwise(total(tier_charges))
        )
        return alloc.withField("charge", charge)

    return bind_once(
        bind_once(transform(tiers, get_lower_bound), allocate_volume), add_charge
    )


def service_price(commitment: Column, service: Column) -> Column:
    """Return the base price from a commitment's first rate for ``service``. VoLTE falls back to the first data rate."""
    rates = commitment["service_rates"]

    def find_first_rate(service_name: Column) -> Column:
        return get(
            rates, array_position(rates["service"], service_name).cast("int") - 1
        )

    return base_price(
        coalesce(
            find_first_rate(service),
            when(service == "volte", find_first_rate(lit("data"))),
        )
    )


def volume_in_committed_unit(commitment: Column, volume: Column) -> Column:
    """Convert a volume from base units to the unit of a volume commitment."""
    return volume / unit_size(commitment["volume_type"])


def volume_shortfall_charge(commitment: Column, volume: Column) -> Column:
    """Compute the charge for the shortfall against a volume commitment."""
    shortfall = commitment["volume"] * unit_size(commitment["volume_type"]) - volume
    is_met = volume_in_committed_unit(commitment, volume) >= commitment["volume"]
    return when(is_met, 0.0).otherwise(
        shortfall * base_price(get(commitment["service_rates"], 0))
    )


def chargeable_volume(default_tariff: Column, volume: Column) -> Column:
    """Round a volume up to the default tariff's billing increment."""
    increment = default_tariff["charge_unit"] * unit_size(default_tariff["charge_type"])
    return round_up_to_step(volume, when(default_tariff["charge_unit"] > 0, increment))

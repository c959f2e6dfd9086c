"""Enrich the inbound entries of deal documents with attainment results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, transform, when, zip_with

from roamledger.functions import pricing
from roamledger.functions.units import base_price, round_volume
from roamledger.operators.entry_totals import (
    compute_commitment_amount,
    get_entry_volume,
    with_totals,
)

_ENTRY_ID_BY_KIND = {
    "'iot'": "service_uuid",
    "'commitment'": "commitment_uuid",
    "'tap'": "tap_uuid",
}


def _with_fields(struct_col: Column, **fields: Column) -> Column:
    for name, value in fields.items():
        struct_col = struct_col.withField(name, value)
    return struct_col


def _enrich_tariff(tariff: Column, volume: Column) -> Column:
    def with_results(results: Column) -> Column:
        def enrich_tier(tier: Column, tier_no: Column) -> Column:
            is_achieved = tier_no == results["tier_achieved"]
            return _with_fields(
                tier,
                tier_achieved=is_achieved,
                tier_achieved_volume=results["tier_volumes"][tier_no],
            )

        return _with_fields(
            tariff,
            tiers=transform(tariff["tiers"], enrich_tier),
            volume_achieved=when(results.isNotNull(), volume),
            tier_achieved=results["tier_achieved"],
            charge=results["charge"],
        )

    return pricing.bind_once(pricing.compute_tier_results(tariff, volume), with_results)


def _enrich_commitment(commitment: Column) -> Column:
    kind = commitment["commitment_type"]
    used_volume = round_volume(get_entry_volume(commitment, "commitment"))
    amount = when(
        kind == "financial", compute_commitment_amount(commitment, "commitment")
    )
    volume = when(
        kind == "volume", pricing.volume_in_committed_unit(commitment, used_volume)
    )
    is_met = coalesce(amount >= commitment["amount"], volume >= commitment["volume"])
    return _with_fields(
        commitment, amount_achieved=amount, volume_achieved=volume, met=is_met
    )


def _enrich_default_tariff(tariff: Column, volume: Column) -> Column:
    chargeable = pricing.chargeable_volume(tariff, volume)
    return _with_fields(
        tariff,
        volume_achieved=volume,
        chargeable=chargeable,
        paid=chargeable * base_price(tariff),
    )


def enrich_deals(deals: DataFrame, monthly: DataFrame) -> DataFrame:
    """Add ``attainment`` results to each deal's inbound entries and tiers, preserving all existing fields."""
    tariffs = col("inbound.iot_rates")
    default_tariffs = col("inbound.tap_rates")
    negotiated_volumes = transform(
        tariffs, lambda tariff: round_volume(get_entry_volume(tariff, "iot"))
    )
    default_volumes = transform(
        default_tariffs, lambda tariff: get_entry_volume(tariff, "tap")
    )
    inbound = _with_fields(
        col("inbound"),
        iot_rates=zip_with(tariffs, negotiated_volumes, _enrich_tariff),
        commitments=transform("inbound.commitments", _enrich_commitment),
        tap_rates=zip_with(default_tariffs, default_volumes, _enrich_default_tariff),
    )
    return (
        with_totals(deals, monthly, _ENTRY_ID_BY_KIND)
        .withColumn("inbound", inbound)
        .drop("totals")
    )


def flatten_entry_results(enriched_deals: DataFrame) -> DataFrame:
    """Flatten the results in enriched deals to one row per inbound entry."""
    columns = (
        "kind",
        "entry_no",
        "entry_uuid",
        "achieved",
        "tier_achieved",
        "met",
        "chargeable",
        "paid",
    )

    def project_entries(array_field: str, *passthrough: str, **exprs: str) -> str:
        exprs |= {"entry_no": "entry_no", "entry_uuid": "entry.uuid"} | {
            name: f"entry.{name}" for name in passthrough
        }
        fields = ", ".join(f"'{name}', {exprs.get(name, 'NULL')}" for name in columns)
        return f"transform(inbound.{array_field}, (entry, entry_no) -> named_struct({fields}))"

    volume = "entry.volume_achieved"
    amount = "entry.amount_achieved"
    entry_arrays = (
        project_entries("iot_rates", "tier_achieved", kind="'iot'", achieved=volume),
        project_entries(
            "commitments",
            "met",
            kind="entry.commitment_type",
            achieved=f"coalesce({amount}, {volume})",
        ),
        project_entries(
            "tap_rates", "chargeable", "paid", kind="'tap'", achieved=volume
        ),
    )
    return enriched_deals.selectExpr(
        "contract_uuid", f"inline(concat({', '.join(entry_arrays)}))"
    )

"""Tier attainment, commitment attainment and default charges for stored traffic under each deal's inbound terms.

``usage`` is the monthly table with a ``row_count`` of 1 on each row. It is aggregated per deal entry before being
joined to the deals, so high-traffic contracts do not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, min_by, struct

from roamledger.domain import ENTRY_LISTS
from roamledger.functions import pricing
from roamledger.functions.months import first_month_from, count_month_starts
from roamledger.functions.units import base_price, round_volume, unit_size
from roamledger.operators.monthly import by_month
from roamledger.operators.rating import rate_totals
from roamledger.scaling import with_column_evaluated_once

ENTRY_KEY = ("contract_uuid", "entry_no")

# The monthly table's foreign key column for each entry type.
_USAGE_ID_COLUMNS = {
    "iot": "service_uuid",
    "commitment": "commitment_uuid",
    "tap": "tap_uuid",
}


def explode_inbound_entries(deals: DataFrame, entry_type: str) -> DataFrame:
    """Return one row per inbound ``entry`` of the given type, with its position, usage join key and deal columns."""
    return deals.selectExpr(
        "contract_uuid",
        "start_period",
        "end_period",
        "inbound.currency_code",
        "inbound.tap_rate_currency_code",
        f"posexplode(inbound.{ENTRY_LISTS[entry_type]}) AS (entry_no, entry)",
    ).withColumn(_USAGE_ID_COLUMNS[entry_type], col("entry.uuid"))


def get_volume_commitments(deals: DataFrame) -> DataFrame:
    """Return the inbound volume commitments with their ``target`` in base units (null if the unit is unknown)."""
    commitments = explode_inbound_entries(deals, "commitment").filter(
        "entry.commitment_type = 'volume'"
    )
    return commitments.withColumn(
        "target", col("entry.volume") * unit_size(col("entry.volume_type"))
    )


def _aggregate_usage(usage: DataFrame, *group_columns: str) -> DataFrame:
    return usage.groupBy(*group_columns).agg(
        F.sum("volume").alias("volume"), F.sum("row_count").alias("row_count")
    )


def _with_volume(entries: DataFrame, usage: DataFrame, entry_type: str) -> DataFrame:
    join_keys = ["contract_uuid", _USAGE_ID_COLUMNS[entry_type]]
    totals = usage.groupBy(*join_keys).agg(F.sum("volume").alias("volume"))
    return entries.join(totals, join_keys, "left").withColumn(
        "volume", coalesce("volume", lit(0.0))
    )


def compute_tariff_volumes(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each inbound tariff with its ``volume_achieved``."""
    return _with_volume(explode_inbound_entries(deals, "iot"), usage, "iot").withColumn(
        "volume_achieved", round_volume(col("volume"))
    )


def price_tiers(tariffs: DataFrame) -> DataFrame:
    """Add the fields returned by ``compute_tier_results`` for each tariff's ``volume_achieved``."""
    results = pricing.compute_tier_results(col("entry"), col("volume_achieved"))
    return with_column_evaluated_once(tariffs, "results", results).select(
        *tariffs.columns, "results.*"
    )


def compute_tier_attainment(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Return one row per tier, with the tariff's total volume, the tier reached and the volume within this tier."""
    return (
        price_tiers(compute_tariff_volumes(deals, usage))
        .selectExpr("*", "posexplode(tier_volumes) AS (tier_no, tier_volume)")
        .select(
            *ENTRY_KEY, "tier_no", "volume_achieved", "tier_achieved", "tier_volume"
        )
    )


def compute_tiered_charges(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Return one row per tariff, with the charge for its volume."""
    return (
        price_tiers(compute_tariff_volumes(deals, usage))
        .filter("tier_achieved IS NOT NULL")
        .select(
            *ENTRY_KEY,
            "entry.service",
            "currency_code",
            "volume_achieved",
            "tier_achieved",
            "charge",
        )
    )


def compute_financial_attainment(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Price each financial commitment's traffic at the commitment's own rates and flag whether it is met."""
    join_keys = ["contract_uuid", "commitment_uuid"]
    totals = _aggregate_usage(usage, *join_keys, "service_type")
    return (
        explode_inbound_entries(deals, "commitment")
        .filter("entry.commitment_type = 'financial'")
        .join(totals, join_keys, "left")
        .withColumn("price", pricing.service_price(col("entry"), col("service_type")))
        .groupBy(*ENTRY_KEY, "entry.amount")
        .agg(
            expr("coalesce(sum(volume * price), 0) AS amount_achieved"),
            expr("coalesce(sum(IF(price IS NULL, row_count, 0)), 0) AS unpriced_rows"),
        )
        .withColumn("met", expr("amount_achieved >= amount"))
    )


def compute_volume_attainment(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Compare each volume commitment with its traffic, in the committed unit, and compute any shortfall charge."""
    return (
        _with_volume(get_volume_commitments(deals), usage, "commitment")
        .withColumn("volume", round_volume(col("volume")))
        .withColumn(
            "volume_achieved",
            pricing.volume_in_committed_unit(col("entry"), col("volume")),
        )
        .withColumn("met", expr("volume_achieved >= entry.volume"))
        .withColumn(
            "shortfall_charge",
            pricing.volume_shortfall_charge(col("entry"), col("volume")),
        )
        .withColumn("committed_volume", col("entry.volume"))
        .select(
            *ENTRY_KEY,
            "committed_volume",
            "entry.volume_type",
            "volume_achieved",
            "met",
            "shortfall_charge",
        )
    )


def compute_tap_charges(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each default tariff's volume, its chargeable volume in whole billing increments, and the amount paid."""
    return (
        _with_volume(explode_inbound_entries(deals, "tap"), usage, "tap")
        .withColumn(
            "chargeable", pricing.chargeable_volume(col("entry"), col("volume"))
        )
        .withColumn("paid", col("chargeable") * base_price(col("entry")))
        .selectExpr(
            *ENTRY_KEY,
            "tap_rate_currency_code AS currency_code",
            "volume",
            "chargeable",
            "paid",
        )
    )


def find_tier_crossings(deals: DataFrame, monthly: DataFrame) -> DataFrame:
    """For each tier with a threshold, find the first month in which the tariff's cumulative volume reached it."""
    join_keys = ["contract_uuid", "service_uuid"]
    # The collected history is bounded, with one item per calendar month for each tariff.
    histories = (
        by_month(monthly)
        .groupBy(*join_keys, "usage_month")
        .agg(F.sum("volume").alias("volume"))
        .withColumn(
            "total",
            round_volume(
                F.sum("volume").over(
                    Window.partitionBy(*join_keys).orderBy("usage_month")
                )
            ),
        )
        .groupBy(*join_keys)
        .agg(collect_list(struct("usage_month", "total")).alias("history"))
    )
    return (
        explode_inbound_entries(deals, "iot")
        .join(histories, join_keys, "left")
        .selectExpr(*ENTRY_KEY, "history", "posexplode(entry.tiers) AS (tier_no, tier)")
        .withColumn(
            "bound",
            round_volume(col("tier.threshold") * unit_size(col("tier.threshold_type"))),
        )
        .filter("tier.threshold > 0 AND bound IS NOT NULL")
        .withColumn(
            "crossing",
            expr("array_min(filter(history, month -> month.total >= bound))"),
        )
        .selectExpr(
            *ENTRY_KEY,
            "tier_no",
            "crossing.usage_month AS crossed_month",
            "crossing.total AS running_volume",
        )
    )


def compute_burn_up(deals: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return the monthly volume, running total and pro rata target for each volume commitment and deal month."""
    join_keys = ["contract_uuid", "commitment_uuid", "usage_month"]
    totals = (
        by_month(monthly).groupBy(*join_keys).agg(F.sum("volume").alias("month_volume"))
    )
    cumulative_window = Window.partitionBy(*ENTRY_KEY).orderBy("usage_month")
    return (
        get_volume_commitments(deals)
        .withColumns(
            {
                "first_month": first_month_from(col("start_period")),
                "months": count_month_starts(col("start_period"), col("end_period")),
            }
        )
        .filter("months > 0")
        .selectExpr("*", "explode(sequence(1, months)) AS month_no")
        .withColumn("usage_month", expr("add_months(first_month, month_no - 1)"))
        .join(totals, join_keys, "left")
        .withColumn("month_volume", coalesce("month_volume", lit(0.0)))
        .select(
            *ENTRY_KEY,
            "usage_month",
            "month_volume",
            F.sum("month_volume").over(cumulative_window).alias("running_volume"),
            expr("target * month_no / months AS pace_volume"),
        )
    )


def _get_default_prices(deals: DataFrame) -> DataFrame:
    """Return the ``default_price`` of each default tariff, keeping the first entry for duplicate uuids."""
    return (
        explode_inbound_entries(deals, "tap")
        .groupBy("contract_uuid", "tap_uuid", "tap_rate_currency_code")
        .agg(min_by(base_price(col("entry")), "entry_no").alias("default_price"))
    )


def compute_discount_savings(deals: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute each contract's negotiated charge, default charge and saving, for traffic that has both prices."""
    same_currency_deals = deals.filter(
        "inbound.currency_code = inbound.tap_rate_currency_code"
    )
    totals = _aggregate_usage(usage, "contract_uuid", "service_uuid", "tap_uuid")
    negotiated_prices = (
        price_tiers(compute_tariff_volumes(same_currency_deals, usage))
        .groupBy("contract_uuid", "service_uuid", "currency_code")
        .agg(
            expr(
                "min_by(IF(volume_achieved > 0, charge / volume_achieved, NULL), entry_no) AS negotiated_price"
            )
        )
    )
    return (
        totals.join(negotiated_prices, ["contract_uuid", "service_uuid"])
        .join(_get_default_prices(same_currency_deals), ["contract_uuid", "tap_uuid"])
        .filter("negotiated_price IS NOT NULL AND default_price IS NOT NULL")
        .groupBy("contract_uuid", "currency_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(volume * negotiated_price) AS negotiated_charge"),
            expr("sum(volume * default_price) AS default_charge"),
        )
        .withColumn("saving", expr("default_charge - negotiated_charge"))
    )


def compute_default_tariff_overcharges(deals: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the charges claimed by visited networks with the expected charge, per default tariff and month.

    Only claims in the tariff's currency are compared. Charged volumes are already in whole billing increments.
    """
    tariff_keys = ["contract_uuid", "tap_uuid"]
    claim_keys = ["usage_month", "currency_code"]
    measures = {"volume": "volume_charged", "claimed_charge": "charge_excluding_tax"}
    return (
        rate_totals(lines, deals, "file_type = 'visiting'", *claim_keys, **measures)
        .groupBy(*tariff_keys, *claim_keys)
        .agg(*(F.sum(name).alias(name) for name in ("line_count", *measures)))
        .join(_get_default_prices(deals), tariff_keys)
        .filter("currency_code = tap_rate_currency_code AND default_price IS NOT NULL")
        .selectExpr(
            *tariff_keys,
            *claim_keys,
            "line_count",
            *measures,
            "volume * default_price AS tariff_charge",
        )
        .withColumn("overcharge", expr("claimed_charge - tariff_charge"))
    )

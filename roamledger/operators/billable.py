"""Compute deduplicated billable traffic and settlement items for each contract."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    bool_or,
    col,
    concat,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    struct,
    transform,
    when,
)

from roamledger.domain import LINE_PAIR_COLUMNS, PAIR_COLUMNS, VIEWER_SIDES
from roamledger.functions import pricing
from roamledger.functions.units import base_price, round_volume
from roamledger.operators.deal_lookup import (
    FILE_PAIR_KEY,
    covered_pairs,
    get_file_pairs,
)
from roamledger.operators.entry_totals import (
    compute_commitment_amount,
    get_entry_volume,
    with_totals,
)
from roamledger.operators.lines import HAS_PAIR, validate_lines
from roamledger.operators.monthly import ENTRY_IDS, by_month
from roamledger.operators.rating import TRAFFIC_KIND, rate, reverse_deal_direction
from roamledger.operators.repeats import deduplicate_lines
from roamledger.scaling import with_bloom_filter_flag, skew_join
from roamledger.session import checkpointed

_TRAFFIC_KEY = ("usage_month", *PAIR_COLUMNS, "service_type")
_RATED_TRAFFIC_KEY = ("contract_uuid", *_TRAFFIC_KEY, *ENTRY_IDS)


def select_billable_stored_rows(monthly: DataFrame, registry: DataFrame) -> DataFrame:
    """Bill the latest file's stored row for each month, network pair and service, and mark the rest as excluded.

    Rows with a unique key need no comparison or aggregation, so only their narrow key is shuffled here.
    """
    stored_rows = by_month(monthly)
    duplicate_keys = (
        stored_rows.groupBy(*_TRAFFIC_KEY)
        .count()
        .filter("count > 1")
        .select(*_TRAFFIC_KEY)
    )
    flagged = with_bloom_filter_flag(stored_rows, duplicate_keys, "may_have_rival")
    possible_duplicates = flagged.filter("may_have_rival")
    unique_rows = flagged.filter("NOT may_have_rival").withColumn(
        "billed_uuid", col("monthly_uuid")
    )

    latest_first = "struct(uploaded_at IS NULL, -unix_micros(uploaded_at), file_uuid, monthly_uuid)"
    latest_per_key = (
        skew_join(
            possible_duplicates,
            registry.select("file_uuid", "uploaded_at"),
            ["file_uuid"],
        )
        .groupBy(*_TRAFFIC_KEY)
        .agg(expr(f"min({latest_first}).monthly_uuid AS billed_uuid"))
    )
    volume_columns = {
        "billed_volume": expr("IF(monthly_uuid = billed_uuid, volume, 0)"),
        "excluded_volume": expr("IF(monthly_uuid = billed_uuid, 0, volume)"),
    }
    return (
        skew_join(possible_duplicates, latest_per_key, _TRAFFIC_KEY)
        .groupBy(*_RATED_TRAFFIC_KEY)
        .agg(*(F.sum(volume).alias(name) for name, volume in volume_columns.items()))
        .union(
            unique_rows.withColumns(volume_columns).select(
                *_RATED_TRAFFIC_KEY, *volume_columns
            )
        )
    )


def _prefilter_covered_lines(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Prefilter lines to the network pairs covered by a deal, using a Bloom filter to avoid shuffling them.

    Rating drops any false positives. All lines of a pair are kept or dropped together, because even quarantined
    and out-of-period lines affect which deal is selected for a file.
    """
    deal_pairs = covered_pairs(deals, LINE_PAIR_COLUMNS).select(*LINE_PAIR_COLUMNS)
    return (
        with_bloom_filter_flag(lines, deal_pairs, "may_have_deal")
        .filter("may_have_deal")
        .drop("may_have_deal")
    )


def aggregate_reported_lines(lines: DataFrame, *extra_measures: str) -> DataFrame:
    """Deduplicate lines, aggregate to the grain needed for rating, and checkpoint. Quarantined rows have a ``reason``."""
    group_keys = (*FILE_PAIR_KEY, *TRAFFIC_KIND, "usage_month", "file_type", "reason")
    measures = ("volume_charged", *extra_measures)
    deduplicated = deduplicate_lines(
        validate_lines(lines.filter(HAS_PAIR)), *group_keys, *measures
    )
    return checkpointed(
        deduplicated.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    )


def rate_reports(reported_totals: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the valid rows from ``aggregate_reported_lines`` covered by a deal's inbound side, with the matched IDs."""
    return rate(
        reported_totals.filter("reason IS NULL"), get_file_pairs(reported_totals), deals
    ).filter("contract_uuid IS NOT NULL")


def select_billable_reports(rated_reports: DataFrame) -> DataFrame:
    """Bill the home network's rows from ``rate_reports``, falling back to the visited network's where there are none."""
    totals_by_side = (
        rated_reports.withColumnsRenamed(dict(zip(LINE_PAIR_COLUMNS, PAIR_COLUMNS)))
        .fillna({"service_type": ""})
        .groupBy(*_RATED_TRAFFIC_KEY, "file_type")
        .agg(F.sum("volume_charged").alias("volume"))
    )
    # Window partitions stay small: a few rows per deal covering the pair, regardless of the number of files.
    has_home_report = bool_or(col("file_type") == "home").over(
        Window.partitionBy(*_TRAFFIC_KEY)
    )
    return (
        totals_by_side.withColumn(
            "billed",
            col("file_type") == when(has_home_report, "home").otherwise("visiting"),
        )
        .groupBy(*_RATED_TRAFFIC_KEY)
        .agg(
            expr("sum(IF(billed, volume, 0)) AS billed_volume"),
            expr("sum(IF(billed, 0, volume)) AS excluded_volume"),
        )
    )


def with_terms(deals: DataFrame, inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Union inbound and outbound billed traffic for known contracts and add the applicable pricing ``terms``."""
    traffic = inbound.selectExpr("*", "'inbound' AS direction").union(
        outbound.selectExpr("*", "'outbound'")
    )
    stack_args = ", ".join(
        f"'{side}', {side}.iot_rates.uuid, {side}.tap_rates.uuid"
        for side in VIEWER_SIDES
    )
    deal_tariffs = deals.selectExpr(
        "contract_uuid",
        f"stack(2, {stack_args}) AS (direction, tariffs, default_tariffs)",
    )
    terms_sql = """CASE
        WHEN array_contains(tariffs, service_uuid) THEN 'negotiated'
        WHEN array_contains(default_tariffs, tap_uuid) THEN 'standard'
        ELSE 'none'
    END"""
    return skew_join(
        traffic.filter("contract_uuid IS NOT NULL"),
        deal_tariffs,
        ["contract_uuid", "direction"],
        "inner",
    ).select(
        *("contract_uuid", "direction", *_TRAFFIC_KEY, *ENTRY_IDS),
        expr(terms_sql).alias("terms"),
        *(
            round_volume(col(name)).alias(name)
            for name in ("billed_volume", "excluded_volume")
        ),
    )


def billable_traffic(
    deals: DataFrame, monthly: DataFrame, lines: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return billable traffic per contract: inbound from stored rows, and outbound (not stored) from usage lines."""
    reversed_deals = reverse_deal_direction(deals)
    reported_totals = aggregate_reported_lines(
        _prefilter_covered_lines(lines, reversed_deals)
    )
    outbound = select_billable_reports(rate_reports(reported_totals, reversed_deals))
    return with_terms(deals, select_billable_stored_rows(monthly, registry), outbound)


def _directional_kind(direction: Column, kind: str) -> Column:
    return concat(direction, lit(f" {kind}"))


def _entry_volume(
    entry: Column, kind: str, direction_column: str = "direction"
) -> Column:
    return round_volume(
        get_entry_volume(entry, _directional_kind(col(direction_column), kind))
    )


def _is_first_occurrence(entries: Column, entry: Column, entry_no: Column) -> Column:
    return array_position(entries["uuid"], entry["uuid"]) == entry_no + 1


def _zero_if_no_volume(volume: Column, charge: Column) -> Column:
    return when(volume == 0, 0.0).otherwise(charge)


def _item(
    volume: Column, charge: Column, balanced_volume: Column | float = 0.0
) -> Column:
    return struct(
        volume.alias("volume"),
        lit(balanced_volume).alias("balanced_volume"),
        charge.alias("charge"),
    )


def _tariff_item(tariff: Column, volume: Column) -> Column:
    opposite_tariffs = col("opposite_tariffs")

    def is_offsetting_tariff(other: Column, entry_no: Column) -> Column:
        same_traffic_kind = (other["service"] == tariff["service"]) & (
            other["destination"] == tariff["destination"]
        )
        return (
            same_traffic_kind
            & (other["model_type"] == "balanced")
            & _is_first_occurrence(opposite_tariffs, other, entry_no)
        )

    def build_item(balanced_volume: Column) -> Column:
        excess_volume = round_volume(volume - balanced_volume)
        balanced_charge = _zero_if_no_volume(
            balanced_volume, balanced_volume * base_price(tariff, "balanced_")
        )
        return _item(
            volume,
            balanced_charge
            + _zero_if_no_volume(
                excess_volume,
                pricing.compute_tier_results(tariff, excess_volume)["charge"],
            ),
            balanced_volume,
        )

    return_volumes = transform(
        F.filter(opposite_tariffs, is_offsetting_tariff),
        lambda other: _entry_volume(other, "tariff", "opposite"),
    )
    offset_volume = greatest(
        least(volume, round_volume(pricing.total(return_volumes))), lit(0.0)
    )
    return pricing.bind_once(
        when(tariff["model_type"] == "balanced", offset_volume).otherwise(0.0),
        build_item,
    )


def _shortfall_item(commitment: Column, volume: Column) -> Column:
    shortfall_amount = commitment["amount"] - compute_commitment_amount(
        commitment, _directional_kind(col("direction"), "shortfall")
    )
    financial_charge = when(
        commitment["commitment_type"] == "financial",
        greatest(shortfall_amount, lit(0.0)),
    )
    return _item(
        volume,
        financial_charge.otherwise(pricing.volume_shortfall_charge(commitment, volume)),
    )


def _default_tariff_item(tariff: Column, volume: Column) -> Column:
    return _item(
        volume,
        _zero_if_no_volume(
            volume, pricing.chargeable_volume(tariff, volume) * base_price(tariff)
        ),
    )


# Item kind -> (the side's entry array, SQL for the entry UUID that traffic is attributed to, pricing function).
_ITEM_SPECS = {
    "tariff": ("iot_rates", "service_uuid", _tariff_item),
    "shortfall": ("commitments", "commitment_uuid", _shortfall_item),
    "paid": ("tap_rates", "tap_uuid", _default_tariff_item),
    "standard": (
        "tap_rates",
        "IF(terms = 'standard', tap_uuid, NULL)",
        _default_tariff_item,
    ),
}


def _items_of_kind(kind: str) -> Column:
    entries_field, _, price_entry = _ITEM_SPECS[kind]
    entries = col(f"side.{entries_field}")

    def build_item(entry: Column, entry_no: Column) -> Column:
        values = pricing.bind_once(
            _entry_volume(entry, kind), lambda volume: price_entry(entry, volume)
        )
        item = struct(
            lit(kind).alias("kind"), entry_no.alias("entry_no"), values.alias("values")
        )
        return when(_is_first_occurrence(entries, entry, entry_no), item)

    return transform(entries, build_item)


def itemise_sides(deals: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return one row per deal and ``direction`` with a non-null ``side``, including its settlement ``items``.

    Entries that duplicate an earlier UUID in the same array are skipped to avoid billing their traffic twice.
    """
    entry_uuid_by_kind = {
        f"direction || ' {kind}'": uuid_sql
        for kind, (_, uuid_sql, _) in _ITEM_SPECS.items()
    }
    sides_sql = """stack(2,
        'inbound', inbound, 'outbound', coalesce(outbound.iot_rates, array()),
        'outbound', outbound, 'inbound', coalesce(inbound.iot_rates, array())
    ) AS (direction, side, opposite, opposite_tariffs)"""
    return (
        with_totals(
            deals.drop("direction"),
            traffic.withColumnRenamed("billed_volume", "volume"),
            entry_uuid_by_kind,
        )
        .selectExpr("*", sides_sql)
        .filter("side IS NOT NULL")
        .withColumn("items", array_compact(concat(*map(_items_of_kind, _ITEM_SPECS))))
    )


def settlement_items(deals: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return one row per settlement item, with no tax applied and in the currency of its entry.

    A ``tariff`` item prices the volume offset by return traffic at the balanced rate and the excess at tiered rates.
    A ``shortfall`` item is the charge for a missed commitment. For a default tariff, ``paid`` is the amount paid
    for all its traffic, and ``standard`` is the amount that remains due for traffic on standard terms.
    """
    items = itemise_sides(deals, traffic).select(
        "contract_uuid", "direction", inline_outer("items")
    )
    return items.filter("kind IS NOT NULL").select(
        "contract_uuid", "direction", "kind", "entry_no", "values.*"
    )

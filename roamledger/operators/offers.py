"""Compute the cost of a year of traffic under each submitted version of a deal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnull,
    posexplode,
    struct,
)

from roamledger.domain import LINE_PAIR_COLUMNS, SERVICES, SIDES
from roamledger.functions.pricing import compute_tier_results
from roamledger.functions.units import round_volume
from roamledger.operators.lines import validate_lines
from roamledger.operators.rating import TRAFFIC_KIND
from roamledger.operators.repeats import deduplicate_lines
from roamledger.operators.running import with_preceding_row
from roamledger.scaling import dealt_out, skew_join
from roamledger.session import materialized

_OFFER_KEY = ("document_id", "side_name")
_TRAFFIC_KEY = (*LINE_PAIR_COLUMNS, *TRAFFIC_KIND)


def _extract_offers(validated_documents: DataFrame) -> DataFrame:
    sides_sql = ", ".join(
        f"'{side}', {side}.currency_code, {side}.iot_rates" for side in SIDES
    )
    return (
        validated_documents.filter("rejection IS NULL")
        .selectExpr(
            "*",
            f"stack({len(SIDES)}, {sides_sql}) AS (side_name, currency_code, tariffs)",
        )
        .filter("tariffs IS NOT NULL")
        .select(*_OFFER_KEY, "contract_uuid", "received_at", "currency_code", "tariffs")
        .dropDuplicates(list(_OFFER_KEY))
    )


def _aggregate_traffic(lines: DataFrame, year: int) -> DataFrame:
    """Aggregate a year's home network traffic, repeating totals per candidate ``service``. VoLTE falls back to data."""
    home_lines = lines.filter("file_type = 'home'").filter(
        col("service_type").isin(*SERVICES)
    )
    valid_lines = validate_lines(home_lines).filter(
        isnull("reason") & (F.year("usage_month") == year)
    )
    services_sql = (
        "IF(service_type = 'volte', array('volte', 'data'), array(service_type))"
    )
    return (
        deduplicate_lines(valid_lines, *_TRAFFIC_KEY, "volume_charged")
        .groupBy(*_TRAFFIC_KEY)
        .agg(count("*").alias("line_count"), F.sum("volume_charged").alias("volume"))
        .selectExpr("*", f"posexplode({services_sql}) AS (fallback, service)")
    )


def _compute_tariff_volumes(tariffs: DataFrame, traffic: DataFrame) -> DataFrame:
    """Assign traffic to each offer's first matching tariff and return the line count and volume per tariff."""
    routes = (
        tariffs.select(*_OFFER_KEY, "entry_no", "entry.*")
        .withColumn("home_pmn_code", explode(array_distinct("serving_party")))
        .transform(dealt_out, *_OFFER_KEY, "home_pmn_code")
        .withColumn("visitor_pmn_code", explode(array_distinct("served_party")))
    )
    return (
        skew_join(routes, traffic, [*LINE_PAIR_COLUMNS, "service"], "inner")
        .filter(
            "fallback = 1 OR destination_class IS NULL OR destination IN (destination_class, 'all')"
        )
        .groupBy(*_OFFER_KEY, *_TRAFFIC_KEY)
        .agg(
            F.min(struct("fallback", "entry_no", "line_count", "volume")).alias("match")
        )
        .groupBy(*_OFFER_KEY, "match.entry_no")
        .agg(
            F.sum("match.line_count").alias("line_count"),
            round_volume(F.sum("match.volume")).alias("volume"),
        )
    )


def compute_offer_costs(
    validated_documents: DataFrame, lines: DataFrame, year: int
) -> DataFrame:
    """Compute the annual charge per valid document and side, along with that of the contract's previous offer."""
    offers = materialized(_extract_offers(validated_documents))
    tariffs = offers.select(
        *_OFFER_KEY, posexplode("tariffs").alias("entry_no", "entry")
    )
    charges = (
        tariffs.join(
            _compute_tariff_volumes(tariffs, _aggregate_traffic(lines, year)),
            [*_OFFER_KEY, "entry_no"],
        )
        .withColumn(
            "charge", compute_tier_results(col("entry"), col("volume"))["charge"]
        )
        .groupBy(*_OFFER_KEY)
        .agg(
            F.sum("line_count").alias("lines"),
            expr("IF(count(charge) = count(*), sum(charge), NULL) AS charge"),
        )
    )
    offer_costs = offers.join(charges, list(_OFFER_KEY), "left").selectExpr(
        *(*_OFFER_KEY, "contract_uuid", "received_at", "currency_code"),
        "coalesce(lines, 0) AS line_count",
        "IF(lines IS NULL, 0, charge) AS offer_charge",
    )
    costs_with_previous = with_preceding_row(
        materialized(offer_costs),
        ["contract_uuid", "side_name"],
        "received_at",
        "document_id",
    )
    return costs_with_previous.selectExpr(
        *(*_OFFER_KEY, "contract_uuid", "currency_code", "line_count", "offer_charge"),
        "IF(preceding.currency_code = currency_code, preceding.offer_charge, NULL) AS previous_charge",
    )

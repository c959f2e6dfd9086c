"""Reports on the deals table: pricing, data quality warnings, contract periods and partners."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from roamledger.domain import VIEWER_SIDES
from roamledger.operators import deal_book, deal_periods, deal_rules, rating
from roamledger.sources.store import Store

DEFAULT_AS_OF = datetime(2025, 11, 15, tzinfo=UTC)


def deal_domain_warnings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Warn about deal values that pass validation but break matching or pricing."""
    deals = Store(spark, data_dir, out_dir).read("deals")
    findings = deals.select(
        "contract_uuid", inline(deal_rules.findings(deal_rules.DOMAIN_WARNINGS))
    )
    return findings.selectExpr(
        "contract_uuid", "field_path", "rule_name AS warning", "found_text"
    )


def deal_service_destinations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the destinations that have a tariff or commitment, per deal, side and service."""
    return deal_book.get_service_destinations(
        Store(spark, data_dir, out_dir).read("deals")
    )


def deal_rate_card(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all deals into one rate card and write it, with rates normalised per minute, message or megabyte."""
    store = Store(spark, data_dir, out_dir)
    return store.save("rate_card", deal_book.rate_card(store.read("deals")))


def deal_pricing_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each deal's traffic types that are unpriced or fall back to default tariffs, without needing usage data."""
    return rating.find_pricing_gaps(Store(spark, data_dir, out_dir).read("deals"))


def unreachable_deal_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find entries that can never match because they are shadowed by earlier entries or apply to no traffic."""
    return rating.find_unreachable_entries(
        Store(spark, data_dir, out_dir).read("deals")
    )


def deal_viewer_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each storage-form deal to the client's and the partner's perspective and write both."""
    store = Store(spark, data_dir, out_dir)
    deals_by_viewer = (
        store.read("deals")
        .filter("client_to_partner IS NOT NULL OR partner_to_client IS NOT NULL")
        .selectExpr(
            "stack(2, 'client', client_uuid, 'partner', partner_uuid) AS (viewer, viewer_uuid)",
            "*",
        )
    )
    saved_deals = store.save(
        "deals_by_viewer",
        deal_book.to_viewer_form(deals_by_viewer, expr("viewer_uuid = client_uuid")),
    )
    tariff_exprs = (
        f"{side}.iot_rates.uuid AS {side}_iot_uuids" for side in VIEWER_SIDES
    )
    return saved_deals.selectExpr(
        "contract_uuid", "viewer", "viewer_uuid", "direction", *tariff_exprs
    )


def deal_period_overlaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find deals with overlapping periods for the same network pair."""
    return deal_periods.find_period_overlaps(
        Store(spark, data_dir, out_dir).read("deals")
    )


def deal_coverage_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find gaps between deal periods during which a network pair has no contract."""
    return deal_periods.find_coverage_gaps(
        Store(spark, data_dir, out_dir).read("deals")
    )


def deal_expiry_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    notice_days: int = 60,
) -> DataFrame:
    """Return each deal's lifecycle stage at ``as_of`` and flag deals about to expire without a successor."""
    deals = Store(spark, data_dir, out_dir).read("deals")
    return deal_periods.build_expiry_alerts(deals, as_of, timedelta(days=notice_days))


def deal_renewal_chains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace each deal back through its consecutive renewals to the original contract."""
    return deal_periods.build_renewal_chains(
        Store(spark, data_dir, out_dir).read("deals")
    )


def operator_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find groups of networks that negotiate together, as connected components over shared party lists."""
    return deal_periods.find_operator_groups(
        Store(spark, data_dir, out_dir).read("deals")
    )

"""Jobs that evaluate usage against deals: tier and commitment attainment, default charges and final settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roamledger.operators import (
    attainment,
    balanced,
    billable,
    enhanced_deals,
    settlement,
)
from roamledger.sources.store import Store


def _read_deals_and_usage(store: Store) -> tuple[DataFrame, DataFrame]:
    return store.read("deals"), store.read("monthly_usage").withColumn(
        "row_count", lit(1)
    )


def tier_attainment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the tier reached and the volume per tier for each negotiated tariff."""
    return attainment.compute_tier_attainment(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def tiered_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price each negotiated tariff's volume, either per tier or entirely at the rate of the tier reached."""
    return attainment.compute_tiered_charges(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def tier_crossing_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the month in which each tariff's cumulative volume first reached each tier threshold."""
    return attainment.find_tier_crossings(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def financial_commitment_attainment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price the traffic under each financial commitment and check whether the committed amount is met."""
    return attainment.compute_financial_attainment(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def volume_commitment_attainment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each volume commitment with the stored traffic and price the shortfall."""
    return attainment.compute_volume_attainment(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def commitment_burn_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each volume commitment's cumulative monthly usage against a linear target."""
    return attainment.compute_burn_up(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def tap_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the chargeable volume and the amount paid under each default tariff."""
    return attainment.compute_tap_charges(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def discount_savings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each contract's savings from negotiated tariffs relative to its default tariffs."""
    return attainment.compute_discount_savings(
        *_read_deals_and_usage(Store(spark, data_dir, out_dir))
    )


def default_tariff_overcharges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile visited networks' monthly charges against the default tariffs in their deals."""
    store = Store(spark, data_dir, out_dir)
    return attainment.compute_default_tariff_overcharges(
        store.read("deals"), store.read("usage_lines")
    )


def enhanced_deal_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract_uuid: str | None = None,
) -> DataFrame:
    """Write each deal as a nested document enriched with attainment metrics, and return the metrics per entry.

    If ``contract_uuid`` is given, only that contract is read and only its document is upserted.
    """
    store = Store(spark, data_dir, out_dir)
    contract_filter = (
        lit(True) if contract_uuid is None else col("contract_uuid") == contract_uuid
    )
    documents = enhanced_deals.enrich_deals(
        store.read("deals").filter(contract_filter),
        store.read("monthly_usage").filter(contract_filter),
    )
    with store.transaction() as transaction:
        if contract_uuid is None:
            table_write = transaction.replace("enhanced_deals", documents)
        else:
            table_write = transaction.upsert(
                "enhanced_deals", documents, ["contract_uuid"]
            )
    return enhanced_deals.flatten_entry_results(table_write.result())


def balanced_traffic_settlement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split balanced-tariff traffic into volume offset by return traffic and excess, and price the offset volume."""
    store = Store(spark, data_dir, out_dir)
    return balanced.compute_balanced_settlement(
        store.read("deals"),
        balanced.get_home_reported_traffic(store.read("usage_lines")),
    )


def _read_billable_traffic(store: Store) -> DataFrame:
    return billable.billable_traffic(
        *map(store.read, ("deals", "monthly_usage", "usage_lines", "file_registry"))
    )


def billable_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each contract's billable traffic in both directions, and the traffic excluded as duplicate."""
    return _read_billable_traffic(Store(spark, data_dir, out_dir))


def settlement_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Itemise each contract's bills: tariffs after balancing, shortfalls, standard terms and amounts already paid."""
    store = Store(spark, data_dir, out_dir)
    return billable.settlement_items(store.read("deals"), _read_billable_traffic(store))


def contract_settlement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tax_rate: float | None = None,
) -> DataFrame:
    """Write each contract's final settlement in both directions: charges, shortfalls, tax, payments and balance.

    ``tax_rate`` is a fraction such as 0.2. If omitted, each bill uses the rate of the billing country.
    """
    store = Store(spark, data_dir, out_dir)
    tables = {table: store.read(table) for table in settlement.INPUT_TABLES}
    return store.save(
        "settlements", settlement.compute_contract_settlement(tables, tax_rate)
    )

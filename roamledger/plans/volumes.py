"""Reporting jobs for stored volumes and their subscribers."""

from concurrent.futures import Future
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roamledger.operators import roamers, volumes
from roamledger.sources.store import Store, Transaction

# High-water mark: the last commit whose monthly rows are included in the ``contract_volumes`` table.
VOLUMES_MARK = "contract_volumes"


def overwrite_all_volumes(store: Store, transaction: Transaction) -> Future[DataFrame]:
    """Fully refresh the contract volumes, and record the monthly table's latest commit as the high-water mark."""
    transaction.marks[VOLUMES_MARK] = store.last_commit("monthly_usage")
    return transaction.replace(
        "contract_volumes", volumes.contract_volumes(store.read("monthly_usage"))
    )


def contract_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract_uuid: str | None = None,
) -> DataFrame:
    """Sum the stored volume by tariff, commitment, default tariff and standard-terms service, and write the totals.

    With ``contract_uuid``, only that contract is read and only its totals are overwritten.
    """
    store = Store(spark, data_dir, out_dir)
    contract_filter = (
        lit(True) if contract_uuid is None else col("contract_uuid") == contract_uuid
    )
    with store.transaction() as transaction:
        if contract_uuid is None:
            overwrite_all_volumes(store, transaction)
        else:
            totals = volumes.contract_volumes(
                store.read("monthly_usage").filter(contract_filter)
            )
            contract_key = spark.range(1).select(
                lit(contract_uuid).alias("contract_uuid")
            )
            transaction.overwrite("contract_volumes", contract_key, totals)
    return store.read("contract_volumes").filter(contract_filter)


def unused_deal_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find deal entries that no stored usage references, and stored entry IDs that are missing from their deal."""
    store = Store(spark, data_dir, out_dir)
    return volumes.find_unused_entries(store.read("deals"), store.read("monthly_usage"))


def standard_terms_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the share of traffic that matches no negotiated tariff and falls back to standard terms."""
    return volumes.compute_standard_terms_share(
        Store(spark, data_dir, out_dir).read("monthly_usage")
    )


def volume_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each network pair's monthly volume month over month, year over year and against a trailing mean."""
    return volumes.volume_trends(Store(spark, data_dir, out_dir).read("monthly_usage"))


def missing_report_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find gaps of one or more consecutive months in the stored usage of otherwise active network pairs."""
    return volumes.find_missing_months(
        Store(spark, data_dir, out_dir).read("monthly_usage")
    )


def roamers_per_contract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct and first-time subscribers per contract and month."""
    store = Store(spark, data_dir, out_dir)
    return roamers.count_roamers_per_contract(
        store.read("imsi_links"), store.read("monthly_usage")
    )


def permanent_roamers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_months: int = 4
) -> DataFrame:
    """Find subscribers who stay on one visited network for at least ``min_months`` consecutive months."""
    store = Store(spark, data_dir, out_dir)
    return roamers.find_permanent_roamers(
        store.read("imsi_links"), store.read("monthly_usage"), min_months
    )


def approx_distinct_roamers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each home network's distinct subscribers per month and overall, and write the monthly sketches."""
    store = Store(spark, data_dir, out_dir)
    sketches = roamers.build_monthly_sketches(
        store.read("imsi_links"), store.read("monthly_usage")
    )
    return roamers.estimate_by_month_and_overall(
        store.save("roamer_sketches", sketches)
    )


def estimate_roamers_between(
    store: Store, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct subscribers over a month range from the sketches written by ``approx_distinct_roamers``."""
    month_filter = col("usage_month").between(first_month, last_month)
    return roamers.estimate_roamers(store.read("roamer_sketches").filter(month_filter))

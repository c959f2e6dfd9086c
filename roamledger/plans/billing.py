"""Billing and pricing jobs over the usage lines reported by home and visited networks."""

from pyspark.sql import DataFrame, SparkSession

from roamledger.operators import billing, prices
from roamledger.session import checkpointed
from roamledger.sources.store import Store, partition_by_month


def pay_receive_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile home network payables against visited network receivables and write the disputes."""
    store = Store(spark, data_dir, out_dir)
    reconciled = checkpointed(billing.reconcile_sides(store.read("usage_lines")))
    store.save("disputes", reconciled.filter("status != 'agreed'"))
    return reconciled


def bilateral_net_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Net the claims between each pair of networks into one payment per month and currency."""
    return billing.compute_net_positions(
        Store(spark, data_dir, out_dir).read("usage_lines")
    )


def top_partners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Return the top ``count`` visited networks by total charge for each home network and currency."""
    return billing.get_top_partners(
        Store(spark, data_dir, out_dir).read("usage_lines"), count
    )


def usage_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate volumes and charges by home country, home network and partner, with subtotals."""
    return billing.roll_up_usage(Store(spark, data_dir, out_dir).read("usage_lines"))


def partner_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each visited network's receivables per partner as CSV partitioned by month; return the written rows."""
    store = Store(spark, data_dir, out_dir)
    statements = partition_by_month(
        billing.partner_statements(store.read("usage_lines"))
    )
    sorted_statements = statements.sortWithinPartitions(
        "month", "visitor_pmn_code", "home_pmn_code"
    )
    return store.save(
        "partner_statements", sorted_statements, folder_per="month", file_format="csv"
    ).drop("month")


def unit_price_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    factor: float = 10.0,
    min_lines: int = 5,
) -> DataFrame:
    """Flag usage lines priced more than ``factor`` times above or below the median unit price of comparable traffic."""
    return prices.find_price_outliers(
        Store(spark, data_dir, out_dir).read("usage_lines"), factor, min_lines
    )


def implied_tariff_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_lines: int = 10
) -> DataFrame:
    """Fit and write each partner's effective unit price, even where no deal specifies one."""
    store = Store(spark, data_dir, out_dir)
    return store.save(
        "implied_tariffs", prices.implied_tariffs(store.read("usage_lines"), min_lines)
    )


def approx_unit_price_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate unit price quantiles per service, currency and month, as a benchmark for negotiations."""
    return prices.estimate_price_quantiles(
        Store(spark, data_dir, out_dir).read("usage_lines")
    )

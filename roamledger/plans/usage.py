"""Jobs that validate long-format usage lines and match them to deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roamledger.operators import deal_lookup, lines, rating
from roamledger.sources.store import Store

_PAIR_BUCKETS_MARK = "pair_buckets"


def usage_month_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the parsed calendar month for each month string in the usage lines."""
    return lines.profile_month_formats(
        Store(spark, data_dir, out_dir).read("usage_lines")
    )


def usage_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the rateable usage lines, quarantine the rest, and return the quarantined lines with their reasons.

    With ``strict``, any invalid line fails the job instead, and neither table changes.
    """
    store = Store(spark, data_dir, out_dir)
    usage = store.read("usage_lines")
    validated = lines.validate_lines(usage).select(*usage.columns, "reason")
    with store.transaction() as transaction:
        transaction.replace(
            "accepted_lines",
            validated.filter("reason IS NULL").drop("reason").distinct(),
        )
        rejected_future = transaction.replace(
            "quarantined_lines", validated.filter("reason IS NOT NULL").distinct()
        )
        if strict and (invalid_row := rejected_future.result().first()):
            raise ValueError(
                f"line {invalid_row.line_id} of file {invalid_row.file_uuid} cannot be rated: {invalid_row.reason}"
            )
    return rejected_future.result().select("line_id", "file_uuid", "reason")


def destination_class_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each home network's calls and messages by destination class: home, local or international."""
    return lines.aggregate_by_destination(
        Store(spark, data_dir, out_dir).read("usage_lines")
    )


def doubtful_local_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the files whose international calls and messages are rated as local."""
    return lines.find_suspect_local_traffic(
        Store(spark, data_dir, out_dir).read("usage_lines")
    )


def operator_pair_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Write the usage lines bucketed by network pair into ``buckets`` sorted partitions, and summarize each pair.

    This lets ``read_pair`` scan a single partition and skip row groups that cannot contain the pair.
    """
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        clustered = lines.cluster_by_pair(store.read("usage_lines"), buckets)
        write_future = transaction.replace(
            "usage_by_pair", clustered, folder_per="pair_bucket"
        )
        transaction.marks[_PAIR_BUCKETS_MARK] = buckets
    return lines.summarize_pairs(write_future.result())


def read_pair(store: Store, home: str, visitor: str) -> DataFrame:
    """Read one network pair's usage lines from the table written by ``operator_pair_split``."""
    partition_filter = col("pair_bucket") == lines.pair_bucket(
        lit(home), lit(visitor), store.mark(_PAIR_BUCKETS_MARK)
    )
    pair_filter = (col("home_pmn_code") == home) & (col("visitor_pmn_code") == visitor)
    return (
        store.read("usage_by_pair")
        .filter(partition_filter & pair_filter)
        .drop("pair_bucket")
    )


def pair_deal_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the effective deal for each network pair in each file."""
    store = Store(spark, data_dir, out_dir)
    return deal_lookup.match_pairs_to_deals(
        store.read("usage_lines"), store.read("deals")
    )


def usage_rating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each usage line its first matching tariff, commitment, commitment rate and default tariff."""
    store = Store(spark, data_dir, out_dir)
    return rating.rate_lines(store.read("usage_lines"), store.read("deals"))


def usage_rating_outbound(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rate return traffic against the outbound side of the deal that covers the opposite direction."""
    store = Store(spark, data_dir, out_dir)
    return rating.rate_lines(
        store.read("usage_lines"), rating.reverse_deal_direction(store.read("deals"))
    )


def uncovered_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the traffic that is skipped because it has no effective deal, with the reason."""
    store = Store(spark, data_dir, out_dir)
    return deal_lookup.find_uncovered_traffic(
        store.read("usage_lines"), store.read("deals")
    )


def volte_fallback_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize how much of each contract's VoLTE traffic uses VoLTE terms, falls back to data terms or is unrated."""
    store = Store(spark, data_dir, out_dir)
    return rating.summarize_volte_fallbacks(
        store.read("usage_lines"), store.read("deals")
    )


def late_line_deal_mismatch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find late-arriving lines whose file-level deal differs from the deal, if any, effective in their own month."""
    store = Store(spark, data_dir, out_dir)
    return deal_lookup.find_late_line_mismatches(
        store.read("usage_lines"), store.read("deals")
    )

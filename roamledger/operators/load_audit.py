"""Load auditing: reconcile the outcome of every file and line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from roamledger.domain import PAIR_COLUMNS
from roamledger.scaling import broadcast_if_bounded


def pairs_without_deal(rated: DataFrame) -> DataFrame:
    """Return each file's pairs whose lines matched no deal and were not stored, from ``rate_monthly`` output."""
    return (
        rated.filter("contract_uuid IS NULL")
        .groupBy("file_uuid", *PAIR_COLUMNS)
        .agg(
            F.sum("accepted_lines").alias("line_count"),
            F.max("usage_month").alias("last_month"),
        )
    )


def audit_files(parsed: DataFrame, rated: DataFrame, file_count: int) -> DataFrame:
    """Return each file's load outcome and its line counts: quarantined, without a deal, overwritten and stored.

    ``parsed`` comes from ``reports_to_lines`` and ``rated`` from ``rate_monthly``.
    """
    files = parsed.groupBy("file_id", "file_uuid", "obstacle", "record_count").agg(
        expr("count_if(file_row > 0) AS line_count")
    )
    outcome_counts = rated.groupBy("file_uuid").agg(
        expr("sum(IF(contract_uuid IS NULL, accepted_lines, 0)) AS without_deal"),
        expr("sum(IF(contract_uuid IS NULL, 0, accepted_lines - 1)) AS overwritten"),
        count("contract_uuid").alias("stored_rows"),
    )
    return (
        files.join(
            broadcast_if_bounded(outcome_counts, file_count), "file_uuid", "left"
        )
        .fillna(0)
        .selectExpr(
            "file_id",
            "file_uuid",
            "coalesce(obstacle, IF(line_count = 0, 'no_lines', 'loaded')) AS outcome",
            "record_count",
            "line_count",
            "line_count - without_deal - overwritten - stored_rows AS quarantined",
            "without_deal",
            "overwritten",
            "stored_rows",
        )
    )


def with_stored_totals(files: DataFrame, monthly: DataFrame) -> DataFrame:
    """Add each file's monthly row count, distinct contract count and total volume as a checksum."""
    totals = monthly.groupBy("file_uuid").agg(
        count("*").alias("stored_rows"),
        count_distinct("contract_uuid").alias("contracts"),
        F.sum("volume").alias("volume_checksum"),
    )
    zero_filled = (f"coalesce({name}, 0) AS {name}" for name in totals.columns[1:])
    return files.join(totals, "file_uuid", "left").selectExpr(
        *files.columns, *zero_filled
    )

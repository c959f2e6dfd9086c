"""Usage line preparation: deduplication, month parsing, destination classification and validation before rating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    sort_array,
    when,
)

from roamledger.domain import CLASSED_SERVICES, LINE_PAIR_COLUMNS
from roamledger.functions.months import month_format, parse_month
from roamledger.functions.text import sql_list
from roamledger.operators.repeats import count_packed, deduplicate_lines, pack_ids
from roamledger.scaling import with_column_evaluated_once

HAS_PAIR = "home_pmn_code IS NOT NULL AND visitor_pmn_code IS NOT NULL"
IS_CLASSIFIED_SERVICE = f"service_type IN ({sql_list(CLASSED_SERVICES)})"

# Three upper-case letters of any script.
_COUNTRY_CODE = r"\p{Lu}{3}"


def with_month(lines: DataFrame) -> DataFrame:
    """Add ``usage_month``, null where ``call_month`` cannot be parsed."""
    return lines.withColumn("usage_month", parse_month(col("call_month")))


def filter_valid_keys(lines: DataFrame) -> DataFrame:
    """Keep the lines that have both network codes and a valid month, adding ``usage_month``."""
    lines_with_month = with_column_evaluated_once(
        lines.filter(HAS_PAIR), "usage_month", parse_month(col("call_month"))
    )
    return lines_with_month.filter("usage_month IS NOT NULL")


def destination_class() -> Column:
    """Classify a call or message destination as home, local, international or invalid. Null for other services."""
    codes = "concat(home_country, ' ', destination_country, ' ', called_country_code)"
    has_valid_codes = (
        rf"{codes} RLIKE r'\A{_COUNTRY_CODE} {_COUNTRY_CODE} {_COUNTRY_CODE}\z'"
    )
    return expr(f"""CASE
            WHEN ({IS_CLASSIFIED_SERVICE}) IS NOT TRUE THEN NULL
            WHEN ({has_valid_codes}) IS NOT TRUE THEN 'invalid'
            WHEN called_country_code = home_country THEN 'home'
            WHEN called_country_code = destination_country THEN 'local'
            ELSE 'international'
        END""")


def validate_keys(lines: DataFrame) -> DataFrame:
    """Add ``usage_month`` and the ``reason`` a line is excluded from monthly tables (null if its keys are valid)."""
    reason = f"CASE WHEN NOT ({HAS_PAIR}) THEN 'no_pair' WHEN usage_month IS NULL THEN 'bad_month' END"
    return with_column_evaluated_once(
        lines, "usage_month", parse_month(col("call_month"))
    ).withColumn("reason", expr(reason))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``usage_month``, ``destination_class`` and the ``reason`` a line cannot be rated (null if valid)."""
    reason = expr(
        "coalesce(reason, IF(destination_class = 'invalid', 'bad_country', NULL))"
    )
    return with_column_evaluated_once(
        validate_keys(lines), "destination_class", destination_class()
    ).withColumn("reason", reason)


def profile_month_formats(lines: DataFrame) -> DataFrame:
    """Return each distinct ``call_month`` value with its format, parsed month and line count."""
    raw_month = col("call_month")
    return (
        pack_ids(lines, "line_id", ["call_month"])
        .groupBy("call_month")
        .agg(count_packed().alias("line_count"))
        .select(
            raw_month,
            month_format(raw_month).alias("month_format"),
            parse_month(raw_month).alias("usage_month"),
            "line_count",
        )
    )


def aggregate_by_destination(lines: DataFrame) -> DataFrame:
    """Aggregate call and message line counts and volume by home network, reporting side, service and destination."""
    group_cols = ("home_pmn_code", "file_type", "service_type", "destination_class")
    classified_lines = lines.filter(IS_CLASSIFIED_SERVICE).withColumn(
        "destination_class", destination_class()
    )
    return (
        deduplicate_lines(classified_lines, *group_cols, "volume_charged")
        .groupBy(*group_cols)
        .agg(count("*").alias("line_count"), F.sum("volume_charged").alias("volume"))
    )


def find_suspect_local_traffic(lines: DataFrame) -> DataFrame:
    """Report, per file and service, traffic classified as local whose called country is not the visited country.

    A network code starts with its country code. A report that copies the called country into the visited
    country field makes every international call look local.
    """
    local_lines = lines.filter(HAS_PAIR).filter(destination_class() == "local")
    is_country_mismatch = expr(
        "NOT startswith(upper(trim(visitor_pmn_code)), called_country_code) AS abroad"
    )
    return (
        deduplicate_lines(
            local_lines,
            "file_uuid",
            "service_type",
            "volume_charged",
            is_country_mismatch,
        )
        .groupBy("file_uuid", "service_type")
        .agg(
            count("*").alias("local_lines"),
            count_if("abroad").alias("doubtful_lines"),
            expr("sum(IF(abroad, volume_charged, 0)) AS doubtful_volume"),
        )
        .filter("doubtful_lines > 0")
    )


def pair_bucket(home: Column, visitor: Column, num_buckets: int) -> Column:
    """Return the hash bucket used to partition by network pair. Lines missing either code go to bucket -1."""
    return when(
        home.isNotNull() & visitor.isNotNull(),
        pmod(F.hash(home, visitor), lit(num_buckets)),
    ).otherwise(-1)


def cluster_by_pair(lines: DataFrame, num_buckets: int) -> DataFrame:
    """Deduplicate lines, add ``pair_bucket`` and sort so that each pair is clustered in a few adjacent row groups.

    ``line_id`` is the last range partitioning key, so a skewed pair can be split across as many tasks as needed.
    """
    sort_cols = ("pair_bucket", *LINE_PAIR_COLUMNS, "line_id")
    bucketed = lines.distinct().withColumn(
        "pair_bucket", pair_bucket(*map(col, LINE_PAIR_COLUMNS), num_buckets)
    )
    return bucketed.orderBy(*sort_cols)


def summarize_pairs(lines: DataFrame) -> DataFrame:
    """Summarize line count, file count, services and month range per network pair. Expects deduplicated lines."""
    pair_cols = [
        expr(f"IF({HAS_PAIR}, {name}, NULL) AS {name}") for name in LINE_PAIR_COLUMNS
    ]
    return (
        with_month(lines)
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_uuid").alias("file_count"),
            sort_array(collect_set("service_type")).alias("services"),
            F.min("usage_month").alias("first_month"),
            F.max("usage_month").alias("last_month"),
        )
    )

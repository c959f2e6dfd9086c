"""Analyze the effective unit prices charged by partners, derived from usage lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, try_divide, when

from roamledger.domain import LINE_PAIR_COLUMNS
from roamledger.functions.units import is_finite_positive
from roamledger.operators.lines import with_month
from roamledger.operators.medians import weighted_median
from roamledger.operators.repeats import deduplicate_lines
from roamledger.scaling import skew_join
from roamledger.session import checkpointed

TARIFF_KEY = (*LINE_PAIR_COLUMNS, "service_type", "currency_code")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most the group's line count divided by this value.
_QUANTILE_ACCURACY = 1_000


def _get_priced_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``unit_price`` for distinct lines with finite, positive volume and charge and non-null group columns."""
    volume = col("volume_charged")
    charge = col("charge_excluding_tax")
    valid_lines = lines.filter(
        is_finite_positive(volume) & is_finite_positive(charge)
    ).filter(" AND ".join(f"{column} IS NOT NULL" for column in group_columns))
    return deduplicate_lines(valid_lines, *group_columns, volume, charge).withColumn(
        "unit_price", try_divide(charge, volume)
    )


def find_price_outliers(lines: DataFrame, factor: float, min_lines: int) -> DataFrame:
    """Find lines priced over ``factor`` times above or below the exact median for their pair, service and currency."""
    priced_lines = checkpointed(
        _get_priced_lines(lines, *TARIFF_KEY).select(
            "line_id", *TARIFF_KEY, "unit_price"
        )
    )
    medians = (
        weighted_median(
            priced_lines.selectExpr(*TARIFF_KEY, "unit_price AS value", "1L AS weight"),
            TARIFF_KEY,
        )
        .filter(col("total_weight") >= min_lines)
        .withColumnRenamed("median", "median_price")
    )
    price = col("unit_price")
    median = col("median_price")
    outlier_type = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        skew_join(priced_lines, medians, TARIFF_KEY, "inner")
        .select("line_id", price, median, outlier_type.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )


def implied_tariffs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Fit unit prices to the visited networks' charges by least absolute error.

    The volume-weighted median of the lines' unit prices minimizes the sum of |charge - price * volume|,
    so the fit is exact and robust to outliers.
    """
    priced_lines = checkpointed(
        _get_priced_lines(lines.filter("file_type = 'visiting'"), *TARIFF_KEY).drop(
            "line_id"
        )
    )
    weighted_prices = priced_lines.selectExpr(
        *TARIFF_KEY, "unit_price AS value", "volume_charged AS weight"
    )
    return (
        skew_join(
            priced_lines, weighted_median(weighted_prices, TARIFF_KEY), TARIFF_KEY
        )
        .groupBy(*TARIFF_KEY)
        .agg(
            count("*").alias("line_count"),
            F.max("median").alias("unit_price"),
            expr(
                "sum(abs(charge_excluding_tax - median * volume_charged)) AS absolute_error"
            ),
        )
        .filter(col("line_count") >= min_lines)
    )


def estimate_price_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate unit price quantiles per service, currency and month using mergeable sketches."""
    group_columns = ("service_type", "currency_code", "usage_month")
    estimates = percentile_approx(
        "unit_price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _get_priced_lines(with_month(lines), *group_columns)
        .groupBy(*group_columns)
        .agg(count("*").alias("line_count"), estimates.alias("estimates"))
        .selectExpr(
            *group_columns,
            "line_count",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )

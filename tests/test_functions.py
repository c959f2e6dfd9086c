"""Edge case and boundary tests for the column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, isnan, lit

from roamledger.functions.ids import subscriber
from roamledger.functions.months import first_month_from, parse_month, utc_month
from roamledger.functions.text import (
    clean_header,
    count_or_zero,
    number_or_zero,
    service_of_call_type,
)
from roamledger.functions.units import unit_size, round_up_to_step
from tests.support.builders import utc_datetime
from tests.support.compare import values

MAY = date(2025, 5, 1)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function of the ``given`` column maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, spark_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"given {spark_type}")
        assert (
            dict(values(df.withColumn("got", column_fn(col("given"))), "given", "got"))
            == cases
        )

    return assert_cases


def test_parse_month_ignores_timezone_and_returns_null_for_invalid_dates(check):
    valid = [
        "202505",
        " 202505 ",
        "20250531",
        "2025-05-01T00:30:00+02:00",
        "20250531 any text",
    ]
    invalid = [
        None,
        "",
        "202513",
        "000005",
        "2025-02-30",
        "2025-05",
        "05/2025",
        "2025-W20-1",
        "２０２５０５",
    ]
    check(parse_month, dict.fromkeys(valid, MAY) | dict.fromkeys(invalid))


def test_timestamp_to_month_conversion_uses_utc(check):
    start = utc_datetime("2025-05-01")
    end = utc_datetime("2025-05-31 23:59:59.999999")
    check(
        utc_month,
        {
            start: MAY,
            end: MAY,
            utc_datetime("1969-12-31 23:59:59.5"): date(1969, 12, 1),
        },
        "timestamp",
    )
    check(
        first_month_from,
        {start: MAY, utc_datetime("2025-04-01 00:00:00.000001"): MAY},
        "timestamp",
    )


def test_number_or_zero_parses_only_decimals_and_nan(check):
    valid = {" 12 ": 12.0, "3e2": 300.0, "4.": 4.0, "-.5": -0.5, "+007": 7.0}
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "1,5",
        "1d",
        "0x10",
        "Infinity",
        "nan",
        "1\n",
        "\t1",
        "１２",
        ".",
    ]
    check(lambda _: number_or_zero("given"), valid | dict.fromkeys(invalid, 0.0))
    check(lambda _: isnan(number_or_zero("given")), {" NaN ": True, "-NaN": False})


def test_count_or_zero_truncates_and_returns_zero_for_overflow_or_nan(check):
    check(
        lambda _: count_or_zero("given"),
        {"12.7": 12, "-1.9": -1, "2147483647.5": 2**31 - 1, "3e10": 0, "NaN": 0},
    )


def test_header_names_are_cleaned(check):
    cases = {
        "% of Total charge": "_of_total_charge",
        "GPRS - Volume(KB), charged": "gprs__volumekb_charged",
        "\tDurée\tNet\n": "durée\tnet",
        " Month": "_month",
        "!": "",
    }
    check(lambda name: clean_header(array(lit("before"), name, lit("after")))[1], cases)


def test_call_types_map_to_service_types(check):
    check(
        service_of_call_type,
        {
            "Voice MO": "voice_mo",
            "GPRS": "data",
            "SMS MT": "sms",
            "GPRS ": "gprs_",
            "SMS-MO": "sms-mo",
            None: None,
        },
    )


def test_units_are_case_sensitive(check):
    check(
        unit_size,
        {"seconds": 1 / 60, "MB": 1024.0, "mb": None, "Minutes": None, None: None},
    )


def test_round_up_to_step_tolerates_floating_point_error(check):
    cases = {0.0: 0.0, 0.01: 60.0, 60.000000001: 60.0, 60.001: 120.0, -70.0: -60.0}
    check(lambda volume: round_up_to_step(volume, lit(60.0)), cases, "double")


def test_subscriber_requires_15_digit_imsi(check):
    # These IMSIs are synthetic test data.
    check(
        subscriber,
        {
            " 001010000000001 ": "001010000000001",
            "00101000000001": None,
            "00101**********": None,
        },
    )

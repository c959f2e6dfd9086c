import pytest

from roamledger.operators.lines import validate_lines
from roamledger.operators.monthly import aggregate_by_monthly_key
from roamledger.operators.rating import rate_lines
from tests.support import builders as make
from tests.support.builders import make_df, line
from tests.support.compare import values


def rated(spark, lines, deals):
    return rate_lines(
        make_df(spark, "usage_lines", lines), make_df(spark, "deals", deals)
    )


def test_rating_uses_first_matching_entry_with_volte_fallback_per_entry_type(spark):
    terms = make.side(
        iot_rates=[
            make.tariff("for others", serving_party=["XZZ99"]),
            make.tariff("anywhere"),
            make.tariff("calls home", destination="home"),
            make.tariff("volte abroad", "volte", "international"),
            make.tariff("data", "data", "local"),
        ],
        commitments=[
            make.volume_commitment("texts", service="sms"),
            make.volume_commitment("volte", service="volte"),
        ],
    )
    lines = [
        line(line_id=1),
        line(line_id=2, service_type="volte"),
        line(line_id=3, service_type="fax"),
    ]

    rated_df = rated(spark, lines, [make.deal(inbound=terms)])

    assert values(
        rated_df, "line_id", "service_uuid", "commitment_uuid", "tap_uuid"
    ) == [
        (1, "anywhere", None, None),
        (2, "data", "volte", None),
        (3, None, None, None),
    ]


def test_latest_month_in_file_determines_deal_even_if_line_is_quarantined(spark):
    deals = [
        make.deal("spring", end="2025-05-31"),
        make.deal("summer", start="2025-06-01"),
    ]
    lines = [
        line(line_id=1),
        line(line_id=2, call_month="202506", home_country="?"),
        line(line_id=3, file_uuid="other"),
    ]
    assert values(rated(spark, lines, deals), "line_id", "contract_uuid") == [
        (1, "summer"),
        (3, "spring"),
    ]


@pytest.mark.parametrize(
    ("keep", "expected"),
    [("last", (2.0, "local")), ("first", (1.0, "home")), ("sum", (3.0, "local"))],
)
def test_aggregate_by_monthly_key_applies_keep_strategy(spark, keep, expected):
    lines = [
        line(line_id=1, volume_charged=1.0),
        line(
            line_id=2,
            volume_charged=2.0,
            call_month="2025-05-31",
            called_country_code="XVI",
        ),
        line(line_id=3, volume_charged=4.0, called_country_code="?"),
    ]
    aggregated_df = aggregate_by_monthly_key(
        validate_lines(make_df(spark, "usage_lines", lines)), keep
    )
    assert values(aggregated_df, "volume", "destination_class") == [expected]

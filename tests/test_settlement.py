"""Tests for tiered pricing, enhanced deals and settlements, using examples that can be verified by hand."""

from collections import defaultdict

import pytest

from roamledger import Store
from roamledger.plans import attainment
from tests.support import builders as make
from tests.support.builders import HOME, VISITOR
from tests.support.compare import collect_rows, read_table_rows, values
from tests.support.expected import expected_rows

TIERS = [make.tier(3.0), make.tier(2.0, 100), make.tier(1.0, 200)]
REVERSE_PARTIES = {"serving_party": [VISITOR], "served_party": [HOME]}


def keeps_all_of(enhanced, original):
    if isinstance(original, dict):
        return all(
            keeps_all_of(enhanced[name], value) for name, value in original.items()
        )
    if isinstance(original, list):
        return len(enhanced) == len(original) and all(
            map(keeps_all_of, enhanced, original)
        )
    return enhanced == original


def test_volume_is_allocated_to_tiers_and_back_to_first_prices_total_at_achieved_tier(
    spark, tmp_path, out_dir
):
    tariffs = [
        make.tariff("iot", tiers=TIERS),
        make.tariff("iot", tiers=TIERS, back_to_first=True),
    ]
    data_dir = make.write_tables(
        tmp_path / "data",
        deals=[
            make.deal(inbound=make.side(iot_rates=tariffs)),
            make.deal("other", inbound=make.side()),
        ],
        monthly_usage=[
            make.monthly_row(volume=volume, service_uuid="iot")
            for volume in (160.0, -10.0)
        ],
    )
    attainment.enhanced_deal_report(spark, data_dir, out_dir, contract_uuid="deal")

    (enhanced_deal,) = collect_rows(
        Store(spark, data_dir, out_dir).read("enhanced_deals")
    )
    graduated_tariff, back_to_first_tariff = enhanced_deal["inbound"]["iot_rates"]
    assert [
        (tier["tier_achieved_volume"], tier["tier_achieved"])
        for tier in graduated_tariff["tiers"]
    ] == [
        (100.0, False),
        (50.0, True),
        (0.0, False),
    ]
    assert (graduated_tariff["charge"], back_to_first_tariff["charge"]) == (
        400.0,
        300.0,
    )


def test_enhanced_deals_preserve_original_fields_and_array_order(
    spark, sample_tables, out_dir
):
    attainment.enhanced_deal_report(spark, sample_tables, out_dir)
    enhanced_by_uuid = {
        row["contract_uuid"]: row
        for row in collect_rows(
            Store(spark, sample_tables, out_dir).read("enhanced_deals")
        )
    }
    original_deals = read_table_rows(sample_tables, "deals")
    assert len(enhanced_by_uuid) == len(original_deals)
    assert all(
        keeps_all_of(enhanced_by_uuid[deal["contract_uuid"]], deal)
        for deal in original_deals
    )


def test_bilateral_contract_is_settled_in_both_directions(spark, tmp_path):
    inbound = make.side(
        tax=True,
        tap_rate_tax=False,
        iot_rates=[make.balanced_tariff("iot", 0.5, tiers=TIERS)],
        commitments=[
            make.volume_commitment("commitment", 250),
            make.financial_commitment("unused", 30.0, "sms"),
        ],
        tap_rates=[make.default_tariff("tap", 2.0)],
    )
    outbound = make.side(
        iot_rates=[make.balanced_tariff("return iot", 0.5, **REVERSE_PARTIES)],
        tap_rates=[make.default_tariff("return tap", 2.0, **REVERSE_PARTIES)],
    )
    forward_line = make.line(
        volume_charged=200.0, charge_excluding_tax=100.0, charge_including_tax=120.0
    )
    reverse_line = make.line(
        volume_charged=50.0, home_pmn_code=VISITOR, visitor_pmn_code=HOME
    )
    data_dir = make.write_tables(
        tmp_path / "data",
        deals=[make.deal(laterality="bilateral", inbound=inbound, outbound=outbound)],
        monthly_usage=[
            make.monthly_row(
                volume=200.0,
                service_uuid="iot",
                commitment_uuid="commitment",
                tap_uuid="tap",
            )
        ],
        usage_lines=[
            forward_line,
            reverse_line,
            reverse_line,
            reverse_line | {"line_id": -1, "file_type": "visiting"},
        ],
    )

    settlements_df = attainment.contract_settlement(spark, data_dir)

    # Inbound: 50 of 200 minutes are offset and 150 are priced by tier. The commitment shortfalls are 50 and 30.
    amount_cols = (
        "tariff_charge",
        "shortfall_charge",
        "tax_due",
        "already_paid",
        "balance",
    )
    assert values(settlements_df, "direction", *amount_cols, "status") == [
        ("inbound", 425.0, 80.0, 101.0, 400.0, 206.0, "complete"),
        ("outbound", 25.0, 0.0, 0.0, 100.0, -75.0, "complete"),
    ]


@pytest.mark.parametrize(
    ("tax_rate", "taxed"), [(None, (None, "no_tax_rate")), (0.5, (15.0, "complete"))]
)
def test_incomplete_settlement_reports_reason_in_status(
    spark, tmp_path, tax_rate, taxed
):
    base_tariffs = [make.tariff("iot")]
    sides = {
        "odd unit": make.side(
            iot_rates=[
                *base_tariffs,
                make.tariff("odd", tiers=[make.tier(unit="Minutes")]),
            ]
        ),
        "other currency": make.side(
            iot_rates=base_tariffs,
            tap_rates=[make.default_tariff("tap")],
            tap_rate_currency_code="USD",
        ),
        "taxed": make.side(iot_rates=base_tariffs, tax=True),
    }
    data_dir = make.write_tables(
        tmp_path / "data",
        deals=[
            *(
                make.deal(name, "2024-01-01", "2024-12-31", inbound=side)
                for name, side in sides.items()
            ),
            make.deal(
                "storage: form", partner_to_client=make.side(iot_rates=base_tariffs)
            ),
        ],
        monthly_usage=[
            *(
                make.monthly_row(
                    hpmn=name, contract_uuid=name, service_uuid="iot", tap_uuid="tap"
                )
                for name in sides
            ),
            make.monthly_row(contract_uuid="odd unit", service_uuid="odd"),
        ],
        usage_lines=[make.line(volume_charged=7.0)],
    )
    settlements_df = attainment.contract_settlement(spark, data_dir, tax_rate=tax_rate)
    assert values(settlements_df, "contract_uuid", "balance", "status") == [
        ("odd unit", 10.0, "partly_priced"),
        ("other currency", None, "no_exchange_rate"),
        ("storage: form", 7.0, "complete"),
        ("taxed", *taxed),
    ]


def settle(spark, tmp_path, side, usage, **tables):
    data_dir = make.write_tables(
        tmp_path / "data",
        deals=[make.deal(inbound=side)],
        monthly_usage=usage,
        **tables,
    )
    (settlement,) = collect_rows(attainment.contract_settlement(spark, data_dir))
    return settlement


def test_traffic_on_standard_terms_is_charged_at_default_tariff(spark, tmp_path):
    side = make.side(tap_rates=[make.default_tariff("tap", 2.0)] * 2)
    settlement = settle(
        spark, tmp_path, side, [make.monthly_row(volume=100.0, tap_uuid="tap")]
    )
    assert (
        settlement["standard_charge"],
        settlement["already_paid"],
        settlement["balance"],
    ) == (200, 200, 0)


def test_duplicate_tariff_uuid_is_billed_once(spark, tmp_path):
    side = make.side(iot_rates=[make.tariff("iot")] * 2)
    assert (
        settle(
            spark, tmp_path, side, [make.monthly_row(volume=100.0, service_uuid="iot")]
        )["balance"]
        == 100
    )


def test_traffic_reported_in_multiple_files_is_billed_from_latest_upload(
    spark, tmp_path
):
    files = {"first": (90.0, "2025-06-01"), "second": (100.0, "2025-06-02")}
    usage = [
        make.monthly_row(volume=volume, file_uuid=uuid, service_uuid="iot")
        for uuid, (volume, _) in files.items()
    ]
    registry = [
        {"file_uuid": uuid, "uploaded_at": make.utc_datetime(day)}
        for uuid, (_, day) in files.items()
    ]
    side = make.side(iot_rates=[make.tariff("iot")])
    assert (
        settle(spark, tmp_path, side, usage, file_registry=registry)["balance"] == 100
    )


def test_nan_balance_is_flagged_as_not_a_number(spark, tmp_path):
    usage = [make.monthly_row(volume=float("nan"), service_uuid="iot")]
    assert (
        settle(spark, tmp_path, make.side(iot_rates=[make.tariff("iot")]), usage)[
            "status"
        ]
        == "not_a_number"
    )


def test_settlement_uses_corrected_tax_and_exchange_rates_as_of_contract_end(
    spark, tmp_path
):
    def make_rate_rows(columns, *rows):
        dated_rows = (
            (rate_id, key, make.utc_datetime(day), rate)
            for rate_id, (key, day, rate) in enumerate(rows)
        )
        return [
            dict(zip(("rate_id", columns[0], "valid_from", columns[1]), row))
            for row in dated_rows
        ]

    tariffs = {
        "iot_rates": [make.tariff("iot")],
        "tap_rates": [make.default_tariff("tap", 1.0)],
    }
    settlement = settle(
        spark,
        tmp_path,
        make.side(
            tax=True, tap_rate_tax=False, tap_rate_currency_code="USD", **tariffs
        ),
        [make.monthly_row(volume=100.0, service_uuid="iot", tap_uuid="tap")],
        tax_rates=make_rate_rows(
            ("iso3", "tax_rate"),
            *(
                ("XVI", "2025-03-01", 0.5),
                ("XVI", "2025-03-01", 0.25),
                ("XVI", "2026-01-01", 0.3),
            ),
            *(("XVI", "2024-01-01", 0.1), ("XHO", "2025-04-01", 0.9)),
        ),
        exchange_rates=make_rate_rows(
            ("currency_code", "xdr_per_unit"),
            *(
                ("EUR", "2025-01-01", 1.0),
                ("USD", "2025-11-01", 0.5),
                ("USD", "2026-01-01", 9.0),
            ),
        ),
    )
    assert [
        settlement[name] for name in ("tax_due", "already_paid", "balance", "status")
    ] == [25, 50, 75, "complete"]


def test_settlements_cover_every_deal_side_and_match_item_totals(spark, tables):
    settlements = {
        (row["contract_uuid"], row["direction"]): row
        for row in collect_rows(attainment.contract_settlement(spark, tables))
    }
    expected_charges = defaultdict(float)
    for item in expected_rows("settlement_items", tables):
        expected_charges[item["contract_uuid"], item["direction"], item["kind"]] += (
            item["charge"] or 0
        )

    side_pairs = (("inbound", "outbound"), ("client_to_partner", "partner_to_client"))
    deals = read_table_rows(tables, "deals")
    side_counts = (
        [sum(deal[side] is not None for side in pair) for pair in side_pairs]
        for deal in deals
    )
    assert len(settlements) == sum(
        viewer_count or storage_count for viewer_count, storage_count in side_counts
    )
    for (contract_uuid, direction, kind), charge in expected_charges.items():
        if kind in ("tariff", "shortfall"):
            assert settlements[contract_uuid, direction][
                f"{kind}_charge"
            ] == pytest.approx(charge, nan_ok=True)

import json
import re

from pyspark.sql.functions import lit

from roamledger import Store
from roamledger.operators import deal_book
from roamledger.plans import deal_documents, deals
from tests.support import builders as make
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.plain_deals import UUID_PATTERN


def test_load_normalizes_valid_documents_and_quarantines_invalid_with_reasons(
    spark, tmp_path, out_dir
):
    tariffs = [
        make.tariff(make.make_uuid("given"), "sms"),
        make.tariff(balanced_rate="left over"),
    ]
    valid = make.submitted_deal(
        inbound=make.side(
            tax=True, iot_rates=tariffs, commitments=[make.volume_commitment()]
        )
    )
    del valid["deal_type"]
    # The second document is intentionally truncated.
    documents = [
        make.document(valid),
        make.document('{"cut": '),
        make.document(
            make.submitted_deal(laterality="bilateral"),
            received_at=make.utc_datetime("2024-12-24"),
        ),
    ]
    data_dir = make.write_tables(tmp_path / "data", deal_documents=documents * 2)

    statuses_df = deal_documents.deal_document_load(spark, data_dir, out_dir)

    store = Store(spark, data_dir, out_dir)
    assert values(statuses_df, "status") == ["current", "invalid", "malformed"]
    assert values(
        store.read("quarantined_documents"), "reasons.reason", "deal_json"
    ) == [
        (["bilateral_incomplete"], documents[2]["deal_json"]),
        (["not_object"], '{"cut": '),
    ]
    (current,) = collect_rows(store.read("current_deal_documents"))
    assert (current["deal_type"], current["end_period"]) == (
        "AA12",
        make.utc_datetime("2025-12-31 22:59:59"),
    )
    side = current["inbound"]
    assert (
        side["tap_rate_tax"] is True and side["iot_rates"][1]["balanced_rate"] is None
    )
    uuids = [
        entry["uuid"]
        for entry in (
            *side["iot_rates"],
            *side["commitments"],
            *side["commitments"][0]["service_rates"],
        )
    ]
    assert uuids[0] == make.make_uuid("given") and len(set(uuids)) == 4
    assert all(re.fullmatch(UUID_PATTERN, uuid) for uuid in uuids)

    deal_documents.deal_book_merge(spark, data_dir, out_dir)
    assert (
        collect_rows(Store(spark, data_dir, out_dir).read("deals"))[0]["inbound"]
        == side
    )


def test_equivalent_json_variants_parse_to_same_terms(spark):
    base_json = json.dumps(
        make.submitted_deal(
            inbound=make.side(iot_rates=[make.tariff(tiers=[make.tier(0.1, 5)])])
        )
    )
    variants = [
        base_json,
        base_json.replace('"threshold": 5', '"threshold": 5.0'),
        base_json.replace('"rate": 0.1', '"rate": "first", "rate": 1e-1'),
        base_json.replace('"tiers": ', '"tiers": [1, [2]], "tiers": '),
        base_json.replace("{", '{"unread": "x", "LATERALITY": 1, ', 1),
    ]
    docs_df = make.make_df(
        spark, "deal_documents", [make.document(text) for text in variants]
    )

    first, *rest = collect_rows(
        deal_book.validate_documents(docs_df).select(
            "rejection", *deal_book.TERM_COLUMNS
        )
    )

    assert len(set(variants)) == 5 and first["rejection"] is None
    assert rest == [first] * 4


def test_impact_reports_only_used_entries_removed_by_valid_amendment(spark, tmp_path):
    retained, removed, unused = (
        make.tariff(make.make_uuid(service), service)
        for service in ("sms", "data", "volte")
    )
    data_dir = make.write_tables(
        tmp_path / "data",
        deals=[make.deal(inbound=make.side(iot_rates=[retained, removed, unused]))],
        deal_documents=[
            make.document(make.submitted_deal(inbound=make.side(iot_rates=[retained]))),
            make.document(
                make.submitted_deal(laterality="bilateral"),
                received_at=make.utc_datetime("2025-01-01"),
            ),
        ],
        monthly_usage=[
            make.monthly_row(service_uuid=entry["uuid"])
            for entry in (retained, removed, removed)
        ],
    )
    impact_df = deal_documents.deal_amendment_impact(spark, data_dir)
    assert values(impact_df, "entry_uuid", "row_count", "volume") == [
        (removed["uuid"], 2, 20.0)
    ]


def test_merge_is_idempotent_and_preserves_schema(spark, sample_tables, out_dir):
    deal_documents.deal_book_merge(spark, sample_tables, out_dir)
    merged_df = Store(spark, sample_tables, out_dir).read("deals")
    assert (
        merged_df.schema == spark.read.parquet(f"{sample_tables}/deals.parquet").schema
    )

    assert "inserted" not in values(
        deal_documents.deal_book_merge(spark, sample_tables, out_dir), "merge_action"
    )
    assert_same_rows(Store(spark, sample_tables, out_dir).read("deals"), merged_df)


def test_viewer_form_round_trips_for_sender_and_is_mirrored_for_counterparty(spark):
    eur_terms = make.side()
    usd_terms = make.side(currency_code="USD")
    submitted = [
        make.deal(
            "both ways", laterality="bilateral", inbound=eur_terms, outbound=usd_terms
        ),
        make.deal("one way", direction="outbound", outbound=usd_terms),
    ]
    deals_df = make.make_df(spark, "deals", submitted)
    for is_client in map(lit, (True, False)):
        stored_df = deal_book.to_storage_form(deals_df, is_client)
        assert_same_rows(deal_book.to_viewer_form(stored_df, is_client), deals_df)
        mirrored_df = deal_book.to_viewer_form(stored_df, ~is_client)
        assert values(mirrored_df, "direction", "inbound.currency_code") == [
            (None, "USD"),
            ("inbound", "USD"),
        ]


def test_viewer_form_is_written_with_all_fields(spark, tmp_path, out_dir):
    addendum = {
        "heading": "Fees",
        "content": "None.",
        "org_uuid": None,
        "addendum_type": "system",
    }
    terms = make.side(iot_rates=[make.tariff("iot")])
    data_dir = make.write_tables(
        tmp_path / "data",
        deals=[make.deal(partner_to_client=terms, addendums=[addendum])],
    )
    deals.deal_viewer_form(spark, data_dir, out_dir)

    client_df = (
        Store(spark, data_dir, out_dir)
        .read("deals_by_viewer")
        .filter("viewer = 'client'")
    )
    expected = make.deal(inbound=terms, direction="inbound", addendums=[addendum])
    assert_same_rows(
        client_df.drop("viewer", "viewer_uuid"),
        make.make_df(spark, "deals", [expected]),
    )


def test_storage_form_does_not_apply_defaults(spark, tmp_path, out_dir):
    submitted = make.submitted_deal(
        inbound=make.side(tax=True, iot_rates=[make.tariff()])
    )
    data_dir = make.write_tables(
        tmp_path / "data", deal_documents=[make.document(submitted)]
    )
    deal_documents.deal_storage_form(spark, data_dir, out_dir)

    (stored,) = collect_rows(
        Store(spark, data_dir, out_dir).read("deals_in_storage_form")
    )
    side = stored["partner_to_client"]
    assert stored["inbound"] is None and side["tap_rate_tax"] is None
    assert {
        name: value for name, value in side["iot_rates"][0].items() if value is not None
    } == make.tariff()
    assert all(
        stored[name] == submitted[name]
        for name in submitted.keys() - {"inbound", "contract_period"}
    )

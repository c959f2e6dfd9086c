"""Tests for ingestion from on-disk landing folders, using synthetic and deliberately malformed reports."""

import hashlib
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

from roamledger import Store
from roamledger.operators.volumes import contract_volumes
from roamledger.plans import billing, landing, monthly, reports
from roamledger.sources.landing import UNFINISHED_NAMES_CONF
from roamledger.streaming.landing import landing_watch_stream
from roamledger.streaming.runner import Polling
from roamledger.streaming.volumes import stream_contract_volumes
from tests.support import builders as make
from tests.support.builders import HOME, VISITOR
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    read_table_rows,
    values,
)
from tests.support.expected import expected_rows
from tests.support.site import HEADER, calls, report
from tests.support.stops import stop_after_next_commit, stop_before_writing


def test_load_stores_valid_rows_records_rejects_and_is_idempotent(site):
    content = report(
        calls(1),
        calls(2),
        calls(3, month="May"),
        calls(4, partner="XZZ99"),
        calls(5, country="Atlantis"),
    )
    site.land(content, f"{HOME}_USE_OUT_May (final) 100%.CSV")
    site.land(content)
    site.land(
        f"Calls - Billed,Calls - Net,Call Type,TADIG,Month\r\n6,1,GPRS,{HOME},2025-04-30".encode(),
        f"{VISITOR}_USE_IN_1.csv",
        "south",
    )
    site.land("Bévaland".encode("latin-1"), "latin_USE_1.csv")
    site.land(report(calls(8)), "notes.txt")
    site.land(report(calls(9)), source="stranger")

    added_df = site.run(landing.landing_to_monthly)

    assert values(
        added_df, "usage_month", "service_type", "volume", "service_uuid"
    ) == [
        (date(2025, 4, 1), "data", 6.0, None),
        (date(2025, 5, 1), "voice_mo", 2.0, "iot"),
    ]
    assert values(site.read("intake_log"), "status") == [
        "duplicate",
        "new",
        "new",
        "new",
        "no_source",
        "not_csv",
    ]
    assert (f"{HOME}_USE_OUT_May (final) 100%.CSV", "new") in values(
        site.read("intake_log"), "file_name", "status"
    )
    assert values(site.read("quarantined_files"), "file_name", "reason") == [
        ("latin_USE_1.csv", "bad_encoding")
    ]
    assert values(site.read("quarantined_report_lines"), "file_row", "reason") == [
        (3, "bad_month"),
        (5, "bad_country"),
    ]
    assert values(site.read("pairs_without_deal"), "hpmn", "vpmn", "line_count") == [
        (HOME, "XZZ99", 1)
    ]
    registered_df = site.read("monthly_usage").join(
        site.read("file_registry"), "file_uuid"
    )
    assert values(registered_df, "org_name", "volume") == [
        ("north", 2.0),
        ("south", 6.0),
    ]

    assert site.run(landing.landing_to_monthly).isEmpty()
    assert values(site.read("monthly_usage"), "volume") == [2.0, 6.0, 7.0, 100.0]
    assert site.read("file_registry").count() == 3


def test_month_end_run_resumes_after_failure_in_either_stage(site):
    site.land(report(calls(5), calls(6)))
    with stop_before_writing("file_registry"):
        site.run(landing.landing_to_contract_volumes)
    assert values(site.read("monthly_usage"), "volume") == [7.0, 100.0]
    with stop_after_next_commit():
        site.run(landing.landing_to_contract_volumes, keep="sum")

    resumed_df = site.run(landing.landing_to_contract_volumes)

    assert values(
        resumed_df, "contract_uuid", "volume_before", "volume_after", "added_rows"
    ) == [("deal", 100.0, 111.0, 1)]
    assert_same_rows(
        site.read("contract_volumes"), contract_volumes(site.read("monthly_usage"))
    )
    last_write_dir = Store(site.spark, site.data_dir, site.out_dir).folders(
        "contract_volumes"
    )[-1]
    assert values(site.spark.read.parquet(last_write_dir), "contract_uuid") == ["deal"]


def test_month_end_run_drops_volumes_of_purged_files(site):
    site.run(landing.landing_to_contract_volumes)
    monthly.file_purge_cascade(site.spark, site.data_dir, site.out_dir, files=["old"])
    site.land(report(calls(5)))

    changes_df = site.run(landing.landing_to_contract_volumes)

    assert values(changes_df, "volume_before", "volume_after", "added_rows") == [
        (0.0, 5.0, 1)
    ]
    assert values(site.read("contract_volumes"), "contract_uuid", "volume") == [
        ("deal", 5.0)
    ]


def test_reload_of_listed_files_reassigns_rows_to_new_deal_and_preserves_uuids(site):
    site.land(report(calls(1, month="202503")))
    site.land(report(calls(2), calls(3, partner="XZZ99")))
    site.run(landing.landing_to_monthly)
    (stored_uuid,) = values(
        site.read("monthly_usage").filter("volume = 2"), "monthly_uuid"
    )
    make.add_rows(
        site.data_dir,
        "deals",
        [make.deal("renewal", "2025-05-01", visitor_pmns=[VISITOR, "XZZ99"])],
    )
    monthly.monthly_contract_backfill(site.spark, site.data_dir, site.out_dir)

    reloaded_df = site.run(landing.landing_reload, listed_only=True)

    assert values(reloaded_df, "volume", "stored_uuid") == [
        (2.0, stored_uuid),
        (3.0, None),
    ]
    loaded_df = site.read("monthly_usage").filter("file_uuid != 'old'")
    assert values(loaded_df, "volume", "contract_uuid") == [
        (1.0, "deal"),
        (2.0, "renewal"),
        (3.0, "renewal"),
    ]
    assert stored_uuid in values(loaded_df, "monthly_uuid")
    assert site.read("pairs_without_deal").isEmpty()


def test_reload_after_mapping_change_matches_fresh_load(site):
    site.land(report(calls(5), calls(6, month="202504", country="Atlantis")))
    site.run(landing.landing_to_monthly)
    (stored_uuid,) = values(
        site.read("monthly_usage").filter("volume = 5"), "monthly_uuid"
    )
    links = [
        {"link_uuid": key, "monthly_uuid": ref}
        for key, ref in (("a", stored_uuid), ("b", "other"), ("c", None))
    ]
    make.add_rows(site.data_dir, "imsi_links", links)
    mappings_df = make.make_df(
        site.spark,
        "service_mappings",
        [make.mapping(service_col=None, service_name="voice_mt")],
    )
    Store(site.spark, site.data_dir, site.out_dir).save("service_mappings", mappings_df)

    site.run(landing.landing_reload)

    expected = [("voice_mt", 5.0), ("voice_mt", 6.0)]
    assert (
        values(
            site.read("monthly_usage").filter("file_uuid != 'old'"),
            "service_type",
            "volume",
        )
        == expected
    )
    assert (
        values(site.read("usage_lines"), "service_type", "volume_charged") == expected
    )
    assert site.read("quarantined_report_lines").isEmpty()
    assert values(site.read("load_audit"), "quarantined", "stored_rows") == [(0, 2)]
    assert values(site.read("imsi_links"), "link_uuid", "monthly_uuid") == [
        ("a", None),
        ("b", "other"),
        ("c", None),
    ]


def test_loaded_reports_propagate_to_disputes_statements_and_streaming_totals(site):
    job_args = (site.spark, site.data_dir, site.out_dir)
    make.add_rows(
        site.data_dir, "usage_lines", [make.line(line_id=2**50, call_month="202401")]
    )
    site.land(report(calls(2), calls(3)))
    site.land(report(calls(7, month="202504"), calls(7, month="202504")))
    with stop_before_writing("disputes"):
        site.run(landing.landing_to_reconciliation)
    opened_df = site.run(landing.landing_to_reconciliation)
    site.land(
        report(calls(1, partner=HOME), calls(4, partner=HOME)),
        f"{VISITOR}_USE_IN_1.csv",
    )

    resolved_df = site.run(landing.landing_to_reconciliation)

    change_cols = ("home_volume", "status_before", "status", "added_lines")
    assert values(opened_df, *change_cols) == [
        (5.0, None, "home_only", 2),
        (14.0, None, "home_only", 2),
    ]
    assert values(resolved_df, *change_cols) == [(5.0, "home_only", "agreed", 2)]
    assert site.run(landing.landing_to_reconciliation).isEmpty()
    assert (
        len(set(values(site.read("usage_lines"), "line_id")))
        == site.read("usage_lines").count()
        == 7
    )
    assert values(site.read("disputes"), "home_volume") == [10.0, 14.0]
    assert values(billing.pay_receive_reconciliation(*job_args), "status") == [
        "agreed",
        "home_only",
        "home_only",
    ]
    assert values(billing.partner_statement(*job_args), "voice_mo_charge") == [3.0]
    assert values(stream_contract_volumes(*job_args), "volume") == [
        7.0,
        100.0 + 3 + 7 + 4,
    ]


def test_purge_deletes_file_lines_and_next_load_restores_them_without_duplicates(site):
    site.land(report(calls(5), calls(6, partner="XZZ99")))
    site.run(landing.landing_to_monthly)
    monthly.file_purge_cascade(
        site.spark, site.data_dir, site.out_dir, files=site.read("file_registry")
    )
    assert (
        site.read("usage_lines").isEmpty() and site.read("pairs_without_deal").isEmpty()
    )

    site.run(landing.landing_to_monthly)
    assert values(site.read("usage_lines"), "volume_charged") == [5.0, 6.0]


def test_archive_restored_to_landing_folders_loads_same_rows(
    spark, sample_tables, tmp_path
):
    files = sorted(
        read_table_rows(sample_tables, "landing_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )
    delivery_counts = Counter()
    for mtime, file in enumerate(files, 1_750_000_000):
        delivery_counts[file["file_name"]] += 1
        path = Path(
            tmp_path,
            f"delivery {delivery_counts[file['file_name']]}",
            file["org_name"],
            file["file_name"],
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"] or b"")
        os.utime(path, (mtime, mtime))

    added_df = landing.landing_to_monthly(
        spark, sample_tables, landing_dir=str(tmp_path)
    )

    assert_same_rows(added_df, expected_rows("landing_to_monthly", sample_tables))


def test_recovery_ingests_unloaded_file_once_under_earliest_registration(site):
    unloaded_csv = report(calls(5))
    loaded_csv = report(calls(6))
    registrations = [
        ("later", unloaded_csv, "2025-02-01"),
        ("first", unloaded_csv, "2025-01-01"),
        ("old", loaded_csv, "2025-01-01"),
    ]
    make.add_rows(
        site.data_dir,
        "file_registry",
        [
            {
                "file_uuid": uuid,
                "sha_256_hash": hashlib.sha256(content).hexdigest(),
                "uploaded_at": make.utc_datetime(day),
            }
            for uuid, content, day in registrations
        ],
    )
    site.land(unloaded_csv)
    site.land(loaded_csv)

    assert values(
        site.run(landing.landing_restart_recovery), "file_uuid", "volume_checksum"
    ) == [("first", 5.0)]
    assert site.run(landing.landing_restart_recovery).isEmpty()
    assert values(site.read("monthly_usage"), "file_uuid", "volume") == [
        ("first", 5.0),
        ("old", 7.0),
        ("old", 100.0),
    ]
    assert site.read("file_registry").count() == 3


def test_file_registration_is_idempotent_with_deterministic_uuids(site):
    site.land(report(calls(1)))
    site.land(b"not a report")
    site.run(landing.file_registry_append)
    uuids = values(site.read("file_registry"), "file_uuid")

    assert values(
        site.run(landing.file_registry_append), "stored_uuid", "registrations"
    ) == [(uuid, 1) for uuid in uuids]
    site.out_dir += "-elsewhere"
    site.run(landing.file_registry_append)
    assert values(site.read("file_registry"), "file_uuid") == uuids
    assert len(set(uuids)) == 2


def test_report_parsing_ignores_column_order(site):
    site.land(report(calls(3)))
    site.land(
        report(
            ",".join(calls(3).split(",")[::-1]),
            header=",".join(HEADER.split(",")[::-1]),
        )
    )
    lines_df = site.run(landing.landing_to_usage).drop("file_id")
    assert (lines_df.count(), lines_df.distinct().count()) == (2, 1)


def test_large_report_is_repartitioned_and_preserves_record_numbers(site):
    remark = '"' + "a, b\n" * 30 + '"'
    records = [f"{calls(i)},{remark}" for i in range(1, 30_001)]
    site.land(report(*records, header=f"{HEADER},Remark"))
    site.land(report(*records))
    site.land(report(calls(1)))

    lines_df = site.run(landing.landing_to_usage)

    assert values(lines_df, "file_row", "volume_charged") == [
        (1, 1.0),
        *((i, float(i)) for i in range(1, 30_001)),
    ]
    assert values(site.read("quarantined_files"), "reason") == ["long_record"]
    assert "hashpartitioning(file_id" in get_final_plan(
        site.run(reports.report_csv_read)
    )


def test_malformed_files_are_quarantined_with_reason(site):
    site.land(report('1,"two\r\n""lines"""', header="A,B"))
    site.land(report("1,2,3", header="A,B"))
    site.land(report(header="A,a!"))
    site.land(b"only a title\n\n")

    records_df = site.run(reports.report_csv_read)

    assert values(records_df.filter("problem IS NULL"), "cells.cell_text") == [
        ["1", 'two\r\n"lines"']
    ]
    assert values(site.read("quarantined_files"), "reason") == [
        "long_record",
        "no_header",
        "repeated_name",
    ]


def test_watch_stream_ingests_exactly_once_across_failures(site):
    site.land(report(calls(1)))
    site.land(b"\xff")
    with stop_before_writing("file_registry"):
        site.run(landing_watch_stream)
    with stop_after_next_commit():
        site.run(landing_watch_stream)
    site.land(report(calls(1)), source="south")
    site.land(report(calls(2, month="202501")))

    assert values(site.run(landing_watch_stream), "org_name", "volume") == [
        ("north", 1.0),
        ("north", 2.0),
    ]
    assert values(site.read("monthly_usage"), "volume") == [1.0, 2.0, 7.0, 100.0]
    assert site.read("file_registry").count() == 3
    assert values(site.read("quarantined_files"), "reason") == ["bad_encoding"]


def test_watch_stream_in_follow_mode_ingests_file_added_while_running(site, settings):
    settings({UNFINISHED_NAMES_CONF: r"^\."})

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            site.run,
            landing_watch_stream,
            polling=Polling(follow=True, poll_seconds=0.5),
        )
        wait_for(lambda: site.spark.streams.active)
        (query,) = site.spark.streams.active
        try:
            wait_for(lambda: query.recentProgress)
            site.land(report(calls(4)))
            wait_for(lambda: not site.read("file_registry").isEmpty())
        finally:
            query.stop()
    assert values(future.result(), "volume") == [4.0]

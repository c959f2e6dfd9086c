from datetime import UTC, date, datetime
from functools import partialmethod

import pytest

from roamledger import Store
from roamledger.cli import jobs
from roamledger.plans import landing, monthly
from roamledger.sources.tables import stream_table
from roamledger.streaming.runner import Polling
from roamledger.streaming.usage import (
    latest_lines,
    stream_commitment_alerts,
    stream_monthly_upsert,
    stream_pay_receive_match,
)
from roamledger.streaming.volumes import stream_stored_volumes
from tests.support import builders as make
from tests.support.compare import assert_same_rows, read_table_rows, values
from tests.support.expected import expected_rows
from tests.support.site import calls, report
from tests.support.stops import stop_after_next_commit, stop_before_writing

STREAMED_TABLES = {
    "landing_watch_stream": "landing_files",
    "stream_feed_activity": "landing_files",
    "stream_monthly_upsert": "usage_lines",
    "stream_pay_receive_match": "usage_lines",
    "stream_contract_volumes": "monthly_usage",
    "stream_commitment_alerts": "daily_usage",
}
STATIC_TABLES = (
    "deals",
    "feed_sources",
    "service_mappings",
    "country_names",
    "file_registry",
)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_result_is_unaffected_by_batch_boundaries_and_replay(
    spark, odd_tables, tmp_path, out_dir, name, table
):
    rows = read_table_rows(odd_tables, table)
    if table == "landing_files":
        rows.sort(key=lambda row: (row["landed_at"], row["file_id"]))
    batch_size = len(rows) // 3
    data_dir = make.write_tables(
        tmp_path / "data",
        **{
            static_table: read_table_rows(odd_tables, static_table)
            for static_table in STATIC_TABLES
        }
    )

    make.add_rows(data_dir, table, rows[:batch_size])
    with stop_after_next_commit():
        jobs()[name](spark, data_dir, out_dir)
    make.add_rows(data_dir, table, rows[batch_size : 2 * batch_size])
    make.add_rows(data_dir, table, rows[2 * batch_size :])
    result_df = jobs()[name](
        spark, data_dir, out_dir, polling=Polling(files_per_batch=1)
    )

    assert Store(spark, data_dir, out_dir).commit_number == 3
    assert_same_rows(result_df, expected_rows(name, odd_tables))


def test_long_running_stream_compacts_output_without_changing_result(
    spark, odd_tables, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(
        Store,
        "merge_small_changes",
        partialmethod(Store.merge_small_changes, changes_per_merge=2),
    )
    data_dir = make.write_tables(
        tmp_path / "data", deals=read_table_rows(odd_tables, "deals")
    )
    for offset in range(4):
        make.add_rows(
            data_dir,
            "daily_usage",
            read_table_rows(odd_tables, "daily_usage")[offset::4],
        )

    alerts_df = stream_commitment_alerts(
        spark, data_dir, out_dir, Polling(files_per_batch=1)
    )

    assert_same_rows(alerts_df, expected_rows("stream_commitment_alerts", odd_tables))
    assert len(Store(spark, data_dir, out_dir).folders("commitment_alerts")) == 2


def test_upsert_ignores_stale_lines_and_deduplicates_quarantined_lines(
    spark, tmp_path, out_dir
):
    invalid_lines = [
        make.line(line_id=1, call_month="May"),
        make.line(line_id=2, home_pmn_code=None),
    ]
    data_dir = make.write_tables(
        tmp_path / "data",
        usage_lines=[make.line(line_id=9, volume_charged=9.0), *invalid_lines],
    )
    stream_monthly_upsert(spark, data_dir, out_dir)
    make.add_rows(
        data_dir,
        "usage_lines",
        [make.line(line_id=5, volume_charged=5.0), *invalid_lines],
    )

    assert values(
        stream_monthly_upsert(spark, data_dir, out_dir), "line_id", "volume"
    ) == [(9, 9.0)]
    quarantined_df = Store(spark, data_dir, out_dir).read("live_quarantined_lines")
    assert values(quarantined_df, "line_id", "reason") == [
        (1, "bad_month"),
        (2, "no_pair"),
    ]


def test_late_rows_backdate_alerts_and_credits_retract_them(spark, tmp_path, out_dir):
    deal = make.deal(
        inbound=make.side(commitments=[make.volume_commitment("commitment", 100)])
    )
    data_dir = make.write_tables(
        tmp_path / "data",
        deals=[deal],
        daily_usage=[make.daily_row("2025-05-10", 85.0)],
    )

    def refresh_alerts():
        return values(
            stream_commitment_alerts(spark, data_dir, out_dir),
            "level_pct",
            "reached_on",
            "running_volume",
        )

    assert refresh_alerts() == [
        (50, date(2025, 5, 10), 85.0),
        (80, date(2025, 5, 10), 85.0),
    ]
    make.add_rows(
        data_dir,
        "daily_usage",
        [make.daily_row("2025-05-01", 50.0), make.daily_row("2025-05-02", -60.0)],
    )
    assert refresh_alerts() == [(50, date(2025, 5, 1), 50.0)]


def test_rejected_lines_are_excluded_from_state_store(spark, tmp_path):
    lines = [make.line(), *(make.line(call_month="May") for _ in range(20))]
    stream_df = stream_table(
        spark, make.write_tables(tmp_path / "data", usage_lines=lines), "usage_lines"
    )
    writer = latest_lines(stream_df).writeStream.trigger(availableNow=True)
    query = writer.start(
        format="noop",
        outputMode="update",
        checkpointLocation=str(tmp_path / "progress"),
    )
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1]


def test_stored_volumes_reflect_loads_updates_and_purges_across_restart(site):
    job_args = (site.spark, site.data_dir, site.out_dir)

    def refresh_totals():
        return values(
            stream_stored_volumes(*job_args),
            "contract_uuid",
            "item",
            "volume",
            "row_count",
        )

    assert refresh_totals() == [
        ("deal", "iot", 100.0, 1),
        ("other", "voice_mo", 7.0, 1),
    ]
    site.land(report(calls(-100)))
    site.run(landing.landing_to_monthly)
    with stop_after_next_commit():
        refresh_totals()
    assert refresh_totals() == [("deal", "iot", 0.0, 2), ("other", "voice_mo", 7.0, 1)]

    make.add_rows(
        site.data_dir,
        "monthly_usage",
        [make.monthly_row(volume=float("nan"), contract_uuid="outdated")],
    )
    assert [contract for contract, *_ in refresh_totals()] == [
        "deal",
        "other",
        "outdated",
    ]
    make.add_rows(site.data_dir, "usage_lines", [make.line(volume_charged=3.0)])
    monthly.usage_to_monthly_merge(*job_args)
    assert refresh_totals() == [("deal", "iot", 3.0, 3), ("other", "voice_mo", 7.0, 1)]

    monthly.file_purge_cascade(*job_args, files=["old"])
    assert refresh_totals() == [("deal", "iot", -97.0, 2)]
    last_commit = Store(*job_args).commit_number
    assert (
        refresh_totals() == [("deal", "iot", -97.0, 2)]
        and Store(*job_args).commit_number == last_commit
    )


def test_loaded_reports_match_imported_reports_until_purged(site):
    job_args = (site.spark, site.data_dir, site.out_dir)

    def refresh_statuses():
        return [
            status
            for _, status in values(
                stream_pay_receive_match(*job_args), "usage_month", "status"
            )
        ]

    def import_visiting_line(month):
        visiting_line = make.line(
            file_type="visiting",
            call_month=month,
            received_at=datetime(2025, 6, 20, tzinfo=UTC),
        )
        make.add_rows(site.data_dir, "usage_lines", [visiting_line])

    import_visiting_line("202505")
    site.land(report(calls(1, month="202504"), calls(2)))
    site.run(landing.landing_to_monthly)
    assert refresh_statuses() == ["home_only", "matched"]
    import_visiting_line("202504")
    assert refresh_statuses() == ["matched", "matched"]

    monthly.file_purge_cascade(*job_args, files=site.read("file_registry"))
    assert refresh_statuses() == ["visiting_only", "visiting_only"]
    last_commit = Store(*job_args).commit_number
    assert (
        refresh_statuses() == ["visiting_only", "visiting_only"]
        and Store(*job_args).commit_number == last_commit
    )


def test_live_monthly_table_ingests_only_committed_loads(site):
    def refresh_volumes():
        return values(
            stream_monthly_upsert(site.spark, site.data_dir, site.out_dir),
            "volume",
            "contract_uuid",
        )

    make.add_rows(site.data_dir, "usage_lines", [make.line(volume_charged=9.0)])
    site.land(report(calls(1), calls(2), calls(3, month="May")))
    with stop_before_writing("file_registry"):
        site.run(landing.landing_to_monthly)
    assert refresh_volumes() == [(9.0, "deal")]

    site.run(landing.landing_to_monthly)
    with stop_after_next_commit():
        refresh_volumes()
    assert refresh_volumes() == [(2.0, "deal"), (9.0, "deal")]
    assert values(site.read("live_quarantined_lines"), "reason") == ["bad_month"]

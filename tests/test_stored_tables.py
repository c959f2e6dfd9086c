"""Tests for the persisted output and idempotency of the maintenance and export jobs."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from roamledger import Store
from roamledger.operators.integrity import PRIMARY_KEYS, purge_files
from roamledger.operators.volumes import contract_volumes
from roamledger.plans import billing, monthly, usage, volumes
from tests.support import builders as make
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    read_table_rows,
    values,
)
from tests.support.expected import expected_rows
from tests.support.stops import stop_before_writing


def test_merge_preserves_uuids_and_is_idempotent(spark, odd_tables, out_dir):
    merged_rows = collect_rows(
        monthly.usage_to_monthly_merge(spark, odd_tables, out_dir)
    )
    stored_rows = collect_rows(Store(spark, odd_tables, out_dir).read("monthly_usage"))
    uuids = {row["monthly_uuid"] for row in stored_rows}
    assert len(uuids) == len(stored_rows) == len(merged_rows)
    assert uuids > {
        row["monthly_uuid"] for row in read_table_rows(odd_tables, "monthly_usage")
    }
    folders = Store(spark, odd_tables, out_dir).folders("monthly_usage")

    rerun_df = monthly.usage_to_monthly_merge(spark, odd_tables, out_dir)

    store = Store(spark, odd_tables, out_dir)
    assert "inserted" not in values(rerun_df, "merge_action")
    assert_same_rows(store.read("monthly_usage"), stored_rows)
    assert store.folders("monthly_usage") == folders
    assert "Join" not in get_final_plan(contract_volumes(store.read("monthly_usage")))
    quarantined_df = store.read("quarantined_lines").select(
        "line_id", "file_uuid", "reason"
    )
    assert_same_rows(quarantined_df, expected_rows("usage_quarantine", odd_tables))


def test_every_line_is_accepted_or_quarantined_with_all_columns(
    spark, odd_tables, out_dir
):
    usage.usage_quarantine(spark, odd_tables, out_dir)
    store = Store(spark, odd_tables, out_dir)
    combined_df = store.read("accepted_lines").union(
        store.read("quarantined_lines").drop("reason")
    )
    assert_same_rows(
        combined_df,
        {
            row["line_id"]: row for row in read_table_rows(odd_tables, "usage_lines")
        }.values(),
    )


def test_strict_quarantine_raises_on_invalid_line_without_committing(
    spark, tmp_path, out_dir
):
    data_dir = make.write_tables(tmp_path / "data", usage_lines=[make.line(line_id=1)])
    usage.usage_quarantine(spark, data_dir, out_dir, strict=True)
    make.add_rows(
        data_dir,
        "usage_lines",
        [make.line(line_id=2), make.line(line_id=3, home_country="xho")],
    )

    with pytest.raises(ValueError, match="line 3 .* bad_country"):
        usage.usage_quarantine(spark, data_dir, out_dir, strict=True)
    assert values(
        Store(spark, data_dir, out_dir).read("accepted_lines"), "line_id"
    ) == [1]


def test_read_pair_prunes_partitions(spark, odd_tables, out_dir):
    usage.operator_pair_split(spark, odd_tables, out_dir)
    pair_df = usage.read_pair(Store(spark, odd_tables, out_dir), "XAA01", "XCC_3")

    unique_lines = {
        row["line_id"]: row for row in read_table_rows(odd_tables, "usage_lines")
    }.values()
    assert_same_rows(
        pair_df,
        [
            row
            for row in unique_lines
            if (row["home_pmn_code"], row["visitor_pmn_code"]) == ("XAA01", "XCC_3")
        ],
    )
    assert "PartitionFilters: [isnotnull(pair_bucket" in get_final_plan(pair_df)


def test_interrupted_purge_can_be_retried_without_creating_orphans(
    spark, odd_tables, out_dir
):
    with stop_before_writing("imsi_links"):
        monthly.file_purge_cascade(spark, odd_tables, out_dir)
    expected_effects = expected_rows("file_purge_cascade", odd_tables)
    assert_same_rows(
        monthly.file_purge_cascade(spark, odd_tables, out_dir), expected_effects
    )

    deleted_keys = {
        row["row_uuid"] for row in expected_effects if row["effect"] == "deleted"
    }
    for table, key in PRIMARY_KEYS.items():
        original_keys = {row[key] for row in read_table_rows(odd_tables, table)}
        assert values(Store(spark, odd_tables, out_dir).read(table), key) == sorted(
            original_keys - deleted_keys
        )
    assert_same_rows(
        monthly.orphan_references(spark, odd_tables, out_dir),
        expected_rows("orphan_references", odd_tables),
    )
    assert monthly.file_purge_cascade(spark, odd_tables, out_dir).isEmpty()


def test_purge_accepts_explicit_file_list(spark, tmp_path, out_dir):
    data_dir = make.write_tables(
        tmp_path / "data",
        monthly_usage=[
            make.monthly_row(monthly_uuid="gone"),
            make.monthly_row(monthly_uuid="stays", file_uuid="other"),
        ],
        imsi_links=[
            {
                "link_uuid": "link",
                "daily_uuid": "dangling",
                "monthly_uuid": "gone",
                "imsi": "",
            }
        ],
    )
    effects_df = monthly.file_purge_cascade(
        spark, data_dir, out_dir, files=["file", "file", "unknown"]
    )

    assert values(effects_df, "row_uuid", "effect") == [
        ("gone", "deleted"),
        ("link", "monthly_cleared"),
    ]
    assert values(
        Store(spark, data_dir, out_dir).read("imsi_links"), "daily_uuid", "monthly_uuid"
    ) == [("dangling", None)]


def test_purge_does_not_recompute_affected_rows_for_each_output(spark, odd_tables):
    tables = {table: Store(spark, odd_tables).read(table) for table in PRIMARY_KEYS}

    purge_result = purge_files(
        tables, tables["file_registry"].filter("hash(file_uuid) % 2 = 0")
    )

    assert "FileScan" not in get_final_plan(purge_result.effects)
    assert get_final_plan(purge_result.tables["imsi_links"]).count("FileScan") == 1
    assert "FileScan" not in get_final_plan(purge_result.files)


@pytest.mark.parametrize("files", [[], [None], ["gone", "gone", None]])
def test_purge_handles_null_keys_and_duplicate_rows(spark, tmp_path, out_dir, files):
    rows = [
        make.monthly_row(file_uuid=file, monthly_uuid=f"of {file}")
        for file in ("gone", "kept", "kept", None)
    ]
    rows.append(make.monthly_row(file_uuid="gone", monthly_uuid=None))
    foreign_keys = ["of gone", "of gone", "of kept", "of None", None]
    links = [{"link_uuid": f"to {key}", "monthly_uuid": key} for key in foreign_keys]
    data_dir = make.write_tables(
        tmp_path / "data", monthly_usage=rows, imsi_links=links
    )

    effects_df = monthly.file_purge_cascade(spark, data_dir, out_dir, files=files)

    store = Store(spark, data_dir, out_dir)
    deleted_counts = Counter(
        row["monthly_uuid"] for row in rows if row["file_uuid"] in files
    )
    assert (
        Counter(values(effects_df.filter("effect = 'deleted'"), "row_uuid"))
        == deleted_counts
    )
    assert store.read("monthly_usage").count() == len(rows) - deleted_counts.total()
    expected_link_counts = Counter(
        None if key in deleted_counts else key for key in foreign_keys
    )
    assert (
        Counter(values(store.read("imsi_links"), "monthly_uuid"))
        == expected_link_counts
    )


def test_compaction_partitions_by_month_preserves_links_and_is_idempotent(
    spark, odd_tables, out_dir
):
    compacted_rows = collect_rows(
        monthly.monthly_compaction(spark, odd_tables, out_dir)
    )
    store = Store(spark, odd_tables, out_dir)
    (folder,) = store.folders("monthly_usage")
    assert {path.name for path in Path(folder).glob("month=*")} == {
        f"month={row['usage_month']:%Y-%m}" for row in compacted_rows
    }

    rerun_df = monthly.monthly_compaction(spark, odd_tables, out_dir)

    assert_same_rows(rerun_df, [row | {"merged_rows": 1} for row in compacted_rows])
    for table in ("monthly_usage", "imsi_links"):
        assert_same_rows(
            Store(spark, odd_tables, out_dir).read(table), store.read(table)
        )


def test_month_filter_prunes_partitions_after_compaction(spark, tmp_path, out_dir):
    rows = [make.monthly_row("2025-04-01"), make.monthly_row("2025-05-01", 5.0)]
    data_dir = make.write_tables(tmp_path / "data", monthly_usage=rows)
    monthly.monthly_compaction(spark, data_dir, out_dir)
    store = Store(spark, data_dir, out_dir)
    # Corrupt April's file so the read fails unless that partition is pruned.
    (april_file,) = Path(store.folders("monthly_usage")[0]).glob(
        "month=2025-04/*.parquet"
    )
    april_file.write_bytes(b"no Parquet")
    assert values(
        store.read("monthly_usage").filter(
            col("usage_month") == make.utc_datetime("2025-05-01")
        ),
        "volume",
    ) == [5.0]


def test_compacted_table_supports_appends(spark, tmp_path, out_dir):
    data_dir = make.write_tables(
        tmp_path / "data", monthly_usage=[make.monthly_row("2025-05-01 03:00")]
    )
    monthly.monthly_compaction(spark, data_dir, out_dir)
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        transaction.append(
            "monthly_usage",
            make.make_df(spark, "monthly_usage", [make.monthly_row("2025-06-01")]),
        )
    assert values(store.read("monthly_usage"), "usage_month") == [
        make.utc_datetime("2025-05-01"),
        make.utc_datetime("2025-06-01"),
    ]


def test_backfill_lists_files_to_reload(spark, odd_tables, out_dir):
    misfiled_counts = Counter(
        values(
            monthly.monthly_contract_backfill(spark, odd_tables, out_dir), "file_uuid"
        )
    )
    stored_df = Store(spark, odd_tables, out_dir).read("files_to_reload")
    assert values(stored_df, "file_uuid", "misfiled_rows") == sorted(
        misfiled_counts.items()
    )


def test_volumes_can_be_refreshed_for_single_contract(spark, tmp_path, out_dir):
    rows = [
        make.monthly_row(volume=1.0, contract_uuid=contract_uuid)
        for contract_uuid in ("one", "other")
    ]
    data_dir = make.write_tables(tmp_path / "data", monthly_usage=rows)
    volumes.contract_volumes(spark, data_dir, out_dir)
    make.add_rows(data_dir, "monthly_usage", rows)

    assert values(
        volumes.contract_volumes(spark, data_dir, out_dir, contract_uuid="one"),
        "volume",
    ) == [2.0]
    stored_df = Store(spark, data_dir, out_dir).read("contract_volumes")
    assert values(stored_df, "contract_uuid", "volume") == [
        ("one", 2.0),
        ("other", 1.0),
    ]

    monthly.file_purge_cascade(spark, data_dir, out_dir, files=["file"])
    assert volumes.contract_volumes(
        spark, data_dir, out_dir, contract_uuid="one"
    ).isEmpty()
    assert values(
        Store(spark, data_dir, out_dir).read("contract_volumes"), "contract_uuid"
    ) == ["other"]


def test_disputes_table_contains_all_non_agreed_rows(spark, odd_tables, out_dir):
    reconciled_df = billing.pay_receive_reconciliation(spark, odd_tables, out_dir)
    assert_same_rows(
        Store(spark, odd_tables, out_dir).read("disputes"),
        reconciled_df.filter("status != 'agreed'"),
    )


def test_statements_are_written_as_csv_with_header_partitioned_by_month(
    spark, tmp_path, out_dir
):
    lines = [
        make.line(file_type="visiting", call_month=month)
        for month in ("202504", "202505")
    ]
    data_dir = make.write_tables(tmp_path / "data", usage_lines=lines)
    statements_df = billing.partner_statement(spark, data_dir, out_dir)

    (folder,) = Store(spark, data_dir, out_dir).folders("partner_statements")
    (april_file,) = Path(folder).glob("month=2025-04/*.csv")
    assert april_file.read_text().splitlines() == [
        ",".join(statements_df.columns),
        "XVI01,XHO01,2025-04-01,EUR,1.0,0.0,0.0,0.0,0.0,0.0,1.0",
    ]

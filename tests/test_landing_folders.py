"""Tests that no landing file is missed or read unnecessarily, using synthetic and deliberately malformed files."""

import os
import random

from roamledger import Store
from roamledger.plans import landing, reports
from roamledger.sources.landing import UNFINISHED_NAMES_CONF
from roamledger.streaming.landing import landing_watch_stream, stream_feed_activity
from roamledger.streaming.runner import Polling
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.site import calls, report
from tests.test_csv_reports import random_file

MAX_FILE_LENGTH_CONF = "spark.sql.sources.binaryFile.maxLength"


def test_intake_includes_empty_hidden_and_nested_files(site, settings):
    site.land(b"", "empty_USE_.csv")
    site.land(report(calls(1)), "_USE_OUT_x.csv")
    site.land(report(calls(2)), "2025/nested_USE_.csv")
    site.land(report(calls(3)), ".upload_USE_.csv")
    site.land(b"stray", "stray.csv", source="")
    statuses = [
        ("_USE_OUT_x.csv", "new"),
        ("empty_USE_.csv", "empty"),
        ("nested_USE_.csv", "new"),
        ("stray.csv", "no_source"),
    ]

    assert (
        site.run(landing.landing_file_intake).filter("sha_256_hash IS NULL").count()
        == 1
    )
    assert values(site.read("intake_log"), "file_name", "status") == [
        (".upload_USE_.csv", "new"),
        *statuses,
    ]
    assert values(site.run(reports.report_csv_read), "problem") == [
        None,
        None,
        None,
        "no_header",
    ]

    settings({UNFINISHED_NAMES_CONF: r"^\."})
    assert site.run(landing.landing_file_intake).count() == len(statuses)


def test_feed_activity_counts_every_file_across_batches(site):
    for content in (b"", b"one", b"one"):
        site.land(content)
    site.run(stream_feed_activity, polling=Polling(files_per_batch=2))
    later_file = site.land(b"other", "_hidden.zip")
    os.utime(later_file, (1_750_000_000 + 6 * 86_400,) * 2)

    windows = values(
        site.run(stream_feed_activity),
        "file_count",
        "byte_count",
        "empty_count",
        "distinct_contents",
    )

    assert windows == [(1, 5, 0, 1)] * 6 + [(3, 6, 1, 1)] * 6 + [(4, 11, 1, 2)]


def test_oversized_files_do_not_fail_job_and_valid_reports_are_loaded(site, settings):
    settings({MAX_FILE_LENGTH_CONF: "1000"})
    site.land(bytes(5_000), "backup.zip")
    site.land(report(*map(calls, range(1, 201))))
    site.land(report(*map(calls, range(1, 201)), calls(1) + ",one field too many"))
    assert values(site.run(landing.landing_to_monthly, keep="sum"), "volume") == [
        20_100.0
    ]
    assert values(site.read("load_audit"), "outcome", "record_count") == [
        ("loaded", 200),
        ("long_record", 0),
    ]
    sorted_lines = values(site.read("usage_lines"), "line_id", "volume_charged")
    assert [volume for _, volume in sorted_lines] == list(range(1, 201))

    site.land(report(*map(calls, range(1, 301))))
    assert values(site.run(landing_watch_stream), "volume") == [300.0]


def test_chunked_read_matches_whole_file_read(site, settings):
    rng = random.Random(2)
    for i in range(400):
        noise = "".join(
            rng.choices([*'"",\n\n\raé', "\r\n"], k=rng.randrange(40))
        ).encode()
        content = (
            random_file(rng)
            if i % 2
            else ",".join("abcdefghijklmnop").encode() + b"\n" + noise
        )
        site.land(
            rng.choice([b"", b"\xef\xbb\xbf"]) + content,
            source=rng.choice(["north", "south", "south"]),
        )
    jobs = (
        reports.report_csv_read,
        reports.report_header_columns,
        reports.report_column_types,
    )
    whole_file_results = [collect_rows(site.run(job)) for job in jobs]

    settings({MAX_FILE_LENGTH_CONF: "4"})

    for job, expected in zip(jobs, whole_file_results):
        assert_same_rows(site.run(job), expected)


def test_incremental_load_reads_only_new_or_modified_files_and_logs_only_changes(site):
    loaded_file = site.land(report(calls(1)))
    site.land(b"ruled out by its name", "notes.txt")
    site.run(landing.landing_to_monthly)
    assert values(
        site.read("intake_log").filter("status = 'not_csv'"), "sha_256_hash"
    ) == [None]
    # Change the content but preserve size and mtime, so the change is only detectable by reading the file.
    timestamps = (loaded_file.stat().st_mtime,) * 2
    loaded_file.write_bytes(report(calls(9)))
    os.utime(loaded_file, timestamps)
    site.land(report(calls(2)))

    assert values(site.run(landing.landing_to_monthly), "volume") == [2.0]
    last_write_dir = Store(site.spark, site.data_dir, site.out_dir).folders(
        "intake_log"
    )[-1]
    assert values(site.spark.read.parquet(last_write_dir), "status") == ["known", "new"]

    os.utime(loaded_file)
    assert values(site.run(landing.landing_to_monthly), "volume") == [9.0]

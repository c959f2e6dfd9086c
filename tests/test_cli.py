import re
from pathlib import Path

import pytest

from roamledger import Store, admin, cli
from tests.support import builders as make
from tests.support.compare import values

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = make.write_tables(
        tmp_path / "data", deals=[make.deal()], monthly_usage=[make.monthly_row()]
    )

    def run_job(job, *options):
        cli.main([job, data_dir, "--result-dir", str(tmp_path / "result"), *options])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_job


def test_job_parameters_are_exposed_as_cli_options(run):
    alerts_df = run(
        "deal_expiry_alerts", "--as-of", "2025-03-01", "--notice-days", "400"
    )
    assert values(alerts_df, "stage", "finishing", "pairs_at_risk") == [
        ("live", True, 1)
    ]


def test_streaming_jobs_accept_polling_options(run, out_dir):
    assert values(
        run("stream_contract_volumes", "--out-dir", out_dir, "--files-per-batch", "1"),
        "volume",
    ) == [10.0]


def test_readme_quick_start_produces_documented_refund(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    readme = Path(REPO_ROOT, "README.md").read_text()
    for command in re.findall(
        r"^python -m roamledger (.* demo/data.*)", readme, re.MULTILINE
    ):
        base_dirs = {"demo": tmp_path, "example": REPO_ROOT}
        cli.main(
            [
                str(base_dirs.get(arg.split("/")[0], Path()) / arg)
                for arg in command.split()
            ]
        )

    store = Store(spark, tmp_path / "demo/data", tmp_path / "demo/ledger")
    assert values(
        store.read("load_audit"),
        "line_count",
        "quarantined",
        "without_deal",
        "stored_rows",
    ) == [(5, 1, 1, 3)]
    assert values(store.read("settlements"), "net_due", "already_paid", "balance") == [
        pytest.approx((125, 300, -175))
    ]


def test_setup_preserves_existing_rows_and_rejects_type_mismatches(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    make.add_rows(data_dir, "feed_sources", [make.feed_source("north")])
    admin.create_tables(spark, data_dir)
    Path(tmp_path, "sources.json").write_text(
        '{"org_name": "south", "skip_rows": "one"}'
    )

    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        admin.import_rows(
            spark, data_dir, "feed_sources", str(tmp_path / "sources.json")
        )
    assert values(admin.show_table(spark, data_dir, "feed_sources"), "org_name") == [
        "north"
    ]
    assert admin.show_table(spark, data_dir, "deals").isEmpty()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())


def test_docs_list_every_job():
    text = Path(REPO_ROOT, "docs", "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(cli.jobs())

from pathlib import Path
from types import SimpleNamespace

import pytest

from roamledger import Store, admin
from roamledger.session import get_shared_dir
from roamledger.sources.manifest import ConcurrentWriteError
from roamledger.sources.store import COMMIT_COLUMN
from tests.support.builders import make_df, write_tables
from tests.support.compare import values


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        country_names=[
            {"spelling": "a", "iso3": "XAA"},
            {"spelling": "b", "iso3": "XBB"},
        ],
    )


def names(spark, **codes):
    return make_df(
        spark,
        "country_names",
        [{"spelling": spelling, "iso3": code} for spelling, code in codes.items()],
    )


def test_changes_are_applied_to_input_table_in_commit_order(spark, data_dir, out_dir):
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        transaction.append("country_names", names(spark, c="XCC"))
    for changes in ({"a": "NEW", "c": "NEW", "d": "NEW"}, {"a": "END"}):
        with store.transaction() as transaction:
            transaction.upsert("country_names", names(spark, **changes), ["spelling"])

    result_df = Store(spark, data_dir, out_dir).read_with_commits("country_names")
    assert values(result_df, "spelling", "iso3", COMMIT_COLUMN) == [
        ("a", "END", 3),
        ("b", "XBB", 0),
        ("c", "NEW", 2),
        ("d", "NEW", 2),
    ]
    assert values(Store(spark, data_dir).read("country_names"), "iso3") == [
        "XAA",
        "XBB",
    ]


def test_upsert_replaces_all_matching_rows_including_null_keys(
    spark, data_dir, out_dir
):
    store = Store(spark, data_dir, out_dir)
    store.save("notes", names(spark, a=None, b=None, c="XCC"))
    with store.transaction() as transaction:
        transaction.upsert("notes", names(spark, d=None), ["iso3"])
    assert values(store.read("notes"), "spelling") == ["c", "d"]

    admin.compact_table(spark, data_dir, "notes", out_dir)
    store.refresh()
    (folder,) = store.folders("notes")
    assert values(spark.read.parquet(folder), "spelling") == ["c", "d"]


@pytest.mark.parametrize("keys", [None, ["spelling"]])
def test_merge_small_changes_preserves_rows_and_reduces_folder_count(
    spark, data_dir, out_dir, keys
):
    store = Store(spark, data_dir, out_dir)
    changes = [("a", "1"), ("c", "2"), ("a", "3"), ("d", "4"), ("c", "5")]
    for spelling, code in changes:
        with store.transaction() as transaction:
            change_df = names(spark, **{spelling: code})
            if keys:
                transaction.upsert("country_names", change_df, keys)
            else:
                transaction.append("country_names", change_df)
        store.merge_small_changes("country_names", changes_per_merge=2)

    all_rows = [("a", "XAA"), ("b", "XBB"), *changes]
    reopened_store = Store(spark, data_dir, out_dir)
    assert [part.merges for part in reopened_store.parts("country_names")] == [2, 0]
    assert values(reopened_store.read("country_names"), "spelling", "iso3") == sorted(
        dict(all_rows).items() if keys else all_rows
    )


def test_overwrite_deletes_keys_without_new_rows_and_rewrites_only_affected_folders(
    spark, data_dir, out_dir
):
    store = Store(spark, data_dir, out_dir)
    for codes in ({"c": "XCC", "d": "XDD"}, {"e": "XEE"}):
        with store.transaction() as transaction:
            transaction.append("country_names", names(spark, **codes))

    with store.transaction() as transaction:
        transaction.overwrite(
            "country_names",
            names(spark, c="", f="").select("spelling"),
            names(spark, f="NEW"),
        )
    assert store.commits_in("country_names") == {0, 2, 3} and not store.only_grew_since(
        "country_names", 2
    )
    with store.transaction() as transaction:
        transaction.overwrite(
            "country_names", names(spark, a="").select("spelling"), names(spark)
        )

    assert store.commits_in("country_names") == {2, 3, 4}
    assert values(
        Store(spark, data_dir, out_dir).read("country_names"), "spelling"
    ) == ["b", "d", "e", "f"]


def test_replacing_table_does_not_delete_old_files(spark, data_dir, out_dir):
    store = Store(spark, data_dir, out_dir)
    previous_df = store.save("country_names", names(spark, c="XCC"))
    store.save("country_names", names(spark, d="XDD"))
    assert values(store.read("country_names"), "spelling") == ["d"]
    assert values(previous_df, "spelling") == ["c"]


def test_failed_write_rolls_back_entire_transaction(spark, data_dir, out_dir):
    store = Store(spark, data_dir, out_dir)
    with pytest.raises(Exception, match="broken"), store.transaction() as transaction:
        transaction.append("country_names", names(spark, c="XCC")).result()
        transaction.replace(
            "notes",
            spark.range(1).selectExpr("IF(id = 0, raise_error('broken'), id) AS id"),
        )
        transaction.marks["done"] = True

    store.refresh()
    assert values(store.read("country_names"), "spelling") == ["a", "b"]
    assert not store.was_written("notes") and store.mark("done") is None


def test_concurrent_writes_conflict_only_on_same_table(spark, data_dir, out_dir):
    first_store, second_store, third_store = (
        Store(spark, data_dir, out_dir) for _ in range(3)
    )
    first_store.save("notes", names(spark, a="ONE"))
    second_store.save("others", names(spark, a="TWO"))
    with pytest.raises(ConcurrentWriteError):
        third_store.save("notes", names(spark, a="LOST"))

    third_store.refresh()
    assert values(
        third_store.read("notes").union(third_store.read("others")), "iso3"
    ) == ["ONE", "TWO"]


def test_empty_table_preserves_schema(spark, data_dir, out_dir):
    store = Store(spark, data_dir, out_dir)
    store.save("notes", names(spark), folder_per="iso3")
    assert store.read("notes").dtypes == [("spelling", "string"), ("iso3", "string")]
    assert store.read("notes").isEmpty()


def test_default_out_dir_is_under_shared_dir(spark, data_dir):
    assert Path(Store(spark, data_dir).out_dir).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

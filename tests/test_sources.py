"""Test that published tables are updated atomically and inputs are validated before use."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.operators.frames import create_small_dataframe
from holdfast.runtime import CHECKPOINT_SETTING, new_scratch_location
from holdfast.sources import tables
from holdfast.sources.files import Folder, Journal
from holdfast.sources.schemas import LABELS, SchemaError, require_schema
from tests.support.failures import stopped_at_publish


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, value string")


def read_row_set(table) -> set:
    return set(table.read().collect())


def test_reading_unpublished_table_raises_clear_error(table):
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        table.read()


def test_replace_preserves_existing_reader_snapshot(table, pairs):
    snapshot_df = table.replace(pairs((1, "old"))).read()
    table.replace(pairs((2, "new")))
    assert (snapshot_df.collect(), read_row_set(table)) == ([(1, "old")], {(2, "new")})
    assert len(table.current_folders()) == len(table.superseded_folders()) == 1


def test_failed_or_interrupted_write_preserves_rows_and_metadata(table, pairs):
    table.replace(pairs((1, "old")), load=1)
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            pairs((2, "new")).repartition(2).filter(F.raise_error("bad row").isNull())
        )
    with stopped_at_publish("table"):
        table.append(pairs((3, "new")), load=2)
    assert (read_row_set(table), table.notes()) == ({(1, "old")}, {"load": 1})


def test_replace_partitions_preserves_other_partitions(table, pairs):
    table.replace(pairs((1, "a"), (2, "b"), (3, "c")), partition_by="key")
    table.replace_partitions(pairs((2, "B"), (4, "D")), "key", [2, 3, 4])
    assert read_row_set(table) == {(1, "a"), (2, "B"), (4, "D")}


def test_compaction_preserves_upserts(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    expected = {}
    changes = [
        ({1: "a", None: "b"}, []),
        ({None: "c", 2: "d"}, [1]),
        ({}, [2]),
        ({1: "e"}, []),
    ]
    for updates, deleted_keys in changes:
        deletes_df = pairs(*[(key, None) for key in deleted_keys]).select("key")
        table.upsert(pairs(*updates.items()), ["key"], deletes_df)
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key not in deleted_keys
        }
        assert read_row_set(table) == set(expected.items())
        assert len(table.current_folders()) <= 2


def test_only_partitions_with_many_upserts_are_compacted(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    upsert_kwargs = {"keys": ["key"], "partition": F.col("key") % 2}
    table.upsert(pairs((1, "a"), (2, "b"), (None, "c")), **upsert_kwargs)
    even_folder, _, null_folder = table.current_folders()
    for value in "de":
        table.upsert(pairs((1, value), (3, value)), **upsert_kwargs)
    assert table.current_folders()[:-1] == [even_folder, null_folder]
    assert read_row_set(table) == {(1, "e"), (2, "b"), (3, "e"), (None, "c")}
    lookup_keys = pairs((1, ""), (2, ""), (None, "")).select("key")
    assert set(table.read_matching(lookup_keys, [1, None]).collect()) == {
        (1, "e"),
        (None, "c"),
    }


def test_other_sessions_read_latest_committed_version_by_name(spark, pairs, tmp_path):
    table = tables.Warehouse(spark, f"{tmp_path}/it's here", schema="named").table(
        "predictions"
    )
    reader_session = spark.newSession()
    for value in ("old", "new"):
        table.replace(pairs((1, value)))
        assert reader_session.sql("SELECT * FROM named.predictions").collect() == [
            (1, value)
        ]
    with stopped_at_publish("predictions"):
        table.replace(pairs((1, "unfinished")))
    assert spark.newSession().table("named.predictions").collect() == [(1, "new")]


def test_two_writers_cannot_both_publish_the_same_version(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)), "version")
    journal.add(number=1, writer="first")
    with pytest.raises(FileExistsError):
        journal.add(number=1, writer="second")
    assert journal.last()["writer"] == "first"


def test_scratch_location_is_under_configured_checkpoint_dir(spark):
    assert Path(new_scratch_location(spark, "x")).is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_schema_error_lists_every_mismatch(spark):
    with pytest.raises(
        SchemaError, match="user_id should be bigint but is string.*is missing"
    ):
        require_schema(
            create_small_dataframe(spark, [], "USER_ID string"), LABELS.record, "labels"
        )

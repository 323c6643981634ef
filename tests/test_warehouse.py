"""Tests that writes to warehouse tables are atomic."""

import time
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.jobs import upkeep
from tallyhouse.sources import leases
from tallyhouse.sources.literals import literal_table
from tallyhouse.sources.versions import Batch, VersionLog
from tallyhouse.sources.warehouse import MissingTable, Table, Warehouse
from tests.support import assert_rows


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def table(warehouse):
    return warehouse.table("trials.things")


@pytest.fixture
def things(spark):
    return lambda *rows: literal_table(spark, rows, "id bigint, size bigint").coalesce(
        1
    )


def test_reading_missing_table_raises(table):
    with pytest.raises(MissingTable, match="trials.things"):
        table.read()


def test_replace_updates_catalog_and_preserves_reader_snapshots(spark, table, things):
    table.replace(things((1, 10)))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.withColumn("id", col("id") + 1)).row_count == 1
    assert_rows(spark.table(table.name), [(2, 10)])
    assert_rows(snapshot_df, [(1, 10)])


def test_failed_write_leaves_table_unchanged(spark, table, things):
    table.replace(things((1, 10)))
    failing_col = when(col("id") < 99, 0).otherwise(raise_error("lost"))
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(spark.range(100, numPartitions=4).withColumn("size", failing_col))
    assert_rows(table.read(), [(1, 10)])
    assert_rows(spark.table(table.name), [(1, 10)])


def test_upsert_replaces_inserts_and_deletes_by_key(spark, table, things):
    first_version = table.replace(
        things((1, 10), (1, 11), (2, 20), (3, 30), (3, 30), (None, 0))
    )
    second_version = table.upsert(
        things((1, 12), (4, 40), (None, 1)), ["id"], cleared=things((2, None))
    )
    expected = [(1, 12), (3, 30), (3, 30), (4, 40), (None, 1)]
    assert_rows(table.read(), expected)
    assert_rows(spark.table(table.name), expected)
    assert_rows(table.read(narrow=lambda df: df.filter("id < 3")), [(1, 12)])
    assert second_version.base == first_version.base


def test_replayed_batch_is_applied_once(table, things):
    for batch_id in (0, 1, 1, 0):
        table.append(things((batch_id, 0)), batch=Batch("stream", batch_id))
    assert_rows(table.read(), [(0, 0), (1, 0)])


def test_upserts_do_not_rewrite_base_and_compaction_preserves_rows(
    spark, warehouse, things
):
    table = warehouse.table("trials.things", clustered_by=["id"])
    rng = Random(0)
    expected = dict.fromkeys(range(5), 0)
    base = table.replace(things(*expected.items())).base
    for batch_id in range(1, 6):
        upserted_id, deleted_id = rng.sample([None, 0, 1, 2, 3], 2)
        metadata = {
            "batch": Batch("stream", batch_id),
            "inputs": {"turn": str(batch_id)},
        }
        version = table.upsert(
            things((upserted_id, batch_id)),
            ["id"],
            things((deleted_id, None)),
            **metadata
        )
        expected[upserted_id] = batch_id
        expected.pop(deleted_id, None)
        assert version.base == base
        assert_rows(table.read(), expected.items())

    report_df = upkeep.compact_tables(spark, warehouse.folder.location, min_writes=6)
    assert_rows(report_df, [(table.name, 6, len(expected))])
    assert_rows(spark.table(table.name), expected.items())
    assert table.writes() == 1 and metadata.items() <= vars(table.log.latest()).items()


def test_upsert_by_date_rewrites_only_affected_partitions(spark, warehouse):
    def make_df(*rows):
        dated_rows = [
            (month and date(2025, month, day), size) for month, day, size in rows
        ]
        return literal_table(spark, dated_rows, "day date, size bigint")

    table = warehouse.table("trials.days", periods=("day", "month"))
    table.replace(make_df())
    assert spark.table(table.name).dtypes == make_df().dtypes and table.read().isEmpty()
    first_version = table.append(
        make_df((1, 1, 0), (1, 2, 0), (2, 1, 0), (3, 1, 0), (None, 0, 0))
    )
    updates_df = make_df((1, 2, 7), (None, 0, 7))
    second_version = table.upsert(
        updates_df, ["day"], cleared=updates_df.union(make_df((3, 1, 0)))
    )
    assert_rows(
        spark.table(table.name),
        updates_df.union(make_df((1, 1, 0), (2, 1, 0))).collect(),
    )
    assert [
        part[-10:] for part in set(first_version.parts) & set(second_version.parts)
    ] == ["2025-02-01"]
    assert len(second_version.parts) == 3


def test_stale_build_cannot_overwrite_concurrent_commit(
    monkeypatch, warehouse, table, things
):
    def write_after_concurrent_commit(df):
        warehouse.table(table.name).replace(things((2, 20)))
        return Table._write(table, df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    for _ in ("without a version", "with one"):
        with pytest.raises(FileExistsError):
            table.replace(things((1, 10)))
        assert_rows(table.read(), [(2, 20)])


def test_lease_is_renewed_while_held_and_expires_after_crash(monkeypatch, warehouse):
    monkeypatch.setattr(leases, "LEASE", timedelta(seconds=3))
    active_lease, orphaned_lease = (
        leases.BuildLease(warehouse.folder, name) for name in ("a.one", "a.two")
    )
    VersionLog(warehouse.folder, "a.two", "builds").add(None, figures={"open": 1})
    with active_lease.held():
        assert orphaned_lease.is_open()
        time.sleep(3.2)
        with pytest.raises(leases.BuildInProgress), active_lease.held():
            pass
        assert not orphaned_lease.is_open()
    assert not active_lease.is_open()


def test_mismatched_schema_or_upsert_key_is_rejected(table, things):
    table.replace(things((1, 10)))
    with pytest.raises(ValueError, match="holds"):
        table.append(things((1, 10)).drop("size"))
    table.upsert(things((1, 11)), ["id"])
    with pytest.raises(ValueError, match="by key"):
        table.upsert(things((1, 11)), ["size"])


def test_second_commit_on_same_version_is_rejected(table, things):
    read_version = table.replace(things((1, 10)))
    table.append(things((2, 20)))
    with pytest.raises(FileExistsError):
        table.log.add(read_version)
    assert table.read().count() == 2


def test_latest_version_is_found_for_any_log_length(table):
    for number in range(1, 19):
        assert table.log.add(table.log.latest()).number == number


def test_only_superseded_directories_are_listed_for_cleanup(warehouse, table, things):
    old_version = table.replace(things((1, 10)))
    table.replace(things((1, 11)))
    table.append(things((2, 20)))
    assert warehouse.superseded() == [warehouse.folder.path(old_version.base)]


def test_catalog_view_reflects_schema_changes_and_upserts(spark, warehouse, things):
    table = warehouse.table("trials.changing")
    table.replace(things((1, 10)).drop("size"))
    table.replace(things((1, 10)))
    assert spark.catalog.getTable(table.name).tableType == "VIEW"
    assert_rows(spark.table(table.name), [(1, 10)])

    table.upsert(things((2, 20)), ["id"])
    assert_rows(spark.table(table.name), [(1, 10), (2, 20)])
    table.replace(things((3, 30)))
    assert_rows(spark.table(table.name), [(3, 30)])


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, things):
    things((9, 9)).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="someone else's"):
        warehouse.store("default.precious", things((1, 10)))
    assert_rows(spark.table("default.precious"), [(9, 9)])

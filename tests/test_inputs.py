"""Tests for input schema validation, fingerprints and the shared scratch folder."""

from types import SimpleNamespace

import pytest

from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import fingerprint, read_input
from tallyhouse.sources.schemas import COLUMNS, SchemaMismatch
from tallyhouse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    discard,
    materialize,
    shared_folder,
)
from tests.support import assert_rows, write_input_files, write_file_missing_column


def write_edges(spark, folder, select_list):
    edges_df = spark.sql(f"SELECT {select_list}")
    edges_df.write.mode("overwrite").parquet(f"{folder}/dataset_edges.parquet")


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    write_edges(spark, tmp_path, "2 AS dst_id, 'note' AS remark, 1L AS src_id")
    edges_df = read_input(spark, tmp_path, "dataset_edges")
    assert edges_df.dtypes == [("src_id", "bigint"), ("dst_id", "bigint")]
    assert_rows(edges_df, [(1, 2)])


def test_incompatible_schema_change_is_rejected(spark, tmp_path):
    write_edges(spark, tmp_path, "1L AS src_id, 2L AS dst_id")
    read_input(spark, tmp_path, "dataset_edges")

    write_edges(spark, tmp_path, "'1' AS src_id")
    with pytest.raises(
        SchemaMismatch, match="src_id .* is string; dst_id .* is missing"
    ):
        read_input(spark, tmp_path, "dataset_edges")


SAMPLE_COLUMN_BY_TYPE = {
    data_type: (table, name)
    for table, columns in COLUMNS.items()
    for name, data_type in columns.items()
}


@pytest.mark.parametrize(
    ("table", "column"), SAMPLE_COLUMN_BY_TYPE.values(), ids=SAMPLE_COLUMN_BY_TYPE
)
def test_appended_file_missing_column_raises_with_file_name(
    spark, tmp_path, table, column
):
    for _ in range(2):
        write_input_files(tmp_path, **{table: [(None,) * len(COLUMNS[table])]})
    assert read_input(spark, tmp_path, table).count() == 2
    invalid_file = write_file_missing_column(tmp_path, table, column)
    with pytest.raises(SchemaMismatch, match=f"{invalid_file}: {column} .* is missing"):
        read_input(spark, tmp_path, table)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    def get_fingerprint():
        return fingerprint(Folder(spark, tmp_path), "dataset_edges.parquet")

    fingerprints = [get_fingerprint()]
    for _ in range(2):
        write_input_files(tmp_path, dataset_edges=[(1, 2)])
        assert get_fingerprint() not in fingerprints
        fingerprints.append(get_fingerprint())
    assert get_fingerprint() == fingerprints[-1]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_location = Folder(spark, shared_folder(spark)).location
    assert files and all(
        Folder(spark, file).location.startswith(shared_location) for file in files
    )


def test_discard_deletes_files_only_for_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(3))
    scratch_dir = Folder(spark, materialized_df.inputFiles()[0].rpartition("/rows/")[0])
    discard(spark.read.parquet(scratch_dir.path("rows")))
    assert scratch_dir.exists("rows")
    discard(materialized_df)
    assert not scratch_dir.exists("rows")


def mock_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_folder_setting():
    assert (
        shared_folder(mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:/tmp"}))
        == "hdfs:/tmp"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_cluster_session({}))

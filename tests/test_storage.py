"""Test versioned tables and the shared working directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from cardrisk.sources import workspace
from cardrisk.sources.folders import Folder
from cardrisk.sources.versioned import (
    AppendTable,
    UpsertTable,
    VersionFolders,
    open_table,
)
from tests.comparison import collect_rows
from tests.samples import make_df


def make_key_value_df(spark, values: dict):
    return make_df(spark, values.items(), "key long, value string")


def test_append_table_ignores_uncommitted_and_replayed_writes(spark, tmp_path):
    table = AppendTable(Folder(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_key_value_df(spark, {1: "kept"}), 0)
    table.write(make_key_value_df(spark, {1: "replayed"}), 0)
    make_key_value_df(spark, {2: "half written"}).write.parquet(
        str(tmp_path / "version=1")
    )
    assert collect_rows(table.read()) == [(1, "kept")]
    table.write(make_key_value_df(spark, {2: "complete"}), 1)
    assert sorted(collect_rows(table.read())) == [(1, "kept"), (2, "complete")]


def test_compacted_append_table_lists_only_merged_directory(
    spark, monkeypatch, tmp_path
):
    table = AppendTable(Folder(spark, str(tmp_path)))
    for version in range(5):
        table.write(make_key_value_df(spark, {version: "row"}), version)
        if version in (1, 3):
            assert len(open_table(spark, str(tmp_path)).compact()) == version + 1

    listed_paths = []
    original_listed = VersionFolders.listed
    monkeypatch.setattr(
        VersionFolders,
        "listed",
        lambda v: listed_paths.append(v.folder.path) or original_listed(v),
    )
    assert table.versions() == [1, 3, 4]
    assert sorted(collect_rows(table.read())) == [
        (version, "row") for version in range(5)
    ]
    assert set(listed_paths) == {str(tmp_path / "merged")}


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(Folder(spark, str(tmp_path)), ["key"])
    assert table.compact() == []
    table.write(make_key_value_df(spark, {1: "old", 2: "old", None: "old"}), 9)
    table.write(make_key_value_df(spark, {1: "new", None: "new"}), 10)
    expected = {1: "new", 2: "old", None: "new"}
    assert set(collect_rows(table.read())) == set(expected.items())

    obsolete_paths = table.compact()
    assert [Path(path).name for path in obsolete_paths] == ["version=9", "version=10"]
    for path in obsolete_paths:
        shutil.rmtree(path)
    table = UpsertTable.open(spark, str(tmp_path))
    assert table.keys == ["key"]
    assert table.read().schema == make_key_value_df(spark, {}).schema
    assert set(collect_rows(table.read())) == set(expected.items())
    table.write(make_key_value_df(spark, {2: "newest"}), 11)
    assert set(collect_rows(table.read())) == set((expected | {2: "newest"}).items())
    assert table.versions() == [10, 11]


def test_opening_upsert_table_without_key_columns_raises(spark, tmp_path):
    AppendTable(Folder(spark, str(tmp_path / "changes"))).write(
        make_key_value_df(spark, {1: "a"}), 0
    )
    with pytest.raises(ValueError, match="no key columns"):
        UpsertTable.open(spark, str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(make_key_value_df(spark, {1: "a"}), "test")
    shared_path = workspace.get_shared_folder(spark).path.removeprefix("file:")
    assert collect_rows(materialized_df) == [(1, "a")]
    assert all(shared_path in path for path in materialized_df.inputFiles())


def test_shared_folder_is_resolved_from_spark_conf():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    checkpoint_conf = warehouse_conf | {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        workspace.get_shared_folder(make_fake_session(checkpoint_conf)).path
        == "hdfs:///shared"
    )
    assert (
        workspace.get_shared_folder(make_fake_session(warehouse_conf)).path
        == "hdfs:///warehouse"
    )


def test_scratch_data_is_deleted_on_release_or_exit(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    with workspace.ScratchSpace() as scratch:
        first_df, second_df = (
            scratch.materialize(make_key_value_df(spark, {1: "a"}), "test")
            for _ in range(2)
        )
        data_dirs = [get_data_dir(first_df), get_data_dir(second_df)]
        scratch.release(first_df)
        assert [data_dir.exists() for data_dir in data_dirs] == [False, True]
    assert not data_dirs[1].exists()


def test_create_temporary_child_rejects_existing_folder(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary_child("precious")

"""Tests for stored tables, atomic publishing and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from lastleg.session import temporary_settings
from lastleg.sources.stored import MicroBatch, StoredTable
from lastleg.sources.versions import (
    CommitLog,
    published_folder,
    publishing,
    superseded_folders,
)
from lastleg.sources.workspace import new_scratch_folder
from tests.builders import make_df, values


def numbers(spark, **partitions):
    return make_df(
        spark,
        [{"part": part, "n": n} for part, ns in partitions.items() for n in ns],
        "part string, n bigint",
    )


def test_replace_overwrites_only_given_partitions_and_drops_empty_ones(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by="part")
    table.replace(numbers(spark, a=[1], b=[2], c=[3]))
    snapshot_df = table.read()

    table.append(numbers(spark, a=[4], b=[5]), MicroBatch("feed", 3))
    table.replace(numbers(spark, b=[6]), partitions=["b", "c"])

    assert sorted(values(table.read())) == [("a", 1), ("a", 4), ("b", 6)]
    assert (
        table.partitions() == {"a", "b"}
        and superseded_folders(spark, str(tmp_path)) == []
    )
    assert (
        values(table.read(["c"])) == []
        and table.read(["c"]).dtypes == snapshot_df.dtypes
    )
    assert sorted(values(snapshot_df, "n")) == [1, 2, 3]
    assert [
        table.has_batch(MicroBatch(*batch))
        for batch in (("feed", 3), ("feed", 4), ("other", 0))
    ] == [
        True,
        False,
        False,
    ]


def test_failed_write_or_schema_mismatch_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) as id")
        )
    with pytest.raises(ValueError, match="do not fit"):
        table.append(spark.range(1).selectExpr("string(id) as id"))

    assert sorted(values(table.read(), "id")) == [0, 1]


def test_publishing_is_atomic_and_deletes_nothing(spark, tmp_path):
    location = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    assert published_folder(spark, location) == location

    with publishing(spark, location) as first_dir:
        Path(first_dir).mkdir(parents=True)
    with pytest.raises(InterruptedError), publishing(spark, location):
        raise InterruptedError
    assert published_folder(spark, location) == first_dir

    with publishing(spark, location) as second_dir:
        Path(second_dir).mkdir()
    assert published_folder(spark, location) == second_dir
    assert superseded_folders(spark, location) == [first_dir]
    assert Path(first_dir).exists() and unrelated_file.exists()


def test_commit_from_stale_base_version_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    base_version = commit_log.commit({}, owner="first")
    commit_log.commit(base_version, owner="second")
    with pytest.raises(FileExistsError):
        commit_log.commit(base_version, owner="third")
    assert commit_log.current()["owner"] == "second"


def test_temporary_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(InterruptedError), temporary_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_is_under_configured_checkpoint_dir():
    assert new_scratch_folder(
        make_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        new_scratch_folder(make_session("local[2]", None), "job")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_session("yarn", None), "job")

"""Tests for stored tables and the shared folder."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from tallybox.scratch import Scratch
from tallybox.session import new_run_folder, get_shared_folder
from tallybox.sources import stored
from tallybox.sources.files import Folder
from tallybox.sources.stored import ConcurrentWriteError, IdempotencyKey, StoredTable
from tests.support.compare import collect_sorted_tuples
from tests.support.failures import (
    assert_files_unchanged,
    snapshot_files,
    stopped_before_publishing,
)


def _rows(spark, values, columns="k, v"):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})").coalesce(1)


def test_append_evolves_schema_without_rewriting_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(_rows(spark, "('a', 1)"))
    files_before = snapshot_files(tmp_path)
    table.append(_rows(spark, "('new', 'b')", "note, k"))
    assert collect_sorted_tuples(table.read()) == [("a", 1, None), ("b", None, "new")]
    assert_files_unchanged(files_before, tmp_path)
    with pytest.raises(TypeError, match="stored as int"):
        table.append(_rows(spark, "('c', 'text')"))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(_rows(spark, "('a', 1)"))
    with stopped_before_publishing(tmp_path):
        table.append(_rows(spark, "('b', 2)"), IdempotencyKey("feed", 0))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    for _ in range(2):
        table.append(_rows(spark, "('b', 2)"), IdempotencyKey("feed", 0))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_replaces_all_rows_with_matching_keys_for_any_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_MAX_MERGED_PARTS", 2)
    table = StoredTable(spark, tmp_path, key=["k"])
    for values in (
        "('a', 1), ('a', 2), ('b', 3), (NULL, 4)",
        "('a', 5), (NULL, 6)",
        "('c', 7), ('b', 8), ('b', 9)",
    ):
        table.upsert(_rows(spark, values))
    assert collect_sorted_tuples(StoredTable(spark, tmp_path).read()) == [
        ("a", 5),
        ("b", 8),
        ("b", 9),
        ("c", 7),
        (None, 6),
    ]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, tmp_path):
    first_df = stored.store(_rows(spark, "('a', 1)"), tmp_path)
    second_df = stored.store(_rows(spark, "('b', 2)"), tmp_path)
    assert (collect_sorted_tuples(first_df), collect_sorted_tuples(second_df)) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_write_fails_on_concurrent_commit(spark, tmp_path):
    table, concurrent_writer = (
        StoredTable(spark, tmp_path, key=["k"]) for _ in range(2)
    )
    table.upsert(_rows(spark, "('a', 1)"))

    def commit_concurrent_write(df):
        concurrent_writer.upsert(_rows(spark, "('b', 2)"))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.merge(
            _rows(spark, "('c', 3)"), commit_concurrent_write, IdempotencyKey("feed")
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_compaction_emits_no_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_MAX_MERGED_PARTS", 1)
    table = StoredTable(spark, tmp_path, key=["k"])
    for values in ("('a', 1)", "('b', 2)"):
        table.upsert(_rows(spark, values))
    commits_df = spark.read.json(f"{tmp_path}/manifests").selectExpr(
        "version", "effect", "parts[0] AS part_no"
    )
    changes_df, requires_reset = table.changes(commits_df.filter("version = 2"))
    assert (table.version, collect_sorted_tuples(changes_df), requires_reset) == (
        3,
        [],
        False,
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, settings):
    # Use a fake cluster file system; no connection is made.
    settings(
        {
            "fs.defaultFS": "viewfs://cluster/",
            "fs.viewfs.mounttable.cluster.link./data": "file:///",
        }
    )
    with mock.patch("tallybox.sources.files.fs.FileSystem") as mock_file_system:
        mock_file_system.from_uri.return_value = None, None
        Folder("/data/out")
    mock_file_system.from_uri.assert_called_once_with("viewfs://cluster/data/out")


def test_folder_unpickles_on_executors_without_package_installed(spark, tmp_path):
    task = "import pickle, sys; pickle.load(sys.stdin.buffer).write('note', 'text')"
    subprocess.run(
        [sys.executable, "-I", "-c", task],
        input=cloudpickle.dumps(Folder(tmp_path)),
        check=True,
    )
    assert (tmp_path / "note").read_text() == "text"


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "trial") as scratch:
        (file_uri,) = scratch.store(_rows(spark, "('a', 1)")).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).parents[1].exists()


def test_run_folder_uses_configured_checkpoint_dir(spark):
    assert new_run_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

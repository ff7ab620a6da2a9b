"""Fault injection helpers, such as failing a job after its data is written but before it is published."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from tallybox.sources.stored import StoredTable


@contextmanager
def stopped_before_publishing(table_path):
    """Inject a failure when the given stored table is published, and assert that the enclosed job fails."""
    original_publish = StoredTable._publish

    def publish_or_fail(table, manifest):
        if Path(table.path) == Path(table_path):
            raise InterruptedError("stopped by the test")
        original_publish(table, manifest)

    with mock.patch.object(StoredTable, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given files to verify that the enclosed job does not read them."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def snapshot_files(directory):
    """Return each file's content and modification time, for checking that a later run leaves it unchanged."""
    return {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def assert_files_unchanged(snapshot, directory):
    assert snapshot
    assert snapshot.items() <= snapshot_files(directory).items()

"""Tests for ingesting and merging XML forms on disk. All forms, including the malformed ones, are synthetic."""

import csv
from pathlib import Path

from tallybox.jobs.forms import StoredMapping, ingest_form_folder
from tallybox.sources.files import FileSource
from tests.support import awkward, plain_files
from tests.support.build import (
    box,
    make_form_file,
    make_form_xml,
    make_df,
    write_files,
    make_timestamp,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.failures import (
    assert_files_unchanged,
    snapshot_files,
    stopped_before_publishing,
)


def test_forms_round_trip_through_csv(spark, awkward_dir, tmp_path):
    archive = ingest_form_folder(
        spark, write_files(tmp_path / "in", awkward.FORMS), tmp_path / "out"
    )
    assert_same_rows(
        collect_dicts(archive.rows()),
        list(plain_files.ingest_mapping_forms(awkward_dir)),
    )
    rejection_reasons = dict(
        collect_sorted_tuples(
            archive.account().filter("outcome = 'UNUSABLE'"), "file_name", "reason"
        )
    )
    assert set(rejection_reasons) == {
        "no version.xml",
        "cut.xml",
        "two roots.xml",
        "empty.xml",
    }
    assert rejection_reasons["no version.xml"] == "the root element lacks version"


def test_latin1_form_is_written_as_utf8_csv_with_attributes_as_header(spark, tmp_path):
    form_xml = make_form_xml(
        "F", "1.10", [{"boxc": "F£1"}, {"unit": "a, b", "boxc": "F2"}]
    )
    content = f'<?xml version="1.0" encoding="ISO-8859-1"?>{form_xml}'.encode("latin-1")
    input_dir = write_files(
        tmp_path / "in", [make_form_file("f.xml", make_timestamp(), content)]
    )
    (csv_path,) = Path(
        ingest_form_folder(spark, input_dir, tmp_path / "out").csv_folder
    ).iterdir()
    assert csv_path.name.startswith("Form_F_1.10-mapping.")
    records = list(csv.reader(csv_path.read_text("utf-8").splitlines()))
    assert records == [
        ["row_no", "boxc", "unit"],
        ["0", "F£1", ""],
        ["1", "F2", "a, b"],
    ]


def test_interrupted_ingest_resumes_without_rewriting_form_versions(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        [
            make_form_file(
                "b.xml", make_timestamp(2), make_form_xml("F", "1", [box("F1")])
            )
        ],
    )
    with stopped_before_publishing(tmp_path / "out/ledger"):
        ingest_form_folder(spark, input_dir, tmp_path / "out")
    csv_snapshot = snapshot_files(tmp_path / "out/csv")
    ingest_form_folder(spark, input_dir, tmp_path / "out")

    backdated_file = make_form_file(
        "a.xml", make_timestamp(1), make_form_xml("F", "1", [box("F8"), box("F9")])
    )
    write_files(
        input_dir,
        [
            backdated_file,
            make_form_file(
                "c.xml", make_timestamp(3), make_form_xml("F", "2", [box("F2")])
            ),
        ],
    )
    archive = ingest_form_folder(spark, input_dir, tmp_path / "out")
    assert_files_unchanged(csv_snapshot, tmp_path / "out/csv")
    assert collect_sorted_tuples(archive.rows(), "boxc") == [("F1",), ("F2",)]
    assert collect_sorted_tuples(
        archive.account(), "file_name", "outcome", "created_in_run", "n_rows"
    ) == [
        ("a.xml", "EXISTS", 1, 1),
        ("b.xml", "CREATED", 1, 1),
        ("c.xml", "CREATED", 2, 1),
    ]

    final_snapshot = snapshot_files(tmp_path / "out")
    ingest_form_folder(spark, input_dir, tmp_path / "out")
    assert snapshot_files(tmp_path / "out") == final_snapshot


def test_merge_is_resumable_and_idempotent_and_ignores_stale_files(spark, tmp_path):
    stored_mapping = StoredMapping(spark, tmp_path).start_from(
        make_df(spark, "box_mapping", [box("F1"), box("F2")])
    )
    newer_file = make_form_file(
        "new.xml",
        make_timestamp(5),
        make_form_xml("F", "2", [box("F1", z="new"), box("F3"), {"z": "lost"}]),
    )
    older_file = make_form_file(
        "old.xml", make_timestamp(4), make_form_xml("F", "1", [box("F1", z="old")])
    )
    files = [newer_file, make_form_file("cut.xml", make_timestamp(5), "<mapping")]
    with stopped_before_publishing(tmp_path / "mapping"):
        stored_mapping.merge(make_df(spark, "mapping_forms", files))
    assert collect_sorted_tuples(stored_mapping.read(), "boxc", "action") == [
        ("F1", "KEPT"),
        ("F2", "KEPT"),
    ]

    for batch in (files, files, [older_file]):
        stored_mapping.merge(make_df(spark, "mapping_forms", batch))
    expected_rows = [
        ("F1", "new", "REPLACED"),
        ("F2", "x0", "KEPT"),
        ("F3", "x0", "INSERTED"),
    ]
    assert (
        collect_sorted_tuples(stored_mapping.read(), "boxc", "z", "action")
        == expected_rows
    )
    assert collect_sorted_tuples(stored_mapping.quarantined(), "file_name", "z") == [
        ("cut.xml", None),
        ("new.xml", "lost"),
    ]


def test_incremental_ingest_reads_only_new_files(spark, tmp_path, monkeypatch):
    files_read = []
    original_with_content = FileSource.with_content

    def with_content_spy(source, listing_df):
        files_read.append(collect_sorted_tuples(listing_df, "file_name"))
        return original_with_content(source, listing_df)

    monkeypatch.setattr(FileSource, "with_content", with_content_spy)
    for name in "FG":
        input_dir = write_files(
            tmp_path / "in",
            [
                make_form_file(
                    f"{name}.xml", make_timestamp(), make_form_xml(name, "1", [])
                )
            ],
        )
        ingest_form_folder(spark, input_dir, tmp_path / "out")
    assert files_read == [[("F.xml",)], [("G.xml",)]]

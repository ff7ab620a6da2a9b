"""Python workers hold only a few forms in memory at a time, regardless of input size. All forms are synthetic."""

import os

import pyarrow as pa
import pytest

from tallybox.jobs.forms import ingest_form_folder
from tallybox.jobs.values import preview_form_folder
from tallybox.plans import inputs, mapping, streams
from tallybox.sizing import BATCH_BYTES, BATCH_LIMIT_CONF
from tallybox.sources import form_csv, form_xml
from tallybox.sources.files import Folder
from tests.support.build import (
    box,
    make_form_file,
    make_form_xml,
    make_df,
    write_files,
    make_timestamp,
    write_table,
)
from tests.support.compare import collect_sorted_tuples

N_BOXES = 3
N_ATTRIBUTES = 700


@pytest.fixture
def forms(spark):
    """Return about ten form files per task."""
    boxes = [box(f"A{n}") for n in range(N_BOXES)]
    versions = [
        (f"F{n}", version)
        for n in range(5 * spark.sparkContext.defaultParallelism)
        for version in "12"
    ]
    return [
        make_form_file(
            f"{name}-{version}.xml",
            make_timestamp(),
            make_form_xml(name, version, boxes),
        )
        for name, version in versions
    ]


@pytest.fixture
def forms_dir(tmp_path, forms):
    write_table(tmp_path, "mapping_forms", forms)
    write_table(tmp_path, "box_mapping", [])
    return str(tmp_path)


@pytest.fixture
def long_forms_dir(tmp_path, forms):
    """Like ``forms_dir``, but with each form padded to 1 MiB."""
    write_table(
        tmp_path,
        "mapping_forms",
        [{**form, "content": form["content"].ljust(2**20)} for form in forms],
    )
    write_table(tmp_path, "box_mapping", [])
    return str(tmp_path)


@pytest.fixture
def wide_forms(forms):
    """Return forms with a distinct attribute per box, so a small file parses into a 2 MB table."""
    boxes = [{f"a{n}": "v"} for n in range(N_ATTRIBUTES)]
    return [
        {**form, "content": make_form_xml("F", form["file_name"], boxes)}
        for form in forms
    ]


def _limit_buffered_results(monkeypatch):
    """Patch the parser to fail if its task buffers more than a few batches of results."""
    original_describe = form_xml._describe
    allocated_bytes = []

    def checked_describe(content):
        allocated_bytes.append(pa.total_allocated_bytes())
        if (n_bytes := allocated_bytes[-1] - allocated_bytes[0]) > 3 * BATCH_BYTES:
            raise MemoryError(f"{n_bytes} bytes of parsed forms at once")
        return original_describe(content)

    monkeypatch.setattr(form_xml, "_describe", checked_describe)


def _limit_batch_bytes(monkeypatch, max_bytes=2 * BATCH_BYTES):
    """Patch the parser to fail if an input batch exceeds ``max_bytes``."""
    original_per_file = form_xml.per_file

    def checked_per_file(convert, files, result_type):
        if files.nbytes > max_bytes:
            raise MemoryError(f"{files.nbytes} bytes of forms at once")
        return original_per_file(convert, files, result_type)

    monkeypatch.setattr(form_xml, "per_file", checked_per_file)


def _forbid_retained_objects(monkeypatch, module, func_name):
    """Patch a conversion function to fail if its task still references Python objects from an earlier form."""
    original_convert = getattr(module, func_name)
    live_objects = []

    def checked_convert(value):
        if live_objects:
            raise MemoryError("earlier forms are still unpacked")
        result = original_convert(value)

        class TrackedResult(type(result)):
            def __del__(self):
                live_objects.pop()

        live_objects.append(func_name)
        return TrackedResult(result)

    monkeypatch.setattr(module, func_name, checked_convert)


def test_merge_deserializes_one_form_at_a_time(spark, monkeypatch, forms_dir):
    _forbid_retained_objects(monkeypatch, form_xml, "_describe")
    assert mapping.merge_forms_into_mapping(spark, forms_dir).count() == N_BOXES


def test_parsing_sets_batch_byte_limit(spark):
    spark.conf.unset(BATCH_LIMIT_CONF)
    form_xml.parse_forms(make_df(spark, "mapping_forms", []))
    assert spark.conf.get(BATCH_LIMIT_CONF).rstrip("b") == str(BATCH_BYTES)


def test_version_diff_deserializes_one_form_at_a_time(spark, monkeypatch, forms_dir):
    _forbid_retained_objects(monkeypatch, form_xml, "_describe")
    assert mapping.form_version_diff(spark, forms_dir).count() == 0


def test_streaming_ingest_deserializes_one_form_at_a_time(
    spark, monkeypatch, forms, forms_dir
):
    _forbid_retained_objects(monkeypatch, form_xml, "_describe")
    assert (
        streams.stream_form_ingest(spark, forms_dir).count()
        == len(forms) // 2 * N_BOXES
    )


def test_csv_tables_are_written_and_read_one_at_a_time(
    spark, monkeypatch, tmp_path, forms
):
    for func_name in ("_as_text", "_as_table"):
        _forbid_retained_objects(monkeypatch, form_csv, func_name)
    archive = ingest_form_folder(
        spark, write_files(tmp_path / "in", forms), tmp_path / "out"
    )
    assert archive.rows().count() == len(forms) * N_BOXES


def test_reader_yields_files_incrementally(spark, monkeypatch, tmp_path):
    buffered_files = []

    class TrackedBytes(bytes):
        def __del__(self):
            buffered_files.pop()

    def checked_read(folder, name):
        buffered_files.append(name)
        if len(buffered_files) > 5:
            raise MemoryError("earlier files are still held")
        return TrackedBytes(name.encode().ljust(2**20))

    files = [
        make_form_file(f"{n}.xml", make_timestamp(), "")
        for n in range(10 * spark.sparkContext.defaultParallelism)
    ]
    monkeypatch.setattr(Folder, "read", checked_read)
    contents_df = form_xml.read_form_files(spark, write_files(tmp_path, files))
    assert contents_df.filter("rtrim(content) = file_name").count() == len(files)


def test_inventory_deserializes_one_form_at_a_time(
    spark, monkeypatch, forms, forms_dir
):
    _forbid_retained_objects(monkeypatch, form_xml, "_describe")
    inventory_df = mapping.form_attribute_inventory(spark, forms_dir)
    assert (
        inventory_df.filter(f"attribute = 'boxc' AND n_values = {N_BOXES}").count()
        == len(forms) // 2
    )


def test_preview_deserializes_one_form_at_a_time(
    spark, monkeypatch, tmp_path, forms, awkward_dir, table
):
    _forbid_retained_objects(monkeypatch, form_xml, "_describe")
    values_df = preview_form_folder(
        write_files(tmp_path, forms),
        inputs.current(spark, awkward_dir),
        table("box_positions"),
    )
    assert (
        values_df.count() == inputs.load_simple_aggregates(spark, awkward_dir).count()
    )


@pytest.mark.parametrize(
    "query",
    [
        mapping.form_version_diff,
        mapping.merge_forms_into_mapping,
        mapping.resume_form_ingest,
    ],
)
def test_form_batches_stay_small_despite_large_session_limit(
    spark, monkeypatch, settings, forms, long_forms_dir, query
):
    expected_count = {
        mapping.merge_forms_into_mapping: N_BOXES,
        mapping.resume_form_ingest: len(forms),
    }.get(query, 0)
    settings({BATCH_LIMIT_CONF: "256m"})
    original_limit = spark.conf.get(BATCH_LIMIT_CONF)
    _limit_batch_bytes(monkeypatch)
    assert query(spark, long_forms_dir).count() == expected_count
    assert spark.conf.get(BATCH_LIMIT_CONF) == original_limit


def test_parsing_respects_smaller_session_limit(
    spark, monkeypatch, settings, forms, long_forms_dir
):
    settings({BATCH_LIMIT_CONF: "512k"})
    _limit_batch_bytes(monkeypatch, 2 * 2**20)
    assert inputs.forms(spark, long_forms_dir).count() == len(forms)


def test_streaming_ingest_parses_small_batches(
    spark, monkeypatch, settings, forms, long_forms_dir
):
    settings({BATCH_LIMIT_CONF: "256m"})
    _limit_batch_bytes(monkeypatch)
    assert (
        streams.stream_form_ingest(spark, long_forms_dir).count()
        == len(forms) // 2 * N_BOXES
    )


def test_inventory_parses_small_batches(
    spark, monkeypatch, settings, forms, long_forms_dir
):
    settings({BATCH_LIMIT_CONF: "256m"})
    _limit_batch_bytes(monkeypatch)
    inventory_df = mapping.form_attribute_inventory(spark, long_forms_dir)
    assert (
        inventory_df.filter(f"attribute = 'boxc' AND n_values = {N_BOXES}").count()
        == len(forms) // 2
    )


def test_form_is_read_and_parsed_by_same_worker(
    spark, monkeypatch, tmp_path, forms, awkward_dir, table
):
    original_read = Folder.read
    original_describe = form_xml._describe

    def get_pid_marker():
        return f"<!-- read by {os.getpid()} -->".encode()

    def read_with_pid_marker(folder, name):
        return original_read(folder, name) + (
            get_pid_marker() if name.endswith(".xml") else b""
        )

    def checked_describe(content):
        if not content.endswith(get_pid_marker()):
            raise MemoryError("a second worker holds the form")
        return original_describe(content)

    monkeypatch.setattr(Folder, "read", read_with_pid_marker)
    monkeypatch.setattr(form_xml, "_describe", checked_describe)
    input_dir = write_files(tmp_path / "in", forms)
    values_df = preview_form_folder(
        input_dir, inputs.current(spark, awkward_dir), table("box_positions")
    )
    assert (
        values_df.count() == inputs.load_simple_aggregates(spark, awkward_dir).count()
    )
    assert (
        ingest_form_folder(spark, input_dir, tmp_path / "out").rows().count()
        == len(forms) * N_BOXES
    )


def test_inventory_memory_is_bounded_for_wide_forms(
    spark, monkeypatch, tmp_path, wide_forms
):
    write_table(tmp_path, "mapping_forms", wide_forms)
    _limit_buffered_results(monkeypatch)
    inventory_df = mapping.form_attribute_inventory(spark, str(tmp_path))
    n_files = len(wide_forms)
    expected = sorted(
        (f"a{n}", n_files, n_files, n_files * (N_ATTRIBUTES - 1), 1)
        for n in range(N_ATTRIBUTES)
    )
    assert (
        collect_sorted_tuples(
            inventory_df, "attribute", "n_files", "n_filled", "n_unfilled", "n_values"
        )
        == expected
    )


def test_folder_reader_memory_is_bounded_for_wide_forms(
    spark, monkeypatch, tmp_path, wide_forms
):
    source = form_xml.form_source(spark, write_files(tmp_path, wide_forms))
    _limit_buffered_results(monkeypatch)
    parsed_df = form_xml.parse_listed_forms(source, source.listing())
    assert parsed_df.filter(
        f"version = file_name AND size(boxes) = {N_ATTRIBUTES}"
    ).count() == len(wide_forms)

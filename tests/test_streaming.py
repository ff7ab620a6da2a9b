"""Test that streaming jobs match batch results despite out-of-order rows and an interrupted micro-batch."""

import pytest

from tallybox.jobs.intake import check_positions, load_upload_folder
from tallybox.jobs.registry import Registry
from tallybox.operators.equations import select_simple_aggregates
from tallybox.plans import inputs, streams_sql
from tallybox.sources.equation_csv import upload_source
from tallybox.sources.form_xml import form_source
from tallybox.sources.stored import IdempotencyKey
from tallybox.sources.tables import open_stream, stream_table
from tallybox.streaming.equations import EquationStreamJob, ScriptStreamJob
from tallybox.streaming.forms import MappingStreamJob
from tallybox.streaming.notebooks import NotebookStreamJob
from tallybox.streaming.positions import (
    IDS_PER_RANGE,
    ValueStreamJob,
    PositionIngestJob,
)
from tests.support import awkward, plain_files
from tests.support.build import (
    box,
    append_table_file,
    make_registry_entry,
    make_equation_rows,
    make_form_file,
    make_form_xml,
    make_df,
    write_files,
    make_timestamp,
    make_position,
    make_upload,
)
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tests.support.failures import stopped_before_publishing, unreadable


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Return a runner that streams an edge-case table in two batches, failing once before ``state_table`` commits."""

    def run(job_factory, table_name, state_table):
        rows = awkward.TABLES[table_name]
        output_dir = tmp_path / "out"
        append_table_file(tmp_path, table_name, rows[1::2])
        job_factory(output_dir).catch_up(stream_table(spark, tmp_path, table_name))
        append_table_file(tmp_path, table_name, rows[::2])
        with stopped_before_publishing(output_dir / state_table):
            job_factory(output_dir).catch_up(stream_table(spark, tmp_path, table_name))
        job = job_factory(output_dir)
        return job, collect_dicts(
            job.catch_up(stream_table(spark, tmp_path, table_name))
        )

    return run


def test_equation_stream_matches_batch(spark, awkward_dir, run_roughly):
    job, rows = run_roughly(
        lambda output_dir: EquationStreamJob(spark, output_dir),
        "equation_files",
        "equations",
    )
    assert_same_rows(rows, list(plain_files.stream_equation_uploads(awkward_dir)))
    invalid_records = [
        record
        for record in plain_files.load_equation_files(awkward_dir)
        if record["status"] != "OK"
    ]
    assert_same_rows(
        collect_dicts(job.quarantine.read().drop("uploaded_at")), invalid_records
    )


def test_script_stream_matches_batch(awkward_dir, table, run_roughly):
    tables = table("box_mapping"), table("script_registry")
    _, rows = run_roughly(
        lambda output_dir: ScriptStreamJob(*tables, output_dir),
        "equation_list",
        "scripts",
    )
    assert_same_rows(
        rows, run_duckdb_query(awkward_dir, streams_sql.UNPUBLISHED_SCRIPTS)
    )


def test_mapping_stream_matches_batch(spark, awkward_dir, run_roughly):
    job, rows = run_roughly(
        lambda output_dir: MappingStreamJob(spark, output_dir), "mapping_forms", "forms"
    )
    assert_same_rows(rows, list(plain_files.stream_form_ingest(awkward_dir)))
    assert job.quarantine.read().count() == 4


def test_notebook_stream_matches_batch(spark, awkward_dir, run_roughly):
    _, rows = run_roughly(
        lambda output_dir: NotebookStreamJob(spark, output_dir),
        "script_registry",
        "entries",
    )
    assert_same_rows(rows, run_duckdb_query(awkward_dir, streams_sql.LATEST_NOTEBOOKS))


def test_value_stream_matches_batch(spark, awkward_dir, table, run_roughly):
    tables = inputs.load_simple_aggregates(spark, awkward_dir), table("box_mapping")
    _, rows = run_roughly(
        lambda output_dir: ValueStreamJob(*tables, output_dir),
        "box_positions",
        "values",
    )
    assert_same_rows(rows, run_duckdb_query(awkward_dir, streams_sql.RUNNING_VALUES))


def test_position_ingest_deduplicates_within_and_across_batches(
    spark, awkward_dir, run_roughly, tmp_path
):
    job, rows = run_roughly(
        lambda output_dir: PositionIngestJob(spark, output_dir),
        "box_positions",
        "positions",
    )
    assert_same_rows(rows, run_duckdb_query(awkward_dir, streams_sql.DAILY_ARRIVALS))
    append_table_file(
        tmp_path, "box_positions", awkward.TABLES["box_positions"][100:200]
    )
    assert_same_rows(
        collect_dicts(job.catch_up(stream_table(spark, tmp_path, "box_positions"))),
        rows,
    )


def test_late_upload_is_counted_without_overwriting_newer_equation(spark, tmp_path):
    job = EquationStreamJob(spark, tmp_path / "out")
    for file in (
        make_upload("new 100%.csv", make_timestamp(9), "a,A9"),
        make_upload("late.csv", make_timestamp(1), "a,A1"),
    ):
        result_df = job.catch_up(
            upload_source(spark, write_files(tmp_path / "in", [file]))
        )
    assert collect_sorted_tuples(result_df) == [
        ("a", "A9", "simple", "new 100%.csv", 2)
    ]


def test_job_with_trigger_interval_keeps_ingesting_files(spark, tmp_path):
    job = EquationStreamJob(spark, tmp_path / "out")
    input_dir = write_files(tmp_path / "in", [])
    query = job.start(upload_source(spark, input_dir), "200 milliseconds")
    try:
        for month in (1, 2):
            write_files(
                tmp_path, [make_upload("draft", make_timestamp(month), f"a,A{month}")]
            )
            (tmp_path / "draft").rename(f"{input_dir}/{month}.csv")
            # Wait for two more progress updates, since one trigger may have started before the file arrived.
            target_progress_count = len(query.recentProgress) + 2
            while len(query.recentProgress) < target_progress_count:
                query.awaitTermination(0.1)
            assert collect_sorted_tuples(job.result(), "equation", "n_records") == [
                (f"A{month}", month)
            ]
    finally:
        query.stop()


def test_form_source_ignores_subfolders(spark, tmp_path):
    form_paths = {"F": "f.xml", "G": "old/g.xml", "H": "h.XML"}
    files = [
        make_form_file(
            path, make_timestamp(), make_form_xml(form, "1", [box(f"{form}1")])
        )
        for form, path in form_paths.items()
    ]
    result_df = MappingStreamJob(spark, tmp_path / "out").catch_up(
        form_source(spark, write_files(tmp_path / "in", files))
    )
    assert collect_sorted_tuples(result_df, "boxc") == [("F1",)]


def test_notebook_stream_reads_only_committed_registry_appends(spark, tmp_path):
    def make_script_df(script):
        return make_df(
            spark, "script_registry", [make_registry_entry(None, "a", "A1", script)]
        )

    registry = Registry(
        spark,
        tmp_path / "registry",
        make_df(spark, "script_registry", [make_registry_entry(7, "a", "A1", "first")]),
    )
    stream = open_stream(spark, registry.table.path, "script_registry")
    job = NotebookStreamJob(spark, tmp_path / "out")
    registry.append(make_script_df("second"))
    with stopped_before_publishing(registry.table.path):
        registry.append(make_script_df("never published"))
    assert collect_sorted_tuples(job.catch_up(stream), "content", "n_versions") == [
        ("second", 2)
    ]


def test_job_without_input_files_returns_empty_result(spark, tmp_path):
    uploads = upload_source(spark, write_files(tmp_path / "in", []))
    assert EquationStreamJob(spark, tmp_path / "out").catch_up(uploads).isEmpty()


def test_upload_stream_matches_batch_loader_after_restart(spark, tmp_path):
    file_names = ("a.csv", "_b.csv", "C.CSV", ".d", "deep/e.csv")
    files = [
        make_upload(name, make_timestamp(), f"{name},A1", "lost,")
        for name in file_names
    ]
    files.append(make_upload("empty.csv", make_timestamp(), header=""))
    input_dir = write_files(tmp_path / "in", files[:2])
    job = EquationStreamJob(spark, tmp_path / "out")
    with stopped_before_publishing(tmp_path / "out/equations"):
        job.catch_up(upload_source(spark, input_dir))
    result_df = job.catch_up(upload_source(spark, write_files(input_dir, files[2:])))

    batch_result = load_upload_folder(spark, input_dir, tmp_path / "loaded")
    assert collect_sorted_tuples(result_df, "file_name", "n_records") == sorted(
        (name, 1) for name in file_names
    )
    assert collect_sorted_tuples(job.quarantine.read()) == collect_sorted_tuples(
        batch_result.quarantined()
    )
    assert ("empty.csv", "BAD_HEADER") in collect_sorted_tuples(
        job.quarantine.read(), "file_name", "status"
    )


def test_hidden_and_empty_form_files_are_not_skipped(spark, tmp_path):
    files = [
        make_form_file(
            "_f.xml", make_timestamp(), make_form_xml("F", "1", [box("F1")])
        ),
        make_form_file("empty.xml", make_timestamp(), ""),
    ]
    job = MappingStreamJob(spark, tmp_path / "out")
    assert collect_sorted_tuples(
        job.catch_up(form_source(spark, write_files(tmp_path / "in", files))), "boxc"
    ) == [("F1",)]
    assert collect_sorted_tuples(job.quarantine.read(), "file_name") == [("empty.xml",)]


def test_value_stream_resets_when_source_table_is_overwritten(spark, tmp_path):
    mapping_df = make_df(spark, "box_mapping", [box("A1")])
    aggregates_df = select_simple_aggregates(
        make_df(spark, "equation_list", make_equation_rows([("a", "A1")]))
    )
    job = ValueStreamJob(aggregates_df, mapping_df, tmp_path / "out")
    for amount in (10, 10, 7):
        check_positions(
            make_df(spark, "box_positions", [make_position(1, box("A1"), amount)]),
            mapping_df,
            tmp_path / "checked",
        )
        result_df = job.catch_up(
            open_stream(spark, str(tmp_path / "checked"), "box_positions")
        )
        assert collect_sorted_tuples(result_df, "n_positions", "total") == [(1, amount)]


def test_position_ingest_prunes_partitions_between_redelivered_and_new_ids(
    spark, tmp_path
):
    def make_positions_df(*id_ranges):
        return make_df(
            spark,
            "box_positions",
            [make_position(n * IDS_PER_RANGE, box("A1"), 1) for n in id_ranges],
        )

    job = PositionIngestJob(spark, tmp_path)
    job.apply(make_positions_df(0, 1, 2), IdempotencyKey("feed", 0))
    with unreadable(tmp_path.glob("positions/data/*/id_range=1/*.parquet")):
        job.apply(make_positions_df(0, 3), IdempotencyKey("feed", 1))
    assert collect_sorted_tuples(job.positions.read(), "id_range") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_notebook_batch_does_not_read_state_of_other_aggregates(spark, tmp_path):
    job = NotebookStreamJob(spark, tmp_path)
    job.apply(
        make_df(spark, "script_registry", [make_registry_entry(1, "a", "A1", "first")]),
        IdempotencyKey("feed", 0),
    )
    with unreadable(tmp_path.glob("entries/data/*/*/*.parquet")):
        job.apply(
            make_df(
                spark, "script_registry", [make_registry_entry(2, "b", "A1", "second")]
            ),
            IdempotencyKey("feed", 1),
        )
    assert collect_sorted_tuples(job.result(), "content") == [("first",), ("second",)]

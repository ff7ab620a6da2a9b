"""Tests for publishing to and exporting the script registry. All replies and batches are synthetic."""

import base64
import json
from pathlib import Path

import pytest

from tallybox.functions.sql_text import TableNameError
from tallybox.jobs.export import WorkspaceImport, export_registry
from tallybox.jobs.lookups import run_lookups
from tallybox.jobs.registry import (
    AppendOnlyError,
    Registry,
    compact_and_recompile,
    publish_batches,
    publish_new_aggregates,
    publish_replies,
    publish_upload_folder,
)
from tallybox.operators.equations import get_latest_equations
from tallybox.operators.published import audit_scripts, evaluate_scripts
from tallybox.plans.equations import encode_entries_json
from tallybox.sources.stored import StoredTable
from tests.support import awkward, plain_files
from tests.support.build import (
    box,
    make_registry_entry,
    make_equation_rows,
    make_df,
    write_files,
    parsed,
    make_position,
    make_reply,
)
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.support.failures import (
    assert_files_unchanged,
    snapshot_files,
    stopped_before_publishing,
)
from tests.support.plain_equations import group_by


@pytest.fixture
def registry(spark, table, tmp_path):
    return Registry(spark, tmp_path / "registry", table("script_registry"))


def test_uploads_are_published_exactly_once_after_interruption(
    spark, awkward_dir, table, registry, tmp_path
):
    upload_dir = write_files(tmp_path / "in", awkward.UPLOADS)
    files_before = snapshot_files(registry.table.path)

    def publish():
        return publish_upload_folder(spark, upload_dir, table("box_mapping"), registry)

    with stopped_before_publishing(registry.table.path):
        publish()
    published_df = publish()
    expected = list(plain_files.compile_and_publish_scripts(awkward_dir))
    actual_df = published_df.select(
        "aggregate_name",
        "equation.original_equation",
        "equation.box_codes",
        "sql_query",
    )
    assert_same_rows(collect_dicts(actual_df), expected)
    assert all(
        row["created_at"] and row["script_version"] and row["category"] == "simple"
        for row in collect_dicts(published_df)
    )
    assert publish().isEmpty()
    assert registry.read().count() == len(awkward.REGISTRY) + len(expected)
    assert_files_unchanged(files_before, registry.table.path)


def test_no_reply_is_published_twice(table, registry):
    replies_df = table("model_replies")
    assert collect_sorted_tuples(
        publish_replies(replies_df.filter("reply_id = 7"), registry), "reply_id"
    ) == [(7,)]
    assert (
        collect_sorted_tuples(publish_replies(replies_df, registry), "reply_id")
        == [(5,)] * 3
    )


def test_batches_evolve_schema_and_are_published_or_quarantined_once(
    spark, table, registry, tmp_path
):
    def publish():
        return publish_batches(
            table("entry_batches"), registry, tmp_path / "quarantine"
        )

    assert collect_sorted_tuples(
        publish().filter("priority IS NOT NULL"), "desk", "priority"
    ) == [("north", "1")]
    assert publish().isEmpty()
    quarantined_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert sorted(row.batch_id for row in quarantined_df.collect()) == [
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        12,
        13,
        14,
    ]


def test_compaction_is_atomic_and_rerun_leaves_scripts_unchanged(table, registry):
    def compact():
        compact_and_recompile(
            get_latest_equations(table("equation_list")), table("box_mapping"), registry
        )
        return collect_sorted_tuples(
            registry.read(), "aggregate_name", "equation.original_equation", "sql_query"
        )

    with stopped_before_publishing(registry.table.path):
        compact()
    assert registry.read().count() == len(awkward.REGISTRY)
    first_result = compact()
    assert ("Pair", "(A2+A1+A1)") in [row[:2] for row in first_result]
    assert compact() == first_result


def test_replies_and_batches_are_not_republished_after_compaction(
    table, registry, tmp_path
):
    def publish():
        published_replies_df = publish_replies(table("model_replies"), registry)
        return (
            published_replies_df.count(),
            publish_batches(
                table("entry_batches"), registry, tmp_path / "quarantine"
            ).count(),
        )

    assert min(publish()) > 0
    entry_keys = collect_sorted_tuples(audit_scripts(registry.read()), "entry_key")
    assert (None,) not in entry_keys and len(set(entry_keys)) == len(entry_keys)
    n_before = registry.read().filter("entry_no IS NOT NULL").count()
    compact_and_recompile(
        get_latest_equations(table("equation_list")), table("box_mapping"), registry
    )
    assert registry.read().filter("entry_no IS NOT NULL").count() < n_before
    assert set(
        collect_sorted_tuples(
            audit_scripts(registry.read().filter("action = 'KEPT'")), "entry_key"
        )
    ) < set(entry_keys)
    assert publish() == (0, 0)


def _publish_objects(spark, registry, base_dir, *objects, origin=None):
    batches_df = make_df(
        spark, "entry_batches", [{"batch_id": 1, "payload": json.dumps(objects)}]
    )
    return collect_dicts(
        publish_batches(batches_df, registry, base_dir / "quarantine", origin).orderBy(
            "entry_no"
        )
    )


def test_all_batch_field_values_are_preserved(spark, table, registry, tmp_path):
    edge_case_fields = {
        "desk.region": "a",
        "größe": "b",
        "tick`": "c",
        "Priority": "d",
        "category": "e",
        "Desk": "f",
        "": "g",
    }
    conflicting_fields = {
        "Priority": "high",
        "priority": "low",
        "prompt_version": "seventh",
    }
    first, second, third = _publish_objects(
        spark,
        registry,
        tmp_path,
        {"aggregate_name": "odd", **edge_case_fields},
        {"priority": "h"},
        conflicting_fields,
    )
    columns = [
        "desk.region",
        "größe",
        "tick`",
        "Priority",
        "batch_category",
        "batch_Desk",
        "batch_",
    ]
    assert [first[column] for column in columns] == list(edge_case_fields.values())
    assert (second["Priority"], second["unplaced_fields"], third["Priority"]) == (
        "h",
        None,
        "high",
    )
    assert dict(third["unplaced_fields"]) == {
        "priority": "low",
        "prompt_version": "seventh",
    }
    assert (
        _publish_objects(spark, registry, tmp_path, {"PRIORITY": "i"}, origin="other")[
            0
        ]["Priority"]
        == "i"
    )

    compact_and_recompile(
        get_latest_equations(table("equation_list")), table("box_mapping"), registry
    )
    (compacted_row,) = collect_dicts(registry.read().filter("aggregate_name = 'odd'"))
    assert [compacted_row[column] for column in columns] == list(
        edge_case_fields.values()
    )


def test_schema_evolution_has_no_field_limit(spark, registry, tmp_path):
    fields = {f"field{n}": str(n) for n in range(1001)}
    assert (
        fields.items() <= _publish_objects(spark, registry, tmp_path, fields)[0].items()
    )


def test_catalog_registry_is_append_only_and_scripts_query_configured_table(spark):
    loan_box = box("A1", mcy="k1 (it's a\\b)")
    mapping_df = make_df(spark, "box_mapping", [loan_box])
    positions_df = make_df(spark, "box_positions", [make_position(1, loan_box, 5)])
    spark.sql("CREATE DATABASE IF NOT EXISTS stats")
    positions_df.write.saveAsTable("stats.positions")
    registry = Registry(spark, "table:stats.scripts", position_table="stats.positions")
    for names in ("a", "ab", "ab"):
        equations_df = make_df(
            spark, "equation_list", make_equation_rows((name, "A1") for name in names)
        )
        publish_new_aggregates(equations_df, mapping_df, registry)

    entries_df = spark.sql("SELECT * FROM stats.scripts")
    assert collect_sorted_tuples(
        entries_df, "aggregate_name", "append_no", "category"
    ) == [("a", 2, "simple"), ("b", 3, "simple")]
    assert spark.sql(entries_df.first().sql_query).first()[0] == 5
    assert (
        collect_sorted_tuples(
            evaluate_scripts(entries_df, positions_df), "status", "total"
        )
        == [("OK", 5)] * 2
    )
    with pytest.raises(AppendOnlyError):
        registry.replace(entries_df)
    with pytest.raises(TableNameError):
        Registry(spark, "table:stats.scripts; SELECT 1")


def test_import_requests_are_written_as_json_lines(spark, tmp_path):
    scripts = [
        ("a b", "old"),
        ("a b", "é"),
        ("a b", None),
        ("..", "x"),
        ("c/d", "x"),
        ("none", None),
    ]
    entries_df = make_df(
        spark,
        "script_registry",
        [
            make_registry_entry(n, name, "A1", script)
            for n, (name, script) in enumerate(scripts)
        ],
    )
    requests = WorkspaceImport(spark, "/Shared/", tmp_path).prepare(entries_df)
    lines = [
        line
        for file in tmp_path.glob("requests/data/*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {
            "path": "/Shared/a b",
            "content": "w6k=",
            "format": "SOURCE",
            "language": "SQL",
            "overwrite": True,
        }
    ]
    assert collect_sorted_tuples(requests.refused()) == [
        ("..", 3, "BAD_NAME"),
        ("c/d", 4, "BAD_NAME"),
        ("none", None, "NO_SCRIPT"),
    ]


def test_export_writes_one_file_per_aggregate_inside_script_folder(
    spark, data_dir, tmp_path
):
    entries = sorted(
        read_table_rows(data_dir, "script_registry"), key=lambda row: row["entry_id"]
    )
    named_entries = [row for row in entries if row["aggregate_name"] is not None]
    latest_scripts = {
        row["aggregate_name"]: row["sql_query"]
        for row in named_entries
        if row["sql_query"] is not None
    }
    export = export_registry(
        spark.read.parquet(f"{data_dir}/script_registry.parquet"), tmp_path
    )

    notebooks = collect_dicts(export.notebooks())
    assert {
        row["aggregate_name"]: row["content"] for row in notebooks
    } == latest_scripts
    assert sorted(Path(row["path"]) for row in notebooks) == sorted(
        Path(export.script_folder).iterdir()
    )
    for row in notebooks:
        assert (
            base64.b64encode(Path(row["path"]).read_bytes()).decode()
            == row["content_b64"]
        )
        assert (row["format"], row["language"], row["overwrite"]) == (
            "SOURCE",
            "SQL",
            True,
        )
    names_without_script = {
        name for (name,) in collect_sorted_tuples(export.names_without_script())
    }
    assert names_without_script == {
        row["aggregate_name"] for row in named_entries
    } - set(latest_scripts)


def test_export_overwrites_existing_file(spark, tmp_path):
    for script in ("SELECT 1;", "SELECT\r\n2;"):
        export = export_registry(
            make_df(
                spark, "script_registry", [make_registry_entry(1, "a/b", "A1", script)]
            ),
            tmp_path,
        )
    assert [path.read_bytes() for path in Path(export.script_folder).iterdir()] == [
        b"SELECT\r\n2;"
    ]


def test_encoded_uploads_decode_to_their_parsed_equations(spark, data_dir):
    def make_expected_entry(name, equation):
        operators = sorted(set(equation) & set("+-*/"))
        return {
            "aggregate_name": name,
            "Equation": {**parsed(equation), "operators": operators},
            "SQL_Query": None,
        }

    rows = sorted(
        read_table_rows(data_dir, "equation_list"), key=lambda row: row["row_id"]
    )
    uploads = group_by(
        (row for row in rows if None not in row.values()),
        lambda row: row["uploaded_at"],
    )
    batches = collect_dicts(encode_entries_json(spark, data_dir))
    assert sorted(batch["uploaded_at"] for batch in batches) == sorted(uploads)
    for batch in batches:
        equations = {
            row["aggregate_names"]: row["equations"]
            for row in uploads[batch["uploaded_at"]]
        }
        assert batch["aggregate_names"] == list(equations)
        assert json.loads(batch["payload"]) == [
            make_expected_entry(*pair) for pair in equations.items()
        ]


def test_lookup_results_are_persisted(spark, tmp_path):
    boxes = [box("A1", mcy="k1"), box("A1", mcy=None), box("A2")]
    reply_text = "SELECT * FROM box_mapping WHERE boxc IN ('A1', 'Gone1'); SELECT * FROM elsewhere;"
    replies_df = make_df(
        spark,
        "model_replies",
        [make_reply(4, "lookup", [("a", "A1"), ("b", "A2")], reply_text)],
    )
    run_lookups(replies_df, make_df(spark, "box_mapping", boxes), tmp_path)
    expected = [
        {"reply_id": 4, "entry_no": 1, "aggregate_name": "a", **row}
        for row in boxes[:2]
    ]
    assert_same_rows(
        collect_dicts(StoredTable(spark, tmp_path / "rows").read()), expected
    )

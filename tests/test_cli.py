"""CLI tests, including pipelines where one job's output is the next job's input."""

import shlex
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallybox.cli import main
from tallybox.plans.index import QUERIES
from tests.support import awkward
from tests.support.build import (
    box,
    append_table_file,
    make_form_file,
    make_form_xml,
    make_df,
    write_files,
    make_timestamp,
    make_position,
    make_upload,
)
from tests.support.compare import collect_sorted_tuples

LOANS = box("A1", mcy="k1 (Loans)")
BONDS = box("A2", mcy="k2")


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(command_line):
        assert main(shlex.split(command_line)) == 0, capsys.readouterr().err
        return capsys.readouterr().out

    return run_command


def test_computes_values_and_exports_notebooks_end_to_end(spark, run, tmp_path):
    uploads_dir = write_files(
        tmp_path / "uploads",
        [make_upload("1.csv", make_timestamp(), "assets,A1 + A2", "lost,")],
    )
    forms_dir = write_files(
        tmp_path / "forms",
        [make_form_file("a.xml", make_timestamp(), make_form_xml("A", "2", [BONDS]))],
    )
    append_table_file(tmp_path, "box_mapping", [LOANS, box("A2", mcy="outdated")])
    positions = [
        make_position(1, LOANS, 4),
        make_position(2, BONDS, 6),
        make_position(3, box("A2", mcy="outdated"), 90),
    ]
    make_df(spark, "box_positions", positions).createOrReplaceTempView("reported")

    assert "NO_EQUATION" in run(f"load-equations {uploads_dir} {tmp_path}/equations")
    run(f"merge-forms {forms_dir} {tmp_path}/merged --data {tmp_path} --rows 0")
    table_args = f"--equations {tmp_path}/equations --mapping {tmp_path}/merged/mapping --positions table:reported"
    run(f"compute-values {tmp_path}/values {table_args} --rows 0")
    run(f"show {tmp_path}/values --save {tmp_path}/plain")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/plain")) == [
        ("assets", 10, 2, [], "OK")
    ]

    run(f"publish-uploads {uploads_dir} {tmp_path}/registry {table_args} --rows 0")
    run(f"export-notebooks {tmp_path}/export --entries {tmp_path}/registry --rows 0")
    (notebook,) = (tmp_path / "export/notebooks").iterdir()
    assert spark.sql(notebook.read_text()).first()[0] == 10


def test_remaining_commands_succeed_and_return_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallybox.cli.inputs.build_session", lambda: spark)
    # Replace the chat endpoint with a stub model.
    monkeypatch.setattr(
        "tallybox.cli.commands.ChatEndpoint",
        lambda *settings: lambda *prompt_args: "SELECT 1;",
    )
    uploads_dir = write_files(tmp_path / "uploads", awkward.UPLOADS)
    forms_dir = write_files(tmp_path / "forms", awkward.FORMS[:2])
    commands = {
        "release": [uploads_dir, forms_dir, "{out}/registry", "{out}/release"],
        "ask": ["A1 + A2"],
        "ingest-forms": [forms_dir, "{out}"],
        "preview-forms": [forms_dir],
        "check-equations": ["{out}"],
        "check-positions": ["{out}"],
        "draft": [
            "scripts",
            "{out}",
            "--url",
            "https://chat.invalid",
            "--model",
            "made-up",
        ],
        "run-lookups": ["{out}"],
        "publish-equations": ["table:published"],
        "prepare-import": ["/Shared", "{out}"],
        "publish-replies": ["{out}"],
        "publish-batches": ["{out}/registry", "{out}/quarantine"],
        "compact-registry": ["{out}"],
        "compute-series": ["{out}", "--period", "2025-03-31"],
        "add-delivery": ["march", "{out}"],
        "build-report": ["{out}"],
        "describe-tables": ["{out}", "box_mapping"],
        "watch-uploads": [uploads_dir, "{out}"],
        "watch-forms": [forms_dir, "{out}"],
        **{
            f"watch-{target}": ["{out}"]
            for target in ("equations", "registry", "values", "positions")
        },
    }

    def succeeds_with_rows(command):
        arguments = [
            argument.format(out=tmp_path / command) for argument in commands[command]
        ]
        result_path = f"{tmp_path}/results/{command}"
        exit_code = main(
            [command, *arguments, "--data", awkward_dir, "--save", result_path]
        )
        return exit_code == 0 and not spark.read.parquet(result_path).isEmpty()

    with ThreadPoolExecutor(6) as pool:
        assert dict(
            zip(commands, pool.map(succeeds_with_rows, commands), strict=True)
        ) == dict.fromkeys(commands, True)


def test_queries_are_listed_and_run_by_name(run, awkward_dir):
    assert [line.split()[0] for line in run("list-queries").splitlines()] == list(
        QUERIES
    )
    run(f"query parse_equations --data {awkward_dir} --save table:parsed")
    assert "summation" in run("show table:parsed")


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []


def test_ask_with_script_flag_prints_generated_sql(run, awkward_dir):
    statement = run(f"ask 'HSBB (A1 + A5)' --script --data {awkward_dir}")
    assert (
        "(main_category = 'k1' OR main_category = 'k5' OR main_category = 'k6')"
        in statement
    )
    assert statement.endswith("AND (Bank_Group ='HSBB')\n")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("ask A1", "give --mapping or --data"),
        ("ask A1/A2 --data {data}", "medium"),
        ("show {data}/absent", "does not exist"),
        ("query parse_equations --data {data} --save {data}", "already exists"),
    ],
)
def test_user_errors_exit_nonzero_with_message_on_stderr(
    spark, awkward_dir, capsys, line, complaint
):
    assert main(line.format(data=awkward_dir).split()) == 1
    assert complaint in capsys.readouterr().err

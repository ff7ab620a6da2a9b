"""CLI subcommands. Each runs one job and returns a DataFrame describing the outcome."""

import datetime
import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallybox.cli.inputs import Inputs, UsageError
from tallybox.jobs import drafting, export, forms, intake, lookups, registry, values
from tallybox.jobs.release import Release
from tallybox.operators import adhoc
from tallybox.operators.equations import select_simple_aggregates
from tallybox.operators.replies import audit_pairing
from tallybox.operators.simple import Selection
from tallybox.plans.index import QUERIES
from tallybox.sources import catalog
from tallybox.sources.chat import ChatEndpoint
from tallybox.sources.equation_csv import read_uploads, upload_source
from tallybox.sources.form_xml import form_source, read_form_files
from tallybox.sources.stored import IdempotencyKey, StoredTable
from tallybox.sources.tables import StreamSource, open_table
from tallybox.streaming.base import StreamJob
from tallybox.streaming.equations import EquationStreamJob, ScriptStreamJob
from tallybox.streaming.forms import MappingStreamJob
from tallybox.streaming.notebooks import NotebookStreamJob
from tallybox.streaming.positions import ValueStreamJob, PositionIngestJob
from tallybox.vocabulary import REPORT_TABLE

Command = Callable[[Inputs, Namespace], DataFrame | None]
Argument = tuple[str, dict]

COMMANDS: dict[Command, tuple[Argument, ...]] = {}


def _register_command(*arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


def _argument(name: str, help_text: str, **kwargs: object) -> Argument:
    return name, {"help": help_text, **kwargs}


_UPLOADS = _argument("uploads", "folder of uploaded CSV files")
_FORMS = _argument("forms", "folder of XML forms")
_REGISTRY = _argument(
    "registry",
    "folder or table:NAME of the script registry; a new one starts from --entries",
)
_OUTPUT = _argument(
    "output", "folder that the job keeps its results in, from run to run"
)
_INTERVAL = _argument(
    "--interval",
    "keep running and look this often, e.g. '1 minute' (default: stop once caught up)",
)


@_register_command()
def list_queries(inputs: Inputs, options: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")


@_register_command(
    _argument("name", "see list-queries", choices=QUERIES, metavar="NAME")
)
def query(inputs: Inputs, options: Namespace) -> DataFrame:
    """Run a predefined query on the tables in --data."""
    if not options.data:
        raise UsageError("a query needs --data")
    return QUERIES[options.name](inputs.spark, options.data)


@_register_command(_argument("table", "a table that a job has stored"))
def show(inputs: Inputs, options: Namespace) -> DataFrame:
    """Show a stored table, or export it to plain files with --save."""
    return open_table(inputs.spark, options.table)


@_register_command(
    _argument("equation", "such as 'BSOC (ABbox1 + ABbox2)'"),
    _argument(
        "--script",
        "print its report statement and do not read the positions",
        action="store_true",
    ),
    _argument(
        "--report-table",
        "the table that this statement selects from",
        default=REPORT_TABLE,
        metavar="NAME",
    ),
    _argument(
        "--explain",
        "show its mapping rows or what each value adds",
        choices=["boxes", "bare-boxes", "values"],
    ),
)
def ask(inputs: Inputs, options: Namespace) -> DataFrame | None:
    """Evaluate a simple equation, or explain how it is computed."""
    equation = options.equation
    mapping_df = inputs.table("box_mapping")
    if options.script:
        print(
            adhoc.build_equation_script(equation, mapping_df, options.report_table)
            or "-- no code is mapped"
        )
        return None
    if options.explain in ("boxes", "bare-boxes"):
        return adhoc.get_equation_boxes(
            equation, mapping_df, labels=options.explain == "boxes"
        )
    query_fn = adhoc.equation_profile if options.explain else adhoc.equation_value
    return query_fn(equation, mapping_df, inputs.table("box_positions"))


@_register_command(_FORMS, _OUTPUT)
def ingest_forms(inputs: Inputs, options: Namespace) -> DataFrame:
    """Write one CSV table for each form version not yet in the output."""
    return forms.ingest_form_folder(
        inputs.spark, options.forms, options.output
    ).account()


@_register_command(_FORMS, _OUTPUT)
def merge_forms(inputs: Inputs, options: Namespace) -> DataFrame:
    """Merge the forms' boxes into OUTPUT/mapping, which is initialized from --mapping."""
    stored_mapping = forms.StoredMapping(inputs.spark, options.output).start_from(
        inputs.table("box_mapping")
    )
    stored_mapping.merge(read_form_files(inputs.spark, options.forms))
    return stored_mapping.read()


@_register_command(_FORMS)
def preview_forms(inputs: Inputs, options: Namespace) -> DataFrame:
    """Compute the simple aggregates using only the latest forms as the mapping."""
    return values.preview_form_folder(
        options.forms, inputs.current(), inputs.table("box_positions")
    )


@_register_command(_UPLOADS, _OUTPUT)
def load_equations(inputs: Inputs, options: Namespace) -> DataFrame:
    """Load uploaded equations, and list the quarantined records."""
    return intake.load_upload_folder(
        inputs.spark, options.uploads, options.output
    ).quarantined()


@_register_command(_OUTPUT)
def check_equations(inputs: Inputs, options: Namespace) -> DataFrame:
    """Store the well-formed equations, and list the quarantined records."""
    return intake.check_equations(
        inputs.table("equation_list"), options.output
    ).quarantined()


@_register_command(_OUTPUT)
def check_positions(inputs: Inputs, options: Namespace) -> DataFrame:
    """Validate, deduplicate and store positions, and list the quarantined records."""
    return intake.check_positions(
        *inputs.tables("box_positions", "box_mapping"), options.output
    ).quarantined()


@_register_command(_UPLOADS, _REGISTRY)
def publish_uploads(inputs: Inputs, options: Namespace) -> DataFrame:
    """Compile and publish a script for each new simple aggregate in the uploads."""
    mapping_df = inputs.table("box_mapping")
    return registry.publish_upload_folder(
        inputs.spark, options.uploads, mapping_df, inputs.registry(options.registry)
    )


@_register_command(_REGISTRY)
def publish_equations(inputs: Inputs, options: Namespace) -> DataFrame:
    """Compile and publish a script for each new simple aggregate in --equations."""
    mapping_df = inputs.table("box_mapping")
    return registry.publish_new_aggregates(
        inputs.current(), mapping_df, inputs.registry(options.registry)
    )


@_register_command(
    _argument("stage", "what the model is to write", choices=["lookups", "scripts"]),
    _OUTPUT,
    _argument("--url", "of a chat-completions endpoint", required=True),
    _argument("--model", "as the endpoint calls it", required=True),
    _argument(
        "--headers",
        "JSON file with the HTTP headers that authorise the requests",
        type=Path,
    ),
    _argument(
        "--lanes",
        "how many requests may be open at a time",
        type=int,
        default=drafting.SqlDrafter.lanes,
    ),
)
def draft(inputs: Inputs, options: Namespace) -> DataFrame:
    """Generate lookups or scripts with a chat model, and store its replies for use as --replies."""
    endpoint = ChatEndpoint(
        options.url,
        options.model,
        json.loads(options.headers.read_text()) if options.headers else {},
    )
    drafter = drafting.SqlDrafter(
        endpoint, StoredTable(inputs.spark, options.output), options.lanes
    )
    if options.stage == "lookups":
        drafter.draft_lookups(inputs.current())
    else:
        drafter.draft_scripts(inputs.current(), inputs.table("box_mapping"))
    return audit_pairing(drafter.replies.read())


@_register_command(_OUTPUT)
def run_lookups(inputs: Inputs, options: Namespace) -> DataFrame:
    """Run the mapping lookups in a chat model's replies."""
    return lookups.run_lookups(
        *inputs.tables("model_replies", "box_mapping"), options.output
    )


@_register_command(
    _REGISTRY,
    _argument(
        "--reviewed",
        "publish only scripts that agree with --mapping",
        action="store_true",
    ),
)
def publish_replies(inputs: Inputs, options: Namespace) -> DataFrame:
    """Publish the scripts in a chat model's replies."""
    mapping_df = inputs.table("box_mapping") if options.reviewed else None
    replies_df = inputs.table("model_replies")
    script_registry = inputs.registry(options.registry)
    return registry.publish_replies(
        replies_df, script_registry, reviewed_against=mapping_df
    )


@_register_command(
    _REGISTRY,
    _argument("quarantine", "folder for the batches that cannot be decoded"),
    _argument(
        "--origin",
        "a name for the sender, if several number their batches independently",
    ),
)
def publish_batches(inputs: Inputs, options: Namespace) -> DataFrame:
    """Publish the scripts in JSON batches."""
    batches_df = inputs.table("entry_batches")
    return registry.publish_batches(
        batches_df,
        inputs.registry(options.registry),
        options.quarantine,
        options.origin,
    )


@_register_command(_REGISTRY)
def compact_registry(inputs: Inputs, options: Namespace) -> DataFrame:
    """Compact to one entry per aggregate, recompiling those that are new, redefined or missing a script."""
    script_registry = inputs.registry(options.registry)
    registry.compact_and_recompile(
        inputs.current(), inputs.table("box_mapping"), script_registry
    )
    return script_registry.read().groupBy("action").count()


@_register_command(_OUTPUT)
def export_notebooks(inputs: Inputs, options: Namespace) -> DataFrame:
    """Write a SQL file and an import request per aggregate in --entries, and list those without a script."""
    return export.export_registry(
        inputs.table("script_registry"), options.output
    ).names_without_script()


@_register_command(
    _argument(
        "workspace_folder", "where the notebooks are to go, e.g. /Shared/Aggregates"
    ),
    _OUTPUT,
)
def prepare_import(inputs: Inputs, options: Namespace) -> DataFrame:
    """Write a workspace import request per aggregate in --entries, and list the rejected aggregates."""
    workspace_import = export.WorkspaceImport(
        inputs.spark, options.workspace_folder, options.output
    )
    return workspace_import.prepare(inputs.table("script_registry")).refused()


@_register_command(_OUTPUT)
def compute_values(inputs: Inputs, options: Namespace) -> DataFrame:
    """Compute and store the total and status of every simple aggregate."""
    tables = inputs.tables("box_mapping", "box_positions")
    return values.publish_simple_values(inputs.current(), *tables, options.output)


@_register_command(
    _OUTPUT,
    _argument(
        "--period",
        "redo only this period, e.g. 2025-03-31",
        type=datetime.date.fromisoformat,
    ),
)
def compute_series(inputs: Inputs, options: Namespace) -> DataFrame:
    """Compute and store every simple aggregate by reporting period."""
    series = values.TimeSeries(inputs.spark, options.output)
    series.publish(
        select_simple_aggregates(inputs.current()),
        *inputs.tables("box_mapping", "box_positions"),
        options.period,
    )
    return series.read()


@_register_command(
    _argument(
        "delivery",
        "a name for these positions; a name that was used before changes nothing",
    ),
    _OUTPUT,
)
def add_delivery(inputs: Inputs, options: Namespace) -> DataFrame:
    """Merge --positions into the stored metrics per aggregate and period, and show the revisions."""
    aggregates = values.IncrementalAggregates(inputs.spark, options.output)
    idempotency_key = IdempotencyKey(options.delivery)
    selection = Selection.of(
        select_simple_aggregates(inputs.current()), inputs.table("box_mapping")
    )
    aggregates.merge(selection, inputs.table("box_positions"), idempotency_key)
    return aggregates.revisions(idempotency_key)


@_register_command(_OUTPUT)
def build_report(inputs: Inputs, options: Namespace) -> DataFrame:
    """Store the pre-aggregated report table that template statements query."""
    return values.publish_position_report(inputs.table("box_positions"), options.output)


@_register_command(
    _OUTPUT,
    _argument("wanted", "names of the tables to describe", nargs="+"),
    _argument("--database", "look in this catalog database, not in --data"),
)
def describe_tables(inputs: Inputs, options: Namespace) -> DataFrame:
    """Write the columns of some tables to OUTPUT/schemas.json."""
    if not (options.database or options.data):
        raise UsageError("give --database or --data")
    get_schemas = (
        catalog.catalog_schemas if options.database else catalog.folder_schemas
    )
    schemas = get_schemas(
        inputs.spark, options.database or options.data, options.wanted
    )
    return catalog.write_snapshot(inputs.spark, schemas, options.output)


@_register_command(_UPLOADS, _FORMS, _REGISTRY, _OUTPUT)
def release(inputs: Inputs, options: Namespace) -> DataFrame:
    """Run the pipeline from uploads and forms to published scripts and values; rerun to resume if interrupted."""
    file_dfs = read_uploads(inputs.spark, options.uploads), read_form_files(
        inputs.spark, options.forms
    )
    tables = inputs.tables("box_mapping", "box_positions", "country_groups")
    return Release(
        *file_dfs, *tables, inputs.registry(options.registry), options.output
    ).run()


def _run_streaming_job(
    job: StreamJob, source: StreamSource, options: Namespace
) -> DataFrame:
    if not options.interval:
        return job.catch_up(source)
    job.start(source, options.interval).awaitTermination()
    return job.result()


@_register_command(_UPLOADS, _OUTPUT, _INTERVAL)
def watch_uploads(inputs: Inputs, options: Namespace) -> DataFrame:
    """Maintain the latest equation for each aggregate as files are uploaded."""
    return _run_streaming_job(
        EquationStreamJob(inputs.spark, options.output),
        upload_source(inputs.spark, options.uploads),
        options,
    )


@_register_command(_FORMS, _OUTPUT, _INTERVAL)
def watch_forms(inputs: Inputs, options: Namespace) -> DataFrame:
    """Maintain the mapping rows from each form's latest file as files arrive."""
    return _run_streaming_job(
        MappingStreamJob(inputs.spark, options.output),
        form_source(inputs.spark, options.forms),
        options,
    )


@_register_command(_OUTPUT, _INTERVAL)
def watch_equations(inputs: Inputs, options: Namespace) -> DataFrame:
    """Compile scripts as equations arrive, for aggregates missing from --entries."""
    job = ScriptStreamJob(
        *inputs.tables("box_mapping", "script_registry"),
        options.output,
        inputs.position_table(),
    )
    return _run_streaming_job(job, inputs.stream("equation_list"), options)


@_register_command(_OUTPUT, _INTERVAL)
def watch_registry(inputs: Inputs, options: Namespace) -> DataFrame:
    """Update each aggregate's SQL file as rows are appended to --entries."""
    return _run_streaming_job(
        NotebookStreamJob(inputs.spark, options.output),
        inputs.stream("script_registry"),
        options,
    )


@_register_command(_OUTPUT, _INTERVAL)
def watch_values(inputs: Inputs, options: Namespace) -> DataFrame:
    """Maintain running metrics per simple aggregate and period as positions arrive."""
    job = ValueStreamJob(
        select_simple_aggregates(inputs.current()),
        inputs.table("box_mapping"),
        options.output,
    )
    return _run_streaming_job(job, inputs.stream("box_positions"), options)


@_register_command(_OUTPUT, _INTERVAL)
def watch_positions(inputs: Inputs, options: Namespace) -> DataFrame:
    """Deduplicate and store incoming positions, and report daily arrivals and late submissions."""
    return _run_streaming_job(
        PositionIngestJob(inputs.spark, options.output),
        inputs.stream("box_positions"),
        options,
    )

"""Tests for persisted aggregate values, input validation and end-to-end releases."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybox.jobs.intake import check_equations, check_positions, load_upload_folder
from tallybox.jobs.registry import Registry
from tallybox.jobs.release import Release
from tallybox.jobs.values import (
    IncrementalAggregates,
    TimeSeries,
    preview_form_folder,
    publish_simple_values,
)
from tallybox.operators import adhoc, arithmetic
from tallybox.operators.equations import get_latest_equations, select_simple_aggregates
from tallybox.operators.positions import validate_positions
from tallybox.operators.published import audit_scripts, evaluate_scripts
from tallybox.operators.simple import Selection
from tallybox.sources.catalog import catalog_schemas, folder_schemas, write_snapshot
from tallybox.sources.stored import IdempotencyKey
from tests.support import awkward, plain_files
from tests.support.build import (
    box,
    make_equation_rows,
    make_form_file,
    make_form_xml,
    make_df,
    write_files,
    make_timestamp,
    month_end,
    make_position,
    make_upload,
)
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.failures import (
    assert_files_unchanged,
    snapshot_files,
    stopped_before_publishing,
)
from tests.support.plain_equations import ReferenceDataset

LOANS = box("A1", mcy="k1 (Loans)")
BONDS = box("A2", mcy="k2")


@pytest.fixture
def current(spark):
    return get_latest_equations(
        make_df(spark, "equation_list", make_equation_rows([("loans", "A1")]))
    )


@pytest.fixture
def mapping(spark):
    return make_df(spark, "box_mapping", [LOANS])


def _make_monthly_positions_df(spark, amounts_by_month):
    rows = [
        make_position(month, LOANS, amount, period_end=month_end(month))
        for month, amount in amounts_by_month.items()
    ]
    return make_df(spark, "box_positions", rows)


def test_rerun_overwrites_values(spark, current, mapping, tmp_path):
    publish_simple_values(
        current, mapping, _make_monthly_positions_df(spark, {1: 5}), tmp_path
    )
    values_df = publish_simple_values(
        current, mapping, _make_monthly_positions_df(spark, {1: 7}), tmp_path
    )
    assert collect_sorted_tuples(values_df) == [("loans", 7, 1, [], "OK")]


def test_reprocessing_period_preserves_other_partitions_and_updates_next_change(
    spark, current, mapping, tmp_path
):
    series = TimeSeries(spark, tmp_path)
    series.publish(
        select_simple_aggregates(current),
        mapping,
        _make_monthly_positions_df(spark, {1: 10, 2: 20, 3: 40}),
    )
    files_before = snapshot_files(tmp_path)
    assert any(path.parent.name == "period_end=2025-02-28" for path in files_before)
    series.publish(
        select_simple_aggregates(current),
        mapping,
        _make_monthly_positions_df(spark, {1: 0, 2: 25, 3: 0}),
        month_end(2),
    )
    assert collect_sorted_tuples(series.read(), "total", "change") == [
        (10, None),
        (25, 15),
        (40, 15),
    ]
    assert_files_unchanged(files_before, tmp_path)


def test_incremental_merge_is_idempotent_across_failures_and_retries(
    spark, current, mapping, tmp_path
):
    aggregates = IncrementalAggregates(spark, tmp_path)
    selection = Selection.of(select_simple_aggregates(current), mapping)
    aggregates.merge(
        selection,
        _make_monthly_positions_df(spark, {1: 10, 2: 20}),
        IdempotencyKey("on time"),
    )
    late_batch = _make_monthly_positions_df(spark, {2: 1, 3: 30}), IdempotencyKey(
        "late"
    )
    with stopped_before_publishing(tmp_path):
        aggregates.merge(selection, *late_batch)
    assert collect_sorted_tuples(aggregates.read(), "total") == [(10,), (20,)]
    aggregates.merge(selection, *late_batch)
    aggregates.merge(selection, *late_batch)
    revisions = collect_sorted_tuples(
        aggregates.revisions(IdempotencyKey("late")),
        "total",
        "previous_total",
        "action",
    )
    assert revisions == [(10, 10, "KEPT"), (21, 20, "UPDATED"), (30, None, "INSERTED")]


def test_adhoc_value_allows_unmapped_boxes_but_rejects_medium_equations(spark, mapping):
    positions_df = _make_monthly_positions_df(spark, {1: 5})
    assert collect_sorted_tuples(
        adhoc.equation_value("it's Gone1", mapping, positions_df)
    ) == [("it's Gone1", 0, 0, None)]
    with pytest.raises(adhoc.MediumEquationError, match="medium"):
        adhoc.equation_value("A1 - A2", mapping, positions_df)


def test_adhoc_value_pushes_down_sheet_filter_without_dropping_matches(
    awkward_dir, table, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    result_df = adhoc.equation_value(
        "A6 + W1", table("box_mapping"), table("box_positions")
    )
    assert "StringContains(table_c,S1)" in get_executed_plan(result_df)
    assert result_df.first().n_positions == len(
        ReferenceDataset(awkward_dir).matching({"A6", "W1"}, "A6 + W1")
    )


def test_uploads_are_split_into_accepted_and_quarantined_records(
    spark, awkward_dir, tmp_path
):
    ingest_result = load_upload_folder(
        spark, write_files(tmp_path / "in", awkward.UPLOADS), tmp_path / "out"
    )
    records = list(plain_files.load_equation_files(awkward_dir))
    for actual_df, is_ok in (
        (ingest_result.accepted(), True),
        (ingest_result.quarantined(), False),
    ):
        expected = [record for record in records if (record["status"] == "OK") == is_ok]
        assert_same_rows(collect_dicts(actual_df.drop("uploaded_at")), expected)


def test_only_well_formed_equations_are_accepted(spark, tmp_path):
    ingest_result = check_equations(
        make_df(
            spark, "equation_list", make_equation_rows([("a", "A1"), ("b", "(A1")])
        ),
        tmp_path,
    )
    assert collect_sorted_tuples(ingest_result.accepted(), "equation") == [("A1",)]
    assert collect_sorted_tuples(
        ingest_result.quarantined(), "equation", "verdict"
    ) == [("(A1", "BRACKETS")]


def test_every_input_position_is_either_accepted_or_quarantined(
    spark, mapping, tmp_path
):
    rows = [
        make_position(1, LOANS, 1),
        *[make_position(2, LOANS, 2)] * 3,
        *[make_position(3, BONDS, 3)] * 2,
    ]
    ingest_result = check_positions(
        make_df(spark, "box_positions", rows), mapping, tmp_path
    )
    assert collect_sorted_tuples(ingest_result.accepted(), "position_id", "n_rows") == [
        (1, 1),
        (2, 1),
    ]
    quarantined_rows = collect_sorted_tuples(
        ingest_result.quarantined(), "position_id", "problem", "n_rows"
    )
    assert quarantined_rows == [(2, "REPEATED", 2), (3, "UNKNOWN_BOX", 2)]


def test_schema_snapshot_includes_only_requested_tables(
    spark, awkward_dir, table, tmp_path
):
    schemas = folder_schemas(spark, awkward_dir, ["box_positions", "absent"])
    columns = collect_sorted_tuples(write_snapshot(spark, schemas, tmp_path))
    assert len(columns) == 21
    assert ("box_positions", 21, "sum_numeric_position", "decimal(18,2)") in columns
    snapshot = json.loads((tmp_path / "schemas.json").read_text())
    assert snapshot["box_positions"][0] == {
        "col_name": "position_id",
        "data_type": "bigint",
        "comment": None,
    }
    table("box_positions").createOrReplaceTempView("box_positions")
    assert catalog_schemas(spark, "default", ["box_positions", "absent"]) == schemas


def test_release_routes_equations_by_category_and_resumes_after_failure(
    spark, table, tmp_path
):
    csv_lines = [
        "sum,A1 + A2",
        "ratio,A2 / A1",
        "scaled,(A1 + A2) * 0.5",
        "broken,A1 +",
    ]
    registry = Registry(spark, tmp_path / "registry")
    release = Release(
        make_df(
            spark,
            "equation_files",
            [make_upload("1.csv", make_timestamp(), *csv_lines)],
        ),
        make_df(
            spark,
            "mapping_forms",
            [
                make_form_file(
                    "a.xml", make_timestamp(), make_form_xml("A", "2", [BONDS])
                )
            ],
        ),
        make_df(spark, "box_mapping", [LOANS]),
        make_df(
            spark,
            "box_positions",
            [make_position(1, LOANS, 4), make_position(2, BONDS, 6)],
        ),
        table("country_groups"),
        registry,
        str(tmp_path / "out"),
    )
    with stopped_before_publishing(registry.table.path):
        release.run()
    files_before = snapshot_files(tmp_path / "out/values")

    assert collect_sorted_tuples(
        release.run(), "aggregate_name", "category", "value", "total", "status"
    ) == [
        ("broken", "invalid", None, None, "SYNTAX"),
        ("ratio", "medium", 1.5, None, "OK"),
        ("scaled", "complex", 5.0, None, "OK"),
        ("sum", "simple", 10.0, Decimal(10), "OK"),
    ]
    assert files_before and snapshot_files(tmp_path / "out/values") == files_before
    release.publish_scripts()
    assert collect_sorted_tuples(registry.read(), "aggregate_name", "category") == [
        ("ratio", "medium"),
        ("sum", "simple"),
    ]


def test_released_scripts_reproduce_released_values(spark, tmp_path):
    equations = {
        "sum1": "A1 + A2",
        "banks1": "BSOC (A1)",
        "idle1": "A3",
        "inner1": "banks1 + A2",
        "outer1": "inner1 + banks1 + Gone1",
        "ring1": "ring1 + A1",
        "ratio": "HSBB [CountryGroup: G(A1 - A2)] / A2",
        "undefined": "A1 / A3",
    }
    position_rows = [
        make_position(1, box("A1", mcy="k1 (Credits)"), 4, bank_group="BKSX"),
        make_position(2, LOANS, 20, bank_group="HSBB"),
        make_position(3, BONDS, 80, bank_group="HSBB", country="XB"),
    ]
    positions_df = make_df(spark, "box_positions", position_rows)
    positions_df.createOrReplaceTempView("reported")
    registry = Registry(spark, tmp_path / "registry", position_table="reported")
    released_df = Release(
        make_df(
            spark,
            "equation_files",
            [make_upload("1.csv", make_timestamp(), *map(",".join, equations.items()))],
        ),
        make_df(spark, "mapping_forms", []),
        make_df(spark, "box_mapping", [LOANS, BONDS, box("A3", mcy="it's a\\b")]),
        positions_df,
        make_df(spark, "country_groups", [{"group_name": "G", "country": "XA"}]),
        registry,
        str(tmp_path / "out"),
    ).run()

    assert collect_sorted_tuples(
        released_df, "aggregate_name", "category", "value", "status"
    ) == [
        ("banks1", "simple", 4, "OK"),
        ("idle1", "simple", None, "NO_FACTS"),
        ("inner1", "nested", 84, "OK"),
        ("outer1", "nested", 88, "PARTIAL"),
        ("ratio", "medium", 0.25, "OK"),
        ("ring1", "nested", None, "CIRCULAR"),
        ("sum1", "simple", 104, "OK"),
        ("undefined", "medium", None, "DIV_ZERO"),
    ]
    values = collect_sorted_tuples(
        released_df.filter("status <> 'CIRCULAR'"), "aggregate_name", "value"
    )
    scripts = collect_sorted_tuples(registry.read(), "aggregate_name", "sql_query")
    assert [
        (name, spark.sql(script).first().value) for name, script in scripts
    ] == values
    assert (
        collect_sorted_tuples(
            evaluate_scripts(registry.read(), positions_df), "aggregate_name", "value"
        )
        == values
    )
    assert set(collect_sorted_tuples(audit_scripts(registry.read()), "verdict")) == {
        ("OK",)
    }


def test_validation_shuffles_positions_once_with_auto_broadcast_disabled(
    table, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(
        validate_positions(table("box_positions"), table("box_mapping"))
    )
    # One shuffle for the positions and one for their signature validation results.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FileScan parquet") == 1


def test_only_formulas_requiring_exact_fractions_use_python_udf(
    spark, table, monkeypatch
):
    monkeypatch.setattr(arithmetic, "exact_value", lambda *columns: F.lit(-1.0))
    expected = {
        "{A1 + [A1 + (A2)]}": 14,
        "A1 - A2 - A1": -6,
        "(A1 - A2) * 0.5 / A1": -0.25,
        "A1 / (A2 - A2)": None,
    }
    expected["A1 / (A2 / 3 * 3 - A2)"] = -1
    equations_df = make_df(
        spark, "equation_list", make_equation_rows(zip(expected, expected))
    )
    positions_df = make_df(
        spark, "box_positions", [make_position(1, LOANS, 4), make_position(2, BONDS, 6)]
    )
    values_df = arithmetic.values(equations_df, positions_df, table("country_groups"))
    assert dict(collect_sorted_tuples(values_df, "aggregate_name", "value")) == expected


def test_adhoc_equation_profile_boxes_and_script(spark):
    mapping_df = make_df(
        spark,
        "box_mapping",
        [LOANS, LOANS, box("A1", mcy="k1"), box("A2", mcy=None, tya="t")],
    )
    positions_df = make_df(
        spark,
        "box_positions",
        [make_position(1, LOANS, 4), make_position(2, box("A9", mcy=None), 6)],
    )
    profile_df = adhoc.equation_profile(
        "A1 + A2 + Gone1", mapping_df, positions_df
    ).filter("dimension IN ('mcy', 'tya')")
    assert collect_sorted_tuples(profile_df) == [
        ("mcy", "k1", ["A1"], ["k1", "k1 (Loans)"], 1, 1, 4),
        ("mcy", None, ["A2"], [], 1, 1, 6),
        ("tya", "t", ["A2"], ["t"], 2, 0, None),
        ("tya", "x0", ["A1"], ["x0"], 2, 2, 10),
    ]
    unlabeled_boxes_df = adhoc.get_equation_boxes(
        "A1 + Gone1", mapping_df, labels=False
    )
    assert collect_sorted_tuples(unlabeled_boxes_df, "boxc", "mapped", "mcy") == [
        ("A1", True, "k1"),
        ("Gone1", False, None),
    ]
    assert adhoc.get_equation_boxes("A1", mapping_df).count() == 2
    assert adhoc.build_equation_script("A1", mapping_df, "stats.report").startswith(
        "select * from stats.report where "
    )


def test_form_folder_preview_matches_reference_values(
    spark, awkward_dir, table, tmp_path
):
    input_dir = write_files(tmp_path, awkward.FORMS)
    values_df = preview_form_folder(
        input_dir, get_latest_equations(table("equation_list")), table("box_positions")
    )
    assert_same_rows(
        collect_dicts(values_df), list(plain_files.values_from_forms(awkward_dir))
    )

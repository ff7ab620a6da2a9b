"""Tests that approximate statistics stay within their error bounds and mapping proposals recover held-out rows."""

import bisect

from tallybox.operators.mapping import propose_missing_rows, without_labels
from tallybox.operators.positions import PROFILED_COLUMNS, DEFAULT_QUANTILES
from tallybox.plans import positions, values
from tallybox.sources.tables import read_tables
from tallybox.vocabulary import MAPPING_COLUMNS
from tests.support.compare import collect_dicts, read_table_rows, collect_sorted_tuples
from tests.support.plain_equations import (
    ReferenceDataset,
    extract_box_codes,
    group_by,
    simple,
)


def _assert_close_count(estimate, observed_values):
    exact_count = len(set(observed_values) - {None})
    assert abs(estimate - exact_count) <= (
        max(2, 0.05 * exact_count) if exact_count else 0
    )


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    positions_by_period = group_by(
        read_table_rows(data_dir, "box_positions"), lambda row: row["period_end"]
    )
    profiles = collect_dicts(positions.approx_dimension_cardinality(spark, data_dir))
    assert len(profiles) == len(positions_by_period) * len(PROFILED_COLUMNS)
    for profile in profiles:
        column_values = [
            row[profile["column_name"]]
            for row in positions_by_period[profile["period_end"]]
        ]
        assert profile["n_null"] == column_values.count(None)
        _assert_close_count(profile["n_distinct"], column_values)


def test_approx_reporter_counts_are_within_tolerance(spark, data_dir):
    dataset = ReferenceDataset(data_dir)
    estimates = {
        row["aggregate_name"]: row
        for row in collect_dicts(values.approx_aggregate_reporters(spark, data_dir))
    }
    for name, equation in simple(data_dir).items():
        if matches := dataset.matching(extract_box_codes(equation), equation):
            estimate = estimates.pop(name)
            assert estimate["n_positions"] == len(matches)
            _assert_close_count(
                estimate["n_reporters"], [row["reporter_id"] for row in matches]
            )
    assert not estimates


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    positions_with_amount = (
        row
        for row in read_table_rows(data_dir, "box_positions")
        if row["sum_numeric_position"] is not None
    )
    positions_by_sheet = group_by(positions_with_amount, lambda row: row["table_c"])
    summaries = collect_dicts(positions.approx_amount_quantiles(spark, data_dir))
    assert len(summaries) == len(positions_by_sheet)
    for summary in summaries:
        amounts = sorted(
            row["sum_numeric_position"]
            for row in positions_by_sheet[summary["table_c"]]
        )
        assert (summary["n_amounts"], summary["min_amount"], summary["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        rank_tolerance = 0.005 * len(amounts) + 1
        for name, probability in DEFAULT_QUANTILES.items():
            min_rank = bisect.bisect_left(amounts, summary[name]) + 1
            max_rank = bisect.bisect_right(amounts, summary[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_proposals_recover_held_out_mapping_rows(spark, sample_dir):
    mapping_df, positions_df = read_tables(
        spark, sample_dir, "box_mapping", "box_positions"
    )
    expected_rows = set(collect_sorted_tuples(without_labels(mapping_df)))
    held_out_boxes = {row[0] for row in expected_rows}
    proposals_df = propose_missing_rows(
        mapping_df.filter("false"), positions_df
    ).filter("n_positions >= 5")
    proposed_rows = [
        row
        for row in collect_sorted_tuples(proposals_df, *MAPPING_COLUMNS)
        if row[0] in held_out_boxes
    ]
    assert len(proposed_rows) > 50
    assert sum(row in expected_rows for row in proposed_rows) >= 0.95 * len(
        proposed_rows
    )

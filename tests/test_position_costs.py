"""Jobs that scan all positions keep shuffle volume and task size small. All positions are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallybox import skew
from tallybox.operators import matching, medium
from tallybox.operators.positions import report
from tallybox.sizing import BROADCAST_LIMIT_CONF
from tallybox.sources.stored import IdempotencyKey
from tallybox.streaming.positions import IDS_PER_RANGE, PositionIngestJob
from tests.support.build import box, make_df, make_position
from tests.support.compare import collect_sorted_tuples
from tests.support.costs import collect_shuffle_metrics

N_POSITIONS = 4000
TEXT_BYTES = 1024


def _make_positions_df(spark, **column_exprs):
    """Build positions with amount 1 and unique IDs, overriding columns with the given SQL expressions."""
    template_df = make_df(spark, "box_positions", [make_position(0, box("A1"), 1)])
    positions_df = spark.range(N_POSITIONS, numPartitions=2).crossJoin(
        F.broadcast(template_df)
    )
    return positions_df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in {"position_id": "id", **column_exprs}.items()
        }
    ).drop("id")


def _incompressible_text_sql(seed_expr):
    """Return a SQL expression for a string that shuffle compression cannot shrink."""
    return " || ".join(
        f"sha2('{n}:' || ({seed_expr}), 512)" for n in range(TEXT_BYTES // 128)
    )


@pytest.mark.parametrize(
    ("step", "limit", "n_shuffles"),
    [(1, 10**6, 0), (1, 0, 1), (IDS_PER_RANGE // 200, 10**6, 1)],
    ids=["few repeats", "many repeats", "scattered ids"],
)
def test_ingest_shuffles_each_position_at_most_once(
    spark, settings, monkeypatch, tmp_path, step, limit, n_shuffles
):
    settings({BROADCAST_LIMIT_CONF: limit})
    positions_df = _make_positions_df(
        spark, position_id=f"id * {step}", tya=_incompressible_text_sql("id")
    )
    job = PositionIngestJob(spark, tmp_path)
    job.apply(
        positions_df.filter(f"position_id < {10 * step}"), IdempotencyKey("feed", 0)
    )
    original_append = job.positions.append
    shuffles = []

    def append_spy(new_df, idempotency_key):
        shuffles.extend(collect_shuffle_metrics(new_df))
        original_append(new_df, idempotency_key)

    monkeypatch.setattr(job.positions, "append", append_spy)
    job.apply(
        positions_df.union(
            positions_df.filter(f"position_id BETWEEN {5 * step} AND {20 * step}")
        ),
        IdempotencyKey("feed", 1),
    )
    assert collect_sorted_tuples(
        job.positions.read(), "position_id", "tya"
    ) == collect_sorted_tuples(positions_df, "position_id", "tya")
    assert (
        0
        < sum(shuffle.n_bytes for shuffle in shuffles) / (N_POSITIONS * TEXT_BYTES)
        < n_shuffles + 0.3
    )


@pytest.mark.parametrize("crowded", [False, True], ids=["even", "crowded"])
def test_evaluate_by_period_does_not_shuffle_dimension_columns(
    spark, settings, monkeypatch, crowded
):
    settings({BROADCAST_LIMIT_CONF: 0})
    if crowded:
        monkeypatch.setattr(matching, "MAX_FILTERS_PER_KEY", 0)
    positions_df = _make_positions_df(
        spark,
        mcy=f"IF(id % 100 = 0, 'x0', {_incompressible_text_sql('id % 100')})",
        period_end="date_from_unix_date(int(id div 200))",
        country="IF(id % 200 < 100, 'XA', 'XB')",
    )
    aggregates_df = spark.createDataFrame(
        [("share", "[CountryGroup: G(A1)] / A1")], ["aggregate_name", "equation"]
    )
    groups_df = make_df(spark, "country_groups", [{"group_name": "G", "country": "XA"}])
    values_df = medium.evaluate_by_period(
        aggregates_df,
        make_df(spark, "box_mapping", [box("A1")]),
        positions_df,
        groups_df,
    )
    shuffles = collect_shuffle_metrics(values_df)
    assert [row.value for row in values_df.collect()] == [0.5] * 20
    assert (
        sum(shuffle.n_rows for shuffle in shuffles)
        < (2.7 if crowded else 1.2) * N_POSITIONS
    )
    assert sum(shuffle.n_bytes for shuffle in shuffles) < 0.1 * N_POSITIONS * TEXT_BYTES


def test_report_scales_partitions_with_input_and_preaggregates_skewed_key(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    positions_df = _make_positions_df(
        spark, mcy="IF(id % 2 = 0, NULL, 'k' || (id div 4) || ' (label ' || id || ')')"
    )
    actual = collect_sorted_tuples(
        report(positions_df), "main_category", "n_positions", "sum_numeric_position"
    )
    expected = [
        (None, N_POSITIONS // 2, N_POSITIONS // 2),
        *((f"k{n}", 2, 2) for n in range(N_POSITIONS // 4)),
    ]
    assert actual == sorted(expected, key=repr)
    shuffles = collect_shuffle_metrics(report(positions_df))
    assert max(shuffle.n_partitions for shuffle in shuffles) >= N_POSITIONS // 100
    assert max(shuffle.n_rows for shuffle in shuffles) <= N_POSITIONS // 2

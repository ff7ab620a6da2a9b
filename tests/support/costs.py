"""Helpers for reading shuffle metrics from a DataFrame's executed plan."""

from typing import NamedTuple


class ShuffleMetrics(NamedTuple):
    n_partitions: int
    n_rows: int
    n_bytes: int


def _find_shuffles(node):
    name = node.nodeName()
    if name == "Exchange":
        n_rows, n_bytes = (
            node.metrics().apply(f"shuffle{metric}Written").value()
            for metric in ("Records", "Bytes")
        )
        yield ShuffleMetrics(node.numPartitions(), n_rows, n_bytes)
    if name == "AdaptiveSparkPlan":
        yield from _find_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _find_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _find_shuffles(node.children().apply(index))


def collect_shuffle_metrics(df):
    """Execute the DataFrame and return the metrics for each shuffle in its plan."""
    df.collect()
    return list(_find_shuffles(df._jdf.queryExecution().executedPlan()))

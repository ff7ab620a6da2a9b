"""Resolve the mapping lookups generated by the chat model."""

from pyspark.sql import DataFrame

from tallybox.operators.replies import summarize_lookups, resolve_lookups, parse_lookups
from tallybox.session import checkpoint
from tallybox.sources.stored import store


def run_lookups(replies: DataFrame, mapping: DataFrame, output: str) -> DataFrame:
    """Store the matched ``rows`` and the ``outcomes`` of all lookups, and return the outcomes.

    All lookups are resolved in a single join. Unsupported statements are reported as errors and never executed.
    """
    lookups = checkpoint(parse_lookups(replies))
    store(resolve_lookups(lookups, mapping), f"{output}/rows")
    return store(summarize_lookups(lookups, mapping), f"{output}/outcomes")

"""Country group memberships, stored as rows of ``group_name`` and ``country``."""

from pyspark.sql import DataFrame

# The group used as the denominator for the other groups' shares.
TOTAL_GROUP = "Total"


def get_distinct_memberships(country_groups: DataFrame) -> DataFrame:
    """Deduplicate memberships and drop nulls, so a position without a country belongs to no group."""
    return country_groups.select("group_name", "country").dropna().distinct()

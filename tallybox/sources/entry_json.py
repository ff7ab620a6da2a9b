"""Encode and parse the JSON entry batches used to pass scripts between pipeline stages."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.functions.equations import parse_equation
from tallybox.sources.tables import PARSED_EQUATION_TYPE
from tallybox.vocabulary import NAME

# Required entry fields, followed by the optional fields with known types.
NAME_FIELD = "aggregate_name"
EQUATION_FIELD = "Equation"
SCRIPT_FIELD = "SQL_Query"
OPTIONAL_FIELDS = {"prompt_version": "int", "desk": "string"}

# Prefix for field names that cannot be used directly as column names.
COLLISION_PREFIX = "batch_"
# Map column of values that could not be stored in their target column, keyed by field name.
RESCUED_FIELDS_COLUMN = "unplaced_fields"


def encode_uploads(equations: DataFrame) -> DataFrame:
    """Encode each upload as one batch with its ``aggregate_names`` and a JSON ``payload`` of parsed equations.

    Duplicate names within an upload keep the position of the first occurrence and the equation of the last.
    """
    entries = (
        equations.dropna(subset=[NAME, "equation"])
        .groupBy("uploaded_at", NAME)
        .agg(
            F.min("row_id").alias("place"),
            F.max_by("equation", "row_id").alias("equation"),
        )
    )
    entry = F.struct(
        F.col(NAME).alias(NAME_FIELD),
        parse_equation(F.col("equation")).alias(EQUATION_FIELD),
        F.lit(None).cast("string").alias(SCRIPT_FIELD),
    )
    encoded = F.struct(
        "place", NAME, F.to_json(entry, {"ignoreNullFields": "false"}).alias("json")
    )
    batches = (
        entries.select("uploaded_at", encoded.alias("entry"))
        .groupBy("uploaded_at")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    return batches.select(
        "uploaded_at",
        F.col("entries")[NAME].alias("aggregate_names"),
        F.concat(F.lit("["), F.array_join("entries.json", ","), F.lit("]")).alias(
            "payload"
        ),
    )


def parse_payload(payload: Column) -> Column:
    """Parse a payload into an array of string maps, or null unless it is exactly one JSON array of objects."""
    # Spark ignores trailing content after a JSON value. To detect it, wrap the payload in an array
    # with its own hash and check that the hash is parsed as the second element.
    digest = F.md5(payload)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]'))
    )

    def extract_objects(pair: Column) -> Column:
        digest_matches = F.try_variant_get(pair, "$[1]", "string") == digest
        return F.when(
            digest_matches, F.try_variant_get(pair, "$[0]", "array<map<string,string>>")
        )

    decoded = F.transform(F.array(wrapped), extract_objects)
    return F.get(F.filter(decoded, lambda entries: F.forall(entries, F.isnotnull)), 0)


class FieldColumn(NamedTuple):
    """A registry column and the batch fields that map to it."""

    name: str
    data_type: str
    fields: list[str]


def infer_field_columns(
    batches: DataFrame, stored: Mapping[str, str], reserved: Collection[str]
) -> list[FieldColumn]:
    """Infer a column for every optional or unknown field in the batches' ``objects``.

    Field names that differ only by case share a column, reusing the ``stored`` one if it exists.
    A name that is ``reserved``, or is a case variant of a known field, is prefixed with :data:`COLLISION_PREFIX`.
    """
    known_fields = [NAME_FIELD, EQUATION_FIELD, SCRIPT_FIELD, *OPTIONAL_FIELDS]
    unavailable_names = {
        _fold_case(name)
        for name in ("", RESCUED_FIELDS_COLUMN, *known_fields, *reserved)
    }
    columns = {
        _fold_case(name): FieldColumn(name, data_type, [])
        for name, data_type in stored.items()
    }
    field_names = batches.select(
        F.explode(F.array_distinct(F.flatten(F.transform("objects", F.map_keys))))
    ).distinct()
    for field in sorted(
        {name for (name,) in field_names.collect()} - set(known_fields)
    ):
        name = field
        while _fold_case(name) in unavailable_names:
            name = COLLISION_PREFIX + name
        columns.setdefault(
            _fold_case(name), FieldColumn(name, "string", [])
        ).fields.append(field)
    optional_columns = [
        FieldColumn(name, data_type, [name])
        for name, data_type in OPTIONAL_FIELDS.items()
    ]
    return [
        *optional_columns,
        *(column for column in columns.values() if column.fields),
    ]


def explode_batch_entries(batches: DataFrame, columns: list[FieldColumn]) -> DataFrame:
    """Explode each batch into one row per object without dropping any values.

    Values that conflict across case variants or do not match their column's type go to :data:`RESCUED_FIELDS_COLUMN`.
    """
    fields = F.col("fields")
    values, rescued_keys = [], []
    for name, data_type, source_fields in columns:
        value = F.coalesce(*[fields[key] for key in source_fields]).try_cast(data_type)
        values.append(value.alias(name))
        if len(source_fields) > 1 or data_type != "string":
            rescued_keys += [
                F.when(~fields[key].eqNullSafe(value.cast("string")), key)
                for key in source_fields
            ]
    rescued = F.map_filter(
        fields,
        lambda key, text: text.isNotNull()
        & F.array_contains(F.array(*rescued_keys), key),
    )
    return batches.select(
        "batch_id", F.posexplode("objects").alias("index", "fields")
    ).select(
        "batch_id",
        (F.col("index") + 1).alias("entry_no"),
        fields[NAME_FIELD].alias(NAME),
        F.try_parse_json(fields[EQUATION_FIELD])
        .try_cast(PARSED_EQUATION_TYPE)
        .alias("equation"),
        fields[SCRIPT_FIELD].alias("sql_query"),
        *values,
        F.when(F.size(rescued) > 0, rescued).alias(RESCUED_FIELDS_COLUMN),
    )


def _fold_case(name: str) -> str:
    return name.upper().lower()

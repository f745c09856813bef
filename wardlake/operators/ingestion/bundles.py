"""Parse FHIR bundles. ``files`` has one row per document: ``file_path``, ``landing_date`` and ``content``.

Each document is parsed once, in the JVM, against an explicit schema containing only the fields the tables need.
There is no shuffle, and a resource is parsed the same way regardless of the rest of its batch.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    transform,
    try_parse_json,
    when,
)

from wardlake.frames import alias_columns
from wardlake.functions.json_values import STRICT_JSON_OPTIONS, is_valid_json
from wardlake.operators.ingestion.resources import ResourceType
from wardlake.operators.quality import violation_reasons

UNREADABLE_REASON = "json"
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def resource_schema(types: Sequence[ResourceType]) -> str:
    """Build the struct schema for all fields that ``types`` read. Leaves are strings; other values are kept as JSON."""
    tree = {"resourceType": {}}
    for path in (
        path
        for spec in types
        for field in spec.members.values()
        for path in field.paths
    ):
        node = tree
        for key in path:
            node = node.setdefault(key, {})
    return _sql_type(tree)


def _sql_type(tree: dict) -> str:
    if not tree:
        return "string"
    if "[]" not in tree:
        fields = ",".join(
            f"`{name}`:{_sql_type(subtree)}" for name, subtree in tree.items()
        )
        return f"struct<{fields}>"
    if len(tree) > 1:
        raise ValueError(
            "resource types that are read together disagree on whether a member is an array"
        )
    return f"array<{_sql_type(tree['[]'])}>"


def explode_bundle_entries(
    files: DataFrame, types: Sequence[ResourceType] = ()
) -> DataFrame:
    """Return one row per entry, with ``entry_index``, ``resource`` and a ``readable`` flag for valid JSON files.

    A file without entries yields one row with a null index. An unreadable file yields no entries, even if it is only
    truncated and its earlier entries are intact.
    """
    entry_schema = f"struct<resource:{resource_schema(types)}>"
    document = _quote_numeric_fields(col("content"), types)
    # On a schema mismatch, split the document into raw JSON entries and parse each separately, so that a malformed
    # field does not affect other entries. If that also fails, the document is either not a bundle or not valid JSON.
    parsed_df = (
        files.withColumn("typed", _parse_bundle(document, entry_schema))
        .withColumn(
            "texts", when(~_is_fully_parsed("typed"), _parse_bundle(document, "string"))
        )
        .withColumn(
            "readable",
            _is_fully_parsed("typed")
            | _is_fully_parsed("texts")
            | is_valid_json(col("content")),
        )
    )
    fallback_entries = transform(
        _get_entries("texts"), lambda entry_json: _parse_entry(entry_json, entry_schema)
    )
    entries = when(_is_fully_parsed("typed"), _get_entries("typed")).when(
        _is_fully_parsed("texts"), fallback_entries
    )
    file_cols = ["file_path", "landing_date", "readable"]
    exploded_df = parsed_df.select(
        *file_cols, posexplode_outer(entries).alias("entry_index", "entry")
    )
    return exploded_df.select(*file_cols, "entry_index", "entry.resource")


def _parse_bundle(document: Column, entry_schema: str) -> Column:
    """Parse a bundle, appending a sentinel to detect trailing content, since Spark stops after the first JSON value.

    The document and sentinel are wrapped in one array. Both the array and the sentinel use a random field name, so a
    document cannot close the array or spoof the sentinel undetected.
    """
    return from_json(
        concat(lit(f'{{"{_SENTINEL}":['), document, lit(f',{{"{_SENTINEL}":true}}]}}')),
        f"{_SENTINEL} array<struct<entry:array<{entry_schema}>,{_SENTINEL}:boolean>>, misfit string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )


def _parse_entry(entry_json: Column, entry_schema: str) -> Column:
    """Parse an entry via a variant cast, which nulls only the fields that do not match the schema.

    Falls back to ``from_json`` because variants do not allow duplicate keys.
    """
    return coalesce(
        try_parse_json(entry_json).try_cast(entry_schema),
        from_json(entry_json, entry_schema),
    )


def _is_fully_parsed(parsed_col: str) -> Column:
    return expr(
        f"{parsed_col}.misfit IS NULL AND get({parsed_col}.{_SENTINEL}, 1).{_SENTINEL} <=> true"
    )


def _get_entries(parsed_col: str) -> Column:
    return get(f"{parsed_col}.{_SENTINEL}", 0)["entry"]


def _quote_numeric_fields(content: Column, types: Sequence[ResourceType]) -> Column:
    """Quote numeric fields so the parser does not reformat them, e.g. 7.10 as 7.1 or 0.0001 as 1.0E-4."""
    for name in sorted(
        {
            field.paths[0][-1]
            for spec in types
            for field in spec.members.values()
            if field.numeric
        }
    ):
        content = regexp_replace(
            content, rf'"{name}"[ \t\r\n]*:[ \t\r\n]*({_JSON_NUMBER})', f'"{name}":"$1"'
        )
    return content


def flatten(files: DataFrame, spec: ResourceType) -> DataFrame:
    """Flatten resources of one type into table rows, without deduplication or validation."""
    resources = explode_bundle_entries(files, [spec]).filter(
        col("resource.resourceType") == spec.name
    )
    return resources.select(
        spec.flatten(col("resource"), col("file_path")).alias("row")
    ).select("row.*")


def validate_entries(files: DataFrame, types: Sequence[ResourceType]) -> DataFrame:
    """Flatten and validate every entry in a single pass over the files.

    The result has one struct column per table, populated for entries of the matching ``resource_type``. That type is
    null for resources not in ``types``. ``reasons`` lists an entry's rule violations, or ``json`` for an unreadable file.
    """
    resource = col("resource")
    resource_type = col("resource.resourceType")
    row_structs = {
        spec.table.name: when(
            resource_type == spec.name, spec.flatten(resource, col("file_path"))
        )
        for spec in types
    }
    flattened_df = explode_bundle_entries(files, types).select(
        "file_path",
        "landing_date",
        "readable",
        "entry_index",
        when(resource_type.isin([spec.name for spec in types]), resource_type).alias(
            "resource_type"
        ),
        *alias_columns(row_structs),
    )
    reasons = when(~col("readable"), array(lit(UNREADABLE_REASON)))
    for spec in types:
        reasons = reasons.when(
            col("resource_type") == spec.name,
            violation_reasons(col(spec.table.name), spec.rules),
        )
    return flattened_df.withColumn("reasons", reasons.otherwise(array())).drop(
        "readable"
    )


def select_resource_rows(entries: DataFrame, spec: ResourceType) -> DataFrame:
    """Select one table's rows from the output of ``validate_entries``, with ``landing_date`` and ``entry_index``."""
    matching_entries = entries.filter(col("resource_type") == spec.name)
    return matching_entries.select(
        f"{spec.table.name}.*", "landing_date", "entry_index"
    )


def count_resources(files: DataFrame) -> DataFrame:
    """Files and resources per landing date and resource type; ``(unreadable)`` and ``(empty)`` count such files."""
    resource_type = (
        when(~col("readable"), "(unreadable)")
        .when(col("entry_index").isNull(), "(empty)")
        .otherwise(col("resource.resourceType"))
    )
    return (
        explode_bundle_entries(files)
        .groupBy("landing_date", resource_type.alias("resource_type"))
        .agg(
            count_distinct("file_path").alias("files"),
            count("entry_index").alias("resources"),
        )
    )

"""Strict JSON parsing and field extraction.

Spark's parsers stop after the first value and silently accept trailing content. To detect this, each document is
wrapped in an array and followed by an end marker, which is only parsed as the second element if the document is
exactly one JSON value. The marker is random, so input data cannot spoof it.
"""

import re
import secrets
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditloom.functions.columns import ColumnOrName, any_of, as_column, evaluate_once

_END_MARKER = f"_end_{secrets.token_hex(12)}"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


class JsonField(NamedTuple):
    """A JSON field extractor (``read``) and a required substring (``telltale``) used to pre-filter documents."""

    read: Callable[[Column], Column]
    telltale: str


def json_text(path: str) -> JsonField:
    """Extract a path such as ``tags[0].key`` as text. JSON null becomes ``"null"`` and object keys are sorted."""
    return _build_field(
        path, lambda value: F.coalesce(value.try_cast("string"), F.to_json(value))
    )


def json_string(path: str) -> JsonField:
    """Extract the value at ``path`` if it is a JSON string, otherwise null."""
    return _build_field(
        path,
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )


def json_value(path: str, data_type: str = "string") -> JsonField:
    """Extract the value at ``path`` as ``data_type``, or null if it is missing, is JSON null or cannot be cast."""
    return _build_field(path, lambda value: value.try_cast(data_type))


def json_has(path: str) -> JsonField:
    """Check whether ``path`` exists, even if its value is JSON null."""
    return _build_field(path, F.isnotnull)


def json_keys() -> JsonField:
    """Extract the object's top-level keys, or null if it has none."""
    return JsonField(F.map_keys, telltale=":")


def may_contain_keys(column: ColumnOrName, *keys: str) -> Column:
    """Pre-filter by substring to avoid parsing most documents. Unicode escapes also match, as they may encode a key."""
    return any_of(as_column(column).contains(substring) for substring in (*keys, "\\u"))


def with_json(rows: DataFrame, column: str, /, **fields: JsonField | str) -> DataFrame:
    """Add one column per field of the JSON object in ``column``, parsing each document at most once.

    A string path is shorthand for ``json_text(path)``. If the text is not exactly one JSON object, all fields are
    treated as missing.
    """
    field_specs = {
        name: json_text(field) if isinstance(field, str) else field
        for name, field in fields.items()
    }
    should_parse = may_contain_keys(
        column, *sorted({field.telltale for field in field_specs.values()})
    )
    parsed = F.when(
        should_parse,
        F.try_parse_json(_wrap_with_end_marker(column)).try_cast(
            "array<map<string, variant>>"
        ),
    )
    members = F.when(
        F.map_contains_key(F.get("_parsed", 1), _END_MARKER), F.get("_parsed", 0)
    )
    extracted_columns = {
        name: field.read(members) for name, field in field_specs.items()
    }
    return (
        evaluate_once(rows, "_parsed", parsed)
        .withColumns(extracted_columns)
        .drop("_parsed")
    )


def with_json_object(
    rows: DataFrame, name: str, text: ColumnOrName, fields_ddl: str
) -> DataFrame:
    """Parse JSON text into a struct column using a DDL field list such as ``"id string, tags variant"``.

    The struct is null unless the text is exactly one JSON object. A type mismatch nulls only the affected field.
    Fields outside the schema are skipped, which makes this faster than ``with_json`` for large documents.
    """
    wrapped = F.concat(F.lit('{"_documents":'), _wrap_with_end_marker(text), F.lit("}"))
    schema = (
        f"_documents array<struct<{fields_ddl}, {_END_MARKER} boolean>>, unread string"
    )
    documents = F.col("_parsed._documents")
    # from_json flags both type mismatches and syntax errors as corrupt; only those rare rows are reparsed to check.
    is_valid_json = (
        F.col("_parsed.unread").isNull() | F.try_parse_json(wrapped).isNotNull()
    )
    return (
        evaluate_once(rows, "_parsed", F.from_json(wrapped, schema, _STRICT))
        .withColumn(
            name,
            F.when(
                F.get(documents, 1)[_END_MARKER] & is_valid_json, F.get(documents, 0)
            ),
        )
        .drop("_parsed")
    )


def _build_field(path: str, convert: Callable[[Column], Column]) -> JsonField:
    """Build an extractor. The top-level key uses a map lookup: it is often absent, and variant path misses are slow."""
    key, subpath = re.fullmatch(r"([^.\[]+)(.*)", path).groups()

    def extract_value(members: Column) -> Column:
        return convert(
            F.try_variant_get(members[key], f"${subpath}", "variant")
            if subpath
            else members[key]
        )

    return JsonField(extract_value, telltale=key)


def _wrap_with_end_marker(text: ColumnOrName) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))

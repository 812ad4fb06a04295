"""Strict parsing of JSON objects stored in a string column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def _build_next_number_pattern(max_depth: int = 4) -> str:
    """Build a regex that captures the text since the previous match and the next unquoted top-level number."""
    string_pattern = nested_pattern = r'"(?:[^"\\]++|\\.)*+"'
    for _ in range(max_depth):
        nested_pattern = (
            rf'{string_pattern}|[\[{{](?:[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
        )
    number_pattern = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
    return rf'\G((?:\A\s*+\{{)?+(?:[^-"0-9\[{{]++|{nested_pattern}|[\[{{])*+)({number_pattern})(?=\s*+[,\]}}])'


def _parse_object(
    document: Column, schema: str, sentinel_key: str, preprocessed: Column
) -> Column:
    """Parse the ``preprocessed`` document into a one-element array, or an empty one if it is not exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. Parsing ``[document,sentinel]`` forces it to consume
    the whole input. The sentinel contains a hash of the document, so a document cannot forge it and close the array early.
    """
    ends_with_brace = F.when(document.endswith("}"), True).otherwise(
        F.rtrim(document, F.lit(_JSON_WHITESPACE)).endswith("}")
    )
    document_hash = F.xxhash64(document).cast("string")
    wrapped = F.when(
        ends_with_brace,
        F.concat(
            F.lit("["),
            preprocessed,
            F.lit(f',{{"{sentinel_key}":"'),
            document_hash,
            F.lit('"}]'),
        ),
    )
    parsed = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(parsed),
        lambda items: (F.size(items) == 2)
        & (F.get(items, 1)[sentinel_key] == document_hash),
    )
    return F.slice(F.flatten(validated), 1, 1)


def extract_json_fields(document: Column, keys: Sequence[str]) -> Column:
    """Extract top-level values as a struct of strings, or null if the document is not a well-formed object.

    Keys are case-sensitive, and duplicate keys take the last value. Numbers are quoted first, because Spark would
    otherwise round-trip them through a double. The result is a generator that emits exactly one row: Spark does not
    push filters down through it, so the document is parsed only once regardless of downstream use.
    """
    fields_ddl = ",".join(f"`{key}`:string" for key in keys)
    with_quoted_numbers = F.regexp_replace(
        document, _build_next_number_pattern(), '$1"$2"'
    )
    return F.explode_outer(
        _parse_object(document, f"struct<{fields_ddl}>", keys[0], with_quoted_numbers)
    )


def extract_json_entries(document: Column) -> Column:
    """Emit one row of top-level entries per well-formed object, for use with ``entry_key`` and ``entry_type``."""
    # Prefix every string with "s" so that quoted and unquoted numbers stay distinguishable once parsed as strings.
    prefixed = F.regexp_replace(document, _JSON_STRING_PATTERN, '"s$1"')
    parsed = _parse_object(document, "map<string,string>", "seal", prefixed)
    return F.explode(F.transform(parsed, lambda json_map: F.map_entries(json_map)))


def entry_key(entry: Column) -> Column:
    """Return the unescaped key of an entry from ``extract_json_entries``."""
    return F.substr(entry["key"], F.lit(2))


def entry_type(entry: Column) -> Column:
    """Return the JSON value type of an entry from ``extract_json_entries``."""
    first_char = F.substring(entry["value"], 1, 1)
    return (
        F.when(first_char == "s", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )

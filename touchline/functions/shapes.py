"""Field discovery for JSON with an unknown schema.

Parsing each document field by field is slow, but millions of documents share a few *shapes*: the JSON
with its values replaced by placeholders. Documents are therefore counted per shape, and only shapes are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.parsing import JSON_NUMBER, JSON_STRING, let, parse_json

# Matches from the end of the previous match through the next string or number value, skipping keys.
# Group 1 is the text before the value. Group 2 is a quote if the value is a string.
_NEXT_VALUE_PATTERN = (
    rf'\G((?:[^"0-9-]++|{JSON_STRING}\s*+:)*+)(?:(?=(")){JSON_STRING}|{JSON_NUMBER})'
)

# Maps the first character of a value in a shape to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    "{": "object",
    "[": "array",
    " ": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
}


def to_json_shape(text: Column | str) -> Column:
    """Replace string values with ``" 0 "`` and numbers with ``0``; the result is valid JSON only if the input is."""
    return F.regexp_replace(text, _NEXT_VALUE_PATTERN, "$1$2 0 $2")


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value that was parsed from a shape as a string."""
    return F.coalesce(
        *(
            F.when(value.startswith(prefix), json_type)
            for prefix, json_type in _JSON_TYPE_BY_PREFIX.items()
        ),
        F.lit("null"),
    )


def extract_fields(shape: Column | str) -> Column:
    """Return an object's fields as structs of ``name``, ``kind`` and ``shape``; null for non-objects.

    For duplicate keys, the last value is kept.
    """

    def to_field_struct(entry: Column) -> Column:
        value = entry["value"]
        return F.struct(
            entry["key"].alias("name"),
            infer_json_type(value).alias("kind"),
            value.alias("shape"),
        )

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(entries["key"], index + 2, F.size(entries)), entry["key"]
            )

        return F.filter(entries, is_last_occurrence)

    return F.transform(
        let(F.map_entries(parse_json(shape, "map<string, string>")), deduplicate_keys),
        to_field_struct,
    )


def extract_field_paths(shape: Column | str) -> Column:
    """Like :func:`extract_fields`, but also include fields nested one level deep, named ``parent.child``."""

    def expand_children(parent: Column) -> Column:
        children = extract_fields(
            F.when(parent["kind"] == "object", parent["shape"]).otherwise("{}")
        )
        prefixed_children = F.transform(
            children,
            lambda child: child.withField(
                "name", F.concat_ws(".", parent["name"], child["name"])
            ),
        )
        return F.concat(F.array(parent), prefixed_children)

    return F.flatten(F.transform(extract_fields(shape), expand_children))

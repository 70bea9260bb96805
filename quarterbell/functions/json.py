"""Strict parsing of JSON with an unknown schema. For duplicate keys, the last value is kept."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Maps a value's first character to its JSON type, assuming strings are prefixed with a space.
_JSON_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON object as the struct or map ``data_type``; otherwise return null.

    ``from_json`` ignores trailing content and returns partial results for malformed input. To
    detect both, the text is wrapped in an array and followed by a sentinel, which must parse as
    the second element. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    item_type = data_type.replace("struct<", "struct<_seal: string, ", 1)

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = F.get(parsed["items"], 1)["_seal"] == sentinel.cast("string")
        return F.when(
            has_sentinel & parsed["corrupt"].isNull(), F.get(parsed["items"], 0)
        )

    return _eval_once(
        F.from_json(
            wrapped, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
        ),
        unwrap_if_valid,
    )


def members(text: Column, spaced_text: Column | None = None) -> Column:
    """Parse a JSON object into an array of (name, type, value, spaced); null for any other input.

    ``type`` is the JSON type. ``value`` is the content for strings and JSON text otherwise, so the
    string "1" and the number 1 look the same. Types are therefore inferred from a copy of the text
    with a space after every double quote, which preserves the structure and only affects strings.
    ``spaced`` is the value from that copy; pass it as ``spaced_text`` when parsing nested objects.
    """
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )

    def build_member(entry: Column, spaced_entry: Column) -> Column:
        inferred_type = F.coalesce(
            type_map[F.left(spaced_entry["value"], F.lit(1))], F.lit("number")
        )
        json_type = F.when(entry["value"].isNull(), "null").otherwise(inferred_type)
        return F.struct(
            entry["key"].alias("name"),
            json_type.alias("type"),
            entry["value"].alias("value"),
            spaced_entry["value"].alias("spaced"),
        )

    def deduplicate_keys(entries: Column) -> Column:
        reversed_entries = F.reverse(entries)
        names = reversed_entries["name"]
        deduplicated = F.filter(
            reversed_entries, lambda x, i: F.array_position(names, x["name"]) == i + 1
        )
        has_duplicates = F.size(F.array_distinct(entries["name"])) < F.size(entries)
        return F.when(has_duplicates, F.reverse(deduplicated)).otherwise(entries)

    if spaced_text is None:
        spaced_text = F.replace(text, F.lit('"'), F.lit('" '))
    parsed_map = parse_json_strict(text, "map<string, string>")
    spaced_map = F.from_json(spaced_text, "map<string, string>", _STRICT_JSON_OPTIONS)
    return _eval_once(
        F.zip_with(F.map_entries(parsed_map), F.map_entries(spaced_map), build_member),
        deduplicate_keys,
    )


def member(all_members: Column, name: Column | str) -> Column:
    """Look up ``name`` in the output of ``members``; return null if absent."""
    return F.get(F.filter(all_members, lambda x: x["name"] == name), 0)


def parse_object_array(array_member: Column, object_type: str) -> Column:
    """Parse a ``member`` as an array of ``object_type``; null unless it is an array of objects."""

    def validate_elements(elements: Column) -> Column:
        return F.when(F.forall(elements, F.isnotnull), elements)

    def parse_elements(entry: Column) -> Column:
        text = F.when(entry["type"] == "array", entry["value"])
        return _eval_once(
            F.from_json(text, f"array<{object_type}>", _STRICT_JSON_OPTIONS),
            validate_elements,
        )

    return _eval_once(array_member, parse_elements)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return F.get(F.transform(F.array(value), func), 0)

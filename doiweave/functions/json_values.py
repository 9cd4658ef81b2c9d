"""Strict JSON parsing, and helpers for fields that hold either a scalar or an array."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lpad,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    when,
)

from doiweave.functions.nested import last_match
from doiweave.functions.text import default_empty

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ENVELOPE_KEYS = [uuid.uuid4().hex, uuid.uuid4().hex]

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_SMALL_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"

_KEY_INDEX_DIGITS = 10


def parse_json(text: Column | str, schema: str, *, whole: bool = False) -> Column:
    """Parse text that is exactly one standard JSON value of type ``schema``; return null for anything else.

    A field that cannot be converted becomes null. With ``whole``, it makes the entire result null.

    ``from_json`` ignores trailing content after the first value, so the text is wrapped in an envelope object.
    Trailing content then causes a syntax error or appears as an extra element or key. The envelope keys are random,
    so the input cannot forge the end of the envelope.
    """
    first_key, last_key = _ENVELOPE_KEYS
    envelope = concat(lit(f'{{"{first_key}":['), text, lit(f'],"{last_key}":[]}}'))
    envelope_schema = f"MAP<STRING, ARRAY<{schema}>>"
    if whole:
        # Spark reports conversion failures only through the corrupt record column of a top-level struct.
        wrapped = concat(lit(f'{{"{first_key}":'), envelope, lit("}"))
        outer_schema = f"`{first_key}` {envelope_schema}, failed STRING"
        outer = from_json(
            wrapped,
            outer_schema,
            _STANDARD_JSON | {"columnNameOfCorruptRecord": "failed"},
        )
        parsed = F.filter(array(outer), lambda record: record["failed"].isNull())[
            first_key
        ]
    else:
        parsed = array(from_json(envelope, envelope_schema, _STANDARD_JSON))
    valid = F.filter(
        parsed,
        lambda obj: (map_keys(obj) == lit(_ENVELOPE_KEYS))
        & (size(obj[first_key]) == 1),
    )
    return get(get(valid, 0)[first_key], 0)


def _key_pattern(keys: Iterable[str]) -> str:
    """Build a regex that matches any of ``keys``, with or without Unicode escapes, up to the start of its value."""
    alternatives = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key) for key in keys
    )
    return rf'"(?:{"|".join(alternatives)})"\s*+:\s*+'


def _split_on_nested_values(text: Column, key_regex: str) -> Column:
    """Split JSON text into segments, where each odd-indexed one is a matching key with its entire object or array.

    A regex cannot match arbitrarily nested brackets, so the nesting depth is tracked in a single pass over the text.
    """
    open_regex = rf"{key_regex}[\[{{]"
    token_regex = rf'\G({open_regex}|(?:[^\[\]{{}}"]++|(?!{open_regex}){_STRING})++[\[\]{{}}]?|[\[\]{{}}]|(?s:.++))'

    def make_state(n_tokens: Column, depth: Column, offsets: Column) -> Column:
        return struct(
            n_tokens.alias("n_pieces"), depth.alias("depth"), offsets.alias("cuts")
        )

    def scan_token(acc: Column, token: Column) -> Column:
        n_tokens = acc["n_pieces"]
        depth = acc["depth"]
        offsets = acc["cuts"]
        last_char = right(token, lit(1))
        depth_delta = (
            when(last_char.isin("[", "{"), 1)
            .when(last_char.isin("]", "}"), -1)
            .otherwise(0)
        )
        is_start = (depth == 0) & token.rlike(rf"\A{open_regex}")
        return (
            when(
                is_start,
                make_state(n_tokens + 1, lit(1), array_append(offsets, n_tokens)),
            )
            .when(depth == 0, make_state(n_tokens + 1, depth, offsets))
            .when(
                depth + depth_delta == 0,
                make_state(n_tokens + 1, lit(0), array_append(offsets, n_tokens + 1)),
            )
            .otherwise(make_state(n_tokens + 1, depth + depth_delta, offsets))
        )

    def group_tokens(tokens: Column) -> Column:
        def build_segments(acc: Column) -> Column:
            def join_segment(start: Column, index: Column) -> Column:
                stop = coalesce(get(acc["cuts"], index + 1), acc["n_pieces"])
                return array_join(F.slice(tokens, start + 1, stop - start), "")

            return transform(acc["cuts"], join_segment)

        return aggregate(
            tokens, make_state(lit(0), lit(0), lit([0])), scan_token, build_segments
        )

    return transform(array(regexp_extract_all(text, lit(token_regex))), group_tokens)[0]


def _quote_numbers(text: Column) -> Column:
    """Quote every JSON number except small integers."""
    passthrough = rf'(?:[^"\d-]++|{_STRING}|{_SMALL_INTEGER})'
    tokens = regexp_extract_all(
        text,
        lit(rf"\G({passthrough}++|{_NUMBER}(?=\s*+[,\]}}])|(?s:.)[\d.eE+-]*+\s*+:?)"),
    )
    return array_join(
        transform(
            tokens, lambda token: regexp_replace(token, rf"\A{_NUMBER}\z", '"$0"')
        ),
        "",
    )


def _prefix_key_with_index(text: Column, index: Column) -> Column:
    """Prefix the key at the start of ``text`` with a zero-padded index, so that keys sort by index."""
    return concat(
        lit('"'),
        lpad(index.cast("string"), _KEY_INDEX_DIGITS, "0"),
        substr(text, lit(2)),
    )


def preserve_raw_json_values(text: Column, text_keys: Iterable[str]) -> Column:
    """Convert values that parsing would reformat into strings that hold their raw JSON text.

    This covers numbers such as ``10.50``, ``-0`` and very long integers, as well as objects and arrays of any depth
    under one of the ``text_keys``. Everything else is unchanged, so no value is affected by adjacent values.
    """
    key_regex = _key_pattern(text_keys)
    passthrough = rf'(?:[^"\d-]++|{_STRING}(?!\s*+:\s*+[\[{{])|(?!{key_regex}){_STRING}|{_SMALL_INTEGER})'

    def rewrite_segment(segment: Column, index: Column) -> Column:
        # Keep the nested value under a prefixed key so that the parser still validates its syntax.
        as_string = btrim(
            to_json(array(regexp_replace(segment, rf"\A{key_regex}", ""))), lit("[]")
        )
        entries = concat(
            _prefix_key_with_index(segment, index),
            lit(","),
            substring_index(segment, ":", 1),
            lit(":"),
            as_string,
        )
        return when(index % 2 == 1, entries).otherwise(_quote_numbers(segment))

    segments = when(
        text.rlike(rf"{key_regex}[\[{{]"), _split_on_nested_values(text, key_regex)
    ).otherwise(array(text))
    return when(text.rlike(rf"\A{passthrough}*+\z"), text).otherwise(
        array_join(transform(segments, rewrite_segment), "")
    )


def _index_keys(text: Column) -> Column:
    """Make all keys unique by prefixing each with an increasing index. Malformed JSON remains malformed."""

    def prefix_if_key(token: Column, index: Column) -> Column:
        return when(
            token.startswith('"') & token.endswith(":"),
            _prefix_key_with_index(token, index),
        ).otherwise(token)

    tokens = regexp_extract_all(text, lit(rf'({_STRING}(?:\s*+:)?|[^"]++|(?s:.++))'))
    return array_join(transform(tokens, prefix_if_key), "")


def _parse_variant(text: Column) -> Column:
    """Parse exactly one JSON value as a variant, or return null. An appended sentinel detects trailing content."""
    sentinel = _ENVELOPE_KEYS[-1]
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{sentinel}"]'))).try_cast(
        "ARRAY<VARIANT>"
    )
    return get(
        get(
            F.filter(
                array(parsed),
                lambda items: get(items, 1).try_cast("STRING") == sentinel,
            ),
            0,
        ),
        0,
    )


def _get_last_value(indexed_map: Column, key: Column | str) -> Column:
    """Return the last value of ``key`` in a map with index-prefixed keys."""
    name_start = lit(_KEY_INDEX_DIGITS + 1)
    return last_match(
        map_entries(indexed_map), lambda entry: substr(entry["key"], name_start) == key
    )["value"]


def is_json_object(text: Column) -> Column:
    return parse_json(text, "MAP<STRING, STRING>", whole=True).isNotNull()


def parse_list(text: Column, list_key: str, element_keys: Sequence[str]) -> Column:
    """Parse the array under ``list_key`` in a JSON object into variants; return null if there is no such array.

    Duplicate keys resolve to their last value. By default, Spark cannot parse an object with duplicate keys as a
    variant, so text that fails is retried with index-prefixed keys. Its elements then contain only ``element_keys``.
    """
    keys = lit(list(element_keys))

    def deduplicate_keys(element: Column) -> Column:
        indexed_map = element.try_cast("MAP<STRING, VARIANT>")
        fields = map_from_arrays(
            keys, transform(keys, lambda key: _get_last_value(indexed_map, key))
        )
        non_null_fields = map_filter(fields, lambda _, value: value.isNotNull())
        return when(indexed_map.isNull(), element).otherwise(
            to_variant_object(non_null_fields)
        )

    def parse_elements(document: Column) -> Column:
        parsed = parse_json(
            document, f"STRUCT<`{list_key}`: ARRAY<VARIANT>>", whole=True
        )[list_key]
        fallback = _get_last_value(
            _parse_variant(_index_keys(document)).try_cast("MAP<STRING, VARIANT>"),
            list_key,
        )
        is_closed = btrim(document, lit(" \t\r\n")).endswith("}")
        return coalesce(
            parsed,
            when(
                is_closed,
                transform(fallback.try_cast("ARRAY<VARIANT>"), deduplicate_keys),
            ),
        )

    return transform(array(text), parse_elements)[0]


def elements_as_strings(field: Column) -> Column:
    """Convert a scalar-or-array variant to an array of strings, with null for each object or nested array.

    A missing field yields an empty array. A non-array value yields one element, and JSON null becomes ``''``.
    """

    def scalar_to_string(element: Column) -> Column:
        is_scalar = (
            element.try_cast("ARRAY<VARIANT>").isNull()
            & element.try_cast("MAP<STRING, VARIANT>").isNull()
        )
        return when(is_scalar, default_empty(element.cast("STRING")))

    elements = coalesce(field.try_cast("ARRAY<VARIANT>"), array(field))
    return when(field.isNull(), array().cast("ARRAY<STRING>")).otherwise(
        transform(elements, scalar_to_string)
    )


def as_array(field: Column) -> Column:
    """Convert a scalar-or-array variant to an array of strings, dropping objects and nested arrays."""
    return array_compact(elements_as_strings(field))

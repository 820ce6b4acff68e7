"""Strict parsing of JSON objects with ``from_json``.

By default, ``from_json`` ignores trailing content after the first object, parses a quoted "NaN"
as a number, accepts infinity tokens and reformats values that it returns as strings. These
expressions work around that behaviour without leaving the JVM.
"""

import uuid

from exosift.functions import text_fields
from exosift.functions.sql import to_ddl, let
from exosift.schema import Fields

# A random key that producers cannot guess, so a payload cannot close or reopen its envelope.
_SENTINEL = f"seal{uuid.uuid4().hex}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BRACKET_OR_REST = rf'[{{}}\[\]]|(?:{_STRING}|[^"{{}}\[\]]++)++'
_UP_TO_SEPARATOR = rf'\G((?:{_STRING}|[^",:]++)*+)[,:]'

# Outside strings, only infinity tokens contain a capital I.
_BARE_INFINITY = rf'\A(?:{_STRING}|[^"I]++)*+I'


def parse_fields(text: str, fields: Fields) -> str:
    """Parse the given fields of `text` directly to their types, and return an envelope struct."""
    return _parse_with_sentinel(
        text, f"struct<{to_ddl({**fields, _SENTINEL: 'string'})}>"
    )


def parse_members(text: str) -> str:
    """Parse all keys of `text` into a map of strings, and return an envelope struct."""
    return _parse_with_sentinel(text, "map<string, string>")


def _parse_with_sentinel(text: str, object_type: str) -> str:
    """Parse `text` inside an envelope, as the first element of an array ending in a sentinel.

    If `text` is truncated or has trailing content, the sentinel will not be the second element.
    """
    wrapped = (
        f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":"intact"}}]}}')"""
    )
    envelope_schema = f"{_SENTINEL} array<{object_type}>, {_SENTINEL}_error string"
    options = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{_SENTINEL}_error')"
    return f"from_json({wrapped}, r'{envelope_schema}', {options})"


def content(envelope: str) -> str:
    """Return the parsed object inside an envelope."""
    return f"get({envelope}.{_SENTINEL}, 0)"


def is_valid_parse(envelope: str) -> str:
    """Return whether the envelope's payload parsed as exactly one object with no type errors."""
    has_sentinel = f"get({envelope}.{_SENTINEL}, 1)['{_SENTINEL}'] IS NOT NULL"
    return f"({envelope}.{_SENTINEL}_error IS NULL AND {has_sentinel} AND {content(envelope)} IS NOT NULL)"


def contains_infinity(text: str) -> str:
    """Return whether `text` contains an infinity token, quoted or not."""
    return f"(contains({text}, 'INF') OR contains({text}, 'Infinity'))"


def is_json_object(text: str, envelope: str) -> str:
    """Return whether `text` is a single JSON object, given its `parse_members` envelope."""
    has_bare_infinity = (
        f"{contains_infinity(text)} AND {text} RLIKE r'{_BARE_INFINITY}'"
    )
    return f"({is_valid_parse(envelope)} AND NOT ({has_bare_infinity}))"


def extract_members(text: str, envelope: str) -> str:
    """Return a map from each top-level key of the valid JSON `text` to its last value.

    Each value is a struct of its verbatim ``source`` and its unescaped ``text``. Sources are
    extracted by replacing top-level commas and colons with a control character that cannot
    appear in valid JSON, then splitting on that character.
    """
    raw_parts = f"""
        aggregate(
            regexp_extract_all({text}, r'{_BRACKET_OR_REST}', 0),
            struct(0 AS depth, '' AS text),
            (so_far, piece) -> struct(
                so_far.depth + int(piece IN ('{{', '[')) - int(piece IN ('}}', ']')) AS depth,
                so_far.text || CASE
                    WHEN so_far.depth > 1 THEN piece
                    WHEN so_far.depth = 0 OR piece = '}}' THEN ''
                    ELSE regexp_replace(piece, r'{_UP_TO_SEPARATOR}', '$1' || chr(1))
                END AS text),
            all -> split(all.text, chr(1)))"""
    parsed = content(envelope)
    entry = r"""struct(
        entry.key, struct(btrim(parts[2 * no + 1], ' \t\r\n') AS source, entry.value AS text))"""
    entries = f"transform(map_entries({parsed}), (entry, no) -> {entry})"
    is_last = "array_position(reverse(entries.key), entry.key) = size(entries) - no"
    deduplicated = f"""
        IF(size(array_distinct(entries.key)) = size(entries),
            entries,
            filter(entries, (entry, no) -> {is_last}))"""
    return f"map_from_entries({let('entries', let('parts', raw_parts, entries), deduplicated)})"


def cast_member(member: str, data_type: str) -> str:
    """Cast a value from `extract_members` to `data_type`, returning null on a type mismatch.

    Integer types accept numbers without a decimal point or exponent, doubles accept any unquoted
    number, and dates accept "yyyy-mm-dd". Casting to string unescapes JSON strings and keeps
    other values verbatim.
    """
    if data_type == "string":
        return f"""IF({member}.source LIKE '"%', {member}.text, nullif({member}.source, 'null'))"""
    value_text = f"{member}.text" if data_type == "date" else f"{member}.source"
    return text_fields.converted(value_text, data_type)

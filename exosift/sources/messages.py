"""JSON serialization and parsing of planet records, for batch and streaming DataFrames.

A payload is valid if it is well-formed UTF-8 containing exactly one JSON object; unquoted NaN
is allowed. Each field is read from the top-level key matching its uppercased name, and the last
occurrence of a duplicate key is used. A type mismatch nulls only the affected field: 2019.0 is
not an int, and a quoted number is not a double. String fields accept any value and preserve
the raw JSON text of non-string values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.functions import text_fields
from exosift.functions.json_fields import (
    content,
    is_valid_parse,
    is_json_object,
    extract_members,
    contains_infinity,
    parse_fields,
    parse_members,
    cast_member,
)
from exosift.functions.sql import array, quote, string_literal
from exosift.schema import FLOATING_TYPES, RECORD_FIELDS, INTEGRAL_TYPES, Fields

PAYLOAD_TEXT = "try_validate_utf8(CAST(payload AS STRING))"

# Whether a message may contain a string, literal or escaped, that Spark would coerce to a double.
_MAY_HAVE_QUOTED_NUMBER = r"""(
    contains(_text, 'NaN"') OR (contains(_text, r'\u00') AND _text RLIKE r'\\u00[4-7]'))"""

# Matches a line that Spark may have reserialized from an array, object, unquoted NaN or number.
_RESERIALIZED_VALUE_PATTERN = r'\n(?:[\[{"]|-?\d++(?:\.\d++(?:E-?\d++)?)?\n)'


def to_payload(fields: Fields) -> Column:
    """Serialize the given columns to strictly valid JSON, including null fields.

    JSON has no NaN or infinity, so these are written as null.
    """

    def value_expr(name: str) -> str:
        if fields[name] in FLOATING_TYPES:
            return f"IF(abs({quote(name)}) < double('inf'), {quote(name)}, NULL)"
        return quote(name)

    struct_fields = ", ".join(
        f"{value_expr(name)} AS {quote(name.upper())}" for name in fields
    )
    return F.to_json(F.expr(f"struct({struct_fields})"), {"ignoreNullFields": "false"})


def inspect_payloads(messages: DataFrame) -> DataFrame:
    """Add ``byte_count``, ``is_utf8`` and ``payload_text`` (null for invalid UTF-8)."""
    return messages.selectExpr(
        "*",
        "length(payload) AS byte_count",
        "is_valid_utf8(CAST(payload AS STRING)) AS is_utf8",
        f"{PAYLOAD_TEXT} AS payload_text",
    )


def decode(messages: DataFrame, fields: Fields = RECORD_FIELDS) -> DataFrame:
    """Parse ``payload`` into the typed columns in `fields` and add a ``fault`` error code.

    ``fault`` is null for a valid payload. Otherwise it is 'no_payload', 'not_utf8' or
    'not_json_object', and all fields are null.

    Most messages take a fast path that parses directly to the target types. If that fails or
    may be inaccurate, a fallback parse splits the message into its raw JSON members.
    """
    fast_parse = parse_fields(
        "_text",
        {name.upper(): _get_parse_type(dtype) for name, dtype in fields.items()},
    )
    fallback_parse = (
        f"IF({_is_fast_parse_valid('_quick', fields)}, NULL, {parse_members('_text')})"
    )
    fault_expr = f"""
        CASE
            WHEN coalesce(length(payload), 0) = 0 THEN 'no_payload'
            WHEN _text IS NULL THEN 'not_utf8'
            WHEN _careful IS NOT NULL AND NOT {is_json_object("_text", "_careful")}
                THEN 'not_json_object'
        END"""
    input_columns = [quote(name) for name in messages.columns]
    raw_members = extract_members("_text", "_careful")
    parsed_df = (
        messages.selectExpr("*", f"{PAYLOAD_TEXT} AS _text")
        .selectExpr("*", f"{fast_parse} AS _quick")
        .selectExpr("*", f"{fallback_parse} AS _careful")
        # Every field depends on this generator's output, which blocks predicate pushdown.
        # Filters pushed below this point would parse each message repeatedly.
        .selectExpr("*", f"explode_outer(array({fault_expr})) AS fault")
        .selectExpr(
            *input_columns,
            "fault",
            f"IF(fault IS NULL AND _careful IS NULL, {content('_quick')}, NULL) AS _typed",
            f"IF(fault IS NULL AND _careful IS NOT NULL, {raw_members}, NULL) AS _members",
        )
    )
    field_exprs = [
        f"{_field_expr(name, dtype)} AS {quote(name)}" for name, dtype in fields.items()
    ]
    return parsed_df.selectExpr(*input_columns, "fault", *field_exprs)


def member_expr(members: str, name: str) -> str:
    """Return SQL for the JSON member of field `name`; it yields null if the key is missing."""
    return f"try_element_at({members}, {string_literal(name.upper())})"


def _get_parse_type(dtype: str) -> str:
    """Return the type that the fast path uses to parse a field.

    Integers use VARIANT, since mismatches like 2019.0 are too common for the slow fallback.
    """
    if dtype in INTEGRAL_TYPES:
        return "variant"
    return dtype if dtype in FLOATING_TYPES else "string"


def _is_fast_parse_valid(parsed_column: str, fields: Fields) -> str:
    """Return a SQL predicate that checks whether the fast-path result is correct.

    NaN and infinity are the only numbers that Spark can coerce from quoted strings.
    """

    def field_refs(*dtypes: str) -> list[str]:
        names = (name for name in fields if fields[name] in dtypes)
        return [f"{content(parsed_column)}.{quote(name.upper())}" for name in names]

    abs_values = [f"abs({ref})" for ref in field_refs(*FLOATING_TYPES)]
    all_finite = f"array_max({array(['0D', *abs_values])}) < double('inf')"
    concat_args = ", ".join([r"'\n'", "''", *field_refs("string"), "''"])
    return f"""
        {is_valid_parse(parsed_column)} AND NOT {contains_infinity("_text")}
        AND ({all_finite} OR NOT {_MAY_HAVE_QUOTED_NUMBER})
        AND NOT concat_ws({concat_args}) RLIKE r'{_RESERIALIZED_VALUE_PATTERN}'"""


def _field_expr(name: str, dtype: str) -> str:
    """Return SQL that reads a field from the fast or fallback parse, whichever is non-null."""
    fast_expr = f"_typed.{quote(name.upper())}"
    if dtype in INTEGRAL_TYPES:
        fast_expr = f"IF(schema_of_variant({fast_expr}) = 'BIGINT', try_cast({fast_expr} AS {dtype}), NULL)"
    elif dtype not in FLOATING_TYPES:
        fast_expr = text_fields.converted(fast_expr, dtype)
    return f"IF(_members IS NULL, {fast_expr}, {cast_member(member_expr('_members', name), dtype)})"

"""Strict casting of string fields.

Spark's casts are too lenient to validate an export: they accept ' 5', '1d', 'inf' and
'2020-1-1'. Here, a field is *castable* to a type only if it matches that type's strict format.
"""

from collections.abc import Iterable, Mapping

# The accepted format for each type.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}

# An integer with enough digits that it may overflow an int.
_LONG_INTEGER_PATTERN = r"[+-]?\d{10,}+(?![.eE])"


def _matches_type_pattern(field: str, data_type: str) -> str:
    return rf"{field} RLIKE r'\A(?:{_TYPE_PATTERNS[data_type]})\z'"


def _all_match(fields: Iterable[str], pattern: str) -> str:
    concat_args = ", ".join([r"'\n'", "''", *fields])
    return rf"concat_ws({concat_args}) RLIKE r'\A(?:\n(?:{pattern}))*+\z'"


def _is_castable(field: str, data_type: str) -> str:
    if data_type == "double":
        return f"({_matches_type_pattern(field, data_type)})"
    return f"({converted(field, data_type)} IS NOT NULL)"


def all_castable(field_types: Mapping[str, str]) -> str:
    """Return whether every single-line string expression is null or castable to its type.

    Double fields are concatenated and checked with one regex match, which is much cheaper than
    matching each field separately.
    """
    double_fields = [
        field for field, data_type in field_types.items() if data_type == "double"
    ]
    checks = [_all_match(double_fields, _TYPE_PATTERNS["double"])]
    checks += [
        f"({field} IS NULL OR {_is_castable(field, data_type)})"
        for field, data_type in field_types.items()
        if data_type not in ("double", "string")
    ]
    return f"({' AND '.join(checks)})"


def converted(field: str, data_type: str) -> str:
    """Cast the string expression `field` to `data_type`, returning null if it is not castable."""
    if data_type == "string":
        return field
    return f"IF({_matches_type_pattern(field, data_type)}, try_cast({field} AS {data_type}), NULL)"


def narrowest_type(field: str) -> str:
    """Infer the type name of `field`, trying int, bigint, double, date and string in that order.

    Apart from NaN, no number or date sorts after the digits, so most strings skip the regexes.
    """
    return f"""
        CASE
            WHEN {field} >= ':' THEN IF({field} = 'NaN', 'double', 'string')
            WHEN NOT {_is_castable(field, "double")} THEN IF({_is_castable(field, "date")}, 'date', 'string')
            WHEN contains({field}, '.') THEN 'double'
            WHEN {_is_castable(field, "int")} THEN 'int'
            WHEN {_is_castable(field, "bigint")} THEN 'bigint'
            ELSE 'double'
        END"""


def all_plain_numbers(fields: Iterable[str]) -> str:
    """Return whether every single-line string expression is null or a plain number.

    Uses one regex match for all fields. A plain number is castable to double and, if it is an
    integer, has at most nine digits. Its narrowest type is therefore int if `is_integer` is true,
    and double otherwise.
    """
    return _all_match(
        fields, f"(?!{_LONG_INTEGER_PATTERN})(?:{_TYPE_PATTERNS['double']})"
    )


def is_integer(field: str) -> str:
    """Return whether a string expression castable to double has only digits and an optional sign."""
    has_float_marker = " OR ".join(f"contains({field}, '{char}')" for char in ".eEN")
    return f"(NOT ({has_float_marker}))"

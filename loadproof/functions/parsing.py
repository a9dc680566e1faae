"""Strict, lossless parsing of strings into typed values.

Spark's built-in readers and casts are lenient: they parse "12,5" as 125, round extra decimal places and truncate
timestamps to dates. A migration must detect all of these.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from loadproof.functions.logic import all_of

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


class ParseResult(NamedTuple):
    """A parsed value and whether parsing was lossless. Use ``value`` only where ``exact`` is true."""

    value: Column
    exact: Column


def parse(text: Column, data_type: DataType) -> ParseResult:
    """Parse a string column as ``data_type``. Nulls stay null, and empty strings become null for non-string types.

    Numbers must use a decimal point and no thousands separators, dates and times must be in ISO format, and arrays
    must be JSON arrays of scalars or flat objects.
    """
    if isinstance(data_type, StringType):
        return ParseResult(text, lit(True))
    value, exact = (
        _parse_array(text, data_type)
        if isinstance(data_type, ArrayType)
        else _parse_scalar(text, data_type)
    )
    return ParseResult(
        value, text.isNull() | (text == "") | (value.isNotNull() & exact)
    )


def _parse_scalar(text: Column, data_type: DataType) -> ParseResult:
    value = text.try_cast(data_type)

    def matches_pattern(pattern: str) -> Column:
        return text.rlike(rf"\A(?:{pattern})\z")

    match data_type:
        case IntegralType():
            return ParseResult(value, matches_pattern(r"[+-]?\d+"))
        case DecimalType():
            # An exponent can shift digits beyond the scale. The regex cannot detect that, so compare the values too.
            values_match = text.try_cast("double") == value.cast("string").cast(
                "double"
            )
            return ParseResult(
                value,
                matches_pattern(
                    rf"[+-]?\d*(\.\d{{0,{data_type.scale}}}0*)?([eE][+-]?\d+)?"
                )
                & values_match,
            )
        case DateType():
            return ParseResult(value, matches_pattern(_DATE_PATTERN))
        case TimestampNTZType():
            return ParseResult(
                value,
                matches_pattern(
                    _DATE_PATTERN + r"([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?"
                ),
            )
    return ParseResult(value, lit(True))


def _parse_array(text: Column, data_type: ArrayType) -> ParseResult:
    struct_type = (
        data_type.elementType if isinstance(data_type.elementType, StructType) else None
    )
    # Quote bare numbers first, since the JSON reader would convert them to doubles and could lose precision.
    quoted_json = regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*)', '"$1$2"'
    )
    elements = from_json(
        quoted_json, "array<map<string, string>>" if struct_type else "array<string>"
    )

    def parse_element(element: Column) -> ParseResult:
        if not struct_type:
            return parse(element, data_type.elementType)
        parsed_fields = {
            field.name: parse(try_element_at(element, lit(field.name)), field.dataType)
            for field in struct_type
        }
        all_keys_known = forall(
            map_keys(element), lambda name: name.isin(struct_type.names)
        )
        value = when(
            element.isNotNull(),
            struct(
                *(parsed.value.alias(name) for name, parsed in parsed_fields.items())
            ),
        )
        return ParseResult(
            value,
            element.isNull()
            | all_of(
                [all_keys_known, *(parsed.exact for parsed in parsed_fields.values())]
            ),
        )

    values = transform(elements, lambda element: parse_element(element).value)
    return ParseResult(
        values, forall(elements, lambda element: parse_element(element).exact)
    )

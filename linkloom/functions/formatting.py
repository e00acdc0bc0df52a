"""Serialize arbitrarily nested values to delimited text.

Structs are written as ``(a,b)``, arrays as ``{(a),(b)}``, maps as ``[key#value,key#value]`` and nulls as empty strings.
The format has no escaping, so tabs, line breaks and delimiters inside a value are replaced with spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    length,
    lit,
    map_keys,
    overlay,
    printf,
    repeat,
    replace,
    sequence,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    NumericType,
    StructType,
)

NESTED_SYNTAX_CHARS = frozenset("(){}[],#")
MAX_DOUBLE_DIGITS = 17


def format_line(
    schema: StructType,
    fields: Sequence[str] | None = None,
    delimiter: str = "\t",
    exponents: bool = True,
) -> Column:
    """Format a row's ``fields`` as one delimited line. ``exponents=False`` disables scientific notation for doubles."""
    selected_fields = [schema[name] for name in fields or schema.names]
    has_nested = any(
        isinstance(f.dataType, (ArrayType, MapType, StructType))
        for f in selected_fields
    )
    reserved_chars = set("\r\n") | (NESTED_SYNTAX_CHARS if has_nested else set())
    if not delimiter or reserved_chars & set(delimiter):
        raise ValueError(f"{delimiter!r} cannot separate these fields")
    values = (
        format_value(col(f"`{f.name}`"), f.dataType, delimiter, exponents)
        for f in selected_fields
    )
    return concat_ws(delimiter, *values)


def format_value(
    value: Column, data_type: DataType, delimiter: str = "\t", exponents: bool = True
) -> Column:
    """Format a value as a string. Null becomes an empty string."""

    def format_nested(element: Column, element_type: DataType) -> Column:
        return format_value(element, element_type, delimiter, exponents)

    def format_tuple(element: Column, element_type: DataType) -> Column:
        if isinstance(element_type, StructType):
            return _enclose(
                "(",
                [format_nested(element[f.name], f.dataType) for f in element_type],
                ")",
            )
        return _enclose("(", [format_nested(element, element_type)], ")")

    def format_map_entry(key: Column) -> Column:
        return concat_ws(
            "#",
            format_nested(key, data_type.keyType),
            format_nested(value[key], data_type.valueType),
        )

    if isinstance(data_type, StructType):
        text = format_tuple(value, data_type)
    elif isinstance(data_type, ArrayType):
        text = _enclose(
            "{",
            [
                transform(
                    value, lambda element: format_tuple(element, data_type.elementType)
                )
            ],
            "}",
        )
    elif isinstance(data_type, MapType):
        text = _enclose(
            "[", [transform(array_sort(map_keys(value)), format_map_entry)], "]"
        )
    elif isinstance(data_type, DoubleType) and not exponents:
        text = format_plain_decimal(value)
    elif isinstance(data_type, NumericType):
        text = value.cast("string")
    else:
        text = value.cast("string")
        for separator in sorted({"\t", "\r", "\n", delimiter}):
            text = replace(text, lit(separator), lit(" "))
    return when(value.isNotNull(), text).otherwise("")


def format_plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest decimal that round-trips, with a decimal point and no exponent."""
    text = value.cast("string")
    candidates = transform(
        sequence(lit(0), lit(MAX_DOUBLE_DIGITS - 1)),
        lambda precision: printf(format_string("%%.%de", precision), F.abs(value)),
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.cast("double") == F.abs(value)
    )
    expanded = get(transform(lossless, _expand_scientific_notation), 0)
    sign = when(value < 0, "-").otherwise("")
    return when(text.contains("E"), concat(sign, expanded)).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    exponent = substring_index(scientific, "e", -1).cast("int")
    mantissa = replace(substring_index(scientific, "e", 1), lit("."))
    num_integer_digits = greatest(exponent, lit(0)) + 1
    digits = concat(repeat(lit("0"), -exponent), mantissa)
    padded = concat(digits, repeat(lit("0"), num_integer_digits + 1 - length(digits)))
    return overlay(padded, lit("."), num_integer_digits + 1, 0)


def _enclose(opening: str, parts: Sequence[Column], closing: str) -> Column:
    return concat(lit(opening), concat_ws(",", *parts), lit(closing))

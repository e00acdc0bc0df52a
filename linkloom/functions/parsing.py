"""Parse delimited text into typed values. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    length,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NON_FINITE_PATTERN = r"NaN|-?Infinity"
INTEGER_PATTERN = r"[+-]?[0-9]+"
# Possessive quantifiers let the JVM match a list of any length without recursion.
SIMPLE_LIST_PATTERN = r"\A\{\([^()]*+\)(?:,\([^()]*+\))*+\}\z"


def split_fields(line: Column | str, delimiter: str = "\t") -> Column:
    """Split a line into fields, without quote handling or trimming."""
    return split(line, rf"\Q{delimiter}\E")


def field(fields: Column | str, index: int) -> Column:
    """Return the field at the zero-based ``index``, or null if it is empty or missing."""
    return _null_if_empty(get(fields, index))


def parse_fields(
    fields: Column | str, schema: str | StructType, non_finite: bool = False
) -> list[Column]:
    """Parse ``fields`` by position into columns with the names and types in ``schema``."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return [
        parse_value(field(fields, index), struct_field.dataType, non_finite).alias(
            struct_field.name
        )
        for index, struct_field in enumerate(struct_type)
    ]


def parse_value(text: Column, data_type: DataType, non_finite: bool = False) -> Column:
    """Parse a scalar, a list ``{(a),(b)}`` or a list of tuples ``{(a,b),(c,d)}``.

    Numbers may have surrounding spaces. NaN and Infinity are accepted only if ``non_finite`` is set.
    """
    if isinstance(data_type, ArrayType):
        return _parse_list(text, data_type.elementType, non_finite)
    if isinstance(data_type, IntegralType):
        return _parse_number(text, INTEGER_PATTERN, data_type)
    if isinstance(data_type, FractionalType):
        return _parse_number(
            text,
            (
                f"{DECIMAL_PATTERN}|{NON_FINITE_PATTERN}"
                if non_finite
                else DECIMAL_PATTERN
            ),
            data_type,
        )
    return text.try_cast(data_type)


def parse_count(text: Column) -> Column:
    """Parse a count consisting only of ASCII digits as a 32-bit integer."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def _parse_number(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(rf"\A *+(?:{pattern}) *+\z"), text.try_cast(data_type))


def _parse_list(text: Column, element_type: DataType, non_finite: bool) -> Column:
    raw_items = split(substring(text, 3, length(text) - 4), r"\),\(")
    if isinstance(element_type, StructType):
        # The format has no escaping, so any extra commas and parentheses end up in a tuple's last field.
        is_well_formed = text.startswith("{(") & text.endswith(")}")
        tuples = transform(raw_items, lambda item: split(item, ",", len(element_type)))
        elements = transform(
            tuples,
            lambda fields: struct(parse_fields(fields, element_type, non_finite)),
        )
    else:
        is_well_formed = text.rlike(SIMPLE_LIST_PATTERN)
        elements = transform(
            raw_items,
            lambda item: parse_value(_null_if_empty(item), element_type, non_finite),
        )
    return when(is_well_formed, elements).when(text == "{}", array())


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)

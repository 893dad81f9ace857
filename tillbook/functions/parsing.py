"""Strict string parsers that return null for invalid input instead of raising.

Spark's built-in casts are lenient: they accept ``2025`` as a date and ignore trailing text after a
JSON value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, struct, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType

from tillbook.schemas import AMOUNT, DATE, LONG, LOCAL_TIMESTAMP, TEXT, build_struct

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Required format for each type. The first capture group is the part that is cast.
_PATTERNS_BY_TYPE = {
    LONG: r"([+-]?\d+)(?:\.0*)?",
    AMOUNT: r"([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?)",
    DATE: rf"({_DATE_PATTERN})",
    LOCAL_TIMESTAMP: rf"({_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d+)?)",
}


def to_string_schema(data_type: DataType) -> DataType:
    """Recursively replace the numeric, date and timestamp types in ``data_type`` with strings."""
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: to_string_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    return TEXT if data_type in _PATTERNS_BY_TYPE else data_type


def parse_as_type(raw_col: Column, data_type: DataType) -> Column:
    """Parse a ``to_string_schema(data_type)`` column into ``data_type``, each field independently."""
    if to_string_schema(data_type) == data_type:
        return raw_col
    if isinstance(data_type, StructType):
        fields = [
            parse_as_type(raw_col[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(raw_col.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            raw_col, lambda element: parse_as_type(element, data_type.elementType)
        )
    return regexp_extract(raw_col, rf"\A{_PATTERNS_BY_TYPE[data_type]}\z", 1).try_cast(
        data_type
    )

"""Strict parsing of strings into typed values. Spark's casts alone accept far more formats."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, rlike, when
from pyspark.sql.types import DataType

# The only accepted format for each type. Year 0000 is not a valid calendar year.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?",
    "boolean": r"(?i:true|false)",
    "decimal": _DECIMAL_PATTERN,
    "integer": r"[+-]?\d+",
    "long": r"[+-]?\d+",
    "double": rf"(?:{_DECIMAL_PATTERN}(?:[eE][+-]?\d+)?|NaN|-?Infinity)",
}


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null if it is malformed, invalid or out of range."""
    pattern = lit(rf"\A{_TYPE_PATTERNS[data_type.typeName()]}\z")
    return when(rlike(text, pattern), text.try_cast(data_type))


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive parse into every filter on its result."""
    return explode(array(value))

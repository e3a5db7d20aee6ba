"""Binding a table to a record type by column name.

``conform`` finds each field of the record type among the table's columns by name, ignoring case and
position, drops the other columns, and casts only where the conversion is a safe widening. A missing
column or an unsafe type is an error: Spark's own ``DataFrame.to`` would fill a missing nullable
column with NULL, which hides a broken input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integral types in widening order; each converts without loss to every later one.
_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


class SchemaMismatch(TypeError):
    """A table cannot be bound to a record type."""


def safe_widening(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` converts to ``target`` exactly."""
    if source == target:
        return True
    integral = [t for t in _INTEGRAL_ORDER]
    if type(source) in integral and type(target) in integral:
        return integral.index(type(source)) <= integral.index(type(target))
    if type(source) in (T.ByteType, T.ShortType, T.IntegerType) and isinstance(target, T.DoubleType):
        return True
    if isinstance(source, (T.ByteType, T.ShortType)) and isinstance(target, T.FloatType):
        return True
    if isinstance(source, T.FloatType) and isinstance(target, T.DoubleType):
        return True
    if isinstance(source, T.DateType) and isinstance(target, T.TimestampType):
        return True
    return False


def conform(df: DataFrame, record: T.StructType) -> DataFrame:
    """Columns of ``record``, in its order, found by name in ``df`` and safely widened."""
    by_name: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        by_name.setdefault(field.name.lower(), field)
    columns = []
    problems = []
    for field in record.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
            continue
        if not safe_widening(found.dataType, field.dataType):
            problems.append(
                f"column {found.name} is {found.dataType.simpleString()}, cannot become {field.dataType.simpleString()}"
            )
            continue
        column = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*columns)

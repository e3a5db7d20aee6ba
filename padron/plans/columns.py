"""Missing, blank and different values of every column, to look at before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.plans.names import WHITE_CHARACTER
from padron.sources.register import Register

PROFILED_TABLES = ("personas", "vehiculos", "pertenencias", "domicilios", "familias")


def _as_text(column: Column, data_type: T.DataType) -> Column:
    """A text that two values share only if they are equal; a map's keys may be in any order."""
    if isinstance(data_type, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(column)))
    return F.unix_micros(column).cast("string") if isinstance(data_type, T.TimestampType) else column.cast("string")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: its rows, its NULLs, its blank texts and its different values.

    The table is read once. Equal values are counted together in each task before anything moves, and
    every column has a row of zeros to start with, so an empty table is reported too.
    """
    values = [
        F.struct(F.lit(f.name.lower()).alias("columna"), _as_text(F.col(f"`{f.name}`"), f.dataType).alias("valor"), F.lit(isinstance(f.dataType, T.StringType)).alias("texto"))
        for f in table.schema
    ]
    counted = table.select(F.inline(F.array(*values))).groupBy("columna", "texto", "valor").agg(F.count("*").alias("filas"))
    blank = F.col("texto") & F.col("valor").rlike(rf"\A{WHITE_CHARACTER}*\z")
    counted = counted.select(
        "columna", "filas",
        F.when(F.col("valor").isNull(), F.col("filas")).otherwise(0).alias("nulos"),
        F.when(blank, F.col("filas")).otherwise(0).alias("vacios"),
        F.col("valor").isNotNull().cast("bigint").alias("distintos"),
    )
    zeros = table.sparkSession.createDataFrame([(c.lower(), 0, 0, 0, 0) for c in table.columns], counted.schema)
    sums = [F.sum(c).alias(c) for c in ("filas", "nulos", "vacios", "distintos")]
    return counted.unionAll(zeros).groupBy(F.lit(name).alias("tabla"), "columna").agg(*sums)


def table_column_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of the five tables of the register in ``folder``."""
    reg = Register(spark, folder)
    return reduce(DataFrame.unionAll, [column_profile(reg.table(t), t) for t in PROFILED_TABLES])

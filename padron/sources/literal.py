"""Small tables written in code, such as code-to-label lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of in-memory rows with a fixed schema (map columns take Python dicts).

    Such a table has no size estimate Spark can trust before it runs, so callers that join it to a
    large table should broadcast it explicitly when, as for a code list, its size is fixed.
    """
    return spark.createDataFrame(rows, schema)

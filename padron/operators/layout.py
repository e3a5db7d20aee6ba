"""Storage layout for co-located joins.

Joins of the large bridge against people and vehicles shuffle both sides when neither fits a
broadcast. Storing the person and vehicle tables bucketed (and sorted) by their keys removes their
side of every such shuffle: Spark shuffles only the bridge, into the bucket count, and merges it
with the bucket files as they are. The layout is written once and reused by every job and by every
micro-batch of the streams.

Salting a hot key repeats that key's dimension rows per salt bucket, which needs a shuffle of the
dimension again; the bucketed layout pays off for the joins (or keys) without salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.operators.catalog import create_database, replace_content


def bucketed_copy(spark: SparkSession, df: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a Parquet table bucketed and sorted by ``key``, replacing any earlier content
    of ``table`` (``database.name``), and return the stored table."""
    if "." in table:
        create_database(spark, table.split(".")[0])
    replace_content(spark, table, df, bucket_by=(key, buckets))
    return spark.table(table)

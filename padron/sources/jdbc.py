"""Relational databases over JDBC: write a table, scan it in parallel, run a SELECT inside it.

Scans are split into ``num_partitions`` ranges of a numeric key, each read by its own task; the
key's bounds come from one MIN/MAX query run in the database. Spark leaves the first and last
ranges open and sends NULL keys to the first, so no row is lost or read twice at a boundary.
Queries run in the database, so their WHERE condition filters there and only results travel.
Errors from the database are raised, never turned into an empty table.

Connection details (URL, user, password, driver class) are passed by the caller in
``properties``; nothing here names a server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str, quote: str = '"') -> str:
    """An identifier quoted for SQL, quotes inside it doubled."""
    return quote + name.replace(quote, quote * 2) + quote


def select_sql(fields: list[str], table: str, where: str | None = None, quote: str = '"') -> str:
    """``SELECT`` of quoted column names from ``table`` with an optional raw SQL condition."""
    columns = ", ".join(quote_identifier(f, quote) for f in fields)
    sql = f"SELECT {columns} FROM {table}"
    return f"{sql} WHERE {where}" if where else sql


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table; each task inserts its partition in batches."""
    df.write.jdbc(url, table, mode=mode, properties={**properties, "batchsize": str(batch_size)})


def query(spark: SparkSession, url: str, sql: str, properties: dict) -> DataFrame:
    """Result of a SELECT run inside the database."""
    return spark.read.format("jdbc").options(url=url, query=sql, **properties).load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict, quote: str = '"') -> tuple:
    """(min, max) of a numeric column, computed by the database."""
    c = quote_identifier(column, quote)
    row = query(spark, url, f"SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {table}", properties).first()
    return row[0], row[1]


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    quote: str = '"',
) -> DataFrame:
    """A whole database table, read by ``num_partitions`` tasks over ranges of ``partition_column``."""
    if not partition_column:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = key_bounds(spark, url, table, partition_column, properties, quote)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(
        url, table, column=quote_identifier(partition_column, quote), lowerBound=int(lo),
        upperBound=int(hi) + 1, numPartitions=parts, properties=properties,
    )


def select_query(
    spark: SparkSession, url: str, table: str, fields: list[str], where: str | None, properties: dict, quote: str = '"'
) -> DataFrame:
    """Rows of ``table`` meeting ``where``, projected to ``fields``, all computed in the database."""
    return query(spark, url, select_sql(fields, table, where, quote), properties)

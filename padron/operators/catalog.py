"""Stored catalog tables: create, drop, load, reload and change columns.

Tables are managed Parquet tables in the session catalog. Parquet tables accept ``ADD COLUMNS``
in place; dropping, renaming and retyping a column, and replacing a table's content from a read
of itself, are done as a rewrite and swap:

1. write the new content into a staging table with a name unique to this run;
2. rename the table to a backup name unique to this run;
3. rename the staging table to the table's name (on failure, the backup is renamed back);
4. drop the backup.

A failure in step 1 (for example a value that cannot be converted) leaves the table untouched. If
a run stops between steps 2 and 3, ``recover`` renames the newest backup back, so the next run
starts from a readable table. One writer per table is assumed; the swap is two catalog renames,
not an atomic commit.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.schemas import ddl
from padron.sources.text import read_text, write_text

_BACKUP = "__backup_"
_STAGING = "__staging_"


class ColumnError(ValueError):
    """A column change that names a missing column or takes a name already in use."""


def _split(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def _quote(table: str) -> str:
    return ".".join(f"`{p}`" for p in table.split("."))


def _sibling(table: str, marker: str) -> str:
    db, name = _split(table)
    # Time first, so the newest backup sorts last.
    sibling = f"{name}{marker}{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"
    return f"{db}.{sibling}" if db else sibling


def create_database(spark: SparkSession, database: str) -> None:
    """Create a namespace unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def create_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create a typed Parquet table (map columns included) unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({ddl(schema)}) USING parquet")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if present, with what stopped swaps have left of it, so that it stays dropped."""
    database = _split(table)[0]
    if database and not spark.catalog.databaseExists(database):
        return
    for name in (table, *_backups(spark, table)):
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _backups(spark: SparkSession, table: str) -> list[str]:
    db, name = _split(table)
    listed = spark.catalog.listTables(db) if db else spark.catalog.listTables()
    prefix = f"{name}{_BACKUP}".lower()
    found = sorted(t.name for t in listed if t.name.lower().startswith(prefix))
    return [f"{db}.{b}" if db else b for b in found]


def recover(spark: SparkSession, table: str) -> None:
    """Bring back the newest backup of ``table`` if a stopped swap left the name empty."""
    if table_exists(spark, table):
        return
    backups = _backups(spark, table)
    if backups:
        spark.sql(f"ALTER TABLE {_quote(backups[-1])} RENAME TO {_quote(table)}")


def _swap_in(spark: SparkSession, table: str, staging: str) -> None:
    """Put the staging table under the table's name, keeping the old one until the rename worked."""
    if not table_exists(spark, table):
        spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(table)}")
    else:
        backup = _sibling(table, _BACKUP)
        spark.sql(f"ALTER TABLE {_quote(table)} RENAME TO {_quote(backup)}")
        try:
            spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(table)}")
        except Exception:
            spark.sql(f"ALTER TABLE {_quote(backup)} RENAME TO {_quote(table)}")
            raise
        drop_table(spark, backup)
    spark.catalog.refreshTable(table)


def replace_content(
    spark: SparkSession, table: str, content: DataFrame, bucket_by: tuple[str, int] | None = None
) -> None:
    """Make ``content`` the table's rows and schema by rewrite and swap.

    ``content`` may read the table itself: it is fully written to staging before the table is
    touched, so an error while computing it leaves the table as it was. ``bucket_by`` (column,
    buckets) stores the table bucketed and sorted by that column.
    """
    recover(spark, table)
    staging = _sibling(table, _STAGING)
    writer = content.write.format("parquet")
    if bucket_by:
        column, buckets = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    try:
        writer.saveAsTable(staging)
    except Exception:
        drop_table(spark, staging)
        raise
    _swap_in(spark, table, staging)


def load_text(spark: SparkSession, table: str, path: str, mode: str = "append") -> None:
    """Load text written by ``write_text`` into an existing table, by the table's own schema."""
    schema = spark.table(table).schema
    rows = read_text(spark, path, schema)
    rows.write.insertInto(table, overwrite=(mode == "overwrite"))


def reload_table(spark: SparkSession, database: str, table: str, schema: T.StructType, path: str) -> None:
    """Replace a table from text files: create the namespace, then drop, create and load the table.

    The new table is built and loaded under a staging name and swapped in, so if loading fails the
    old table stays readable.
    """
    create_database(spark, database)
    recover(spark, table)
    staging = _sibling(table, _STAGING)
    create_table(spark, staging, schema)
    try:
        load_text(spark, staging, path)
    except Exception:
        drop_table(spark, staging)
        raise
    _swap_in(spark, table, staging)


def export_and_reload(spark: SparkSession, rows: DataFrame, database: str, table: str, schema: T.StructType, path: str) -> DataFrame:
    """Export ``rows`` as text to ``path`` (replacing earlier output) and reload ``table`` from it."""
    write_text(rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]), path)
    reload_table(spark, database, table, schema, path)
    return spark.table(table)


def _find_column(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def add_column(spark: SparkSession, table: str, column: str, data_type: str) -> None:
    """Add a typed column at the end; existing rows read NULL. A name already present, in any
    case, is an error and changes nothing."""
    if _find_column(spark.table(table), column):
        raise ColumnError(f"column {column!r} already exists in {table}")
    spark.sql(f"ALTER TABLE {_quote(table)} ADD COLUMNS (`{column}` {data_type})")
    spark.catalog.refreshTable(table)


def drop_column(spark: SparkSession, table: str, column: str) -> None:
    """Remove a column, keeping the others and their order."""
    current = spark.table(table)
    found = _find_column(current, column)
    if not found:
        raise ColumnError(f"column {column!r} does not exist in {table}")
    replace_content(spark, table, current.drop(found))


def rename_column(spark: SparkSession, table: str, column: str, new_name: str) -> None:
    """Rename a column in place, keeping its values and position."""
    current = spark.table(table)
    found = _find_column(current, column)
    if not found:
        raise ColumnError(f"column {column!r} does not exist in {table}")
    clash = _find_column(current, new_name)
    if clash and clash != found:
        raise ColumnError(f"column {new_name!r} already exists in {table}")
    renamed = current.select(
        *[F.col(f"`{c}`").alias(new_name) if c == found else F.col(f"`{c}`") for c in current.columns]
    )
    replace_content(spark, table, renamed)


def strict_cast(column: str, data_type: str):
    """Cast that raises on the first value that cannot convert, instead of giving NULL."""
    source = F.col(f"`{column}`")
    converted = source.try_cast(data_type)
    failed = source.isNotNull() & converted.isNull()
    message = F.concat(F.lit(f"cannot convert {column} value '"), source.cast("string"), F.lit(f"' to {data_type}"))
    return F.when(failed, F.raise_error(message).cast(data_type)).otherwise(converted)


def retype_column(spark: SparkSession, table: str, column: str, data_type: str) -> None:
    """Change a column's type, converting every value; one value that cannot convert fails the
    change and leaves the table as it was."""
    current = spark.table(table)
    found = _find_column(current, column)
    if not found:
        raise ColumnError(f"column {column!r} does not exist in {table}")
    retyped = current.select(
        *[strict_cast(c, data_type).alias(c) if c == found else F.col(f"`{c}`") for c in current.columns]
    )
    replace_content(spark, table, retyped)


def select_query(spark: SparkSession, table: str, fields: list, where: str | None = None, case_column=None) -> DataFrame:
    """Rows of a stored table meeting ``where`` (a SQL predicate), projected to ``fields`` (names,
    SQL expressions or Columns) with an optional computed column last. Filtering comes first, so
    the predicate may use columns that are not returned."""
    rows = spark.table(table)
    if where:
        rows = rows.where(where)
    cols = [F.expr(f) if isinstance(f, str) else f for f in fields]
    if case_column is not None:
        cols.append(case_column)
    return rows.select(*cols)


def exists(df: DataFrame, predicate) -> bool:
    """True when some row satisfies ``predicate``; stops at the first such row."""
    return not df.where(predicate).isEmpty()

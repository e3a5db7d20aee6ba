"""The register's stored tables, one Parquet dataset per table under a common folder.

Reads are lazy: Catalyst prunes the columns a job does not use and pushes its filters into the
Parquet scan, so selecting here would add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.operators.joins import row_identity

TABLES = ("personas", "vehiculos", "pertenencias", "domicilios", "familias", "lineas_csv")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One register table read from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Register:
    """The register's tables under one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def personas(self) -> DataFrame:
        return self.table("personas")

    @property
    def vehiculos(self) -> DataFrame:
        return self.table("vehiculos")

    @property
    def pertenencias_raw(self) -> DataFrame:
        """The belongings bridge exactly as stored, for metadata-only passes such as key counts."""
        return self.table("pertenencias")

    @property
    def pertenencias(self) -> DataFrame:
        """The belongings bridge, the large table every match starts from, with each row's identity
        (so copies of a row can be spread by skew-safe joins)."""
        return row_identity(self.table("pertenencias"))

    @property
    def domicilios(self) -> DataFrame:
        """Addresses, with each row's identity so copies of a row can be spread by skew-safe joins."""
        return row_identity(self.table("domicilios"))

    @property
    def familias(self) -> DataFrame:
        return self.table("familias")

    @property
    def lineas_csv(self) -> DataFrame:
        """Raw source lines."""
        return self.table("lineas_csv")

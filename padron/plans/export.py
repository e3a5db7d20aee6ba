"""Text exports of the register that read back exactly: the ownership profile and the people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.plans.profile import ownership_profile_from
from padron.schemas import PERSONAS
from padron.session import work_path
from padron.sources.register import Register
from padron.sources.text import read_text, write_text


def export_and_read_back(df: DataFrame, path: str, times: int = 1) -> DataFrame:
    """Write ``df`` as text to ``path`` ``times`` times, each replacing the last, and read it back."""
    for _ in range(times):
        write_text(df, path, mode="overwrite")
    return read_text(df.sparkSession, path, df.schema)


def ownership_profile_export_from(spark: SparkSession, folder: str) -> DataFrame:
    """The ownership profile of the register in ``folder``, exported as text and read back."""
    profile = ownership_profile_from(spark, folder)
    return export_and_read_back(profile, work_path(spark, "perfil-export"))


def text_export_roundtrip_from(spark: SparkSession, folder: str) -> DataFrame:
    """All people of the register in ``folder`` exported twice to one folder and read back."""
    personas = Register(spark, folder).personas.select(*[f.name for f in PERSONAS.fields])
    return export_and_read_back(personas, work_path(spark, "personas-texto"), times=2)


# SQL stating the result: an exact export reads back as its source.
TEXT_EXPORT_ROUNDTRIP_SQL = """
SELECT id_persona, nombre, genero, edad, altura, peso, familiares FROM personas
"""

"""People's names brought to a matching key, over the register and the municipal census."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.joins import balanced_join, hot_keys_of_counts
from padron.operators.one_edit import one_edit_groups
from padron.session import checkpoint_root
from padron.sources.register import Register, read_table

# A character that Unicode defines as white space, and a run of them.
WHITE_CHARACTER = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WHITE_SPACE = re.compile(WHITE_CHARACTER + "+")


def normal_name(name: str | None) -> str | None:
    """A name case-folded, with composed accents and single spaces; None for a blank one. The key of
    a key is itself, and accents and the letter ñ stay."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name or "").casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ") or None


def name_key(name: Column) -> Column:
    """``normal_name`` of a column. Spark has no function for case folding or composition."""

    @F.arrow_udf("string")
    def key(names: pa.Array) -> pa.Array:
        return pa.array(map(normal_name, names.to_pylist()), pa.string())

    return key(name)


def shared_names(people: DataFrame) -> DataFrame:
    """``people`` (registro, id, nombre) with ``clave``, the name's key, and ``iguales``, how many
    people have it; both NULL for a NULL or blank name."""
    keyed = people.withColumn("clave", name_key(F.col("nombre")))
    counts = keyed.where("clave IS NOT NULL").groupBy(F.col("clave").alias("_clave")).agg(F.count("*").alias("iguales")).checkpoint()
    hot = hot_keys_of_counts(counts, "_clave", "iguales")
    joined = balanced_join(keyed, counts, "clave", "_clave", how="left", hot=hot)
    return joined.select("registro", "id", "nombre", "clave", "iguales")


def similar_names(people: DataFrame) -> DataFrame:
    """Name keys of ``people`` (registro, nombre) that one typing error turns into another key.

    ``en_personas`` and ``en_censo`` count the people with the key in each register, ``enlaces`` the keys
    one error away, and ``grupo`` is the smallest key that a chain of errors leads to.
    """
    keyed = people.select("registro", name_key(F.col("nombre")).alias("clave")).where("clave IS NOT NULL")
    counts = [F.count_if(F.col("registro") == r).alias(f"en_{r}") for r in ("personas", "censo")]
    found = one_edit_groups(keyed.groupBy("clave").agg(*counts), "clave")
    return found.select("clave", "en_personas", "en_censo", F.col("links").alias("enlaces"), F.col("smallest").alias("grupo"))


def people_and_census(spark: SparkSession, folder: str) -> DataFrame:
    """The people of the register and of the census: registro, id, nombre."""
    people = Register(spark, folder).personas.select(F.lit("personas").alias("registro"), F.col("id_persona").alias("id"), "nombre")
    census = read_table(spark, folder, "censo").select(F.lit("censo").alias("registro"), F.col("id_censo").alias("id"), "nombre")
    return people.unionByName(census)


def person_name_normalization_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every person of the register and of the census in ``folder`` with the key of their name."""
    checkpoint_root(spark)
    return shared_names(people_and_census(spark, folder))


def census_person_links_from(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the register and the census of ``folder`` that differ by one typing error."""
    checkpoint_root(spark)
    return similar_names(people_and_census(spark, folder))

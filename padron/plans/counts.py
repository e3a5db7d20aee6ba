"""Aggregate reports over matched belongings: label counts, fleet sizes, owners per vehicle,
approximate distinct owners per vehicle kind.

Each report first reduces the bridge to counts per key (combined within each task before the
shuffle), then joins the reduced rows to the person table. A fleet owner's millions of
belongings therefore meet the person table as a handful of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.labels import family_label, gender_label, ownership_label
from padron.operators.joins import balanced_join, in_bounded_tasks, keep_row_identity
from padron.plans.profile import bridge_hot_keys, matched_pairs
from padron.sources.register import Register

# Relative standard deviation asked of the distinct-owner estimate: 1%, well inside a 5% bound.
DISTINCT_OWNERS_RSD = 0.01


def _known_vehicle_rows(pertenencias: DataFrame, vehiculos: DataFrame, hot: dict, columns: tuple[str, ...]) -> DataFrame:
    """Belonging rows (the listed columns) with a person key and an existing vehicle, repeats kept."""
    rows = pertenencias.select(*keep_row_identity(pertenencias, "persona", "vehiculo", *columns)).where(
        F.col("persona").isNotNull() & F.col("vehiculo").isNotNull()
    )
    return balanced_join(
        rows, vehiculos.select("n_serie"), "vehiculo", "n_serie", how="left_semi", hot=hot.get("vehiculo")
    )


def vehicles_per_key(pertenencias: DataFrame, vehiculos: DataFrame, hot: dict) -> DataFrame:
    """Per person key of belongings whose vehicle exists: those rows and their distinct vehicles."""

    def per_pair(rows: DataFrame, hot_vehicles: dict) -> DataFrame:
        pairs = rows.groupBy("persona", "vehiculo").agg(F.count(F.lit(1)).alias("n"))
        return balanced_join(pairs, vehiculos.select("n_serie"), "vehiculo", "n_serie", how="left_semi", hot=hot_vehicles)

    rows = pertenencias.select("persona", "vehiculo").where(F.col("persona").isNotNull() & F.col("vehiculo").isNotNull())
    pairs = in_bounded_tasks(rows, "vehiculo", hot.get("vehiculo"), pertenencias.count(), per_pair)
    return pairs.groupBy("persona").agg(F.sum("n").alias("filas"), F.count(F.lit(1)).alias("vehiculos"))


def _with_person(rows: DataFrame, personas: DataFrame, columns: tuple[str, ...], hot: dict) -> DataFrame:
    people = personas.select("id_persona", *columns)
    return balanced_join(rows, people, "persona", "id_persona", hot=hot.get("persona"))


def ownership_label_counts(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Profile rows per (Genero, DomicilioPropio); a NULL ownership label is a group of its own."""
    hot = hot or {}
    known = _known_vehicle_rows(pertenencias, vehiculos, hot, ("casa", "ordenador"))
    per_person_flags = known.groupBy("persona", "casa", "ordenador").agg(F.count(F.lit(1)).alias("n"))
    labelled = _with_person(per_person_flags, personas, ("genero",), hot).select(
        gender_label("genero").alias("Genero"),
        ownership_label("casa", "ordenador").alias("DomicilioPropio"),
        "n",
    )
    return labelled.groupBy("Genero", "DomicilioPropio").agg(F.sum("n").cast("bigint").alias("filas"))


def ownership_label_counts_of_profile(profile: DataFrame) -> DataFrame:
    """Rows of an already labelled profile per (Genero, DomicilioPropio)."""
    return profile.groupBy("Genero", "DomicilioPropio").agg(F.count(F.lit(1)).alias("filas"))


def family_class_counts(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Classified stored rows per (gender label, family class).

    Both labels depend on the person only, so matched belongings are counted per person first.
    """
    hot = hot or {}
    known = _known_vehicle_rows(pertenencias, vehiculos, hot, ())
    per_person = known.groupBy("persona").agg(F.count(F.lit(1)).alias("n"))
    labelled = _with_person(per_person, personas, ("genero", "familiares"), hot).select(
        gender_label("genero").alias("genero"),
        family_label("familiares").alias("Familia"),
        "n",
    )
    return labelled.groupBy("genero", "Familia").agg(F.sum("n").cast("bigint").alias("filas"))


def vehicles_per_owner(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Per owner with matches: matched belonging rows and distinct matched vehicles."""
    owners = vehicles_per_key(pertenencias, vehiculos, hot or {})
    people = personas.select("id_persona")
    return owners.join(people, owners["persona"] == people["id_persona"], "left_semi").select(
        F.col("persona").alias("id_persona"), "filas", "vehiculos"
    )


def owners_per_vehicle(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Per vehicle with matches: its plate and number of distinct owners."""
    hot = hot or {}
    per_vehicle = matched_pairs(personas, pertenencias, vehiculos, hot).groupBy("vehiculo").agg(
        F.count(F.lit(1)).alias("duenos")
    )
    return per_vehicle.join(
        vehiculos.select("n_serie", "matricula"), per_vehicle["vehiculo"] == F.col("n_serie"), "inner"
    ).select("n_serie", "matricula", "duenos")


def distinct_owners_approx(
    personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None,
    rsd: float = DISTINCT_OWNERS_RSD,
) -> DataFrame:
    """Per raw vehicle kind among matches (NULL a kind of its own): estimated distinct owners.

    HyperLogLog++ sketches are built within each task and merged, so the estimate needs no shuffle
    of owner ids by kind; the few kinds are the only groups.
    """
    hot = hot or {}
    pairs = matched_pairs(personas, pertenencias, vehiculos, hot)
    kinds = vehiculos.select("n_serie", "tipo_vehiculo")
    with_kind = balanced_join(pairs, kinds, "vehiculo", "n_serie", hot=hot.get("vehiculo"))
    return with_kind.groupBy("tipo_vehiculo").agg(
        F.approx_count_distinct("persona", rsd).cast("double").alias("personas_aprox")
    )


_MATCHES = """
FROM pertenencias b
JOIN personas p ON p.id_persona = b.persona
JOIN vehiculos v ON v.n_serie = b.vehiculo
"""

_GENDER_SQL = "CASE WHEN p.genero = 'M' THEN 'Hombre' WHEN p.genero = 'F' THEN 'Mujer' ELSE 'Otro Genero' END"

OWNERSHIP_LABEL_COUNTS_SQL = f"""
SELECT {_GENDER_SQL} AS Genero,
       CASE WHEN b.casa = 1 THEN CASE WHEN b.ordenador = 1 THEN 'Con Casa y Ordenador'
                                      WHEN b.ordenador = 0 THEN 'Con casa y Sin Ordenador' END
            WHEN b.casa = 0 THEN CASE WHEN b.ordenador = 1 THEN 'Sin Casa Pero Con Ordenador'
                                      ELSE 'Sin Casa Ni Ordenador' END
       END AS DomicilioPropio,
       COUNT(*) AS filas
{_MATCHES}
GROUP BY ALL
"""

FAMILY_CLASS_COUNTS_SQL = f"""
SELECT {_GENDER_SQL} AS genero,
       CASE WHEN CAST(p.familiares['primos'] AS BIGINT) + CAST(p.familiares['hermanos'] AS BIGINT)
                 + CAST(p.familiares['sobrinos'] AS BIGINT) > 7 THEN 'Numerosa' ELSE 'No Numerosa' END AS Familia,
       COUNT(*) AS filas
{_MATCHES}
GROUP BY ALL
"""

VEHICLES_PER_OWNER_SQL = f"""
SELECT p.id_persona, COUNT(*) AS filas, COUNT(DISTINCT v.n_serie) AS vehiculos
{_MATCHES}
GROUP BY p.id_persona
"""

OWNERS_PER_VEHICLE_SQL = f"""
SELECT v.n_serie, v.matricula, COUNT(DISTINCT p.id_persona) AS duenos
{_MATCHES}
GROUP BY v.n_serie, v.matricula
"""


def ownership_label_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows per gender and ownership label, for the register in ``folder``."""
    reg = Register(spark, folder)
    return ownership_label_counts(reg.personas, reg.pertenencias, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))


def family_class_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Classified rows per gender label and family class, for the register in ``folder``."""
    reg = Register(spark, folder)
    return family_class_counts(reg.personas, reg.pertenencias, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))


def vehicles_per_owner_from(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet size of every owner in the register in ``folder``."""
    reg = Register(spark, folder)
    return vehicles_per_owner(reg.personas, reg.pertenencias, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))


def owners_per_vehicle_from(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct owners of every vehicle in the register in ``folder``."""
    reg = Register(spark, folder)
    return owners_per_vehicle(reg.personas, reg.pertenencias, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))


def distinct_owners_approx_from(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct owners per vehicle kind in the register in ``folder``."""
    reg = Register(spark, folder)
    return distinct_owners_approx(reg.personas, reg.pertenencias, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))

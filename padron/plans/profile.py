"""People matched to their vehicles through the belongings bridge, and the labelled profile.

A match is one belonging row joined to every person with ``id_persona = persona`` and every vehicle
with ``n_serie = vehiculo``. NULL or unknown keys give no row and repeated belongings multiply;
nothing is deduplicated. The belongings table is the large, skewed side (one fleet owner can hold
a large share of it), so both joins go through ``balanced_join`` with the hot keys of the bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.labels import gender_label, ownership_label
from padron.operators.inspect import preview
from padron.operators.joins import ROW_ID, balanced_join, find_hot_keys, keep_row_identity
from padron.sources.register import Register

BRIDGE_KEYS = ["persona", "vehiculo"]


def bridge_hot_keys(pertenencias: DataFrame) -> dict:
    """Hot person and vehicle keys of the belongings bridge."""
    return find_hot_keys(pertenencias, BRIDGE_KEYS)


def matches(
    personas: DataFrame,
    pertenencias: DataFrame,
    vehiculos: DataFrame,
    hot: dict | None = None,
    person_columns: tuple[str, ...] = ("id_persona", "nombre", "genero", "edad", "altura", "peso", "familiares"),
    vehicle_columns: tuple[str, ...] = ("n_serie", "tipo_vehiculo", "matricula", "combustible"),
    belonging_columns: tuple[str, ...] = ("persona", "vehiculo", "casa", "ordenador"),
) -> DataFrame:
    """Belongings inner-joined to their person and vehicle, keeping the listed columns of each.

    People come last: their names and maps are the widest columns, so belongings are not shuffled with
    them, and a person's rows stay together, which compresses well where they are written.
    """
    hot = hot or {}
    bridge = pertenencias.select(*keep_row_identity(pertenencias, *belonging_columns))
    people = personas.select(*person_columns)
    vehicles = vehiculos.select(*vehicle_columns)
    joined = balanced_join(bridge, vehicles, "vehiculo", "n_serie", hot=hot.get("vehiculo"))
    return balanced_join(joined, people, "persona", "id_persona", hot=hot.get("persona"))


def matched_pairs(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Distinct (persona, vehiculo) pairs that have at least one match.

    Repeats are collapsed first (within each task, then once per pair), so the joins that check the
    person and vehicle exist only see distinct pairs.
    """
    hot = hot or {}
    pairs = (
        pertenencias.select("persona", "vehiculo")
        .where(F.col("persona").isNotNull() & F.col("vehiculo").isNotNull())
        .dropDuplicates()
    )
    pairs = balanced_join(
        pairs, vehiculos.select("n_serie"), "vehiculo", "n_serie", how="left_semi", hot=hot.get("vehiculo")
    )
    return balanced_join(
        pairs, personas.select("id_persona"), "persona", "id_persona", how="left_semi", hot=hot.get("persona")
    )


def joined_people_vehicles(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """The twelve-column match: person, both flags and the vehicle's kind, plate and fuel."""
    m = matches(personas, pertenencias, vehiculos, hot)
    return m.select(
        F.col("id_persona").alias("id_Persona"),
        "nombre", "genero", "edad", "altura", "peso", "familiares", "casa", "ordenador",
        F.col("tipo_vehiculo").alias("tipo_Vehiculo"),
        "matricula", "combustible",
    )


def label_profile(joined: DataFrame) -> DataFrame:
    """The six-column profile of matched rows: name, relatives, vehicle kind, house flag and labels."""
    return joined.select(
        "nombre",
        "familiares",
        F.col("tipo_vehiculo").alias("tipo_vehiculo"),
        "casa",
        gender_label("genero").alias("Genero"),
        ownership_label("casa", "ordenador").alias("DomicilioPropio"),
    )


def ownership_profile(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """One labelled row per match: gender label and house/computer ownership label."""
    m = matches(
        personas, pertenencias, vehiculos, hot,
        person_columns=("id_persona", "nombre", "genero", "familiares"),
        vehicle_columns=("n_serie", "tipo_vehiculo"),
    )
    return label_profile(m)


def ownership_profile_preview(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """The first profile rows by person and vehicle. Rows that tie in the whole order are equal."""
    m = matches(personas, pertenencias, vehiculos, hot)
    first = preview(m, ["id_persona", "n_serie", "casa", "ordenador"])
    return label_profile(first)


def ownership_profile_with_address(
    personas: DataFrame,
    pertenencias: DataFrame,
    vehiculos: DataFrame,
    domicilios: DataFrame,
    hot: dict | None = None,
    address_hot: dict | None = None,
) -> DataFrame:
    """The profile with the owner's province and town: one row per match and address of its owner.

    Addresses are attached to people before the bridge is joined, so the large bridge is shuffled
    once on the person key, and last, so it is not shuffled with names and places; owners without an
    address give no row. ``hot`` holds the bridge's hot keys and ``address_hot`` the address file's.
    """
    hot = hot or {}
    addresses = domicilios.select(
        F.col("persona").alias("dom_persona"), *keep_row_identity(domicilios, "provincia", "ciudad")
    )
    people = balanced_join(
        addresses, personas.select("id_persona", "nombre", "genero"), "dom_persona", "id_persona",
        hot=(address_hot or {}).get("persona"),
    ).drop("dom_persona", ROW_ID)
    bridge = pertenencias.select(*keep_row_identity(pertenencias, "persona", "vehiculo", "casa", "ordenador"))
    joined = balanced_join(
        bridge, vehiculos.select("n_serie", "tipo_vehiculo"), "vehiculo", "n_serie", hot=hot.get("vehiculo")
    )
    joined = balanced_join(joined, people, "persona", "id_persona", hot=hot.get("persona"))
    return joined.select(
        "id_persona", "nombre", "tipo_vehiculo", "provincia", "ciudad",
        gender_label("genero").alias("Genero"),
        ownership_label("casa", "ordenador").alias("DomicilioPropio"),
    )


# SQL stating each profile job's result over the register's tables (DuckDB and Spark SQL alike).
OWNERSHIP_PROFILE_SQL = """
SELECT p.nombre, p.familiares, v.tipo_vehiculo, b.casa,
       CASE WHEN p.genero = 'M' THEN 'Hombre' WHEN p.genero = 'F' THEN 'Mujer'
            ELSE 'Otro Genero' END AS Genero,
       CASE WHEN b.casa = 1 THEN CASE WHEN b.ordenador = 1 THEN 'Con Casa y Ordenador'
                                      WHEN b.ordenador = 0 THEN 'Con casa y Sin Ordenador' END
            WHEN b.casa = 0 THEN CASE WHEN b.ordenador = 1 THEN 'Sin Casa Pero Con Ordenador'
                                      ELSE 'Sin Casa Ni Ordenador' END
       END AS DomicilioPropio
FROM pertenencias b
JOIN personas p ON p.id_persona = b.persona
JOIN vehiculos v ON v.n_serie = b.vehiculo
"""

OWNERSHIP_PROFILE_PREVIEW_SQL = OWNERSHIP_PROFILE_SQL + "ORDER BY id_persona, n_serie, b.casa NULLS FIRST, b.ordenador NULLS FIRST LIMIT 20"

JOINED_PEOPLE_VEHICLES_SQL = """
SELECT p.id_persona AS id_Persona, p.nombre, p.genero, p.edad, p.altura, p.peso, p.familiares,
       b.casa, b.ordenador, v.tipo_vehiculo AS tipo_Vehiculo, v.matricula, v.combustible
FROM pertenencias b
JOIN personas p ON p.id_persona = b.persona
JOIN vehiculos v ON v.n_serie = b.vehiculo
"""

OWNERSHIP_PROFILE_WITH_ADDRESS_SQL = """
SELECT p.id_persona, p.nombre, v.tipo_vehiculo, d.provincia, d.ciudad,
       CASE WHEN p.genero = 'M' THEN 'Hombre' WHEN p.genero = 'F' THEN 'Mujer'
            ELSE 'Otro Genero' END AS Genero,
       CASE WHEN b.casa = 1 THEN CASE WHEN b.ordenador = 1 THEN 'Con Casa y Ordenador'
                                      WHEN b.ordenador = 0 THEN 'Con casa y Sin Ordenador' END
            WHEN b.casa = 0 THEN CASE WHEN b.ordenador = 1 THEN 'Sin Casa Pero Con Ordenador'
                                      ELSE 'Sin Casa Ni Ordenador' END
       END AS DomicilioPropio
FROM pertenencias b
JOIN personas p ON p.id_persona = b.persona
JOIN vehiculos v ON v.n_serie = b.vehiculo
JOIN domicilios d ON d.persona = p.id_persona
"""


def ownership_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled ownership profile of the register in ``folder``."""
    reg = Register(spark, folder)
    bridge = reg.pertenencias
    return ownership_profile(reg.personas, bridge, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))


def ownership_profile_preview_from(spark: SparkSession, folder: str) -> DataFrame:
    """The first profile rows of the register in ``folder``."""
    reg = Register(spark, folder)
    return ownership_profile_preview(reg.personas, reg.pertenencias, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))


def joined_people_vehicles_from(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve-column match of the register in ``folder``."""
    reg = Register(spark, folder)
    bridge = reg.pertenencias
    return joined_people_vehicles(reg.personas, bridge, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))


def ownership_profile_with_address_from(spark: SparkSession, folder: str) -> DataFrame:
    """The profile with the owner's province and town, for the register in ``folder``."""
    reg = Register(spark, folder)
    bridge = reg.pertenencias
    domicilios = reg.domicilios
    return ownership_profile_with_address(
        reg.personas, bridge, reg.vehiculos, domicilios, bridge_hot_keys(reg.pertenencias_raw),
        find_hot_keys(domicilios, ["persona"]),
    )

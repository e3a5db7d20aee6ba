"""Per-table labelling and lookups: gender and ownership labels, the postcode numeric test,
addresses of people, a literal code table, and owners of electric vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.labels import fold_text, gender_label, is_numeric, ownership_label
from padron.operators.joins import balanced_join, find_hot_keys, keep_row_identity
from padron.plans.profile import bridge_hot_keys
from padron.sources.literal import literal_table
from padron.sources.register import Register

# The literal gender code table: code and label.
GENDER_CODES = [("M", "Hombre"), ("F", "Mujer")]

# Fuel term that marks an electric vehicle, compared after folding case, spaces and accent encoding.
ELECTRIC_FUEL = "el\u00e9ctrico"


def people_gender_labels(personas: DataFrame) -> DataFrame:
    """Every person with the label of their gender code."""
    return personas.select("id_persona", gender_label("genero").alias("Genero"))


def belonging_ownership_labels(pertenencias: DataFrame) -> DataFrame:
    """Every belonging row, repeats kept, with its house/computer ownership label."""
    return pertenencias.select(
        "persona", "vehiculo", "casa", "ordenador", "registrado",
        ownership_label("casa", "ordenador").alias("DomicilioPropio"),
    )


def postcode_numeric_check(domicilios: DataFrame) -> DataFrame:
    """Each distinct postcode value, NULL included once, with whether it is a number."""
    return domicilios.select("c_postal").distinct().select("c_postal", is_numeric("c_postal").alias("es_numerico"))


def person_addresses(personas: DataFrame, domicilios: DataFrame, hot: dict | None = None) -> DataFrame:
    """People joined to each of their address rows; people without an address give no row.

    ``hot`` holds the address file's hot person keys.
    """
    people = personas.select("id_persona", "nombre")
    addresses = domicilios.select(
        *keep_row_identity(domicilios, "persona", "pais", "provincia", "ciudad", "c_postal", "puerta")
    )
    joined = balanced_join(addresses, people, "persona", "id_persona", hot=(hot or {}).get("persona"))
    return joined.select(
        "id_persona", "nombre", "pais", "provincia", "ciudad", "c_postal", "puerta"
    )


def gender_literal_lookup(personas: DataFrame) -> DataFrame:
    """People whose gender code is exactly a code of the literal table, with its label."""
    codes = literal_table(personas.sparkSession, GENDER_CODES, "codigo STRING, genero_label STRING")
    # Two literal rows: a broadcast of a fixed, tiny table.
    return personas.join(F.broadcast(codes), personas["genero"] == codes["codigo"], "inner").select(
        "id_persona", "nombre", "genero_label"
    )


def electric_vehicle_owners(
    personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None
) -> DataFrame:
    """Distinct (person, vehicle) matches whose vehicle runs on electricity.

    The fuel text is folded (trimmed, accents composed, lower-cased) before the comparison, and
    vehicles are filtered before the join so only belongings of electric vehicles go on.
    """
    hot = hot or {}
    electric = vehiculos.where(fold_text("combustible") == ELECTRIC_FUEL).select("n_serie", "matricula")
    bridge = pertenencias.select(*keep_row_identity(pertenencias, "persona", "vehiculo"))
    joined = balanced_join(bridge, electric, "vehiculo", "n_serie", hot=hot.get("vehiculo"))
    people = personas.select("id_persona", "nombre")
    joined = balanced_join(joined, people, "persona", "id_persona", hot=hot.get("persona"))
    # Repeated belongings of a pair collapse to one row; duplicates are dropped within each task first.
    joined = joined.dropDuplicates(["id_persona", "n_serie"])
    return joined.select("id_persona", "nombre", "n_serie", "matricula")


PEOPLE_GENDER_LABELS_SQL = """
SELECT id_persona,
       CASE WHEN genero = 'M' THEN 'Hombre' WHEN genero = 'F' THEN 'Mujer' ELSE 'Otro Genero' END AS Genero
FROM personas
"""

BELONGING_OWNERSHIP_LABELS_SQL = """
SELECT persona, vehiculo, casa, ordenador, registrado,
       CASE WHEN casa = 1 THEN CASE WHEN ordenador = 1 THEN 'Con Casa y Ordenador'
                                    WHEN ordenador = 0 THEN 'Con casa y Sin Ordenador' END
            WHEN casa = 0 THEN CASE WHEN ordenador = 1 THEN 'Sin Casa Pero Con Ordenador'
                                    ELSE 'Sin Casa Ni Ordenador' END
       END AS DomicilioPropio
FROM pertenencias
"""

POSTCODE_NUMERIC_CHECK_SQL = """
SELECT c_postal,
       COALESCE(regexp_full_match(trim(c_postal, ' '),
                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS es_numerico
FROM (SELECT DISTINCT c_postal FROM domicilios)
"""

PERSON_ADDRESSES_SQL = """
SELECT p.id_persona, p.nombre, d.pais, d.provincia, d.ciudad, d.c_postal, d.puerta
FROM personas p JOIN domicilios d ON d.persona = p.id_persona
"""

GENDER_LITERAL_LOOKUP_SQL = """
SELECT p.id_persona, p.nombre, c.genero_label
FROM personas p
JOIN (VALUES ('M', 'Hombre'), ('F', 'Mujer')) AS c(codigo, genero_label) ON p.genero = c.codigo
"""

ELECTRIC_VEHICLE_OWNERS_SQL = """
SELECT DISTINCT p.id_persona, p.nombre, v.n_serie, v.matricula
FROM pertenencias b
JOIN personas p ON p.id_persona = b.persona
JOIN vehiculos v ON v.n_serie = b.vehiculo
WHERE lower(nfc_normalize(trim(v.combustible, ' '))) = 'eléctrico'
"""


def people_gender_labels_from(spark: SparkSession, folder: str) -> DataFrame:
    """Gender label of every person in the register in ``folder``."""
    return people_gender_labels(Register(spark, folder).personas)


def belonging_ownership_labels_from(spark: SparkSession, folder: str) -> DataFrame:
    """Ownership label of every belonging in the register in ``folder``."""
    return belonging_ownership_labels(Register(spark, folder).pertenencias)


def postcode_numeric_check_from(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric test of every distinct postcode in the register in ``folder``."""
    return postcode_numeric_check(Register(spark, folder).domicilios)


def person_addresses_from(spark: SparkSession, folder: str) -> DataFrame:
    """People with their addresses, for the register in ``folder``."""
    reg = Register(spark, folder)
    domicilios = reg.domicilios
    return person_addresses(reg.personas, domicilios, find_hot_keys(domicilios, ["persona"]))


def gender_literal_lookup_from(spark: SparkSession, folder: str) -> DataFrame:
    """People joined to the literal gender code table, for the register in ``folder``."""
    return gender_literal_lookup(Register(spark, folder).personas)


def electric_vehicle_owners_from(spark: SparkSession, folder: str) -> DataFrame:
    """Owners of electric vehicles in the register in ``folder``."""
    reg = Register(spark, folder)
    bridge = reg.pertenencias
    return electric_vehicle_owners(reg.personas, bridge, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))

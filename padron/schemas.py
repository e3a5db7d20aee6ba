"""Record types of the register.

Ids and serials are 64-bit; counts and measures 32-bit; the two ownership flags are TINYINT because
values other than 0 and 1 (for example 2) occur and must stay visible. Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

RELATIVES = T.MapType(T.StringType(), T.IntegerType(), True)

PERSONAS = T.StructType(
    [
        T.StructField("id_persona", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("altura", T.IntegerType()),
        T.StructField("peso", T.IntegerType()),
        T.StructField("familiares", RELATIVES),
    ]
)

# The personas source file carries no relatives map.
PERSONAS_FILE = T.StructType(PERSONAS.fields[:6])

VEHICULOS = T.StructType(
    [
        T.StructField("n_serie", T.LongType()),
        T.StructField("tipo_vehiculo", T.StringType()),
        T.StructField("n_ruedas", T.IntegerType()),
        T.StructField("matricula", T.StringType()),
        T.StructField("combustible", T.StringType()),
    ]
)

PERTENENCIAS_FILE = T.StructType(
    [
        T.StructField("persona", T.LongType()),
        T.StructField("vehiculo", T.LongType()),
        T.StructField("casa", T.ByteType()),
        T.StructField("ordenador", T.ByteType()),
    ]
)

PERTENENCIAS = T.StructType(
    PERTENENCIAS_FILE.fields + [T.StructField("registrado", T.TimestampType())]
)

DOMICILIOS = T.StructType(
    [
        T.StructField("persona", T.LongType()),
        T.StructField("pais", T.StringType()),
        T.StructField("provincia", T.StringType()),
        T.StructField("ciudad", T.StringType()),
        T.StructField("c_postal", T.StringType()),
        T.StructField("puerta", T.StringType()),
    ]
)

FAMILIAS = T.StructType(
    [
        T.StructField("persona", T.LongType()),
        T.StructField("primos", T.IntegerType()),
        T.StructField("hermanos", T.IntegerType()),
        T.StructField("sobrinos", T.IntegerType()),
    ]
)

# Layout of each source file, by the ``origen`` name used in the raw-lines table.
SOURCE_FILES = {
    "personas": PERSONAS_FILE,
    "vehiculos": VEHICULOS,
    "pertenencias": PERTENENCIAS_FILE,
    "domicilios": DOMICILIOS,
    "familias": FAMILIAS,
}

# The people table as stored after the ownership export: the join output with the computer flag
# replaced by the ownership label, gender decoded to its label and the house flag kept as text.
STORED_PERSONAS = T.StructType(
    [
        T.StructField("id_Persona", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("altura", T.IntegerType()),
        T.StructField("peso", T.IntegerType()),
        T.StructField("familiares", RELATIVES),
        T.StructField("casa", T.StringType()),
        T.StructField("tipo_vehiculo", T.StringType()),
        T.StructField("matricula", T.StringType()),
        T.StructField("combustible", T.StringType()),
        T.StructField("domicilioPropio", T.StringType()),
    ]
)

# The family classification of the stored rows.
CLASSIFIED_PERSONAS = T.StructType(
    [
        T.StructField("id_Persona", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("casa", T.StringType()),
        T.StructField("tipo_Vehiculo", T.StringType()),
        T.StructField("matricula", T.StringType()),
        T.StructField("familiares", RELATIVES),
        T.StructField("Familia", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` for CREATE TABLE, identifiers quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)

"""Jobs over stored catalog tables: the people table loaded from the ownership export, its family
refresh, queries over it, and batch loads and column changes of a stored vehicle table.

Each job function of (spark, folder) works in a namespace and work folder of its own, so runs do
not see each other's tables; the library functions it calls take the names and paths explicitly.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.labels import family_label, gender_label, ownership_label, relative_count
from padron.operators import catalog
from padron.plans.profile import bridge_hot_keys, matches
from padron.schemas import CLASSIFIED_PERSONAS, STORED_PERSONAS, VEHICULOS
from padron.session import unique_name, work_path
from padron.sources.register import Register
from padron.sources.text import write_text

PEOPLE_TABLE = "personas"
VEHICLE_TABLE = "vehiculos"


def stored_rows(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """The twelve stored columns of every match: gender and ownership as labels, the house flag as text."""
    m = matches(personas, pertenencias, vehiculos, hot)
    return m.select(
        F.col("id_persona").alias("id_Persona"),
        "nombre",
        gender_label("genero").alias("genero"),
        "edad", "altura", "peso", "familiares",
        F.col("casa").cast("string").alias("casa"),
        "tipo_vehiculo", "matricula", "combustible",
        ownership_label("casa", "ordenador").alias("domicilioPropio"),
    )


def load_people_table(spark: SparkSession, rows: DataFrame, database: str, export_path: str, table: str = PEOPLE_TABLE) -> DataFrame:
    """Export the stored rows as text and load them into ``database.table``, replacing it."""
    return catalog.export_and_reload(spark, rows, database, f"{database}.{table}", STORED_PERSONAS, export_path)


def gate_passes(stored: DataFrame) -> bool:
    """True when some stored row has a cousin count (key 'primos' present with a value)."""
    return catalog.exists(stored, relative_count("familiares", "primos").isNotNull())


def classify_families(stored: DataFrame) -> DataFrame:
    """Stored rows with the family class, eight stored columns kept; no row is filtered."""
    return stored.select(
        "id_Persona", "nombre", "genero", "edad", "casa",
        F.col("tipo_vehiculo").alias("tipo_Vehiculo"),
        "matricula", "familiares",
        family_label("familiares").alias("Familia"),
    )


def refresh_families(spark: SparkSession, database: str, export_path: str, table: str = PEOPLE_TABLE) -> bool:
    """If the gate passes: classify the stored rows, export them as text, reload the table from
    that export and drop the relatives map. Returns whether the gate passed.

    Every step replaces its output, so a rerun after a stop at any step ends with the same table.
    """
    name = f"{database}.{table}"
    catalog.recover(spark, name)
    stored = spark.table(name)
    if "familiares" not in [c.lower() for c in stored.columns]:
        # A previous run got as far as dropping the map: the refresh is done.
        return True
    if not gate_passes(stored):
        return False
    catalog.export_and_reload(spark, classify_families(stored), database, name, CLASSIFIED_PERSONAS, export_path)
    catalog.drop_column(spark, name, "familiares")
    return True


def query_people(spark: SparkSession, table: str) -> DataFrame:
    """People over 64 in the stored table, with their family class as a trailing column."""
    family_case = family_label("familiares").alias("Familia")
    return catalog.select_query(spark, table, ["id_Persona", "nombre", "edad"], "edad > 64", family_case)


# --- jobs of (spark, folder) -------------------------------------------------------------------


def _people_table(spark: SparkSession, folder: str) -> tuple[str, str]:
    reg = Register(spark, folder)
    bridge = reg.pertenencias
    rows = stored_rows(reg.personas, bridge, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))
    database = unique_name("padron")
    load_people_table(spark, rows, database, work_path(spark, "personas-export"))
    return database, f"{database}.{PEOPLE_TABLE}"


def personas_table_load_from(spark: SparkSession, folder: str) -> DataFrame:
    """Stored people table loaded from the ownership export of the register in ``folder``."""
    _, table = _people_table(spark, folder)
    return spark.table(table)


def refresh_gate_from(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the stored people table of the register in ``folder`` allows the family refresh."""
    _, table = _people_table(spark, folder)
    return spark.createDataFrame([(gate_passes(spark.table(table)),)], "passes BOOLEAN")


def family_classification_from(spark: SparkSession, folder: str) -> DataFrame:
    """Family class of every stored row, read back from the stored people table."""
    _, table = _people_table(spark, folder)
    return classify_families(spark.table(table))


def family_refresh_from(spark: SparkSession, folder: str) -> DataFrame:
    """The whole refresh: load the people table, then classify, export, reload and drop the map."""
    database, table = _people_table(spark, folder)
    refresh_families(spark, database, work_path(spark, "clasificacion-export"))
    return spark.table(table)


def stored_table_query_from(spark: SparkSession, folder: str) -> DataFrame:
    """People over 64 with their family class, from the stored people table."""
    _, table = _people_table(spark, folder)
    return query_people(spark, table)


def retype_column_from(spark: SparkSession, folder: str) -> DataFrame:
    """The stored people table with the house flag changed from text to TINYINT."""
    _, table = _people_table(spark, folder)
    catalog.retype_column(spark, table, "casa", "TINYINT")
    return spark.table(table)


def _vehicle_table(spark: SparkSession, folder: str) -> str:
    vehiculos = Register(spark, folder).vehiculos.select(*[f.name for f in VEHICULOS.fields])
    database = unique_name("padron")
    catalog.create_database(spark, database)
    table = f"{database}.{VEHICLE_TABLE}"
    catalog.replace_content(spark, table, vehiculos)
    return table


def add_column_from(spark: SparkSession, folder: str) -> DataFrame:
    """The stored vehicle table with a new text column ``color``, NULL in every row."""
    table = _vehicle_table(spark, folder)
    catalog.add_column(spark, table, "color", "STRING")
    return spark.table(table)


def rename_column_from(spark: SparkSession, folder: str) -> DataFrame:
    """The stored vehicle table with ``matricula`` renamed to ``placa``."""
    table = _vehicle_table(spark, folder)
    catalog.rename_column(spark, table, "matricula", "placa")
    return spark.table(table)


def table_rewrite_recovery_from(spark: SparkSession, folder: str) -> DataFrame:
    """The stored vehicle table after a failed strict change of plates to INT: still the original."""
    table = _vehicle_table(spark, folder)
    try:
        catalog.retype_column(spark, table, "matricula", "INT")
    except PySparkException as error:
        if "cannot convert matricula value" not in str(error):
            raise
        return spark.table(table)
    raise RuntimeError("plates converted to INT: the strict conversion should have failed")


def append_text_batch(spark: SparkSession, table: str, batch: DataFrame, export_path: str) -> None:
    """Export one batch as text and append it to an existing stored table."""
    write_text(batch, export_path)
    catalog.load_text(spark, table, export_path)


def replace_from_text_batch(
    spark: SparkSession, database: str, table: str, batch: DataFrame, export_path: str
) -> None:
    """Export one batch as text and make it the whole content of ``table`` (drop, create, load)."""
    write_text(batch, export_path)
    catalog.reload_table(spark, database, table, batch.schema, export_path)


_STORED_SELECT = """
SELECT p.id_persona AS id_Persona, p.nombre,
       CASE WHEN p.genero = 'M' THEN 'Hombre' WHEN p.genero = 'F' THEN 'Mujer' ELSE 'Otro Genero' END AS genero,
       p.edad, p.altura, p.peso, p.familiares, CAST(b.casa AS VARCHAR) AS casa,
       v.tipo_vehiculo, v.matricula, v.combustible,
       CASE WHEN b.casa = 1 THEN CASE WHEN b.ordenador = 1 THEN 'Con Casa y Ordenador'
                                      WHEN b.ordenador = 0 THEN 'Con casa y Sin Ordenador' END
            WHEN b.casa = 0 THEN CASE WHEN b.ordenador = 1 THEN 'Sin Casa Pero Con Ordenador'
                                      ELSE 'Sin Casa Ni Ordenador' END
       END AS domicilioPropio
FROM pertenencias b
JOIN personas p ON p.id_persona = b.persona
JOIN vehiculos v ON v.n_serie = b.vehiculo
"""

_FAMILY_SQL = (
    "CASE WHEN CAST(familiares['primos'] AS BIGINT) + CAST(familiares['hermanos'] AS BIGINT)"
    " + CAST(familiares['sobrinos'] AS BIGINT) > 7 THEN 'Numerosa' ELSE 'No Numerosa' END"
)

# SQL stating the stored-table jobs' results over the register's tables.
PERSONAS_TABLE_LOAD_SQL = _STORED_SELECT

REFRESH_GATE_SQL = f"""
SELECT EXISTS (SELECT 1 FROM ({_STORED_SELECT}) s WHERE s.familiares['primos'] IS NOT NULL) AS passes
"""

FAMILY_CLASSIFICATION_SQL = f"""
SELECT id_Persona, nombre, genero, edad, casa, tipo_vehiculo AS tipo_Vehiculo, matricula, familiares,
       {_FAMILY_SQL} AS Familia
FROM ({_STORED_SELECT}) s
"""

FAMILY_REFRESH_SQL = f"""
SELECT id_Persona, nombre, genero, edad, casa, tipo_vehiculo AS tipo_Vehiculo, matricula,
       {_FAMILY_SQL} AS Familia
FROM ({_STORED_SELECT}) s
"""

STORED_TABLE_QUERY_SQL = f"""
SELECT id_Persona, nombre, edad, {_FAMILY_SQL} AS Familia
FROM ({_STORED_SELECT}) s
WHERE edad > 64
"""

RETYPE_COLUMN_SQL = f"""
SELECT id_Persona, nombre, genero, edad, altura, peso, familiares, CAST(casa AS TINYINT) AS casa,
       tipo_vehiculo, matricula, combustible, domicilioPropio
FROM ({_STORED_SELECT}) s
"""

ADD_COLUMN_SQL = """
SELECT n_serie, tipo_vehiculo, n_ruedas, matricula, combustible, CAST(NULL AS VARCHAR) AS color
FROM vehiculos
"""

RENAME_COLUMN_SQL = """
SELECT n_serie, tipo_vehiculo, n_ruedas, matricula AS placa, combustible FROM vehiculos
"""

TABLE_REWRITE_RECOVERY_SQL = """
SELECT n_serie, tipo_vehiculo, n_ruedas, matricula, combustible FROM vehiculos
"""

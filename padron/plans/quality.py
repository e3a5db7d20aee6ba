"""Data-quality checks of the belongings bridge: orphans, repeated deliveries and conflicting flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.labels import fold_text
from padron.operators.joins import balanced_join, find_hot_keys, in_bounded_tasks, keep_row_identity
from padron.plans.profile import bridge_hot_keys
from padron.session import work_path
from padron.sources.register import Register

BELONGING_COLUMNS = ["persona", "vehiculo", "casa", "ordenador", "registrado"]

# Why a belonging is quarantined: its person side, its vehicle side, or both fail to match.
ORPHAN_PERSON = "persona"
ORPHAN_VEHICLE = "vehiculo"
ORPHAN_BOTH = "ambos"


def orphan_reason(pertenencias: DataFrame, personas: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Every belonging with ``motivo``: why it matches no person or vehicle, NULL when both match.

    The person and vehicle ids are unique, so each left join keeps one row per belonging; NULL keys
    never match and so count as unknown.
    """
    hot = hot or {}
    people = personas.select(F.col("id_persona").alias("_pk"), F.lit(True).alias("_has_person"))
    vehicles = vehiculos.select(F.col("n_serie").alias("_vk"), F.lit(True).alias("_has_vehicle"))
    rows = pertenencias.select(*keep_row_identity(pertenencias, *BELONGING_COLUMNS))
    rows = balanced_join(rows, people, "persona", "_pk", how="left", hot=hot.get("persona"))
    rows = balanced_join(rows, vehicles, "vehiculo", "_vk", how="left", hot=hot.get("vehiculo"))
    no_person = F.col("_has_person").isNull()
    no_vehicle = F.col("_has_vehicle").isNull()
    motivo = (
        F.when(no_person & no_vehicle, ORPHAN_BOTH)
        .when(no_person, ORPHAN_PERSON)
        .when(no_vehicle, ORPHAN_VEHICLE)
    )
    return rows.select(*BELONGING_COLUMNS, motivo.alias("motivo"))


def belongings_orphans(pertenencias: DataFrame, personas: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Belongings, repeats kept, whose person or vehicle key is NULL or unknown, with the reason."""
    return orphan_reason(pertenencias, personas, vehiculos, hot).where(F.col("motivo").isNotNull())


def write_quarantine(judged: DataFrame, folder: str) -> tuple[str, str]:
    """Write judged belongings in one pass, matched rows and quarantined rows in separate folders.

    Returns the (matched, quarantined) folder paths; a side with no rows has no folder.
    """
    state = F.when(F.col("motivo").isNull(), "matched").otherwise("quarantined")
    judged.withColumn("estado", state).write.mode("overwrite").partitionBy("estado").parquet(folder)
    return f"{folder}/estado=matched", f"{folder}/estado=quarantined"


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined belongings written by ``write_quarantine`` into ``folder`` (empty if none were)."""
    schema = (
        "persona BIGINT, vehiculo BIGINT, casa TINYINT, ordenador TINYINT, registrado TIMESTAMP,"
        " motivo STRING, estado STRING"
    )
    return spark.read.schema(schema).parquet(folder).where(F.col("estado") == "quarantined").drop("estado")


def duplicate_belongings(pertenencias: DataFrame) -> DataFrame:
    """Distinct belonging rows delivered more than once, NULL equal to NULL, with their count.

    Counting is combined within each task before the shuffle, so even a row repeated a huge number
    of times moves as one partial count per task.
    """
    return (
        pertenencias.groupBy(*BELONGING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") >= 2)
    )


def conflicting_belongings(pertenencias: DataFrame, hot: dict | None = None) -> DataFrame:
    """Person-vehicle pairs recorded with two or more distinct (casa, ordenador) combinations.

    A first aggregation counts rows per pair and flag combination (NULL a value of its own); a
    second one counts the combinations per pair and adds their rows.
    """

    def per_pair(rows: DataFrame, _hot: dict) -> DataFrame:
        per_flags = rows.groupBy("persona", "vehiculo", "casa", "ordenador").agg(F.count(F.lit(1)).alias("n"))
        return per_flags.groupBy("persona", "vehiculo").agg(F.count(F.lit(1)).alias("variantes"), F.sum("n").alias("filas"))

    rows = pertenencias.select("persona", "vehiculo", "casa", "ordenador").where(
        F.col("persona").isNotNull() & F.col("vehiculo").isNotNull()
    )
    pairs = in_bounded_tasks(rows, "vehiculo", (hot or {}).get("vehiculo"), pertenencias.count(), per_pair)
    return pairs.where(F.col("variantes") >= 2)


def current_belongings(pertenencias: DataFrame) -> DataFrame:
    """Per (persona, vehiculo) pair with both keys: the flags of its latest registration and how
    many rows the pair has.

    Rows can be re-sent, arrive late or carry newer flags for the same pair. The latest row has the
    greatest ``registrado`` (a NULL registration counts as oldest); among equal times the greater
    flags win, so the answer does not depend on arrival order. A maximum over a struct is combined
    within each task before the shuffle, so a pair repeated millions of times moves as one partial
    result per task.
    """
    latest = F.max(F.struct("registrado", "casa", "ordenador")).alias("ultimo")
    return (
        pertenencias.where(F.col("persona").isNotNull() & F.col("vehiculo").isNotNull())
        .groupBy("persona", "vehiculo")
        .agg(latest, F.count(F.lit(1)).alias("registros"))
        .select("persona", "vehiculo", "ultimo.registrado", "ultimo.casa", "ultimo.ordenador", "registros")
    )


def address_orphans(domicilios: DataFrame, personas: DataFrame, hot: dict | None = None) -> DataFrame:
    """Address rows, repeats kept, whose person is NULL or names nobody: the rows the address join
    drops. The person ids are unique, so an anti join keeps each address row at most once."""
    people = personas.select(F.col("id_persona").alias("_pk"))
    address_columns = ["persona", "pais", "provincia", "ciudad", "c_postal", "puerta"]
    rows = domicilios.select(*keep_row_identity(domicilios, *address_columns))
    return balanced_join(rows, people, "persona", "_pk", how="left_anti", hot=(hot or {}).get("persona")).select(*address_columns)


def plate_key(matricula: Column) -> Column:
    """A number plate without spaces or hyphens, upper-cased: '0123-bcd ' and '0123 BCD' match."""
    return F.upper(F.regexp_replace(matricula, "[ -]", ""))


def shared_plates(vehiculos: DataFrame) -> DataFrame:
    """Normalized plates held by more than one vehicle, with how many vehicles hold each."""
    keyed = vehiculos.select(plate_key(F.col("matricula")).alias("placa")).where(
        F.col("placa").isNotNull() & (F.col("placa") != "")
    )
    return keyed.groupBy("placa").agg(F.count(F.lit(1)).alias("vehiculos")).where(F.col("vehiculos") > 1)


def vehicle_kind_fuel_counts(vehiculos: DataFrame) -> DataFrame:
    """Vehicles per kind and fuel after folding case, surrounding spaces and accent encoding, so
    spelling variants of one value count together; NULL stays a group of its own."""
    return (
        vehiculos.select(fold_text("tipo_vehiculo").alias("tipo"), fold_text("combustible").alias("combustible"))
        .groupBy("tipo", "combustible")
        .agg(F.count(F.lit(1)).alias("vehiculos"))
    )


BELONGINGS_ORPHANS_SQL = """
SELECT b.persona, b.vehiculo, b.casa, b.ordenador, b.registrado,
       CASE WHEN p.id_persona IS NULL AND v.n_serie IS NULL THEN 'ambos'
            WHEN p.id_persona IS NULL THEN 'persona' ELSE 'vehiculo' END AS motivo
FROM pertenencias b
LEFT JOIN personas p ON p.id_persona = b.persona
LEFT JOIN vehiculos v ON v.n_serie = b.vehiculo
WHERE p.id_persona IS NULL OR v.n_serie IS NULL
"""

DUPLICATE_BELONGINGS_SQL = """
SELECT persona, vehiculo, casa, ordenador, registrado, COUNT(*) AS veces
FROM pertenencias
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

CONFLICTING_BELONGINGS_SQL = """
SELECT persona, vehiculo, COUNT(DISTINCT (casa, ordenador)) AS variantes, COUNT(*) AS filas
FROM pertenencias
WHERE persona IS NOT NULL AND vehiculo IS NOT NULL
GROUP BY persona, vehiculo
HAVING COUNT(DISTINCT (casa, ordenador)) >= 2
"""


CURRENT_BELONGINGS_SQL = """
SELECT persona, vehiculo, registrado, casa, ordenador, registros
FROM (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY persona, vehiculo
                            ORDER BY registrado DESC NULLS LAST, casa DESC NULLS LAST,
                                     ordenador DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY persona, vehiculo) AS registros
  FROM pertenencias
  WHERE persona IS NOT NULL AND vehiculo IS NOT NULL
)
WHERE rn = 1
"""

ADDRESS_ORPHANS_SQL = """
SELECT d.* FROM domicilios d
WHERE NOT EXISTS (SELECT 1 FROM personas p WHERE p.id_persona = d.persona)
"""

SHARED_PLATES_SQL = """
SELECT upper(regexp_replace(matricula, '[ -]', '', 'g')) AS placa, COUNT(*) AS vehiculos
FROM vehiculos
WHERE matricula IS NOT NULL AND upper(regexp_replace(matricula, '[ -]', '', 'g')) <> ''
GROUP BY 1
HAVING COUNT(*) > 1
"""

VEHICLE_KIND_FUEL_COUNTS_SQL = """
SELECT lower(nfc_normalize(trim(tipo_vehiculo, ' '))) AS tipo,
       lower(nfc_normalize(trim(combustible, ' '))) AS combustible,
       COUNT(*) AS vehiculos
FROM vehiculos
GROUP BY 1, 2
"""


def current_belongings_from(spark: SparkSession, folder: str) -> DataFrame:
    """Latest flags of every person-vehicle pair in the register in ``folder``."""
    return current_belongings(Register(spark, folder).pertenencias)


def address_orphans_from(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows of the register in ``folder`` that belong to no known person."""
    reg = Register(spark, folder)
    return address_orphans(reg.domicilios, reg.personas, find_hot_keys(reg.domicilios, ["persona"]))


def shared_plates_from(spark: SparkSession, folder: str) -> DataFrame:
    """Plates shared by several vehicles in the register in ``folder``."""
    return shared_plates(Register(spark, folder).vehiculos)


def vehicle_kind_fuel_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per folded kind and fuel in the register in ``folder``."""
    return vehicle_kind_fuel_counts(Register(spark, folder).vehiculos)


def belongings_orphans_from(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the orphan belongings of the register in ``folder`` and return the quarantine.

    Matched and quarantined rows are written apart under a new folder of this run.
    """
    reg = Register(spark, folder)
    bridge = reg.pertenencias
    judged = orphan_reason(bridge, reg.personas, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))
    out = work_path(spark, "belongings-quarantine")
    write_quarantine(judged, out)
    return read_quarantine(spark, out)


def duplicate_belongings_from(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated belonging rows of the register in ``folder``."""
    return duplicate_belongings(Register(spark, folder).pertenencias)


def conflicting_belongings_from(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with conflicting flags in the register in ``folder``."""
    bridge = Register(spark, folder).pertenencias_raw
    return conflicting_belongings(bridge, find_hot_keys(bridge, ["vehiculo"]))

"""What the register knows of each person, and what of it can be published or followed over time.

A person's house and computer flags are those of their latest belonging, whatever its vehicle. Of several
belongings at one instant the highest house flag counts, then the highest computer flag, NULL being lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.labels import family_label, gender_label, ownership_label
from padron.operators import catalog
from padron.operators.joins import balanced_join, find_hot_keys, hot_keys_of_counts
from padron.plans.export import export_and_read_back
from padron.plans.names import name_key
from padron.plans.people import BELONGING_OWNERSHIP_LABELS_SQL
from padron.session import checkpoint_root, unique_name, work_path
from padron.sources.register import Register

OVERVIEW_TABLE = "personas_resumen"

# A published combination of place, gender and decade of age is shared by at least this many people.
LEAST_PEOPLE = 10

# The greatest of these, compared in this order, is a person's latest belonging.
LATEST = ("registrado", "casa", "ordenador")


def with_province(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """``personas`` with ``provincia``, the one province of their addresses free of case, white space and
    accent encoding; NULL if they have none or several."""
    spelled = domicilios.where("persona IS NOT NULL AND provincia IS NOT NULL").select("persona", "provincia").distinct()
    keyed = spelled.select(F.col("persona").alias("_person"), name_key(F.col("provincia")).alias("_key"))
    only = F.when(F.min("_key") == F.max("_key"), F.min("_key"))
    places = keyed.groupBy("_person").agg(only.alias("provincia"))
    return personas.join(places, personas["id_persona"] == places["_person"], "left").drop("_person")


def with_latest_flags(personas: DataFrame, pertenencias: DataFrame) -> DataFrame:
    """``personas`` with ``casa``, ``ordenador`` and ``registrado`` of their latest belonging, and its label."""
    dated = pertenencias.where("persona IS NOT NULL AND registrado IS NOT NULL")
    latest = dated.groupBy(F.col("persona").alias("_person")).agg(F.max(F.struct(*LATEST)).alias("_latest"))
    joined = personas.join(latest, personas["id_persona"] == latest["_person"], "left")
    flags = [F.col(f"_latest.{c}").alias(c) for c in ("casa", "ordenador", "registrado")]
    label = ownership_label("_latest.casa", "_latest.ordenador").alias("DomicilioPropio")
    return joined.select(*personas.columns, *flags, label)


def with_vehicles(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """``personas`` with ``vehiculos``, how many different known vehicles they hold. ``hot`` has the hot
    vehicle keys of the belongings."""
    pairs = pertenencias.where("persona IS NOT NULL AND vehiculo IS NOT NULL").select("persona", "vehiculo").distinct()
    known = balanced_join(pairs, vehiculos.select("n_serie"), "vehiculo", "n_serie", how="left_semi", hot=hot)
    held = known.groupBy(F.col("persona").alias("_person")).agg(F.count("*").alias("_held"))
    joined = personas.join(held, personas["id_persona"] == held["_person"], "left")
    return joined.select(*personas.columns, F.coalesce("_held", F.lit(0)).alias("vehiculos"))


def people_overview(
    personas: DataFrame, vehiculos: DataFrame, pertenencias: DataFrame, domicilios: DataFrame, hot: dict | None = None
) -> DataFrame:
    """One row per person: labels, province, number of known vehicles and latest flags.

    The belongings and addresses are brought down to one row per person before they meet the people, so
    no join sees a person twice. What a person lacks is NULL, and their number of vehicles 0.
    """
    people = personas.select("id_persona", "nombre", gender_label("genero").alias("Genero"), family_label("familiares").alias("Familia"))
    people = with_vehicles(with_province(people, domicilios), pertenencias, vehiculos, hot)
    return with_latest_flags(people, pertenencias)


def anonymous_people(personas: DataFrame, pertenencias: DataFrame, domicilios: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """People's family and ownership labels without anything that tells who they are.

    People who share province, gender and decade of age with at least ``least`` people, themselves
    included, have ``nivel`` 1. The others are grouped again without their province; groups of ``least``
    have ``nivel`` 2, and who is left is withheld. NULL is a province or decade of its own.
    """
    age = F.col("edad").cast("bigint")
    decade = (age - F.pmod(age, F.lit(10))).try_cast("int").alias("decada")
    people = personas.select("id_persona", gender_label("genero").alias("Genero"), decade, family_label("familiares").alias("Familia"))
    people = with_latest_flags(with_province(people, domicilios), pertenencias)
    group = ["provincia", "Genero", "decada"]
    people = people.select(*group, "Familia", "DomicilioPropio", F.to_json(F.struct(*group)).alias("_group")).checkpoint()

    sizes = people.groupBy(F.col("_group").alias("_id"), *group[1:]).agg(F.count("*").alias("_size")).checkpoint()
    small = sizes.where(F.col("_size") < least)
    # One row per gender and decade, which Spark finds small enough to broadcast once it has counted them.
    wide = small.groupBy(F.col("Genero").alias("_gender"), F.col("decada").alias("_decade")).agg(F.sum("_size").alias("_wide"))
    same = (F.col("Genero") == F.col("_gender")) & F.col("decada").eqNullSafe(F.col("_decade"))
    coarse = small.join(wide.where(F.col("_wide") >= least), same, "left_semi").select("_id", F.lit(2).alias("nivel"))
    levels = sizes.where(F.col("_size") >= least).select("_id", F.lit(1).alias("nivel")).unionByName(coarse)

    published = balanced_join(people, levels, "_group", "_id", hot=hot_keys_of_counts(sizes, "_id", "_size"))
    province = F.when(F.col("nivel") == 1, F.col("provincia")).alias("provincia")
    return published.select("nivel", province, "Genero", "decada", "Familia", "DomicilioPropio")


def ownership_trend(pertenencias: DataFrame) -> DataFrame:
    """For every month's end (UTC), how many people had each ownership label by then.

    People count from the month of their first dated belonging on. A person adds one to their new label
    in each month in which they registered something and takes one from the label before, so only these
    differences are summed up along the months. Labels that nobody has in a month give no row.
    """
    dated = pertenencias.where("persona IS NOT NULL AND registrado IS NOT NULL")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("registrado") / 86400).cast("int"))
    # At most one row per person and month from here on, however many belongings a person has.
    states = dated.groupBy("persona", F.trunc(day, "month").alias("mes")).agg(F.max(F.struct(*LATEST)).alias("latest"))
    states = states.select("persona", "mes", F.struct(ownership_label("latest.casa", "latest.ordenador").alias("DomicilioPropio")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("persona").orderBy("mes"))
    moves = states.withColumn("before", before).select("mes", F.explode(F.array(
        F.struct("now.DomicilioPropio", F.lit(1).alias("people")),
        F.struct("before.DomicilioPropio", F.when(F.col("before").isNotNull(), -1).otherwise(0).alias("people")),
    )).alias("move"))
    # A row per month and label: from here on the table is small, whatever the number of people.
    changes = moves.groupBy("mes", "move.DomicilioPropio").agg(F.sum("move.people").alias("people")).checkpoint()

    last = changes.agg(F.max("mes")).first()[0]
    along = Window.partitionBy("DomicilioPropio").orderBy("mes")
    until = F.coalesce(F.add_months(F.lead("mes").over(along), -1), F.lit(last).cast("date"))
    totals = changes.select("mes", "DomicilioPropio", F.sum("people").over(along).alias("personas"), until.alias("until"))
    months = F.explode(F.expr("sequence(mes, until, INTERVAL 1 MONTH)")).alias("mes")
    return totals.where("personas > 0").select(months, "DomicilioPropio", "personas")


OWNERSHIP_TREND_SQL = f"""
WITH labelled AS ({BELONGING_OWNERSHIP_LABELS_SQL}),
states AS (
  SELECT persona, registrado, DomicilioPropio FROM labelled
  WHERE persona IS NOT NULL AND registrado IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY persona, registrado
                             ORDER BY casa DESC NULLS LAST, ordenador DESC NULLS LAST) = 1),
months AS (
  SELECT unnest(range(date_trunc('month', min(registrado)::TIMESTAMP), max(registrado)::TIMESTAMP + INTERVAL 1 MICROSECOND,
                      INTERVAL 1 MONTH))::DATE AS mes
  FROM states),
held AS (
  SELECT persona, DomicilioPropio, registrado::TIMESTAMP AS since,
         LEAD(registrado::TIMESTAMP) OVER (PARTITION BY persona ORDER BY registrado) AS until
  FROM states)
SELECT mes, DomicilioPropio, count(*) AS personas
FROM months JOIN held ON since < mes + INTERVAL 1 MONTH AND (until IS NULL OR until >= mes + INTERVAL 1 MONTH)
GROUP BY ALL
"""


def people_overview_from(spark: SparkSession, folder: str) -> DataFrame:
    """The overview of all people of the register in ``folder``, as a stored table that replaces the last."""
    reg = Register(spark, folder)
    bridge = reg.pertenencias_raw
    hot = find_hot_keys(bridge, ["vehiculo"])["vehiculo"]
    database = unique_name("padron")
    catalog.create_database(spark, database)
    table = f"{database}.{OVERVIEW_TABLE}"
    catalog.replace_content(spark, table, people_overview(reg.personas, reg.vehiculos, bridge, reg.table("domicilios"), hot))
    return spark.table(table)


def anonymous_people_release_from(spark: SparkSession, folder: str) -> DataFrame:
    """The publishable labels of the people in ``folder``, exported as text and read back."""
    checkpoint_root(spark)
    reg = Register(spark, folder)
    published = anonymous_people(reg.personas, reg.pertenencias_raw, reg.table("domicilios"))
    return export_and_read_back(published, work_path(spark, "publicacion"))


def ownership_trend_from(spark: SparkSession, folder: str) -> DataFrame:
    """People per ownership label at every month's end, for the register in ``folder``."""
    checkpoint_root(spark)
    return ownership_trend(Register(spark, folder).pertenencias_raw)

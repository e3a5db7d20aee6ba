"""From when to when the flags of each person-vehicle pair held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.operators.joins import find_hot_keys
from padron.operators.running import running_totals
from padron.session import checkpoint_root
from padron.sources.register import Register

PAIR = ["persona", "vehiculo"]


def belongings_flag_history(pertenencias: DataFrame) -> DataFrame:
    """One row per period in which a pair's flags stayed the same; ``hasta`` is NULL for the last.

    The order and repeats of rows do not matter. Of several flags at one instant the highest count,
    NULL being lowest. A pair may hold a large share of the table, so changes are first found within each
    month; then only the first and the last change of each month are compared across months.
    """
    known = pertenencias.where("persona IS NOT NULL AND vehiculo IS NOT NULL AND registrado IS NOT NULL")
    states = known.groupBy(*PAIR, F.col("registrado").alias("desde")).agg(F.max(F.struct("casa", "ordenador")).alias("flags"))
    states = states.withColumn("mes", F.date_trunc("month", "desde"))

    month = Window.partitionBy(*PAIR, "mes").orderBy("desde")
    changes = states.withColumn("before", F.lag("flags").over(month)).where(~F.col("flags").eqNullSafe(F.col("before")))
    changes = changes.withColumn("next", F.lead("desde").over(month)).withColumn("first", F.col("before").isNull())

    # Months meet at their first and last changes. The other rows stay with their month and are complete.
    group = [*PAIR, F.when(~F.col("first") & F.col("next").isNotNull(), F.col("mes"))]
    forward = Window.partitionBy(*group).orderBy("desde")
    later = Window.partitionBy(*group).orderBy(F.desc("desde")).rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.col("first") & F.col("flags").eqNullSafe(F.lag("flags").over(forward))
    periods = changes.withColumn("goes_on", goes_on)
    # When a month starts with the flags of the one before, its next change is what ends them.
    change = F.when(F.col("goes_on"), F.col("next")).otherwise(F.col("desde"))
    hasta = F.coalesce("next", F.last(change, ignorenulls=True).over(later))
    return periods.withColumn("hasta", hasta).where(~F.col("goes_on")).select(*PAIR, "flags.casa", "flags.ordenador", "desde", "hasta")


BELONGINGS_FLAG_HISTORY_SQL = """
WITH states AS (
  SELECT persona, vehiculo, registrado, casa, ordenador FROM pertenencias
  WHERE persona IS NOT NULL AND vehiculo IS NOT NULL AND registrado IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY persona, vehiculo, registrado
                             ORDER BY casa DESC NULLS LAST, ordenador DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY persona, vehiculo ORDER BY registrado)
  QUALIFY ROW_NUMBER() OVER w = 1 OR casa IS DISTINCT FROM LAG(casa) OVER w
       OR ordenador IS DISTINCT FROM LAG(ordenador) OVER w)
SELECT persona, vehiculo, casa, ordenador, registrado AS desde,
       LEAD(registrado) OVER (PARTITION BY persona, vehiculo ORDER BY registrado) AS hasta
FROM changes
"""


def ownership_overlaps(periods: DataFrame) -> DataFrame:
    """Each period of ``belongings_flag_history`` with ``solapes``, how many other periods of its vehicle
    share an instant with it.

    These are all periods that start before it ends, less those that end by its start, and less itself.
    So starts and ends are counted in order of time, and no pair of periods is listed.
    """
    key = [*PAIR, "desde"]
    start, end = F.lit("inicio"), F.lit("final")
    points = periods.select(*key, "hasta", F.explode(F.array(start, end)).alias("punto"))
    points = points.withColumn("en", F.when(F.col("punto") == start, F.col("desde")).otherwise(F.col("hasta"))).checkpoint()
    # At one instant ends come first, as a period excludes its last instant. An open end comes last of all.
    is_start = F.col("punto") == start
    totals = {"inicios": is_start.cast("bigint"), "finales": (~is_start).cast("bigint")}
    hot = find_hot_keys(points, ["vehiculo"])["vehiculo"]
    counted = running_totals(points, "vehiculo", "en", ["punto"], sums=totals, hot=hot)
    overlaps = F.sum(F.when(is_start, -F.col("finales")).otherwise(F.col("inicios"))) - 1
    return counted.groupBy(*key).agg(F.max("hasta").alias("hasta"), overlaps.alias("solapes"))


OWNERSHIP_OVERLAPS_SQL = f"""
WITH periods AS ({BELONGINGS_FLAG_HISTORY_SQL})
SELECT p.persona, p.vehiculo, p.desde, p.hasta, count(*) - 1 AS solapes
FROM periods p JOIN periods q ON q.vehiculo = p.vehiculo
  AND q.desde < coalesce(p.hasta, TIMESTAMPTZ 'infinity') AND coalesce(q.hasta, TIMESTAMPTZ 'infinity') > p.desde
GROUP BY ALL
"""


def belongings_flag_history_from(spark: SparkSession, folder: str) -> DataFrame:
    """The periods of all belongings of the register in ``folder``."""
    return belongings_flag_history(Register(spark, folder).pertenencias_raw)


def ownership_overlaps_from(spark: SparkSession, folder: str) -> DataFrame:
    """The periods of all belongings of the register in ``folder`` with how many others they overlap."""
    checkpoint_root(spark)
    return ownership_overlaps(belongings_flag_history_from(spark, folder))

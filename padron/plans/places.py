"""Owners and vehicles per province and town."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.joins import balanced_join
from padron.plans.names import name_key
from padron.plans.profile import bridge_hot_keys, matched_pairs
from padron.sources.register import Register


def vehicles_by_place_report(
    personas: DataFrame, vehiculos: DataFrame, pertenencias: DataFrame, domicilios: DataFrame, hot: dict | None = None
) -> DataFrame:
    """Distinct owners and vehicles per town (``nivel`` 2), per province (1) and in all (0).

    Place names are compared free of case, white space and accent encoding. Owners without an address
    count under a place of NULL, those with several in each of them.
    """
    hot = hot or {}
    places = domicilios.where("persona IS NOT NULL").select(F.col("persona").alias("_owner"), "provincia", "ciudad").distinct()
    places = places.select("_owner", name_key(F.col("provincia")).alias("provincia"), name_key(F.col("ciudad")).alias("ciudad"))
    pairs = matched_pairs(personas, pertenencias, vehiculos, hot)
    placed = balanced_join(pairs, places.distinct(), "persona", "_owner", how="left", hot=hot.get("persona"))
    towns = [F.col("provincia"), F.col("ciudad")]
    report = placed.groupingSets([towns, towns[:1], []], *towns).agg(
        (2 - F.grouping("provincia") - F.grouping("ciudad")).cast("int").alias("nivel"),
        F.countDistinct("persona").alias("duenos"),
        F.countDistinct("vehiculo").alias("vehiculos"),
    )
    return report.select("nivel", "provincia", "ciudad", "duenos", "vehiculos")


def vehicles_by_place_report_from(spark: SparkSession, folder: str) -> DataFrame:
    """Owners and vehicles per place of the register in ``folder``."""
    reg = Register(spark, folder)
    return vehicles_by_place_report(
        reg.personas, reg.vehiculos, reg.pertenencias_raw, reg.table("domicilios"), bridge_hot_keys(reg.pertenencias_raw)
    )

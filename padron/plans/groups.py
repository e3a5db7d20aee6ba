"""Groups of people connected through shared vehicles, directly or through chains of co-owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.components import connected_components
from padron.operators.joins import balanced_join, hot_keys_of_counts
from padron.plans.profile import bridge_hot_keys, matched_pairs
from padron.session import checkpoint_root
from padron.sources.register import Register


def co_owner_groups(personas: DataFrame, pertenencias: DataFrame, vehiculos: DataFrame, hot: dict | None = None) -> DataFrame:
    """Per person with matches: the smallest person id of their group and the group's size.

    Each vehicle links its owners to its smallest owner, a star instead of all owner pairs, which
    connects exactly the same people. Components of those links are the groups; a person whose
    vehicles have no other owner is a group of one.
    """
    checkpoint_root(personas.sparkSession)
    hot = hot or {}
    # Stored, as the centres, the links and the owners are all taken from them.
    pairs = matched_pairs(personas, pertenencias, vehiculos, hot).checkpoint()
    centres = pairs.groupBy(F.col("vehiculo").alias("v")).agg(F.min("persona").alias("centre"))
    links = balanced_join(pairs, centres, "vehiculo", "v", hot=hot.get("vehiculo")).select(
        F.col("persona").alias("a"), F.col("centre").alias("b")
    )
    components = connected_components(links)
    owners = pairs.select("persona").distinct()
    grouped = (
        owners.join(components, owners["persona"] == components["node"], "left")
        .select(F.col("persona").alias("id_persona"), F.coalesce("root", "persona").alias("grupo"))
    )
    grouped = grouped.checkpoint()
    sizes = grouped.groupBy(F.col("grupo").alias("g")).agg(F.count(F.lit(1)).alias("tamano")).checkpoint()
    hot_groups = hot_keys_of_counts(sizes, "g", "tamano")
    return balanced_join(grouped, sizes, "grupo", "g", hot=hot_groups).select("id_persona", "grupo", "tamano")


def co_owner_groups_from(spark: SparkSession, folder: str) -> DataFrame:
    """Co-owner groups of the register in ``folder``."""
    reg = Register(spark, folder)
    bridge = reg.pertenencias
    return co_owner_groups(reg.personas, bridge, reg.vehiculos, bridge_hot_keys(reg.pertenencias_raw))

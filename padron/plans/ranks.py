"""Best-of lists: orders by value, people by belongings, parts by size and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.joins import balanced_join, hot_keys_of_counts
from padron.operators.running import running_totals
from padron.session import checkpoint_root
from padron.sources.register import Register, read_table

TOP_OWNERS = 100


def _slices(spark: SparkSession) -> dict:
    """One slice per shuffle partition of a table that is a single group."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {0: n} if n > 1 else {}


def order_value_ranks(orders: DataFrame) -> DataFrame:
    """Every order with ``puesto``, 1 plus the number of orders of a higher value; NULL without a value.

    Equal values are counted first. Their totals run over slices of the values, one per task, so the
    orders themselves are never sorted in one place.
    """
    spark = orders.sparkSession
    value = F.when(~F.isnan("o_totalprice"), F.col("o_totalprice"))
    rows = orders.select("o_orderkey", "o_totalprice", value.alias("_valor"))
    counts = rows.where("_valor IS NOT NULL").groupBy(F.lit(0).alias("_todo"), F.col("_valor").alias("valor")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("_bajo", -F.col("valor")).checkpoint()
    ranks = running_totals(counts, "_todo", "_bajo", sums={"mayores": F.col("n")}, own=False, hot=_slices(spark))
    ranks = ranks.select("valor", (F.coalesce("mayores", F.lit(0)) + 1).alias("puesto"))
    joined = balanced_join(rows, ranks, "_valor", "valor", how="left", hot=hot_keys_of_counts(counts, "valor", "n"))
    return joined.select("o_orderkey", "o_totalprice", "puesto")


ORDER_VALUE_RANKS_SQL = """
SELECT o_orderkey, o_totalprice,
       CASE WHEN o_totalprice IS NOT NULL AND NOT isnan(o_totalprice) THEN
         rank() OVER (ORDER BY CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END DESC NULLS LAST) END AS puesto
FROM orders
"""


def best_parts(parts: DataFrame) -> DataFrame:
    """Parts that no other part beats: none is as cheap and as large, and better in one of the two.

    Of each price only the largest size can stay, and only if all lower prices have smaller ones. So the
    largest size per price is compared with a running maximum over slices of the prices.
    """
    spark = parts.sparkSession
    known = parts.select("p_partkey", "p_size", "p_retailprice").where("p_size IS NOT NULL AND p_retailprice IS NOT NULL AND NOT isnan(p_retailprice)")
    largest = known.groupBy(F.lit(0).alias("_todo"), F.col("p_retailprice").alias("precio")).agg(F.max("p_size").alias("mayor")).checkpoint()
    front = running_totals(largest, "_todo", "precio", maxima={"antes": F.col("mayor")}, own=False, hot=_slices(spark))
    front = front.where("antes IS NULL OR mayor > antes").select("precio", "mayor")
    same = (F.col("p_retailprice") == F.col("precio")) & (F.col("p_size") == F.col("mayor"))
    return known.join(front, same).select("p_partkey", "p_size", "p_retailprice")


BEST_PARTS_SQL = """
WITH known AS (
  SELECT p_partkey, p_size, p_retailprice FROM part
  WHERE p_size IS NOT NULL AND p_retailprice IS NOT NULL AND NOT isnan(p_retailprice))
SELECT * FROM known p WHERE NOT EXISTS (
  SELECT 1 FROM known q WHERE q.p_retailprice <= p.p_retailprice AND q.p_size >= p.p_size
    AND (q.p_retailprice < p.p_retailprice OR q.p_size > p.p_size))
"""


def top_owners(pertenencias: DataFrame, places: int = TOP_OWNERS) -> DataFrame:
    """People in the first ``places`` by their number of belonging rows, all who tie for the last included."""
    counts = pertenencias.where("persona IS NOT NULL").groupBy("persona").agg(F.count("*").alias("filas")).checkpoint()
    # The best hold at most so many different numbers of rows, so their places fit in a small table.
    best = [r.filas for r in counts.orderBy(F.desc("filas")).limit(places).select("filas").collect()]
    first = {filas: i + 1 for i, filas in reversed(list(enumerate(best)))}
    ranks = counts.sparkSession.createDataFrame(list(first.items()), "_filas bigint, puesto bigint")
    return counts.join(F.broadcast(ranks), F.col("filas") == F.col("_filas")).select("persona", "filas", "puesto")


TOP_OWNERS_SQL = """
SELECT persona, count(*) AS filas, rank() OVER (ORDER BY count(*) DESC) AS puesto
FROM pertenencias WHERE persona IS NOT NULL GROUP BY persona QUALIFY puesto <= 100
"""


def order_value_ranks_from(spark: SparkSession, folder: str) -> DataFrame:
    """The rank by value of every order in ``folder``."""
    checkpoint_root(spark)
    return order_value_ranks(read_table(spark, folder, "orders"))


def best_parts_from(spark: SparkSession, folder: str) -> DataFrame:
    """The parts in ``folder`` that offer the most size for their price."""
    checkpoint_root(spark)
    return best_parts(read_table(spark, folder, "part"))


def top_owners_from(spark: SparkSession, folder: str) -> DataFrame:
    """The people in ``folder`` who hold the most belonging rows."""
    checkpoint_root(spark)
    return top_owners(Register(spark, folder).pertenencias_raw)

"""What users did and when: their last order before each event, and purchases that followed a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.running import last_before
from padron.sources.register import read_table


def events_with_last_order(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Every event with its user's latest order from before it, or NULLs. Of several orders at that
    instant, the one with the highest key counts."""
    placed = orders.select(F.col("o_custkey").alias("user_id"), F.col("o_orderdate").alias("ts"), "o_orderkey", "o_totalprice")
    found = last_before(events.select("event_id", "user_id", "ts", "event_type"), placed, "user_id", "ts", "orden")
    return found.select(
        "event_id", "user_id", "ts", "event_type", "orden.o_orderkey", F.col("orden.ts").alias("o_orderdate"), "orden.o_totalprice"
    )


EVENTS_WITH_LAST_ORDER_SQL = """
SELECT event_id, user_id, ts, event_type, o.o_orderkey, o.o_orderdate, o.o_totalprice
FROM events LEFT JOIN LATERAL (
  SELECT o_orderkey, o_orderdate, o_totalprice FROM orders
  WHERE o_custkey = events.user_id AND o_orderdate < events.ts
  ORDER BY o_orderdate DESC, o_orderkey DESC LIMIT 1) o ON true
"""


def event_sequences(events: DataFrame, within: str = "INTERVAL 24 HOURS") -> DataFrame:
    """Users who viewed, then clicked, then purchased ``within`` a time: the end of their first such
    sequence, its latest start, and at how many instants sequences end.

    The latest view before the latest click before a purchase is the latest view that can start a
    sequence ending there, so two as-of joins find all ends without listing sequences.
    """

    def instants(kind: str) -> DataFrame:
        return events.where((F.col("event_type") == kind) & F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "ts").distinct()

    clicks = last_before(instants("click"), instants("view"), "user_id", "ts", "vista").where("vista IS NOT NULL")
    clicks = clicks.select("user_id", "ts", F.col("vista.ts").alias("inicio"))
    ends = last_before(instants("purchase"), clicks, "user_id", "ts", "clic").select("user_id", "ts", "clic.inicio")
    ends = ends.where(F.col("ts") <= F.col("inicio") + F.expr(within))
    return ends.groupBy("user_id").agg(F.min_by("inicio", "ts").alias("inicio"), F.min("ts").alias("fin"), F.count("*").alias("compras"))


EVENT_SEQUENCES_SQL = """
WITH ends AS (
  SELECT c.user_id, max(a.ts) AS inicio, c.ts AS fin
  FROM events a JOIN events b ON b.user_id = a.user_id AND b.ts > a.ts
  JOIN events c ON c.user_id = b.user_id AND c.ts > b.ts AND c.ts <= a.ts + INTERVAL 24 HOUR
  WHERE a.event_type = 'view' AND b.event_type = 'click' AND c.event_type = 'purchase'
  GROUP BY c.user_id, c.ts)
SELECT user_id, arg_min(inicio, fin) AS inicio, min(fin) AS fin, count(*) AS compras FROM ends GROUP BY user_id
"""


def events_with_last_order_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every event of ``folder`` with its user's last order before it."""
    return events_with_last_order(read_table(spark, folder, "events"), read_table(spark, folder, "orders"))


def event_sequences_from(spark: SparkSession, folder: str) -> DataFrame:
    """Users of ``folder`` who viewed, clicked and purchased within a day."""
    return event_sequences(read_table(spark, folder, "events"))

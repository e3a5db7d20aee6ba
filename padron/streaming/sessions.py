"""Sessions of users' events, kept while the events stream in.

A session is a longest run of one user's events in which each comes at most ``GAP`` after the one before.
A micro-batch is joined with the sessions that were still open before it. Sessions that no event in time can
extend any more are published at once; the others are the state that the next micro-batch starts from, so
state holds only the last hours. Events that come too late for this, and events without user or time,
are written apart. ``corrected_sessions`` works the late ones in when the day, or the table, is complete.

Every micro-batch writes to folders of its own number under the output folder. One that is repeated after a stop
starts from the same state and replaces what it wrote, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from padron.operators.joins import find_hot_keys
from padron.operators.running import running_totals

GAP = "INTERVAL 30 MINUTES"
LATENESS = "INTERVAL 2 HOURS"


def session_pieces(events: DataFrame) -> DataFrame:
    """Events of known users and times as sessions of one instant, repeated rows counted."""
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    return known.groupBy("user_id", F.col("ts").alias("inicio")).agg(F.col("ts").alias("fin"), F.count("*").alias("eventos"))


def joined_sessions(pieces: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions (user_id, inicio, fin, eventos) joined where at most ``gap`` lies between them.

    A user with very many pieces is spread over tasks by time.
    """
    hot = find_hot_keys(pieces, ["user_id"])["user_id"]
    ends = running_totals(pieces, "user_id", "inicio", ["fin"], maxima={"_antes": F.col("fin")}, own=False, hot=hot)
    opens = F.when(F.col("_antes").isNull() | (F.col("inicio") > F.col("_antes") + F.expr(gap)), F.col("inicio"))
    marked = ends.withColumn("_abre", opens).drop("_antes")
    # The latest start so far is that of the session a piece belongs to.
    placed = running_totals(marked, "user_id", "inicio", ["fin"], maxima={"_sesion": F.col("_abre")}, hot=hot)
    sessions = placed.groupBy("user_id", F.col("_sesion").alias("_inicio")).agg(F.max("fin").alias("fin"), F.sum("eventos").alias("eventos"))
    return sessions.select("user_id", F.col("_inicio").alias("inicio"), "fin", "eventos")


SESSIONS = "user_id BIGINT, inicio TIMESTAMP_NTZ, fin TIMESTAMP_NTZ, eventos BIGINT"


def _sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions that micro-batches wrote, with the micro-batch and whether they were closed then."""
    return spark.read.schema(f"{SESSIONS}, lote INT, cerrada BOOLEAN").parquet(f"{output}/sesiones")


def closed_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions published so far."""
    return _sessions(spark, output).where("cerrada").drop("lote", "cerrada")


def start_user_sessions(
    events: DataFrame, output: str, checkpoint: str, gap: str = GAP, lateness: str = LATENESS, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Publish closed sessions under ``output`` while events arrive (see ``closed_sessions``).

    An event is late if its time is over ``lateness`` before the latest of all earlier micro-batches. Late
    events, and events without user or time, are written with all their columns under ``output/aparte``.
    """
    kind = events.schema["ts"].dataType

    def update(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        pieces, latest = None, None
        if epoch:
            latest = session.read.parquet(f"{output}/ultimo/lote={epoch - 1}").first()["ultimo"]
            pieces = _sessions(session, output).where((F.col("lote") == epoch - 1) & ~F.col("cerrada")).drop("lote", "cerrada")
        apart = F.col("user_id").isNull() | F.col("ts").isNull()
        if latest:
            apart |= F.col("ts") < F.lit(latest).cast(kind) - F.expr(lateness)
        batch.where(apart).write.mode("overwrite").parquet(f"{output}/aparte/lote={epoch}")

        new = session_pieces(batch.where(~apart))
        sessions = joined_sessions(new.unionByName(pieces) if pieces else new, gap)
        latest = batch.agg(F.greatest(F.max("ts"), F.lit(latest).cast(kind)).cast("string")).first()[0]
        # No event that is still in time can come within the gap after such an end.
        closed = F.coalesce(F.col("fin") < F.lit(latest).cast(kind) - F.expr(lateness) - F.expr(gap), F.lit(False))
        sessions.withColumn("cerrada", closed).write.mode("overwrite").partitionBy("cerrada").parquet(f"{output}/sesiones/lote={epoch}")
        session.createDataFrame([(latest,)], "ultimo string").write.mode("overwrite").parquet(f"{output}/ultimo/lote={epoch}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def corrected_sessions(spark: SparkSession, output: str, gap: str = GAP) -> DataFrame:
    """The sessions of all events that have arrived, late ones worked in: they may extend, join or add
    sessions. This is what all events give at once, in whatever order and micro-batches they came."""
    sessions = _sessions(spark, output)
    last = spark.read.parquet(f"{output}/ultimo").agg(F.max("lote")).first()[0]
    kept = sessions.where(F.col("cerrada") | (F.col("lote") == last)).drop("lote", "cerrada")
    return joined_sessions(kept.unionByName(session_pieces(spark.read.parquet(f"{output}/aparte"))), gap)

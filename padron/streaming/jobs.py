"""Register jobs kept current while belongings, or raw source files, arrive as a stream.

People and vehicles are static tables joined to each micro-batch (stream-static joins keep no
state). Outputs in folders go through Spark's file sink, whose commit log in the output folder makes every
micro-batch land exactly once: a restarted query resumes from its checkpoint, and readers of the
folder see only committed files. Running totals keep their state in the checkpoint and are
republished whole after each micro-batch, which is idempotent if a batch is replayed.

Every ``start_*`` function returns the running ``StreamingQuery``; with ``available_now`` it
processes what has landed and stops, which suits scheduled incremental runs. ``hot`` takes the
bridge's hot keys as found on its history (``find_hot_keys``): the stream's rows of those keys are
salted against the static tables exactly as in the batch jobs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from padron.operators import catalog
from padron.operators.joins import row_identity
from padron.plans.counts import ownership_label_counts_of_profile
from padron.plans.ingest import source_scan
from padron.plans.profile import ownership_profile
from padron.plans.quality import belongings_orphans
from padron.plans.stored import PEOPLE_TABLE, stored_rows
from padron.schemas import PERTENENCIAS, PERTENENCIAS_FILE, STORED_PERSONAS
from padron.sources.lines import malformed_lines

RAW_LINES = "id_linea BIGINT, origen STRING, fichero STRING, n_linea BIGINT, linea BINARY"


def belongings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Belonging rows from Parquet files landing under ``path``, with the fixed belongings schema
    and each row's identity (file and position), which salts copies of a row apart in joins."""
    reader = spark.readStream.schema(PERTENENCIAS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return row_identity(reader.parquet(path))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_to_folder(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files under ``output``, exactly once through the sink's log."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(output)


def start_ownership_profile(
    belongings: DataFrame, personas: DataFrame, vehiculos: DataFrame, output: str, checkpoint: str,
    hot: dict | None = None, **trigger,
) -> StreamingQuery:
    """Append the profile rows of each arriving belonging to ``output``."""
    return append_to_folder(ownership_profile(personas, belongings, vehiculos, hot), output, checkpoint, **trigger)


def start_orphans(
    belongings: DataFrame, personas: DataFrame, vehiculos: DataFrame, output: str, checkpoint: str,
    hot: dict | None = None, **trigger,
) -> StreamingQuery:
    """Append arriving belongings whose person or vehicle is NULL or unknown, with the reason."""
    return append_to_folder(belongings_orphans(belongings, personas, vehiculos, hot), output, checkpoint, **trigger)


def start_people_table(
    belongings: DataFrame, personas: DataFrame, vehiculos: DataFrame, database: str, checkpoint: str,
    table: str = PEOPLE_TABLE, hot: dict | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Append the stored twelve-column rows of arriving belongings to ``database.table``.

    The namespace and table are created if absent, and rows already in the table stay. Before a
    micro-batch is written, the table notes its number and the rows that the table had. If a stopped
    query repeats the batch, that tells whether its rows arrived, so they are there once. No one else
    may write to the table between the stop and the restart.
    """
    spark = belongings.sparkSession
    name = f"{database}.{table}"
    catalog.create_database(spark, database)
    catalog.create_table(spark, name, STORED_PERSONAS)
    rows = stored_rows(personas, belongings, vehiculos, hot)
    note = f"padron.stream.{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}"

    def append(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        session.catalog.refreshTable(name)
        noted = {r["key"]: r["value"] for r in session.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(note, "")
        n_rows = session.table(name).count()
        if noted.startswith(f"{epoch}:") and (arrived := n_rows - int(noted.partition(":")[2])):
            if arrived != batch.count():
                raise RuntimeError(f"{arrived} rows came into {name} while batch {epoch} was being written")
            return
        session.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{note}' = '{epoch}:{n_rows}')")
        batch.write.insertInto(name)

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(writer, available_now, interval).start()


def start_label_counts(
    belongings: DataFrame, personas: DataFrame, vehiculos: DataFrame, table: str, checkpoint: str,
    hot: dict | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep running profile counts per (Genero, DomicilioPropio) in the checkpoint's state and
    publish the whole current table to ``table`` after each micro-batch. No time window: late rows
    still count."""
    counts = ownership_label_counts_of_profile(ownership_profile(personas, belongings, vehiculos, hot))

    def publish(batch: DataFrame, _epoch: int) -> None:
        catalog.replace_content(batch.sparkSession, table, batch)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def start_monthly_counts(
    belongings: DataFrame, table: str, late: str, checkpoint: str, lateness_days: int = 90,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` at the number of belongings per month (UTC) of registration, in time and late.

    A row is late if it was registered over ``lateness_days`` before the latest registration in all
    earlier micro-batches. Late rows are written to ``late`` with all their columns. Spark's own watermark
    would drop them, so each micro-batch stores the totals up to it under ``checkpoint``, and the next one
    starts from these. A micro-batch that is repeated after a stop replaces what it wrote before.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("registrado") / 86400).cast("int"))
    at = F.unix_micros("registrado")

    def count(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        # One row per month and micro-batch, so what is read here stays small.
        earlier = session.read.parquet(f"{checkpoint}/totales/lote={epoch - 1}") if epoch else None
        latest = earlier.agg(F.max("ultimo")).first()[0] if earlier else None
        is_late = F.lit(False) if latest is None else F.coalesce(at < latest - lateness_days * 86_400_000_000, F.lit(False))
        batch.where(is_late).write.mode("overwrite").parquet(f"{late}/lote={epoch}")
        totals = batch.groupBy(F.trunc(day, "month").alias("mes")).agg(
            F.count_if(~is_late).alias("a_tiempo"), F.count_if(is_late).alias("tardias"), F.max(at).alias("ultimo")
        )
        if earlier:
            sums = [F.sum(c).alias(c) for c in ("a_tiempo", "tardias")]
            totals = totals.unionByName(earlier).groupBy("mes").agg(*sums, F.max("ultimo").alias("ultimo"))
        path = f"{checkpoint}/totales/lote={epoch}"
        totals.write.mode("overwrite").parquet(path)
        months = session.read.parquet(path).selectExpr("mes", "a_tiempo + tardias AS filas", "a_tiempo", "tardias")
        catalog.replace_content(session, table, months)

    rows = belongings.select(*PERTENENCIAS.names)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)
    return _trigger(writer, available_now, interval).start()


def source_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw source lines, each with its source, file and number, from Parquet files landing under ``path``."""
    reader = spark.readStream.schema(RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_belonging_files(
    lines: DataFrame, output: str, quarantine: str, checkpoint: str, **trigger
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse each arriving belongings line by the fixed schema into ``output`` (malformed lines
    included, with their permissive values) and append malformed lines, with the reason and their
    place in the source file, to ``quarantine``. Two queries, each with its own checkpoint under
    ``checkpoint``."""
    bad = malformed_lines(lines, {"pertenencias": PERTENENCIAS_FILE})
    rows_query = append_to_folder(source_scan(lines, "pertenencias"), output, f"{checkpoint}/filas", **trigger)
    bad_query = append_to_folder(bad, quarantine, f"{checkpoint}/cuarentena", **trigger)
    return rows_query, bad_query

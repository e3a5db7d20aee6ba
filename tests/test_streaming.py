import uuid

import pytest

from padron.operators import catalog
from padron.plans import stored
from padron.sources.register import Register
from padron.streaming import jobs


def test_table_stream_keeps_rows_and_repeats_no_batch(spark, sf0001, tmp_path, monkeypatch):
    reg, database = Register(spark, sf0001), f"flujo_{uuid.uuid4().hex[:8]}"
    rows = stored.stored_rows(reg.personas, reg.pertenencias, reg.vehiculos)
    catalog.create_database(spark, database)
    rows.limit(50).write.saveAsTable(f"{database}.{stored.PEOPLE_TABLE}")
    landing = str(tmp_path / "llegadas")
    reg.pertenencias_raw.write.parquet(landing)

    def run():
        stream = jobs.belongings_stream(spark, landing)
        jobs.start_people_table(stream, reg.personas, reg.vehiculos, database, str(tmp_path / "punto")).awaitTermination()

    # The query stops after a batch was written and before it was noted as done.
    from pyspark.sql import DataFrameWriter

    write = DataFrameWriter.insertInto

    def written_then_stopped(self, *args, **options):
        write(self, *args, **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "insertInto", written_then_stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(DataFrameWriter, "insertInto", write)
    run()
    run()
    spark.catalog.refreshTable(f"{database}.{stored.PEOPLE_TABLE}")
    assert spark.table(f"{database}.{stored.PEOPLE_TABLE}").count() == 50 + rows.count()


def test_dropped_table_stays_dropped(spark):
    table = f"resto_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.saveAsTable(table)
    spark.range(2).write.saveAsTable(catalog._sibling(table, "__backup_"))
    catalog.drop_table(spark, table)
    catalog.recover(spark, table)
    assert not catalog.table_exists(spark, table)

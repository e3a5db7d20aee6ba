import pytest

from padron.operators import catalog
from padron.plans import export, profile, stored
from padron.schemas import VEHICULOS
from padron.session import unique_name, work_path
from padron.sources.register import Register
from tests.compare import assert_same_bag, bag

JOBS = {
    "personas_table_load": (stored.personas_table_load_from, stored.PERSONAS_TABLE_LOAD_SQL,
        "id_Persona bigint, nombre string, genero string, edad int, altura int, peso int, familiares map<string,int>, casa string, tipo_vehiculo string, matricula string, combustible string, domicilioPropio string"),
    "refresh_gate": (stored.refresh_gate_from, stored.REFRESH_GATE_SQL, "passes boolean"),
    "family_classification": (stored.family_classification_from, stored.FAMILY_CLASSIFICATION_SQL,
        "id_Persona bigint, nombre string, genero string, edad int, casa string, tipo_Vehiculo string, matricula string, familiares map<string,int>, Familia string"),
    "family_refresh": (stored.family_refresh_from, stored.FAMILY_REFRESH_SQL,
        "id_Persona bigint, nombre string, genero string, edad int, casa string, tipo_Vehiculo string, matricula string, Familia string"),
    "stored_table_query": (stored.stored_table_query_from, stored.STORED_TABLE_QUERY_SQL,
        "id_Persona bigint, nombre string, edad int, Familia string"),
    "retype_column": (stored.retype_column_from, stored.RETYPE_COLUMN_SQL,
        "id_Persona bigint, nombre string, genero string, edad int, altura int, peso int, familiares map<string,int>, casa tinyint, tipo_vehiculo string, matricula string, combustible string, domicilioPropio string"),
    "add_column": (stored.add_column_from, stored.ADD_COLUMN_SQL,
        "n_serie bigint, tipo_vehiculo string, n_ruedas int, matricula string, combustible string, color string"),
    "rename_column": (stored.rename_column_from, stored.RENAME_COLUMN_SQL,
        "n_serie bigint, tipo_vehiculo string, n_ruedas int, placa string, combustible string"),
    "table_rewrite_recovery": (stored.table_rewrite_recovery_from, stored.TABLE_REWRITE_RECOVERY_SQL,
        "n_serie bigint, tipo_vehiculo string, n_ruedas int, matricula string, combustible string"),
    "ownership_profile_export": (export.ownership_profile_export_from, profile.OWNERSHIP_PROFILE_SQL,
        "nombre string, familiares map<string,int>, tipo_vehiculo string, casa tinyint, Genero string, DomicilioPropio string"),
    "text_export_roundtrip": (export.text_export_roundtrip_from, export.TEXT_EXPORT_ROUNDTRIP_SQL,
        "id_persona bigint, nombre string, genero string, edad int, altura int, peso int, familiares map<string,int>"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stored_job_matches_sql(spark, odd, name):
    job, sql, schema = JOBS[name]
    df = job(spark, odd)
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes) == schema
    assert_same_bag(df, odd, sql)


def test_people_table_reload_is_idempotent(spark, sf0001):
    reg = Register(spark, sf0001)
    rows = stored.stored_rows(reg.personas, reg.pertenencias, reg.vehiculos)
    database = unique_name("t")
    path = work_path(spark, "t-export")
    first = stored.load_people_table(spark, rows, database, path).count()
    second = stored.load_people_table(spark, rows, database, path).count()
    assert first == second == rows.count()
    assert [t.name for t in spark.catalog.listTables(database)] == ["personas"]


def test_refresh_rerun_gives_same_table(spark, sf0001):
    reg = Register(spark, sf0001)
    rows = stored.stored_rows(reg.personas, reg.pertenencias, reg.vehiculos)
    database = unique_name("t")
    stored.load_people_table(spark, rows, database, work_path(spark, "t-export"))
    path = work_path(spark, "t-class")
    assert stored.refresh_families(spark, database, path)
    once = bag(spark.table(f"{database}.personas").collect())
    assert stored.refresh_families(spark, database, path)
    assert bag(spark.table(f"{database}.personas").collect()) == once


def test_refresh_gate_fails_without_cousins(spark):
    # Invented stored rows: an empty table and a table where no map has a 'primos' value.
    from padron.schemas import STORED_PERSONAS

    empty = spark.createDataFrame([], STORED_PERSONAS)
    assert not stored.gate_passes(empty)
    row = (1, "a", "Hombre", 1, 1, 1, {"Primos": 3, "hermanos": 1}, "1", "coche", "x", "y", None)
    no_cousins = spark.createDataFrame([row, row[:6] + (None,) + row[7:]], STORED_PERSONAS)
    assert not stored.gate_passes(no_cousins)
    database = unique_name("t")
    path = work_path(spark, "t-nogate")
    catalog.export_and_reload(spark, no_cousins, database, f"{database}.personas", STORED_PERSONAS, path)
    assert not stored.refresh_families(spark, database, work_path(spark, "t-nogate-class"))
    assert "familiares" in spark.table(f"{database}.personas").columns


def test_failed_retype_keeps_table_and_leaves_no_staging(spark, sf0001):
    table = stored._vehicle_table(spark, sf0001)
    before = bag(spark.table(table).collect())
    with pytest.raises(Exception):
        catalog.retype_column(spark, table, "matricula", "INT")
    assert bag(spark.table(table).collect()) == before
    database = table.split(".")[0]
    assert [t.name for t in spark.catalog.listTables(database)] == ["vehiculos"]


def test_column_changes_reject_bad_names(spark, sf0001):
    table = stored._vehicle_table(spark, sf0001)
    with pytest.raises(catalog.ColumnError):
        catalog.add_column(spark, table, "MATRICULA", "STRING")
    with pytest.raises(catalog.ColumnError):
        catalog.rename_column(spark, table, "no_such", "x")
    with pytest.raises(catalog.ColumnError):
        catalog.rename_column(spark, table, "matricula", "Combustible")
    assert spark.table(table).columns == [f.name for f in VEHICULOS.fields]


def test_recover_brings_back_a_stopped_swap(spark, sf0001):
    table = stored._vehicle_table(spark, sf0001)
    before = bag(spark.table(table).collect())
    # Simulate a stop between the two renames of a swap.
    backup = catalog._sibling(table, catalog._BACKUP)
    spark.sql(f"ALTER TABLE {table} RENAME TO {backup}")
    assert not catalog.table_exists(spark, table)
    catalog.recover(spark, table)
    assert bag(spark.table(table).collect()) == before


def test_refresh_rerun_after_stop_before_drop(spark, sf0001):
    from padron.schemas import CLASSIFIED_PERSONAS

    reg = Register(spark, sf0001)
    rows = stored.stored_rows(reg.personas, reg.pertenencias, reg.vehiculos)
    done, stopped = unique_name("t"), unique_name("t")
    for database in (done, stopped):
        stored.load_people_table(spark, rows, database, work_path(spark, "t-export"))
    assert stored.refresh_families(spark, done, work_path(spark, "t-class"))
    # Stop after the classification was reloaded but before the map was dropped.
    table = f"{stopped}.personas"
    classified = stored.classify_families(spark.table(table))
    catalog.export_and_reload(spark, classified, stopped, table, CLASSIFIED_PERSONAS, work_path(spark, "t-class"))
    assert "familiares" in spark.table(table).columns
    assert stored.refresh_families(spark, stopped, work_path(spark, "t-class"))
    assert spark.table(table).columns == spark.table(f"{done}.personas").columns
    assert bag(spark.table(table).collect()) == bag(spark.table(f"{done}.personas").collect())


def test_drop_column_keeps_order_and_rows(spark, sf0001):
    table = stored._vehicle_table(spark, sf0001)
    before = bag(spark.table(table).drop("n_ruedas").collect())
    catalog.drop_column(spark, table, "N_RUEDAS")
    assert spark.table(table).columns == ["n_serie", "tipo_vehiculo", "matricula", "combustible"]
    assert bag(spark.table(table).collect()) == before
    with pytest.raises(catalog.ColumnError):
        catalog.drop_column(spark, table, "n_ruedas")

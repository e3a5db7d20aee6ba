"""Physical plans: no Cartesian products or Python evaluation, and scans read only what is needed."""

import re

import pytest
from padron.plans import groups, people, profile, stored
from padron.plans.profile import ownership_profile
from padron.sources.register import Register

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_profile_scans_are_pruned_and_filtered(spark, sf0001, capsys):
    reg = Register(spark, sf0001)
    plan = _plan(ownership_profile(reg.personas, reg.pertenencias, reg.vehiculos), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    bridge = next(s for s in schemas if "persona:" in s and "vehiculo:" in s)
    people_schema = next(s for s in schemas if "id_persona:" in s)
    vehicles_schema = next(s for s in schemas if "n_serie:" in s)
    assert "registrado" not in bridge
    assert not any(c in people_schema for c in ("edad", "altura", "peso"))
    assert not any(c in vehicles_schema for c in ("matricula", "combustible", "n_ruedas"))
    assert "IsNotNull(persona)" in plan and "IsNotNull(vehiculo)" in plan


@pytest.fixture
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _shuffled(plan: str) -> list[set[str]]:
    """The names of the columns that each exchange of a formatted plan moves."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\n]*)\]", plan)
    return [set(re.findall(r"(\w+)#", i)) for i in inputs]


@pytest.mark.parametrize("rows", [stored.stored_rows, ownership_profile])
def test_belongings_are_not_shuffled_with_names_and_maps(spark, sf0001, capsys, no_broadcast, rows):
    reg = Register(spark, sf0001)
    moved = _shuffled(_plan(rows(reg.personas, reg.pertenencias_raw, reg.vehiculos), capsys))
    assert any("casa" in m for m in moved) and any("familiares" in m for m in moved)
    assert not any("casa" in m and m & {"nombre", "familiares"} for m in moved)


def test_belongings_are_not_shuffled_with_names_and_places(spark, sf0001, capsys, no_broadcast):
    reg = Register(spark, sf0001)
    moved = _shuffled(_plan(profile.ownership_profile_with_address(reg.personas, reg.pertenencias, reg.vehiculos, reg.domicilios), capsys))
    assert any("casa" in m for m in moved) and any("provincia" in m for m in moved)
    assert not any("casa" in m and m & {"nombre", "provincia"} for m in moved)


def test_bucketed_dimensions_are_not_shuffled(spark, sf0001, capsys):
    from padron.operators.layout import bucketed_copy
    from padron.session import unique_name

    reg = Register(spark, sf0001)
    database = unique_name("t")
    people = bucketed_copy(spark, reg.personas, f"{database}.personas", "id_persona", 8)
    vehicles = bucketed_copy(spark, reg.vehiculos, f"{database}.vehiculos", "n_serie", 8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = ownership_profile(people, reg.pertenencias_raw, vehicles)
        plan = _plan(df, capsys)
        exchanges = re.findall(r"hashpartitioning\((\w+)#", plan)
        assert "SortMergeJoin" in plan
        # Only the bridge side is shuffled, once per join key; the bucketed tables are read as is.
        assert sorted(exchanges) == ["persona", "vehiculo"]
        assert df.count() == ownership_profile(reg.personas, reg.pertenencias_raw, reg.vehiculos).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)

import os

import pytest
from pyspark.sql import types as T

from padron.operators.components import connected_components
from padron.operators.joins import CONF_ROWS_PER_TASK
from padron.operators.typed import SchemaMismatch, conform
from padron.plans import groups
from padron.schemas import VEHICULOS
from tests.compare import duck_rows


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vehicle = {}
    for persona, vehiculo in pairs:
        parent.setdefault(persona, persona)
        by_vehicle.setdefault(vehiculo, []).append(persona)
    for owners in by_vehicle.values():
        for other in owners[1:]:
            ra, rb = find(owners[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    out = {}
    for ps in members.values():
        for p in ps:
            out[p] = (min(ps), len(ps))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_co_owner_groups_match_union_find(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = groups.co_owner_groups_from(spark, folder)
    assert df.dtypes == [("id_persona", "bigint"), ("grupo", "bigint"), ("tamano", "bigint")]
    _, pairs = duck_rows(folder, """
        SELECT DISTINCT b.persona, b.vehiculo FROM pertenencias b
        JOIN personas p ON p.id_persona = b.persona JOIN vehiculos v ON v.n_serie = b.vehiculo""")
    want = union_find_groups(pairs)
    got = {r.id_persona: (r.grupo, r.tamano) for r in df.collect()}
    assert got == want


def test_components_of_a_long_chain_with_salted_hubs(spark):
    # Invented graph: a 300-node chain in shuffled order, a 50-leaf star and an isolated edge.
    import random

    nodes = list(range(1000, 1300))
    random.Random(7).shuffle(nodes)
    edges = [(nodes[i], nodes[i + 1]) for i in range(len(nodes) - 1)]
    edges += [(5, 100 + i) for i in range(50)] + [(7, 8), (8, 7), (9, 9)]
    df = spark.createDataFrame(edges, "a long, b long")
    spark.conf.set(CONF_ROWS_PER_TASK, "20")
    try:
        got = {r.node: r.root for r in connected_components(df).collect()}
    finally:
        spark.conf.unset(CONF_ROWS_PER_TASK)
    assert {n: got[n] for n in nodes} == {n: 1000 for n in nodes}
    assert all(got[100 + i] == 5 for i in range(50)) and got[5] == 5
    assert got[7] == 7 and got[8] == 7
    assert 9 not in got
    assert len(got) == 300 + 51 + 2


def test_typed_view_binds_by_name_and_rejects_unsafe(spark):
    # Invented rows: columns out of order, upper-case names, a narrower id type and an extra column.
    df = spark.createDataFrame(
        [("x", 1, 4, "P", "gasolina", "extra")],
        "TIPO_VEHICULO string, N_SERIE int, n_ruedas int, Matricula string, combustible string, otra string",
    )
    bound = conform(df, VEHICULOS)
    assert bound.columns == [f.name for f in VEHICULOS.fields]
    assert bound.schema["n_serie"].dataType == T.LongType()
    assert tuple(bound.first()) == (1, "x", 4, "P", "gasolina")
    with pytest.raises(SchemaMismatch):
        conform(df.drop("combustible"), VEHICULOS)
    with pytest.raises(SchemaMismatch):
        conform(df.withColumn("n_ruedas", df["n_ruedas"].cast("bigint")), VEHICULOS)
    with pytest.raises(SchemaMismatch):
        conform(df.withColumn("N_SERIE", df["N_SERIE"].cast("string")), VEHICULOS)

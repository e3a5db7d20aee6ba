from padron.plans import counts, quality
from padron.sources.jdbc import quote_identifier, select_sql


def test_select_sql_quotes_fields():
    sql = select_sql(["n_serie", "matricula", 'raro"nombre'], "VEHICULOS", '"n_ruedas" > 4')
    assert sql == 'SELECT "n_serie", "matricula", "raro""nombre" FROM VEHICULOS WHERE "n_ruedas" > 4'
    assert quote_identifier("a`b", "`") == "`a``b`"
    assert select_sql(["x"], "t") == 'SELECT "x" FROM t'


def test_hot_vehicles_are_grouped_like_others(spark):
    # Made-up belongings: vehicle 1 is hot and held over and over by person 1; vehicle 9 is unknown.
    held = [(1, 1, 0, 0)] * 30 + [(1, 1, 1, 0), (2, 1, 0, 0), (1, 2, 0, 0), (1, 2, 0, None), (2, 9, 0, 0), (None, 1, 0, 0), (1, None, 0, 0)]
    belongings = spark.createDataFrame(held, "persona long, vehiculo long, casa int, ordenador int")
    people = spark.createDataFrame([(1,), (2,), (3,)], "id_persona long")
    vehicles = spark.createDataFrame([(1,), (2,)], "n_serie long")
    for hot in ({}, {"vehiculo": {1: 4}}):
        owners = counts.vehicles_per_owner(people, belongings, vehicles, hot)
        assert sorted(map(tuple, owners.collect())) == [(1, 33, 2), (2, 1, 1)]
        conflicts = quality.conflicting_belongings(belongings, hot)
        assert sorted(map(tuple, conflicts.collect())) == [(1, 1, 2, 31), (1, 2, 2, 2)]

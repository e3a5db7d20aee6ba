from pyspark.sql import functions as F

from padron.operators.joins import balanced_join, find_hot_keys
from padron.plans import profile
from padron.sources.register import Register
from tests.compare import assert_same_bag


def test_ownership_profile_matches_sql(spark, sf001):
    df = profile.ownership_profile_from(spark, sf001)
    assert df.columns == ["nombre", "familiares", "tipo_vehiculo", "casa", "Genero", "DomicilioPropio"]
    assert [t for _, t in df.dtypes] == ["string", "map<string,int>", "string", "tinyint", "string", "string"]
    assert_same_bag(df, sf001, profile.OWNERSHIP_PROFILE_SQL)


def test_joined_people_vehicles_matches_sql(spark, odd):
    df = profile.joined_people_vehicles_from(spark, odd)
    assert_same_bag(df, odd, profile.JOINED_PEOPLE_VEHICLES_SQL)


def test_profile_with_address_matches_sql(spark, odd):
    df = profile.ownership_profile_with_address_from(spark, odd)
    assert_same_bag(df, odd, profile.OWNERSHIP_PROFILE_WITH_ADDRESS_SQL)


def test_salted_join_equals_plain_join(spark, sf001):
    reg = Register(spark, sf001)
    bridge = reg.pertenencias
    hot = find_hot_keys(bridge, ["persona", "vehiculo"], rows_per_task=50)
    # The fleet owner and the busiest vehicles exceed 50 rows at this scale, so salting is exercised.
    assert hot["persona"] and hot["vehiculo"]
    assert max(hot["persona"].values()) > 1
    salted = profile.ownership_profile(reg.personas, bridge, reg.vehiculos, hot)
    assert_same_bag(salted, sf001, profile.OWNERSHIP_PROFILE_SQL)


def test_balanced_join_kinds_with_hot_keys(spark):
    # Small invented rows: key 1 is hot, key 2 normal, key 3 has no partner, NULL never matches.
    big = spark.createDataFrame(
        [(1, i) for i in range(40)] + [(2, 0), (2, 1), (3, 0), (None, 0)], "k long, v int"
    )
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (4, "d")], "key long, s string")
    hot = {1: 4}
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = big.join(small, big.k == small.key, how)
        salted = balanced_join(big, small, "k", "key", how=how, hot=hot)
        assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, salted.collect()), key=repr), how
    salted = balanced_join(big, small, "k", "key", hot=hot)
    assert salted.where(F.col("k") == 1).count() == 40


def test_copies_of_one_row_are_spread(spark, tmp_path):
    from padron.schemas import PERTENENCIAS, PERSONAS, VEHICULOS

    # Invented register: one belonging delivered 400 times, two other belongings.
    folder = str(tmp_path)
    spark.createDataFrame(
        [(1, 10, 1, 0, None)] * 400 + [(2, 11, 0, 1, None), (3, 12, 1, 1, None)], PERTENENCIAS
    ).coalesce(1).write.parquet(f"{folder}/pertenencias.parquet")
    spark.createDataFrame(
        [(i, f"p{i}", "M", 30, 170, 70, {"primos": 1}) for i in (1, 2, 3)], PERSONAS
    ).write.parquet(f"{folder}/personas.parquet")
    spark.createDataFrame([(v, "coche", 4, "0000 BCD", "GLP") for v in (10, 11, 12)], VEHICULOS).write.parquet(
        f"{folder}/vehiculos.parquet"
    )
    reg = Register(spark, folder)
    hot = find_hot_keys(reg.pertenencias_raw, ["persona", "vehiculo"], rows_per_task=50)
    assert hot == {"persona": {1: 8}, "vehiculo": {10: 8}}
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = profile.matches(reg.personas, reg.pertenencias, reg.vehiculos, hot)
        per_task = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 402
    assert max(per_task) <= 200


def test_small_tables_are_broadcast_with_hot_keys(spark, sf0001, capsys):
    reg = Register(spark, sf0001)
    hot = find_hot_keys(reg.pertenencias_raw, ["persona", "vehiculo"], rows_per_task=50)
    assert hot["persona"]
    capsys.readouterr()
    profile.ownership_profile(reg.personas, reg.pertenencias, reg.vehiculos, hot).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan

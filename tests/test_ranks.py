import pytest

from padron.operators.joins import CONF_ROWS_PER_TASK
from padron.plans import history, ranks
from tests.compare import assert_same_bag

JOBS = {
    "order_value_ranks": ranks, "best_parts": ranks, "top_owners": ranks, "ownership_overlaps": history,
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("limit", [None, "100"])
def test_like_plain_sql(spark, odd, name, limit):
    if limit:
        spark.conf.set(CONF_ROWS_PER_TASK, limit)
    try:
        assert_same_bag(getattr(JOBS[name], f"{name}_from")(spark, odd), odd, getattr(JOBS[name], f"{name.upper()}_SQL"))
    finally:
        spark.conf.unset(CONF_ROWS_PER_TASK)


def test_ranks_of_odd_values(spark):
    values = [5.0, 5.0, None, float("nan"), 0.0, -0.0, float("inf"), -3.0]
    orders = spark.createDataFrame(list(enumerate(values)), "o_orderkey bigint, o_totalprice double")
    found = {r.o_orderkey: r.puesto for r in ranks.order_value_ranks(orders).collect()}
    assert found == {0: 2, 1: 2, 2: None, 3: None, 4: 4, 5: 4, 6: 1, 7: 6}
    assert ranks.order_value_ranks(orders.limit(0)).count() == 0


def test_equal_parts_stay(spark):
    rows = [(1, 5, 2.0), (2, 5, 2.0), (3, 4, 2.0), (4, 5, 3.0), (5, 6, 3.0), (6, None, 0.0), (7, 99, None), (8, 99, float("nan"))]
    parts = spark.createDataFrame(rows, "p_partkey int, p_size int, p_retailprice double")
    assert {r.p_partkey for r in ranks.best_parts(parts).collect()} == {1, 2, 5}
    assert ranks.best_parts(parts.limit(0)).count() == 0


def test_owners_who_tie_for_the_last_place(spark):
    rows = [(p,) for p, n in ((1, 5), (2, 3), (3, 3), (4, 2), (5, 2), (6, 1), (None, 9)) for _ in range(n)]
    found = ranks.top_owners(spark.createDataFrame(rows, "persona bigint"), places=4).collect()
    assert {(r.persona, r.filas, r.puesto) for r in found} == {(1, 5, 1), (2, 3, 2), (3, 3, 2), (4, 2, 4), (5, 2, 4)}
    assert ranks.top_owners(spark.createDataFrame([], "persona bigint")).count() == 0

import pytest

from padron.operators.joins import CONF_ROWS_PER_TASK
from padron.plans import events
from tests.compare import assert_same_bag


@pytest.fixture(params=[None, "200"])
def rows_per_task(request, spark):
    """Usual settings, and a limit so low that busy users are cut into slices of time."""
    if request.param:
        spark.conf.set(CONF_ROWS_PER_TASK, request.param)
    yield
    spark.conf.unset(CONF_ROWS_PER_TASK)


@pytest.fixture(scope="module")
def busy(spark, odd, tmp_path_factory):
    """Odd events and orders, of which one user has a third, with orders among the events."""
    folder = str(tmp_path_factory.mktemp("busy"))
    rows = spark.read.parquet(f"{odd}/events.parquet")
    rows.selectExpr("event_id", "if(event_id % 3 = 0, 7, user_id) AS user_id", "ts", "event_type").write.parquet(f"{folder}/events.parquet")
    orders = spark.read.parquet(f"{odd}/orders.parquet")
    moved = "if(o_orderkey % 2 = 0, timestamp_ntz'2024-01-01' + make_dt_interval(o_orderkey % 30, o_orderkey % 7), o_orderdate)"
    orders.selectExpr("o_orderkey", "if(o_orderkey % 5 = 0, 7, o_custkey) AS o_custkey", f"{moved} AS o_orderdate", "o_totalprice").write.parquet(f"{folder}/orders.parquet")
    return folder


@pytest.mark.parametrize("name", ["events_with_last_order", "event_sequences"])
def test_events_like_plain_sql(spark, odd, busy, rows_per_task, name):
    for folder in odd, busy:
        assert_same_bag(getattr(events, f"{name}_from")(spark, folder), folder, getattr(events, f"{name.upper()}_SQL"))


def test_order_at_the_same_instant_is_not_earlier(spark):
    rows = spark.sql("SELECT 1L AS event_id, u AS user_id, timestamp_ntz'2024-01-02' AS ts, 'view' AS event_type FROM VALUES (1L), (2L), (NULL) AS t(u)")
    orders = spark.sql(
        "SELECT k AS o_orderkey, 1L AS o_custkey, d AS o_orderdate, p AS o_totalprice FROM VALUES (1L, timestamp_ntz'2024-01-01', 5D),"
        "(2L, timestamp_ntz'2024-01-01', NULL), (9L, timestamp_ntz'2024-01-02', 1D) AS t(k, d, p)"
    )
    found = {r.user_id: (r.o_orderkey, r.o_totalprice) for r in events.events_with_last_order(rows, orders).collect()}
    assert found == {1: (2, None), 2: (None, None), None: (None, None)}
    assert events.events_with_last_order(rows.limit(0), orders).count() == 0
    assert events.events_with_last_order(rows, orders.limit(0)).count() == 3

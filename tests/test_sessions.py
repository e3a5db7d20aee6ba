import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from padron.operators.joins import CONF_ROWS_PER_TASK
from padron.streaming import sessions

EVENTS = "event_id bigint, user_id bigint, ts timestamp_ntz"


def plain_sessions(rows):
    times = defaultdict(list)
    for _, user, ts in rows:
        if user is not None and ts is not None:
            times[user].append(ts)
    out = []
    for user, own in times.items():
        for ts in sorted(own):
            if out and out[-1][0] == user and ts <= out[-1][2] + timedelta(minutes=30):
                out[-1] = (user, out[-1][1], ts, out[-1][3] + 1)
            else:
                out.append((user, ts, ts, 1))
    return Counter(out)


def made_up_events(n, seed):
    """Events over two days, mostly of one user, some up to a day late, without user, without time or repeated."""
    draw, start = random.Random(seed), datetime(2024, 3, 1)
    rows = []
    for i in range(n):
        ts = start + timedelta(minutes=i * 2880 // n) - timedelta(minutes=draw.choice([0] * 8 + [10, 30, 200, 1440]))
        rows.append((i, draw.choice([1, 1, 1, 2, 3, None]), draw.choice([ts] * 20 + [None])))
    return rows + rows[::17]


def run(spark, landing, out, checkpoint):
    arriving = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", "1").parquet(landing)
    sessions.start_user_sessions(arriving, out, checkpoint).awaitTermination()


@pytest.mark.parametrize("limit", [None, "40"])
def test_any_micro_batches_give_the_sessions_of_all_events(spark, tmp_path, limit, monkeypatch):
    rows = made_up_events(400, 1)
    landing, out, checkpoint = (str(tmp_path / part) for part in ("in", "out", "ckpt"))
    if limit:
        spark.conf.set(CONF_ROWS_PER_TASK, limit)
    try:
        published = Counter()
        for i in range(0, len(rows), 150):
            spark.createDataFrame(rows[i : i + 150], EVENTS).coalesce(1).write.mode("append").parquet(landing)
            if i == 150:
                # A run that stops after it has written a part repeats the micro-batch.
                with monkeypatch.context() as stopped:
                    stopped.setattr(sessions, "joined_sessions", lambda *_: 1 / 0)
                    with pytest.raises(Exception, match="ZeroDivisionError"):
                        run(spark, landing, out, checkpoint)
            run(spark, landing, out, checkpoint)
            now = Counter(map(tuple, sessions.closed_sessions(spark, out).collect()))
            assert not published - now
            published = now
        assert published
        found = sessions.corrected_sessions(spark, out)
        assert found.columns == ["user_id", "inicio", "fin", "eventos"]
        assert Counter(map(tuple, found.collect())) == plain_sessions(rows)
        apart = spark.read.parquet(f"{out}/aparte")
        assert apart.where("user_id IS NULL OR ts IS NULL").count() == sum(u is None or t is None for _, u, t in rows)
        assert apart.where("user_id IS NOT NULL AND ts IS NOT NULL").count() > 0
    finally:
        spark.conf.unset(CONF_ROWS_PER_TASK)


def test_no_events(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / part) for part in ("in", "out", "ckpt"))
    spark.createDataFrame([], EVENTS).write.parquet(landing)
    run(spark, landing, out, checkpoint)
    assert sessions.corrected_sessions(spark, out).count() == 0

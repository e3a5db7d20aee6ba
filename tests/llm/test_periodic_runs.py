"""Periodic runs of made-up texts against every period of every stretch."""

import random
import re

from pyspark.sql import functions as F

from padron.llm import periodic_runs


def plain_runs(own, least):
    runs, n = [], len(own)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and own[j] == own[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                runs.append((i, j + p - i, p))
            i = j + 1
    # A stretch counts with its smallest period alone.
    return sorted((r for r in runs if not any(q[0] <= r[0] and q[0] + q[1] >= r[0] + r[1] and q[2] < r[2] for q in runs)), key=lambda r: (r[0], r[2]))


def sequences():
    draw = random.Random(8)
    for size in 2, 3, 30:
        for _ in range(60):
            own = [draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFG"[:size]) for _ in range(draw.randrange(60))]
            if own and draw.random() < 0.7:
                a, p = draw.randrange(len(own)), draw.randrange(1, 9)
                own[a:a] = [own[(a + i % p) % len(own)] for i in range(draw.randrange(5 * p))]
            yield own


def test_runs_like_all_periods():
    some = 0
    for own in sequences():
        for least in 2, 12:
            want = plain_runs(own, least)
            assert periodic_runs.runs_of(own, least) == want, own
            some += len(want)
    assert some > 500


def test_texts(spark):
    texts = [" \t".join(own) + "\n" for own in sequences()] + [None, "", "\n ", "ñ " * 60_000 + "end", "中 文 x\u0000 " * 9]
    texts.append(" ".join(f"w{i}" for i in range(30_000)) * 2)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, runs int").repartition(4)
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("x"))
    for r in found.select("doc_id", "x.*", periodic_runs.longest_run(F.col("x.runs")).alias("longest")).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        want = plain_runs(own, 12) if len(own) < 1_000 else [(0, 60_000, 1)] if own[0] == "ñ" else []
        assert [tuple(run) for run in r.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.kept == " ".join(word for i, word in enumerate(own) if i not in gone)
        assert r.longest == min(r.runs, key=lambda run: (-run.length, run.start, run.period), default=None)
    assert docs.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0

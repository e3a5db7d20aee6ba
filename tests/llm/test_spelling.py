"""Spelling variants against all pairs of made-up words."""

import random

from pyspark.sql import functions as F

from padron.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts):
    out, near = {}, {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_words_like_all_pairs(spark, monkeypatch):
    draw = random.Random(2)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 8))) for _ in range(700)}
    long = "ab" * 3_000
    words |= {long, long + "b", long[:2_000] + long[2_001:], "x" * 40, "x" * 41, "x" * 42, "y" + "x" * 40}
    counts = {w: draw.choice([1, 1, 2, 4, 9, 70, 900]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n int")
    for limit in 100_000, 50:
        monkeypatch.setattr(spelling, "STATES_PER_TASK", limit)
        found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
        assert found == expected(counts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = ["Hello WORLD, hello worlds", "hello-Élan élan ÉLAN1Élan", None, "", "Hello " * 50_000, "tiny 中文"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in spelling.word_counts(F.col("text"), docs, min_letters=4, min_count=2).collect()}
    assert found == {"hello": 50_003, "Élan": 3}
    assert spelling.word_counts(F.col("text"), docs.limit(0)).count() == 0

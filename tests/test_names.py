from collections import Counter

import pyarrow as pa

from padron.operators.joins import CONF_ROWS_PER_TASK
from padron.operators.one_edit import _places, one_edit_groups
from padron.plans import names


def test_keys():
    # Made-up spellings.
    same = ["Lucía  Peña", " LUCI\u0301A\tPEN\u0303A ", "lucía\u00a0peña"]
    assert {names.normal_name(n) for n in same} == {"lucía peña"}
    assert names.normal_name("Lucia Pena") == "lucia pena" and names.normal_name("Groß") == "gross"
    assert [names.normal_name(n) for n in (None, "", " \u3000")] == [None] * 3


def test_people_who_share_a_name(spark, odd):
    for limit in None, "20":
        if limit:
            spark.conf.set(CONF_ROWS_PER_TASK, limit)
        try:
            rows = names.person_name_normalization_from(spark, odd).collect()
        finally:
            spark.conf.unset(CONF_ROWS_PER_TASK)
        counts = Counter(names.normal_name(r.nombre) for r in rows)
        assert len(rows) == sum(spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("personas", "censo"))
        for r in rows:
            assert r.clave == names.normal_name(r.nombre) == names.normal_name(r.clave)
            assert r.iguales == (counts[r.clave] if r.clave else None)


def test_names_one_error_apart(spark, odd):
    found = {r.clave: r for r in names.census_person_links_from(spark, odd).collect()}
    rows = names.people_and_census(spark, odd).collect()
    counts = Counter((r.registro, names.normal_name(r.nombre)) for r in rows)
    keys = {k for _, k in counts if k}
    # What each key becomes without one character, whole keys included.
    shorter = {}
    for k in keys:
        for i in range(len(k) if len(k) < 300 else 0):
            shorter.setdefault(k[:i] + k[i + 1 :], set()).add((k, i))
    near = {k: set() for k in keys}
    for rest, members in shorter.items():
        for k, i in members:
            for other, j in members:
                if i == j and k != other:
                    near[k].add(other)
            if rest in keys:
                near[k].add(rest)
                near[rest].add(k)
    assert {k: r.enlaces for k, r in found.items() if len(k) < 299} == {k: len(n) for k, n in near.items() if n and len(k) < 299}
    for k, r in found.items():
        assert (r.en_personas, r.en_censo) == (counts["personas", k], counts["censo", k])
        assert r.grupo <= k and all(found[n].grupo == r.grupo for n in near[k])
        assert found[r.grupo].grupo == r.grupo


def test_one_error_in_short_and_long_names(spark):
    long = "ab" * 5_000
    texts = ["ana", "anna", "an", "aan", "naa", "a", "b", "anb", "año", "😀no", "ano", long, long[:4_000] + long[4_001:], long + "xy", "ab ba"]
    found = {r.nombre: (r.links, r.smallest) for r in one_edit_groups(spark.createDataFrame([(t,) for t in texts], "nombre string"), "nombre").collect()}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and a[i + (len(a) == len(b)) :] == b[i + 1 :]

    near = {t: [u for u in texts if one_edit(t, u)] for t in texts}
    assert {t: n for t, (n, _) in found.items()} == {t: len(n) for t, n in near.items() if n}
    assert found["ana"][1] == found["😀no"][1] == "a" and found[long][1] == min(long, long[:4_000] + long[4_001:])
    assert one_edit_groups(spark.createDataFrame([], "nombre string"), "nombre").count() == 0


def test_a_text_gives_a_row_per_character_and_one_for_itself():
    batch = pa.RecordBatch.from_pydict({"id": [0, 1, 2], "text": ["ana", "", "eva maría"]})
    rows = pa.Table.from_batches(_places([batch])).group_by("id").aggregate([([], "count_all")]).to_pydict()
    assert dict(zip(rows["id"], rows["count_all"])) == {0: 4, 1: 1, 2: 10}

"""Labels of a small hand-checked sample: five people, each owning one vehicle.

Each row is (id, gender code, house flag, computer flag, cousins, siblings, nephews) with the
expected gender label, ownership label and family class worked out by hand from the rules.
"""

from padron.functions.labels import family_label, gender_label, ownership_label, relatives_map
from padron.plans import profile, stored

SAMPLE = [
    # Made-up people: totals just below, at and above the limit, all flag pairs, an unknown gender.
    (1, "F", 1, 1, 3, 2, 2, "Mujer", "Con Casa y Ordenador", "No Numerosa"),
    (2, "M", 1, 0, 4, 2, 2, "Hombre", "Con casa y Sin Ordenador", "Numerosa"),
    (3, "X", 0, 1, 0, 0, 0, "Otro Genero", "Sin Casa Pero Con Ordenador", "No Numerosa"),
    (4, "F", 0, 0, 1, 1, 4, "Mujer", "Sin Casa Ni Ordenador", "No Numerosa"),
    (5, "M", 0, 0, 12, 0, 1, "Hombre", "Sin Casa Ni Ordenador", "Numerosa"),
]


def _tables(spark):
    # Invented register around the sample: person i owns vehicle 110 + i.
    people = spark.createDataFrame(
        [(r[0], f"persona {r[0]}", r[1], 30, 170, 70, r[4], r[5], r[6]) for r in SAMPLE],
        "id_persona long, nombre string, genero string, edad int, altura int, peso int,"
        " primos int, hermanos int, sobrinos int",
    ).select(
        "id_persona", "nombre", "genero", "edad", "altura", "peso",
        relatives_map("primos", "hermanos", "sobrinos").alias("familiares"),
    )
    belongings = spark.createDataFrame(
        [(r[0], 110 + r[0], r[2], r[3]) for r in SAMPLE], "persona long, vehiculo long, casa tinyint, ordenador tinyint"
    )
    vehicles = spark.createDataFrame(
        [(110 + r[0], "coche", 4, f"{r[0]:04d} BCD", "gasolina") for r in SAMPLE],
        "n_serie long, tipo_vehiculo string, n_ruedas int, matricula string, combustible string",
    )
    return people, belongings, vehicles


def test_sample_labels(spark):
    people, belongings, vehicles = _tables(spark)
    joined = profile.matches(people, belongings, vehicles)
    got = {
        r.id_persona: (r.g, r.d, r.f)
        for r in joined.select(
            "id_persona",
            gender_label("genero").alias("g"),
            ownership_label("casa", "ordenador").alias("d"),
            family_label("familiares").alias("f"),
        ).collect()
    }
    assert got == {r[0]: (r[7], r[8], r[9]) for r in SAMPLE}


def test_sample_classification_of_stored_rows(spark):
    people, belongings, vehicles = _tables(spark)
    classified = stored.classify_families(stored.stored_rows(people, belongings, vehicles))
    got = {r.id_Persona: (r.genero, r.casa, r.Familia) for r in classified.collect()}
    assert got == {r[0]: (r[7], str(r[2]), r[9]) for r in SAMPLE}


def test_join_edges(spark):
    # Invented rows: a NULL key, an unknown person, an unknown vehicle, and two rows for one pair.
    people, _, vehicles = _tables(spark)
    belongings = spark.createDataFrame(
        [(None, 111, 1, 1), (99, 111, 1, 1), (1, 999, 1, 1), (1, 111, 1, 0), (1, 111, 1, 0), (2, None, 0, 0)],
        "persona long, vehiculo long, casa tinyint, ordenador tinyint",
    )
    rows = profile.matches(people, belongings, vehicles).collect()
    assert [(r.id_persona, r.n_serie) for r in rows] == [(1, 111), (1, 111)]

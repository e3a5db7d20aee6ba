"""The people overview, its anonymous release and the ownership trend against plain computations."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from padron.operators.joins import CONF_ROWS_PER_TASK
from padron.plans import overview
from padron.plans.names import normal_name
from tests.compare import assert_same_bag, duck_rows

GENDERS = {"M": "Hombre", "F": "Mujer"}
NO_HOUSE = {1: "Sin Casa Pero Con Ordenador"}
HOUSE = {1: "Con Casa y Ordenador", 0: "Con casa y Sin Ordenador"}


def label(casa, ordenador):
    return HOUSE.get(ordenador) if casa == 1 else NO_HOUSE.get(ordenador, "Sin Casa Ni Ordenador") if casa == 0 else None


def plain_overview(folder):
    """Per person: (name, age, gender, family, province, vehicles, house, computer, registered, label)."""
    def rows(sql):
        return duck_rows(folder, sql)[1]

    vehicles = {v for (v,) in rows("SELECT n_serie FROM vehiculos")}
    places, owned, latest = defaultdict(set), defaultdict(set), {}
    for person, province in rows("SELECT persona, provincia FROM domicilios"):
        places[person] |= {normal_name(province)} - {None}
    for person, vehicle, casa, ordenador, at in rows("SELECT persona, vehiculo, casa, ordenador, epoch_us(registrado) FROM pertenencias"):
        if vehicle in vehicles:
            owned[person].add(vehicle)
        if at is not None:
            flags = [-1000 if f is None else f for f in (casa, ordenador)]
            latest[person] = max(latest.get(person, ((-(2**63),), None)), ((at, *flags), (casa, ordenador)), key=lambda x: x[0])
    out = {}
    for person, name, gender, age, relatives in rows("SELECT id_persona, nombre, genero, edad, familiares FROM personas"):
        counts = [(relatives or {}).get(k) for k in ("primos", "hermanos", "sobrinos")]
        family = "Numerosa" if None not in counts and sum(counts) > 7 else "No Numerosa"
        when, (casa, ordenador) = latest.get(person, ((None,), (None, None)))
        province = next(iter(places[person])) if len(places[person]) == 1 else None
        out[person] = (
            name, age, GENDERS.get(gender, "Otro Genero"), family, province, len(owned[person]), casa, ordenador, when[0], label(casa, ordenador)
        )
    return out


@pytest.fixture(params=[None, "100"])
def hot_rows(spark, request):
    if request.param:
        spark.conf.set(CONF_ROWS_PER_TASK, request.param)
    yield
    spark.conf.unset(CONF_ROWS_PER_TASK)


def test_overview(spark, odd, hot_rows):
    found = overview.people_overview_from(spark, odd).selectExpr("*", "unix_micros(registrado) AS at").collect()
    plain = plain_overview(odd)
    assert len(found) == len(plain)
    for r in found:
        name, _, gender, family, province, vehicles, casa, ordenador, at, owns = plain[r.id_persona]
        assert (r.nombre, r.Genero, r.Familia, r.provincia, r.vehiculos) == (name, gender, family, province, vehicles)
        assert (r.casa, r.ordenador, r.at, r.DomicilioPropio) == (casa, ordenador, at, owns)


def test_release(spark, odd, hot_rows):
    people = [(p[4], p[2], None if p[1] is None else p[1] // 10 * 10, p[3], p[9]) for p in plain_overview(odd).values()]
    sizes = Counter(p[:3] for p in people)
    wide = Counter(p[1:3] for p in people if sizes[p[:3]] < 10)
    want = Counter((1, *p) for p in people if sizes[p[:3]] >= 10)
    want += Counter((2, None, *p[1:]) for p in people if sizes[p[:3]] < 10 and wide[p[1:3]] >= 10)
    found = Counter(map(tuple, overview.anonymous_people_release_from(spark, odd).collect()))
    assert found == want and {r[0] for r in found} == {1, 2}
    assert min(Counter(r[:4] for r in found.elements()).values()) >= 10


def test_trend(spark, odd, hot_rows):
    assert_same_bag(overview.ownership_trend_from(spark, odd), odd, overview.OWNERSHIP_TREND_SQL)


def test_trend_fills_months_and_settles_ties(spark):
    def at(*when):
        return datetime(*when, tzinfo=timezone.utc)

    rows = [
        (1, 9, 1, 1, at(2020, 1, 31, 23, 59)), (1, None, 0, 0, at(2020, 4, 1)), (1, None, 0, 0, at(2020, 4, 1)),
        (2, 9, 0, 1, at(2020, 2, 1)), (2, 8, 1, None, at(2020, 2, 1)),
        (None, 9, 1, 1, at(2019, 1, 1)), (3, 9, 1, 1, None),
    ]
    belongings = spark.createDataFrame(rows, "persona bigint, vehiculo bigint, casa tinyint, ordenador tinyint, registrado timestamp")
    found = {(r.mes.month, r.DomicilioPropio, r.personas) for r in overview.ownership_trend(belongings).collect()}
    both, none = "Con Casa y Ordenador", "Sin Casa Ni Ordenador"
    assert found == {(1, both, 1), (2, both, 1), (2, None, 1), (3, both, 1), (3, None, 1), (4, none, 1), (4, None, 1)}
    assert overview.ownership_trend(belongings.limit(0)).count() == 0


def test_nobody(spark, odd):
    people, vehicles, belongings, addresses = (
        spark.read.parquet(f"{odd}/{t}.parquet").limit(0) for t in ("personas", "vehiculos", "pertenencias", "domicilios")
    )
    assert overview.people_overview(people, vehicles, belongings, addresses).count() == 0
    assert overview.anonymous_people(people, belongings, addresses).count() == 0

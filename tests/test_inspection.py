"""Flag periods, places and column profiles."""

import datetime as dt
import random

from padron.plans import columns, history, places
from padron.plans.names import normal_name
from padron.schemas import PERSONAS, PERTENENCIAS
from padron.sources.register import Register
from tests.compare import assert_same_bag, bag


def test_flag_history_equals_sql(spark, odd, sf0001):
    for folder in odd, sf0001:
        assert_same_bag(history.belongings_flag_history_from(spark, folder), folder, history.BELONGINGS_FLAG_HISTORY_SQL)


def test_flag_history_across_months(spark):
    # Made-up registrations of one pair, often unchanged over whole months.
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for step in 3, 40:
        days, flags, rows = 0, (1, None), []
        for _ in range(150):
            days += draw.randint(1, step)
            flags = draw.choice([flags] * 4 + [(0, 1), (1, 0), (1, None)])
            rows.append((1, 2, *flags, start + dt.timedelta(days=days)))
        want = [r for i, r in enumerate(rows) if not i or r[2:4] != rows[i - 1][2:4]]
        ends = [r[4] for r in want[1:]] + [None]
        draw.shuffle(rows)
        got = history.belongings_flag_history(spark.createDataFrame(rows + rows[:20], PERTENENCIAS)).collect()
        by_start = sorted(got, key=lambda r: r.desde)
        assert [(r.casa, r.ordenador) for r in by_start] == [r[2:4] for r in want]
        seconds = [None if r.hasta is None else r.hasta.timestamp() for r in by_start]
        assert seconds == [None if e is None else e.timestamp() for e in ends]


def test_places_like_a_plain_count(spark, odd):
    reg = Register(spark, odd)
    people = {r[0] for r in reg.personas.select("id_persona").collect()}
    vehicles = {r[0] for r in reg.vehiculos.select("n_serie").collect()}
    homes = {}
    for r in reg.table("domicilios").collect():
        homes.setdefault(r.persona, set()).add((normal_name(r.provincia), normal_name(r.ciudad)))
    groups = {}
    for r in reg.pertenencias_raw.collect():
        if r.persona in people and r.vehiculo in vehicles:
            for province, town in homes.get(r.persona, {(None, None)}):
                for group in (0, None, None), (1, province, None), (2, province, town):
                    owners, owned = groups.setdefault(group, (set(), set()))
                    owners.add(r.persona)
                    owned.add(r.vehiculo)
    want = [(*group, len(owners), len(owned)) for group, (owners, owned) in groups.items()]
    assert bag(places.vehicles_by_place_report_from(spark, odd).collect()) == bag(want)


def test_column_profile(spark):
    # Made-up people.
    rows = [
        (1, "Ana", "", 3, 1, None, {"a": 1, "b": None}),
        (1, "ana", " 　", 3, 2, None, {"b": None, "a": 1}),
        (2, None, "\t", None, 3, None, {"a": 1}),
    ]
    got = {r.columna: tuple(r)[2:] for r in columns.column_profile(spark.createDataFrame(rows, PERSONAS), "personas").collect()}
    assert got == {
        "id_persona": (3, 0, 0, 2), "nombre": (3, 1, 0, 2), "genero": (3, 0, 3, 3), "edad": (3, 1, 0, 1),
        "altura": (3, 0, 0, 3), "peso": (3, 3, 0, 0), "familiares": (3, 0, 0, 2),
    }
    empty = columns.column_profile(spark.createDataFrame([], PERSONAS), "personas").collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0, 0)} and len(empty) == 7


def test_column_profile_of_all_tables(spark, odd):
    reg = Register(spark, odd)
    got = columns.table_column_profile_from(spark, odd).collect()
    assert len(got) == sum(len(reg.table(t).columns) for t in columns.PROFILED_TABLES)
    for r in got:
        values = [v[0] for v in reg.table(r.tabla).select(r.columna).collect()]
        known = [tuple(sorted(v.items())) if isinstance(v, dict) else v for v in values if v is not None]
        blank = sum(isinstance(v, str) and not normal_name(v) for v in known)
        assert tuple(r)[2:] == (len(values), len(values) - len(known), blank, len(set(known))), r

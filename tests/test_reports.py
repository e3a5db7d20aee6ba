import pytest
from pyspark.sql import functions as F

from padron.plans import counts, quality
from tests.compare import duck_rows


def _schema(df):
    return ", ".join(f"{n} {t}" for n, t in df.dtypes)


def test_distinct_owners_within_five_percent(spark, odd):
    df = counts.distinct_owners_approx_from(spark, odd)
    assert _schema(df) == "tipo_vehiculo string, personas_aprox double"
    got = {r[0]: r[1] for r in df.collect()}
    _, exact = duck_rows(odd, """
        SELECT v.tipo_vehiculo, COUNT(DISTINCT p.id_persona)
        FROM pertenencias b JOIN personas p ON p.id_persona = b.persona
        JOIN vehiculos v ON v.n_serie = b.vehiculo GROUP BY 1""")
    assert set(got) == {k for k, _ in exact}
    for kind, n in exact:
        assert abs(got[kind] - n) <= 0.05 * n, (kind, got[kind], n)


def test_numeric_text(spark):
    from padron.functions.labels import is_numeric

    good = ["1", " 2.5 ", "1e3", "+.5", "-7.", "08001"]
    bad = ["NaN", "inf", "1d", "$", "1,0", "", " ", None, "12\n", "1 2", "٣"]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = {r.v: r.n for r in df.select("v", is_numeric("v").alias("n")).collect()}
    assert all(got[v] is True for v in good)
    assert all(got[v] is False for v in bad)


def test_fold_text_composes_accents(spark):
    from padron.functions.labels import fold_text

    # Composed, decomposed, upper-case and padded spellings of one fuel name, and a near miss.
    values = ["el\u00e9ctrico", "ele\u0301ctrico", " ELE\u0301CTRICO ", "\u00c9lectrico", "electrico"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    folded = [r.f for r in df.select(fold_text("v").alias("f")).collect()]
    assert folded[:3] == ["el\u00e9ctrico"] * 3
    assert folded[3] == "\u00e9lectrico"
    assert folded[4] == "electrico"


def test_ownership_truth_table(spark):
    from padron.functions.labels import ownership_label

    flags = [0, 1, 2, None]
    df = spark.createDataFrame([(c, o) for c in flags for o in flags], "casa tinyint, ordenador tinyint")
    got = {(r.casa, r.ordenador): r.l for r in df.select("casa", "ordenador", ownership_label().alias("l")).collect()}
    for o in flags:
        assert got[(0, o)] == ("Sin Casa Pero Con Ordenador" if o == 1 else "Sin Casa Ni Ordenador")
        assert got[(2, o)] is None and got[(None, o)] is None
    assert got[(1, 1)] == "Con Casa y Ordenador"
    assert got[(1, 0)] == "Con casa y Sin Ordenador"
    assert got[(1, 2)] is None and got[(1, None)] is None


def test_orphans_are_written_apart(spark, sf0001):
    from padron.plans.profile import bridge_hot_keys
    from padron.sources.register import Register
    from padron.session import work_path

    reg = Register(spark, sf0001)
    judged = quality.orphan_reason(reg.pertenencias, reg.personas, reg.vehiculos, bridge_hot_keys(reg.pertenencias))
    out = work_path(spark, "test-quarantine")
    matched, quarantined = quality.write_quarantine(judged, out)
    n_matched = spark.read.parquet(matched).count()
    n_quarantined = spark.read.parquet(quarantined).count()
    assert n_matched + n_quarantined == reg.pertenencias.count()
    assert spark.read.parquet(quarantined).where(F.col("motivo").isNull()).count() == 0


def test_hot_keys_are_found_and_bounded(spark, odd):
    from padron.operators.joins import find_hot_keys
    from padron.sources.register import Register

    bridge = Register(spark, odd).pertenencias_raw
    hot = find_hot_keys(bridge, ["persona", "vehiculo"], rows_per_task=40)
    _, counts = duck_rows(odd, "SELECT persona, COUNT(*) FROM pertenencias WHERE persona IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 40")
    assert hot["persona"] == {p: -(-n // 40) for p, n in counts}
    total = bridge.count()
    assert len(hot["persona"]) <= total // 40

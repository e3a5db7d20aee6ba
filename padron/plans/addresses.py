"""Address cleaning: one spelling per place name, five-digit postcodes and one ordinal sign on doors.

Place names (country, province, town) are grouped by a spelling key that ignores case, surrounding
spaces and accents, so 'España', 'ESPAÑA', 'Espana' and ' España' share one key; each key's
canonical spelling is its most frequent trimmed spelling (the greater one on a tie). In provinces and
towns ñ is a letter of its own, as places may differ in nothing else; no two countries do. The votes are
counted with partial aggregation and stored, and their totals tell which keys are hot, so the join back
to the rows needs no extra pass to salt a name that almost every row shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.joins import balanced_join, hot_keys_of_counts, keep_row_identity
from padron.session import checkpoint_root
from padron.sources.register import Register

# Accented lower-case letters and the plain letters they are keyed under, position by position.
ACCENTED = "áàâäãéèêëíìîïóòôöõúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"

PLACE_COLUMNS = ("pais", "provincia", "ciudad")


def spelling_key(text: Column, keep_enye: bool) -> Column:
    """Lower-case, trimmed, accent-free form of a name; NULL for NULL or blank names.

    Combining marks (accents written apart from their letter) are dropped, and accented letters
    are replaced by their plain letter; ñ, however it is written, stays or becomes n.
    """
    composed = F.replace(F.lower(F.trim(text)), F.lit("n\u0303"), F.lit("ñ"))
    folded = F.translate(F.regexp_replace(composed, "[\u0300-\u036f]", ""), ACCENTED, PLAIN)
    if not keep_enye:
        folded = F.translate(folded, "ñ", "n")
    return F.when(folded != "", folded)


def canonical_spellings(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by the most frequent spelling among names of its key."""
    checkpoint_root(df.sparkSession)
    key, spelling = f"_{column}_key", f"_{column}_spelling"
    keyed = df.withColumn(key, spelling_key(F.col(column), column != "pais"))
    votes = (
        keyed.where(F.col(key).isNotNull())
        .groupBy(key, F.trim(F.col(column)).alias(spelling))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = votes.groupBy(F.col(key).alias(f"{key}_b")).agg(
        F.max(F.struct("n", spelling)).alias("top"), F.sum("n").alias("rows")
    )
    best = best.select(f"{key}_b", F.col(f"top.{spelling}").alias(spelling), "rows").checkpoint()
    hot = hot_keys_of_counts(best, f"{key}_b", "rows")
    joined = balanced_join(keyed, best.drop("rows"), key, f"{key}_b", how="left", hot=hot)
    return joined.withColumn(column, F.col(spelling)).drop(key, f"{key}_b", spelling)


def postcode(c_postal: Column) -> Column:
    """Five-digit postcode: spaces trimmed, a lost leading zero restored to four digits, else NULL."""
    t = F.trim(c_postal)
    return F.when(t.rlike(r"\A[0-9]{5}\z"), t).when(t.rlike(r"\A[0-9]{4}\z"), F.concat(F.lit("0"), t))


def door(puerta: Column) -> Column:
    """Door with the ordinal sign unified: a degree sign or letter 'o' right after a digit becomes
    'º' ('3°' and '2o' as '3º' and '2º'); spaces trimmed; blank as NULL."""
    t = F.regexp_replace(F.trim(puerta), "(?<=[0-9])[°o]", "º")
    return F.when(t != "", t)


def normalized_addresses(domicilios: DataFrame) -> DataFrame:
    """Every address row, repeats kept, with place names, postcode and door in one spelling."""
    rows = domicilios.select(*keep_row_identity(domicilios, "persona", *PLACE_COLUMNS, "c_postal", "puerta"))
    for column in PLACE_COLUMNS:
        rows = canonical_spellings(rows, column)
    return rows.select(
        "persona", *PLACE_COLUMNS,
        postcode(F.col("c_postal")).alias("c_postal"),
        door(F.col("puerta")).alias("puerta"),
    )


def _key_sql(column: str) -> str:
    # Out of reach of strip_accents for a moment, ñ stays a letter of its own.
    name = f"replace(lower(nfc_normalize(trim({column}, ' '))), 'ñ', chr(1))"
    return f"replace(strip_accents({name}), chr(1), '{'n' if column == 'pais' else 'ñ'}')"


def _canonical_sql(column: str) -> str:
    key = _key_sql(column)
    return f"""
  {column}_votes AS (
    SELECT {key} AS k, trim({column}, ' ') AS v, COUNT(*) AS n FROM domicilios
    WHERE {key} <> '' GROUP BY 1, 2),
  {column}_best AS (
    SELECT k, v FROM (
      SELECT k, v, ROW_NUMBER() OVER (PARTITION BY k ORDER BY n DESC, v DESC) AS r FROM {column}_votes)
    WHERE r = 1)"""


NORMALIZED_ADDRESSES_SQL = f"""
WITH {",".join(_canonical_sql(c) for c in PLACE_COLUMNS)}
SELECT d.persona, pb.v AS pais, vb.v AS provincia, cb.v AS ciudad,
       CASE WHEN regexp_full_match(trim(d.c_postal, ' '), '[0-9]{{5}}') THEN trim(d.c_postal, ' ')
            WHEN regexp_full_match(trim(d.c_postal, ' '), '[0-9]{{4}}') THEN '0' || trim(d.c_postal, ' ')
       END AS c_postal,
       NULLIF(regexp_replace(trim(d.puerta, ' '), '([0-9])[°o]', '\\1º', 'g'), '') AS puerta
FROM domicilios d
LEFT JOIN pais_best pb ON pb.k = {_key_sql("pais")}
LEFT JOIN provincia_best vb ON vb.k = {_key_sql("provincia")}
LEFT JOIN ciudad_best cb ON cb.k = {_key_sql("ciudad")}
"""


def normalized_addresses_from(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned addresses of the register in ``folder``."""
    return normalized_addresses(Register(spark, folder).domicilios)

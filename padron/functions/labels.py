"""Column expressions that decode, label and classify register rows.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and can
be used in ``select``, ``where`` and SQL alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes and their labels; anything else, NULL included, is the default label.
GENDER_LABELS = {"M": "Hombre", "F": "Mujer"}
GENDER_DEFAULT = "Otro Genero"

# Ownership labels by (house flag, computer flag); the lower-case "casa" in the second is intended.
HOUSE_AND_COMPUTER = "Con Casa y Ordenador"
HOUSE_NO_COMPUTER = "Con casa y Sin Ordenador"
NO_HOUSE_COMPUTER = "Sin Casa Pero Con Ordenador"
NO_HOUSE_NO_COMPUTER = "Sin Casa Ni Ordenador"

# Relations counted in the relatives map, and the family-size rule.
RELATIVE_KEYS = ("primos", "hermanos", "sobrinos")
LARGE_FAMILY_ABOVE = 7
LARGE_FAMILY = "Numerosa"
SMALL_FAMILY = "No Numerosa"

# A number, optionally signed, with optional decimals and exponent; the whole trimmed text must match.
NUMERIC_TEXT = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_codes(code: Column | str, labels: dict[str, str], default: str | None) -> Column:
    """Map exact code values to labels; every other value, NULL included, gives ``default``."""
    code = _col(code)
    expr = None
    for key, label in labels.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(F.lit(default))


def gender_label(genero: Column | str = "genero") -> Column:
    """'Hombre' for exactly 'M', 'Mujer' for exactly 'F', else 'Otro Genero' (case and spaces count)."""
    return decode_codes(genero, GENDER_LABELS, GENDER_DEFAULT)


def ownership_label(casa: Column | str = "casa", ordenador: Column | str = "ordenador") -> Column:
    """House/computer label of a belonging.

    Only the no-house branch has a default: a house flag of 1 with a computer flag other than 0 or 1
    gives NULL, and a house flag other than 0 or 1 (NULL included) gives NULL.
    """
    casa, ordenador = _col(casa), _col(ordenador)
    with_house = F.when(ordenador == 1, HOUSE_AND_COMPUTER).when(ordenador == 0, HOUSE_NO_COMPUTER)
    without_house = F.when(ordenador == 1, NO_HOUSE_COMPUTER).otherwise(NO_HOUSE_NO_COMPUTER)
    return F.when(casa == 1, with_house).when(casa == 0, without_house)


def relative_count(familiares: Column | str, key: str) -> Column:
    """Value of ``key`` in the relatives map; NULL when the map or the key is missing."""
    return F.try_element_at(_col(familiares), F.lit(key))


def relatives_map(primos: Column | str, hermanos: Column | str, sobrinos: Column | str) -> Column:
    """Relatives map with exactly the three keys; a NULL count stays under its key as NULL."""
    values = (primos, hermanos, sobrinos)
    pairs = []
    for key, value in zip(RELATIVE_KEYS, values):
        pairs += [F.lit(key), _col(value).cast("int")]
    return F.create_map(*pairs)


def family_total(familiares: Column | str = "familiares") -> Column:
    """primos + hermanos + sobrinos as BIGINT; NULL if the map, a key or a value is missing.

    Adding in 64 bits keeps 2147483647 + 1 from overflowing; missing counts are not taken as zero.
    """
    total = None
    for key in RELATIVE_KEYS:
        term = relative_count(familiares, key).cast("bigint")
        total = term if total is None else total + term
    return total


def threshold_label(value: Column | str, above: int, label_above: str, label_else: str) -> Column:
    """``label_above`` when value is strictly greater than ``above``; otherwise, NULL included, the other."""
    return F.when(_col(value) > above, label_above).otherwise(label_else)


def family_label(familiares: Column | str = "familiares") -> Column:
    """'Numerosa' when the family total is above 7, else 'No Numerosa' (a NULL total included)."""
    return threshold_label(family_total(familiares), LARGE_FAMILY_ABOVE, LARGE_FAMILY, SMALL_FAMILY)


def is_numeric(text: Column | str) -> Column:
    """True when the text, after trimming surrounding spaces, is wholly a decimal number.

    Never NULL: NULL and '' are not numeric, nor 'NaN', 'inf', '1d' or '1,0'. Only ASCII digits count,
    and the anchors are absolute so a trailing newline does not pass.
    """
    return F.coalesce(F.trim(_col(text)).rlike(rf"\A(?:{NUMERIC_TEXT})\z"), F.lit(False))


# Spanish letters written as a base letter and a combining mark, with their composed form. These
# are the canonical compositions that can occur in the register's Spanish text.
_COMBINING_TO_COMPOSED = {
    "a\u0301": "\u00e1", "e\u0301": "\u00e9", "i\u0301": "\u00ed", "o\u0301": "\u00f3", "u\u0301": "\u00fa",
    "A\u0301": "\u00c1", "E\u0301": "\u00c9", "I\u0301": "\u00cd", "O\u0301": "\u00d3", "U\u0301": "\u00da",
    "u\u0308": "\u00fc", "U\u0308": "\u00dc", "n\u0303": "\u00f1", "N\u0303": "\u00d1",
}


def compose_accents(text: Column | str) -> Column:
    """Compose Spanish accented letters written in decomposed (NFD) form into single characters.

    Spark has no Unicode normalization function; for Spanish text the canonical composition reduces
    to these pairs. Rows without a combining mark skip the replacements.
    """
    text = _col(text)
    composed = text
    for pair, letter in _COMBINING_TO_COMPOSED.items():
        composed = F.regexp_replace(composed, pair, letter)
    return F.when(text.rlike("[\u0300-\u036f]"), composed).otherwise(text)


def fold_text(text: Column | str) -> Column:
    """Trim surrounding spaces, compose accents and lower-case, for matching free text to a term."""
    return F.lower(compose_accents(F.trim(_col(text))))

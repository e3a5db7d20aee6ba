"""Personal data replaced by surrogates: other values of the same type and form.

Detected are e-mail addresses, telephone, card, bank account and social security numbers, IP
addresses, passwords, tokens and access keys, and names of people: after a title, after words like
"my name is", and where a common given name stands before a surname. A name that has none of these
in its text stays. Each distinct value gets one surrogate, derived from a secret key, so a person who
occurs twice is still one person, in any document and any spelling. A surrogate has the form of its
original: digits stand for digits, letters for letters of the same script and case, valid card and
account numbers stay valid, and a name keeps the gender that its title or given name tells. Initials
become short names, as there are too few letters for one each.

Two values must not share a surrogate, and no surrogate may be another value of the corpus, of
whatever type. The distinct values are checked for both in Spark, and those that clash are drawn again. Clashes are
few, so texts are rewritten where they are; only what was drawn again is joined to them.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.session import checkpoint_root, work_path

# Redraws of a value until the check gives up. Each makes the surrogate longer, so that even the shortest
# values find one of their own; only card and account numbers and IP addresses keep their length.
MAX_DRAWS = 50

# Titles by the gender that they tell, if any.
TITLES = {
    "given": "Dr Prof Professor Doctor Dra Доктор",
    "f": "Mrs Ms Miss Madame Mme Frau Señora Sra Doña Госпожа Κυρία",
    "m": "Mr Sir Monsieur Herr Señor Sr Don Господин Κύριος",
}
# Common given names by gender, without those that are often other words or places.
GIVEN_NAMES = {
    "f": """Alice Amanda Amy Ana Andrea Angela Anna Anne Barbara Beatriz Brenda Carmen Carol Caroline Catherine Claudia
        Cristina Cynthia Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Eva Fatima Hannah Heather Helen Ingrid
        Isabel Jane Janet Jennifer Jessica Joan Julia Julie Karen Katherine Laura Linda Lisa Lucia Margaret Maria Marie
        María Martha Melissa Michelle Monica Nancy Natalia Nicole Olga Olivia Pamela Patricia Rachel Rebecca Ruth Sandra
        Sarah Sharon Sofia Sophie Stephanie Susan Svetlana Teresa Ursula Анна Елена Мария Ольга Наталья Ελένη Μαρία""",
    "m": """Aaron Adam Ahmed Alan Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles
        Christopher Daniel David Dennis Diego Dimitri Donald Edward Eric Fernando Francisco George Gregory Hans Heinrich
        Henry Igor Ivan James Javier Jason Jean Jeffrey John Jonathan Jorge Jose José Joseph Joshua Juan Jürgen Kenneth
        Kevin Klaus Larry Luis Manuel Matthew Michael Miguel Mohammed Nicholas Pablo Patrick Paul Pedro Peter Philip
        Pierre Rafael Richard Robert Ronald Samuel Sergei Stefan Stephen Steven Thomas Timothy Walter William Wolfgang
        Александр Иван Сергей Γιώργος Νίκος""",
}
GENDERS = {name.casefold(): gender for gender, names in GIVEN_NAMES.items() for name in names.split()}
# What people say before their own name, in lower case.
INTRODUCTIONS = [
    "my name is ", "my name's ", "i am called ", "full name: ", "mi nombre es ", "me llamo ", "mein name ist ", "ich heiße ",
    "mon nom est ", "je m'appelle ", "mi chiamo ", "меня зовут ", "με λένε ",
]
# Letters with apostrophes, as in O'Brien, but without endings, as in Smith's.
LETTERS = r"(?:[^\W\d_]|['’](?!(?i:s|ll|d|ve|re|m|t)\b)[^\W\d_])+"
NAME = rf"[^\W\d_a-z]{LETTERS}"
CAPITAL = r"\b[^\W\d_a-zß-öø-ÿά-ώа-џ]"
INITIALS = rf"(?:{CAPITAL}(?:\.[ -]?|[ -]))*"
INITIAL = re.compile(rf"{CAPITAL}(?:\.|(?=[ -]))")
# Each word that may repeat a name, with the initials before it; after d'Anne comes Anne.
WORD = re.compile(rf"(?P<initials>(?:{CAPITAL}\.[ -]?)*)\b(?=(?P<word>{LETTERS})\b)[^\W\d_]+")
FULL_NAME = rf"(?P<name>{INITIALS}{NAME}(?:[ -]{INITIALS}{NAME}){{0,2}})"
TITLED_NAME = re.compile(rf"\b(?:{'|'.join(f'(?P<{kind}>{"|".join(titles.split())})' for kind, titles in TITLES.items())})\b\.? {FULL_NAME}")
INTRODUCED_NAME = re.compile(rf"(?i:\b(?:{'|'.join(INTRODUCTIONS)})){FULL_NAME}")
# Two capitalised words, or one and an initial; the first may be a given name.
CAPITALISED = re.compile(rf"{CAPITAL[2:]}(?<!\w\w)[^\W\d_]+(?=[ -]{CAPITAL[2:]})")
GIVEN_AND_SURNAME = re.compile(FULL_NAME)
TITLED = re.compile(rf"(?:{'|'.join(title for some in TITLES.values() for title in some.split())})\.? ")
# Only lines with one of these characters can hold the other types.
ANCHOR = re.compile(r"[\d@=:]")
TYPES = re.compile(
    r"""(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?i:password|passwd|pwd|token|secret|api[_-]?key)["']?\s*[=:]\s*["']?(?P<secret>[^\s"']*[^\W_])
    |(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)
    |(?<![\w:])(?P<ipv6>(?=[\da-fA-F:]*\d)(?:[\da-fA-F]{0,4}:){2,7}[\da-fA-F]{1,4})(?![\w:])
    |(?<![\w])(?P<iban>(?=(?:[A-Z ]*\d){10})[A-Z]{2}\d\d(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})?)(?![\w])
    |(?<![\w-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])
    |(?<![\w])(?P<card>\d(?:[ -]?\d){12,18})(?![\w])
    |(?<![\w])(?:\+\d{1,3}[ .-]?(?=[\d(])|(?=\(\d|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)|0\d{2,4}[ .-]\d{3,4}[ .-]?\d{3,4}(?!\w)|0\d(?:[ .]\d\d){4}(?!\w)))(?P<phone>(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4})(?![\w])
    |(?<![\w])(?P<key>(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{20,})(?![\w])""",
    re.VERBOSE,
)
# Fewer digits than this are no telephone number.
PHONE_DIGITS = 9
ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
SYLLABLES = {
    0: ("bal cor den fal gar hel jor kel lam mar nor pel ros sal tor val wen zan".split(), {"f": "ina", "m": "on", "initial": "i"}),
    1: ("бел вор гор дан кор лав мир нов пол рад сав тар".split(), {"f": "ина", "m": "ан", "initial": "и"}),
    2: ("βαλ γερ δαμ θεο καλ λεω μαρ νικ παν ρον στεφ φιλ".split(), {"f": "ία", "m": "ος", "initial": "ι"}),
}
VALUES = "array<struct<kind: string, value: string>>"


def _script(text: str) -> int:
    """The alphabet of a text's first letter: Latin, Cyrillic or Greek."""
    first = next((c.lower() for c in text if c.isalpha()), "a")
    return 1 if "Ѐ" <= first <= "ԯ" else 2 if "Ͱ" <= first <= "Ͽ" else 0


def _spelling(name: str) -> str:
    """What all spellings of a name have in common."""
    return name.casefold().replace("’", "'")


def _people(text: str) -> Iterator[tuple[tuple[int, int], list[str], str | None]]:
    """The place and words of full names, and what a title before them tells; titled names come first."""
    for m in TITLED_NAME.finditer(text) if TITLED.search(text) else ():
        yield m.span("name"), re.findall(NAME, m["name"]), m.lastgroup if m.lastgroup != "name" else next(k for k in TITLES if m[k])
    if any(map(text.lower().__contains__, INTRODUCTIONS)):
        for m in INTRODUCED_NAME.finditer(text):
            yield m.span("name"), re.findall(NAME, m["name"]), None
    for m in CAPITALISED.finditer(text):
        if m[0].casefold() in GENDERS and (name := GIVEN_AND_SURNAME.match(text, m.start())):
            parts = re.findall(NAME, name["name"])
            if len(parts) > 1:
                yield name.span(), parts, None


def _roles(parts: list[str], title: str | None) -> dict[str, str]:
    """What each word of a full name is: a given name by gender, or a surname."""
    *given, last = map(_spelling, parts)
    alone = GENDERS.get(last, "surname") if title is None and not given else "surname"
    return {last: alone} | {p: title if title in ("f", "m") else GENDERS.get(p, "given") for p in given}


def find_values(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of all personal data, in order and apart. The value is the same for
    all spellings: digits alone, or lower case."""
    found, at = [], 0
    while anchor := ANCHOR.search(text, at):
        start = max(text.rfind("\n", 0, anchor.start()) + 1, at)
        at = text.find("\n", anchor.start()) + 1 or len(text)
        for m in TYPES.finditer(text, start, at):
            kind = m.lastgroup
            value = m[kind].lower() if kind == "email" else m[kind]
            if kind in ("phone", "card"):
                value = re.sub(r"\D", "", value)
            elif kind == "iban":
                value = value.replace(" ", "")
            elif kind == "ipv6":
                value = _ipv6(value)
            if value and (kind != "phone" or len(value) >= PHONE_DIGITS):
                found.append((*m.span(kind), kind, value))
    names: dict[str, str] = {}
    initials = []
    for place, parts, title in _people(text):
        names = _roles(parts, title) | names
        initials.append(place)
    taken = {i for a, b, *_ in found for i in range(a, b)} if names else ()
    # A name that is revealed once is replaced wherever the text repeats it, in upper or lower case.
    for m in WORD.finditer(text) if names else ():
        value = _spelling(m["word"])
        if value in names and m.start("word") not in taken:
            found.append((*m.span("word"), "name-" + names[value], value))
            initials.append(m.span("initials"))
    places = {i.span() for span in initials for i in INITIAL.finditer(text, *span)}
    found += [(a, b, "name-initial", _spelling(text[a])) for a, b in places if a not in taken]
    return sorted(found)


def _draw(key: str, kind: str, value: str, turn: int) -> Iterator[int]:
    """An endless stream of keyed numbers for a value."""
    block = 0
    while True:
        yield from hashlib.blake2b(f"{kind}\0{value}\0{turn}\0{block}".encode(), key=key.encode()[:64]).digest()
        block += 1


def _alike(text: str, draw: Iterator[int]) -> str:
    """Other letters and digits in the place of those of ``text``; hexadecimal text stays so."""
    letters = "abcdef" if re.fullmatch(r"(?i)(?=.*\d)[\da-f]+", text) else ""
    out = []
    for c in text:
        if c.isdigit():
            c = str(next(draw) % 10)
        elif c.isalpha():
            own = letters or ALPHABETS[_script(c)]
            new = own[next(draw) % len(own)]
            c = new.upper() if c.isupper() else new
        out.append(c)
    return "".join(out)


def _check_sum(digits: str) -> int:
    """The sum by which card numbers are checked; that of a valid number ends in 0."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _ipv6(text: str) -> str:
    """The shortest spelling of an IPv6 address, or nothing if ``text`` is none."""
    try:
        return str(ipaddress.IPv6Address(text))
    except ValueError:
        return ""


def _account_check(account: str) -> int:
    """The remainder by which account numbers (IBAN) are checked; that of a valid number is 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def surrogate(key: str, kind: str, value: str, turn: int = 0) -> str:
    """The surrogate of a value; each ``turn`` gives another one."""
    draw = _draw(key, kind, value, turn)
    if kind == "email":
        local, _, domain = value.partition("@")
        host, known, rest = re.fullmatch(r"((?:[\w-]+\.)*?)((?:example\.)?)([\w-]+)", domain).groups()
        return _alike(local + "x" * turn, draw) + "@" + _alike(host, _draw(key, "domain", domain, 0)) + known + rest
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 223 if i == 0 else next(draw)) for i in range(4))
    if kind == "card":
        new = _alike(value, draw)
        return new if _check_sum(value) % 10 else new[:-1] + str(-_check_sum(new[:-1] + "0") % 10)
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(bytes([0x20, *(next(draw) for _ in range(15))])))
    if kind == "iban":
        new = value[:2] + "00" + "".join(_alike(c, draw) for c in value[4:])
        return f"{new[:2]}{98 - _account_check(new):02}{new[4:]}" if _account_check(value) == 1 else new[:2] + _alike(value[2:4], draw) + new[4:]
    if kind.startswith("name-"):
        syllables, endings = SYLLABLES[_script(value)]
        middle = "".join(syllables[next(draw) % len(syllables)] for _ in range(2 + turn + (kind == "name-surname")))
        return middle + endings.get(kind[5:], "")
    return _alike(value, draw) + "".join(str(next(draw) % 10) for _ in range(turn))


def _formed(new: str, old: str, kind: str) -> str:
    """A surrogate in the form that its value has in a text."""
    if kind in ("phone", "card"):
        digits = iter(new)
        return "".join([*(next(digits) if c.isdigit() else c for c in old), *digits])
    if kind == "iban":
        signs = iter(new)
        return "".join(c if c == " " else next(signs) for c in old)
    if kind.startswith("name-") or kind == "email":
        return new.upper() if old[kind != "email" :].isupper() else new.title() if kind != "email" and old[0].isupper() else new
    return new


def _values(text: Column) -> Column:
    @F.arrow_udf(VALUES)
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for texts in batches:
            yield pa.array([[{"kind": k, "value": v} for *_, k, v in find_values(x.as_py() or "")] for x in texts], kind)

    return values(text)


def _surrogates(key: str, kind: Column, value: Column, turn: Column) -> Column:
    @F.arrow_udf("string")
    def surrogates(kinds: pa.Array, values: pa.Array, turns: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), turns.to_pylist(), strict=True)
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    return surrogates(kind, value, turn)


def drawn_again(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, turn) of the distinct ``values`` whose first surrogate clashes, with the turn
    that gives one of their own."""
    real = values.select(F.col("value").alias("new")).distinct()
    pending, settled = values.withColumn("turn", F.lit(0)), None
    for _ in range(MAX_DRAWS):
        drawn = pending.withColumn("new", _surrogates(key, F.col("kind"), F.col("value"), F.col("turn"))).withColumn("late", F.lit(1))
        rows = drawn if settled is None else drawn.unionByName(settled.withColumn("late", F.lit(0)))
        # The first to hold a surrogate keeps it, unless the corpus has it as a value.
        owners = rows.groupBy("new").agg(F.min(F.struct("late", "kind", "value")).alias("owner"), F.count("*").alias("n"))
        owners = owners.join(real.withColumn("real", F.lit(True)), "new", "left")
        taken = owners.where("n > 1 or real").select("new", F.when(F.col("real").isNull(), F.struct("owner.kind", "owner.value")).alias("owner"), F.lit(True).alias("clash"))
        checked = drawn.drop("late").join(taken, "new", "left").withColumn(
            "again", F.col("clash").isNotNull() & ~F.coalesce(F.col("owner") == F.struct("kind", "value"), F.lit(False))
        ).select("kind", "value", "turn", "new", "again").checkpoint()
        done = checked.where("not again").drop("again")
        settled = done if settled is None else settled.unionByName(done)
        pending = checked.where("again").select("kind", "value", (F.col("turn") + 1).alias("turn"))
        if pending.isEmpty():
            return settled.where("turn > 0").select("kind", "value", "turn")
    raise RuntimeError(f"some values still share a surrogate after {MAX_DRAWS} draws")


def replace_values(text: str, key: str, turns: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many there are."""
    out, at, n = [], 0, 0
    for start, end, kind, value in find_values(text):
        if start >= at:
            new = surrogate(key, kind, value, turns.get((kind, value), 0))
            out += [text[at:start], _formed(new, text[start:end], kind)]
            at, n = end, n + 1
    return "".join([*out, text[at:]]), n


def with_surrogates(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with surrogates for personal data in ``text``, and all other columns as they are.

    ``count`` names a further column for the number of surrogates. Null and empty texts stay as they
    are, with none. Equal values have equal surrogates under one ``key`` and corpus.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    found = docs.select(F.xxhash64(text).alias("own"), _values(F.col(text)).alias("values")).where(F.size("values") > 0)
    found = found.select("own", F.explode(F.array_distinct("values")).alias("v")).select("own", "v.*").distinct().checkpoint()
    again = drawn_again(found.select("kind", "value").distinct().checkpoint(), key)
    turns_path = work_path(spark, "redrawn")
    (
        found.join(again, ["kind", "value"]).groupBy("own")
        .agg(F.collect_list(F.struct("kind", "value", "turn")).alias("turns")).write.parquet(turns_path)
    )
    # Read from files, so that Spark knows the size and joins a small table without moving the texts.
    turns = spark.read.schema("own bigint, turns array<struct<kind: string, value: string, turn: int>>").parquet(turns_path)

    @F.arrow_udf("struct<text: string, n: int>")
    def replaced(texts: pa.Array, turns: pa.Array) -> pa.Array:
        rows = []
        for x, again in zip(texts, turns, strict=True):
            own = {(t["kind"], t["value"]): t["turn"] for t in again.as_py() or []}
            rows.append(replace_values(x.as_py(), key, own) if x.is_valid else (None, 0))
        new, n = zip(*rows, strict=True) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(n, pa.int32())], names=["text", "n"])

    whole = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("own"))
    joined = whole.join(turns, "own", "left").select("row", replaced(F.col("row")[text], F.col("turns")).alias("new"))
    columns = [F.col("new.text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, *([F.col("new.n").alias(count)] if count else []))

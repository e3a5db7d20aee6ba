"""Spelling variants: words grouped with the more frequent spelling one letter away.

Words that differ by one inserted, deleted or replaced letter are found in a trie that lies in tables. Its
states are (word, position, node, edits): how far a word has been read, the node that the letters so far
lead to, and whether one of them was changed. At each level the words that stand at a node unchanged give
its edges, and joins with these move every state one edge on: along its own letters, and from an unchanged
one with a letter left out or replaced along others. A changed word that is read to its end at a node where
another word ends has found a neighbour.

Near the root nearly all changes lead somewhere, and deep down few do. So a word is changed in its second half
only, and all words are read backwards as well. Edges carry all letters up to the next node where words part
or end, so there are as many levels as words part on the way to the deepest one, however long they are.
"""

from __future__ import annotations

import os.path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.joins import balanced_join, find_hot_keys
from padron.session import checkpoint_root, work_path

# A run of Latin letters, and the capitals that are made small.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_COUNT = 5, 3
# A form is at least so many times as frequent as its variant.
FORM_FACTOR = 2
# States of one node that a task moves on. Near the root each meets an edge per letter of the alphabet.
STATES_PER_TASK = 100_000
STATES = "word string, position int, node string, edits int, is_word boolean"


def word_counts(texts: Column, docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words in ``texts`` that are long and frequent enough. Null texts have no words."""
    words = docs.select(F.explode(F.regexp_extract_all(F.translate(texts, CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _common_start(a: str, b: str) -> Column:
    """The letters that two columns start with in common."""

    @F.arrow_udf("string")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(os.path.commonprefix, zip(left.to_pylist(), right.to_pylist(), strict=True)), pa.string())

    return common(a, b)


def _part(text: Column | str, start: Column, length: Column | int) -> Column:
    """``length`` letters of ``text`` after the first ``start``."""
    return F.substring(text, start + 1, length if isinstance(length, Column) else F.lit(length))


def _edges(unchanged: DataFrame) -> DataFrame:
    """Edges from the nodes where words stand: ``start`` (the node and the edge's first letter), ``source``,
    ``label`` (all its letters), ``target``, ``is_word``, ``second``, the letters that come after the first,
    '' if a word ends there, and ``alone``, whether it leads to a single word."""
    depth = F.length("node")
    going_on = unchanged.where(F.length("word") > depth)
    groups = going_on.groupBy(F.col("node").alias("source"), _part("word", depth, 1).alias("first")).agg(
        # What the first and the last word in order have in common, all between them have.
        F.min("word").alias("a"), F.max("word").alias("b"), F.collect_set(_part("word", depth + 1, 1)).alias("second")
    )
    target = groups.withColumn("target", _common_start("a", "b"))
    return target.select(
        F.concat("source", "first").alias("start"), "source", "first", "second", "target", (F.col("a") == F.col("b")).alias("alone"),
        _part("target", F.length("source"), F.length("target")).alias("label"), (F.col("a") == F.col("target")).alias("is_word"),
    )


def _straight(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one edge on along their own letters."""
    at, length = F.col("position"), F.length("label")
    going_on = states.where(F.length("word") > at).select("word", "position", "edits", F.concat("node", _part("word", at, 1)).alias("next"))
    hot = find_hot_keys(going_on, ["next"])["next"]
    moved = balanced_join(going_on, edges, "next", "start", hot=hot).where(F.col("label") == _part("word", at, length))
    # Below a node that leads to itself alone, an unchanged word can't meet another.
    moved = moved.where((F.col("edits") == 1) | ~F.col("alone"))
    return moved.select("word", (at + length).alias("position"), F.col("target").alias("node"), "edits", "is_word")


def _changed(unchanged: DataFrame, edges: DataFrame) -> DataFrame:
    """States one edge on with a letter left out or replaced by a later one of the alphabet.

    The other changes are these seen from the neighbour. A change is made at the first letter where two
    words differ, so each pair is found in one way.
    """
    word, at, label = F.col("word"), F.col("position"), F.col("label")
    length, more, letter = F.length("label"), F.length("label") - 1, _part("word", F.col("position"), 1)
    after = _part(word, at + 1, 1)
    left_out = (F.col("first") == after) & (label == _part(word, at + 1, length))
    replaced = (F.col("first") > letter) & F.array_contains("second", after) & (_part(label, F.lit(1), more) == _part(word, at + 1, more))
    # The mark in front of each word counts as a letter.
    halfway = unchanged.where((2 * at >= F.length("word")) & (F.length("word") > at)).select("word", "position", "node")
    hot = find_hot_keys(halfway, ["node"], rows_per_task=STATES_PER_TASK)["node"]
    joined = balanced_join(halfway, edges, "node", "source", hot=hot).where((F.col("first") != letter) & (left_out | replaced))
    positions = F.explode(F.array(F.when(left_out, at + 1 + length), F.when(replaced, at + length)))
    moved = joined.select("word", positions.alias("position"), F.col("target").alias("node"), F.lit(1).alias("edits"), "is_word")
    return moved.where(F.col("position").isNotNull() & ((F.length("word") > F.col("position")) | F.col("is_word")))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of different words with one letter inserted, deleted or replaced, in both
    directions. ``words`` has each word once, and neither NULL nor ''."""
    spark, path = words.sparkSession, work_path(words.sparkSession, "spelling-levels")
    # Each word is read forwards and backwards, with a mark in front that keeps both apart.
    marked = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("word"))
    shortest = words.agg(F.min(F.length("word"))).first()[0] or 1
    states = marked.select("word", F.lit(1 + shortest // 2).alias("position")).withColumn("node", F.substring("word", F.lit(1), F.col("position")))
    states, level = states.select("word", "position", "node", F.lit(0).alias("edits"), F.lit(False).alias("is_word")), 0
    schema, read = f"{STATES}, level int", F.length("word") == F.col("position")
    while not states.isEmpty():
        unchanged = states.where("edits = 0")
        edges = _edges(unchanged)
        _straight(states, edges).unionByName(_changed(unchanged, edges)).write.parquet(f"{path}/level={level}")
        moved = spark.read.schema(STATES).parquet(f"{path}/level={level}")
        states, level = moved.where(~read | (F.col("edits") == 0)), level + 1
    if not level:
        return words.select("word", F.col("word").alias("near"))
    # A word that ends one letter before another is its neighbour too.
    shorter = (F.col("edits") == 0) & (F.length("word") == F.col("position") + 1)
    found = spark.read.schema(schema).parquet(path).where(F.col("is_word") & (shorter | (F.col("edits") == 1) & read))
    own = lambda c: F.when(F.col(c).startswith(">"), F.substring(c, F.lit(2), F.length(c))).otherwise(F.reverse(F.substring(c, F.lit(2), F.length(c))))
    pair = F.array(own("word"), own("node"))
    return found.select(F.explode(F.array(pair, F.reverse(pair))).alias("pair")).select(F.col("pair")[0].alias("word"), F.col("pair")[1].alias("near")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that forms of forms lead to. Each step doubles how far a word looks, and
    as forms are ``FORM_FACTOR`` times as frequent as their variants, few steps reach all ends."""
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps, roots = most.bit_length(), forms.select("word", F.col("form").alias("root")).checkpoint()
    while steps > 1:
        further = roots.select(F.col("word").alias("_via"), F.col("root").alias("_root"))
        roots = roots.join(further, F.col("root") == F.col("_via"), "left").select("word", F.coalesce("_root", "root").alias("root")).checkpoint()
        steps = -(-steps // 2)
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each of ``words`` (word, n) with ``n_near``, how many words are one letter away; ``form``, the most
    frequent of these (of equals the first in order), if it is at least ``FORM_FACTOR`` times as frequent,
    with its count ``form_n``; and ``root``, the end of the chain of forms, or the word itself."""
    checkpoint_root(words.sparkSession)
    words = words.select("word", F.col("n").cast("bigint").alias("n")).checkpoint()
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    often = -F.col("best.col1") >= FORM_FACTOR * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(often, -F.col("best.col1")).alias("form_n"),
    ).checkpoint()
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

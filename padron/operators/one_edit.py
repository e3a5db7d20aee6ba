"""Texts that differ by one inserted, deleted or replaced character, without comparing pairs.

Leave one character out of a text, and note where. Texts that become equal at the same place differ in
that character alone; a text that is whole and equal to what is left of another one lacks that character.
So texts and their remainders are brought together once, and each finds its links among its equals.
Remainders are compared by four hashes modulo a prime, computed for all places of a text at once, so
work grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.components import connected_components
from padron.operators.joins import balanced_join, find_hot_keys

PRIME = np.uint64(2**31 - 1)
BASES = (1_003_162_753, 1_540_483_477, 625_341_585, 1_812_433_253)
# Characters handled at once; it only bounds temporary arrays.
BLOCK_CHARACTERS = 1 << 19
# What is left of a text, and the place of the character left out; a whole text has place -1.
PLACES = "rest_a bigint, rest_b bigint, id bigint, place int, starts_run boolean"


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), int(PRIME))) % PRIME])
    return out[:n]


def _remainders(ids: np.ndarray, texts: list[str]) -> pa.RecordBatch:
    """One row per character left out, and one per whole text."""
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    text, starts = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - starts[text]
    hashes = []
    for base in BASES:
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(base, int(sizes.max(initial=1)))[place] % PRIME)])
        total, before, after = sums[starts + sizes] - sums[starts], sums[:-1] - sums[starts][text], sums[starts + sizes][text] - sums[1:]
        # What follows the character moves up by one place.
        rest = (before + after % PRIME * np.uint64(pow(base, -1, int(PRIME)))) % PRIME
        hashes.append(np.concatenate([rest, total % PRIME]))
    repeats = np.append(False, codes[1:] == codes[:-1])[: len(codes)] & (place > 0)
    a, b = ((hashes[i] << np.uint64(31) | hashes[i + 1]).astype(np.int64) for i in (0, 2))
    columns = [
        a, b, np.concatenate([ids[text], ids]),
        np.concatenate([place, np.full(len(texts), -1)]).astype(np.int32),
        np.concatenate([~repeats, np.zeros(len(texts), dtype=bool)]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["rest_a", "rest_b", "id", "place", "starts_run"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        ends, first = np.cumsum([len(t) for t in texts]), 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, done + BLOCK_CHARACTERS, side="right")), first + 1)
            yield _remainders(ids[first:last], texts[first:last])
            first = last


def one_edit_groups(texts: DataFrame, text: str) -> DataFrame:
    """The rows of ``texts``, which has each ``text`` once and none NULL, that have a link, with ``links``,
    how many texts are one edit away, and ``smallest``, the smallest text that links lead to."""
    # Numbered in order, so the smallest number of a group belongs to its smallest text.
    known = texts.orderBy(text).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    places = known.select("_id", text).mapInArrow(_places, PLACES)
    equal = Window.partitionBy("rest_a", "rest_b")
    same_place = Window.partitionBy("rest_a", "rest_b", "place")
    is_whole = F.col("place") == -1
    member = places.select(
        "id", "place", "starts_run",
        F.count("*").over(same_place).alias("n"),
        F.min("id").over(same_place).alias("first"),
        F.min("id").over(equal).alias("first_equal"),
        F.max(is_whole).over(equal).alias("lacks_one"),
        # A character of a run can be left out at any of its places; one of them counts.
        F.count_if("starts_run").over(equal).alias("longer"),
    )
    own = F.when(is_whole, F.col("longer")).otherwise(F.col("n") - 1 + (F.col("starts_run") & F.col("lacks_one")).cast("int"))
    # Only a whole text links remainders of different places.
    centre = F.when(F.col("lacks_one"), F.col("first_equal")).otherwise(F.col("first"))
    member = member.select("id", centre.alias("centre"), own.alias("links")).where("links > 0").checkpoint()
    links = member.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(member, "id", "centre")
    linked = links.join(roots, F.col("id") == F.col("node")).select("id", "links", "root")
    hot = find_hot_keys(linked, ["root"])["root"]
    linked = balanced_join(linked, known.select(F.col("_id").alias("_root"), F.col(text).alias("smallest")), "root", "_root", hot=hot)
    return known.join(linked.select("id", "links", "smallest"), F.col("_id") == F.col("id")).drop("_id", "id")

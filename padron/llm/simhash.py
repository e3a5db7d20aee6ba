"""SimHash near-duplicates: every pair of texts whose fingerprints differ in a few bits.

A text's fingerprint takes the majority of each bit over the hashes of its word shingles. Pairs
within the radius are found by covering locality-sensitive hashing (Pagh, "CoveringLSH", 2018):
each of the 2**(radius + 1) - 1 tables keeps the bits that a structured mask selects, and the masks
are built so that any set of up to ``radius`` bits lies outside one of them. Two fingerprints
within the radius therefore share a bucket in some table: none is missed.

A bucket may hold very many fingerprints, so its pairs are not listed. Fingerprints of one bucket
that differ in at most two bits have a common neighbour, at most one flipped bit away from each;
each fingerprint names its neighbours, and those that name the same one (never more than 65) are
linked in a star. Groups are the connected components of these links.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm import words as W
from padron.operators.components import connected_components
from padron.session import checkpoint_root

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
# Two fingerprints are linked at this many differing bits or fewer.
RADIUS = 2


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The majority of each bit of XXH64 over all shingles, repeats included; no words: zero."""
    ones, total, before = np.zeros(BITS, dtype=np.int64), 0, []
    blocks = chain(W.word_blocks(text.lower()), [None])
    for block in blocks:
        if block is None:
            if total or not before:
                break
            shingles = [b" ".join(before)]
        else:
            words = before + block
            before = words[max(0, len(words) - shingle_words + 1) :] if shingle_words > 1 else []
            shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
        if shingles:
            hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed)))
            bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS)
            ones += bits.sum(axis=0, dtype=np.uint32)
            total += len(shingles)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> Column:
    """The 64-bit fingerprint of a text as a bigint; a null text has no words, so zero."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out: deque[int] = deque()
            for group in W.text_groups(texts):
                data = group.data.tobytes()
                out.extend(text_fingerprint(data[a:b], shingle_words, seed) for a, b in zip(group.starts, group.ends, strict=True))
            yield pa.array(out, pa.int64())

    return of(text)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def covering_masks(radius: int = RADIUS) -> list[list[int]]:
    """For each table the bits that its mask leaves out.

    Bit i has a nonzero vector of radius + 1 binary digits; the table of vector v keeps the bits
    whose product with v is odd. For any ``radius`` bits some nonzero v has an even product with
    all their vectors, and its table leaves all of them out.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [[i for i in range(BITS) if ((i % len(vectors) + 1) & v).bit_count() % 2 == 0] for v in vectors]


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``RADIUS`` bits of each other.

    ``prints`` has one row per distinct fingerprint: ``node`` and ``print``. Each print is looked up with up
    to one bit flipped, so two that differ in more than two bits never meet.
    """
    if RADIUS > 2:
        raise ValueError(f"fingerprints are linked at 2 differing bits at most, not {RADIUS}")
    tables = covering_masks()
    masks = F.array(*[F.lit(_signed(sum(1 << i for i in range(BITS)) - sum(1 << i for i in out))) for out in tables])
    flips = F.array(*[F.array(*[F.lit(x) for x in (0, *(_signed(1 << i) for i in out))]) for out in tables])
    keys = prints.select("node", "print", F.posexplode(masks).alias("table", "mask")).select(
        "node", "print", "table", F.col("print").bitwiseAND(F.col("mask")).alias("bucket")
    )
    # Stored before the join, so that adaptive execution can split the rows of a large bucket.
    shared = keys.groupBy("table", "bucket").count().where("count > 1").select("table", "bucket").checkpoint()
    neighbours = (
        keys.join(shared, ["table", "bucket"])
        .select("node", "print", F.explode(F.element_at(flips, F.col("table") + 1)).alias("flip"))
        .select("node", F.col("print").bitwiseXOR(F.col("flip")).alias("neighbour"))
    )
    return (
        neighbours.groupBy("neighbour")
        .agg(F.collect_set("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
        .where("a < b")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``print`` (the fingerprint) and ``group``.

    The group is the smallest id that can be reached over links, the row's own included. Texts
    without words, null ones too, have fingerprint zero and are linked like any other. Ids are
    integers; rows that repeat an id are linked by their own texts, and a row without an id gets the
    group of its fingerprint, or none if no row with an id has one near it.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text)).alias("print")).checkpoint()
    # A fingerprint's node is its smallest id; texts that share an id share the node.
    nodes = found.groupBy("print").agg(F.min("id").alias("node")).checkpoint()
    known = nodes.where("node is not null")
    links = near_links(known)
    groups = connected_components(links).select("node", F.col("root").alias("group"))
    classes = nodes.join(groups, "node", "left").select("print", F.coalesce("group", "node").alias("group")).checkpoint()
    return found.join(classes, "print", "left").select("id", "print", "group")

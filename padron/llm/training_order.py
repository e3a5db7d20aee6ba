"""Training-order materialisation: token sequences in a keyed random order, ready to be read in a row.

Texts become token ids, and each task packs its texts one after the other into sequences of equal
length. Every sequence has a number; a keyed Feistel network permutes the numbers, and walks on
while a result lies outside their range, so each sequence gets a slot of its own without any list of
slots. Slots are dealt out by range to shards, whose records all have the same size: a reader finds
slot s at a known byte of a known file, reads on from there, and can stop and resume anywhere.

Shards are written by Spark's text writer, so they may lie on any file system that Spark reaches. A
record is the ids as little-endian integers, and a line feed that the writer adds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import words as W
from padron.session import work_path

SEQUENCE_TOKENS = 1_024
SEQUENCES_PER_SHARD = 16_384
ROUNDS = 6
# Stretches of text that a task remembers with their ids; it forgets all when there are more.
REMEMBERED = 1_000_000

# How the byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALL_BYTES = np.ones(256, dtype=bool)
IS_SPACE = W.byte_class(W.WHITE_SPACE)
CODES = W.byte_codes()


class StretchTokenizer:
    """Token ids of texts with a rank file's vocabulary, and of each distinct stretch only once.

    A stretch is white space and what follows up to the next white space; no token crosses its end.
    """

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        own = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})
        self.end = max(own.values()) + 1
        self.kind = np.dtype("<u2" if self.end < 2**16 else "<u4")
        self.known: dict[int, bytes] = {}

    def encode(self, group: W.TextGroup) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, an end-of-text id after each, and where each text's ids end."""
        space = IS_SPACE[group.data]
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        filled = group.ends > group.starts
        opens[group.starts[filled]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(group.data))
        codes, hashes = pd.factorize(W.rolling_hashes(group.data, starts, ends, CODES))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        heads = np.empty(len(hashes), dtype=np.int64)
        heads[codes[::-1]] = np.arange(len(codes))[::-1]
        data, ids = group.data.tobytes(), []
        for hashed, i in zip(hashes.tolist(), heads.tolist(), strict=True):
            own = self.known.get(hashed)
            if own is None:
                text = data[starts[i] : ends[i]].decode("utf-8", "replace")
                own = self.known[hashed] = np.array(self.encoding.encode_ordinary(text), dtype=self.kind).tobytes()
            ids.append(own)
        end, out, sizes = np.array([self.end], dtype=self.kind).tobytes(), [], []
        codes = codes.tolist()
        bounds = zip(np.searchsorted(starts, group.starts).tolist(), np.searchsorted(starts, group.ends).tolist(), strict=True)
        for a, b in bounds:
            text = b"".join([*map(ids.__getitem__, codes[a:b]), end])
            out.append(text)
            sizes.append(len(text) // self.kind.itemsize)
        return np.frombuffer(b"".join(out), dtype=self.kind), np.cumsum(sizes)


def token_sequences(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``length`` ids: ``tokens`` (packed) and ``docs``, the ids of the texts in it.

    ``ranks`` is the content of a rank file. Each text is followed by the end-of-text id, the first
    after the vocabulary, which also fills up a task's last sequence. An empty text is an
    end-of-text id alone; null texts are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = StretchTokenizer(ranks)
        rest, rest_ends, rest_docs = np.zeros(0, own.kind), np.zeros(0, np.int64), pa.array([], pa.int64())

        def rows(tokens: np.ndarray, ends: np.ndarray, docs: pa.Array) -> pa.RecordBatch:
            n = len(tokens) // length
            first = np.searchsorted(ends, np.arange(n) * length, side="right")
            last = np.searchsorted(ends, np.arange(1, n + 1) * length, side="left")
            counts = np.minimum(last, len(ends) - 1) - first + 1
            offsets = np.concatenate([[0], np.cumsum(counts)])
            members = docs.take(pa.array(np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], counts)))
            size = length * own.kind.itemsize
            places = pa.py_buffer((np.arange(n + 1) * size).astype(np.int32))
            data = pa.Array.from_buffers(pa.binary(), n, [None, places, pa.py_buffer(tokens[: n * length].tobytes())])
            return pa.RecordBatch.from_arrays([data, pa.ListArray.from_arrays(offsets.astype(np.int32), members)], names=["tokens", "docs"])

        for batch in batches:
            for group in W.text_groups(batch.column(1)):
                tokens, ends = own.encode(group)
                docs = pa.concat_arrays([rest_docs, batch.column(0).slice(group.first, len(ends))])
                ends = np.concatenate([rest_ends, ends + len(rest)])
                tokens = np.concatenate([rest, tokens])
                full = len(tokens) // length * length
                if full:
                    yield rows(tokens, ends, docs)
                after = int(np.searchsorted(ends, full, side="right"))
                rest, rest_ends, rest_docs = tokens[full:], ends[after:] - full, docs.slice(after)
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), own.end, own.kind)]), rest_ends, rest_docs)

    known = docs.select(F.col(doc_id).cast("bigint"), F.col(text)).where(F.col(text).isNotNull())
    return known.mapInArrow(pack, "tokens binary, docs array<bigint>")


def permuted(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1.

    A balanced Feistel network permutes the smallest range of 4**n numbers that holds them; numbers
    that land beyond ``size`` go through it again until they don't, which takes four rounds on
    average at most.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    keys = np.frombuffer(hashlib.shake_256(key.encode()).digest(8 * ROUNDS), dtype="<u8")
    mask, shift = np.uint64(2**half - 1), np.uint64(half)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (W.mix(right + k) & mask)
        out[walking] = left << shift | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def slot_of(number: Column, size: int, key: str) -> Column:
    """The slot of each sequence number among ``size``."""

    @F.arrow_udf("bigint")
    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), size, key))

    return slots(number)


def packed(data: Column) -> Column:
    """Each value compressed on its own. Ids are too even for the quick codec of Spark's shuffles."""

    @F.arrow_udf("binary")
    def compress(values: pa.Array) -> pa.Array:
        codec = zstandard.ZstdCompressor()
        return pa.array([codec.compress(value.as_buffer()) for value in values], pa.binary())

    return compress(data)


def unpacked(data: Column) -> Column:
    """The values that ``packed`` compressed."""

    @F.arrow_udf("binary")
    def decompress(values: pa.Array) -> pa.Array:
        codec = zstandard.ZstdDecompressor()
        return pa.array([codec.decompress(value.as_buffer()) for value in values], pa.binary())

    return decompress(data)


def write_in_training_order(
    sequences: DataFrame, path: str, key: str, tokens: str = "tokens", per_shard: int = SEQUENCES_PER_SHARD
) -> DataFrame:
    """Writes ``tokens`` (all of one size) to shards in ``path``, and returns where each row went.

    The result has the other columns of ``sequences``, ``slot``, ``shard`` and ``byte``, the
    record's place in its shard. Rows are stored first, so that their numbers hold if a task runs
    again; the order depends on ``key`` and on how the rows were stored. Without rows nothing is
    written.
    """
    spark = sequences.sparkSession
    store = work_path(spark, "sequences")
    sequences.write.option("compression", "zstd").parquet(store)
    stored = spark.read.schema(sequences.schema).parquet(store)
    files = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("n"), F.max(F.octet_length(tokens)).alias("size")).orderBy("file").collect()
    starts = np.cumsum([0, *(f.n for f in files)]).tolist()
    first = spark.createDataFrame([(f.file, start) for f, start in zip(files, starts[:-1], strict=True)], "file string, first bigint")
    total, stride = starts[-1], max([f.size for f in files], default=0) + 1
    place = F.col("slot") % per_shard
    placed = (
        stored.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
        # One row per stored file.
        .join(F.broadcast(first), "file")
        .withColumn("slot", slot_of(F.col("first") + F.col("row"), max(total, 1), key))
        .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
        .withColumn("byte", place * stride)
        .drop("file", "row", "first")
    )
    if total:
        (
            placed.select("shard", "slot", packed(F.col(tokens)).alias("value"))
            .repartitionById(-(-total // per_shard), F.col("shard"))
            .sortWithinPartitions("shard", "slot")
            .select("shard", unpacked(F.col("value")).cast("string").alias("value"))
            .write.partitionBy("shard").option("lineSep", "\n").text(path)
        )
    return placed.drop(tokens)


def read_slots(spark: SparkSession, path: str, first: int, last: int, record_bytes: int, per_shard: int = SEQUENCES_PER_SHARD) -> DataFrame:
    """(slot, tokens) of the slots from ``first`` to before ``last``, from their shards alone.

    ``record_bytes`` is the size of a sequence's ids.
    """
    stride = record_bytes + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                start = shard * per_shard
                slots = range(max(first, start), min(last, start + len(content) // stride))
                data = [content[(s - start) * stride : (s - start) * stride + record_bytes] for s in slots]
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(data, pa.binary())], names=["slot", "tokens"])

    shards = spark.read.format("binaryFile").load(path).where(F.col("shard").between(first // per_shard, (last - 1) // per_shard))
    return shards.select(F.col("shard").cast("int"), "content").mapInArrow(cut, "slot bigint, tokens binary")

"""Substring deduplication: passages that an earlier document has already.

Every run of ``WINDOW`` consecutive words gets a 64-bit Rabin-Karp hash. Spark deals the hashes of
the whole corpus out by value, so that equal windows meet, and the document with the smallest id
keeps its copy; all others lose each word of theirs that such a window covers. Overlapping windows
merge into maximal intervals.

Tasks send hashes packed as binary rows, many windows to a row. A window that a task finds in
several of its documents is sent once, for the smallest id, so a passage that a third of all
documents share doesn't pile up in one place. A second hash, independent of the first, tells in which task a
window meets others. So two different windows are taken for equal only if both the first hash and the
task are the same by chance: once in 2**64 times the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import words as W

WINDOW = 13
# Text whose window hashes meet in one task: about 1.2 million windows.
TEXT_BYTES_PER_TASK = 8_000_000

# Tasks among which windows are dealt, at most. Beyond that, each gets more windows than it can hold, and
# Spark sorts them by hash.
MAX_PARTS = 10_000
# Windows that such a task packs together on their way to their documents.
WINDOWS_PACKED = 1_000_000

# Text whose windows a task packs together; the more, the fewer rows.
TEXT_BYTES_PACKED = 8_000_000

IS_WORD = W.byte_class(W.WHITE_SPACE, inverse=True)
CODES = W.byte_codes()
# Turns the words' hashes into others for the second hash of a window.
SECOND = np.uint64(0xD1B54A32D192ED03)

PACKED = "part int, later boolean, ids binary, counts binary, hashes binary"


def _packed(part: int, later: bool, ids: np.ndarray, hashes: np.ndarray) -> dict:
    """Windows in the order of their documents; an id, as the step from the one before, is kept once."""
    heads = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    steps = np.diff(ids[heads], prepend=0)
    counts = np.diff(heads, append=len(ids)).astype(np.uint32)
    return {"part": part, "later": later, "ids": steps.tobytes(), "counts": counts.tobytes(), "hashes": hashes.tobytes()}


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.cumsum(np.frombuffer(row["ids"], dtype=np.int64))
    return np.repeat(ids, np.frombuffer(row["counts"], dtype=np.uint32)), np.frombuffer(row["hashes"], dtype=np.uint64)


def _later_copies(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id."""
    if not len(ids):
        return np.zeros(0, dtype=bool)
    order = np.argsort(hashes)
    ordered = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(heads, append=len(ids)))
    later = np.empty(len(ids), dtype=bool)
    later[order] = ids[order] > smallest
    return later


def window_hashes(group: W.TextGroup, window: int) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts and each window's first word, text and hash."""
    w = W.words_of(group, IS_WORD, CODES)
    starts, text = W.window_starts(w.first, w.last, window)
    return w, starts, text, W.rolling_hashes(w.hashes, starts, starts + window)


def _sender(parts: int, window: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for group in W.text_groups(batch.column(1), TEXT_BYTES_PACKED):
                w, starts, text, hashes = window_hashes(group, window)
                if not len(hashes):
                    continue
                ids = all_ids[group.first + text]
                later = _later_copies(ids, hashes)
                # What is settled already goes anywhere; the rest goes where its hash meets others.
                second = W.rolling_hashes(W.mix(w.hashes ^ SECOND), starts, starts + window)
                dealt_by = np.where(later, W.mix(ids.astype(np.uint64)), second)
                part = ((dealt_by >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                key = part * 2 + later
                order = np.argsort(key.astype(np.uint16) if parts < 2**15 else key, kind="stable")
                cuts = np.flatnonzero(np.diff(key[order], prepend=-1))
                rows = []
                for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
                    own = order[a:b]
                    rows.append(_packed(int(part[own[0]]), bool(later[own[0]]), ids[own], hashes[own]))
                yield pa.RecordBatch.from_pylist(rows, schema=SENT)

    return send


SENT = pa.schema([("part", pa.int32()), ("later", pa.bool_()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])


def _home(ids: np.ndarray, homes: int) -> np.ndarray:
    """The group in which a document meets its repeated windows."""
    return ((W.mix(ids.astype(np.uint64)) >> np.uint64(32)) * np.uint64(homes) >> np.uint64(32)).astype(np.int64)


def _to_documents(ids: np.ndarray, hashes: np.ndarray, homes: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows on their way to their documents, packed by group."""
    if len(ids):
        home = _home(ids, homes)
        order = np.lexsort((ids, home))
        cuts = np.flatnonzero(np.diff(home[order], prepend=-1))
        rows = [_packed(int(home[order[a]]), True, ids[order[a:b]], hashes[order[a:b]]) for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_pylist(rows, schema=SENT)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window, to be sorted by Spark."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, hashes = _unpacked(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(np.full(len(ids), row["later"]))], names=["hash", "id", "later"]
            )


def _sorted_receiver(homes: int):
    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Like ``_receiver``, of any number of windows in the order of their hashes and ids."""
        found, n, last, smallest = [], 0, None, 0
        for batch in batches:
            if not len(batch):
                continue
            hashes, ids, later = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            first = ids[heads]
            if hashes[0] == last:
                first[0] = smallest
            again = later | (ids > np.repeat(first, np.diff(heads, append=len(ids))))
            last, smallest = hashes[-1], first[-1]
            found.append((ids[again], hashes[again].view(np.uint64)))
            n += len(found[-1][0])
            if n >= WINDOWS_PACKED:
                yield from _to_documents(*(np.concatenate(x) for x in zip(*found, strict=True)), homes)
                found, n = [], 0
        if n:
            yield from _to_documents(*(np.concatenate(x) for x in zip(*found, strict=True)), homes)

    return receive


def _receiver(homes: int):
    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of the windows dealt to this task, those that a document with a smaller id has too."""
        met, later = [], []
        for batch in batches:
            for row in batch.to_pylist():
                (later if row["later"] else met).append(_unpacked(row))
        ids, hashes = (np.concatenate(x) for x in zip(*met, strict=True)) if met else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        again = _later_copies(ids, hashes)
        later.append((ids[again], hashes[again]))
        yield from _to_documents(*(np.concatenate(x) for x in zip(*later, strict=True)), homes)

    return receive


def repeated_windows(docs: DataFrame, doc_id: str, text: str, window: int, homes: int) -> DataFrame:
    """Windows of each document that a document with a smaller id has too, packed by the documents'
    ``homes`` groups (``part``)."""
    parts = min(homes, MAX_PARTS)
    known = docs.select(F.col(doc_id).cast("bigint"), F.col(text)).dropna()
    sent = known.mapInArrow(_sender(parts, window), PACKED)
    dealt = sent.repartitionById(parts, F.col("part"))
    if parts == homes:
        return dealt.mapInArrow(_receiver(homes), PACKED)
    windows = dealt.mapInArrow(_unpack, "hash bigint, id bigint, later boolean")
    return windows.sortWithinPartitions("hash", "id").mapInArrow(_sorted_receiver(homes), PACKED)


def _without(text: bytes, hashes: np.ndarray, window: int) -> tuple[int, list[dict], bytes]:
    """A text's number of words, the intervals that the windows in ``hashes`` cover, and the rest."""
    if not len(hashes):
        blocks = list(W.word_blocks(text))
        return sum(map(len, blocks)), [], b" ".join(b" ".join(block) for block in blocks if block)
    w, starts, _, own = window_hashes(next(W.text_groups(pa.array([text], pa.large_binary()))), window)
    gone = W.covered(len(w.starts), starts[np.isin(own, hashes)], window)
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
    stay = np.flatnonzero(~gone)
    kept = b" ".join(text[a:b] for a, b in zip(w.starts[stay].tolist(), w.ends[stay].tolist(), strict=True))
    return len(w.starts), [{"first": a, "last": b} for a, b in edges], kept


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` its ``id``, ``n_words``, ``removed`` and ``kept``.

    ``removed`` lists the intervals of word positions (``first`` to before ``last``) that windows of
    documents with a smaller id cover; ``kept`` is the other words, joined by one space. Windows are
    judged on the input, not on what is left. A null or empty text has no words. Rows with one id
    count as one document, and keep what only they repeat; a row without an id keeps all its words.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    homes = int(size // TEXT_BYTES_PER_TASK + 1)
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.string())])

    @F.arrow_udf("int")
    def home(ids: pa.Array) -> pa.Array:
        return pa.array(_home(ids.to_numpy(zero_copy_only=False), homes), pa.int32())

    def cleaned(texts: pa.Table, marks: pa.Table) -> pa.Table:
        ids, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if len(marks):
            ids, hashes = (np.concatenate(x) for x in zip(*map(_unpacked, marks.to_pylist()), strict=True))
            order = np.argsort(ids, kind="stable")
            ids, hashes = ids[order], hashes[order]
        rows = []
        for own, content in zip(texts["own_id"], texts["own_text"], strict=True):
            own = own.as_py()
            found = hashes[:0] if own is None else hashes[np.searchsorted(ids, own) : np.searchsorted(ids, own, side="right")]
            rows.append((own, *_without(content.as_py() or b"", found, window)))
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        arrays = [pa.array(c, pa.binary()).cast(pa.string()) if f.name == "kept" else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)]
        return pa.Table.from_arrays(arrays, schema=schema)

    texts = docs.select(F.col(doc_id).cast("bigint").alias("own_id"), F.col(text).cast("binary").alias("own_text"))
    # Rows without an id are spread by their text.
    texts = texts.withColumn("part", home(F.coalesce("own_id", F.xxhash64("own_text"))))
    marks = repeated_windows(docs, doc_id, text, window, homes)
    return texts.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(
        cleaned, "id bigint, n_words bigint, removed array<struct<first: int, last: int>>, kept string"
    )

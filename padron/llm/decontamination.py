"""Benchmark decontamination: passages of test items found in training text.

Test items and training texts are read as words (runs of ASCII letters and digits and of any
non-ASCII characters, ASCII case folded). A generalised suffix automaton holds every run of words
of every item; a text's words are streamed through it, and the longest match that ends at each word
tells which words lie in a passage of an item. Words that no item has, and word pairs that no item
has in that order, would set the match back to nothing, so numpy finds them first and only the
stretches between them are streamed.

The text table is only scanned: no row moves between tasks. The items are split into groups of
bounded size, one automaton each. A pass over the texts searches a few automata; if there are more, the
texts are stored with what was found so far, and the next pass goes on from there. So neither the driver
nor a task ever holds all items. ``without_passages`` alone searches all automata in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from padron.llm import words as W
from padron.session import work_path

# Words of an item that count as a passage when they follow each other in a text; a shorter item is
# one passage.
WINDOW = 13
# A text is contaminated when at least one in this many of its words lies in a passage.
ONE_WORD_IN = 20
# Text of the items that one automaton holds; it takes about 100 times as much memory.
ITEM_BYTES_PER_AUTOMATON = 500_000
# Automata that one pass over the texts searches, and each task holds.
AUTOMATA_PER_PASS = 4

IS_WORD = W.byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), inverse=True)
IS_WORD[65:91] = True
CODES = W.byte_codes(fold_case=True)

SPANS = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"
# What earlier passes over the texts have found.
EARLIER = "struct<spans: array<struct<first: int, last: int>>, items: array<string>>"


class PassageIndex:
    """A generalised suffix automaton over the words of some test items."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW):
        items = [(name, hashes) for name, hashes in items if len(hashes)]
        self.window = window
        self.shortest = min([window, *(len(h) for _, h in items)])
        self.vocabulary = np.unique(np.concatenate([h for _, h in items])) if items else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, np.searchsorted(self.vocabulary, h)) for name, h in items]
        pairs = [ids[:-1] * len(self.vocabulary) + ids[1:] for _, ids in texts]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, bool] = {}
        for _, ids in texts:
            state = 0
            for word in ids.tolist():
                state = self._extend(state, word)
            if len(ids) < window:
                self.whole[state] = True
        for name, ids in texts:
            if name is None:
                continue
            for _, _, state in self.passages(ids.tolist()):
                self.items.setdefault(state, set()).add(name) if len(ids) >= window else None
            if len(ids) < window:
                self.items.setdefault(self._state_of(ids.tolist()), set()).add(name)

    def _state_of(self, ids: list[int]) -> int:
        state = 0
        for word in ids:
            state = self.next[state][word]
        return state

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the matches that are no longer than ``state``'s plus one word."""
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """The state of ``last``'s text followed by ``word``, made if it is new."""
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def passages(self, ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each passage in a stretch of words; ``items[state]`` hold it."""
        state = matched = 0
        link, length, window = self.link, self.length, self.window
        for end, word in enumerate(ids, 1):
            while state and word not in self.next[state]:
                state = link[state]
                matched = length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            up = state
            if matched >= window:
                while length[link[up]] >= window:
                    up = link[up]
                yield end, window, up
                up = link[up]
            if self.whole:
                while up > 0:
                    if up in self.whole and length[up] <= matched:
                        yield end, length[up], up
                    up = link[up]

    def stretches(self, w: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, end word) of stretches that may hold a passage, and all words' numbers."""
        n, size = len(w.hashes), len(self.vocabulary)
        if not n or not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids = np.minimum(np.searchsorted(self.vocabulary, w.hashes), size - 1)
        known = self.vocabulary[ids] == w.hashes
        joined = np.zeros(n + 1, dtype=bool)
        joined[1:n] = known[1:] & known[:-1]
        joined[w.first[w.first < n]] = False
        at = np.flatnonzero(joined)
        if len(at) and len(self.pairs):
            pair = ids[at - 1] * size + ids[at]
            joined[at] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        first = np.flatnonzero(known & ~joined[:-1])
        end = np.flatnonzero(known & ~joined[1:]) + 1
        long = end - first >= self.shortest
        return first[long], end[long], ids


def find_passages(index: PassageIndex, texts: pa.Array) -> pa.Array:
    """Per text its number of words, the spans of words that lie in passages, and the items' ids."""
    counts, spans, items = [], [], []
    for group in W.text_groups(texts):
        w = W.words_of(group, IS_WORD, CODES)
        counts.append(w.last - w.first)
        found: dict[int, tuple[list, set]] = {}
        first, end, ids = index.stretches(w)
        text = np.searchsorted(w.first, first, side="right") - 1
        for a, b, t in zip(first.tolist(), end.tolist(), text.tolist(), strict=True):
            for stop, length, state in index.passages(ids[a:b].tolist()):
                own, names = found.setdefault(t, ([], set()))
                start, stop = a + stop - length - int(w.first[t]), a + stop - int(w.first[t])
                names.update(index.items.get(state, ()))
                while own and start <= own[-1]["last"]:
                    start = min(start, own.pop()["first"])
                own.append({"first": start, "last": stop})
        spans += [found[t][0] if t in found else [] for t in range(len(group.starts))]
        items += [sorted(found[t][1]) if t in found else [] for t in range(len(group.starts))]
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            pa.array(items, pa.list_(pa.string())),
        ],
        names=["n_words", "spans", "items"],
    )


def _item_words(texts: list[str]) -> list[np.ndarray]:
    column = pa.array(texts, pa.large_string())
    out = []
    for group in W.text_groups(column):
        w = W.words_of(group, IS_WORD, CODES)
        out += [w.hashes[a:b] for a, b in zip(w.first, w.last, strict=True)]
    return out


def passage_indexes(items: DataFrame, item_id: str, text: str, window: int = WINDOW) -> Iterator[PassageIndex]:
    """Automata of all items that have a text, each from a bounded share of them."""
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("words")).where("words is not null")
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    groups = size // ITEM_BYTES_PER_AUTOMATON + 1
    for g in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(groups)) == g).collect()
        yield PassageIndex(list(zip([r.item for r in rows], _item_words([r.words for r in rows]), strict=True)), window)


def _finder(index: PassageIndex):
    @F.arrow_udf(SPANS)
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield find_passages(index, texts)

    return passages


def _found(text: Column, indexes: list[PassageIndex], earlier: Column) -> tuple[Column, Column, Column]:
    """A text's number of words, and the spans and items that ``earlier`` has or ``indexes`` find."""
    found = [_finder(index)(text) for index in indexes]
    spans, items = (F.flatten(F.array(earlier[c], *[f[c] for f in found])) for c in ("spans", "items"))
    return found[0]["n_words"], F.array_sort(spans), F.array_sort(F.array_distinct(items))


def _search_all_but_last(
    docs: DataFrame, items: DataFrame, item_id: str, item_text: str, text: str, earlier: str
) -> tuple[DataFrame, list[PassageIndex]]:
    """``docs`` with what all passes but the last find, in a column ``earlier``, and the last one's automata."""
    docs = docs.withColumn(earlier, F.struct(F.array().alias("spans"), F.array().alias("items")).cast(EARLIER))
    indexes: list[PassageIndex] = []
    for index in passage_indexes(items, item_id, item_text):
        if len(indexes) == AUTOMATA_PER_PASS:
            _, spans, names = _found(F.col(text), indexes, F.col(earlier))
            path = work_path(docs.sparkSession, "passages")
            docs.withColumn(earlier, F.struct(spans.alias("spans"), names.alias("items"))).write.parquet(path)
            docs, indexes = docs.sparkSession.read.parquet(path), []
        indexes.append(index)
    return docs, indexes


def with_contamination(
    docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", text: str = "text", name: str = "contamination"
) -> DataFrame:
    """``docs`` with a struct column ``name`` telling how much of ``text`` lies in passages of ``items``.

    Fields: ``n_words``; ``n_hit``, words inside a passage; ``spans``, the word positions of the
    passages (``first`` to before ``last``); ``items``, the ids of items with a passage, as sorted
    strings; ``contaminated``, whether at least one word in ``ONE_WORD_IN`` is hit. A null or empty
    text has no words and is clean. Items without text or words are left out; repeated items are
    found alike, and those without an id too, but ``items`` doesn't list them.
    """
    docs, indexes = _search_all_but_last(docs, items, item_id, item_text, text, name)
    n_words, spans, names = _found(F.col(text), indexes, F.col(name))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("hit"))
    hit = F.aggregate(
        spans, start,
        lambda so_far, x: F.struct(
            F.greatest(so_far["end"], x["last"]).alias("end"),
            (so_far["hit"] + F.greatest(F.lit(0), x["last"] - F.greatest(so_far["end"], x["first"]))).alias("hit"),
        ),
    )["hit"]
    contaminated = (hit > 0) & (hit * ONE_WORD_IN >= n_words)
    found = F.struct(n_words.alias("n_words"), hit.alias("n_hit"), spans.alias("spans"), names.alias("items"), contaminated.alias("contaminated"))
    return docs.withColumn(name, found)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text is None or not cuts:
            out.append(text)
            continue
        group = next(W.text_groups(pa.array([text], pa.large_string())))
        w, data, kept, at = W.words_of(group, IS_WORD, CODES), group.data.tobytes(), [], 0
        for cut in cuts:
            kept.append(data[at : max(at, int(w.starts[cut["first"]]))])
            at = max(at, int(w.ends[cut["last"] - 1]))
        out.append(b"".join([*kept, data[at:]]).decode())
    return pa.array(out, pa.string())


def _merged(spans: list[dict]) -> list[dict]:
    """Spans that neither meet nor overlap, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["last"]:
            out[-1] = {"first": out[-1]["first"], "last": max(out[-1]["last"], span["last"])}
        else:
            out.append(span)
    return out


def without_passages(
    docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", text: str = "text", count: str = "n_cut"
) -> DataFrame:
    """``docs`` without contaminated rows, and without the passages of ``items`` in the others' ``text``.

    ``count`` names a further column for the number of words cut. What counts as contaminated is told by
    ``with_contamination``. Texts without passages, null and empty ones too, stay as they are. Finding and
    cutting share one Python worker, so a task holds the automata once.
    """
    indexes = list(passage_indexes(items, item_id, item_text))
    schema = StructType([*docs.schema.fields, StructField(count, LongType())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = batch.column(at)
            found = [find_passages(index, texts) for index in indexes]
            spans = [_merged([s for own in each for s in own]) for each in zip(*(f.field("spans").to_pylist() for f in found), strict=True)]
            hit = np.array([sum(s["last"] - s["first"] for s in own) for own in spans], dtype=np.int64)
            stay = pa.array((hit == 0) | (hit * ONE_WORD_IN < found[0].field("n_words").to_numpy()))
            cut = _without(texts, pa.array(spans, found[0].field("spans").type)) if hit.any() else texts
            yield batch.set_column(at, text, cut.cast(texts.type)).append_column(count, pa.array(hit)).filter(stay)

    return docs.mapInArrow(clean, schema)


def cut_passages(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what stands between them; null stays null."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _without(texts, spans)

    return cut(text, spans)


def names_digest(names: Column) -> Column:
    """SHA-256 of comma-joined names."""
    return F.sha2(F.concat_ws(",", names), 256)



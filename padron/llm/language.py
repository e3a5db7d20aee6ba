"""Language identification by prediction by partial matching (PPM).

Each language has a context tree: how often each byte followed each context of up to ``DEPTH``
bytes in labelled texts. A text's code length under a language is the number of bits that a PPM
coder with these frozen counts would need for it: a byte is coded in the longest known context that
has seen it, after an escape from every longer one, whose bytes are excluded (Moffat's method C).
The language with the shortest code wins.

As the counts are frozen, a byte's code length depends on the context alone. So all trees are laid
out as one table over the contexts that occur often enough, with a transition and a cost per
language for each next byte, and texts are scored in numpy, many stretches at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm import words as W

# Longest context, in bytes.
DEPTH = 4
# Labelled texts per language that the counts come from, about; chosen by a hash of the text.
SAMPLE_TEXTS = 1_500
# A context is kept if it occurs at least this often, in the sample of all languages.
MIN_CONTEXT = 200
# Bytes scored in a row before the next stretch; longer texts have many stretches.
STRETCH = 128

UNDETERMINED = "und"

# Bytes that the model takes for the same: letters of either case, all digits, all white space.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] = np.arange(97, 123)
FOLDED[48:58] = 48
FOLDED[[9, 10, 11, 12, 13]] = 32


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): each byte of the texts with the ``DEPTH`` bytes before it, zeros at the start."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist())
        for group in W.text_groups(batch.column(1)):
            own = langs[group.first : group.first + len(group.starts)]
            for lang in np.unique(own):
                texts = [FOLDED[group.data[a:b]] for a, b in zip(group.starts[own == lang], group.ends[own == lang], strict=True)]
                gap = np.zeros(DEPTH, dtype=np.uint8)
                data = np.concatenate([x for text in texts for x in (gap, text)]).astype(np.int64)
                grams = sum(data[i : len(data) - DEPTH + i] << (8 * (DEPTH - i)) for i in range(DEPTH + 1))
                grams, n = np.unique(grams[data[DEPTH:] > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(lang)] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"]
                )


class LanguageModel:
    """Frozen context trees of some languages as tables over shared contexts."""

    def __init__(self, langs: list[str], lang: np.ndarray, grams: np.ndarray, n: np.ndarray):
        self.langs = langs
        symbols = np.unique(grams & 255)
        self.classes = np.zeros(256, dtype=np.int64)
        self.classes[symbols] = np.arange(1, len(symbols) + 1)
        self.classes = self.classes[FOLDED]
        width = len(symbols) + 1
        contexts: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for k in range(DEPTH + 1):
            context = grams >> 8 & (1 << 8 * k) - 1
            kept, at = np.unique(context, return_inverse=True)
            often = np.bincount(at, weights=n) >= (MIN_CONTEXT if k else 0)
            place = np.cumsum(often) - 1
            rows = often[at]
            table = np.zeros((int(often.sum()), width, len(langs)), dtype=np.float32)
            np.add.at(table, (place[at[rows]], self.classes[grams[rows] & 255], lang[rows]), n[rows])
            contexts.append(kept[often])
            counts.append(table)
        first = np.cumsum([0, *(len(c) for c in contexts)])
        cost, step = [], []
        for k in range(DEPTH + 1):
            cost.append(self._costs(contexts, counts, k))
            step.append(self._steps(contexts, first, symbols, k))
        self.cost = np.concatenate(cost).reshape(-1, len(langs))
        self.step = np.concatenate(step).ravel() * width
        self.width = width
        # The state before a text: a context of zeros, as far as it is kept.
        self.start = int(self._find(contexts, first, np.zeros(1, np.int64), DEPTH)[0]) * width

    @staticmethod
    def _find(contexts: list[np.ndarray], first: np.ndarray, history: np.ndarray, most: int) -> np.ndarray:
        """The number of the longest kept context that ends each history."""
        found = np.zeros(len(history), dtype=np.int64)
        for k in range(1, most + 1):
            if len(contexts[k]):
                end = history & (1 << 8 * k) - 1
                at = np.minimum(np.searchsorted(contexts[k], end), len(contexts[k]) - 1)
                found = np.where(contexts[k][at] == end, first[k] + at, found)
        return found

    def _steps(self, contexts: list[np.ndarray], first: np.ndarray, symbols: np.ndarray, k: int) -> np.ndarray:
        """The context after each context of length ``k`` and each next byte; unknown bytes end it."""
        after = (contexts[k][:, None] << 8 | symbols).ravel()
        known = self._find(contexts, first, after, min(k + 1, DEPTH)).reshape(-1, len(symbols))
        return np.concatenate([np.zeros((len(known), 1), dtype=np.int64), known], axis=1)

    @staticmethod
    def _costs(contexts: list[np.ndarray], counts: list[np.ndarray], k: int) -> np.ndarray:
        """Bits of each next byte after each context of length ``k``, by language."""
        open_ = np.ones_like(counts[k], dtype=bool)
        bits = np.zeros_like(counts[k])
        escape = np.zeros((len(contexts[k]), 1, counts[k].shape[2]), dtype=np.float32)
        for j in range(k, -1, -1):
            at = np.searchsorted(contexts[j], contexts[k] & (1 << 8 * j) - 1)
            n = np.where(open_, counts[j][at], 0)
            seen = n > 0
            kinds, total = seen.sum(axis=1, keepdims=True), n.sum(axis=1, keepdims=True)
            whole = np.maximum(total + kinds, 1)
            bits = np.where(seen, escape - np.log2(np.maximum(n, 1) / whole), bits)
            escape = escape - np.log2(np.where(kinds > 0, kinds / whole, 1)).astype(np.float32)
            open_ &= ~seen
        rest = 256 - (~open_).sum(axis=1, keepdims=True)
        return np.where(open_, escape + np.log2(np.maximum(rest, 1)), bits).astype(np.float32)

    def code_lengths(self, group: W.TextGroup) -> np.ndarray:
        """Bits of each text (row) under each language (column)."""
        classes = self.classes[group.data]
        stretches = np.maximum(-(-(group.ends - group.starts) // STRETCH), 1)
        text = np.repeat(np.arange(len(stretches)), stretches)
        head = np.cumsum(stretches) - stretches
        at = group.starts[text] + (np.arange(len(text)) - head[text]) * STRETCH
        start, end = group.starts[text], np.minimum(at + STRETCH, group.ends[text])
        state = np.full(len(at), self.start)
        bits = np.zeros((len(at), len(self.langs)), dtype=np.float32)
        for k in range(-DEPTH, STRETCH):
            # A stretch inside a text first reads the bytes before it, which set its context.
            live = np.flatnonzero((at + k >= start) & (at + k < end))
            if not len(live):
                continue
            cell = state[live] + classes[at[live] + k]
            if k >= 0:
                bits[live] += self.cost[cell]
            state[live] = self.step[cell]
        return np.add.reduceat(bits.astype(np.float64), head, axis=0) if len(head) else bits

    def predict(self, texts: pa.Array) -> pa.Array:
        best, score = [], []
        for group in W.text_groups(texts):
            bits = self.code_lengths(group)
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
            best += [self.langs[i] for i in bits.argmin(axis=1)]
            score += (1 / odds.sum(axis=1)).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], names=["lang", "score"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """A model of the languages that label a text; None if there is no such text.

    Spark counts the contexts of about ``SAMPLE_TEXTS`` distinct texts per language, or of all if there are
    fewer; what reaches the driver is bounded by that sample.
    """
    known = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text != ''")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    # Spark would put so small a table into one task.
    sample = sample.distinct().repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    grams = sample.mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = grams.toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    number = np.searchsorted(langs, rows["lang"].to_pylist()) if langs else []
    return LanguageModel(langs, number, rows["gram"].to_numpy(), rows["n"].to_numpy()) if langs else None


def language(text: Column, model: LanguageModel | None) -> Column:
    """The language of a text as ``struct<lang, score>``.

    ``score`` is the language's share of probability among those learned, from the code lengths of
    the whole text. A null text, one without a letter, or any text under no model is ``und`` with
    score 0. Ties go to the first language by name.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield model.predict(texts)

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)

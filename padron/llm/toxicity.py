"""Toxicity scores from a bidirectional gated recurrent network, trained and applied in numpy.

A text is read in overlapping windows of words. A word enters the network by its own vector, if
training texts have it often enough, and by the mean vector of its character trigrams, so spellings
and word forms that training never showed count too. A recurrent layer reads each window in either
direction, attention pools its states, and the result is the window's log-odds of being toxic. The
text's score comes from the strongest windows and is calibrated on whole texts.

Labels are for whole texts, of which only a few words may be toxic. Training therefore goes back and
forth: the network as it stands picks the windows that speak most for toxicity in each text, and
learns from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm import words as W

WINDOW, STRIDE = 24, 12
WORD_SIZE, TRIGRAM_SIZE, HIDDEN = 8, 12, 8
TRIGRAM_BITS = 13
# A word has a vector of its own if this many training texts have it.
MIN_TEXTS = 12
# Labelled texts to train on, about; chosen by a hash of the text.
SAMPLE_TEXTS = 4_000
EPOCHS, BATCH, LEARNING_RATE = 10, 256, 0.015
# A small sample is gone through more often, for about this many training steps.
MIN_STEPS = 500
# Of the words with a vector of their own, the share that a training step reads by trigrams alone.
HIDDEN_WORDS = 0.4
# How much each training step shrinks word and trigram vectors, relative to its rate.
DECAY = 0.02
# One text in this many is left out of training, and calibrates the scores.
CALIBRATION_TEXTS = 6
WINDOWS_AT_ONCE = 2_048
# Texts are toxic from this score on.
THRESHOLD = 0.3

IS_WORD = W.byte_class(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), inverse=True)
CODES = W.byte_codes(fold_case=True)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Windows(NamedTuple):
    """Windows over some texts, and the distinct words that they refer to by number; the number
    after the last word stands for the room after a text's end."""

    words: np.ndarray
    trigrams: np.ndarray
    trigram_words: np.ndarray
    windows: np.ndarray
    first: np.ndarray


def windows_of(group: W.TextGroup) -> Windows:
    """All overlapping windows of the texts; ``first`` has the first window of each text."""
    w = W.words_of(group, IS_WORD, CODES)
    numbers, hashes = pd.factorize(w.hashes)
    heads = np.empty(len(hashes), dtype=np.int64)
    heads[numbers[::-1]] = np.arange(len(numbers))[::-1]
    sizes = w.ends[heads] - w.starts[heads]
    # Each word's bytes between two marks give one trigram per byte.
    word = np.repeat(np.arange(len(heads), dtype=np.int32), sizes)
    place = np.arange(len(word), dtype=np.int32) + np.repeat((w.starts[heads] - np.cumsum(sizes) + sizes).astype(np.int32), sizes)
    data = np.append(LOWER[group.data], 0).astype(np.uint32)
    opens, closes = np.append(True, word[1:] != word[:-1])[: len(word)], np.append(word[1:] != word[:-1], True)[: len(word)]
    trigrams = np.where(opens, 1, data[place - 1]) << 16 | data[place] << 8 | np.where(closes, 2, data[place + 1])
    trigrams = (trigrams.astype(np.uint32) * np.uint32(2_654_435_761) >> np.uint32(32 - TRIGRAM_BITS)).astype(np.int32)
    counts = w.last - w.first
    n = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(n)), n)
    first = np.cumsum(n) - n
    starts = w.first[text] + (np.arange(len(text)) - first[text]) * STRIDE
    places = starts.astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    inside = places < w.last[text][:, None]
    padded = np.append(numbers, len(hashes)).astype(np.int32)
    return Windows(hashes, trigrams, word, padded[np.where(inside, places, len(numbers))], first)


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityModel:
    """The network's parameters, its vocabulary and the calibration of whole texts."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        size = WORD_SIZE + TRIGRAM_SIZE
        self.vocabulary = vocabulary
        normal = lambda scale, *shape: (draw.normal(size=shape) * scale).astype(np.float32)
        self.p = {
            "word": normal(0.1, len(vocabulary) + 1, WORD_SIZE),
            "trigram": normal(0.3, 2**TRIGRAM_BITS, TRIGRAM_SIZE),
            "attention": normal(0.1, 2 * HIDDEN),
            "out": normal(0.3, 2 * HIDDEN),
            "bias": np.zeros(1, np.float32),
        }
        for way in "fb":
            self.p |= {
                f"in_{way}": normal(size**-0.5, size, 3 * HIDDEN),
                f"bias_{way}": np.zeros(3 * HIDDEN, np.float32),
                f"state_{way}": normal(HIDDEN**-0.5, HIDDEN, 3 * HIDDEN),
            }
        self.calibration = np.array([-2.0, 1.0, 0.0])

    def _inputs(self, some: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's input, its number in the vocabulary (0: none) and its number of trigrams."""
        n, size = len(some.words), len(self.vocabulary)
        at = np.minimum(np.searchsorted(self.vocabulary, some.words), max(size - 1, 0))
        known = np.where(self.vocabulary[at] == some.words, at + 1, 0) if size else np.zeros(n, np.int64)
        counts = np.bincount(some.trigram_words, minlength=n).astype(np.float32)
        sums = np.zeros((n, TRIGRAM_SIZE), dtype=np.float32)
        if n:
            sums = np.add.reduceat(self.p["trigram"][some.trigrams], np.searchsorted(some.trigram_words, np.arange(n)), axis=0)
        own = np.where(known[:, None] > 0, self.p["word"][known], 0)
        inputs = np.concatenate([own, sums / np.maximum(counts, 1)[:, None]], axis=1)
        return np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)]).astype(np.float32), known, counts

    def _read(self, way: str, x: np.ndarray, windows: np.ndarray, keep: list | None = None) -> list[np.ndarray]:
        """States after each word in reading order. ``x`` has each word's part of the gates."""
        u, h = self.p[f"state_{way}"], np.zeros((len(windows), HIDDEN), dtype=np.float32)
        states = []
        for t in range(WINDOW):
            own = x[windows[:, t if way == "f" else WINDOW - 1 - t]]
            inner = h @ u
            gates = _gate(own[:, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(own[:, 2 * HIDDEN :] + r * inner[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, z, r, new, inner[:, 2 * HIDDEN :]))
            h = new + z * (h - new)
            states.append(h)
        return states

    def _pool(self, forward: list[np.ndarray], backward: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        states = np.concatenate([np.stack(forward), np.stack(backward[::-1])], axis=2)
        weights = states @ self.p["attention"]
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weights, states)
        return states, weights, pooled, pooled @ self.p["out"] + self.p["bias"]

    def window_odds(self, some: Windows) -> np.ndarray:
        """Log-odds of each window."""
        inputs = self._inputs(some)[0]
        x = {way: inputs @ self.p[f"in_{way}"] + self.p[f"bias_{way}"] for way in "fb"}
        out = np.empty(len(some.windows), dtype=np.float32)
        for at in range(0, len(out), WINDOWS_AT_ONCE):
            part = some.windows[at : at + WINDOWS_AT_ONCE]
            out[at : at + WINDOWS_AT_ONCE] = self._pool(*(self._read(way, x[way], part) for way in "fb"))[3]
        return out

    def gradients(self, some: Windows, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted mean log loss over ``windows``, by parameter."""
        inputs, known, counts = self._inputs(some)
        kept: dict[str, list] = {"f": [], "b": []}
        x = {way: inputs @ self.p[f"in_{way}"] + self.p[f"bias_{way}"] for way in "fb"}
        states, attention, pooled, odds = self._pool(*(self._read(way, x[way], windows, kept[way]) for way in "fb"))
        d_odds = (_gate(odds) - labels) * weights / weights.sum()
        grads = {"out": pooled.T @ d_odds, "bias": d_odds.sum(keepdims=True)}
        d_pooled = d_odds[:, None] * self.p["out"]
        d_weights = np.einsum("nh,tnh->tn", d_pooled, states)
        d_scores = attention * (d_weights - (attention * d_weights).sum(axis=0))
        grads["attention"] = np.einsum("tn,tnh->h", d_scores, states)
        d_states = attention[:, :, None] * d_pooled + d_scores[:, :, None] * self.p["attention"]
        d_inputs = np.zeros_like(inputs)
        for way, part in ("f", d_states[:, :, :HIDDEN]), ("b", d_states[::-1, :, HIDDEN:]):
            u, d_h = self.p[f"state_{way}"], 0
            d_u, d_x = np.zeros_like(u), np.zeros_like(x[way])
            for t in range(WINDOW - 1, -1, -1):
                h, z, r, new, inner = kept[way][t]
                d_h = d_h + part[t]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * inner * r * (1 - r)
                d_inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
                d_u += h.T @ d_inner
                np.add.at(d_x, windows[:, t if way == "f" else WINDOW - 1 - t], np.concatenate([d_z, d_r, d_new], axis=1))
                d_h = d_h * z + d_inner @ u.T
            grads |= {f"state_{way}": d_u, f"in_{way}": inputs.T @ d_x, f"bias_{way}": d_x.sum(axis=0)}
            d_inputs += d_x @ self.p[f"in_{way}"].T
        d_inputs = d_inputs[:-1]
        grads["word"] = np.zeros_like(self.p["word"])
        np.add.at(grads["word"], known[known > 0], d_inputs[known > 0, :WORD_SIZE])
        grads["trigram"] = np.zeros_like(self.p["trigram"])
        np.add.at(grads["trigram"], some.trigrams, (d_inputs[:, WORD_SIZE:] / np.maximum(counts, 1)[:, None])[some.trigram_words])
        return grads

    def text_features(self, some: Windows) -> np.ndarray:
        """Per text: one, its strongest window's log-odds, and the mean of the positive log-odds."""
        odds = self.window_odds(some)
        sizes = np.diff(some.first, append=len(odds))
        strong = np.add.reduceat(np.maximum(odds, 0), some.first) / sizes
        return np.stack([np.ones(len(sizes)), np.maximum.reduceat(odds, some.first), strong], axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic."""
        groups = (windows_of(group) for group in W.text_groups(texts))
        return np.concatenate([np.zeros(0), *(_gate(self.text_features(some) @ self.calibration) for some in groups)])


def _selected(some: Windows, windows: np.ndarray) -> tuple[Windows, np.ndarray]:
    """The words of some windows alone, so that a training step doesn't touch all others."""
    numbers, own = np.unique(windows, return_inverse=True)
    real = numbers[numbers < len(some.words)]
    starts = np.searchsorted(some.trigram_words, real)
    sizes = np.searchsorted(some.trigram_words, real, side="right") - starts
    word = np.repeat(np.arange(len(real)), sizes)
    places = np.arange(len(word)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    own = own.reshape(windows.shape)
    return Windows(some.words[real], some.trigrams[places], word, own, some.first), own


def _trained(some: Windows, labels: np.ndarray, learns: np.ndarray, seed: int) -> ToxicityModel:
    """A network that has learnt from the texts that ``learns`` marks."""
    text = np.repeat(np.arange(len(labels)), np.diff(some.first, append=len(some.windows)))
    pairs = np.unique(np.repeat(text, WINDOW) * (len(some.words) + 1) + some.windows.ravel()) % (len(some.words) + 1)
    often = np.bincount(pairs, minlength=len(some.words) + 1)[:-1] >= MIN_TEXTS
    model, draw = ToxicityModel(np.sort(some.words[often]), seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}
    clean, step = np.flatnonzero(learns[text] & (labels[text] == 0)), 0
    epochs = max(EPOCHS, min(MIN_STEPS, MIN_STEPS * BATCH // (4 * int(learns.sum()))))
    for epoch in range(epochs):
        # Windows in random order at first, then by how much they speak for toxicity.
        choosy = epoch >= epochs // 5
        odds = model.window_odds(some) if choosy else np.zeros(len(text))
        order = np.lexsort((-(odds + draw.normal(size=len(text)) * 0.3), text))
        rank = np.arange(len(text)) - some.first[text]
        chosen = order[learns[text] & (rank < np.where(labels[text] > 0, 3 if choosy else 12, 1))]
        chosen = draw.permutation(np.concatenate([chosen, draw.choice(clean, len(chosen) // 2)]))
        rate = LEARNING_RATE * (1 - epoch / epochs)
        for at in range(0, len(chosen), BATCH):
            own = chosen[at : at + BATCH]
            part, windows = _selected(some, some.windows[own])
            part = part._replace(words=np.where(draw.random(len(part.words)) < HIDDEN_WORDS, 0, part.words).astype(np.uint64))
            goal = labels[text[own]].astype(np.float32)
            step += 1
            for k, g in model.gradients(part, windows, goal, 1 + goal).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
                model.p[k] -= np.float32(rate) * (change + DECAY * model.p[k] if k in ("word", "trigram") else change).astype(np.float32)
    return model


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """A model of which texts have label 1."""
    some = windows_of(next(W.text_groups(pa.array(texts, pa.large_string()), 2**62)))
    turn = np.empty(len(labels), dtype=np.int64)
    for label in 0, 1:
        turn[labels == label] = np.arange((labels == label).sum())
    learns = turn % CALIBRATION_TEXTS != CALIBRATION_TEXTS - 1
    model = _trained(some, labels, learns, seed)
    features, labels = model.text_features(some)[~learns], labels[~learns]
    for _ in range(50):
        chance = _gate(features @ model.calibration)
        slope = features.T @ (labels - chance) - 0.05 * model.calibration
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.05 * np.eye(3)
        model.calibration = model.calibration + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return model


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", text_hash: str | None = None) -> ToxicityModel | None:
    """A model from texts labelled 0 or 1; None if there are none of either.

    About ``SAMPLE_TEXTS`` distinct texts are used, or all if there are fewer. A text with both labels
    has the one that most of its rows have, or 1. If ``labelled`` is a join, ``text_hash`` should name a
    column with ``xxhash64`` of the text from below it: then only the sampled texts are joined.
    """
    own_hash = F.col(text_hash) if text_hash else F.xxhash64(text)
    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), own_hash.alias("hash"))
    known = known.where("hash is not null and label in (0, 1)")
    share = int(min(1.0, SAMPLE_TEXTS / max(known.select("hash").distinct().count(), 1)) * 1_000_000)
    sample = known.where(F.pmod("hash", F.lit(1_000_000)) < share).where("text is not null")
    texts = sample.groupBy("text").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    rows = texts.orderBy(F.xxhash64("text")).toArrow()
    labels = rows["label"].to_numpy()
    return train(rows["text"].to_pylist(), labels) if len(set(labels.tolist())) == 2 else None


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """How likely a text is toxic, from 0 to 1, by all of its windows.

    A null text counts as an empty one, which has one window without words. Without a model all
    texts score 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts), pa.float64())

    return scored(text)

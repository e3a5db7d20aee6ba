"""Periodic runs: stretches of text that repeat the same words over and over, found in order of reading.

A suffix automaton of a text's words has, for each word, the state of all that was read up to it. On the way from
there to the root along suffix links lie all endings of what was read, and each remembers where it last
ended. A link-cut tree keeps that for whole segments of the way at once: each appended word gives the way
to its root a new last end, and the old ends of the segments that it takes over come to light. If a
segment's ending is as long as the distance between its old and its new end, the words of that distance
have occurred twice in a row. Such a square is extended to both sides as far as the period holds.

Words of a run lie in windows that the same text has twice. Those windows are found first, by their hashes for
many texts at once, so automata are only built for stretches that may hold a run, from their actual words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from padron.llm import words as W

# A run has at least so many words, and twice its period.
MIN_WORDS = 12

IS_WORD = W.byte_class(W.WHITE_SPACE, inverse=True)
CODES = W.byte_codes()
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string"


class SuffixAutomaton:
    """States of all endings of a sequence, joined by suffix links; ``ends`` has the state of each prefix."""

    def __init__(self, symbols: list):
        self.lengths, self.links, self.ends = [0], [-1], []
        steps, last = [{}], 0
        for symbol in symbols:
            new = self._add(self.lengths[last] + 1, steps, {})
            at = last
            while at >= 0 and symbol not in steps[at]:
                steps[at][symbol] = new
                at = self.links[at]
            self.links[new] = 0 if at < 0 else self._split(at, symbol, steps)
            last = new
            self.ends.append(new)

    def _add(self, length: int, steps: list[dict], own: dict, link: int = 0) -> int:
        self.lengths.append(length)
        self.links.append(link)
        steps.append(own)
        return len(steps) - 1

    def _split(self, at: int, symbol: object, steps: list[dict]) -> int:
        """The state of exactly what ``at`` and ``symbol`` spell, taken out of a state of longer endings."""
        target = steps[at][symbol]
        if self.lengths[target] == self.lengths[at] + 1:
            return target
        part = self._add(self.lengths[at] + 1, steps, dict(steps[target]), self.links[target])
        self.links[target] = part
        while at >= 0 and steps[at].get(symbol) == target:
            steps[at][symbol] = part
            at = self.links[at]
        return part


class LastEnds:
    """A link-cut tree of suffix links whose preferred paths each have one last end.

    Each path is a splay tree, ordered from the root down; the last end stands at its top node.
    """

    def __init__(self, links: list[int]):
        self.up = list(links)
        self.higher, self.deeper, self.seen = ([-1] * len(links) for _ in range(3))

    def _rotate(self, x: int) -> None:
        up, higher, deeper = self.up, self.higher, self.deeper
        p = up[x]
        top = up[p]
        if top >= 0:
            if higher[top] == p:
                higher[top] = x
            elif deeper[top] == p:
                deeper[top] = x
        near, far = (higher, deeper) if higher[p] == x else (deeper, higher)
        moved = far[x]
        near[p] = moved
        if moved >= 0:
            up[moved] = p
        far[x], up[p], up[x] = p, x, top

    def _inner(self, x: int) -> bool:
        p = self.up[x]
        return p >= 0 and (self.higher[p] == x or self.deeper[p] == x)

    def _splay(self, x: int) -> int:
        """Brings ``x`` to the top of its path and returns the path's last end."""
        top = x
        while self._inner(top):
            top = self.up[top]
        while self._inner(x):
            p = self.up[x]
            if self._inner(p):
                self._rotate(p if (self.higher[p] == x) == (self.higher[self.up[p]] == p) else x)
            self._rotate(x)
        self.seen[x] = self.seen[top]
        return self.seen[x]

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Gives the way from ``state`` to the root the last end ``end``, and yields the deepest state of
        each segment on the way with the last end it had."""
        x, below = state, -1
        while x >= 0:
            seen = self._splay(x)
            if seen >= 0:
                yield x, seen
            rest = self.deeper[x]
            if rest >= 0:
                self.seen[rest] = seen
            self.deeper[x] = below
            x, below = self.up[x], x
        self.seen[below] = end
        self._splay(state)


def runs_of(symbols: list, min_length: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence, by start and period."""
    automaton = SuffixAutomaton(symbols)
    ends, lengths, found, covered = LastEnds(automaton.links), automaton.lengths, [], {}
    for i, state in enumerate(automaton.ends):
        for at, seen in ends.access(state, i):
            period = i - seen
            if lengths[at] < period or i < covered.get(period, 0):
                continue
            first, last = i - 2 * period + 1, i + 1
            while first > 0 and symbols[first - 1] == symbols[first - 1 + period]:
                first -= 1
            while last < len(symbols) and symbols[last] == symbols[last - period]:
                last += 1
            covered[period] = last
            if last - first >= min_length:
                found.append((first, last - first, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(w: W.Words, min_length: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end) of stretches whose words all lie in windows that their text has twice."""
    size = min_length // 2
    starts, text = W.window_starts(w.first, w.last, size)
    # A window of a run recurs one period on, and half a run's length is the least that recurs.
    keys = W.mix(W.rolling_hashes(w.hashes, starts, starts + size) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.concatenate([[False], W.covered(len(w.starts), starts[twice], size), [False]])
    # A stretch ends with its text at the latest.
    text_of = np.repeat(np.arange(len(w.first)), w.last - w.first)
    breaks = np.concatenate([[True], text_of[1:] != text_of[:-1], [True]]) if len(text_of) else np.ones(1, dtype=bool)
    opens = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    closes = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    for first, last in zip(opens.tolist(), closes.tolist(), strict=True):
        if last - first >= min_length:
            yield int(text_of[first]), first, last


def _found(texts: pa.Array, min_length: int) -> pa.Array:
    rows = []
    for group in W.text_groups(texts):
        w = W.words_of(group, IS_WORD, CODES)
        data, runs = group.data.tobytes(), {}
        for text, first, last in _stretches(w, min_length):
            own = [data[a:b] for a, b in zip(w.starts[first:last].tolist(), w.ends[first:last].tolist(), strict=True)]
            before = first - int(w.first[text])
            runs.setdefault(text, []).extend((start + before, length, period) for start, length, period in runs_of(own, min_length))
        for text, (a, b) in enumerate(zip(group.starts.tolist(), group.ends.tolist(), strict=True)):
            own = data[a:b].split()
            if found := runs.get(text):
                dropped = np.zeros(len(own), dtype=bool)
                for start, length, period in found:
                    dropped[start + period : start + length] = True
                own = [word for word, gone in zip(own, dropped.tolist(), strict=True) if not gone]
            runs_here = [{"start": s, "length": n, "period": p} for s, n, p in found or ()]
            rows.append({"runs": runs_here, "kept": b" ".join(own).decode("utf-8", "replace")})
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("kept", pa.string())]))


def periodic_runs(text: Column, min_length: int = MIN_WORDS) -> Column:
    """A text's ``runs`` (start, length and period in words, by start and period) and ``kept``, its words
    joined by single spaces without those that repeat a run's first period. Words are separated by white space,
    and a null text has none."""

    @F.arrow_udf(RESULT)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _found(texts, min_length)

    return found(text)


def longest_run(runs: Column) -> Column:
    """The longest of a text's runs, and of equal ones the first by start and period; NULL if it has none."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    best = F.array_max(ranked)
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))

"""Byte-pair encoding and decoding with a pair occurrence index.

Reads a tokenizer file (JSON) of the kind with word ends: text is composed (NFC) and lower-cased,
white space is dropped, a pattern splits words, and merges join their bytes, the last of which
carries an end mark. The vocabulary is given; nothing is trained.

All new words of a batch are encoded together. An index maps every mergeable pair to the positions
where it occurs in any of them; merges are applied in ascending rank, each at all its positions, and
only the lists of pairs next to a merge change. A task remembers the words that it has encoded, up to
a fixed number, so a frequent word costs one lookup.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from padron.llm import words as W

# Words that a task remembers; it forgets all when there are more.
REMEMBERED_WORDS = 400_000
# Characters of a text that are split into words at once.
BLOCK_CHARS = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary: its own if it has one,
    else the next free one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


class PairEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[self.vocabulary[a], self.vocabulary[b]] = rank, self.vocabulary[a + b]
        self.tokens = {i: token for token, i in self.vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        characters = byte_characters()
        self.inner = [self.vocabulary.get(c) for c in characters]
        self.last = [self.vocabulary.get(c + self.end) for c in characters]
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> Iterator[str]:
        """The text's words in order, and special tokens as they are."""
        at = 0
        while at < len(text):
            end = at + BLOCK_CHARS
            while end < len(text) and text[end] not in " \n":
                end += 1
            for i, part in enumerate(self.marks.split(text[at:end]) if self.marks else [text[at:end]]):
                if i % 2:
                    yield part
                elif part:
                    # Each character is lower-cased by itself: a final sigma is like any other.
                    yield from self.pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            at = end

    def _learn(self, new: list[str]) -> None:
        """Encodes ``new`` words at once and remembers them."""
        symbols: list[int] = [-1]
        bounds = []
        for word in new:
            data = word.encode()
            start = len(symbols)
            symbols += [s for s in (*(self.inner[b] for b in data[:-1]), self.last[data[-1]]) if s is not None]
            bounds.append((start, len(symbols)))
            symbols.append(-1)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places: dict[int, list[int]] = {}
        pairs: dict[int, tuple[int, int, int]] = {}
        ranks: list[int] = []
        merges = self.merges

        def note(at: int, pair: tuple[int, int]) -> None:
            merge = merges.get(pair)
            if merge:
                if merge[0] not in places:
                    places[merge[0]] = []
                    pairs[merge[0]] = (*pair, merge[1])
                    heapq.heappush(ranks, merge[0])
                places[merge[0]].append(at)

        for at in range(len(symbols) - 1):
            note(at, (symbols[at], symbols[at + 1]))
        while ranks:
            rank = heapq.heappop(ranks)
            left, right, merged = pairs[rank]
            for at in sorted(places.pop(rank)):
                gone = after[at]
                if symbols[at] != left or symbols[gone] != right:
                    continue
                symbols[at], symbols[gone] = merged, -2
                next_, previous = after[gone], before[at]
                after[at], before[next_] = next_, at
                note(previous, (symbols[previous], merged))
                note(at, (merged, symbols[next_]))
        for word, (start, end) in zip(new, bounds, strict=True):
            self.known[word] = np.array([s for s in symbols[start:end] if s >= 0], dtype="<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        split = [list(self.split(text)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if not self.known:
            self.known |= {token: i.to_bytes(4, "little") for token, i in self.special.items()}
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(sorted(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by a space; a vocabulary of this kind has no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _small_groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, as lists of bounded size."""
    for group in W.text_groups(texts):
        yield texts.slice(group.first, len(group.starts)).to_pylist()


def encode(text: Column, specification: str) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers (``binary``).

    ``specification`` is the content of a tokenizer file. No special tokens are added; those that
    stand in the text are encoded as such. A null or empty text gives an empty value.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = PairEncoder(specification)
        for texts in batches:
            yield pa.array([ids for some in _small_groups(texts) for ids in own.encode(some)], pa.binary())

    return encoded(text)


def decode(ids: Column, specification: str) -> Column:
    """The text of packed token ids; null stays null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = PairEncoder(specification)
        for packed in batches:
            yield pa.array([None if x is None else own.decode(x) for x in packed.to_pylist()], pa.string())

    return decoded(ids)


def round_trip(text: Column, specification: str) -> Column:
    """What encoding a text and decoding its ids gives, as ``struct<n_tokens, ids_sha256,
    decoded_sha256>``: digests that show whether two systems encode a corpus alike."""

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = PairEncoder(specification)
        for texts in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest())
                for some in _small_groups(texts)
                for ids in own.encode(some)
            ]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = pa.int64(), pa.string(), pa.string()
            yield pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return both(text)

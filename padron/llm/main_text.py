"""The main text of web pages: a recurrent network labels every block of a page, knowing all others.

A page is read as its sequence of blocks, the stretches of text between tags that break lines. A block
enters the network by the names, classes and ids of the elements around it, by its words, both hashed, and
by its length, links and last character. Two LSTMs read the sequence in either direction, so a block is
judged by the whole page: where an article starts and ends, and what stands between its paragraphs.

No table says which blocks are main text. So the network learns from pages that it is told the answer for:
layouts put together at random from the parts that web pages have, filled with words of real pages. In some of
them names and classes tell nothing, and the rest of the page has to.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm import words as W

HASH_BITS = 12
PATH_SIZE, WORD_SIZE, OTHER_SIZE, HIDDEN = 16, 12, 4, 16
# Pages whose words fill the layouts, and their largest size in bytes.
SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 200, 100_000
LAYOUTS, EPOCHS, BATCH, LEARNING_RATE = 1_200, 8, 24, 0.01
PAGES_AT_ONCE = 256

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that don't break a line, elements without content, and those whose content is never text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("script style template iframe noembed noframes textarea".split())
# A start of one of the left elements ends an open one of the right ones.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

IS_WORD = W.byte_class(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), inverse=True)
CODES = W.byte_codes(fold_case=True)


class Block(NamedTuple):
    """A stretch of text, the hashed names of the elements around it, and how much of it is links."""

    text: str
    path: tuple[int, ...]
    linked: float


def _hashed(name: str) -> int:
    return zlib.crc32(name.encode()) >> (32 - HASH_BITS)


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space as single spaces."""
    out, path, parts, at, linked, in_link = [], [("", ())], [], 0, 0, False

    def text(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            parts.append(piece)
            linked += len(piece) if in_link else 0

    def close() -> None:
        nonlocal linked
        own = " ".join("".join(parts).split())
        if own:
            out.append(Block(own, path[-1][1], min(linked / len(own), 1.0)))
        parts.clear()
        linked = 0

    while tag := TAG.search(page, at):
        text(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        ending = tag[1] or tag[4]
        if not name:
            continue
        if name in NO_TEXT and not ending:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name in INLINE:
            in_link = name == "a" and not ending if name == "a" else in_link
        elif name == "br":
            parts.append(" ")
        else:
            close()
            in_link = False
            if ending:
                for i in range(len(path) - 1, 0, -1):
                    if path[i][0] == name:
                        del path[i:]
                        break
            elif name not in EMPTY:
                ended = ENDS.get(name, {"p"})
                while path[-1][0] in ended:
                    path.pop()
                names = [m for groups in NAMES.findall(tag[3] or tag[6] or "") for m in re.findall("[a-z]+", " ".join(groups).lower())]
                path.append((name, path[-1][1] + tuple(_hashed(n) for n in [f"<{name}>", *names])))
    text(page[at:])
    close()
    return out


class Pages(NamedTuple):
    """Blocks of some pages as numbers: hashed names and words with the block of each, what else is known
    of each block, and the first block and number of blocks of each page."""

    names: np.ndarray
    name_blocks: np.ndarray
    words: np.ndarray
    word_blocks: np.ndarray
    other: np.ndarray
    first: np.ndarray
    sizes: np.ndarray


def as_numbers(pages: list[list[Block]]) -> Pages:
    blocks, sizes = [b for page in pages for b in page], np.array([len(page) for page in pages], dtype=np.int64)
    words, places, done = [], [], 0
    for group in W.text_groups(pa.array([b.text for b in blocks], pa.large_string())):
        w = W.words_of(group, IS_WORD, CODES)
        words.append((w.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64))
        places.append(np.repeat(np.arange(len(w.first)) + done, w.last - w.first))
        done += len(w.first)
    other = np.array([(1.0, np.log1p(len(b.text)) / 4 - 1, b.linked, b.text[-1] in ".!?…:\"”»") for b in blocks], dtype=np.float32).reshape(-1, OTHER_SIZE)
    path_sizes = [len(b.path) for b in blocks]
    return Pages(
        np.array([n for b in blocks for n in b.path], dtype=np.int64), np.repeat(np.arange(len(blocks)), path_sizes),
        np.concatenate([np.zeros(0, np.int64), *words]), np.concatenate([np.zeros(0, np.int64), *places]), other, np.cumsum(sizes) - sizes, sizes,
    )


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums(values: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that belong to each of ``n`` places, which ascend."""
    out = np.zeros((n, values.shape[1]), dtype=np.float32)
    if len(places):
        heads = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        out[places[heads]] = np.add.reduceat(values, heads, axis=0)
    return out


class BlockLabeller:
    """The network's parameters, and how to apply and to train it."""

    def __init__(self, seed: int = 11):
        draw, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + OTHER_SIZE
        normal = lambda scale, *shape: (draw.normal(size=shape) * scale).astype(np.float32)
        self.p = {
            "name": normal(0.1, 2**HASH_BITS, PATH_SIZE), "word": normal(0.1, 2**HASH_BITS, WORD_SIZE),
            "out": normal(0.2, 2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }
        for way in "fb":
            start = np.zeros(4 * HIDDEN, np.float32)
            start[HIDDEN : 2 * HIDDEN] = 1
            self.p |= {f"in_{way}": normal(size**-0.5, size, 4 * HIDDEN), f"bias_{way}": start, f"state_{way}": normal(HIDDEN**-0.5, HIDDEN, 4 * HIDDEN)}

    def _inputs(self, some: Pages) -> tuple[np.ndarray, np.ndarray]:
        """Each block's input, and its number of words."""
        n = len(some.other)
        counts = np.maximum(np.bincount(some.word_blocks, minlength=n), 1).astype(np.float32)[:, None]
        names, words = _sums(self.p["name"][some.names], some.name_blocks, n), _sums(self.p["word"][some.words], some.word_blocks, n)
        return np.concatenate([names, words / counts, some.other], axis=1), counts

    @staticmethod
    def _steps(some: Pages, way: str) -> Iterator[np.ndarray]:
        """The blocks read at each step, one of each page that has any left, longer pages first."""
        order = np.argsort(-some.sizes, kind="stable")
        first, sizes = some.first[order], some.sizes[order]
        for t in range(int(sizes[0]) if len(sizes) else 0):
            left = int(np.searchsorted(-sizes, -t))
            yield first[:left] + (t if way == "f" else sizes[:left] - 1 - t)

    def _read(self, way: str, inputs: np.ndarray, some: Pages, keep: list | None = None) -> np.ndarray:
        """The state after each block."""
        x, u = inputs @ self.p[f"in_{way}"] + self.p[f"bias_{way}"], self.p[f"state_{way}"]
        states = np.zeros((len(inputs), HIDDEN), dtype=np.float32)
        h = c = np.zeros((len(some.sizes), HIDDEN), dtype=np.float32)
        for rows in self._steps(some, way):
            h, c = h[: len(rows)], c[: len(rows)]
            z = x[rows] + h @ u
            gates, new = _gate(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            after = f * c + i * new
            out = np.tanh(after)
            if keep is not None:
                keep.append((rows, h, c, i, f, o, new, out))
            h, c = o * out, after
            states[rows] = h
        return states

    def odds(self, some: Pages) -> np.ndarray:
        """The log-odds of each block to be main text."""
        inputs = self._inputs(some)[0]
        return np.concatenate([self._read(way, inputs, some) for way in "fb"], axis=1) @ self.p["out"] + self.p["bias"]

    def gradients(self, some: Pages, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks, by parameter."""
        inputs, counts = self._inputs(some)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(way, inputs, some, kept[way]) for way in "fb"], axis=1)
        d_odds = (_gate(states @ self.p["out"] + self.p["bias"]) - labels).astype(np.float32) / len(labels)
        grads, d_inputs = {"out": states.T @ d_odds, "bias": d_odds.sum(keepdims=True)}, np.zeros_like(inputs)
        for k, way in enumerate("fb"):
            u, d_states = self.p[f"state_{way}"], d_odds[:, None] * self.p["out"][k * HIDDEN : (k + 1) * HIDDEN]
            d_x, d_u = np.zeros((len(inputs), 4 * HIDDEN), np.float32), np.zeros_like(u)
            d_h = d_c = np.zeros((0, HIDDEN), np.float32)
            for rows, h, c, i, f, o, new, out in reversed(kept[way]):
                # Pages that end here have nothing from later steps yet.
                more = ((0, len(rows) - len(d_h)), (0, 0))
                d_h = np.pad(d_h, more) + d_states[rows]
                d_c = np.pad(d_c, more) + d_h * o * (1 - out * out)
                d_z = np.concatenate([d_c * new * i * (1 - i), d_c * c * f * (1 - f), d_h * out * o * (1 - o), d_c * i * (1 - new * new)], axis=1)
                d_u += h.T @ d_z
                d_x[rows] = d_z
                d_h, d_c = d_z @ u.T, d_c * f
            grads |= {f"state_{way}": d_u, f"in_{way}": inputs.T @ d_x, f"bias_{way}": d_x.sum(axis=0)}
            d_inputs += d_x @ self.p[f"in_{way}"].T
        grads["name"], grads["word"] = np.zeros_like(self.p["name"]), np.zeros_like(self.p["word"])
        np.add.at(grads["name"], some.names, d_inputs[some.name_blocks, :PATH_SIZE])
        np.add.at(grads["word"], some.words, (d_inputs[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] / counts)[some.word_blocks])
        return grads

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page."""
        out = []
        for at in range(0, len(pages), PAGES_AT_ONCE):
            blocks = [blocks_of(page or "") for page in pages[at : at + PAGES_AT_ONCE]]
            chosen = iter((self.odds(as_numbers(blocks)) > 0).tolist())
            out += [" ".join([b.text for b in own if next(chosen)]) for own in blocks]
        return out


# Parts of a page that are not main text: their elements, how they are named, and what they often say.
PARTS = {
    "menu": ("nav div ul", "menu nav navbar navigation breadcrumb links", "Home|About us|Contact|News|Inicio|Accueil|Startseite|Kontakt"),
    "header": ("header div", "header masthead branding logo top", "Welcome|Log in|Sign up|Anmelden|Iniciar sesión|Connexion"),
    "footer": ("footer div", "footer copyright legal colophon bottom", "© 2024|All rights reserved|Privacy policy|Terms|Impressum|Datenschutz|Aviso legal|Mentions légales"),
    "sidebar": ("aside div section", "sidebar related widget recommended popular tags", "Related articles|Read more|Most popular|Lesen Sie auch|Lea también|À lire aussi"),
    "notice": ("div section", "cookie consent notice banner alert newsletter popup", "We use cookies|Accept all|Subscribe to our newsletter|Cookies akzeptieren|Aceptar|Accepter"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo", "Advertisement|Sponsored|Buy now|Anzeige|Publicidad|Publicité"),
    "form": ("form", "search login subscribe signup contact", "Search|E-mail|Password|Send|Suchen|Buscar|Rechercher"),
    "comments": ("section div ol", "comments comment replies responses discussion", "3 comments|Reply|Leave a comment|wrote:|says:|Antworten|Responder|Répondre"),
}
ARTICLES = ("article main div section td", "article content post entry story text body main")
MAIN = "\x01"


def made_up_page(draw: np.random.Generator, vocabulary: list[str]) -> str:
    """A page with a random layout, in which the blocks of main text start with ``MAIN``."""
    pick = lambda options: options[draw.integers(len(options))]
    plain = draw.random() < 0.25

    def say(least: int, most: int) -> str:
        start = draw.integers(max(len(vocabulary) - most, 1))
        return html.escape(" ".join(vocabulary[start : start + draw.integers(least, most)])) or "text"

    def element(tags: str, names: str, content: str) -> str:
        tag = pick(tags.split())
        name = "" if draw.random() < 0.3 else f' {pick(["class", "id"])}="{"x" if plain else pick(names.split())}"'
        if tag in ("div", "section", "td") and not name:
            name = f' class="{pick(names.split())}"'
        return f"<{tag}{name}>{content}</{tag}>"

    def part(kind: str) -> str:
        tags, names, phrases = PARTS[kind]
        long = 40 if kind == "comments" else 14
        line = lambda: pick(phrases.split("|")) if draw.random() < 0.4 else say(1, long)
        shape = draw.integers(4)
        if kind == "menu" or shape == 0:
            content = "<ul>" + "".join(f'<li><a href="/">{line()}</a></li>' for _ in range(draw.integers(2, 9))) + "</ul>"
        elif kind == "form":
            content = f"<label>{line()}</label><input><button>{line()}</button>"
        elif shape == 1:
            content = line()
        else:
            content = "".join(f"<{t}>{line()}</{t}>" for t in (pick(["p", "p", "div", "h3"]) for _ in range(draw.integers(1, 5))))
        return element(tags, names, content)

    def some(kinds: str, chance: float) -> str:
        return "".join(part(kind) for kind in draw.permutation(kinds.split()).tolist() if draw.random() < chance)

    body = [f"<h1>{MAIN}{say(2, 14)}</h1>"] if draw.random() < 0.9 else []
    for _ in range(draw.integers(1, 16)):
        tag = pick(["p"] * 12 + ["h2", "blockquote", "pre", "li", "td", "div", "figcaption"])
        opened = {"li": "<ul><li>", "td": "<table><tr><td>"}.get(tag, f"<{tag}>")
        closed = {"li": "</li></ul>", "td": "</td></tr></table>", "p": pick(["</p>", "</p>", ""])}.get(tag, f"</{tag}>")
        # An article may quote what other parts say, and repeat itself.
        quoted = pick(PARTS[pick(list(PARTS))][2].split("|"))
        content = pick([say(1, pick([4, 30, 120]))] * 10 + [quoted] * (not plain) + [f"{say(1, 2)} " * draw.integers(2, 90)])
        body.append(f"{opened}{MAIN}{content}{closed}")
        # Without names, nothing would tell these from paragraphs.
        if not plain and draw.random() < 0.08:
            body.append(part(pick(["advert", "sidebar", "notice", "form", "menu"])))
    if not plain and draw.random() < 0.2:
        body.append(part("comments"))
    article = element(*ARTICLES, "".join(body))
    page = some("header menu notice advert form", 0.5) + article + some("comments sidebar advert notice menu form", 0.3) + (part("footer") if draw.random() < 0.8 else "")
    if draw.random() < 0.3:
        page = f'<div class="{pick(["page", "wrapper", "container"])}">{page}</div>'
    return f"<html><head><title>{say(2, 14)}</title></head><body>{page}</body></html>"


def train(vocabulary: list[str], layouts: int = LAYOUTS, seed: int = 11) -> BlockLabeller:
    """A network that has learnt from made-up pages with words of ``vocabulary``, taken in their order."""
    draw, model = np.random.default_rng(seed), BlockLabeller(seed)
    pages = [blocks_of(made_up_page(draw, vocabulary)) for _ in range(layouts)]
    labels = [np.array([b.text.startswith(MAIN) for b in page], dtype=np.float32) for page in pages]
    pages = [[b._replace(text=b.text.lstrip(MAIN)) for b in page] for page in pages]
    moments, step = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}, 0
    for epoch in range(EPOCHS):
        order, rate = draw.permutation(layouts), LEARNING_RATE * (1 - epoch / EPOCHS)
        for at in range(0, layouts, BATCH):
            own = order[at : at + BATCH].tolist()
            step += 1
            for k, g in model.gradients(as_numbers([pages[i] for i in own]), np.concatenate([labels[i] for i in own])).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
                model.p[k] -= (rate * change).astype(np.float32)
    return model


def learn_labeller(pages: DataFrame, page: str = "html") -> BlockLabeller:
    """A labeller whose training pages use words of at most ``SAMPLE_PAGES`` of ``pages``."""
    some = pages.select(F.col(page).alias("page")).where(F.octet_length("page") <= SAMPLE_PAGE_BYTES)
    sample = some.orderBy(F.xxhash64("page"), "page").limit(SAMPLE_PAGES).toArrow()["page"].to_pylist()
    return train([word for own in sample for b in blocks_of(own) for word in b.text.split()])


def main_text(page: Column, model: BlockLabeller) -> Column:
    """The main text of a page's HTML: its blocks in page order, joined by single spaces; '' for a null page
    and for one without main text."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array(model.main_texts(pages.to_pylist()), pa.string())

    return extracted(page)

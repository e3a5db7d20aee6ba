"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, addresses, numbers and names in here are made up for the tests.
"""

import base64
import gzip
import hashlib
import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from padron.llm import (
    decontamination, jobs, language, pair_bpe, repeated_windows, simhash, surrogates, toxicity, training_order, vector_join, web_archive, words,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(n, seed=0):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))


def _texts():
    """Plain, repeated, nearly repeated, quoted, odd, missing and very long texts."""
    base = [prose(60, i) for i in range(12)]
    near = [t + " end" for t in base[:3]]
    quoted = [f"{prose(10, 90 + i)}\n{' '.join(base[4].split()[5:40])} {prose(10, 70 + i)}" for i in range(4)]
    odd = [None, "", " \t\n", "one", "two words", "Ärger ñandú ΑΣ 中文   x\u0000y", prose(60_000, 5)]
    return base + base[:4] + near + quoted + odd


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names operators might use themselves, and a row without id."""
    rows = [(i * 3 + 1, t, "x", "y", 0) for i, t in enumerate(_texts())] + [(None, prose(30, 1), "x", "y", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, part string, n int").repartition(4)


@pytest.fixture
def nothing(docs):
    return docs.limit(0)


def test_repeated_passages(docs, nothing, monkeypatch):
    monkeypatch.setattr(repeated_windows, "TEXT_BYTES_PER_TASK", 100_000)
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    first = {}
    for i in sorted(k for k in words if k is not None):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    found = {r.id: r for r in repeated_windows.without_repeated_passages(docs).collect()}
    assert found.keys() == words.keys()
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 12) if i is not None else ():
            if first[tuple(own[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        assert found[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert found[i].n_words == len(own)
    assert repeated_windows.without_repeated_passages(nothing).count() == 0


def test_repeated_passages_sorted_by_spark(docs, monkeypatch):
    want = {(r.id, r.kept) for r in repeated_windows.without_repeated_passages(docs).collect()}
    monkeypatch.setattr(repeated_windows, "TEXT_BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(repeated_windows, "MAX_PARTS", 3)
    monkeypatch.setattr(repeated_windows, "WINDOWS_PACKED", 10)
    assert {(r.id, r.kept) for r in repeated_windows.without_repeated_passages(docs).collect()} == want


def test_patterned_words_differ(spark):
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    own, swapped = f"{prose(12)} {word}", f"{prose(12)} {other}"
    table = spark.createDataFrame([(1, own), (2, swapped), (3, own)], "doc_id int, text string")
    assert {r.id: r.kept for r in repeated_windows.without_repeated_passages(table).collect()} == {1: own, 2: swapped, 3: ""}
    items = table.where("doc_id = 1").select(F.col("doc_id").alias("item_id"), F.upper("text").alias("text"))
    found = decontamination.with_contamination(table, items, name="c")
    assert {r.doc_id: r.c.n_hit for r in found.collect()} == {1: 13, 2: 0, 3: 13}
    hashes = [words.words_of(next(words.text_groups(pa.array([t]))), repeated_windows.IS_WORD, training_order.CODES).hashes[0] for t in (word, other)]
    assert hashes[0] != hashes[1]


@pytest.mark.parametrize("item_bytes", [500_000, 40])
def test_benchmark_passages(spark, docs, nothing, monkeypatch, item_bytes):
    """Also with so little text an automaton that several passes are needed."""
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_AUTOMATON", item_bytes)
    monkeypatch.setattr(decontamination, "AUTOMATA_PER_PASS", 2)
    texts = _texts()
    items = [(1, " ".join(texts[4].split()[8:30])), (2, "two words"), (2, "two words"), (3, None), (4, "..."), (None, "one"), (5, texts[0].upper())]
    table = spark.createDataFrame(items, "item_id int, text string")
    split = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    windows = {}
    for name, text in items:
        own = split(text)
        for k in range(max(len(own) - 12, 1) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).update([str(name)] if name else [])
    for r in decontamination.with_contamination(docs, table, name="c").collect():
        own, hit, names = split(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[tuple(own[k : k + size])]
        assert (r.c.n_words, r.c.n_hit, r.c["items"]) == (len(own), len(hit), sorted(names))
        assert r.c.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    none = decontamination.with_contamination(docs, table.limit(0), name="c").where("c.n_hit > 0")
    assert none.count() == 0
    assert decontamination.with_contamination(nothing, table).count() == 0
    found = decontamination.with_contamination(docs, table, name="c").where("not c.contaminated")
    want = found.select("doc_id", "c.n_hit", decontamination.cut_passages(F.col("text"), F.col("c.spans")).alias("text"))
    clean = decontamination.without_passages(docs, table, count="n_hit").select("doc_id", "n_hit", "text")
    assert sorted(map(str, clean.collect())) == sorted(map(str, want.collect()))
    cut = spark.createDataFrame([("a b, c d",)], "t string").select(
        decontamination.cut_passages(F.col("t"), F.expr("array(struct(1 as first, 3 as last))")).alias("t"))
    assert cut.first().t == "a  d"


def test_simhash_groups(docs, nothing):
    def fingerprint(text):
        own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(own[k : k + 3]) for k in range(max(len(own) - 2, 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    for r in simhash.near_duplicate_groups(docs).withColumn("hex", simhash.as_hex(F.col("print"))).collect():
        assert r.hex == f"{prints[r.id]:016x}"
        assert r.id is None or r["group"] == group[r.id]
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_masks_leave_out_any_two_bits():
    tables = [set(out) for out in simhash.covering_masks()]
    assert all(any({a, b} <= out for out in tables) for a in range(64) for b in range(64))


def test_language_of_held_out_documents(spark, sf001, docs, nothing):
    found = jobs.languages_of_documents(spark, sf001)
    truth = jobs.table(spark, sf001, "documents").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    model = language.learn_languages(docs, "text", "id")
    odd = docs.select("text", language.language(F.col("text"), model).alias("l")).where("text is null or not text rlike '[a-z]'")
    assert {r.l.lang for r in odd.collect()} == {"und"}
    assert language.learn_languages(nothing, "text", "id") is None


def test_code_lengths_are_a_distribution(spark):
    texts = spark.createDataFrame([("aabab abba " * 60, "x"), ("bbb aaa ba " * 60, "y")], "text string, lang string")
    model = language.learn_languages(texts)
    # Bytes outside the model share what is left, so known bytes alone sum to less than one.
    total = np.exp2(-model.cost.reshape(-1, model.width, 2)[:, 1:].astype(float)).sum(axis=1)
    assert (total <= 1 + 1e-4).all() and (total > 0.5).all()


def test_encoding_equals_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, tokenizer = jobs.vocabulary("word_bpe_49k.json"), Tokenizer.from_file(path)
    marked = docs.withColumn("text", F.concat("text", F.lit(" it's I'LL<|endoftext|>ΑΣ é")))
    ids = marked.select("text", pair_bpe.encode(F.col("text"), own).alias("ids"))
    for r in ids.withColumn("back", pair_bpe.decode(F.col("ids"), own)).collect():
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == want
        assert r.back == tokenizer.decode(want, skip_special_tokens=False)


def test_web_archive_round_trip(spark):
    checkpoints = spark.sparkContext.getCheckpointDir()
    bodies = ["<p>a</p>", "", None, "<p>a</p>", "ñ\r\n\r\nWARC/1.1\r\n", "x" * 300_000, ""]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n", b, "z") for i, b in enumerate(bodies)], "page_id int, url string, html string, digest string")
    path = f"{checkpoints}/{uuid.uuid4().hex}"
    web_archive.write_captures(pages, path)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, path))
    for r in captures.collect():
        assert r.request.type == "request" and r.metadata.type == "metadata"
    payloads = [(b or "").encode() for b in bodies]
    for r in web_archive.capture_summary(captures).collect():
        own = payloads[r.page_id]
        first = payloads.index(own)
        assert r.payload_bytes == len(own) and r.payload_digest == base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
    web_archive.write_captures(pages.limit(0), path + "-none")


def test_archives_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_BYTES", 500_000)
    pages = spark.range(12).selectExpr("id AS page_id", "'http://a.example/' AS url", "repeat(string(id), if(id < 6, 200000, 10)) AS html")
    path = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    web_archive.write_captures(pages.coalesce(1), path)
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    assert len(files) == 4 and all(len(gzip.decompress(f.content)) <= 500_000 for f in files)
    assert web_archive.assemble_captures(web_archive.read_records(spark, path)).count() == 12


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 6))
    data = centres[draw.integers(0, 9, 300)] + draw.normal(size=(300, 6)) * draw.choice([0, 0.1, 0.4], size=(300, 1))
    odd = [None, [], [0.0] * 6, [1.0, None], [float("nan")] * 6, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)] + [(900 + i, v, 1) for i, v in enumerate(odd)]
    found = {r.id: r for r in vector_join.near_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, node int")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[i].links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    reach = near
    for _ in range(9):
        reach = reach @ reach
    assert [found[i].component for i in range(300)] == reach.argmax(axis=1).tolist()
    assert [found[900 + i].links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1] and found[906].component == 905


def test_training_order_round_trip(spark, docs, nothing):
    assert sorted(training_order.permuted(np.arange(777), 777, "k").tolist()) == list(range(777))
    ranks = jobs.vocabulary("byte_bpe_50k.tiktoken")
    own = training_order.StretchTokenizer(ranks)
    path = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    sequences = training_order.token_sequences(docs, ranks, length=64).checkpoint()
    places = training_order.write_in_training_order(sequences, path, "k", per_shard=500).collect()
    read = {r.slot: r.tokens for r in training_order.read_slots(spark, path, 0, len(places), 128, per_shard=500).collect()}
    assert sorted(read) == sorted(p.slot for p in places) == list(range(len(places)))
    assert sorted(read.values()) == sorted(r.tokens for r in sequences.collect())
    some = training_order.read_slots(spark, path, 450, 520, 128, per_shard=500).collect()
    assert {r.slot: r.tokens for r in some} == {s: read[s] for s in range(450, 520)}
    short = {r.doc_id: r.text for r in docs.where("length(text) < 12").collect()}
    for p in places:
        for i in set(p.docs) & short.keys():
            assert np.array(own.encoding.encode_ordinary(short[i]) + [own.end], dtype="<u2").tobytes() in read[p.slot]
    assert training_order.write_in_training_order(training_order.token_sequences(nothing, ranks), path + "-none", "k").count() == 0


def test_toxicity_learns_words_and_forms(docs):
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(500):
        own = prose(draw.randrange(20, 120), i + 1000).split()
        labels.append(int(i % 4 == 0))
        for _ in range(3 * labels[-1]):
            own.insert(draw.randrange(len(own)), draw.choice(["zorgblat", "quxvile" + draw.choice(WORDS)]))
        texts.append(" ".join(own))
    model = toxicity.train(texts[:400], np.array(labels[:400]))
    scores = model.scores(pa.array(texts[400:]))
    assert np.mean((scores >= toxicity.THRESHOLD) == np.array(labels[400:])) > 0.95
    rows = docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert len(rows) == docs.count() and all(0 <= r.s <= 1 for r in rows)


def test_toxicity_learns_from_thousands_of_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.extend(texts))
    toxicity.learn_toxicity(spark.range(4_000).selectExpr("concat('text ', id) as text", "id % 2 as toxic"))
    assert len(seen) == 4_000


def test_copies_count_once_in_training(spark, monkeypatch):
    copies = spark.range(1_000).selectExpr("concat('some text ', if(id < 50, id, 0)) as text", "id % 2 as toxic", "if(id < 50, 'x', 'y') as lang")
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.extend(texts))
    toxicity.learn_toxicity(copies)
    assert len(seen) == len(set(seen)) == 50
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 10)
    assert language.learn_languages(copies).langs == ["x", "y"]


def test_surrogates(spark, docs, nothing):
    values = ["ann.lee@mail.example.com", "+1 (555) 010-4477", "4111 1111 1111 1111", "192.0.2.44", "password=hunter22x"]
    texts = [f"{v} and {v}" for v in values] + ["Mrs Ann Berg met Mr. Berg. ANN left 2024-01-05 12:30.", "nothing here", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("own", F.lit("kept"))
    found = [r for r in surrogates.with_surrogates(table, "key", count="n").orderBy("doc_id").collect()]
    for r, value in zip(found, values):
        a, b = r.text.split(" and ")
        assert a == b != value and r.n == 2 and r.own == "kept"
        assert re.sub(r"\d+", "9", re.sub("[a-z]+", "a", a))[-1] == re.sub(r"\d+", "9", re.sub("[a-z]+", "a", value))[-1]
    assert surrogates._check_sum(re.sub(r"\D", "", found[2].text.split(" and ")[0])) % 10 == 0
    name = re.fullmatch(r"Mrs (\w+ina) (\w+) met Mr\. \2\. (\w+) left 2024-01-05 12:30\.", found[5].text)
    assert name and name[3] == name[1].upper() and [r.text for r in found[6:]] == ["nothing here", None, ""]
    assert surrogates.with_surrogates(nothing, "key").count() == 0


def test_surrogates_stay_distinct(spark):
    values = spark.createDataFrame([("name-m", f"a{i}") for i in range(900)], "kind string, value string")
    turns = {r.value: r.turn for r in surrogates.drawn_again(values, "key").collect()}
    assert turns and len({surrogates.surrogate("key", "name-m", f"a{i}", turns.get(f"a{i}", 0)) for i in range(900)}) == 900


def test_names_in_any_form():
    text = "Mr. J. Smith and Mr O’Brien's son met Mr BERG. Later J. Smith, O'BRIEN, d'Berg and berg left; I stayed. Mrs Ann K Lee"
    new, n = surrogates.replace_values(text, "key", {})
    form = (
        r"Mr\. (\w+i) (\w+) and Mr (\w+)'s son met Mr (\w+)\. "
        r"Later \1 \2, (\w+), d'(\w+) and (\w+) left; I stayed\. Mrs (\w+ina) (\w+i) (\w+)"
    )
    found = re.fullmatch(form, new)
    assert n == 12 and found and found[5] == found[3].upper() and found[4] == found[6].upper() == found[7].upper()
    assert not re.search(r"(?i)smith|brien|berg|ann|lee|\b[jk]\b", new)


def test_names_without_titles():
    """People and numbers are made up; all full names with a common given name are found, other names if introduced."""
    known = ["Alice Brown", "Thomas K. Weller", "José García-López", "Ingrid O'Neil", "Анна Белова", "Mohammed Al Rashid"]
    rare = ["Zelmira Quant", "Tovik Brandel"]
    places = ["{} signed the form.", "We met {} in the hall", "The report (by {}) is late."]
    introduced = ["Hello, my name is {}.", "Me llamo {}, mucho gusto", "Full name: {}\nAge: 40", "Ask Dr. {} about it", "See Prof {} today"]
    texts = [(p.format(n), n) for n in known for p in places + introduced] + [(p.format(n), n) for n in rare for p in introduced]
    missed = [(t, n) for t, n in texts if any(part in surrogates.replace_values(t, "key", {})[0] for part in re.findall(r"\w{3,}", n))]
    assert not missed
    plain = [
        "The Apache License and the General Public License differ.", "In New York, Paris and San Diego it rained on Monday Morning.",
        "At 12:30:45 on 01.02.2024 13:20 std::vector a::b was built, version 10-20-30.", "My name is not given here. Alice left.",
    ]
    assert [surrogates.replace_values(t, "key", {}) for t in plain] == [(t, 0) for t in plain]
    new, n = surrogates.replace_values("My name is Alice Brown. ALICE and Brown; Mrs Alice Brown", "key", {})
    given, surname = re.match(r"My name is (\w+ina) (\w+)\.", new).groups()
    assert n == 6 and new == f"My name is {given} {surname}. {given.upper()} and {surname}; Mrs {given} {surname}"


@pytest.mark.parametrize(("value", "form"), [
    ("020 7946 0958", r"\d{3} \d{4} \d{4}"), ("01 23 45 67 89", r"\d\d( \d\d){4}"), ("123-45-6789", r"\d{3}-\d\d-\d{4}"),
    ("2001:db8::ff00:42:8329", r"[\da-f:]+"), ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
    ("DE89370400440532013000", r"DE\d{20}"),
])
def test_numbers_keep_their_form(value, form):
    """The numbers are made up or published as examples."""
    new, n = surrogates.replace_values(f"It is {value}, again {value}.", "key", {})
    a, b = re.fullmatch(r"It is (.*), again (.*)\.", new).groups()
    assert n == 2 and a == b != value and re.fullmatch(form, a)
    if value[:2] in ("GB", "DE"):
        assert surrogates._account_check(a.replace(" ", "")) == 1


def test_no_surrogate_is_a_value_of_another_type(spark):
    initial = surrogates.surrogate("key", "name-initial", "a")
    values = spark.createDataFrame([("name-initial", "a"), ("name-surname", initial)], "kind string, value string")
    assert [(r.kind, r.value) for r in surrogates.drawn_again(values, "key").where("kind = 'name-initial'").collect()] == [("name-initial", "a")]


def test_short_values_find_surrogates(spark):
    texts = spark.createDataFrame([(f"token: {i}",) for i in range(10)], "text string")
    found = [r.text for r in surrogates.with_surrogates(texts, "key").collect()]
    assert len(set(found)) == 10 and all(re.fullmatch(r"token: \d{2,}", t) for t in found)
    phone = surrogates.surrogate("key", "phone", "5550104477", 2)
    assert re.fullmatch(r"\(\d{3}\) \d{3}-\d{6}", surrogates._formed(phone, "(555) 010-4477", "phone"))


def test_pipeline_filters_and_encodes(spark, sf001):
    docs = jobs.table(spark, sf001, "documents")
    out = corpus_pipeline.run(spark, sf001).checkpoint()
    ids = {r.doc_id for r in out.collect()}
    assert 0 < len(ids) < docs.count()
    groups = {r.id: r["group"] for r in simhash.near_duplicate_groups(docs.where(F.col("doc_id").isin(list(ids)))).collect()}
    assert all(i == g for i, g in groups.items())


def test_pipeline_cuts_passages_of_clean_documents(spark, tmp_path):
    item, clean = " ".join(WORDS), prose(900)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"{clean} {item}, {clean}", f"{item} {prose(30)}", clean, None, ""]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id int, text string, n_chars bigint")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.remove_benchmark_passages(spark, docs, str(tmp_path)).collect()}
    cut = f"{clean} , {clean}"
    assert found == {0: (cut, len(cut)), 2: (clean, len(clean)), 3: (None, 0), 4: ("", 0)}

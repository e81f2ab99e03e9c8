"""Benchmark overlap, near duplicates, pseudonyms, language and text probability on made-up rows."""

import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm import components, decontaminate, langid, pitmanyor, pseudonyms, simhash


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)


# --- benchmark passages ---

ITEMS = [("1", "One two three four five six."), ("2", "Überall ist es schön"), ("3", ""), ("4", None), ("5", "two three four five six seven"), ("1", "One two three four five six.")]
DOCS = ["x ONE, two-three  four FIVE six seven y", "überall ist ES schön", "", None, "one two three four", "a b c " * 500 + "One two three four five six", "?!"]


@pytest.mark.parametrize("block", [4_000_000, 20])
def test_overlap_with_a_benchmark(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", block)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = table(spark, DOCS).withColumn("overlap", F.lit(1))
    rows = {r.doc_id: r for r in decontaminate.find_overlaps(docs, items, window=5).withColumn("bad", decontaminate.contaminated()).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(DOCS):
        words, hit, found = split(text), set(), set()
        for item, own in ITEMS:
            own = split(own)
            n = min(5, len(own))
            for w in range(len(own) - n + 1 if own else 0):
                for p in range(len(words) - n + 1):
                    if words[p:p + n] == own[w:w + n]:
                        hit.update(range(p, p + n))
                        found.add(item)
        o = rows[i].overlap
        assert (o.n_words, set(o["items"])) == (len(words), found)
        assert {w for h in o.hits for w in range(h.first_word, h.last_word + 1)} == hit
        assert all(split(text[h.start:h.end]) == words[h.first_word:h.last_word + 1] for h in o.hits)
        assert rows[i].bad == (len(hit) > 0 and 20 * len(hit) >= len(words))


# --- near duplicates ---

def test_near_duplicates_against_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = [" ".join(draw.choice(list("abcdefghij"), 150)) for _ in range(12)]
    texts = [None, "", " \n", "two words", *base]
    texts += [re.sub(r"^\w( \w){%d}" % k, "z", t) for k, t in enumerate(base)] + [f"{base[0]} {i} {i + 1}" for i in range(60)] + base[:3]
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 60
    assert {r.doc_id for r in simhash.keep_one(table(spark, texts)).collect()} == set(group)


def test_one_row_of_each_group_stays(spark):
    long, other, third = (" ".join(f"{w}{i}" for i in range(80)) for w in "abc")
    rows = [(2, long, "x"), (1, long, "y"), (1, long, "z"), (None, long, "n"), (None, other, "u"), (None, third, "v"), (None, third, "w")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string, note string").repartition(3)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("1", long), ("None", other), ("None", third)]


def test_thresholds_have_the_least_cost():
    costs = np.array([[0, 3, 9, 30.0], [0, 1, 20, 50], [0, 5, 6, 7]])
    best = min((sum(costs[g][t + 1] for g, t in enumerate(c)), c) for c in itertools.product(range(-1, 3), repeat=3) if sum(c) == 1)
    assert tuple(simhash.allocate(costs, 1)) == best[1]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7), (200, 200)], "a bigint, b bigint")
    assert {r.node: r.component for r in components.components(links).collect()} == {**dict.fromkeys(range(1, 41), 0), 101: 100}


# --- pseudonyms: all values are made up ---

PRIVATE = "mail ann.b7@site.example or +1 (619) 555-0053, card 4111 1111 1111 1111, from 10.20.30.40 on 2021-03-04 (078-05-1120)."


def test_long_addresses_keep_their_format(spark):
    name, domain = "ab3.cd-4" * 8, ".".join(["x" * 9] * 10_000)
    texts = [f"to {name}@site.example", f"{name}@site.example.", f"{name}z@site.example", f"q@{domain}", "+@a.b"]
    frame = table(spark, texts).withColumn("__new", F.lit("kept"))
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(frame, "key").collect()}
    new = rows[0].text[3:-len("@site.example")]
    assert rows[1].text == f"{new}@site.example." and new not in rows[2].text and rows[0]["__new"] == "kept"
    assert len(new) == len(name) and new != name and [c for c in new if not c.isalnum()] == [c for c in name if not c.isalnum()]
    assert rows[3].text.endswith("@" + domain) and rows[4].text == texts[4]


def test_pseudonyms_keep_formats_and_links(spark):
    texts = [PRIVATE, f"again: {PRIVATE}", None, "", "order 4111111111111112, version 1.2.3, 2021-13-45", "x" * 100_000]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, texts).withColumn("N_Pseudonyms", F.lit("old")), "key").collect()}
    new = rows[0].text
    assert rows[1].text == f"again: {new}" and rows[0].n_pseudonyms == 6
    assert not any(v in new for v in ("ann.b7", "619", "4111 1111", "10.20.30.40", "2021-03-04", "078-05-1120"))
    found = re.fullmatch(r"mail \w{3}\.\w\w@site\.example or \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{4} \d{4} \d{4} \d{4}), from (\S+) on (\S+) \((\d{3}-\d\d-\d{4})\)\.", new)
    digits = [int(d) for d in found[1] if d != " "][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert all(0 <= int(x) < 256 for x in found[2].split(".")) and re.fullmatch(r"\d{4}-\d\d-\d\d", found[3])
    assert [rows[i].text for i in range(2, 6)] == texts[2:] and all(rows[i].n_pseudonyms == 0 for i in range(2, 6))


def test_values_beside_other_numbers_are_found(spark):
    values = {  # made-up text around made-up values
        "4111111111111111 12/27": ["4111111111111111"], "4111 1111 1111 1111 123": ["4111 1111 1111 1111"],
        "7 4111-1111-1111-1111 12": ["4111-1111-1111-1111"], "3782 822463 10005 1234": ["3782 822463 10005"],
        "room 1200 619-555-0053": ["619-555-0053"], "619-555-0053 619-555-0054": ["619-555-0053", "619-555-0054"],
        "619-555-0053 1234": ["619-555-0053"], "2021 123-45-6789": ["123-45-6789"], "1200 12345678 10.20.30.40": ["10.20.30.40"],
        "12 34567890 2021-03-04": ["2021-03-04"], "41111 11111 111111": ["41111 11111 111111"]}
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, list(values)), "key").collect()}
    for i, (text, private) in enumerate(values.items()):
        around = re.split("|".join(map(re.escape, private)), text)
        assert rows[i].n_pseudonyms == len(private) and not any(v in rows[i].text for v in private), text
        assert re.fullmatch(r"[\d .-]+".join(map(re.escape, around)), rows[i].text), text


def test_the_network_is_a_permutation(spark):
    pairs = spark.range(7 * 13).select((F.col("id") / 13).cast("bigint").alias("a"), (F.col("id") % 13).alias("b"))
    out = pairs.select(pseudonyms.permuted("t", F.lit("k"), F.col("a"), F.lit(7), F.col("b"), F.lit(13)).alias("p")).select("p.*").distinct()
    assert out.where("a between 0 and 6 and b between 0 and 12").count() == 7 * 13


# --- language ---

def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_forward_sums_all_segmentations():
    pieces = langid.vocabulary(vocabulary())
    chances = np.random.default_rng(1).random((len(pieces.hashes), 2))
    model = langid.Model(["a", "b"], vocabulary(), chances)
    from tallyframe.llm import spans

    number = lambda part: langid.pieces_of(pieces, spans.span_hashes(np.frombuffer(part, np.uint8), np.array([0]), np.array([len(part)])))[0]
    text, total = b" there", np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
        numbers = [number(text[a:b]) for a, b in zip(edges, edges[1:])]
        total += np.prod(chances[numbers], axis=0) if min(numbers) >= 0 else 0
    low, starts, ends, _ = langid._joined_words(["There"])
    assert np.allclose(langid.word_scores(model, low, starts, ends), np.log(total))


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = langid.learn(docs.where(~held), vocabulary(), per_language=60)
    found = docs.where(held).withColumn("found", langid.identify(F.col("text"), model))
    assert found.agg(F.avg((F.col("found.language") == F.col("lang")).cast("int"))).first()[0] > 0.98
    odd = table(spark, [None, "", "12 — !?", "É"]).withColumn("found", langid.identify(F.col("text"), model)).orderBy("doc_id").collect()
    assert [r.found.language == "und" for r in odd] == [True, True, True, False]


def test_no_labelled_texts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    found = table(spark, ["abc"]).withColumn("found", langid.identify(F.col("text"), langid.learn(empty, vocabulary()))).first().found
    assert (found.language, found.score) == ("und", 0.0)


# --- text probability ---

def test_text_probabilities(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "neverseenword")], docs.schema))
    rows = {r.doc_id: r for r in pitmanyor.score(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0).collect()}
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts: dict = {}
    for i, own in tokens.items():
        if zlib.crc32(str(i).encode()) % 10:
            for t in own:
                counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total) and math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in rows.values() if r.held_out]
    assert all(r.score < 0 for r in rows.values()) and sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def plain_sampler(texts: list[list[str]], sweeps: int = 300) -> list[float]:
    """Log probabilities of texts under the same model, with every customer seated one at a time."""
    draw = random.Random(4)
    d, s, rd, rs = pitmanyor.DISCOUNT, pitmanyor.STRENGTH, pitmanyor.ROOT_DISCOUNT, pitmanyor.ROOT_STRENGTH
    pairs = [p for t in texts for p in zip(["", *t], [*t, ""])]
    vocabulary_size = len({w for _, w in pairs}) + 1
    root: dict = {}
    rooms: dict = {u: {} for u, _ in pairs}

    def chance(room, word, discount, strength, base):
        n, t = sum(map(sum, room.values())), sum(map(len, room.values()))
        own = room.get(word, [])
        return (sum(own) - discount * len(own) + (strength + discount * t) * base) / (strength + n)

    def sit(room, word, discount, strength, base):
        own = room.setdefault(word, [])
        weights = [n - discount for n in own] + [(strength + discount * sum(map(len, room.values()))) * base]
        at = draw.choices(range(len(weights)), weights)[0]
        own[at:at + 1] = [own[at] + 1 if at < len(own) else 1]
        return at == len(own) - 1 and own[at] == 1

    def leave(room, word):
        own = room[word]
        at = draw.choices(range(len(own)), own)[0]
        own[at] -= 1
        if not own[at]:
            del own[at]
            return True
        return False

    sums = [0.0] * len(pairs)
    for sweep in range(sweeps):
        for u, w in pairs:
            if sweep and leave(rooms[u], w):
                leave(root, w)
            if sit(rooms[u], w, d, s, chance(root, w, rd, rs, 1 / vocabulary_size)):
                sit(root, w, rd, rs, 1 / vocabulary_size)
        if sweep >= sweeps // 3:
            for i, (u, w) in enumerate(pairs):
                sums[i] += chance(rooms[u], w, d, s, chance(root, w, rd, rs, 1 / vocabulary_size)) / (sweeps - sweeps // 3)
    logs = iter(map(math.log10, sums))
    return [sum(next(logs) for _ in range(len(t) + 1)) for t in texts]


def test_text_probabilities_equal_a_plain_samplers(spark):
    draw = random.Random(3)
    texts = [draw.choices("abcdefghij", [30, 20, 10, 5, 5, 3, 2, 1, 1, 1], k=draw.randint(0, 25)) for _ in range(25)]
    found = {r.doc_id: r.score for r in pitmanyor.score(table(spark, [" ".join(t) for t in texts]), F.lit(False)).collect()}
    for i, expected in enumerate(plain_sampler(texts)):
        assert abs(found[i] - expected) < 0.03 * abs(expected) + 0.05


def test_seatings_have_at_least_one_table_a_dish():
    customers = np.array([1, 2, 5, 400, 3])
    tables = pitmanyor.seat(customers, lambda now: np.full(5, 0.5), 0.7, np.random.default_rng(2))
    assert ((tables >= 1) & (tables <= customers)).all() and tables[0] == 1


def test_numbers_of_tables_follow_their_distribution():
    ways, n = pitmanyor.seatings(0.75), 600
    row = np.array([0.0])  # logarithms for 1, 2, ... tables
    for k in range(1, n):
        row = np.logaddexp(np.append(row + np.log(k - 0.75 * np.arange(1, k + 1)), -np.inf), np.append(-np.inf, row))
    assert np.abs(ways.log(np.full(n, n), np.arange(1, n + 1)) - row).max() < 0.05
    draw = np.random.default_rng(5)
    for new in (0.01, 3.0, 400.0):
        chance = np.exp(row + np.arange(1, n + 1) * np.log(new) - (row + np.arange(1, n + 1) * np.log(new)).max())
        mean = (chance * np.arange(1, n + 1)).sum() / chance.sum()
        tables = pitmanyor.seat(np.full(4000, n), lambda now: np.full(len(now), new), 0.75, draw)
        assert abs(tables.mean() - mean) < 0.02 * mean + 0.01
    frequent = pitmanyor.seat(np.full(500, 100_000), lambda now: np.full(len(now), 20.0), 0.75, draw)
    assert abs(frequent.mean() - (1 + 20 / 0.75)) < 1  # with this many customers, one table and a Poisson number of others


def test_empty_tables(spark):
    empty, items = table(spark, []), spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_overlaps(empty, items).count() == 0 == simhash.near_duplicates(empty).count()
    assert pitmanyor.score(empty, F.lit(False)).count() == 0 == pseudonyms.pseudonymise(empty, "k").count()

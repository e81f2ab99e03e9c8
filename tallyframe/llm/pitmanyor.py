"""A hierarchical Pitman-Yor language model over a whole corpus.

Every token depends on the one before it (the first on the start of the text). The word before picks
a restaurant by its hash; there are so many that frequent words have one to themselves, while rare
words share theirs. A restaurant's customers are the tokens seen after its words; a table sends one
customer to the parent restaurant that all of them share, whose own base is uniform over the
vocabulary. Seatings are sampled by Gibbs: every sweep draws all dishes' numbers of tables anew, and
the predictive probabilities are averaged over the samples.

The corpus is handled in blocks of texts. A block sends each distinct pair of restaurant and word
once to the task that owns the word, where all customers of the word meet, and gets the word's part
of the probabilities back. What the restaurants add is a table of fixed size. No word's occurrences
are ever gathered, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import spans
from tallyframe.session import materialize

RESTAURANTS = 1 << 16
# Text in a block, and text whose words one task owns, in bytes.
TEXT_BYTES, SHARE_BYTES = 4 << 20, 10 << 20
# Every second sweep after the first ones is a sample.
SWEEPS, BURN_IN, EVERY = 12, 4, 2
SAMPLES = (SWEEPS - BURN_IN) // EVERY
# Dishes whose tables are drawn at once, and numbers of tables weighed at once.
DRAWN = 100_000
# Customers that the mean restaurant counts for where one owner sees few of a restaurant's.
PRIOR_CUSTOMERS = 10
DISCOUNT, STRENGTH = 0.75, 5.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 1.0
END = np.uint64(0x5EED_0F_E0_DD)


class Block(NamedTuple):
    """The tokens of some texts by pair; pairs are distinct and in order of owner, word and restaurant."""

    sizes: np.ndarray  # tokens of each text
    texts: np.ndarray  # each token's text, in order of the pairs
    uses: np.ndarray  # tokens of each pair
    words: np.ndarray  # hashes of the distinct words
    per_word: np.ndarray  # pairs of each word
    contexts: np.ndarray  # restaurant of each pair
    owners: np.ndarray  # owner of each word


def _tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, each text's words and an end, and each text's number of tokens."""
    low = spans.lower_ascii(raw)
    starts, ends, rows = spans.word_spans(low, offsets) if len(raw) else [np.zeros(0, dtype=np.int64)] * 3
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    return np.insert(spans.span_hashes(low, starts, ends), np.cumsum(counts), END), counts + 1


def _restaurant(tokens: np.ndarray) -> np.ndarray:
    """The restaurant of what follows each token; an end stands for the start of the next text."""
    return (tokens >> np.uint64(40)).astype(np.int64) % RESTAURANTS


def block(raw: np.ndarray, offsets: np.ndarray, owners: int) -> Block:
    """The tokens of a block of texts with their restaurants."""
    tokens, sizes = _tokens(raw, offsets)
    _, words, codes = spans.distinct(tokens)
    owner = (words % np.uint64(owners)).astype(np.int64)
    order = np.lexsort((words, owner))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    keys = place[codes] * RESTAURANTS + _restaurant(np.concatenate([[END], tokens[:-1]]))
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    word, context = np.divmod(keys[first], RESTAURANTS)
    texts = np.repeat(np.arange(len(sizes)), sizes)[by_key]
    return Block(sizes, texts, np.diff(np.append(first, len(keys))), words[order], np.bincount(word, minlength=len(words)), context, owner[order])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function of positive numbers, by Stirling's series from eight on."""
    small = np.flatnonzero(x < 8)
    high = x.astype(float)
    high[small] += 8
    out = (high - 0.5) * np.log(high) - high + 0.5 * np.log(2 * np.pi) + (1 - (1 / 30 - 1 / (105 * high**2)) / high**2) / (12 * high)
    below = x[small].astype(float)
    for step in range(1, 8):
        below *= x[small] + step
    out[small] -= np.log(below)
    return out


class Seatings:
    """The summed weight of all ways to seat n customers at t tables, a generalised Stirling number.

    Up to ``EXACT`` customers it comes from the recurrence. Beyond, n! / (t! discount**t) times the
    chance that t draws of a Sibuya distribution add up to n is the same number, and a saddle point
    gives that chance. What it is off by for few tables depends on t / n**discount alone when n is
    large, and the last exact row shows it.
    """

    EXACT = 256

    def __init__(self, discount: float):
        self.discount = discount
        self.exact = np.full((self.EXACT + 1, self.EXACT + 1), -np.inf)
        self.exact[0, 0] = 0
        t = np.arange(1, self.EXACT + 1)
        for n in range(self.EXACT):
            with np.errstate(divide="ignore"):
                self.exact[n + 1, 1:] = np.logaddexp(self.exact[n, :-1], self.exact[n, 1:] + np.log(np.maximum(n - discount * t, 0)))
        odds = np.linspace(-21, 110, 20_000)  # of the saddle point x against 1 - x, as a logarithm
        log_x, log_q = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
        x, chance = np.exp(log_x), -np.expm1(discount * log_q)
        few = (1 - discount) * x / 2
        over = np.where(x < 1e-4, few, discount * np.exp(log_x + (discount - 1) * log_q) / chance - 1)
        spread = np.where(x < 1e-4, few, (1 + over) * ((1 - discount) * np.exp(odds) - over))
        self.over, self.points = np.log(over), np.stack([log_x, np.log(chance), np.log(spread)])
        t = t[:self.EXACT // 2]
        n = np.full(len(t), self.EXACT)
        self.share, self.off = self._share(n, t), self.exact[self.EXACT, t] - self._saddle(n, t)

    def _share(self, n: np.ndarray, t: np.ndarray) -> np.ndarray:
        return np.log(t) - self.discount * np.log(n)

    def _saddle(self, n: np.ndarray, t: np.ndarray) -> np.ndarray:
        log_x, log_chance, log_spread = (np.interp(np.log(np.maximum(n - t, 1e-3) / t), self.over, p) for p in self.points)
        chance = t * log_chance - n * log_x - 0.5 * np.log(2 * np.pi * (t * np.exp(log_spread) + 1 / 6))
        return _log_gamma(n + 1) - _log_gamma(t + 1) - t * np.log(self.discount) + np.where(n == t, t * np.log(self.discount), chance)

    def log(self, n: np.ndarray, t: np.ndarray) -> np.ndarray:
        out = self.exact[np.minimum(n, self.EXACT), np.minimum(t, self.EXACT)]
        many = np.flatnonzero(n > self.EXACT)
        share = self._share(n[many], t[many])
        fewer = np.minimum(0, share - self.share[0]) * (1 - 0.5 / (1 - self.discount))  # a power law below the exact row
        out[many] = self._saddle(n[many], t[many]) + np.interp(share, self.share, self.off) + fewer
        return out


@lru_cache(maxsize=4)
def seatings(discount: float) -> Seatings:
    return Seatings(discount)


def draw_tables(customers: np.ndarray, prior: Callable[[np.ndarray, np.ndarray], np.ndarray], discount: float, draw: np.random.Generator) -> np.ndarray:
    """Draws each dish's number of tables from its distribution given everything else.

    ``prior(dish, t)`` is the logarithm of what t new tables of a dish weigh. The distribution has
    one peak; numbers of tables too far from it to be ever drawn are left out.
    """
    tables, ways = np.ones(len(customers), dtype=np.int64), seatings(discount)
    weight = lambda dish, t: ways.log(customers[dish], t) + prior(dish, t)
    many = np.flatnonzero(customers > 1)
    for start in range(0, len(many), DRAWN):
        part = many[start:start + DRAWN]
        tables[part] = _drawn(part, customers[part], weight, draw)
    return tables


def _drawn(many: np.ndarray, customers: np.ndarray, weight: Callable[[np.ndarray, np.ndarray], np.ndarray], draw: np.random.Generator) -> np.ndarray:
    """The numbers of tables of the dishes ``many``, drawn by their logarithmic ``weight``."""
    tables = np.ones(len(many), dtype=np.int64)
    low, high = np.ones(len(many), dtype=np.int64), customers.astype(np.int64)
    open_ = np.flatnonzero(high > 16)
    peak = (low[open_], high[open_])
    while (peak[0] < peak[1]).any():
        middle = (peak[0] + peak[1]) // 2
        up = (weight(many[open_], np.minimum(middle + 1, high[open_])) > weight(many[open_], middle)) & (peak[0] < peak[1])
        peak = np.where(up, middle + 1, peak[0]), np.where(up, peak[1], middle)
    top = weight(many[open_], peak[0])
    for side, end in ((-1, low), (1, high)):  # the last number on each side that weighs e**-30 of the peak or more
        near, far = peak[0].copy(), end[open_].copy()
        while (near != far).any():
            middle = near + side * ((np.abs(far - near) + 1) // 2)
            inside = weight(many[open_], middle) > top - 30
            near, far = np.where(inside, middle, near), np.where(inside, far, middle - side)
        end[open_] = near
    widths = high - low + 1
    for part in np.split(np.arange(len(many)), np.flatnonzero(np.diff(np.cumsum(widths) // DRAWN)) + 1):
        width = widths[part]
        first = np.cumsum(width) - width
        t = np.arange(int(width.sum())) - np.repeat(first - low[part], width)
        logs = weight(np.repeat(many[part], width), t)
        filled = np.cumsum(np.exp(logs - np.repeat(np.maximum.reduceat(logs, first), width)))
        before = np.where(first > 0, filled[first - 1], 0)
        at = np.searchsorted(filled, before + draw.random(len(part)) * (filled[first + width - 1] - before), side="right")
        tables[part] = t[np.clip(at, first, first + width - 1)]
    return tables


def seat(customers: np.ndarray, weight: Callable[[np.ndarray], np.ndarray], discount: float, draw: np.random.Generator) -> np.ndarray:
    """Draws each dish's number of tables where a new table's ``weight`` doesn't depend on the dish's own ones."""
    new = np.log(weight(np.ones(len(customers))))
    return draw_tables(customers, lambda dish, t: t * new[dish], discount, draw)


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


def _request(words: np.ndarray, per_word: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> bytes:
    return _pack(np.array([len(words), len(contexts)], np.int64), words, per_word.astype(np.uint32), contexts.astype(np.uint16), counts.astype(np.uint32))


def _unpack(data: bytes, *kinds: str) -> Iterator[np.ndarray]:
    """Arrays whose lengths, for words or pairs, stand in front."""
    data = zstandard.decompress(data)
    n = np.frombuffer(data, np.int64, 2)
    at = 16
    for kind in kinds:
        size, dtype = int(n[int(kind[0] == "p")]), np.dtype(kind[1:])
        yield np.frombuffer(data, dtype, size, at)
        at += size * dtype.itemsize


def answers(requests: list[bytes], customers: np.ndarray, owners: int, seed: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Seats the customers of one owner's words and answers each block's request.

    ``customers`` has those of every restaurant in the whole corpus. An answer has each word's count,
    its customers in the root less the discount of its tables in each sample, and each pair's
    customers less the mean discount. Besides, the tables of each restaurant in each sample, and the
    owner's words and its root customers and root tables in each sample.
    """
    parts = [list(_unpack(r, "w<u8", "w<u4", "p<u2", "p<u4")) for r in requests]
    words, of_word = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    starts = np.cumsum([0, *(len(p[0]) for p in parts)])
    keys = np.concatenate([np.repeat(of_word[a:a + len(p[0])], p[1]) * RESTAURANTS + p[2] for a, p in zip(starts, parts)])
    pairs, of_pair = np.unique(keys, return_inverse=True)
    del keys
    counts = np.bincount(of_pair, np.concatenate([p[3] for p in parts]), len(pairs))
    seen = np.flatnonzero(counts)
    word, context = np.divmod(pairs[seen], RESTAURANTS)
    draw = np.random.default_rng(seed)
    known = np.bincount(word, counts[seen], len(words))
    tables, rest = np.zeros(len(pairs), np.float32), np.zeros((SAMPLES, len(words)), np.float32)
    by_context, root_sums = np.zeros((SAMPLES, RESTAURANTS), np.float32), np.zeros((2, SAMPLES))
    if len(seen):
        here, dishes = counts[seen].astype(np.int64), np.flatnonzero(known)
        served_here = np.bincount(context, here, RESTAURANTS)
        elsewhere = customers - served_here
        now, root = np.ones(len(seen), dtype=np.int64), np.zeros(len(words))
        root[dishes] = 1
        for sweep in range(SWEEPS):
            # a restaurant has as many tables a customer elsewhere as here; few customers here say less than the mean
            tables_here = np.bincount(context, now, RESTAURANTS)
            share = (tables_here + PRIOR_CUSTOMERS * now.sum() / here.sum()) / (served_here + PRIOR_CUSTOMERS)
            others = STRENGTH / DISCOUNT + (tables_here + elsewhere * share)[context] - now
            # words are dealt evenly, so all owners together have ``owners`` times these tables
            new = (ROOT_STRENGTH + ROOT_DISCOUNT * owners * root.sum()) / (owners * len(dishes) + 1)
            served = np.bincount(word, now, len(words))[word] - now
            own = served - ROOT_DISCOUNT * np.minimum(root[word], served)
            scale = np.log(DISCOUNT / (ROOT_STRENGTH + owners * now.sum()))

            def prior(dish: np.ndarray, t: np.ndarray) -> np.ndarray:
                first = np.where(own[dish] > 0, own[dish], 1 - ROOT_DISCOUNT) + new  # weight in the root once the word is served there
                later = t - (own[dish] <= 0)
                return t * scale + _log_gamma(others[dish] + t) - _log_gamma(others[dish]) + _log_gamma(first + later) - _log_gamma(first)

            now = draw_tables(here, prior, DISCOUNT, draw)
            sent = np.bincount(word, now, len(words))
            root[dishes] = seat(sent[dishes].astype(np.int64), lambda t: np.full(len(t), new), ROOT_DISCOUNT, draw)
            k, between = divmod(sweep - BURN_IN, EVERY)
            if k >= 0 and between == EVERY - 1:
                tables[seen] += now / SAMPLES
                rest[k], by_context[k], root_sums[:, k] = sent - ROOT_DISCOUNT * root, np.bincount(context, now, RESTAURANTS), (sent.sum(), root.sum())
    less = (counts - DISCOUNT * tables).astype(np.float32)
    ends = np.cumsum([0, *(len(p[2]) for p in parts)])
    out = [_pack(np.array([len(p[0]), len(p[2])], np.int64), known[of_word[a:b]].astype(np.uint64), rest[:, of_word[a:b]], less[of_pair[c:d]])
           for p, a, b, c, d in zip(parts, starts, starts[1:], ends, ends[1:])]
    return out, by_context, np.array([(known > 0).sum(), *root_sums.ravel()])


class Totals(NamedTuple):
    """What all owners together say of the restaurants and of the root; tables and the root's customers by sample."""

    customers: np.ndarray
    tables: np.ndarray
    words: float
    root_customers: np.ndarray
    root_tables: np.ndarray


def scores(own: Block, replies: list[bytes], totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text of a block: known tokens, base score and score (base-10 logarithms)."""
    parts = [list(_unpack(r, "w<u8", *["w<f4"] * SAMPLES, "p<f4")) for r in replies]
    known, *rest, less = (np.concatenate(p) for p in zip(*parts))
    chance = less.astype(float)
    for own_rest, tables, customers, root_tables in zip(rest, totals.tables, totals.root_customers, totals.root_tables):
        root = (own_rest + (ROOT_STRENGTH + ROOT_DISCOUNT * root_tables) / (totals.words + 1)) / (ROOT_STRENGTH + customers)
        chance += (STRENGTH + DISCOUNT * tables)[own.contexts] * np.repeat(root, own.per_word) / SAMPLES
    chance /= (STRENGTH + totals.customers)[own.contexts]
    base = np.log10((known + 0.1) / (totals.customers.sum() + 0.1 * (totals.words + 1)))
    total = lambda values: np.bincount(own.texts, np.repeat(values, own.uses), len(own.sizes))
    return total(np.repeat(known > 0, own.per_word)), total(np.repeat(base, own.per_word)), total(np.log10(chance))


SLICES = 64


def _slices(total: np.ndarray) -> pa.RecordBatch:
    """An array in parts that Spark adds up with those of other tasks."""
    return pa.RecordBatch.from_pydict({"slice": np.arange(SLICES), "part": [p.astype(float).tobytes() for p in np.array_split(total, SLICES)]})


def _summed(frame: DataFrame, sums: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """Adds up the array that ``sums`` makes of each partition; None where no partition has one."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sums(batches)
        if total is not None:
            yield _slices(total)

    def joined(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p) for p in parts["part"].to_pylist())
        return pa.table({"slice": parts["slice"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    found = frame.mapInArrow(mapped, "slice bigint, part binary").groupBy("slice").applyInArrow(joined, "slice bigint, part binary").collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(found)]) if found else None


def restaurant_customers(texts: DataFrame) -> np.ndarray:
    """How many tokens of the texts each restaurant serves."""

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(RESTAURANTS, np.int64)
        for batch in batches:
            for _, _, raw, offsets in spans.text_blocks(batch.column(0), TEXT_BYTES):
                total += np.bincount(_restaurant(_tokens(raw, offsets)[0]), minlength=RESTAURANTS)
        return total

    total = _summed(texts, counted)
    return np.zeros(RESTAURANTS) if total is None else total


def _added(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
    """The sum of what all owners say."""
    total = None
    for batch in batches:
        for data in batch.column(0):
            part = np.frombuffer(zstandard.decompress(data.as_py()))
            total = part if total is None else total + part
    return total


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text by a model learned from those that aren't held out.

    Columns: the id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed word frequencies) and score, both base-10 logarithms of the text's
    probability. Words are runs free of ASCII white space with A-Z in lower case, and every text
    ends with one more token; a null text has that token alone. ``docs`` is read three times and
    must give the same rows each time, as a stored table does. A text is never split, so a task
    needs memory for about forty times its longest text.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{text}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = max(1, -(-size // SHARE_BYTES))
    customers = restaurant_customers(rows.where("not held_out").select("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Block]]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, stop, raw, offsets in spans.text_blocks(batch.column(2), TEXT_BYTES):
                yield number, batch.slice(first, stop - first), block(raw, offsets, owners)
                number += 1

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part, own in blocks(batches):
            learned = ~part.column(1).to_numpy(zero_copy_only=False)
            counts = np.add.reduceat(learned[own.texts].astype(np.int64), np.cumsum(own.uses) - own.uses)
            ends, edges = np.concatenate([[0], np.cumsum(own.per_word)]), np.searchsorted(own.owners, np.arange(owners + 1))
            to = [(o, a, b) for o, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield pa.RecordBatch.from_pydict({
                "owner": [o for o, _, _ in to], "block": [number] * len(to),
                "request": [_request(own.words[a:b], own.per_word[a:b], own.contexts[ends[a]:ends[b]], counts[ends[a]:ends[b]]) for _, a, b in to]})

    def answered(key: tuple, requests: pa.Table) -> pa.Table:
        owner = key[0].as_py()
        out, tables, sums = answers(requests["request"].to_pylist(), customers, owners, owner)
        return pa.table({"owner": pa.array([owner] * (len(out) + 1)), "block": pa.array([*requests["block"].to_pylist(), None], pa.int64()),
                         "reply": pa.array([*out, None], pa.binary()), "sums": pa.array([None] * len(out) + [_pack(sums, tables.astype(float))], pa.binary())})

    replies = materialize(rows.mapInArrow(asked, "owner bigint, block bigint, request binary").groupBy("owner").applyInArrow(
        answered, "owner bigint, block bigint, reply binary, sums binary"))
    sums = _summed(replies.where("sums is not null").select("sums"), _added)
    (words, *by_sample), tables = np.split(np.zeros(1 + 2 * SAMPLES + SAMPLES * RESTAURANTS) if sums is None else sums, [1 + 2 * SAMPLES])
    totals = Totals(customers, tables.reshape(SAMPLES, RESTAURANTS), words, *np.reshape(by_sample, (2, SAMPLES)))
    kind = dict(rows.dtypes)["id"]
    arrow_id = pa.int64() if kind in ("bigint", "int", "smallint") else pa.string()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part, own in blocks(batches):
            small = "<u2" if len(own.sizes) <= 1 << 16 else "<u4"
            data = [_pack(x.astype(k)) for x, k in ((own.sizes, "<i8"), (own.texts, small), (own.uses, "<u4"), (own.per_word, "<u4"), (own.contexts, "<u2"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1]), pa.array([number]), pa.array([None], pa.binary()), pa.array([part.column(0).cast(arrow_id).to_pylist()], pa.list_(arrow_id)),
                 pa.array([part.column(1).to_pylist()], pa.list_(pa.bool_())), pa.array([data], pa.list_(pa.binary()))],
                names=["owner", "block", "reply", "ids", "held_out", "tokens"])

    def scored(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("owner")
        (text_row,), found = parts.slice(0, 1).to_pylist(), parts.slice(1)["reply"].to_pylist()
        small = "<u2" if len(text_row["ids"]) <= 1 << 16 else "<u4"
        sizes, texts, uses, per_word, contexts = (np.frombuffer(zstandard.decompress(d), k) for d, k in zip(text_row["tokens"], ("<i8", small, "<u4", "<u4", "<u2")))
        known, base, model = scores(Block(sizes, texts, uses, sizes[:0], per_word, contexts, sizes[:0]), found, totals)
        return pa.table({"id": pa.array(text_row["ids"], arrow_id), "held_out": text_row["held_out"], "n_tokens": sizes, "n_known": known.astype(np.int64),
                         "train_tokens": np.full(len(sizes), int(customers.sum())), "base_score": base, "score": model})

    stored = "bigint" if arrow_id == pa.int64() else "string"
    texts = rows.mapInArrow(kept, f"owner bigint, block bigint, reply binary, ids array<{stored}>, held_out array<boolean>, tokens array<binary>")
    both = texts.unionByName(replies.where("block is not null").select("owner", "block", "reply"), allowMissingColumns=True)
    result = both.groupBy("block").applyInArrow(
        scored, f"id {stored}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return result.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", doc_id)

"""The prefix tree of conversations: which openings they share, and how much text that saves.

Conversations are sorted by their turns and cut into blocks. Each block's tree is a sequence of balanced
parentheses: matching pairs delimit subtrees, pairs closed at once are leaves, and running sums over the
nodes give the members, leaves and savings of every subtree. Only the nodes on a block's first and last path can go
on in other blocks. These spines are merged in the same way, in rounds, until one block holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.parentheses import Parentheses, parents, subtree_minima, subtree_sums
from tallyframe.session import materialize

DIGEST = 16
# Turns whose tree is built at once; each takes about 300 bytes meanwhile.
BLOCK_TURNS = 250_000
# A block holds this many sequences at least, so that every round leaves fewer of them.
BLOCK_SEQUENCES = 8
NONE = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256(b"").hexdigest()

# What hangs on a path's nodes apart from the nodes of the path itself.
PARTS = ("members", "lowest", "leaves", "saved", "children")


class Paths(NamedTuple):
    """Sequences of turns in order, one after the other: lengths, digests (two columns) and characters.

    ``parts`` has one row for each of ``PARTS`` and one column for every node of every path, its root
    first. ``ids`` are the conversations that the paths stand for, if each is a single one.
    """

    lengths: np.ndarray
    digests: np.ndarray
    chars: np.ndarray
    parts: np.ndarray | None
    ids: np.ndarray | None


def common_lengths(paths: Paths) -> np.ndarray:
    """How many turns each path shares with the one before it; the first shares none."""
    lengths = paths.lengths
    starts = np.cumsum(lengths) - lengths
    both = np.minimum(lengths[1:], lengths[:-1])
    begins = np.cumsum(both) - both
    step = np.arange(both.sum()) - np.repeat(begins, both)
    here, before = np.repeat(starts[1:], both) + step, np.repeat(starts[:-1], both) + step
    differ = np.flatnonzero((paths.digests[here] != paths.digests[before]).any(axis=1))
    first = np.append(differ, NONE)[np.searchsorted(differ, begins)]
    return np.concatenate([[0], np.minimum(first - begins, both)]).astype(np.int64)


class Tree:
    """The prefix tree of a block of sorted paths, with its nodes in depth-first order."""

    def __init__(self, paths: Paths):
        lengths, shared = paths.lengths, common_lengths(paths)
        opened = lengths - shared
        opened[0] += 1  # the root
        closed = np.append(lengths[:-1] - shared[1:], lengths[-1] + 1)
        bits = np.repeat(np.tile([1, 0], len(lengths)), np.stack([opened, closed], axis=1).ravel())
        encoded = Parentheses(bits)
        self.closes = encoded.closes()
        self.sizes = (self.closes - encoded.opens + 1) // 2
        count = len(self.sizes)
        self.last_of_path = np.cumsum(opened) - 1
        owner = np.repeat(np.arange(len(lengths)), opened)
        self.depths = lengths[owner] - (self.last_of_path[owner] - np.arange(count))
        self.parents = parents(self.depths)
        # the turn that leads to each node; the root has none
        self.turns = (np.cumsum(lengths) - lengths)[owner] + self.depths - 1
        self.chars = np.where(self.depths > 0, np.append(paths.chars, 0)[self.turns], 0)

        parts = np.zeros((len(PARTS), count), dtype=np.int64)
        parts[1] = NONE
        if paths.parts is None:
            np.add.at(parts[0], self.last_of_path, 1)
            np.minimum.at(parts[1], self.last_of_path, paths.ids)
        else:
            nodes, at, way = [], 0, np.zeros(lengths.max() + 1, dtype=np.int64)
            for length, common, new in zip(lengths.tolist(), shared.tolist(), opened.tolist()):
                way[length + 1 - new:length + 1] = np.arange(at, at + new)
                at += new
                nodes.append(way[:length + 1].copy())
            nodes = np.concatenate(nodes)
            for i in (0, 2, 3, 4):
                np.add.at(parts[i], nodes, paths.parts[i])
            np.minimum.at(parts[1], nodes, paths.parts[1])
        self.members_here, self.lowest_here, self.leaves_here, self.saved_here, self.children_here = parts
        self.members = subtree_sums(self.members_here, self.sizes)
        self.lowest = subtree_minima(self.lowest_here, self.sizes)
        self.saved = (self.members - 1) * self.chars
        self.leaf = encoded.leaves() & (self.children_here == 0)

    def first_path(self, paths: Paths) -> np.ndarray:
        return np.arange(paths.lengths[0] + 1)

    def last_path(self, paths: Paths) -> np.ndarray:
        """The nodes that are closed at the very end."""
        return np.flatnonzero(self.closes >= 2 * len(self.sizes) - paths.lengths[-1] - 1)


NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
# kind: node (done), path (a spine to merge) or ends (conversations that end on a spine)
OUTPUT = f"kind string, {NODE}, node_key binary, parent_key binary, path binary, chars binary, parts binary, ids binary"
_SCHEMA = pa.schema([("kind", pa.string()), *[(c.split()[0], pa.int64()) for c in NODE.split(", ")[:-1]], ("ends_sha256", pa.string()),
                     *[(c, pa.binary()) for c in ("node_key", "parent_key", "path", "chars", "parts", "ids")]])


def _rows(kind: str, count: int, columns: dict) -> pa.RecordBatch:
    filled = {"kind": [kind] * count, **columns}
    return pa.RecordBatch.from_arrays(
        [pa.array(filled[f.name], f.type) if f.name in filled else pa.nulls(count, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _keys(path: bytes) -> list[bytes]:
    """A key for every node of a path, its root first."""
    seen = hashlib.md5()
    keys = [seen.digest()]
    for i in range(0, len(path), DIGEST):
        seen.update(path[i:i + DIGEST])
        keys.append(seen.digest())
    return keys


def merge_block(paths: Paths, whole: bool) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a block, and what must be merged with other blocks unless it is the ``whole``."""
    tree = Tree(paths)
    count = len(tree.sizes)
    first, last = tree.first_path(paths), tree.last_path(paths)
    keys: dict[int, bytes] = {}
    ends_at = np.cumsum(paths.lengths)
    for nodes, data in ((first, paths.digests[:paths.lengths[0]]), (last, paths.digests[ends_at[-1] - paths.lengths[-1]:])):
        if not whole:
            keys.update(zip(nodes.tolist(), _keys(data.tobytes())))
    spine = np.zeros(count, dtype=bool)
    spine[list(keys)] = True
    done = ~spine

    leaves = subtree_sums(tree.leaves_here + (tree.leaf & done), tree.sizes)
    saved = subtree_sums(tree.saved_here + tree.saved * done, tree.sizes)
    children = tree.children_here + np.bincount(tree.parents[1:][done[1:]], minlength=count)

    digests = np.full(count, NO_ENDS, dtype=object)
    if paths.ids is not None:
        edges = np.flatnonzero(np.diff(tree.last_of_path, prepend=-1, append=count))
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            node, text = int(tree.last_of_path[a]), ",".join(map(str, paths.ids[a:b].tolist())).encode()
            if spine[node]:
                yield _rows("ends", 1, {"node_key": [keys[node]], "conv_id": [int(paths.ids[a])], "ids": [text]})
            else:
                digests[node] = hashlib.sha256(text).hexdigest()

    finished = np.flatnonzero(done)
    above = tree.parents[finished]
    known = (above >= 0) & done[above]
    for i in range(0, len(finished), 1 << 16):
        part = slice(i, i + (1 << 16))
        at, up, sure = finished[part], above[part], known[part]
        columns = {
            "conv_id": tree.lowest[at], "depth": tree.depths[at], "n_convs": tree.members[at], "n_children": children[at],
            "n_leaves": leaves[at], "saved_tokens": saved[at], "parent_conv_id": pa.array(tree.lowest[up], mask=~sure),
            "parent_key": [None if s or u < 0 else keys[u] for s, u in zip(sure.tolist(), up.tolist())]}
        if paths.ids is None:  # where conversations end on these nodes was set aside in the first round
            columns["node_key"] = [_node_key(paths, tree, u) for u in at.tolist()]
        else:
            columns["ends_sha256"] = digests[at].tolist()
        yield _rows("node", len(at), columns)
    if whole:
        return

    on_spine = np.flatnonzero(spine)
    inner = on_spine[tree.parents[on_spine] >= 0]
    own = np.stack([tree.members, tree.lowest, leaves, saved, children])
    for i, totals in ((0, tree.members), (2, leaves), (3, saved)):
        np.subtract.at(own[i], tree.parents[inner], totals[inner])
    again = own[:, last]
    shared = np.isin(last, first)
    again[:, shared] = 0
    again[1, shared] = NONE
    spines = [(first, own[:, first], paths.digests[:paths.lengths[0]])]
    if not (shared.all() and len(last) == len(first)):
        spines.append((last, again, paths.digests[ends_at[-1] - paths.lengths[-1]:]))
    for nodes, parts, data in spines:
        yield _rows("path", 1, {"path": [data.tobytes()], "chars": [tree.chars[nodes[1:]].tobytes()], "parts": [parts.tobytes()]})


def _node_key(paths: Paths, tree: Tree, node: int) -> bytes:
    depth, turn = int(tree.depths[node]), int(tree.turns[node])
    return hashlib.md5(paths.digests[turn + 1 - depth:turn + 1].tobytes() if depth else b"").digest()


def _as_paths(rows: pa.Table) -> Paths:
    def flat(name: str, kind=np.int64) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)

    lengths = np.array([len(p) for p in rows["path"].to_pylist()], dtype=np.int64) // DIGEST
    digests = flat("path", np.uint64).reshape(-1, 2)
    if "ids" in rows.column_names:
        chars = rows["chars"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return Paths(lengths, digests, chars, None, rows["ids"].to_numpy())
    parts = [np.frombuffer(p, dtype=np.int64).reshape(len(PARTS), -1) for p in rows["parts"].to_pylist()]
    return Paths(lengths, digests, flat("chars"), np.concatenate(parts, axis=1), None)


def merged(paths: DataFrame, block_turns: int | None) -> DataFrame:
    """One round over sorted paths; without a limit to the turns of a block, a task's paths are the whole."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, sequences = [], 0, 0
        for batch in batches:
            start = 0
            sizes = np.array([len(p) // DIGEST for p in batch.column("path").to_pylist()], dtype=np.int64)
            for stop, size in enumerate(sizes.tolist(), 1):
                turns, sequences = turns + size, sequences + 1
                if block_turns is not None and turns >= block_turns and sequences >= BLOCK_SEQUENCES:
                    held.append(batch.slice(start, stop - start))
                    yield from merge_block(_as_paths(pa.Table.from_batches(held)), False)
                    held, turns, sequences, start = [], 0, 0, stop
            if start < batch.num_rows:
                held.append(batch.slice(start))
        if sequences:
            yield from merge_block(_as_paths(pa.Table.from_batches(held)), block_turns is None)

    return paths.mapInArrow(blocks, OUTPUT)


def end_digests(ends: DataFrame) -> DataFrame:
    """The digest of all conversations that end on each spine node, read in ascending order as a stream."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = None, hashlib.sha256()
        for batch in batches:
            for found, text in zip(batch.column("node_key").to_pylist(), batch.column("ids").to_pylist()):
                if found == key:
                    seen.update(b",")
                elif key is not None:
                    yield row(key, seen)
                    seen = hashlib.sha256()
                key = found
                seen.update(text)
        if key is not None:
            yield row(key, seen)

    def row(key: bytes, seen) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key]), pa.array([seen.hexdigest()])], names=["node_key", "ended"])

    ordered = ends.select("node_key", "conv_id", "ids").repartition("node_key").sortWithinPartitions("node_key", "conv_id")
    return ordered.mapInArrow(hashed, "node_key binary, ended string")


def conversation_turns(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every conversation's turns in order: ``conv_id`` and ``turns``, an array of (digest, chars).

    Turns are ordered by their number (null first), then role and text; null roles and texts are empty.
    Rows without a conversation id belong to none and are left out. Texts are sorted where they lie, with
    spilling; what a task holds of a conversation is 50 bytes a turn.
    """
    named = messages.select(F.col(f"`{conv_id}`").cast("bigint").alias("conv_id"), F.col(f"`{turn}`").alias("turn"),
                            F.coalesce(f"`{role}`", F.lit("")).alias("role"), F.coalesce(f"`{text}`", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = named.where("conv_id is not null").select(
        "conv_id", F.row_number().over(in_order).alias("place"), F.length("text").cast("bigint").alias("chars"),
        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("digest"))
    turns = F.sort_array(F.collect_list(F.struct("place", "digest", "chars")))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def prefix_nodes(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct opening of the conversations, as a node of their prefix tree.

    ``conversations`` has the columns of :func:`conversation_turns`, with one row an id; an empty or null array is a
    conversation without turns. A node stands for the first ``depth`` turns, its members start with
    them, and the root (depth 0) has all conversations. Columns: conv_id (the smallest member), depth,
    parent_conv_id (the parent's conv_id; null for the root), n_convs (members), n_children, n_leaves
    (childless nodes in its subtree, itself included), saved_tokens (characters saved in its subtree if
    shared turns are kept once) and ends_sha256 (digest of the members that end here, ascending and comma-joined).
    Without conversations there is no node. Equal conversations may be any part of all: they are
    spread over blocks like others.
    """
    turns = F.coalesce("turns", F.array())
    paths = materialize(conversations.select(
        F.unhex(F.array_join(F.transform(turns, lambda t: t["digest"]), "")).alias("path"),
        F.transform(turns, lambda t: t["chars"]).alias("chars"), F.col("conv_id").alias("ids")))
    found = materialize(merged(paths.repartitionByRange("path", "ids").sortWithinPartitions("path", "ids"), block_turns))
    finished = found.where("kind = 'node'")
    ends = found.where("kind = 'ends'")
    upper, whole = None, False
    while not whole:
        spines = found.where("kind = 'path'").select("path", "chars", "parts")
        size, count = spines.agg(F.coalesce(F.sum(F.length("path")), F.lit(0)), F.count("path")).first()
        tasks = min(size // (DIGEST * block_turns), count // (2 * BLOCK_SEQUENCES))  # so few that paths are left out in each
        whole = tasks <= 1
        ordered = (spines.coalesce(1) if whole else spines.repartitionByRange(tasks, "path")).sortWithinPartitions("path")
        found = materialize(merged(ordered, None if whole else block_turns))
        nodes = found.where("kind = 'node'")
        upper = nodes if upper is None else upper.union(nodes)
    upper = upper.drop("ends_sha256").join(end_digests(ends), "node_key", "left").withColumn(
        "ends_sha256", F.coalesce("ended", F.lit(NO_ENDS)))
    upper = materialize(upper)
    names = [c.split()[0] for c in NODE.split(", ")]
    every = finished.select(*names, "parent_key").union(upper.select(*names, "parent_key"))
    shared = upper.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent"))
    waiting = every.where("parent_key is not null").join(shared, "parent_key", "left").withColumn("parent_conv_id", F.col("parent"))
    return every.where("parent_key is null").select(*names).union(waiting.select(*names))

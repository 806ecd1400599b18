"""The tree of shared beginnings of conversations, with sums over its subtrees.

Sorted by their turns, all conversations below a node stand next to each other, however
many there are. Each task therefore takes a range of the sorted conversations and works
out the nodes of that range: a minimal perfect hash gives each distinct beginning a place
in flat arrays, counts are scattered there and then added up from the deepest nodes to
the root. Only nodes on a range's first and last conversation can also belong to other
ranges. Their rows, a few for each range, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import Workspace

#: Bytes of a digest.
WIDTH = 16
#: Turns whose nodes a task works out at a time.
RANGE_TURNS = 250_000
ROOT = bytes(WIDTH)

_NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("range", pa.int64()), ("ends", pa.string()),
    ("n_chars", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("ends_sha256", pa.string()),
])
_MERGED = pa.schema([*_NODE, ("ranges", pa.int64()), ("childless", pa.int64())])
#: Columns of the result.
RESULT = _NODE.names[5:]


def _sql(schema: pa.Schema) -> str:
    names = {pa.binary(): "binary", pa.string(): "string", pa.int64(): "long"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


class NodeTable:
    """A minimal perfect hash: each of n distinct digests has its own slot from 0 to n-1.

    Digests that meet no other one at their place take it; the rest try again with other
    places, until all have one. ``keys`` has the digest of each slot to check look-ups.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        rest, taken = digests, 0
        while len(rest):
            if len(self.levels) == 64:
                raise ValueError("digests are not distinct")
            places = self._places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            taken += int(alone.sum())
            rest = rest[~alone[places]]
        self.keys = np.empty_like(digests)
        self.keys[self._find(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(2 * level + 1) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, ranks in enumerate(self.levels):
            slots[open_] = ranks[self._places(digests[open_], level, len(ranks))]
            open_ = open_[slots[open_] < 0]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slots of known digests."""
        found = self._find(digests)
        if (found < 0).any() or (self.keys[found] != digests).any():
            raise KeyError("a digest is not in the table")
        return found


def add_up(totals: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> None:
    """Add each row of ``totals`` to its parent's, the deepest first. A root's parent is -1."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(totals, parent[level], totals[level])


def _beginnings(paths: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Digests of all beginnings of each conversation, the empty one first, and how many
    of them the conversation before shares."""
    digests: list[bytes] = []
    shared = np.zeros(len(paths), np.int64)
    last, chain = b"", []
    for i, path in enumerate(paths):
        common = 0
        if chain:
            longest = min(len(path), len(last))
            common = longest if path[:longest] == last[:longest] else 0
            while not common == longest and path[common : common + WIDTH] == last[common : common + WIDTH]:
                common += WIDTH
            common = common // WIDTH + 1
        chain = chain[:common] or [ROOT]
        for at in range((len(chain) - 1) * WIDTH, len(path), WIDTH):
            chain.append(hashlib.blake2b(chain[-1] + path[at : at + WIDTH], digest_size=WIDTH).digest())
        digests += chain
        shared[i], last = common, path
    return digests, shared


def _range_nodes(number: int, ids: np.ndarray, paths: list[bytes], chars: np.ndarray) -> pa.RecordBatch:
    """The nodes of sorted conversations. ``chars`` has the length of every turn's text."""
    names, shared = _beginnings(paths)
    digests = np.frombuffer(b"".join(names), np.uint64).reshape(-1, 2)
    sizes = np.array([len(p) // WIDTH + 1 for p in paths])
    first = np.cumsum(sizes) - sizes
    depth = np.arange(len(digests)) - np.repeat(first, sizes)
    new = np.flatnonzero(depth >= np.repeat(shared, sizes))
    table = NodeTable(digests[new])
    slots = table.slots(digests)

    count = len(new)
    at = np.empty(count, np.int64)
    at[slots[new]] = new
    depths = depth[at]
    parent = np.where(depths > 0, slots[at - 1], -1)
    n_chars = np.zeros(len(digests), np.int64)
    n_chars[depth > 0] = chars
    n_chars = n_chars[at]
    convs = np.bincount(slots, minlength=count)
    smallest = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slots, np.repeat(ids, sizes))
    children = np.bincount(parent[parent >= 0], minlength=count)
    totals = np.stack([children == 0, (convs - 1) * n_chars], axis=1).astype(np.int64)
    add_up(totals, parent, depths)

    ends = [""] * count
    for slot, group in groupby(zip(slots[first + sizes - 1].tolist(), ids.tolist()), key=lambda pair: pair[0]):
        ends[slot] = ",".join(str(i) for _, i in group)
    # Nodes of the first and the last conversation may go on in other ranges.
    edge = np.zeros(count, bool)
    edge[slots[: sizes[0]]] = edge[slots[first[-1] :]] = True
    below_edge = (parent >= 0) & edge[parent]
    own, above = [names[i] for i in at.tolist()], [names[i - 1] for i in at.tolist()]
    return pa.record_batch([
        pa.array(own, pa.binary(), mask=~edge),
        pa.array(above, pa.binary(), mask=~below_edge),
        pa.array(np.full(count, number)),
        pa.array(ends, pa.string(), mask=~edge),
        pa.array(n_chars), pa.array(smallest), pa.array(depths),
        pa.array(smallest[parent], mask=parent < 0),
        pa.array(convs), pa.array(children), pa.array(totals[:, 0]), pa.array(totals[:, 1]),
        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in ends], pa.string(), mask=edge),
    ], schema=_NODE)


def _nodes(range_turns: int):
    """Work out ranges of at least ``range_turns`` turns, so that a task's memory is bounded."""

    def work_out(batches: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        chars = rows["chars"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return _range_nodes(number, rows["id"].to_numpy(), rows["path"].to_pylist(), chars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        turns = 0
        for batch in batches:
            waiting.append(batch)
            turns += len(batch.column("chars").flatten()) + batch.num_rows
            if turns >= range_turns:
                yield work_out(waiting, number)
                waiting, turns, number = [], 0, number + 1
        if turns:
            yield work_out(waiting, number)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its rows in several ranges, which come one after another.

    Ids that end at a node are hashed as they pass, so a node may have any number of them.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    merged: list[dict] = []
    for _, group in groupby(rows, key=lambda row: row["node"]):
        total = next(group)
        digest = hashlib.sha256(total["ends"].encode())
        total |= {"ranges": 1, "childless": int(not total["n_children"])}
        empty = not total["ends"]
        for row in group:
            if row["ends"]:
                digest.update(("" if empty else ",").encode() + row["ends"].encode())
                empty = False
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                total[name] += row[name]
            total["conv_id"] = min(total["conv_id"], row["conv_id"])
            total["ranges"] += 1
            total["childless"] += not row["n_children"]
        merged.append(total | {"ends": None, "ends_sha256": digest.hexdigest()})
        if len(merged) == 1000:
            yield pa.RecordBatch.from_pylist(merged, schema=_MERGED)
            merged = []
    yield pa.RecordBatch.from_pylist(merged, schema=_MERGED)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Correct the sums of nodes that several ranges worked out, each as if it were alone.

    A node seen in k ranges was counted k times as a child of its parent, was a leaf in
    those where it has no child, and left out one conversation in each. The difference
    holds for the node and for all above it.
    """
    found = list(batches)
    if not found:
        return
    rows = pa.Table.from_batches(found)
    slot = {node: i for i, node in enumerate(rows["node"].to_pylist())}
    parent = np.array([slot.get(node, -1) for node in rows["parent"].to_pylist()])
    column = {name: rows[name].to_numpy() for name in ("ranges", "childless", "n_chars", "n_children", "depth")}
    leaf = column["childless"] == column["ranges"]
    change = np.stack([leaf - column["childless"], (column["ranges"] - 1) * column["n_chars"]], axis=1)
    add_up(change, parent, column["depth"])
    children = column["n_children"].copy()
    np.subtract.at(children, parent[parent >= 0], column["ranges"][parent >= 0] - 1)
    new = {"n_children": children, "n_leaves": rows["n_leaves"].to_numpy() + change[:, 0],
           "saved_tokens": rows["saved_tokens"].to_numpy() + change[:, 1]}
    for name, values in new.items():
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))
    yield from rows.to_batches()


def gather_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Conversations as rows: the id and ``turns``, an array of ``role`` and ``text``.

    Turns are in the order of the column ``turn``, null first, and turns of equal number in
    the order of role and text. Repeated rows stay. A null role or text becomes empty.
    """
    blank = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(F.struct("turn", *blank))).alias("turns"))
    return rows.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _turn_digest(turn: Column) -> Column:
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)


def prefix_tree(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The tree of all beginnings of ``conversations``, whose rows :func:`gather_turns` describes.

    A node of depth d stands for a distinct sequence of d first turns; the root, of depth 0,
    for none. Its members are the conversations that begin so. Returns a row per node:

    - ``conv_id``: the smallest member; ``depth``; ``parent_conv_id``: the parent's ``conv_id``
    - ``n_convs``: members; ``n_children``: children
    - ``n_leaves``: nodes without children in its subtree, itself included
    - ``saved_tokens``: characters that needn't be processed again if the subtree's nodes
      are processed once: all members but one, times the length of the node's last text
    - ``ends_sha256``: SHA-256 of the ids of members that have no further turn, in
      ascending order and joined by commas

    A conversation without turns, or with null for them, is a member of the root. Rows
    without an id are left out. Repeated ids are members of their own. Other columns are
    not read. An empty table has no root.
    """
    workspace = Workspace(conversations.sparkSession, "prefix-tree")
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keys = workspace.store(conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, _turn_digest), "")).alias("path"),
        F.transform(turns, lambda t: F.length(F.coalesce(t["text"], F.lit(""))).cast("long")).alias("chars"),
    ))
    ranges = keys.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    nodes = workspace.store(ranges.mapInArrow(_nodes(RANGE_TURNS), _sql(_NODE)))
    workspace.discard(keys)
    edges = nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "range")
    merged = workspace.store(edges.mapInArrow(_merge, _sql(_MERGED)))
    # There are no more shared nodes than ranges times turns of a conversation.
    shared = workspace.store(merged.where("ranges > 1").coalesce(1).mapInArrow(_settle, _sql(_MERGED)))
    every = (
        nodes.where("node is null").select("parent", *RESULT)
        .unionByName(merged.where("ranges = 1").select("parent", *RESULT))
        .unionByName(shared.select("parent", *RESULT))
    )
    smallest = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_smallest")))
    parent = F.coalesce("_smallest", "parent_conv_id").alias("parent_conv_id")
    return every.join(smallest, "parent", "left").select(*(parent if c == "parent_conv_id" else c for c in RESULT))

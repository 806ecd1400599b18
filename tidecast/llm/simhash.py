"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints that differ in at most ``distance`` of 64 bits agree on at least two
of ``distance + 2`` segments. Each pair of segments is a mask, and the bits under
it are the shared pattern of an upper node of the index. Under a node, the
fingerprints are sorted by Gray rank and cut into runs; a run keeps the bits that
all of its members share, and a parent the bits that all of its runs share. A
search adds up the differences on the way down and leaves out a whole group as
soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.storage import Workspace

#: Fingerprints of one upper node that a task compares at a time; larger nodes are split.
BLOCK = 4096
#: Up to this size, the members of a node are compared directly.
SMALL = 32
#: Members of a run, and runs under a parent.
RUN = 16


def _fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 8192):
        bits = np.unpackbits(hashes[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """SimHash of every whole text: columns ``id`` and ``fingerprint`` (both long).

    A-Z is lower-cased, words are separated by ASCII white space, and repeated
    shingles count as often as they occur. A text with fewer words than a shingle
    is one shingle. A null text or one without words has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "id long, fingerprint long")


def _segments(distance: int) -> list[int]:
    """``distance + 2`` masks that together cover 64 bits."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the Gray code's order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Two levels of shared bit patterns over fingerprints in Gray order."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(_gray_rank(values), kind="stable")
        self.values = values[self.order]
        self.run_mask, self.run_bits = self._shared(self.values, np.full(len(values), ~np.uint64(0)))
        self.top_mask, self.top_bits = self._shared(self.run_bits, self.run_mask)
        # A run keeps only the shared bits that its parent does not have.
        self.run_mask = self.run_mask & ~np.repeat(self.top_mask, RUN)[: len(self.run_mask)]

    @staticmethod
    def _shared(bits: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each RUN neighbours: the mask of bits known and equal in all, and these bits."""
        starts = np.arange(0, len(bits), RUN)
        all_ones = np.bitwise_and.reduceat(bits & masks, starts)
        all_zeros = np.bitwise_and.reduceat(~bits & masks, starts)
        return all_ones | all_zeros, all_ones

    def near(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query number and member number at most ``distance`` bits apart."""
        off = np.bitwise_count((queries[:, None] ^ self.top_bits) & self.top_mask)
        query, node = np.nonzero(off <= distance)
        off = off[query, node]
        for size, mask, bits in (
            (len(self.run_mask), self.run_mask, self.run_bits),
            (len(self.values), None, self.values),
        ):
            child = node[:, None] * RUN + np.arange(RUN)
            inside = child < size
            query, before, child = np.repeat(query, inside.sum(1)), np.repeat(off, inside.sum(1)), child[inside]
            differing = queries[query] ^ bits[child]
            total = np.bitwise_count(differing) if mask is None else before + np.bitwise_count(differing & mask[child])
            near = total <= distance
            query, node, off = query[near], child[near], total[near]
        return query, self.order[node]


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """A link from each of ``n`` members to the root of its component, roots left out."""
    parent = list(range(n))
    root = np.arange(n)
    for left, right in links:
        a, b = root[left], root[right]
        apart = a != b
        for key in np.unique(a[apart] * n + b[apart]).tolist():
            x, y = _find(parent, key // n), _find(parent, key % n)
            parent[max(x, y)] = min(x, y)
        if apart.any():
            root = np.array([_find(parent, i) for i in range(n)])
    member = np.flatnonzero(root != np.arange(n))
    return member, root[member]


def _links_of(values: np.ndarray, node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the nodes of ``values``, which are sorted by ``node``."""
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    sizes = np.diff(np.r_[starts, len(node)])
    ends = np.repeat(starts + sizes, sizes)
    small = np.repeat(sizes <= SMALL, sizes)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at = np.flatnonzero(small)
    for step in range(1, SMALL):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
        left.append(near)
        right.append(near + step)
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        members = values[start : start + size]
        index = GrayIndex(members)

        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for first in range(0, size, 256):
                query, member = index.near(members[first : first + 256], distance)
                yield query + first, member

        member, root = _forest(size, found())
        left.append(member + start)
        right.append(root + start)
    return np.concatenate(left), np.concatenate(right)


def _link_nodes(distance: int):
    """Links within the upper nodes of a partition that is sorted by node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(nodes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            left, right = _links_of(values.view(np.uint64), nodes, distance)
            return pa.record_batch([pa.array(values[left]), pa.array(values[right])], names=["a", "b"])

        nodes, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            nodes = np.concatenate([nodes, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            if len(nodes) >= 16 * BLOCK:
                cut = int(np.searchsorted(nodes, nodes[-1]))
                yield out(nodes[:cut], values[:cut])
                nodes, values = nodes[cut:], values[cut:]
        yield out(nodes, values)

    return run


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints at most ``distance`` bits apart.

    ``values`` has distinct longs in ``fingerprint``. Returns columns ``a`` and
    ``b``. Every link returned lies within the distance or joins two fingerprints
    that a chain of such links connects; any two fingerprints within the distance
    are connected. The count stays in proportion to the fingerprints, however
    large a group of near copies is.

    A node of more than ``BLOCK`` fingerprints is dealt out as pairs of blocks,
    so no task holds more than two blocks of a node.
    """
    patterns = [left | right for left, right in combinations(_segments(distance), 2)]
    signed = [p - (1 << 64) if p >> 63 else p for p in patterns]
    keyed = values.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(p)).alias("pattern"))
            for i, p in enumerate(signed)
        ])).alias("node"),
    ).select("fingerprint", "node.mask", "node.pattern")
    sizes = keyed.groupBy("mask", "pattern").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        keyed.join(sizes, ["mask", "pattern"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or other <> own")
        .select(
            F.xxhash64("mask", "pattern", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
            "fingerprint",
        )
    )
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "node").sortWithinPartitions("node").mapInArrow(
        _link_nodes(distance), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` bits.

    Returns a row per document: the id column, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest id reachable over links. Documents
    with equal fingerprints are linked; this includes empty and null texts, whose
    fingerprint is zero. Repeated rows stay. A row with a null id gets its
    component as well; the component is null only if no member has an id. Other
    columns are not read. An empty table gives no rows.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    marked = workspace.store(fingerprints(docs, shingle, id_column, text_column))
    classes = workspace.store(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    links = near_links(classes.select("fingerprint"), distance)
    roots = connected_components(links, workspace)
    joined = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    component = workspace.store(joined.join(smallest, "root").select("fingerprint", "component_id"))
    return marked.join(component, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )

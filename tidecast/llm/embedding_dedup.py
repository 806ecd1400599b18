"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), nearest first.
Vectors that share enough of them are found through inverted lists, one for each
label and pivot, and then compared by cosine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.storage import Workspace

#: Members of an inverted list that a task compares with as many others at a time.
BLOCK = 1024
#: Vectors that are candidates for each pivot wanted.
CANDIDATES = 32
#: Pivots have a lower cosine than this to each other.
APART = 0.8


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` unit vectors at most, the first by a hash of their values that lie apart.

    Pivots from one group of near copies would be nearest to all its members in an order
    that only noise decides, so a group supplies one. This is the index's only sample.
    Its bound, ``CANDIDATES`` times ``count``, doesn't depend on the data.
    """
    rows = [r[0] for r in (
        vectors.select("embedding").distinct()
        .orderBy(F.xxhash64("embedding"), "embedding").limit(CANDIDATES * count).collect()
    )]
    if not rows:
        return np.zeros((0, 0))
    width = Counter(map(len, rows)).most_common(1)[0][0]
    unit = _unit(pd.Series([np.array(r) for r in rows if len(r) == width]))
    chosen: list[int] = []
    closest = np.full(len(unit), -1.0)
    for i in range(len(unit)):
        if closest[i] < APART and len(chosen) < count:
            chosen.append(i)
            closest = np.maximum(closest, unit @ unit[i])
    return unit[chosen]


def _nearest(pivots: np.ndarray, length: int):
    """Adds the pivot permutation's head: numbers of the nearest pivots, nearest first."""

    def run(column: pd.Series) -> pd.Series:
        out = np.empty(len(column), dtype=object)
        widths = column.map(len).to_numpy()
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            # Vectors of another width than the pivots share one list.
            if width != pivots.shape[1]:
                for i in rows:
                    out[i] = np.arange(length, dtype=np.int32)
                continue
            near = np.stack(column.iloc[rows].to_numpy()).astype(np.float64) @ pivots.T
            head = np.argsort(-near, axis=1, kind="stable")[:, :length].astype(np.int32)
            for i, permutation in zip(rows, head):
                out[i] = permutation
        return pd.Series(out)

    return F.pandas_udf(run, "array<int>")


def _unit(embeddings: pd.Series) -> np.ndarray:
    values = np.stack(embeddings.to_numpy()).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _verify(threshold: float, pivots: int, shared: int):
    """Counts and links among the pairs of blocks of one inverted list."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, left_block, right_block = key[1], key[2], key[3]
        counts: dict[int, int] = {}
        links: list[tuple[int, int]] = []
        for _, same_width in rows.groupby(rows["embedding"].map(len)):
            ids = same_width["node"].to_numpy()
            copies = same_width["copies"].to_numpy()
            unit = _unit(same_width["embedding"])
            holds = np.zeros((len(ids), pivots), dtype=np.float32)
            for i, permutation in enumerate(same_width["permutation"]):
                holds[i, permutation] = 1
            block = same_width["block"].to_numpy()
            left, right = np.flatnonzero(block == left_block), np.flatnonzero(block == right_block)
            if not len(left) or not len(right):
                continue
            # The list of the first pivot that both share is the one that compares them.
            found = holds[left] @ holds[right].T >= shared
            found &= holds[left, :pivot] @ holds[right, :pivot].T == 0
            if left_block == right_block:
                found &= left[:, None] < right
            found &= unit[left] @ unit[right].T >= threshold
            for own, other, total in ((left, right, found @ copies[right]), (right, left, found.T @ copies[left])):
                for i in np.flatnonzero(total):
                    counts[int(ids[own[i]])] = counts.get(int(ids[own[i]]), 0) + int(total[i])
            links += _spanning(found, ids[left], ids[right])
        return pd.DataFrame(
            [(a, n, None) for a, n in counts.items()] + [(a, 0, b) for a, b in links],
            columns=["a", "n", "b"],
        ).astype({"a": "int64", "n": "int64", "b": "Int64"})

    return run


def _spanning(found: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``found`` connects, at most one for each row and column."""
    links = []
    open_columns = np.ones(found.shape[1], dtype=bool)
    seen = np.full(found.shape[1], -1)
    for i in np.flatnonzero(found.any(axis=1)):
        row = found[i]
        first_new = np.flatnonzero(row & open_columns)
        links += [(int(left[i]), int(right[j])) for j in first_new]
        # Columns met before already hang on the row that met them first.
        links += [(int(left[i]), int(left[k])) for k in np.unique(seen[row & ~open_columns])]
        seen[first_new] = i
        open_columns[first_new] = False
    return links


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    pivots: int = 64,
    length: int = 8,
    shared: int = 2,
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Pairs are compared if
    they share ``shared`` of their ``length`` nearest pivots. Every vector is
    indexed. ``pivots`` bounds the number of reference points.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly, copies included), ``component_id`` (smallest id reachable, itself
    included) and ``kept`` (whether the vector is its component's smallest).

    Vectors that are null, empty, zero or hold null, NaN or infinite components,
    and rows without a label or id, link with nothing. Repeated rows are equal
    vectors with equal ids; each counts as a vector. A row without an id gets a null component. Other columns are not read.
    """
    spark = vectors.sparkSession
    workspace = Workspace(spark, "embedding-dedup")
    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = source.where("label is not null and vec_id is not null").where(
        finite & F.exists("embedding", lambda x: x != 0)
    )
    classes = workspace.store(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    reference = choose_pivots(classes, pivots)
    count = max(len(reference), length)
    if len(reference) < length:
        length, shared = max(1, len(reference)), 1
    # Two that share enough pivots share one of the lowest-numbered length - shared + 1.
    described = classes.withColumn("permutation", _nearest(reference, length)("embedding"))
    listed = workspace.store(
        described.withColumn("pivot", F.explode(F.slice(F.sort_array("permutation"), 1, length - shared + 1)))
    )
    sizes = listed.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (
        listed.join(sizes, ["label", "pivot"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    compared = workspace.store(
        dealt.groupBy("label", "pivot", "low", "high").applyInPandas(
            _verify(threshold, count, shared), "a long, n long, b long"
        )
    )
    counts = compared.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = connected_components(compared.where("b is not null").select("a", "b"), workspace)
    rooted = workspace.store(
        classes.join(counts, "node", "left").join(roots, "node", "left").select(
            "label", "embedding", "first",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("root"),
        )
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = rooted.join(smallest, "root").select("label", "embedding", "n_links", "component_id")
    alone = source.join(linked, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return alone.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

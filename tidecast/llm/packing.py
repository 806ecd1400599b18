"""Pack tokenised documents into training sequences of a fixed length.

Hierarchical best-fit packing: each task packs its own documents and finishes
the sequences that are nearly full. The underfull ones go on to a smaller number
of tasks, which merge them and pack their pieces again, until one task is left
or packing again no longer saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.byte_bpe import encode_text
from tidecast.llm.storage import Workspace

#: Pieces that one task holds and packs at a time.
WINDOW = 16_384
#: Tasks whose underfull sequences meet in one task of the next round.
FAN_IN = 16


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items, largest first, each where it leaves the least room.

    Returns the item numbers of each sequence. ``room`` has a bit for each amount
    of free space that some open sequence has.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    room = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = room >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[free].pop()
            if not by_room[free]:
                room ^= 1 << free
        else:
            free, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if free > size:
            by_room[free - size].append(chosen)
            room |= 1 << (free - size)
    return bins


def _repack(groups: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Merge whole underfull sequences, or pack their pieces anew if that needs fewer."""
    fills = [sum(sizes[i] for i in group) for group in groups]
    merged = [[i for g in chosen for i in groups[g]] for chosen in best_fit(fills, capacity)]
    anew = best_fit(sizes, capacity)
    return anew if len(anew) < len(merged) else merged


_PACKED = pa.schema([
    ("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("open", pa.bool_()), ("task", pa.int32()),
])
_PACKED_SQL = (
    "id long, piece int, start long, length long, ids binary, "
    "sequence_id long, offset long, open boolean, task int"
)


class _Sequences:
    """Numbers finished and underfull sequences of one task and turns them into batches."""

    def __init__(self, stage: int, capacity: int, nearly_full: int):
        self.task = TaskContext.get().partitionId()
        self.next = (stage << 56) | (self.task << 32)
        self.capacity = capacity
        self.nearly_full = nearly_full

    def batches(self, pieces: list[tuple], groups: list[list[int]], last: bool) -> Iterator[pa.RecordBatch]:
        """Batches of the sequences in ``groups``. Before the last window of a task,
        underfull ones stay in ``self.kept`` and meet the next window's pieces."""
        rows: list[tuple] = []
        self.kept: list[tuple] = []
        for group in groups:
            is_open = sum(pieces[i][3] for i in group) < self.nearly_full
            if is_open and not last:
                self.kept += [pieces[i] for i in group]
                continue
            offset = 0
            for i in group:
                rows.append((*pieces[i], self.next, offset, is_open, self.task))
                offset += pieces[i][3]
            self.next += 1
        for at in range(0, len(rows), 4096):
            columns = zip(*rows[at : at + 4096])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PACKED.types)], schema=_PACKED)


def _tokenise_and_pack(path: str, capacity: int, end_id: int, nearly_full: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Sequences(0, capacity, nearly_full)
        end = np.array([end_id], dtype="<u4")
        window: list[tuple] = []
        for batch in batches:
            whole: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encode_text(path, text.as_py() or "", special=True)
                ids = np.concatenate([found, end]).astype("<u4", copy=False)
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    (whole if b - a == capacity else window).append((doc, piece, a, b - a, ids[a:b].tobytes()))
            yield from out.batches(whole, [[i] for i in range(len(whole))], last=True)
            if len(window) >= WINDOW:
                yield from out.batches(window, best_fit([p[3] for p in window], capacity), last=False)
                window = out.kept
        yield from out.batches(window, best_fit([p[3] for p in window], capacity), last=True)

    return run


def _merge_and_pack(stage: int, capacity: int, nearly_full: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Sequences(stage, capacity, nearly_full)
        pieces: list[tuple] = []
        groups: dict[int, list[int]] = {}
        for batch in batches:
            for *piece, sequence in zip(*(batch.column(i).to_pylist() for i in range(6))):
                if len(pieces) >= WINDOW and sequence not in groups:
                    yield from out.batches(pieces, _repack([*groups.values()], [p[3] for p in pieces], capacity), last=True)
                    pieces, groups = [], {}
                groups.setdefault(sequence, []).append(len(pieces))
                pieces.append(tuple(piece))
        yield from out.batches(pieces, _repack([*groups.values()], [p[3] for p in pieces], capacity), last=True)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise every document and pack all of them into sequences of at most
    ``capacity`` tokens.

    A document is its token ids and then ``end_id``. Only a document longer than
    ``capacity`` is cut: its last pieces are full and its first one holds the
    rest. ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``.

    Returns a row per piece: the id column, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` in the sequence, without gaps from 0.

    A null text counts as empty and gives one piece that holds the end id. Rows
    with equal or null ids are packed as documents of their own. Other columns
    are not read. An empty table gives no rows.
    """
    workspace = Workspace(docs.sparkSession, "packing")
    nearly_full = capacity - capacity // 256
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    stored = workspace.store(
        source.mapInArrow(_tokenise_and_pack(tokenizer, capacity, end_id, nearly_full), _PACKED_SQL)
    )
    finished = stored.where("not open")
    underfull = stored.where("open")
    tasks, count = underfull.agg(F.max("task") + 1, F.count_distinct("sequence_id")).first()
    stage = 0
    while tasks and tasks > 1:
        stage += 1
        tasks = -(-tasks // FAN_IN)
        merged = (
            underfull.repartition(tasks, F.floor(F.col("task") / FAN_IN))
            .sortWithinPartitions("sequence_id", "offset")
            .select("id", "piece", "start", "length", "ids", "sequence_id")
            .mapInArrow(_merge_and_pack(stage, capacity, nearly_full), _PACKED_SQL)
        )
        merged = workspace.store(merged)
        before = count
        count = merged.agg(F.count_distinct("sequence_id")).first()[0]
        if count >= before:
            break
        finished = finished.unionByName(merged.where("not open"))
        underfull = merged.where("open")
        count = underfull.agg(F.count_distinct("sequence_id")).first()[0]
    return finished.unionByName(underfull).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids", "sequence_id", "offset"
    )

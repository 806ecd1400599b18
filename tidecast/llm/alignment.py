"""Align the tokens that two tokenizers make of the same texts.

Tokens are linked where their bytes overlap. Each task works on Arrow tables of many
documents at a time: running sums of token lengths give the places where tokens end, a
hash join on these places shows where both tokenizers cut, and grouping counts the linked
pairs of ids. Spark adds up the counts of all tasks and hands each stretch of documents
the totals of its own pairs, so no task needs the pairs of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.byte_bpe import encode_text, load_encoding
from tidecast.llm.storage import Workspace

#: Bits of an id within a pair, whose number is the first id, shifted, plus the second.
ID_BITS = 20
#: Text, in characters, that is aligned in one step.
STEP_CHARS = 1_000_000
#: Text, in characters, whose documents look up their pairs' totals together.
STRETCH_CHARS = 16_000_000

_ALIGNED = pa.schema([
    ("id", pa.int64()), ("stretch", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])
_ALIGNED_SQL = (
    "id long, stretch long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, times array<long>"
)


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B) with their tokens' bytes."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.byte_bpe = byte_bpe
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        encoding = load_encoding(byte_bpe)
        self.bytes_a = pa.array([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)], pa.binary())
        self.bytes_b = pa.array([self._piece(i) for i in range(self.model.get_piece_size())], pa.binary())
        self.size_a, self.size_b = len(self.bytes_a), len(self.bytes_b)
        if max(self.size_a, self.size_b) > 1 << ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << ID_BITS} tokens are not supported")
        # What is written for a token of A (inside a group, at its end) and of B (inside, at a
        # group's end, at a document's end).
        ids_a, ids_b = range(self.size_a), range(self.size_b)
        written = [f"{i}{mark}" for ids, marks in ((ids_a, ",|"), (ids_b, (",", ";", ""))) for mark in marks for i in ids]
        self.written = pa.array(written, pa.string())

    def _piece(self, i: int) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[3:5], 16)])
        if self.model.is_control(i) or self.model.is_unknown(i):
            return b""
        return self.model.id_to_piece(i).replace("▁", " ").encode()

    def encode_a(self, text: str) -> np.ndarray:
        return encode_text(self.byte_bpe, " " + text, special=False)

    def encode_b(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


@lru_cache(maxsize=1)
def _tokenizers(byte_bpe: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe, pieces)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(np.int64)))


def _ends(tokens: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """Where each token ends in the joined bytes of all documents, which also tells its document."""
    sizes = pc.take(pc.binary_length(token_bytes), tokens.flatten()).cast(pa.int64())
    return pa.table({"end": pc.cumulative_sum(sizes), name: np.arange(len(sizes))})


def _cuts(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of bytes between neighbouring ends: its token of A, its token of B,
    and whether both end there. No two stretches lie in the same two tokens."""
    joined = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"])).combine_chunks()
    a, b = (pc.fill_null_backward(joined[name].combine_chunks()) for name in ("a", "b"))
    return a.to_numpy(), b.to_numpy(), both.to_numpy(zero_copy_only=False)


def _write_groups(
    pair: TokenizerPair, a: pa.ListArray, b: pa.ListArray, last_a: np.ndarray, last_b: np.ndarray
) -> pa.StringArray:
    """The groups of each document as text. ``last_a`` and ``last_b`` are the last tokens of each group."""
    ids_a, ids_b = a.flatten().to_numpy(), b.flatten().to_numpy()
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    # A group's tokens of A stand behind all tokens of earlier groups, those of B behind its own of A.
    place_a = np.arange(len(ids_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
    place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, sizes_b)
    ids_a, ids_b = ids_a.copy(), ids_b + 2 * pair.size_a
    ids_a[last_a] += pair.size_a
    ids_b[last_b] += pair.size_b
    ends = b.offsets.to_numpy()[1:]
    ids_b[ends - 1] += pair.size_b
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[place_a], order[place_b] = ids_a, ids_b
    text = pc.take(pair.written, pa.array(order))
    _, offsets, data = text.buffers()
    documents = np.r_[0, a.offsets.to_numpy()[1:] + ends]
    return pa.StringArray.from_buffers(len(a), pa.py_buffer(np.frombuffer(offsets, np.int32)[documents]), data)


def _count_pairs(document: np.ndarray, a: np.ndarray, b: np.ndarray, documents: int) -> tuple[pa.ListArray, pa.ListArray]:
    """The distinct pairs of ids of each document, and how often each is linked there."""
    keys = (document << (2 * ID_BITS)) | (a << ID_BITS) | b
    found = pa.table({"key": keys}).group_by("key", use_threads=False).aggregate([([], "count_all")]).sort_by("key")
    keys = found["key"].to_numpy()
    offsets = pa.array(np.searchsorted(keys, np.arange(documents + 1) << (2 * ID_BITS)).astype(np.int32))
    pairs = pa.array(keys & ((1 << (2 * ID_BITS)) - 1))
    return pa.ListArray.from_arrays(offsets, pairs), pa.ListArray.from_arrays(offsets, found["count_all"].combine_chunks())


def _align_step(pair: TokenizerPair, ids: pa.Array, texts: list[str | None], stretch: int) -> pa.RecordBatch:
    """Rows of :data:`_ALIGNED` for some documents."""
    none = np.empty(0, np.int64)
    coded = [(pair.encode_a(t), pair.encode_b(t)) if t else (none, none) for t in texts]
    for i, (a, b) in enumerate(coded):
        if len(a):
            whole = (" " + texts[i]).encode()
            joined = (pc.take(table, pa.array(x.astype(np.int64))) for table, x in ((pair.bytes_a, a), (pair.bytes_b, b)))
            if any(bytes(x.buffers()[2] or b"") != whole for x in joined):
                coded[i] = none, none
    # Documents with tokens are worked out together; the others get zeros.
    filled = np.array([i for i, (a, _) in enumerate(coded) if len(a)], np.int64)
    place = np.full(len(texts), -1)
    place[filled] = np.arange(len(filled))
    counts = {name: np.zeros(len(filled), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups, pairs, times = pa.array([], pa.string()), *(pa.array([], pa.list_(pa.int64())),) * 2
    if len(filled):
        a, b = (_lists([coded[i][side] for i in filled]) for side in (0, 1))
        document = pc.list_parent_indices(a).to_numpy()
        link_a, link_b, both = _cuts(_ends(a, pair.bytes_a, "a"), _ends(b, pair.bytes_b, "b"))
        of_link = document[link_a]
        counts = {
            "n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b),
            "n_groups": np.bincount(of_link[both], minlength=len(filled)),
            "n_links": np.bincount(of_link, minlength=len(filled)),
        }
        groups = _write_groups(pair, a, b, link_a[both], link_b[both])
        ids_a, ids_b = a.flatten().to_numpy()[link_a], b.flatten().to_numpy()[link_b]
        pairs, times = _count_pairs(of_link, ids_a, ids_b, len(filled))
    rows = pa.array(place, mask=place < 0)
    columns = [pc.fill_null(pa.array(counts[name]).cast(pa.int64()).take(rows), 0) for name in counts]
    return pa.record_batch([
        ids, pa.array(np.full(len(texts), stretch)), *columns, pc.fill_null(groups.take(rows), ""),
        pairs.take(rows), times.take(rows),
    ], schema=_ALIGNED)


def align_tokens(
    docs: DataFrame, byte_bpe: str, pieces: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Align every whole text's tokens of a byte-level BPE ``tokenizer.json`` (A), which gets a
    blank before the text, and of a SentencePiece model (B), which adds one itself.

    Returns for each row of ``docs`` its id as ``id``, and:

    - ``n_a``, ``n_b``: tokens; ``n_links``: pairs of tokens whose bytes overlap
    - ``n_groups``, ``groups``: the smallest stretches at whose ends both tokenizers cut, as
      text like ``a1,a2|b1;a3|b2,b3`` with the ids of A and B
    - ``pairs``, ``times``: distinct linked pairs of ids, and how many links each has
    - ``stretch``: documents that :func:`add_link_totals` treats together

    A text that is null or empty, or that the tokens of A or B don't give back, has no tokens:
    zeros, empty text and null arrays. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(byte_bpe, pieces)
        stretch, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + STEP_CHARS, "right")))
                part = batch.slice(first, last - first)
                yield _align_step(pair, part.column(0), part.column(1).to_pylist(), stretch)
                filled += int(sizes[last - 1] - before)
                if filled >= STRETCH_CHARS:
                    stretch, filled = stretch + 1, 0
                first = last

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, _ALIGNED_SQL)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stretch = batch.column("stretch").take(pc.list_parent_indices(batch.column("pairs")))
        links = pa.table({
            "stretch": stretch, "pair": batch.column("pairs").flatten(), "times": batch.column("times").flatten()
        })
        yield from links.group_by(["stretch", "pair"], use_threads=False).aggregate([("times", "sum")]).to_batches()


def _look_up(documents: pa.Table, totals: pa.Table) -> pa.Table:
    """Add to each document the sums over its links."""
    pairs = documents["pairs"].combine_chunks()
    links = pa.table({
        "row": pc.list_parent_indices(pairs), "pair": pairs.flatten(),
        "times": documents["times"].combine_chunks().flatten(),
    }).join(totals.select(["pair", "total", "best"]), "pair", join_type="inner", use_threads=False)
    links = links.append_column("sum", pc.multiply(links["times"], links["total"]))
    links = links.append_column("at_best", pc.multiply(links["times"], links["best"].cast(pa.int64())))
    sums = links.group_by("row", use_threads=False).aggregate([("at_best", "sum"), ("sum", "sum")])
    rows = sums["row"].to_numpy()
    out = documents.drop_columns(["pairs", "times"])
    for name, source in (("n_best", "at_best_sum"), ("count_sum", "sum_sum")):
        values = np.zeros(len(documents), np.int64)
        values[rows] = sums[source].to_numpy()
        out = out.append_column(name, pa.array(values))
    return out


def add_link_totals(aligned: DataFrame) -> DataFrame:
    """Compare every document's links with those of all documents.

    ``aligned`` is a result of :func:`align_tokens`, with further columns or without some. A
    pair's total is the number of links that it has in all documents. Adds ``n_best``, the
    links whose pair has the highest total of all pairs with the same id of B, ties included,
    and ``count_sum``, the sum of the totals over the links. ``pairs``, ``times`` and
    ``stretch`` go.
    """
    workspace = Workspace(aligned.sparkSession, "alignment")
    documents = workspace.store(aligned)
    partial = workspace.store(
        documents.select("stretch", "pairs", "times")
        .mapInArrow(_partial_counts, "stretch long, pair long, times long")
        .groupBy("stretch", "pair").agg(F.sum("times").alias("times"))
    )
    # An id of B has no more pairs than A has ids.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    totals = (
        partial.groupBy("pair").agg(F.sum("times").alias("total"))
        .withColumn("best", F.col("total") == F.max("total").over(same_b))
    )
    wanted = partial.select("stretch", "pair").join(totals, "pair")
    kept = [field for field in documents.schema if field.name not in ("pairs", "times")]
    result = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return (
        documents.groupBy("stretch").cogroup(wanted.groupBy("stretch"))
        .applyInArrow(_look_up, f"{result}, n_best long, count_sum long").drop("stretch")
    )

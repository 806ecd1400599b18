"""Find passages of test sets in training texts, and remove them.

The windows of ten consecutive words of all test items form a hash set that every task
gets. A scan hashes each window of a training text from prefix sums, looks it up in the
set and compares the words of what it finds. Test sets of any size work: beyond
``BLOCK_BYTES`` they are scanned in several blocks, so no task ever holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import Workspace

#: Text of test items, in bytes, that is sent to the tasks at a time.
BLOCK_BYTES = 16_000_000
#: Words of a long test item that travel together.
PART_WORDS = 10_000
#: Text, in bytes, whose words are hashed in one step.
STEP_BYTES = 1 << 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: ASCII characters that are neither digits nor letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_FOUND_SQL = (
    "struct<n_words: long, n_hit: long, spans: array<struct<word: long, words: long, start: long, end: long>>, "
    "items: array<string>>"
)
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "words", "start", "end")]))
_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string())),
])


def _lower_and_blank() -> np.ndarray:
    """For each byte: A-Z in lower case, zero for separators, other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    kept = np.r_[ord("0") : ord("9") + 1, ord("A") : ord("Z") + 1, ord("a") : ord("z") + 1, 128:256]
    return np.where(np.isin(np.arange(256), kept), table, 0).astype(np.uint8)


NORMAL = _lower_and_blank()


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@lru_cache(maxsize=1)
def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    return _powers(int(MULTIPLIER), count), _powers(pow(int(MULTIPLIER), -1, 1 << 64), count)


class Words:
    """The words of texts that lie in one buffer of UTF-8 bytes.

    ``bounds`` are the texts' first bytes and the end of the last one. ``start`` and
    ``end`` are the places of the words, ``text`` is the number of each word's text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.letters = NORMAL[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.letters != 0
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A text's first byte starts a word even if the text before it ends in one.
        touching = bounds[(inside[bounds] & inside[bounds + 1])]
        starts[touching] = ends[touching] = True
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends)
        self.text = np.searchsorted(bounds, self.start, "right") - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from differences of prefix sums."""
        out = np.empty(len(self.start), np.uint64)
        first = 0
        while first < len(out):
            origin = self.start[first]
            last = max(first + 1, np.searchsorted(self.end, origin + STEP_BYTES, "right"))
            size = self.end[last - 1] - origin
            powers, inverse = _power_tables(max(STEP_BYTES, 1 << int(size).bit_length()))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self.letters[origin : origin + size] * powers[:size], out=sums[1:])
            start, end = self.start[first:last] - origin, self.end[first:last] - origin
            out[first:last] = (sums[end] - sums[start]) * inverse[start]
            first = last
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(32))

    def phrase(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, joined by single blanks."""
        return b" ".join(self.letters[self.start[i] : self.end[i]].tobytes() for i in range(first, first + count))


def _windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window of ``size`` words from each word on, and whether one text holds it."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + hashes[i : i + count]
    return total, words.text[:count] == words.text[size - 1 :][:count]


class TestWindows:
    """The hash set of one block of test items.

    A table of bits rules out most windows; a sorted list of hashes finds the others.
    """

    __test__ = False

    def __init__(self, parts: list[tuple[str | None, str]], size: int):
        self.names = [name for name, _ in parts]
        raw = [text.encode() for _, text in parts]
        bounds = np.cumsum([0, *map(len, raw)])
        self.words = Words(np.frombuffer(b"".join(raw), np.uint8), bounds)
        hashes = self.words.hashes()
        length = np.bincount(self.words.text, minlength=len(parts))
        self.by_size = {}
        for words in sorted({min(size, int(n)) for n in length if n}):
            keys, whole = _windows(self.words, hashes, words)
            # Items of fewer words than a window are one window themselves.
            full = whole & (np.minimum(length[self.words.text[: len(keys)]], size) == words)
            at = np.flatnonzero(full)
            at = at[np.argsort(keys[at], kind="stable")]
            shift = np.uint64(64 - max(16, (16 * len(at)).bit_length()))
            bits = np.zeros(1 << (64 - int(shift)), bool)
            bits[keys[at] >> shift] = True
            self.by_size[words] = keys[at], at, shift, bits

    def matches(self, words: Words) -> Iterator[tuple[int, int, set[int]]]:
        """Each window of ``words`` that equals a test window: its first word, its size and
        the parts that hold it. Equal hashes only propose; the words themselves decide."""
        hashes = words.hashes()
        for size, (keys, places, shift, bits) in self.by_size.items():
            found, whole = _windows(words, hashes, size)
            proposed = np.flatnonzero(bits[found >> shift] & whole)
            low, high = (np.searchsorted(keys, found[proposed], side) for side in ("left", "right"))
            met = low < high
            for at, a, b in zip(proposed[met].tolist(), low[met].tolist(), high[met].tolist()):
                phrase = words.phrase(at, size)
                equal = {int(self.words.text[p]) for p in places[a:b].tolist() if self.words.phrase(p, size) == phrase}
                if equal:
                    yield at, size, equal


@lru_cache(maxsize=1)
def _test_windows(block: Broadcast, size: int) -> TestWindows:
    """Built once in each process from the broadcast texts."""
    return TestWindows(block.value, size)


def _steps(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bytes and bounds of some texts at a time, and the number of the first one."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 8 * STEP_BYTES, "right")) - 1)
        yield letters[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], first
        first = last


def _hit_spans(words: Words, hit: np.ndarray, data: np.ndarray, first_byte: int, first_word: int) -> list[dict]:
    """Runs of hit words of one text, with their places in code points."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    begins, ends = edges[::2], edges[1::2]
    points = np.cumsum((data & 0xC0) != 0x80)
    start = points[words.start[begins + first_word] - first_byte] - 1
    end = points[words.end[ends - 1 + first_word] - first_byte - 1]
    rows = zip(begins.tolist(), (ends - begins).tolist(), start.tolist(), end.tolist())
    return [dict(zip(("word", "words", "start", "end"), row)) for row in rows]


def _scan(block: Broadcast, size: int):
    @F.arrow_udf(_FOUND_SQL)
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        tests = _test_windows(block, size)
        out = []
        for data, bounds, first in _steps(texts):
            words = Words(data, bounds)
            number_of_words = np.bincount(words.text, minlength=len(bounds) - 1)
            first_word = np.cumsum(np.r_[0, number_of_words])
            hit = np.zeros(len(words.start), bool)
            items: dict[int, set[str]] = {}
            for i in range(len(bounds) - 1):
                known = before[first + i].as_py() if before[first + i].is_valid else None
                if known and known["spans"]:
                    items[i] = set(known["items"])
                    for span in known["spans"]:
                        hit[first_word[i] + span["word"] :][: span["words"]] = True
            for at, count, parts in tests.matches(words):
                hit[at : at + count] = True
                names = items.setdefault(int(words.text[at]), set())
                names.update(tests.names[part] for part in parts if tests.names[part] is not None)
            for i, count in enumerate(number_of_words.tolist()):
                found = {"n_words": count, "n_hit": 0, "spans": [], "items": []}
                if i in items:
                    inside = hit[first_word[i] : first_word[i + 1]]
                    spans = _hit_spans(words, inside, data[bounds[i] : bounds[i + 1]], bounds[i], first_word[i])
                    found |= {"n_hit": int(inside.sum()), "spans": spans, "items": sorted(items[i])}
                out.append(found)
        return pa.array(out, _FOUND)

    return run


def _parts(tests: DataFrame, item_column: str, text_column: str, size: int) -> DataFrame:
    """Test items as ``name`` and ``words``; long ones in parts that share ``size`` - 1 words,
    so that each window lies in one of them."""
    words = F.array_remove(F.split(F.coalesce(F.col(text_column), F.lit("")), SEPARATOR), "")
    rows = tests.select(F.col(item_column).cast("string").alias("name"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)), F.lit(PART_WORDS))
    return rows.select("name", "words", F.explode(starts).alias("first")).select(
        "name", F.array_join(F.slice("words", F.col("first") + 1, F.lit(PART_WORDS + size - 1)), " ").alias("words")
    )


def _blocks(parts: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The parts in lists of at most ``BLOCK_BYTES``; one empty list if there are none."""
    block: list[tuple[str | None, str]] = []
    filled = 0
    for name, words in parts.toLocalIterator():
        size = len(words.encode())
        if block and filled + size > BLOCK_BYTES:
            yield block
            block, filled = [], 0
        block.append((name, words))
        filled += size
    yield block


def find_contamination(
    docs: DataFrame,
    tests: DataFrame,
    size: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    output: str = "overlap",
) -> DataFrame:
    """Add to each document what it shares with the items of a test set.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
    A window is ``size`` consecutive words of an item; an item of fewer words is one window.
    ``output`` is a struct:

    - ``n_words``: words of the document; ``n_hit``: those inside an occurring window
    - ``spans``: runs of hit words as first ``word`` and number of ``words``, with ``start``
      and ``end`` (exclusive) in code points
    - ``items``: ids, as sorted text, of the items with an occurring window

    All rows and columns of ``docs`` stay; one named like ``output`` is replaced. Null and
    empty texts have no words. Items with equal ids count as one; one without an id still
    hits words but isn't listed. ``tests`` has its texts in a column ``text``.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, "contamination")
    rows = docs.withColumn(output, F.lit(None).cast(_FOUND_SQL))
    stored = None
    for i, block in enumerate(_blocks(_parts(tests, item_column, "text", size))):
        if i:
            last, stored = stored, workspace.store(rows)
            rows = stored
            if last is not None:
                workspace.discard(last)
        rows = rows.withColumn(output, _scan(spark.sparkContext.broadcast(block), size)(text_column, output))
    return rows


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans; what stands around a removed span stays."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if cuts:
            ends = [0, *(cut["end"] for cut in cuts)]
            starts = [*(cut["start"] for cut in cuts), len(text)]
            text = "".join(text[a:b] for a, b in zip(ends, starts))
        out.append(text)
    return pa.array(out, pa.string())


def remove_contamination(
    docs: DataFrame, tests: DataFrame, whole: bool = False, size: int = 10, text_column: str = "text"
) -> DataFrame:
    """Cut the passages of test items out of the documents, or with ``whole`` drop the
    documents that hold any. The columns are those of ``docs``; see :func:`find_contamination`."""
    unused = "_overlap" + "_" * max(map(len, docs.columns))
    found = find_contamination(docs, tests, size, text_column, output=unused)
    if whole:
        return found.where(F.col(unused)["n_hit"] == 0).drop(unused)
    cut = F.arrow_udf(_without_spans, "string")(F.col(text_column), F.col(unused)["spans"])
    return found.withColumn(text_column, cut).drop(unused)

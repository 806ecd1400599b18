"""Encode texts to the pieces of a SentencePiece BPE model, and decode them.

An Aho-Corasick automaton over the pieces runs through a word once. At each place
it follows its output links to all pieces that end there, and a Viterbi step keeps
the best way to get there. For BPE, a way counts only if merging would leave each
pair of neighbouring pieces apart, so the result is the model's own encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNREACHED = float("-inf")
#: A process remembers the words that it encoded lately: at least this many, at most twice as many.
REMEMBERED = 300_000


def _unit_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """The parts of a text that are encoded one by one, because no piece reaches across.

    Spaces go with what follows them. Letters and digits part from other characters. The
    few letters and digits that a piece joins to another character keep the rest of a word whole.
    """
    joining = {"_"}
    for piece in pieces:
        for a, b in pairwise(piece.lstrip(SPACE)):
            if a.isalnum() != b.isalnum():
                joining.add(a if a.isalnum() else b)
    rare = re.escape("".join(sorted(joining)))
    return re.compile(
        f"{SPACE}*[^\\W{rare}]++(?![{rare}])|{SPACE}*[^\\w{SPACE}{rare}]++(?![{rare}])|{SPACE}*[^{SPACE}]+|{SPACE}+"
    )


class PieceCodec:
    """The pieces of one model file and their scores."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, int] = {}
        self.scores: list[float] = []
        self.raw: list[bytes] = []
        self.bytes: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.scores.append(model.get_score(i))
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                self.raw.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.raw.append(b"")
            else:
                self.raw.append(piece.replace(SPACE, " ").encode())
                self.pieces[piece] = i
                self.automaton.add_word(piece, (len(piece), i, self.scores[i]))
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"{path}: the piece {piece!r} reaches across words")
        self.automaton.make_automaton()
        self._characters = {piece for piece in self.pieces if len(piece) == 1}
        self._units = _unit_pattern(self.pieces)
        self.names = {i: piece for piece, i in self.pieces.items()}
        self._parts: dict[str, tuple[str, str]] = {}
        for piece in self.pieces:
            if len(piece) > 1:
                self.merge(piece, self._parts)
        self._edges = {i: (self._edge(p, 1), self._edge(p, 0)) for p, i in self.pieces.items()}
        #: For each piece the ones that may follow it, as far as known; the last entry is for the start.
        self._apart: list[dict[int, bool]] = [{} for _ in range(len(self.scores) + 1)]
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}

    def merge(self, text: str, made: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """Plain BPE: merge the best-scored neighbours, the leftmost of equals, until none is left.

        ``made`` gets the two halves of each merged piece.
        """
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if 0 <= left and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.pieces:
                    heappush(queue, (-self.scores[self.pieces[joined]], left, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, left, joined = heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            if made is not None:
                made[joined] = parts[left], parts[right]
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]] | None:
        """What stands at one end of a piece while it is merged: text, the score at which it
        appears and the one at which it goes on into a longer text. None: never merged."""
        if len(piece) > 1 and piece not in self._parts:
            return None
        out, gone = [], float("-inf")
        while len(piece) > 1:
            score = self.scores[self.pieces[piece]]
            out.append((piece, score, gone))
            piece, gone = self._parts[piece][side], score
        return [*out, (piece, float("inf"), gone)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these two; ``left`` -1: the start.

        It doesn't if texts that meet at the border have a merge that comes before the
        ones that they take part in within their pieces. The leftmost of equals comes first.
        """
        after = self._edges[right][1]
        before = self._edges[left][0] if left >= 0 else []
        apart = after is not None and before is not None
        for a, made_a, gone_a in before if apart else ():
            for b, made_b, gone_b in after:
                if made_a >= gone_b and made_b >= gone_a and (joined := self.pieces.get(a + b)) is not None:
                    score = self.scores[joined]
                    if score > gone_a and score >= gone_b:
                        apart = False
        self._apart[left][right] = apart
        return apart

    def _ids(self, pieces: list[str]) -> list[int]:
        return [i for p in pieces for i in ([self.pieces[p]] if p in self.pieces else self._fallback(p))]

    def _fallback(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode()]

    def _encode_word(self, word: str) -> list[int]:
        """The single-pass Viterbi over one word with at most one space before it."""
        size = len(word)
        best = [0.0] + [UNREACHED] * size
        start_of, piece_to = [0] * (size + 1), [-1] * (size + 1)
        allowed = self._apart
        # Where every character is a piece, nothing has to pass as bytes.
        bridged = size if self._characters.issuperset(word) else 0
        for end, (length, piece, score) in self.automaton.iter(word):
            if bridged < end:
                self._bridge(word, bridged, end, best, start_of)
                bridged = end
            end += 1
            start = end - length
            score += best[start]
            if score <= best[end]:
                continue
            left = piece_to[start]
            apart = allowed[left].get(piece)
            if apart or apart is None and self._stay_apart(left, piece):
                best[end], start_of[end], piece_to[end] = score, start, piece
        self._bridge(word, bridged, size, best, start_of)
        out: list[int] = []
        while size:
            piece, start = piece_to[size], start_of[size]
            out += [piece] if piece >= 0 else reversed(self._fallback(word[start:size]))
            size = start
        out.reverse()
        return out

    def _bridge(self, word: str, start: int, end: int, best: list[float], start_of: list[int]) -> None:
        """Let characters that are no piece pass as bytes, which never merge."""
        for i in range(start, end):
            if best[i + 1] == UNREACHED and word[i] not in self.pieces:
                best[i + 1], start_of[i + 1] = best[i], i

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text (int32). Equal words are encoded once."""
        if not text:
            return np.empty(0, np.int32)
        units = self._units.findall(SPACE + text.replace(" ", SPACE))
        coded = [self._known.get(unit) or self._encode_unit(unit) for unit in units]
        return np.frombuffer(b"".join(coded), np.int32)

    def _encode_unit(self, unit: str) -> bytes:
        ids = self._known_before.get(unit)
        if ids is None:
            # Runs of spaces have merges of equal score, whose order depends on the place.
            found = self._ids(self.merge(unit)) if unit.startswith(SPACE * 2) else self._encode_word(unit)
            ids = array("i", found).tobytes()
        if len(self._known) >= REMEMBERED:
            self._known_before, self._known = self._known, {}
        self._known[unit] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; the space that encoding puts before a text is taken off."""
        raw = self.raw
        return b"".join([raw[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    """One codec for each model file and process."""
    return PieceCodec(path)


def encode_pieces(
    docs: DataFrame, model: str, text_column: str = "text", output: str = "ids", verified: str | None = None
) -> DataFrame:
    """Add the piece ids of every whole text as an array of int.

    An empty text has no ids, a null one null. All rows and other columns stay.
    ``verified`` names a further column: whether decoding the ids gives the text back
    (true for a null text). The ids are decoded where they are made, not sent out again.
    """

    def coded(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        codec = load_codec(model)
        ids, same = [np.empty(0, np.int32)], []
        for text in (x.as_py() for x in texts):
            ids.append(ids[0] if text is None else codec.encode(text))
            if verified:
                same.append(text is None or codec.decode(ids[-1]) == text)
        ends = np.cumsum([len(x) for x in ids]).astype(np.int32)
        missing = texts.is_null() if texts.null_count else None
        values = pa.array(np.concatenate(ids))
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=missing), pa.array(same, pa.bool_())

    if not verified:
        return docs.withColumn(output, F.arrow_udf(lambda texts: coded(texts)[0], "array<int>")(text_column))
    both = F.arrow_udf(
        lambda texts: pa.StructArray.from_arrays(coded(texts), ["ids", "same"]), "ids array<int>, same boolean"
    )(text_column)
    unused = "_coded" + "_" * max(map(len, docs.columns))
    rows = docs.withColumn(unused, both)
    return rows.withColumns({output: F.col(unused)["ids"], verified: F.col(unused)["same"]}).drop(unused)


def decode_pieces(docs: DataFrame, model: str, ids_column: str = "ids", output: str = "text") -> DataFrame:
    """Add the text of every array of piece ids; null for null."""

    @F.arrow_udf("string")
    def run(arrays: pa.Array) -> pa.Array:
        codec = load_codec(model)
        found = (codec.decode(x.values.to_numpy()) if x.is_valid else None for x in arrays)
        return pa.array(found, pa.string())

    return docs.withColumn(output, run(ids_column))

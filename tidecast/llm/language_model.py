"""Score texts with a hidden Markov language model trained on the whole corpus.

Every training word has its own emission probability in each latent state. The first
Baum-Welch rounds settle the states: there, rare words share one symbol, so that the
model fits into each task. The last round counts emissions for every word; Spark keeps
them in a table that grows with the corpus and joins them to the texts that are scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import Workspace

#: Words that make up at least one token in this many have a symbol of their own in all
#: rounds, so this also bounds what each task and the driver hold.
VOCABULARY = 1_000_000
#: Added to every count.
SMOOTHING = 0.1
#: Neighbouring tokens that make a span, and spans that a step advances together.
SPAN = 128
ROWS = 2048
#: Steps after which states are scaled to one again.
RESCALE = 8
#: Tokens that a task works on at a time, unless a single text has more.
CHUNK = 1 << 21
#: Stands for the end of a text; no word holds a line feed.
END = "\n"


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@dataclass
class HiddenMarkovModel:
    """``start`` (states), ``moves`` (state by state) and ``emits`` (symbol by state).

    Texts are read as one stream of symbols, in which ``opens`` marks the first token of
    each text. The stream is cut into spans that advance together. A first pass finds how
    each span maps the state before it to the state after it; these maps are chained, so
    every span then starts from the exact state that its text has reached.
    """

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, states: int, seed: int = 11) -> HiddenMarkovModel:
        """States that last for some tokens and differ in what they emit, around the
        symbols' frequencies."""
        rng = np.random.default_rng(seed)
        emits = (counts[:, None] + SMOOTHING) * rng.uniform(0.2, 1.8, (len(counts), states))
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    def _spans(self, symbols: np.ndarray, opens: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        """Groups of spans: emissions (step, state, span), the spans that open a text at
        each step, and the symbols (step, span). The last span is filled up with openings."""
        width = SPAN * ROWS
        for at in range(0, len(symbols), width):
            own, fresh = symbols[at : at + width], opens[at : at + width]
            spare = -len(own) % SPAN
            grid = np.r_[own, np.zeros(spare, own.dtype)].reshape(-1, SPAN).T
            fresh = np.r_[fresh, np.ones(spare, bool)].reshape(-1, SPAN).T
            emits = np.ascontiguousarray(self.emits[grid].transpose(0, 2, 1))
            yield emits, [np.flatnonzero(row) for row in fresh], grid

    def _maps(self, symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """For each span, the state after it (last axis) from each state before it, up to scale."""
        found = []
        for emits, fresh, grid in self._spans(symbols, opens):
            maps = np.tile(np.eye(len(self.start))[:, :, None], grid.shape[1])
            for t in range(SPAN):
                maps = self.moves.T @ maps
                if len(fresh[t]):
                    ended = maps[:, :, fresh[t]].sum(1, keepdims=True)
                    maps[:, :, fresh[t]] = ended * self.start[:, None]
                maps *= emits[t]
                if t % RESCALE == RESCALE - 1:
                    maps /= maps.sum((0, 1))
            found.append(maps.transpose(2, 0, 1))
        return np.concatenate(found)

    def _before(self, maps: np.ndarray) -> np.ndarray:
        """The state before each span, as a column."""
        before = np.empty((len(self.start), len(maps)))
        state = self.start
        for i, step in enumerate(maps):
            before[:, i] = state
            state = state @ step
            state = state / state.sum()
        return before

    def _after(self, maps: np.ndarray) -> np.ndarray:
        """How likely each state after a span makes the rest of its text, up to scale."""
        after = np.empty((len(self.start), len(maps)))
        rest = np.ones(len(self.start))
        for i in range(len(maps) - 1, -1, -1):
            after[:, i] = rest
            rest = maps[i] @ rest
            rest = rest / rest.sum()
        return after

    def log_likelihood(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of each text of the stream, by the scaled forward recursion."""
        starts = np.cumsum(sizes) - sizes
        opens = np.zeros(len(symbols), bool)
        opens[starts] = True
        before = self._before(self._maps(symbols, opens))
        logs, done = [], 0
        for emits, fresh, grid in self._spans(symbols, opens):
            state = before[:, done : done + grid.shape[1]]
            done += grid.shape[1]
            scales = np.empty(grid.shape)
            for t in range(SPAN):
                state = self.moves.T @ state
                state[:, fresh[t]] = self.start[:, None]
                state *= emits[t]
                scales[t] = state.sum(0)
                state /= scales[t]
            logs.append(np.log(scales).T.ravel())
        return np.add.reduceat(np.concatenate(logs)[: len(symbols)], starts)

    def expected_counts(
        self, symbols: np.ndarray, opens: np.ndarray, counted: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of starts, moves and emissions over whole texts.

        Emissions are counted by ``counted``, which may tell tokens apart that share a symbol.
        """
        counted = symbols if counted is None else counted
        states, size = len(self.start), max(len(self.emits), int(counted.max()) + 1)
        maps = self._maps(symbols, opens)
        before, after = self._before(maps), self._after(maps)
        start, moves, emissions = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
        done = 0
        for emits, fresh, grid in self._spans(symbols, opens):
            here = slice(done, done + grid.shape[1])
            forward = np.empty((SPAN + 1, states, grid.shape[1]))
            forward[0] = before[:, here]
            for t in range(SPAN):
                state = self.moves.T @ forward[t]
                state[:, fresh[t]] = self.start[:, None]
                state *= emits[t]
                forward[t + 1] = state / state.sum(0) if t % RESCALE == RESCALE - 1 else state
            rest = after[:, here]
            held = np.empty((grid.shape[1], SPAN, states))
            real = len(symbols) - done * SPAN - np.arange(grid.shape[1]) * SPAN
            for t in range(SPAN - 1, -1, -1):
                found = forward[t + 1] * rest
                found *= (real > t) / found.sum(0)
                held[:, t] = found.T
                start += found[:, fresh[t]].sum(1)
                ahead = emits[t] * rest
                rest = self.moves @ ahead
                weight = 1 / (forward[t] * rest).sum(0)
                weight[fresh[t]] = 0
                moves += (forward[t] * weight) @ ahead.T
                rest[:, fresh[t]] = 1
                if t % RESCALE == 0:
                    rest /= rest.sum(0)
            own = counted[done * SPAN : here.stop * SPAN]
            flat = held.reshape(-1, states)[: len(own)]
            for s in range(states):
                emissions[:, s] += np.bincount(own, flat[:, s], size)
            done = here.stop
        return start, moves * self.moves, emissions


def count_tokens(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Occurrences ``c`` of each ``token`` over whole texts; every text ends with one ``END``.

    Tasks add up their own counts first, so a frequent word crosses the network once a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([*counts], pa.binary()).cast(pa.string()), pa.array([*counts.values()], pa.int64())],
                names=["token", "c"],
            )

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_tokens(text.as_py()))
            counts[END.encode()] += batch.num_rows
            if len(counts) > 500_000:
                yield out()
                counts.clear()
        yield out()

    return docs.select(text_column).mapInArrow(run, "token string, c long").groupBy("token").agg(F.sum("c").alias("c"))


def _encode(symbols: dict[bytes, int]):
    """Texts as symbols (little-endian 32-bit). Words without a symbol are numbered on from
    the last one within each text, and ``rare`` lists them in this order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded, others = [], []
            for text in batch.column(0):
                words = _tokens(text.as_py())
                rare: dict[bytes, int] = {}
                ids = np.array([*map(symbols.get, words, repeat(-1)), symbols[END.encode()]], "<i4")
                for i in np.flatnonzero(ids < 0).tolist():
                    ids[i] = rare.setdefault(words[i], len(symbols) + len(rare))
                coded.append(ids.tobytes())
                others.append([*rare])
            strings = pa.array(others, pa.list_(pa.binary())).cast(pa.list_(pa.string()))
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(coded, pa.binary()), strings],
                names=[*batch.schema.names[1:], "symbols", "rare"],
            )

    return run


def _chunks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Neighbouring texts of about ``CHUNK`` tokens: their rows, their stream and their sizes."""
    texts = [np.frombuffer(x.as_py(), "<i4") for x in column]
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield slice(first, i), np.concatenate(texts[first:i]), np.array([*map(len, texts[first:i])])
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts)), np.concatenate(texts[first:]), np.array([*map(len, texts[first:])])


def _apart(stream: np.ndarray, sizes: np.ndarray, rare: np.ndarray, symbols: int) -> np.ndarray:
    """The stream with rare words numbered over all of its texts, which have ``rare`` of them each."""
    return np.where(stream < symbols, stream, stream + np.repeat(np.cumsum(rare) - rare, sizes))


def _count_round(coded: DataFrame, model: HiddenMarkovModel, each_word: bool) -> DataFrame:
    """Expected counts of one Baum-Welch round, a row per start, move, symbol or rare word.

    Row -1 holds the starts, rows below it the moves, the others the symbols' emissions. With
    ``each_word``, a rare word has a row of its own under ``token``.
    """
    shared = coded.sparkSession.sparkContext.broadcast(model)
    states, shared_symbol = len(model.start), len(model.emits) - 1
    names = [f"s{s}" for s in range(states)]

    def out(token: pa.Array, row: pa.Array, table: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.ascontiguousarray(table[:, s])) for s in range(states)]
        return pa.record_batch([token, row, *columns], names=["token", "row", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm: HiddenMarkovModel = shared.value
        total = [np.zeros_like(x) for x in (hmm.start, hmm.moves, hmm.emits)]
        for batch in batches:
            for rows, stream, sizes in _chunks(batch.column(0)):
                opens = np.zeros(len(stream), bool)
                opens[np.cumsum(sizes) - sizes] = True
                lists = batch.column(1)[rows] if each_word else None
                counted = _apart(stream, sizes, lists.value_lengths().to_numpy(), shared_symbol) if each_word else None
                start, moves, emits = hmm.expected_counts(np.minimum(stream, shared_symbol), opens, counted)
                own = emits[shared_symbol:]
                total[0] += start
                total[1] += moves
                total[2][:shared_symbol] += emits[:shared_symbol]
                total[2][shared_symbol] += own.sum(0)
                if each_word and len(words := lists.flatten()):
                    yield out(words, pa.nulls(len(words), pa.int64()), own)
        table = np.concatenate([total[1][::-1], total[0][None], total[2]])
        used = np.flatnonzero(table.any(axis=1))
        yield out(pa.nulls(len(used), pa.string()), pa.array(used - 1 - states), table[used])

    schema = "token string, row long, " + ", ".join(f"{n} double" for n in names)
    source = coded.select("symbols", "rare") if each_word else coded.select("symbols")
    return source.mapInArrow(run, schema).groupBy("token", "row").agg(*(F.sum(n).alias(n) for n in names))


def _model_of(counts: DataFrame, symbols: int, states: int, distinct: int) -> tuple[HiddenMarkovModel, np.ndarray]:
    """The model that a round's counts give, and each state's emissions in all.

    ``distinct`` words, and one for all unseen ones, share the smoothing of the emissions.
    """
    found = counts.where("row is not null").drop("token").toPandas()
    table = np.zeros((symbols + 1 + states, states))
    table[found["row"].to_numpy() + 1 + states] = found.drop(columns="row").to_numpy()
    start, moves = table[states] + SMOOTHING, table[:states][::-1] + SMOOTHING
    emits = table[states + 1 :] + SMOOTHING / states
    emits[-1] += SMOOTHING / states * max(0, distinct + 1 - symbols)
    total = emits.sum(0)
    return HiddenMarkovModel(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / total), total


def _score(model: HiddenMarkovModel, total: np.ndarray, counts: np.ndarray, coded: DataFrame) -> DataFrame:
    """Both log10 probabilities of each text, from its symbols and its rare words' counts."""
    shared = coded.sparkSession.sparkContext.broadcast((model, total, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm, emitted, seen = shared.value
        states, symbols = len(hmm.start), len(seen)
        for batch in batches:
            for rows, stream, sizes in _chunks(batch.column(0)):
                starts = np.cumsum(sizes) - sizes
                rare = np.maximum(np.maximum.reduceat(stream, starts) + 1 - symbols, 0)
                lists = batch.column(1)[rows]
                # A word that training has not seen has no entry, so its counts stay zero.
                known = lists.flatten()
                place = np.repeat(np.cumsum(rare) - rare, lists.value_lengths().fill_null(0).to_numpy())
                place = place + known.field("at").to_numpy()
                table = np.zeros((rare.sum(), states))
                table[place] = known.field("emissions").flatten().to_numpy().reshape(-1, states)
                emits = np.concatenate([hmm.emits[:symbols], (table + SMOOTHING / states) / emitted])
                # Each occurrence is shared out among the states.
                c = np.concatenate([seen, np.rint(table.sum(1))])
                stream = _apart(stream, sizes, rare, symbols)
                path = HiddenMarkovModel(hmm.start, hmm.moves, emits).log_likelihood(stream, sizes)
                columns = {
                    "n_tokens": sizes,
                    "n_known": np.add.reduceat((c > 0).astype(np.int64)[stream], starts),
                    "own": np.add.reduceat(np.log10(c + SMOOTHING)[stream], starts),
                    "score": path / np.log(10),
                }
                rest = [column[rows] for column in batch.columns[2:]]
                yield pa.record_batch([*rest, *map(pa.array, columns.values())], names=["id", "learned", *columns])

    return coded.select("symbols", "words", "id", "learned").mapInArrow(
        run, "id long, learned boolean, n_tokens long, n_known long, own double, score double"
    )


def score_texts(
    docs: DataFrame,
    learns: str = "true",
    states: int = 4,
    rounds: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Log10 probabilities of whole texts under the hidden Markov model and a unigram model.

    ``learns`` is an SQL condition on the columns of ``docs``: both models learn from all
    rows that meet it. A token is a word between ASCII white space, A-Z lower-cased, or
    the end of the text.

    Returns a row per document: the id column, ``learned``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (unigram with 0.1 added to
    each count and one more token for all unseen ones) and ``score`` (hidden Markov model).
    A null or empty text consists of its end. Rows with equal or null ids are texts of
    their own. A null condition counts as false. An empty table gives no rows.
    """
    workspace = Workspace(docs.sparkSession, "language-model")
    source = docs.select(
        F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.expr(learns), F.lit(False)).alias("learned"),
    )
    counts = workspace.store(count_tokens(source.where("learned")))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = (F.col("token") != END) & (F.col("c") * VOCABULARY >= int(total))
    top = counts.where(frequent).toPandas().sort_values(["c", "token"], ascending=[False, True])
    ends = counts.where(F.col("token") == END).agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    symbols = {token.encode(): i for i, token in enumerate([END, *top["token"]])}
    own = np.array([ends, *top["c"]], dtype=np.float64)
    workspace.discard(counts)

    coded = workspace.store(
        source.mapInArrow(_encode(symbols), "id long, learned boolean, symbols binary, rare array<string>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    model = HiddenMarkovModel.initial(np.append(own, total - own.sum()), states)
    for _ in range(rounds - 1):
        found = _count_round(coded.where("learned"), model, each_word=False)
        model, _ = _model_of(found, len(own) + 1, states, distinct)
    last = workspace.store(_count_round(coded.where("learned"), model, each_word=True))
    model, emitted = _model_of(last, len(own) + 1, states, distinct)

    # Packed into one array, and gathered only once they lie with their text, the emissions of
    # the many rare words take less room on their way.
    emissions = F.array(*[F.col(f"s{s}").cast("float") for s in range(states)]).alias("emissions")
    words = (
        coded.select("row", F.posexplode("rare").alias("at", "token"))
        .join(last.where("token is not null").select("token", emissions), "token")
        .repartition("row").groupBy("row").agg(F.collect_list(F.struct("at", "emissions")).alias("words"))
    )
    scored = _score(model, emitted, own, coded.drop("rare").join(words, "row", "left"))
    base = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.select(
        F.col("id").alias(id_column), "learned", "n_tokens", "n_known",
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("own") - F.col("n_tokens") * base).alias("base_score"), "score",
    )

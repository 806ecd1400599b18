"""Score texts for toxicity with a factorization machine over hashed terms.

Beside a weight for each term, the model has a short vector for each, and the
product of two vectors weighs the pair. So an insult can count for more beside
the mention of a group than the two would separately.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash values of terms.
BUCKETS = 1 << 18
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def hashed_terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a whole text: letters and digits, A-Z lower-cased."""
    terms = set(_TERM.findall((text or "").encode().lower()))
    return np.unique(np.fromiter((zlib.crc32(t) % BUCKETS for t in terms), np.int32, len(terms)))


def _evidence(documents: list[np.ndarray], toxic: np.ndarray, share: float) -> np.ndarray:
    """How much each term can say: its log-odds between toxic and other texts, shrunk to
    nothing within four standard errors, plus a little for frequent terms, which may
    still matter in pairs."""
    terms = np.concatenate([np.empty(0, np.int32), *documents])
    marks = np.repeat(toxic, [len(d) for d in documents])
    frequency = np.bincount(terms, minlength=BUCKETS).astype(float)
    found = np.bincount(terms, marks, BUCKETS)
    expected = frequency * share
    error = np.sqrt(expected * (1 - share) + 0.25)
    certain = np.maximum(0, 1 - 16 / np.maximum(((found - expected) / error) ** 2, 1e-9))
    odds = np.abs(np.log((found + share) / (frequency - found + 1 - share) * (1 - share) / share))
    return np.where(frequency >= 3, odds * certain, 0) + np.where(frequency >= 50, 0.05, 0)


@dataclass
class FactorizationMachine:
    """``bias + sum(w_i x_i) + sum(<v_i, v_j> x_i x_j)``; x_i is the evidence of a term."""

    bias: float
    evidence: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, terms: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Of ``count`` texts, from all their terms and the text that each belongs to."""
        return self._forward(terms, rows, count)[0]

    def _forward(self, terms: np.ndarray, rows: np.ndarray, count: int):
        x = self.evidence[terms]
        vx = self.factors[terms] * x[:, None]
        sums = np.stack([np.bincount(rows, vx[:, f], count) for f in range(vx.shape[1])], axis=1)
        squares = np.bincount(rows, (vx**2).sum(1), count)
        linear = np.bincount(rows, self.weights[terms] * x, count)
        return self.bias + linear + 0.5 * ((sums**2).sum(1) - squares), x, vx, sums

    @classmethod
    def fit(
        cls, documents: list[np.ndarray], toxic: np.ndarray, factors: int = 4, epochs: int = 6,
        rate: float = 0.05, penalty: float = 1e-4, seed: int = 7,
    ) -> FactorizationMachine:
        """Minimise the log loss by Adam over shuffled batches.

        Terms without evidence get no weight. Without labelled documents
        of both kinds, the model gives every text the rate of toxic ones it has seen.
        """
        toxic = np.asarray(toxic, dtype=np.float64)
        share = (toxic.sum() + 0.5) / (len(toxic) + 1.0) if len(toxic) else 0.01
        rng = np.random.default_rng(seed)
        model = cls(
            float(np.log(share / (1 - share))), _evidence(documents, toxic, share),
            np.zeros(BUCKETS), rng.normal(0, 0.01, (BUCKETS, factors)),
        )
        if not 0 < toxic.sum() < len(toxic):
            return model
        documents = [d[model.evidence[d] > 0] for d in documents]
        moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in (("weights", model.weights), ("factors", model.factors))}
        step = 0
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // 256)):
                step += 1
                terms = np.concatenate([documents[i] for i in chosen])
                rows = np.repeat(np.arange(len(chosen)), [len(documents[i]) for i in chosen])
                logits, x, vx, sums = model._forward(terms, rows, len(chosen))
                error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic[chosen]) / len(chosen)
                model.bias -= rate * error.sum()
                used, place = np.unique(terms, return_inverse=True)
                pull = error[rows] * x
                slopes = {
                    "weights": np.bincount(place, pull, len(used)),
                    "factors": np.stack(
                        [np.bincount(place, pull * (sums[rows, f] - vx[:, f]), len(used)) for f in range(vx.shape[1])],
                        axis=1,
                    ),
                }
                for name, slope in slopes.items():
                    values, (first, second) = getattr(model, name), moments[name]
                    slope = slope + penalty * values[used]
                    first[used] = 0.9 * first[used] + 0.1 * slope
                    second[used] = 0.99 * second[used] + 0.01 * slope**2
                    corrected = (first[used] / (1 - 0.9**step)) / (np.sqrt(second[used] / (1 - 0.99**step)) + 1e-8)
                    values[used] -= rate * corrected
        return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> FactorizationMachine:
    """Fit the model on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1;
    null: unlabelled; 1 wins if an id has both). ``max_labelled`` bounds the sample, which
    takes the ids with the lowest hashes; only their term numbers reach the driver.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )

    def terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "toxic": frame["toxic"], "terms": [hashed_terms(t).tobytes() for t in frame["text"]]
            })

    # The sample's bound keeps the broadcast small. Sorted, the rows come in one order whatever the partitions.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInPandas(terms, "doc_id long, toxic int, terms binary").toPandas()
    )
    rows = rows.assign(size=rows["terms"].map(len)).sort_values(["doc_id", "size"], kind="stable")
    return FactorizationMachine.fit([np.frombuffer(t, np.int32) for t in rows["terms"]], rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, output: str = "toxicity") -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is toxic.

    A null or empty text has no terms and gets the score of the bias alone. All rows
    and other columns stay; a column named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        terms = [hashed_terms(t) for t in texts]
        rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        logits = shared.value.logits(np.concatenate([np.empty(0, np.int32), *terms]), rows, len(terms))
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return docs.withColumn(output, F.pandas_udf(score, "double")("text"))


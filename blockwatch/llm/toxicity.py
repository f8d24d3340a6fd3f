"""Toxicity scores by a factorization machine over hashed terms.

A linear score adds up one weight per term. The machine also gives each term a short vector, and
the products of the vectors score pairs of terms, so that an insult can weigh more next to
the mention of a group, and less in a list of insults that a text discusses.

Terms whose own link with the label is far too weak to decide anything still take part: the words of a telling
pair can be mostly harmless alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.llm.labelled import labelled_rows
from blockwatch.sources.tables import new_output_dir, write_table

TERM = re.compile(r"\w+")
BUCKETS = 1 << 20


@lru_cache(maxsize=1 << 17)
def bucket(term: str) -> int:
    return xxhash.xxh3_64_intdigest(term.encode("utf-8", "replace")) % BUCKETS


def text_buckets(text: str | None) -> np.ndarray:
    """Sorted distinct hash buckets of all terms of the whole text."""
    return np.unique(np.fromiter(map(bucket, set(TERM.findall((text or "").lower()))), np.int64))


def known_places(terms: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Where in the sorted ``terms`` those of ``buckets`` stand that are there."""
    at = np.searchsorted(terms, buckets)
    inside = at < len(terms)
    return at[inside][terms[at[inside]] == buckets[inside]]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows; ``starts`` has where each group begins, and the end."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]


@dataclass
class FactorizationMachine:
    """A fitted model: for the ``terms`` (hash buckets) it knows, weights and vectors.

    It is ``informed`` if it saw texts of both kinds; otherwise its scores say nothing.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    informed: bool = True

    def features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``terms`` of each text's known terms, end to end, and their bounds."""
        found = [known_places(self.terms, text_buckets(t)) for t in texts]
        return np.concatenate([np.empty(0, np.int64), *found]), np.cumsum([0, *map(len, found)])

    def margin(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own = self.vectors[terms]
        pairs = (sums(own, starts) ** 2 - sums(own**2, starts)).sum(axis=1) / 2
        return self.bias + sums(self.weights[terms], starts) + pairs

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(*self.features(texts)), -30, 30)))


def fit_machine(
    terms: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, factors: int = 4,
    steps: int = 1000, rate: float = 0.05, decay: float = 0.05, seed: int = 5,
) -> FactorizationMachine:
    """Fit by ``steps`` steps of Adam, of 1024 texts each, on the logistic loss. Without texts, every score is 0.5.

    ``rows`` has each text's positions in ``terms``. ``decay`` is the pull of each weight to 0, as a share of one text's.
    Steps shrink to nothing, so that the terms that only make noise come to rest near 0.
    """
    draw = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    machine = FactorizationMachine(
        terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), draw.normal(0, 0.1, (len(terms), factors)),
        informed=len(np.unique(labels)) > 1,
    )
    found, starts = np.concatenate([np.empty(0, np.int64), *rows]), np.cumsum([0, *map(len, rows)])
    values = [np.array([machine.bias]), machine.weights, machine.vectors]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    while len(found) and step < steps:
        order = draw.permutation(len(rows))
        for at in range(0, len(order), 1024):
            batch = order[at : at + 1024]
            sizes = starts[batch + 1] - starts[batch]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            own = found[np.repeat(starts[batch] - bounds[:-1], sizes) + np.arange(bounds[-1])]
            error = 1 / (1 + np.exp(-np.clip(machine.margin(own, bounds), -30, 30))) - labels[batch]
            each = np.repeat(error, sizes) / len(batch)
            partners = np.repeat(sums(machine.vectors[own], bounds), sizes, axis=0) - machine.vectors[own]
            pulls = [np.bincount(own, each * partners[:, j], len(terms)) for j in range(factors)]
            slope = [np.array([error.mean()]), np.bincount(own, each, len(terms)), np.column_stack(pulls)]
            step += 1
            pace = rate * (1 + np.cos(np.pi * min(step / steps, 1))) / 2
            for v, g, m, s in zip(values, slope, first, second):
                g = g + decay / len(rows) * v * (v is not values[0])
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                v -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
            machine.bias = float(values[0][0])
    return machine


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """Score from 0 to 1 of the whole text; null and empty texts get the score of a text without known terms."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score(texts.tolist()))

    return score(text)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_terms: int = 4096, least_z: float = 3.0, **options
) -> FactorizationMachine:
    """Fit on up to ``most_rows`` rows of ``labels`` (``doc_id, toxic``) and the texts of their documents.

    Spark turns the texts into hashed terms and counts them. The machine knows the ``most_terms`` terms whose share of toxic texts is
    furthest from that of all texts, by ``least_z`` standard deviations at least. The driver gets two bytes for each such term of a text.
    """

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([text_buckets(t.as_py()) for t in texts], pa.list_(pa.int32()))

    rows = labelled_rows(docs, labels, "toxic", most_rows).select("id", "label", buckets("text").alias("terms"))
    rows = write_table(rows, new_output_dir(docs.sparkSession, "labelled-terms"))
    rate = rows.agg(F.avg("label")).first()[0] or 0.0
    counts = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    z = F.abs(F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)) + 1e-9)
    telling = counts.where("n >= 3").withColumn("z", z).where(F.col("z") >= least_z)
    chosen = telling.orderBy(F.desc("z"), "term").limit(most_terms).select("term").toPandas()
    terms = np.sort(chosen["term"].to_numpy(np.int64))

    @F.arrow_udf("binary")
    def places(lists: pa.Array) -> pa.Array:
        return pa.array([known_places(terms, row.values.to_numpy()).astype(np.uint16).tobytes() for row in lists], pa.binary())

    found = rows.select("label", places("terms").alias("places")).orderBy("id", "places", "label").collect()
    return fit_machine(terms, [np.frombuffer(r.places, np.uint16).astype(np.int64) for r in found], np.array([r.label for r in found], float), **options)

"""Document quality from its lines, labelled good or bad by a linear-chain conditional random field.

Whether a line is prose or debris shows in its characters, and in the lines around it: menus, tables
and shouting come in runs. The field scores each line by its own and its neighbours'
features and each pair of lines by whether the label changes between them.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.llm.labelled import labelled_texts

# Character classes of UTF-8 bytes: other (symbols), lower case and non-ASCII, upper case, digits,
# blanks, punctuation of prose, exclamation marks.
CLASSES = 7
CLASS_OF = np.zeros(256, np.int64)
for _class, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\x0b\x0c", b".,;:'\"()?-", b"!"], 1):
    CLASS_OF[list(_bytes)] = _class
CLASS_OF[128:] = 1
FEATURES = CLASSES + 7


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features and the length in bytes for every line of the whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    line = np.cumsum(data == 10) - (data == 10)
    lines = int(line[-1]) + 1 if len(data) else 1
    counts = np.bincount(line * CLASSES + CLASS_OF[data], minlength=lines * CLASSES).reshape(lines, CLASSES)
    length = counts.sum(axis=1)
    blank = CLASS_OF[data] == 4
    words = np.bincount(line[np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))], minlength=lines) if len(data) else np.zeros(1)
    seen: set[str] = set()
    repeated = []
    for part in (text or "").split("\n")[:lines]:
        terms = part.split()
        stuck = sum(map(operator.eq, terms, terms[1:])) / max(len(terms), 1)
        repeated.append((len(part) > 20 and part in seen, stuck, stuck > 0.2))
        seen.add(part)
    per = np.maximum(length, 1)
    own = np.column_stack([
        counts / per[:, None], np.log1p(length) / 8, words / np.maximum(per / 6, 1), np.array(repeated, float),
        (counts[:, 0] + counts[:, 6] > 0.04 * per), counts[:, 2] > 0.4 * per,
    ])
    return own, length


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Constant, own features, and those of the line before and the line after (0 at the ends)."""
    none = np.zeros((1, own.shape[1]))
    return np.hstack([np.ones((len(own), 1)), own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])


def marginals(scores: np.ndarray, change: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``scores`` has the log-odds of good for every line, ``change[a, b]`` the score of label b after
    a, ``starts`` the first line of each document and the end. Returns the probability of
    good per line and the expected number of each pair of labels.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = starts[:-1][order], sizes[order]
    unary = np.column_stack([np.zeros(len(scores)), scores])
    forward, backward = unary.copy(), np.zeros_like(unary)
    steps = int(sizes[0]) if len(sizes) else 0
    for t in range(1, steps):
        at = first[: np.searchsorted(-sizes, -t)] + t
        before = forward[at - 1][:, :, None] + change
        forward[at] += np.logaddexp(before[:, 0], before[:, 1])
    for t in range(steps - 1, 0, -1):
        at = first[: np.searchsorted(-sizes, -t)] + t
        after = change + (unary[at] + backward[at])[:, None, :]
        backward[at - 1] = np.logaddexp(after[:, :, 0], after[:, :, 1])
    joint = forward + backward
    total = np.logaddexp(joint[:, 0], joint[:, 1])
    follows = np.ones(len(scores), bool)
    follows[starts[:-1][np.diff(starts) > 0]] = False
    at = np.flatnonzero(follows)
    pairs = forward[at - 1][:, :, None] + change + (unary[at] + backward[at])[:, None, :] - total[at][:, None, None]
    return np.exp(joint[:, 1] - total), np.exp(pairs).sum(axis=0)


@dataclass
class LineField:
    """A fitted field, and the slope and offset that turn the share of good text into a score."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_share(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good, averaged over a document's lines by their length."""
        found = [line_features(t) for t in texts]
        starts = np.cumsum([0, *(len(length) for _, length in found)])
        if not found:
            return np.zeros(0)
        good, _ = marginals(np.vstack([with_neighbours(own) for own, _ in found]) @ self.weights, self.change, starts)
        weight = np.concatenate([length for _, length in found]) + 1.0
        return np.add.reduceat(good * weight, starts[:-1]) / np.add.reduceat(weight, starts[:-1])

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.good_share(texts) + self.offset, -30, 30)))


def climb(values: list[np.ndarray], slopes, steps: int, rate: float) -> None:
    """Adam, upwards and in place."""
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        for v, g, m, s in zip(values, slopes(), first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            v += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def fit_field(texts: list[tuple[str, int]], steps: int = 200, decay: float = 1e-3) -> LineField:
    """Fit on documents labelled as a whole: each line starts from its document's label.

    Then the score's slope and offset are fitted to the documents' labels. Without texts every
    score is 0.5.
    """
    field = LineField(np.zeros(1 + 3 * FEATURES), np.zeros((2, 2)))
    if not texts:
        return field
    found = [with_neighbours(line_features(t)[0]) for t, _ in texts]
    starts, lines = np.cumsum([0, *map(len, found)]), np.vstack(found)
    sizes = np.diff(starts)
    labels = np.array([y for _, y in texts], float)
    truth = np.repeat(labels, sizes)
    # Every document counts the same, and both classes do.
    share = np.clip(labels.mean(), 0.02, 0.98)
    seen = np.diag([((1 - labels) * (sizes - 1)).sum(), (labels * (sizes - 1)).sum()])
    weight = np.repeat(np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / sizes, sizes) / len(texts)

    def slopes() -> list[np.ndarray]:
        good, pairs = marginals(lines @ field.weights, field.change, starts)
        return [lines.T @ (weight * (truth - good)) - decay * field.weights,
                (seen - pairs) / max(len(lines), 1) - decay * field.change]

    climb([field.weights, field.change], slopes, steps, 0.1)
    good = field.good_share([t for t, _ in texts])
    line = np.zeros(2)

    def errors() -> list[np.ndarray]:
        error = labels - 1 / (1 + np.exp(-np.clip(line[0] * good + line[1], -30, 30)))
        return [np.array([(error * good).mean(), error.mean()]) - 1e-4 * line]

    climb([line], errors, 1000, 0.1)
    field.slope, field.offset = float(line[0]), float(line[1])
    return field


def quality_score(text: Column, field: LineField) -> Column:
    """Score from 0 to 1 of the whole text; null and empty texts are one empty line."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(field.score(texts.tolist()))

    return score(text)


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000, **options) -> LineField:
    """Fit on up to ``most_rows`` rows of ``labels`` (``doc_id, quality``) and the texts of their documents."""
    return fit_field(labelled_texts(docs, labels, "quality", most_rows), **options)

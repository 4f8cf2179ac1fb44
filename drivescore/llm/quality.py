"""Document quality from a linear-chain model of good and bad lines.

Junk in a document comes in runs of lines, so a line is judged by its own look,
that of its neighbours, and whether the lines around it are good or bad.  A
conditional random field with two states holds these weights.  Its
forward-backward pass gives each line's chance of being good, and the average
by line length tells the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescore.llm.text import NothingLabelled

# Labelled documents that the model learns from, chosen by hash.
TRAINING_DOCUMENTS = 6000
TRAINING_CHARS = 20_000
STEPS = 300
STEP_SIZE = 0.05
PENALTY = 1e-4

# Shares of upper case, digits, plain punctuation and other symbols, by byte.
_KIND = np.zeros((256, 4), np.int64)
_KIND[65:91, 0] = 1
_KIND[48:58, 1] = 1
_KIND[[ord(c) for c in ".,;:'\"?-()"], 2] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"?-()"], 3] = 1
_LOOKS = 9


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, bytes) of each line; a NULL or empty text is one empty line."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    size = np.array([len(x) for x in lines], float)
    looks = np.zeros((len(lines), _LOOKS))
    for i, line in enumerate(lines):
        tokens = line.split()
        if tokens:
            kinds = np.bincount(np.frombuffer(line, np.uint8), minlength=256) @ _KIND / len(line)
            again = sum(map(eq, tokens[1:], tokens)) / len(tokens)
            looks[i] = [*kinds, again, len(set(tokens)) / len(tokens),
                        min(len(line) / len(tokens), 30) / 10, np.log1p(len(tokens)) / 5, 1]
    edge = np.zeros((1, _LOOKS))
    before, after = np.vstack([edge, looks[:-1]]), np.vstack([looks[1:], edge])
    return np.hstack([np.ones((len(lines), 1)), looks, before, after]), size


@dataclass(frozen=True)
class LineModel:
    """``weights``: features' pull towards good; ``links``: log weight of state pairs (bad, good)."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_lines(self, features: np.ndarray, starts: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance of being good, and the expected number of each state pair.

        ``starts`` has the first line of each document and, last, the number
        of lines.  Documents advance together, one line at a time.
        """
        pull = np.clip(features @ self.weights, -30, 30)
        own = np.stack([1 / (1 + np.exp(pull)), 1 / (1 + np.exp(-pull))], axis=1)
        pair = np.exp(self.links)
        length = np.diff(starts)
        order = np.argsort(-length, kind="stable")
        first, length = starts[:-1][order], length[order]
        ahead, back = own.copy(), np.ones_like(own)
        active = np.searchsorted(-length, -np.arange(1, length[0] + 1), side="right")
        for t in range(1, length[0]):
            at = first[:active[t]] + t
            new = ahead[at - 1] @ pair * own[at]
            ahead[at] = new / new.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(length[0] - 1, 0, -1):
            at = first[:active[t]] + t
            later = own[at] * back[at]
            both = ahead[at - 1][:, :, None] * pair * later[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            new = later @ pair.T
            back[at - 1] = new / new.sum(axis=1, keepdims=True)
        chance = ahead * back
        return chance[:, 1] / chance.sum(axis=1), pairs

    def score(self, mean: np.ndarray) -> np.ndarray:
        """Chance that a document is good, from the mean chance of its lines."""
        return 1 / (1 + np.exp(-np.clip(self.slope * mean + self.offset, -30, 30)))


def _document_means(chance: np.ndarray, size: np.ndarray, starts: np.ndarray) -> np.ndarray:
    weight = size + 1
    return np.add.reduceat(chance * weight, starts[:-1]) / np.add.reduceat(weight, starts[:-1])


def _climb(start: np.ndarray, slope_at, steps: int) -> np.ndarray:
    """Maximise by gradient steps whose size adapts to each weight."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = slope_at(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += STEP_SIZE * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return x


def fit(features: np.ndarray, size: np.ndarray, starts: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit on documents' lines with one label per document.

    Lines first take their document's label.  A bad document may have good
    lines too, so the model is fitted again after its lines have taken the
    state that the first fit finds likelier; the worst line stays bad.
    """
    document = np.repeat(np.arange(len(good)), np.diff(starts))
    inside = np.ones(len(document), bool)
    inside[starts[:-1]] = False
    state = good[document].astype(float)
    n = features.shape[1]
    x = np.zeros(n + 4)
    for _ in range(2):
        s = state.astype(int)
        seen = np.zeros((2, 2))
        np.add.at(seen, (s[np.flatnonzero(inside) - 1], s[inside]), 1)

        def slope_at(x: np.ndarray, state=state, seen=seen) -> np.ndarray:
            chance, pairs = LineModel(x[:n], x[n:].reshape(2, 2)).good_lines(features, starts)
            g = np.concatenate([features.T @ (state - chance), (seen - pairs).ravel()])
            return g / len(state) - PENALTY * x

        x = _climb(x, slope_at, STEPS)
        model = LineModel(x[:n], x[n:].reshape(2, 2))
        chance, _ = model.good_lines(features, starts)
        worst = chance <= np.minimum.reduceat(chance, starts[:-1])[document]
        state = np.where(good[document] == 1, 1.0, (chance > 0.5) & ~worst)
    means = _document_means(chance, size, starts)
    inputs = np.stack([means, np.ones_like(means)], axis=1)
    slope, offset = _climb(np.zeros(2), lambda w: inputs.T @ (
        good - 1 / (1 + np.exp(-inputs @ w))) / len(good) - PENALTY * w, 10 * STEPS)
    return LineModel(model.weights, model.links, float(slope), float(offset))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality", documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on documents with a text and a label, 1 for good and 0 for bad.

    About ``documents`` labels at most are used, chosen by a hash of the id.
    They are few enough to go to every task, so the texts stay in place; the
    driver holds the features of their lines.  Texts of more than
    ``TRAINING_CHARS`` characters are scored, but not learned from.  Without a labelled text a
    ``NothingLabelled`` error says so.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).dropna()
    share = min(1.0, documents / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).dropna()
            .filter(F.length("text") <= TRAINING_CHARS)
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))

    def looks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_features(t) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "size": [s for _, s in found],
                                "features": [f.ravel() for f, _ in found]})

    sample = rows.mapInPandas(looks, "label int, size array<double>, features array<double>")
    got = sample.orderBy("label", "size", "features").toPandas()
    if not len(got):
        raise NothingLabelled("no document has both a text and a label")
    starts = np.concatenate([[0], np.cumsum([len(s) for s in got["size"]])])
    features = np.concatenate(list(got["features"])).reshape(starts[-1], -1)
    return fit(features, np.concatenate(list(got["size"])), starts, got["label"].to_numpy())


def quality_of(model: LineModel, text: str | Column) -> Column:
    """Chance that a text is good, 0 to 1, as DOUBLE; empty and NULL texts are one empty line."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [line_features(t) for t in texts]
        if not found:
            return pd.Series(dtype="float64")
        starts = np.concatenate([[0], np.cumsum([len(s) for _, s in found])])
        chance, _ = model.good_lines(np.vstack([f for f, _ in found]), starts)
        size = np.concatenate([s for _, s in found])
        return pd.Series(model.score(_document_means(chance, size, starts)))

    return score(text)

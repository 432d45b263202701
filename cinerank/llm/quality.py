"""Document quality: histogram gradient-boosted trees over statistics of the whole text.

Each text becomes a short vector of statistics (case, symbols, repetition, line
shape). Trees are grown on the driver from a bounded labelled sample, level by
level over binned features, and kept as flat arrays so a batch of documents
walks every tree with a few numpy lookups.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.labels import training_rows

MAX_TRAINING_ROWS = 20_000
BINS = 64
TREES = 80
DEPTH = 4
LEARNING_RATE = 0.15
LEAF_PENALTY = 5.0
ACCEPT = 0.7

STATISTICS = (
    "log_chars", "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "top_symbol_share",
    "space_share", "distinct_word_share", "top_word_share", "repeated_line_share", "words_per_line",
    "short_line_share", "ended_line_share", "symbol_word_share", "upper_word_share", "character_entropy",
)


def text_statistics(text: str | None) -> list[float]:
    """The values named in STATISTICS for one whole text; an empty or null text gives zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = Counter(text)
    n = len(text)
    upper = digits = symbols = top_symbol = spaces = 0
    entropy = 0.0
    for ch, c in counts.items():
        entropy -= c / n * math.log2(c / n)
        if ch.isspace():
            spaces += c
        elif ch.isdigit():
            digits += c
        elif not ch.isalpha():
            symbols += c
            top_symbol = max(top_symbol, c)
        elif ch.isupper():
            upper += c
    vocabulary = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    m = len(words)
    return [
        math.log1p(n), math.log1p(m), (n - spaces) / m, upper / n, digits / n, symbols / n, top_symbol / n,
        spaces / n, len(vocabulary) / m, max(vocabulary.values()) / m, 1 - len(set(lines)) / len(lines), m / len(lines),
        sum(len(line) < 30 for line in lines) / len(lines),
        sum(line.rstrip()[-1] in ".!?" for line in lines) / len(lines),
        sum(c for w, c in vocabulary.items() if not w[-1].isalnum()) / m,
        sum(c for w, c in vocabulary.items() if w.isupper()) / m, entropy,
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_column(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in flat arrays: one row per tree, one column per node or leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    @property
    def informed(self) -> bool:
        """False when there was nothing to learn from; the probability is then the same for every text."""
        return len(self.feature) > 0

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):  # every path has the same length
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column, computed on whole texts."""
        model = self

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            x = np.array([text_statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))
            return pd.Series(model.probability(x))

        return quality(text)


def grow_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Boost complete trees on the logistic loss, splitting on histograms of quantile bins.

    Without rows, or with one class only, the model is a constant.
    """
    inner = 2 ** DEPTH - 1
    prior = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(prior / (1 - prior)))
    if len(np.unique(y)) < 2:
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], axis=1)
    margin = np.full(n, base)
    trees = []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        feature, bound = np.zeros(inner, int), np.full(inner, BINS)
        threshold = np.full(inner, np.inf)
        for level in range(DEPTH):
            first, width_now = 2 ** level - 1, 2 ** level
            slot = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (width_now, width, BINS)
            g, h = (np.bincount(slot.ravel(), np.repeat(v, width), width_now * width * BINS).reshape(shape).cumsum(2)
                    for v in (gradient, hessian))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + LEAF_PENALTY) + (all_g - g) ** 2 / (all_h - h + LEAF_PENALTY)
                    - all_g ** 2 / (all_h + LEAF_PENALTY))[:, :, :-1].reshape(width_now, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width_now), best] > 1e-9
            at = first + np.flatnonzero(split)
            feature[at], bound[at] = best[split] // (BINS - 1), best[split] % (BINS - 1)
            threshold[at] = cuts[feature[at], bound[at]]
            node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > bound[node])
        at = node - inner
        leaf = LEARNING_RATE * (np.bincount(at, gradient, inner + 1)
                                / (np.bincount(at, hessian, inner + 1) + LEAF_PENALTY))
        margin += leaf[at]
        trees.append((feature, threshold, leaf))
    return BoostedTrees(*(np.stack(part) for part in zip(*trees, strict=True)), base)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents.

    Only their statistics reach the driver, in a fixed order, so the trees do not
    depend on how the rows were partitioned.
    """
    rows = (training_rows(docs, labels, "quality", max_rows)
            .select("doc_id", "label", statistics_column("text").alias("x")).toPandas())
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    order = np.lexsort((*x.T, rows["doc_id"]))
    return grow_trees(x[order], rows["label"].to_numpy(float)[order])

"""Toxic passages: maximum-scoring segments of token log-odds, calibrated by extreme-value statistics.

A token's log-odds compare its rate in toxic and clean training documents. Rare
and unseen words lean on their prefixes: the estimate for each prefix is the
Dirichlet prior of the next longer one. A fixed drift makes ordinary text score
below zero, so a linear scan finds every maximal passage that scores above it.
The best scores of random passages follow an extreme-value law, which turns each
passage into an expected count of equal or better ones by chance in a text of
that length.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.labels import training_rows
from cinerank.session import materialize

MAX_TRAINING_ROWS = 20_000
SLOTS = 2 ** 20
PREFIXES = (3, 4, 5, 6, 7, 9)
PRIOR_WEIGHT = 4.0
DRIFT = 1.5
# Words within which a repeated word is no new evidence. Over so many, the drift outweighs the score of any one word.
REPEAT_WINDOW = 15
SIGNIFICANT = 0.05
FLAGGED = 0.3
MEMO_WORDS = 300_000

WORD = re.compile(r"[^\W\d_]+")


def word_slots(word: str) -> list[int]:
    """Hash slots of a word's prefixes, shortest first, and of the whole word."""
    parts = [word[:k] + "*" for k in PREFIXES if len(word) >= k] + [word]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % SLOTS for p in parts]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in one pass over the positive tokens.

    Every segment kept has no better sub-segment and can't be extended to a
    better one. Tokens at or below zero only enter through the running sum.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum after it
    # For each kept segment, the nearest earlier one with a smaller sum before it.
    earlier: list[int] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = i, i + 1, total[i], total[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = earlier[j]
            if j < 0 or found[j][3] >= right:
                found.append((start, end, left, right))
                earlier.append(j)
                break
            start, left = found[j][0], found[j][2]
            del found[j:], earlier[j:]
    return [(s, e, float(b - a)) for s, e, a, b in found]


@dataclass(frozen=True)
class ToxicPassages:
    """Log-odds by hash slot (a table of fixed size) with the calibration of passage scores."""

    toxic: np.ndarray
    total: np.ndarray
    base: float
    decay: float = 1.0
    density: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    @property
    def informed(self) -> bool:
        """False when there was nothing to learn from; the probability is then the same for every text."""
        return self.slope != 0

    def word_score(self, word: str) -> float:
        rate, seen = self.base, -1.0
        for slot in word_slots(word):
            if self.total[slot] == seen:  # the same documents as for the shorter prefix: nothing new
                continue
            seen = self.total[slot]
            rate = (float(self.toxic[slot]) + PRIOR_WEIGHT * rate) / (float(self.total[slot]) + PRIOR_WEIGHT)
        rate = min(rate, 1 - 1e-6)
        return math.log(rate / (1 - rate)) - math.log(self.base / (1 - self.base)) - DRIFT

    def token_scores(self, text: str | None, memo: dict[str, float]) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        for word in set(words).difference(memo):
            memo[word] = self.word_score(word)
        scores = np.fromiter(map(memo.__getitem__, words), float, len(words))
        counted: dict[str, int] = {}
        for i in np.flatnonzero(scores > 0).tolist():  # a word repeated within one passage is evidence once
            if i - counted.get(words[i], -REPEAT_WINDOW) < REPEAT_WINDOW:
                scores[i] = -DRIFT
            else:
                counted[words[i]] = i
        return scores

    def evidence(self, scores: np.ndarray) -> float:
        """Sum over significant passages of the log of how unexpected each is; 0 without any."""
        chance = np.log(self.density * max(len(scores), 1))
        surprise = (self.decay * s - chance for _, _, s in maximal_segments(scores))
        return float(sum(x for x in surprise if x > -np.log(SIGNIFICANT)))

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant passages of one text as (first word, word after the last, expected count by chance)."""
        scores = self.token_scores(text, {})
        chance = [(s, e, float(self.density * len(scores) * np.exp(-self.decay * x)))
                  for s, e, x in maximal_segments(scores)]
        return [p for p in chance if p[2] < SIGNIFICANT]

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column; null and empty texts hold no passage."""
        model = self

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            memo: dict[str, float] = {}
            for texts in batches:
                out = []
                for text in texts:
                    if len(memo) > MEMO_WORDS:
                        memo.clear()
                    out.append(model.evidence(model.token_scores(text, memo)))
                yield pd.Series(1 / (1 + np.exp(-(model.slope * np.array(out, float) + model.offset))))

        return toxicity(text)


def slot_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: in how many toxic and in how many documents each slot occurs."""
    toxic, total = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            slots = {s for w in set(WORD.findall(text.lower())) for s in word_slots(w)}
            total.update(slots)
            if label:
                toxic.update(slots)
    yield pd.DataFrame({"slot": list(total), "toxic": [toxic[s] for s in total], "total": list(total.values())},
                       dtype="int64")


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression by Newton steps, lightly penalised."""
    a, b = 0.0, 0.0
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        weight = p * (1 - p)
        hessian = (design * weight[:, None]).T @ design + np.diag([0.01, 0.01])
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * np.array([a, b]))
        a, b = a + float(step[0]), b + float(step[1])
    return a, b


def chance_decay(scores: np.ndarray) -> float:
    """The positive root of mean(exp(decay * score)) = 1 over clean tokens, by bisection."""
    low, high = 0.0, 1.0
    mean = lambda k: np.mean(np.exp(np.clip(k * scores, -50, 50)))
    if len(scores) == 0 or scores.max() <= 0 or scores.mean() >= 0:
        return 1.0
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicPassages:
    """Learn ``labels.toxic`` from at most ``max_rows`` labelled documents.

    Three quarters of them give the log-odds, the rest the calibration. The driver
    receives one row per used hash slot and a few numbers per calibration text.
    """
    rows = materialize(training_rows(docs, labels, "toxic", max_rows)
                       .withColumn("calibrate", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0))
    learn = rows.where(~F.col("calibrate"))
    counts = (learn.select("text", "label").mapInPandas(slot_counts, "slot long, toxic long, total long")
              .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")).toPandas())
    size = learn.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    toxic, total = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    toxic[counts["slot"]], total[counts["slot"]] = counts["toxic"], counts["total"]
    model = ToxicPassages(toxic, total, (size["toxic"] + 0.5) / (size["n"] + 1))
    return calibrated(model, rows.where("calibrate"))


def calibrated(model: ToxicPassages, rows: DataFrame) -> ToxicPassages:
    """Fit the chance law on clean texts, then the probability of a toxic label given the evidence.

    The decay of chance scores comes from 50 to 100 words spread over each clean text, all else from whole texts.
    """

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo: dict[str, float] = {}
        for batch in batches:
            scores = [model.token_scores(t, memo) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "label": batch["label"], "n": [len(s) for s in scores],
                "sample": [s[:: max(1, len(s) // 50)] for s in scores],
                "segments": [[x for _, _, x in maximal_segments(s)] for s in scores]})

    seen = (rows.select("doc_id", "text", "label")
            .mapInPandas(summaries, "doc_id long, label int, n long, sample array<double>, segments array<double>")
            .toPandas().sort_values(["doc_id", "n"]))
    clean = seen[(seen["label"] == 0) & (seen["n"] > 0)]
    if clean.empty or not seen["label"].any():  # nothing to compare with: the same probability for every text
        return ToxicPassages(model.toxic, model.total, model.base, slope=0.0,
                             offset=float(np.log(model.base / (1 - model.base))))
    decay = chance_decay(np.concatenate([np.asarray(s, float) for s in clean["sample"]] or [np.zeros(0)]))
    best = np.array([max(s, default=0.0) for s in clean["segments"]])
    density = len(clean) / max(float((clean["n"] * np.exp(-decay * best)).sum()), 1e-9)
    fitted = ToxicPassages(model.toxic, model.total, model.base, decay, density)
    x = np.array([sum(v for v in (decay * np.asarray(s, float) - np.log(density * max(n, 1)))
                      if v > -np.log(SIGNIFICANT)) for s, n in zip(seen["segments"], seen["n"], strict=True)], float)
    slope, offset = fit_logistic(x, seen["label"].to_numpy(float))
    return ToxicPassages(model.toxic, model.total, model.base, decay, density, slope, offset)

"""Toxicity grades by cumulative-link ordinal regression over sparse word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.text import utf8_slices, word_hashes

FEATURES = 1 << 18
#: At most this many labelled texts are learned from.
LEARNED_TEXTS = 10_000
#: Parts of the learned texts; each is judged by what the others teach.
FOLDS = 4
#: How strongly weights may be held back.
DECAYS = (2e-5, 1e-4, 3e-4, 1e-3, 3e-3, 1e-2)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each text: feature numbers and the text of each."""
    words, first = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    both = np.unique(text * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64))
    return both % FEATURES, both // FEATURES


@dataclass
class OrdinalModel:
    """One weight for each feature, shared by all thresholds between the ordered grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    #: For each grade but the lowest, the severity from which texts count as of that grade or a higher one.
    cutoffs: np.ndarray | None = None

    def above(self, score: np.ndarray) -> np.ndarray:
        """The chance to lie above each threshold."""
        return _sigmoid(score[:, None] - self.thresholds)

    def severity(self, score: np.ndarray) -> np.ndarray:
        """The expected grade."""
        return self.grades[0] + self.above(score) @ np.diff(self.grades)

    def chance(self, score: np.ndarray, grade: float) -> np.ndarray:
        """The chance to be of at least this grade."""
        known = np.concatenate([np.ones((len(score), 1)), self.above(score), np.zeros((len(score), 1))], axis=1)
        return known[:, np.searchsorted(self.grades, grade)]

    def cutoff(self, grade: float) -> float:
        """The severity from which a text counts as of at least this grade."""
        return float(np.concatenate([[-np.inf], self.cutoffs, [np.inf]])[np.searchsorted(self.grades, grade)])


def fit(features: np.ndarray, text: np.ndarray, grade: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model, by Adam over all rows at once.

    Words of fewer than 3 texts have no weight.  All thresholds shift the same
    score, and they stay in order, being a first one plus positive gaps.
    """
    grades, level = np.unique(grade, return_inverse=True)
    cuts, n = len(grades) - 1, len(grade)
    if cuts < 1:
        return OrdinalModel(grades.astype(float), np.zeros(FEATURES), np.zeros(0))
    often = np.bincount(features, minlength=FEATURES) >= 3
    features, text = features[often[features]], text[often[features]]
    used, features = np.unique(features, return_inverse=True)
    size = len(used)
    share = np.array([(level > k).mean() for k in range(cuts)])
    start = np.log(1 - share) - np.log(share)
    w = np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        cut = w[size] + np.concatenate([[0], np.cumsum(np.exp(w[size + 1 :]))])
        score = np.bincount(text, w[features], n)
        p = np.concatenate([np.ones((n, 1)), _sigmoid(score[:, None] - cut), np.zeros((n, 1))], axis=1)
        slope = p * (1 - p)
        row = np.arange(n)
        chance = np.maximum(p[row, level] - p[row, level + 1], 1e-9)
        by_score = -(slope[row, level] - slope[row, level + 1]) / chance / n
        by_cut = np.array([np.sum((slope[:, k + 1] / chance)[level == k + 1]) - np.sum((slope[:, k + 1] / chance)[level == k]) for k in range(cuts)]) / n
        tail = np.cumsum(by_cut[::-1])[::-1]
        g = np.concatenate([np.bincount(features, by_score[text], size) + decay * w[:size], tail[:1], tail[1:] * np.exp(w[size + 1 :])])
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    cut = w[size] + np.concatenate([[0], np.cumsum(np.exp(w[size + 1 :]))])
    weights = np.zeros(FEATURES)
    weights[used] = w[:size]
    return OrdinalModel(grades.astype(float), weights, cut)


def best_cutoff(severity: np.ndarray, wanted: np.ndarray) -> float:
    """The severity that parts wanted texts from others with the largest harmonic mean of precision and recall."""
    order = np.argsort(-severity)
    ranked, found = severity[order], np.cumsum(wanted[order])
    f1 = 2 * found / (np.arange(1, len(order) + 1) + found[-1])
    lower = np.append(ranked[1:], ranked[-1])
    best = int(np.argmax(np.where((ranked > lower) | (np.arange(len(order)) == len(order) - 1), f1, -1)))
    return float(ranked[best] + lower[best]) / 2


def learn(features: np.ndarray, text: np.ndarray, grade: np.ndarray, fold: np.ndarray) -> OrdinalModel:
    """A model of all texts, with the decay and the cut-offs that suit texts it has not seen.

    The first fold chooses the decay, by the likelihood of its grades.  The
    cut-offs come from all folds, each judged by a model of the others.
    """
    grades = np.unique(grade)
    folds = np.unique(fold)
    if len(folds) < 2 or len(grades) < 2:
        model = fit(features, text, grade)
        model.cutoffs = (model.grades[1:] + model.grades[:-1]) / 2
        return model

    def judged(part: int, decay: float) -> tuple[float, np.ndarray]:
        out = fold == part
        number = np.where(out, np.cumsum(out), np.cumsum(~out)) - 1
        held = out[text]
        model = fit(features[~held], number[text[~held]], grade[~out], decay=decay)
        score = np.bincount(number[text[held]], model.weights[features[held]], int(out.sum()))
        right = [np.where(grade[out] >= g, c, 1 - c) for g in grades[1:] for c in [model.chance(score, g)]]
        return float(np.log(np.maximum(right, 1e-6)).sum()), model.severity(score)

    tried = {decay: judged(folds[0], decay) for decay in DECAYS}
    decay = max(tried, key=lambda d: tried[d][0])
    severity = np.zeros(len(grade))
    for part in folds:
        severity[fold == part] = (tried[decay] if part == folds[0] else judged(part, decay))[1]
    model = fit(features, text, grade, decay=decay)
    model.cutoffs = np.maximum.accumulate([best_cutoff(severity, grade >= g) for g in grades[1:]])
    return model



def train(graded: DataFrame, id_col: str, text_col: str, grade_col: str, texts: int = LEARNED_TEXTS) -> OrdinalModel | None:
    """Learn from at most ``texts`` graded texts, those of the smallest id hashes; None if there are none.

    Grades are any ordered numbers.  Rows without text or grade are left out.
    Equal texts are in one fold, so that none is judged by its own copy.
    """
    usable = graded.where(F.col(text_col).isNotNull() & F.col(grade_col).isNotNull())
    picked = usable.select(id_col, text_col, grade_col)
    total = usable.count()
    if total > texts:
        bound = usable.select(F.xxhash64(id_col).alias("h")).orderBy("h").limit(texts).agg(F.max("h")).first()[0]
        picked = picked.where(F.xxhash64(id_col) <= bound)

    def featured(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(0)):
                feature, text = word_features(data, offsets)
                ends = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
                yield pa.record_batch({"features": pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32))), "grade": batch.column(1).slice(row, len(offsets) - 1), "fold": batch.column(2).slice(row, len(offsets) - 1)})

    fold = F.pmod(F.xxhash64(text_col), F.lit(FOLDS))
    rows = picked.select(text_col, F.col(grade_col).cast("double"), fold).mapInArrow(featured, "features array<int>, grade double, fold long").toArrow()
    if not rows.num_rows:
        return None
    lists = rows["features"].combine_chunks()
    text = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
    return learn(lists.flatten().to_numpy(), text, rows["grade"].to_numpy(), rows["fold"].to_numpy())


def severity(text: Column, model: OrdinalModel | None) -> Column:
    """The expected grade of each whole text; 0 where there is no model, and the same as empty for null."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def expected(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, data, offsets in utf8_slices(column):
            feature, text = word_features(data, offsets)
            out.append(model.severity(np.bincount(text, model.weights[feature], len(offsets) - 1)))
        return pa.array(np.concatenate(out), pa.float64())

    return expected(text)

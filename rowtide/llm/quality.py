"""Text quality by positive-unlabelled learning: trusted good texts against unsorted ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.text import SLICE_BYTES, utf8_slices, word_hashes

#: At most this many trusted texts, and as many unsorted ones, are learned from.
LEARNED_TEXTS = 10_000
HIDDEN = 16
#: Standard errors by which the estimated share of good texts is lowered.
MARGIN = 2

#: Kinds of bytes: lower case, upper case, digit, space, other white space, full stop or comma, beyond ASCII, other.
_KINDS = 8
_KIND = np.full(256, 7, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[32], _KIND[9:14], _KIND[[44, 46]], _KIND[128:] = range(7)


def style_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How each text is written: how often each kind of byte follows each other kind, and how words repeat.

    One row for each text; an empty one has zeros only.
    """
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    follows = np.zeros(texts * _KINDS**2, np.int64)
    for at in range(0, len(data) - 1, SLICE_BYTES):
        kind = _KIND[data[at : at + SLICE_BYTES + 1]]
        text = np.searchsorted(offsets, np.arange(at, at + len(kind)), side="right") - 1
        inside = text[:-1] == text[1:]
        follows += np.bincount((text[:-1] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:])[inside], minlength=len(follows))
    words, first = word_hashes(data, offsets)
    count, text = np.diff(first), np.repeat(np.arange(texts), np.diff(first))
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
    distinct = np.bincount(text[new], minlength=texts)
    some = np.maximum(count, 1)
    variety = np.log(np.maximum(distinct, 1)) / np.log(np.maximum(count, 2))
    shares = np.sqrt(follows.reshape(texts, -1) / np.maximum(sizes, 1)[:, None])
    return np.column_stack([shares, distinct / some, variety, np.log1p(count), np.log1p(sizes / some)]).astype(np.float32)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class QualityNetwork:
    """One hidden layer over scaled features; its output is the chance of a good text."""

    middle: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -5, 5)

    def score(self, rows: np.ndarray) -> np.ndarray:
        kernel, bias, out, shift = self.weights
        return _sigmoid(np.maximum(self._scaled(rows) @ kernel + bias, 0) @ out + shift[0])


def fit(good: np.ndarray, unsorted: np.ndarray, prior: float, rng: np.random.Generator, steps: int = 1500, batch: int = 256, rate: float = 0.005, decay: float = 1e-4) -> QualityNetwork:
    """Minimise the non-negative unbiased risk, given the share ``prior`` of good texts among unsorted ones.

    What unsorted texts cost as bad ones, less what the good ones among them
    account for, estimates the cost of the bad ones.  It can't truly be
    negative, so a step where it is takes that excess back instead.
    """
    every = np.concatenate([good, unsorted])
    net = QualityNetwork(every.mean(axis=0), every.std(axis=0) + 1e-3, [])
    good, unsorted = net._scaled(good), net._scaled(unsorted)
    width = good.shape[1]
    net.weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    kernel, bias, out, shift = net.weights
    mean, square = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for t in range(1, steps + 1):
        rows = np.concatenate([good[rng.integers(0, len(good), batch)], unsorted[rng.integers(0, len(unsorted), batch)]])
        active = np.maximum(rows @ kernel + bias, 0)
        z = active @ out + shift[0]
        of_good, of_unsorted = z[:batch], z[batch:]
        as_bad = np.concatenate([-prior * _sigmoid(of_good), _sigmoid(of_unsorted)]) / batch
        if np.logaddexp(0, of_unsorted).mean() >= prior * np.logaddexp(0, of_good).mean():
            slope = as_bad - np.concatenate([prior * _sigmoid(-of_good), np.zeros(batch)]) / batch
        else:
            slope = -as_bad
        back = np.outer(slope, out) * (active > 0)
        gradients = [rows.T @ back + decay * kernel, back.sum(axis=0), active.T @ slope + decay * out, slope.sum(keepdims=True)]
        now = rate * (1 - t / (steps + 1))
        for w, g, m, v in zip(net.weights, gradients, mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= now * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return net


def estimated_prior(good: np.ndarray, unsorted: np.ndarray) -> float:
    """The share of good texts among unsorted ones, from scores of texts that taught neither.

    Above any score lie at least ``share`` times as many of the unsorted texts as
    of the good ones, so the least ratio bounds the share; it is read where
    it is surest.  The lower end of its range is returned, as the risk turns
    useless with a share that is too high and hardly suffers from a low one.
    """
    good, unsorted = np.sort(good), np.sort(unsorted)
    levels = good[: -(-len(good) // 2)]
    of_good, of_unsorted = (1 - np.searchsorted(x, levels) / len(x) for x in (good, unsorted))
    spread = lambda share, n: share * (1 - share) / n
    error = MARGIN * np.sqrt(spread(of_good, len(good)) + spread(of_unsorted, len(unsorted))) / of_good
    ratio = of_unsorted / of_good
    best = int(np.argmin(ratio + error))
    return float(np.clip(ratio[best] - error[best], 0.05, 0.95))


def learn(good: np.ndarray, unsorted: np.ndarray, seed: int = 13) -> QualityNetwork:
    """A network of all texts, with the share of good texts estimated on halves of them."""
    rng = np.random.default_rng(seed)
    if min(len(good), len(unsorted)) < 4:
        return fit(good, unsorted, 0.5, rng)
    half = fit(good[::2], unsorted[::2], 0.5, rng)
    return fit(good, unsorted, estimated_prior(half.score(good[1::2]), half.score(unsorted[1::2])), rng)


def _sampled_features(rows: DataFrame, id_col: str, text_col: str, texts: int) -> np.ndarray:
    """Features of at most ``texts`` texts, those of the smallest id hashes."""
    order = F.coalesce(F.xxhash64(id_col), F.lit(0))
    usable = rows.where(F.col(text_col).isNotNull()).select(text_col, order.alias("h"))
    bound = usable.select("h").orderBy("h").limit(texts).agg(F.max("h")).first()[0]
    if bound is None:
        return np.zeros((0, 0), np.float32)

    def featured(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(0)):
                found = [f.tobytes() for f in style_features(data, offsets)]
                yield pa.record_batch({"features": pa.array(found, pa.binary()), "h": batch.column(1).slice(row, len(found))})

    found = usable.where(F.col("h") <= bound).mapInArrow(featured, "features binary, h long").limit(texts).toArrow()
    found = found.sort_by([("h", "ascending")])["features"].to_pylist()
    return np.frombuffer(b"".join(found), np.float32).reshape(len(found), -1)


def train(trusted: DataFrame, unsorted: DataFrame, id_col: str, text_col: str, texts: int = LEARNED_TEXTS) -> QualityNetwork | None:
    """Learn what sets ``trusted`` good texts apart from ``unsorted`` ones, which may be good or bad.

    At most ``texts`` rows of each are learned from.  Null texts are left out,
    and other columns are ignored.  None if either table has no text.
    """
    good, mixed = (_sampled_features(rows, id_col, text_col, texts) for rows in (trusted, unsorted))
    return learn(good, mixed) if len(good) and len(mixed) else None


def quality(text: Column, network: QualityNetwork | None) -> Column:
    """The chance that each whole text is a good one; null counts as empty, and without a network all get 0.5."""
    if network is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        out = [network.score(style_features(data, offsets)) for _, data, offsets in utf8_slices(column)]
        return pa.array(np.concatenate([np.zeros(0), *out]), pa.float64())

    return scored(text)

"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.text import utf8_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
DIMENSIONS = 6
#: At most this many texts of each language are learned from, and so many windows of each.
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 8
UNDETERMINED = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of WINDOW bytes, padded with zeros, and the text of each window."""
    sizes = np.diff(offsets)
    per_text = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = offsets[text] + number * WINDOW
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts] if len(starts) else np.zeros((0, WINDOW), np.uint8)
    return np.where(np.arange(WINDOW) < (offsets[text + 1] - starts)[:, None], out, 0), text


@dataclass
class ByteNetwork:
    """Byte embeddings, filters of several widths, the largest response of each, and a softmax."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        filters = FILTERS * len(WIDTHS)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        kernel = normal(max(WIDTHS) * DIMENSIONS, filters, scale=0.3) * cls.reach()
        return cls(languages, normal(256, DIMENSIONS, scale=0.5), kernel, np.zeros(filters, np.float32), normal(filters, len(languages), scale=0.2), np.zeros(len(languages), np.float32))

    @staticmethod
    def reach() -> np.ndarray:
        """1 where a filter's width takes in a weight, else 0: all widths share one matrix product."""
        rows = np.repeat(np.arange(max(WIDTHS)), DIMENSIONS)[:, None]
        return (rows < np.repeat(WIDTHS, FILTERS)).astype(np.float32)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spans = np.lib.stride_tricks.sliding_window_view(rows, max(WIDTHS), axis=1)
        seen = self.embedding[spans].reshape(-1, self.kernel.shape[0])
        response = (seen @ self.kernel).reshape(len(rows), -1, self.kernel.shape[1])
        return response.max(axis=1) + self.bias, response, seen

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """One row of probabilities for each window."""
        out = np.zeros((len(rows), len(self.languages)), np.float32)
        for k in range(0, len(rows), 128):
            z = np.maximum(self.pooled(rows[k : k + 128])[0], 0) @ self.dense + self.dense_bias
            e = np.exp(z - z.max(axis=1, keepdims=True))
            out[k : k + 128] = e / e.sum(axis=1, keepdims=True)
        return out

    def _gradients(self, rows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        top, response, seen = self.pooled(rows)
        active = np.maximum(top, 0)
        z = active @ self.dense + self.dense_bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        error = e / e.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), truth] -= 1
        error /= len(rows)
        back = (error @ self.dense.T) * (top > 0)
        best = response.argmax(axis=1)
        at = seen.reshape(len(rows), -1, self.kernel.shape[0])[np.arange(len(rows))[:, None], best]
        kernel = np.einsum("bf,bfk->kf", back, at) * self.reach()
        spans = rows[np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
        to_seen = (back[:, :, None] * self.kernel.T[None]).reshape(*spans.shape, DIMENSIONS)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, spans.ravel(), to_seen.reshape(-1, DIMENSIONS))
        return [embedding, kernel, back.sum(axis=0), active.T @ error, error.sum(axis=0)]

    def fit(self, rows: np.ndarray, truth: np.ndarray, rng: np.random.Generator, steps: int = 900, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        weights = [self.embedding, self.kernel, self.bias, self.dense, self.dense_bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for t in range(1, steps + 1):
            pick = rng.integers(0, len(rows), batch)
            now = rate * (1 - t / (steps + 1))
            for w, g, m, v in zip(weights, self._gradients(rows[pick], truth[pick]), mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= now * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        return self


def train(labelled: DataFrame, text_col: str, lang_col: str, id_col: str, seed: int = 3) -> ByteNetwork | None:
    """Learn from a bounded sample: TEXTS_PER_LANGUAGE texts of each language, WINDOWS_PER_TEXT windows of each.

    The texts of the smallest id hashes are taken, and windows spread over the
    whole text.  Rows without text or language are left out; None if no row is left.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    first = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = usable.select(id_col, lang_col).withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= TEXTS_PER_LANGUAGE)
    ids = F.broadcast(chosen.select(id_col).distinct())

    def cut(batches):
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(0)):
                found, text = windows(data, offsets)
                order = np.random.default_rng(seed).permutation(len(text))
                order = order[np.argsort(text[order], kind="stable")]
                place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
                order = order[place < WINDOWS_PER_TEXT]
                yield pa.record_batch({"window": [w.tobytes() for w in found[order]], "lang": batch.column(1).take(pa.array(text[order] + row))})

    sample = usable.join(ids, id_col).select(text_col, F.col(lang_col).cast("string")).mapInArrow(cut, "window binary, lang string").toArrow()
    if not sample.num_rows:
        return None
    rows = np.frombuffer(b"".join(sample["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    known = np.array(sample["lang"].to_pylist())
    order = np.lexsort([*rows[:, :8].T, known])
    languages, truth = np.unique(known[order], return_inverse=True)
    rng = np.random.default_rng(seed)
    balanced = np.concatenate([rng.choice(np.flatnonzero(truth == k), TEXTS_PER_LANGUAGE * 4) for k in range(len(languages))])
    return ByteNetwork.untrained(languages.tolist(), rng).fit(rows[order][balanced], truth[balanced], rng)


def predict(text: Column, network: ByteNetwork | None) -> Column:
    """``struct<lang, score>`` for a text column: the mean over all windows of the whole text.

    A null text, one without any letter, or any text where there is no network,
    is UNDETERMINED with score 0.
    """

    def predicted(column: pa.Array) -> pa.Array:
        best, score = [], []
        for _, data, offsets in utf8_slices(column, 1 << 20):
            found, text = windows(data, offsets)
            sums = np.zeros((len(offsets) - 1, len(network.languages)))
            np.add.at(sums, text, network.probabilities(found))
            sums /= np.maximum(np.bincount(text, minlength=len(sums)), 1)[:, None]
            best += [network.languages[k] for k in sums.argmax(axis=1)]
            score += np.clip(sums.max(axis=1), 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return none
    once = F.arrow_udf(predicted, "struct<lang: string, score: double>").asNondeterministic()  # a filter on it won't run it again
    return F.when(text.rlike("\\p{L}"), once(text)).otherwise(none)

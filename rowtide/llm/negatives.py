"""Hard negatives by exact inner products, multiplied as remainders in single precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import materialize

#: Rows in one page, and anchors compared with a page at once.
PAGE_ROWS = 20_000
ANCHOR_BLOCK = 10_000
#: Scores held at once, for some anchors and a whole page.
SCORES = 2_000_000
#: Single precision holds all integers up to here.
_EXACT = 1 << 24


def moduli(dimensions: int, largest: int) -> list[int]:
    """Primes whose remainders tell apart all scores from ``-largest`` to ``largest``.

    Each is small enough for a sum of ``dimensions`` products of centred
    remainders to be exact in single precision.
    """
    top = 2 * int((_EXACT / max(dimensions, 1)) ** 0.5) + 1
    out, product = [], 1
    for p in range(min(top, 4001), 2, -1):
        if product > 2 * largest:
            break
        if all(p % d for d in range(2, int(p**0.5) + 1)):
            out.append(p)
            product *= p
    if product <= 2 * largest or product >= 1 << 63:
        raise ValueError("scores of these vectors may go beyond 64 bits")
    return out or [3]


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The vectors modulo each prime, centred around zero, in single precision."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices given by their residues.

    One matrix product for each prime; the Chinese remainder theorem puts the
    digits of each score together, the smallest prime product first.
    """
    total, weight = None, 1
    for a, b, p in zip(left, right, primes, strict=True):
        product = (a @ b.T).astype(np.int64)
        if total is None:
            total = product % p
        else:
            total += weight * ((product - total) % p * pow(weight, -1, p) % p)
        weight *= p
    return np.where(total > weight // 2, total - weight, total)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest allowed scores of each row; of equal ones, the leftmost."""
    left = np.where(allowed, scores, np.iinfo(np.int64).min)
    every, rows, cols = np.arange(len(left)), [], []
    for _ in range(min(k, left.shape[1])):
        at = left.argmax(axis=1)
        good = left[every, at] > np.iinfo(np.int64).min
        rows.append(every[good])
        cols.append(at[good])
        left[every, at] = np.iinfo(np.int64).min
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *cols])


def _vectors(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(table.num_rows, -1)


def _page_scores(anchors: pa.Table, page: pa.Table, primes: list[int]):
    """Scores of a page's rows, for some anchors at a time: ``first anchor, scores``."""
    right, own = residues(_vectors(page), primes), _vectors(anchors)
    step = max(1, SCORES // page.num_rows)
    for at in range(0, len(own), step):
        yield at, exact_scores(residues(own[at : at + step], primes), right, primes)


def whole_rows(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` with components ``floor(scale * x)``; one row for each id."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & finite)
    whole = F.transform(vector, lambda x: F.floor(x * scale))
    row = F.struct(F.col(label_col).alias("label"), whole.alias("vector"))
    return usable.select(F.col(id_col).alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(rows: DataFrame, anchors: DataFrame, id_col: str = "id", vector_col: str = "vector", label_col: str = "label", positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest of other labels that are not too near.

    ``anchors`` has the ids, in ``id_col``, of the rows to mine for.  A score is the
    inner product of two vectors of integers ``floor(scale * x)``.  An anchor's
    positives are its ``positives`` other rows of highest score with its label.
    Negatives have another label, and scores from ``window[0]`` to ``window[1]``
    percent of the positive's; the highest ``negatives`` of them are returned.  Ties
    go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null id, label or vector, an empty vector, or
    null or non-finite components take no part.  Of rows that repeat an id, that
    of the least label and vector counts.  Vectors must have one length, and
    scores fit 64 bits, else it is an error.  Other columns are ignored.

    Rows lie in pages and anchors in blocks; each page meets each block in a task
    of its own, whatever the labels, and gives only its best rows back.
    """
    spark = rows.sparkSession
    whole = materialize(whole_rows(rows, id_col, vector_col, label_col, scale), "whole-rows")
    ident = whole.schema["id"].dataType.simpleString()
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    total, largest, shortest, longest = whole.agg(F.count("*"), F.max(square), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not total:
        return spark.createDataFrame([], f"anchor_id {ident}, positive_id {ident}, rank int, negative_id {ident}, positive_score long, negative_score long")
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} components")
    primes = moduli(longest, int(largest * (1 + 1e-9)) + 1)

    chosen = whole.join(anchors.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    chosen = materialize(chosen.withColumnsRenamed({"id": "anchor", "label": "own"}), "anchors")
    pages, blocks = -(-total // PAGE_ROWS), max(1, -(-chosen.count() // ANCHOR_BLOCK))
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    paged = whole.withColumn("page", part("id", pages)).withColumn("block", every(blocks)).groupBy("page", "block")

    def meet(asked: DataFrame, best, kind: str) -> DataFrame:
        """What ``best(anchors, page)`` finds in every page for every anchor."""
        sent = asked.withColumn("block", part("anchor", blocks)).withColumn("page", every(pages)).groupBy("page", "block")

        def found(left: pa.Table, right: pa.Table) -> pa.Table:
            parts = list(best(left, right.sort_by("id"))) if left.num_rows and right.num_rows else []
            return pa.concat_tables(parts) if parts else pa.table({})

        return sent.cogroup(paged).applyInArrow(found, kind)

    def same_label(asked: pa.Table, page: pa.Table):
        own, labels = asked["own"].to_numpy(), page["label"].to_numpy()
        names, ids = asked["anchor"].to_numpy(), page["id"].to_numpy()
        for at, scores in _page_scores(asked, page, primes):
            part = slice(at, at + len(scores))
            row, col = _best(scores, (own[part, None] == labels) & (names[part, None] != ids), positives)
            yield pa.table({"anchor": asked["anchor"].take(pa.array(row + at)), "positive": page["id"].take(pa.array(col)), "score": scores[row, col]})

    ranked = lambda key, other: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), other))
    near = meet(chosen, same_label, f"anchor {ident}, positive {ident}, score long")
    near = materialize(near.withColumn("n", ranked(["anchor"], "positive")).where(F.col("n") <= positives), "positives")
    pairs = near.groupBy("anchor").agg(F.collect_list(F.struct("positive", "score")).alias("positives"))
    low, high = window

    def other_label(asked: pa.Table, page: pa.Table):
        own, labels = asked["own"].to_numpy(), page["label"].to_numpy()
        lists = asked["positives"].combine_chunks()
        held, first = lists.flatten(), lists.offsets.to_numpy() - lists.offsets.to_numpy()[0]
        positive = held.field("score").to_numpy()
        for at, scores in _page_scores(asked, page, primes):
            other = own[at : at + len(scores), None] != labels
            for turn in range(positives):
                rows_ = np.flatnonzero(np.diff(first)[at : at + len(scores)] > turn)
                pair = first[rows_ + at] + turn
                score = scores[rows_]
                least = np.array([-(-low * x // 100) for x in positive[pair].tolist()], np.int64)[:, None]
                most = np.array([high * x // 100 for x in positive[pair].tolist()], np.int64)[:, None]
                row, col = _best(score, other[rows_] & (score >= least) & (score <= most), negatives)
                yield pa.table({"anchor": asked["anchor"].take(pa.array(rows_[row] + at)), "positive": held.field("positive").take(pa.array(pair[row])), "positive_score": positive[pair[row]], "negative": page["id"].take(pa.array(col)), "score": score[row, col]})

    kind = f"anchor {ident}, positive {ident}, positive_score long, negative {ident}, score long"
    hard = meet(chosen.join(pairs, "anchor"), other_label, kind).withColumn("rank", ranked(["anchor", "positive"], "negative"))
    return hard.where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
